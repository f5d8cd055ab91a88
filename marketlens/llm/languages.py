"""The language of texts, by the letter trigrams that each language has.

A Bloom filter whose slots hold one bit for each language answers for a trigram,
in one lookup of a few slots, which languages contain it. A text's language is
the one that contains most of its trigrams, once the hits that the filter's
filled slots give by chance are taken off.

What is learned is bounded by ``min_share`` whatever the corpus holds: a
language has at most ``1 / min_share`` trigrams that make up such a share of
its text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.text_arrays import mixed

UNKNOWN = "und"
HASHES = 3
_BLOCK_CHARS = 1_000_000


def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigrams(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of the texts' words, lower-cased, with a gap at either end, and the text each is from.

    A trigram is packed into 63 bits; a gap counts as character 0.
    """
    lower = [text.lower() for text in texts]
    chars = np.frombuffer(f" {' '.join(lower)} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    chars = np.where(letters[chars], chars, 0).astype(np.uint64)
    owner = np.repeat(np.arange(len(lower)), [len(text) + 1 for text in lower])
    inner = np.flatnonzero(chars[1:-1]) + 1
    return chars[inner - 1] | chars[inner] << np.uint64(21) | chars[inner + 1] << np.uint64(42), owner[inner - 1]


def _text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= _BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


@dataclass
class LanguageFilter:
    """``slots[i]`` has bit ``j % 64`` of word ``j // 64`` set if slot i is filled for language j."""

    languages: list[str]
    slots: np.ndarray
    letters: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """A filter with some 20 slots for each trigram of the largest language."""
        languages = sorted(grams)
        size = 1 << int(20 * max([1, *map(len, grams.values())])).bit_length()
        slots = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
        for j, language in enumerate(languages):
            for at in cls.places(grams[language], size):
                slots[at, j // 64] |= np.uint64(1 << (j % 64))
        return cls(languages, slots, letter_table())

    @staticmethod
    def places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        h = mixed(grams)
        return [(mixed(h + np.uint64(k)) & np.uint64(size - 1)).astype(np.int64) for k in range(HASHES)]

    def shares(self, texts: list[str]) -> np.ndarray:
        """For each text and language, the share of the text's trigrams that the language contains (-1: no letters)."""
        grams, owner = trigrams(texts, self.letters)
        total = np.bincount(owner, minlength=len(texts))
        masks = np.bitwise_and.reduce([self.slots[at] for at in self.places(grams, len(self.slots))])
        out = np.empty((len(texts), len(self.languages)))
        for j in range(len(self.languages)):
            bit = np.uint64(1 << (j % 64))
            hits = np.bincount(owner[(masks[:, j // 64] & bit) > 0], minlength=len(texts))
            by_chance = np.mean((self.slots[:, j // 64] & bit) > 0) ** HASHES
            out[:, j] = np.clip((hits - total * by_chance) / (np.maximum(total, 1) * (1 - by_chance)), 0, 1)
        out[total == 0] = -1
        return out


def learn_languages(
    labelled: DataFrame, *, text_col: str = "text", lang_col: str = "lang", min_share: float = 2e-5, typical: float = 0.25,
) -> LanguageFilter:
    """Learn the languages of ``labelled`` from all of its texts; rows without a text or language are ignored.

    A language contains a trigram that makes up ``min_share`` of its trigrams
    and is at least ``typical`` times as frequent there as in any other
    language. The second part keeps out what mislabelled or quoted text brings.
    """
    letters = letter_table()
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, row = np.array(batch["lang"].to_pylist(), dtype=object), 0
            sums: dict[str, list] = {}
            for texts in _text_blocks(batch["text"]):
                grams, owner = trigrams(texts, letters)
                own = langs[row : row + len(texts)][owner]
                for lang in set(langs[row : row + len(texts)]):
                    sums.setdefault(lang, []).append(np.unique(grams[own == lang], return_counts=True))
                row += len(texts)
            for lang, parts in sums.items():
                keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                n = np.bincount(at, np.concatenate([c for _, c in parts]), len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    counts = (rows.where("text is not null and lang is not null").mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    counts = counts.checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    listed = counts.join(F.broadcast(totals), "lang").withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= min_share)
    most = listed.groupBy("gram").agg(F.max("share").alias("most"))
    typical_of = listed.join(most, "gram").where(F.col("share") >= typical * F.col("most"))
    found: dict[str, list[int]] = {}
    for row in typical_of.select("lang", "gram").toLocalIterator():
        found.setdefault(row["lang"], []).append(row["gram"])
    return LanguageFilter.build({lang: np.array(grams, np.int64).view(np.uint64) for lang, grams in found.items()})


def identify_languages(docs: DataFrame, known: LanguageFilter, *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of the text's trigrams that this language contains.

    Of equal languages the first by name wins. A null text, a text without a
    letter, or any text if no language is known, gives ``und`` and 0. Columns
    of these names are replaced.
    """
    kept = docs.select([c for c in docs.columns if c not in ("lang_pred", "score")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([UNKNOWN, *known.languages], dtype=object)
        for batch in batches:
            best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
            for texts in _text_blocks(batch[text_col]):
                shares = np.column_stack([np.full(len(texts), -0.5), known.shares(texts)])
                best.append(shares.argmax(axis=1))
                score.append(np.maximum(shares.max(axis=1), 0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
                [*batch.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double"))

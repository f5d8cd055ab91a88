"""A quality classifier that needs no labels.

Simple heuristics vote on each document: good, poor or no opinion. From how
often they agree, expectation-maximisation estimates how accurate each one is
and how likely each document is good. A linear scorer over hashed word features
then learns these probabilities, and so also judges what no heuristic looks at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.logistic import fit_logistic, sigmoid
from marketlens.llm.sampling import bounded_sample
from marketlens.llm.text_arrays import blocks, hashed, mixed, words
from marketlens.llm.text_statistics import count_block, text_statistics
from marketlens.session import shared_dir


#: Characters of scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
SPACELESS = "[\\u0E01-\\u0EFF\\u1000-\\u109F\\u1780-\\u17FF\\u3041-\\u30FF\\u3400-\\u4DBF\\u4E00-\\u9FFF]"


def heuristic_votes() -> dict[str, Column]:
    """The heuristics over ``STATISTICS`` and ``spaceless``, the number of such characters: 1 good, -1 poor, 0 no opinion.

    Four of those characters count as one word.

    Each looks for one kind of fault and says nothing where it finds none; only
    ``ordinary`` speaks up for a text, one in which nothing stands out.
    """
    n, chars, lines = (F.greatest(c, F.lit(1)) for c in (F.col("n_words") + F.floor(F.col("spaceless") / 4), F.col("word_chars"), F.col("n_lines")))
    length, symbols, exclaims = F.col("word_chars") / n, F.col("n_symbols") / n, F.col("n_exclaims") / n
    capitals, repeated, lines_again = F.col("n_capitals") / chars, F.col("n_repeat_words") / n, F.col("n_dup_lines") / lines
    faults = {
        "symbols": symbols > 0.2, "exclaims": exclaims > 0.3, "capitals": capitals > 0.25,
        "repeated_words": repeated > 0.75, "repeated_lines": lines_again > 0.5, "word_length": (length > 7.5) | (length < 2),
    }
    ordinary = (symbols < 0.05) & (exclaims < 0.05) & (capitals < 0.15) & (repeated < 0.3) & length.between(3, 7)
    return {name: F.when(fault & (F.col("n_words") > 0), -1).otherwise(0) for name, fault in faults.items()} | {
        "ordinary": F.when(ordinary, 1).otherwise(0)}


@dataclass
class VoteModel:
    """How often good and poor documents get each vote (-1 or 1, in this order) from each heuristic."""

    good_share: float
    good: np.ndarray
    poor: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, max_false_alarm: float = 0.01, rounds: int = 200) -> VoteModel:
        """``votes`` has a row for each combination of votes that occurs, ``counts`` says how often.

        No heuristic is taken to call more than ``max_false_alarm`` of the good
        documents poor. Without that bound, the poor documents of the kind that
        most heuristics agree on would be set against all others.
        """
        p = np.where((votes < 0).any(axis=1), 0.1, 0.9)
        for _ in range(rounds):
            rates = []
            for weight in (p * counts, (1 - p) * counts):
                seen = np.stack([((votes == v) * weight[:, None]).sum(axis=0) for v in (-1, 1)], axis=1)
                rates.append((seen + 0.5) / (weight.sum() + 1))
            rates[0][:, 0] = np.minimum(rates[0][:, 0], max_false_alarm)
            model = cls(float((p @ counts + 1) / (counts.sum() + 2)), *rates)
            before, p = p, model.posterior(votes)
            if np.abs(p - before).max() < 1e-9:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of being good; a missing opinion tells nothing."""
        each = np.arange(votes.shape[1])
        ratio = np.log(self.good[each, (votes + 1) // 2] / self.poor[each, (votes + 1) // 2])
        return sigmoid(np.where(votes == 0, 0, ratio).sum(axis=1) + np.log(self.good_share / (1 - self.good_share)))


def word_features(texts: pa.Array, dims: int) -> Iterator[np.ndarray]:
    """For blocks of texts, the share of each text's words with each hashed feature.

    A word's features are its last two bytes, and whether it is in a run that
    the text repeats.
    """
    for block in blocks(texts):
        found = words(block)
        owner = np.repeat(np.arange(block.n_texts), np.diff(found.of_text))
        last = block.data[found.ends - 1].astype(np.uint64)
        second = np.where(found.ends - found.starts > 1, block.data[np.maximum(found.ends - 2, 0)], 0).astype(np.uint64)
        feature = (mixed(last << np.uint64(8) | second) % np.uint64(dims - 1)).astype(np.int64)
        counts = np.bincount(owner * dims + feature, minlength=block.n_texts * dims).reshape(-1, dims).astype(np.float32)
        stats = count_block(block, found, hashed(block.data, found.starts, found.ends))
        counts[:, dims - 1] = stats[:, -1]
        yield counts / np.maximum(stats[:, :1], 1).astype(np.float32)


def quality_scores(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 10_000, dims: int = 512,
    min_score: float = 0.5,
) -> DataFrame:
    """``docs`` with ``quality_score``, the probability that a text is good, and ``good``, whether that is ``min_score`` or more.

    The heuristics vote on every document and their accuracies come from all
    votes; the linear scorer is fitted on about ``sample_rows`` documents and
    applied to all. Texts without a word score 0. Columns of these names are
    replaced.
    """
    shared_dir(docs.sparkSession)
    votes = heuristic_votes()
    spaceless = F.coalesce(F.regexp_count(text_col, F.lit(SPACELESS)), F.lit(0)).alias("spaceless")
    voted = (text_statistics(docs.select(id_col, text_col, spaceless), text_col=text_col)
             .select(id_col, "n_words", *(vote.cast("int").alias(name) for name, vote in votes.items())).checkpoint())
    cases = voted.where("n_words > 0").groupBy(*votes).count().toPandas()
    kept = docs.select([c for c in docs.columns if c not in ("quality_score", "good")])
    if not len(cases):
        return kept.withColumn("quality_score", F.lit(0.0)).withColumn("good", F.lit(False))
    model = VoteModel.fit(cases[list(votes)].to_numpy(np.int64), cases["count"].to_numpy(np.float64))

    chosen = bounded_sample(docs.where(F.length(F.trim(text_col)) > 0).select(id_col, F.col(text_col).cast("string").alias("text")), id_col, sample_rows)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row.tobytes() for part in word_features(batch["text"], dims) for row in part]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(rows, pa.binary())], [id_col, "features"])

    key_type = docs.schema[id_col].dataType
    sampled = (chosen.mapInArrow(features, StructType().add(id_col, key_type).add("features", "binary"))
               .join(voted.where("n_words > 0").dropDuplicates([id_col]), id_col).toPandas())
    x = np.frombuffer(b"".join(sampled["features"]), np.float32).reshape(-1, dims)
    weights = fit_logistic(x, model.posterior(sampled[list(votes)].to_numpy(np.int64)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0)]
            for x in word_features(batch[text_col].cast(pa.large_string()), dims):
                parts.append(np.where(x.any(axis=1), sigmoid(x @ weights[:-1] + weights[-1]), 0.0))
            yield batch.append_column("quality_score", pa.array(np.concatenate(parts)))

    return (kept.mapInArrow(score, StructType([*kept.schema.fields]).add("quality_score", "double"))
            .withColumn("good", F.col("quality_score") >= min_score))

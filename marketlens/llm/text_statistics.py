"""Counts of words, symbols, lines and repetitions in each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from marketlens.llm.text_arrays import SPACE, Block, Words, blocks, hashed, mixed, windows, words

#: What is counted, in this order:
#: words; code points in words; symbols (#*$%&|<>); exclamation marks; capitals A-Z;
#: lines with a word; those equal to an earlier one;
#: words in runs of three words that occur twice or more, the first included.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_exclaims", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")

SYMBOL = np.zeros(256, dtype=bool)
SYMBOL[np.frombuffer(b"#*$%&|<>", np.uint8)] = True


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def count_block(block: Block, found: Words, word_hashes: np.ndarray) -> np.ndarray:
    """One row for each text, one column for each of ``STATISTICS``."""
    data, owner = block.data, np.repeat(np.arange(block.n_texts), np.diff(found.of_text))
    in_words = _per_text(((data & 0xC0) != 0x80) & ~SPACE[data], block.offsets)

    # Lines end at line feeds and at the ends of texts; lines without a word do not count.
    breaks = np.flatnonzero(data == 0x0A)
    starts = np.unique(np.concatenate([block.offsets[:-1], breaks + 1]))
    ends = np.append(starts[1:], len(data))
    has_word = np.searchsorted(found.starts, ends) > np.searchsorted(found.starts, starts)
    starts, ends = starts[has_word], ends[has_word]
    ends = ends - (data[ends - 1] == 0x0A)
    of_text = np.searchsorted(block.offsets, starts, side="right") - 1
    line_keys = mixed(hashed(data, starts, ends) + of_text.astype(np.uint64))
    n_lines = np.bincount(of_text, minlength=block.n_texts)
    distinct = np.unique(line_keys, return_index=True)[1]
    n_distinct = np.bincount(of_text[distinct], minlength=block.n_texts)

    runs, bounds = windows(word_hashes, found.of_text, 3)
    of_run = np.repeat(np.arange(block.n_texts), np.diff(bounds))
    again = np.flatnonzero(_repeated(mixed(runs + of_run.astype(np.uint64))))
    first_word = again - bounds[of_run[again]] + found.of_text[of_run[again]]
    covered = np.zeros(len(found.starts), bool)
    for k in range(3):
        covered[first_word + k] = True

    return np.column_stack([
        np.diff(found.of_text), in_words, _per_text(SYMBOL[data], block.offsets), _per_text(data == ord("!"), block.offsets),
        _per_text((data >= ord("A")) & (data <= ord("Z")), block.offsets), n_lines, n_lines - n_distinct,
        np.bincount(owner[covered], minlength=block.n_texts)]).astype(np.int64)


def count_texts(texts: pa.Array) -> np.ndarray:
    """``STATISTICS`` of each text, as rows; a null text is empty."""
    out = [np.zeros((0, len(STATISTICS)), np.int64)]
    for block in blocks(texts):
        found = words(block)
        out.append(count_block(block, found, hashed(block.data, found.starts, found.ends)))
    return np.concatenate(out)


def text_statistics(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` without ``text_col``, with a column for each of ``STATISTICS``; columns of these names are replaced.

    Null and empty texts count 0 throughout. Words are runs of characters other
    than space and U+0009 to U+000D.
    """
    kept = [c for c in docs.columns if c not in (*STATISTICS, text_col)]
    schema = StructType([docs.schema[c] for c in kept])
    for name in STATISTICS:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = count_texts(batch["_text"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *map(pa.array, counts.T.copy())], [*kept, *STATISTICS])

    return docs.select(*kept, docs[text_col].cast("string").alias("_text")).mapInArrow(run, schema)

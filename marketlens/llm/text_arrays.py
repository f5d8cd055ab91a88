"""Words and word windows of many texts at once, as numpy arrays.

Spark hands a task its rows in Arrow batches whose texts lie back to back in
one buffer. These helpers find and hash the words of a whole block of texts
with a few array operations, so that operators which look at every word of
every document cost nanoseconds a character instead of a Python call a word.

Words are runs of characters other than space and the control characters
U+0009 to U+000D. Texts may be null (no words) and of any length; a block holds
about ``BLOCK_BYTES``, or one text if that is longer, and takes some 60 bytes
of memory for each byte of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE_VALUE = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xD1342543DE82EF95)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def powers(step: np.uint64, n: int) -> np.ndarray:
    """``step`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), step, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


@dataclass
class Block:
    """Some consecutive texts of a batch: their bytes, and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """The words of a block: byte ranges, and ``of_text[i]:of_text[i + 1]`` are those of text i."""

    starts: np.ndarray
    ends: np.ndarray
    of_text: np.ndarray


def blocks(texts: pa.Array | pa.ChunkedArray, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a string column in blocks of about ``size`` bytes; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Block(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(block: Block, gaps: np.ndarray = SPACE) -> Words:
    """Where the words of each text begin and end; ``gaps`` says which bytes part them."""
    space = gaps[block.data]
    begins = ~space
    begins[1:] &= space[:-1]
    closes = ~space
    closes[:-1] &= space[1:]
    filled = block.offsets[:-1][np.diff(block.offsets) > 0]
    begins[filled] = ~space[filled]
    closes[filled[1:] - 1] = ~space[filled[1:] - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, block.offsets))


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range; ranges are in order and do not overlap or come empty."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    total = np.zeros(len(starts) + 1, np.int64)
    np.cumsum(lengths, out=total[1:])
    place = np.arange(total[-1]) - np.repeat(total[:-1], lengths)
    values = data if total[-1] == len(data) else data[place + np.repeat(starts, lengths)]
    terms = _BYTE_VALUE[values] * powers(_STEP, int(lengths.max()))[place]
    return mixed(np.add.reduceat(terms, total[:-1]))


def windows(word_hashes: np.ndarray, of_text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and the bounds of each text's runs among them.

    A text of fewer words gives none.
    """
    count = np.maximum(np.diff(of_text) - n + 1, 0)
    bounds = np.zeros(len(of_text), np.int64)
    np.cumsum(count, out=bounds[1:])
    at = np.arange(bounds[-1]) + np.repeat(of_text[:-1] - bounds[:-1], count)
    h = np.zeros(bounds[-1], np.uint64)
    for k in range(n):
        h = h * _WORD_STEP + word_hashes[at + k]
    return mixed(h), bounds


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> Iterator[np.ndarray]:
    """For each text its distinct word shingles as sorted hashes.

    A-Z count as a-z. A text of fewer than ``n`` words has its whole word
    sequence as one shingle; a null text or one without words has none.
    """
    for block in blocks(texts):
        block.data = LOWER[block.data]
        found = words(block)
        h = hashed(block.data, found.starts, found.ends)
        runs, bounds = windows(h, found.of_text, n)
        for i in range(block.n_texts):
            a, b = found.of_text[i], found.of_text[i + 1]
            if b - a >= n:
                own = np.sort(runs[bounds[i] : bounds[i + 1]])
                yield own[np.append(True, own[1:] != own[:-1])]
            elif b > a:
                yield windows(h[a:b], np.array([0, b - a]), int(b - a))[0] + np.uint64(b - a)
            else:
                yield np.zeros(0, np.uint64)

"""Fill-in-the-middle training texts: a text cut in three, with its middle moved to the end.

Cuts are made between characters, but texts are UTF-8 bytes, whose characters
take one to four. The bytes at which characters begin form a boundary set like
a Roaring bitmap: the byte range is parted into containers of 65,536, each stored
as runs, as a list or as a bitmap, whichever is smallest. Plain ASCII is one run.
Cumulative counts lead from a character's number to its container, and a search
within it to its byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.text_arrays import blocks

CONTAINER = 1 << 16

#: Mark the beginning of the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")


class Runs:
    """Members in runs: where each begins, and how many come before it."""

    def __init__(self, flags: np.ndarray, edges: np.ndarray):
        # An empty run at the beginning, so that every place has a run before it.
        self.starts = np.append(0, edges[::2])
        self.before = np.concatenate([[0, 0], np.cumsum(edges[1::2] - edges[::2])])

    def select(self, k: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.before, k, side="right") - 1
        return self.starts[run] + k - self.before[run]

    def rank(self, at: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.starts, at, side="right") - 1
        return np.minimum(self.before[run] + at - self.starts[run], self.before[run + 1])


class Listed:
    """Members in a sorted list of 16-bit numbers."""

    def __init__(self, flags: np.ndarray, edges: np.ndarray):
        self.members = np.flatnonzero(flags).astype(np.uint16)

    def select(self, k: np.ndarray) -> np.ndarray:
        return self.members[k].astype(np.int64)

    def rank(self, at: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.members, at)


class Bitmap:
    """One bit for each number, with counts for every byte."""

    def __init__(self, flags: np.ndarray, edges: np.ndarray):
        self.bits = np.packbits(flags)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.bits), dtype=np.int64))

    def select(self, k: np.ndarray) -> np.ndarray:
        byte = np.searchsorted(self.before, k, side="right") - 1
        counts = np.cumsum(np.unpackbits(self.bits[byte][:, None], axis=1), axis=1)
        return byte * 8 + (counts <= (k - self.before[byte])[:, None]).sum(axis=1)

    def rank(self, at: np.ndarray) -> np.ndarray:
        byte = np.minimum(at // 8, len(self.bits) - 1)
        return self.before[byte] + np.bitwise_count(self.bits[byte].astype(np.uint16) >> (8 - (at - byte * 8)).astype(np.uint16))


class BoundarySet:
    """A set of positions, given as a flag for each, that answers ``select`` and ``rank``."""

    def __init__(self, flags: np.ndarray):
        self.containers = []
        for first in range(0, len(flags), CONTAINER):
            part = flags[first : first + CONTAINER]
            edges = np.flatnonzero(np.diff(part, prepend=False, append=False))
            # Two numbers a run, one a member, or an eighth of a byte a position.
            sizes = {Runs: 2 * len(edges), Listed: 2 * int(part.sum()), Bitmap: -(-len(part) // 8)}
            self.containers.append(min(sizes, key=sizes.get)(part, edges))
        counts = np.add.reduceat(flags, np.arange(0, len(flags), CONTAINER), dtype=np.int64) if len(flags) else []
        self.before = np.append(0, np.cumsum(counts)).astype(np.int64)
        self.end = len(flags)

    def _each(self, which: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        for c in np.unique(which):
            yield int(c), np.flatnonzero(which == c)

    def select(self, k: np.ndarray) -> np.ndarray:
        """The position of member number ``k``, from 0; the end for the number after the last."""
        out = np.full(len(k), self.end, np.int64)
        which = np.searchsorted(self.before, k, side="right") - 1
        for c, rows in self._each(which):
            if c < len(self.containers):
                out[rows] = c * CONTAINER + self.containers[c].select(k[rows] - self.before[c])
        return out

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many members come before position ``at``."""
        out = np.full(len(at), self.before[-1], np.int64)
        for c, rows in self._each(at // CONTAINER):
            if c < len(self.containers):
                out[rows] = self.before[c] + self.containers[c].rank(at[rows] - c * CONTAINER)
        return out


def dice(key: Column, seed: int, i: int) -> Column:
    """The ``i``-th of eight 32-bit numbers (from 0) that a row's key and the seed fix."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, plain_percent: int = 10, spm_percent: int = 20,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """``docs`` with each text rearranged in ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle:
    ``spm_percent`` of the rearranged ones) or ``plain`` (unchanged:
    ``plain_percent`` of all, empty texts, and those that hold a marker). ``n`` is
    the text's length in characters; ``prefix_chars`` and ``middle_chars`` are
    null where it is plain.

    The id and ``seed`` alone decide on cuts and form, so rows of one id and text
    come out equal. A null text is empty; a null id counts as an empty one.
    Columns of these names are replaced.
    """
    if any(a.endswith(b[:i]) for a in markers for b in markers for i in range(1, len(b))):
        raise ValueError("no marker may end as one begins")
    prefix, suffix, middle = (m.encode() for m in markers)
    added = ("form", "n", "prefix_chars", "middle_chars", "output")
    kept = docs.select([c for c in docs.columns if c not in added])
    text, key = F.coalesce(docs[text_col].cast("string"), F.lit("")), docs[id_col]
    marked = F.lit(False)
    for marker in markers:
        marked = marked | text.contains(marker)
    form = (F.when((text == "") | marked | (dice(key, seed, 2) % 100 >= 100 - plain_percent), "plain")
            .when(dice(key, seed, 3) % 100 < spm_percent, "spm").otherwise("psm"))
    rolled = docs.select(*(docs[c] for c in kept.columns), form.alias("form"), text.alias("_text"),
                         dice(key, seed, 0).alias("_first"), dice(key, seed, 1).alias("_second"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch["form"].to_pylist()
            rolls = np.stack([batch[c].to_numpy() for c in ("_first", "_second")])
            sizes, cuts, output = [np.zeros(0, np.int64)], [np.zeros((2, 0), np.int64)], []
            for block in blocks(batch["_text"]):
                # A byte begins a character unless its upper bits are 10.
                begins = BoundarySet((block.data & 0xC0) != 0x80)
                first = begins.rank(block.offsets)
                n = np.diff(first)
                at = np.sort(rolls[:, block.first : block.first + len(n)] % (n + 1), axis=0)
                low, high = (begins.select(first[:-1] + side) for side in at)
                data = block.data.tobytes()
                for form, start, a, b, end in zip(forms[block.first :], block.offsets[:-1], low, high, block.offsets[1:], strict=False):
                    if form == "plain":
                        output.append(data[start:end])
                    elif form == "psm":
                        output.append(b"".join([prefix, data[start:a], suffix, data[b:end], middle, data[a:b]]))
                    else:
                        output.append(b"".join([suffix, data[b:end], prefix, data[start:a], middle, data[a:b]]))
                sizes.append(n)
                cuts.append(at)
            (low, high), plain = np.concatenate(cuts, axis=1), np.array([f == "plain" for f in forms], bool)
            columns = [pa.array(np.concatenate(sizes)), pa.array(low, mask=plain), pa.array(high - low, mask=plain),
                       pa.array(output, pa.binary()).cast(pa.string())]
            rest = batch.drop_columns(["_text", "_first", "_second"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, *added[1:]])

    schema = StructType([*kept.schema.fields]).add("form", "string").add("n", "long").add("prefix_chars", "long").add("middle_chars", "long").add("output", "string")
    return rolled.mapInArrow(cut, schema)


def restored_text(output: Column, form: Column, markers: Sequence[str] = MARKERS) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    prefix, suffix, middle = markers

    def parts(first: str, second: str) -> list[Column]:
        """What lies between the markers, in their order."""
        rest = F.substr(output, F.lit(len(first) + 1))
        one = F.substring_index(rest, second, 1)
        rest = F.substr(rest, F.length(one) + len(second) + 1)
        two = F.substring_index(rest, middle, 1)
        return [one, two, F.substr(rest, F.length(two) + len(middle) + 1)]

    (p, s, m), (s2, p2, m2) = parts(prefix, suffix), parts(suffix, prefix)
    return F.when(form == "psm", F.concat(p, m, s)).when(form == "spm", F.concat(p2, m2, s2)).otherwise(output)

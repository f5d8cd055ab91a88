"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
merged on its own: as long as two neighbouring tokens form a known token, the
pair of lowest rank merges, the leftmost of equal ones first.

A segment tree over a piece's byte positions holds each live token's pair with
its right neighbour; its root is the next merge. A merge changes the leaves of
the merged tokens and their left neighbour only, so a piece of n bytes takes
about n log n steps. Pieces of similar length are merged side by side as rows
of numpy arrays, a few long ones one by one, and a task keeps the pieces it has
seen lately.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = np.iinfo(np.int64).max
_NO_PAIR = np.int64(1) << 40


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The ranks of a ``.tiktoken`` file: a base64 token and its rank on each line.

    A vocabulary is small, and every task needs all of it.
    """
    with open(path, "rb") if "://" not in path else _remote(spark, path) as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _remote(spark: SparkSession, path: str):
    import io

    return io.BytesIO(spark.read.format("binaryFile").load(path).first()["content"])


class PieceMerger:
    """Merges many pieces at once by the ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = ranks
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {
            (left << 32) | right: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self.pairs = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[p] for p in self.pairs.tolist()], dtype=np.int64)

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """The rank by pair, for looking up one at a time."""
        return dict(zip(self.pairs.tolist(), self.pair_ranks.tolist(), strict=True))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens; ``_NO_PAIR`` if it is no token or a side is missing (-1)."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_ranks[at], _NO_PAIR)

    def encode(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """The token ids of each piece, as little-endian unsigned 32-bit integers."""
        out, by_width = {}, {}
        for piece in pieces:
            if (known := self.whole.get(piece)) is not None:
                out[piece] = known.to_bytes(4, "little")
            else:
                by_width.setdefault(max(2, 1 << (len(piece) - 1).bit_length()), []).append(piece)
        for width, group in by_width.items():
            step = max(1, (1 << 19) // width)
            for i in range(0, len(group), step):
                out.update(self._merge(group[i : i + step], width))
        return out

    def _merge(self, pieces: list[bytes], width: int) -> Iterator[tuple[bytes, bytes]]:
        n = len(pieces)
        lengths = np.fromiter(map(len, pieces), np.int64, n)
        inside = np.arange(width) < lengths[:, None]
        # One more column than positions stands for "no neighbour" on either side.
        ids = np.full((n, width + 1), -1, dtype=np.int64)
        ids[:, :width][inside] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.tile(np.minimum(np.arange(1, width + 2), width), (n, 1))
        before = np.tile(np.append(np.arange(-1, width - 1) % (width + 1), width), (n, 1))

        # Leaf width + i holds rank * width + i of the pair that begins at i: the root is the leftmost lowest.
        tree = np.full((n, 2 * width), _NEVER, dtype=np.int64)
        ranks = self.rank(ids[:, :width], ids[:, 1:])
        tree[:, width:] = np.where(ranks < _NO_PAIR, ranks * width + np.arange(width), _NEVER)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, pair_ranks: np.ndarray | None) -> None:
            """Set leaves and every node above them."""
            node = at + width
            tree[rows, node] = _NEVER if pair_ranks is None else np.where(pair_ranks < _NO_PAIR, pair_ranks * width + at, _NEVER)
            for _ in range(width.bit_length() - 1):
                tree[rows, node >> 1] = np.minimum(tree[rows, node], tree[rows, node ^ 1])
                node = node >> 1

        # A step over rows takes as long as some twenty plain ones.
        alone = n < 16 and width >= 256
        for i in range(n if alone else 0):
            ids[i] = self._merge_alone(ids[i], after[i], before[i], tree[i], width)

        rows = np.arange(0 if alone else n)
        while len(rows := rows[tree[rows, 1] < _NEVER]):
            best = tree[rows, 1]
            at, merged = best % width, best // width
            gone = after[rows, at]
            right = after[rows, gone]
            ids[rows, at], ids[rows, gone] = merged, -1
            after[rows, at], before[rows, right] = right, at
            put(rows, gone, None)
            put(rows, at, self.rank(merged, ids[rows, right]))
            left = before[rows, at]
            some = left < width
            put(rows[some], left[some], self.rank(ids[rows[some], left[some]], merged[some]))

        live = ids >= 0
        flat = ids[live].astype("<u4").tobytes()
        ends = 4 * np.cumsum(live.sum(axis=1))
        begin = 0
        for piece, end in zip(pieces, ends.tolist(), strict=True):
            yield piece, flat[begin:end]
            begin = end


    def _merge_alone(self, *state: np.ndarray | int) -> np.ndarray:
        """The ids of one piece after all merges, from the state that ``_merge`` sets up."""
        *arrays, width = state
        ids, after, before, tree = (array("q", a.tobytes()) for a in arrays)
        rank_of = self.rank_of.get

        def put(at: int, rank: int | None) -> None:
            node = at + width
            tree[node] = _NEVER if rank is None else rank * width + at
            while node > 1:
                low = min(tree[node], tree[node ^ 1])
                node >>= 1
                if tree[node] == low:
                    return
                tree[node] = low

        while (best := tree[1]) < _NEVER:
            merged, at = divmod(best, width)
            gone = after[at]
            right = after[gone]
            ids[at], ids[gone] = merged, -1
            after[at], before[right] = right, at
            put(gone, None)
            put(at, rank_of(merged << 32 | ids[right]))
            if (left := before[at]) < width:
                put(left, rank_of(ids[left] << 32 | merged))
        return np.frombuffer(ids, np.int64)


class TextEncoder:
    """Encodes texts, keeping pieces with their ids: up to ``keep`` pieces, of up to ``keep_bytes`` together."""

    def __init__(self, merger: PieceMerger, pattern: str, keep: int = 300_000, keep_bytes: int = 16 << 20):
        import regex

        self.split, self.merger, self.keep, self.keep_bytes = regex.compile(pattern).findall, merger, keep, keep_bytes
        self.known, self.size = {}, 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        cut = [self.split(text) for text in texts]
        new = set().union(*cut).difference(self.known)
        if new:
            if len(self.known) > self.keep or self.size > self.keep_bytes:
                self.known, self.size, new = {}, 0, set().union(*cut)
            ids = self.merger.encode({piece: None for piece in map(str.encode, new)})
            self.known.update((piece, ids[piece.encode()]) for piece in new)
            self.size += sum(len(piece) + len(packed) for piece, packed in ids.items())
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]


def encode(docs: DataFrame, ranks: dict[bytes, int], *, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with each text's tokens by ``ranks``.

    Adds ``token_ids`` (binary: the ids as little-endian unsigned 32-bit
    integers, as token files store them) and ``n_tokens``; columns of these
    names are replaced. A null or empty text has no tokens. Texts of special
    tokens are ordinary text. ``ranks`` must hold all 256 single bytes.
    """
    merger = PieceMerger(ranks)
    kept = docs.select([c for c in docs.columns if c not in ("token_ids", "n_tokens")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(merger, pattern)
        for batch in batches:
            out, texts, size = [], [], 0
            for text in batch[text_col]:
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > 1_000_000:
                    out += encoder(texts)
                    texts, size = [], 0
            out += encoder(texts) if texts else []
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(out, pa.binary()), pa.array([len(x) // 4 for x in out], pa.int64())],
                [*batch.schema.names, "token_ids", "n_tokens"])

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("token_ids", "binary").add("n_tokens", "long"))


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with ``decoded``, the bytes that its ``token_ids`` stand for.

    Null ids give null, no ids an empty value. An id outside the vocabulary
    makes the whole value null.
    """
    by_id = {rank: token for token, rank in ranks.items()}
    kept = tokens.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def text(packed: pa.Scalar) -> bytes | None:
            try:
                return b"".join(map(by_id.__getitem__, np.frombuffer(packed.as_buffer(), "<u4").tolist())) if packed.is_valid else None
            except KeyError:
                return None

        for batch in batches:
            yield batch.append_column("decoded", pa.array(map(text, batch["token_ids"]), pa.binary()))

    return kept.mapInArrow(run, StructType([*kept.schema.fields]).add("decoded", "binary"))

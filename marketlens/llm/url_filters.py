"""Judging web addresses by rules and by an exact, compact block list.

The block list is a cascade of Bloom filters. The first holds the listed
addresses; the second holds those addresses of the corpus that the first takes
for listed ones by mistake; the third the listed ones that the second mistakes,
and so on until no mistake is left. For every address of the corpus the answer
is then exact, at about two bytes a listed address, and needs no join.

Addresses are dealt to shards by hash, and each shard builds its own cascade.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from marketlens.llm.text_arrays import mixed
from marketlens.session import shared_dir


@dataclass(frozen=True)
class Rule:
    """Blocks or allows a host, its subdomains, and all paths there that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z as a-z; empty if there is none."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` (host and path) and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def _key(*columns: str) -> list[Column]:
    return [F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit("b"), *columns).alias("b")]


def _slots(a: np.ndarray, b: np.ndarray, level: int, hashes: int, size: np.ndarray | int) -> list[np.ndarray]:
    seed = mixed(b + np.uint64(level * 64))
    return [(mixed(a + seed * np.uint64(2 * i + 1)) % np.asarray(size, np.uint64)).astype(np.int64) for i in range(hashes)]


def build_levels(a: np.ndarray, b: np.ndarray, listed: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """The number of hashes and the bits of each level, for keys of two 64-bit halves."""
    levels: list[tuple[int, np.ndarray]] = []
    inside, outside = np.flatnonzero(listed), np.flatnonzero(~listed)
    while len(inside):
        # The first level lets through about as many others as are listed; from then on half of the rest is enough.
        hashes = max(1, round(math.log2(max(len(outside), 1) / len(inside)))) if not levels else 1
        size = 8 * max(1, math.ceil(len(inside) * hashes / math.log(2) / 8))
        bits = np.zeros(size, bool)
        for at in _slots(a[inside], b[inside], len(levels), hashes, size):
            bits[at] = True
        mistaken = outside[np.logical_and.reduce([bits[at] for at in _slots(a[outside], b[outside], len(levels), hashes, size)])] if len(outside) else outside
        levels.append((hashes, np.packbits(bits)))
        inside, outside = mistaken, inside
    return levels


@dataclass
class Cascade:
    """All shards' levels in one array of bytes; ``start`` and ``size`` (in bits) are by shard and level."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray
    hashes: np.ndarray

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for keys of the universe it was built on."""
        listed = np.zeros(len(a), bool)
        shard = (mixed(a) % np.uint64(len(self.size))).astype(np.int64)
        rows = np.arange(len(a))
        for level in range(self.size.shape[1]):
            rows = rows[self.size[shard[rows], level] > 0]
            passes = np.ones(len(rows), bool)
            own = shard[rows]
            for i, at in enumerate(_slots(a[rows], b[rows], level, int(self.hashes[:, level].max()), self.size[own, level])):
                bit = (self.data[self.start[own, level] + at // 8] >> (7 - at % 8).astype(np.uint8)) & 1
                passes &= (bit > 0) | (i >= self.hashes[own, level])
            rows = rows[passes]
            listed[rows] = level % 2 == 0
        return listed


def build_cascade(universe: DataFrame, listed: DataFrame, columns: Sequence[str], *, shard_keys: int = 200_000, max_bytes: int = 1 << 28) -> Cascade | None:
    """A cascade over the distinct ``columns`` of ``universe`` that holds those of ``listed``; None if it took over ``max_bytes``."""
    keys = (universe.select(*_key(*columns), F.lit(False).alias("listed")).unionByName(listed.select(*_key(*columns), F.lit(True).alias("listed")))
            .groupBy("a", "b").agg(F.max("listed").alias("listed")).checkpoint())
    n, n_listed = keys.agg(F.count("*"), F.coalesce(F.sum(F.col("listed").cast("long")), F.lit(0))).first()
    # Some 1.5 bits for each hash of the first level, and three for the others.
    if n_listed * (1.5 * math.log2(max(n / max(n_listed, 1), 2)) + 6) / 8 > max_bytes:
        return None
    shards = max(1, math.ceil(n / shard_keys))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = (mixed(batch["a"].to_numpy().view(np.uint64)) % np.uint64(shards)).astype(np.int64)
            yield batch.append_column("shard", pa.array(shard))

    def build(group: pa.Table) -> pa.Table:
        a, b = (group[c].to_numpy().view(np.uint64) for c in ("a", "b"))
        levels = build_levels(a, b, group["listed"].to_numpy())
        return pa.table({"shard": pa.array([group["shard"][0].as_py()] * len(levels), pa.int64()), "level": pa.array(range(len(levels)), pa.int64()),
                         "hashes": pa.array([h for h, _ in levels], pa.int64()), "bits": pa.array([x.tobytes() for _, x in levels], pa.binary())})

    rows = (keys.mapInArrow(deal, "a long, b long, listed boolean, shard long").groupBy("shard")
            .applyInArrow(build, "shard long, level long, hashes long, bits binary").collect())
    depth = max([1, *(row["level"] + 1 for row in rows)])
    start, size, hashes = (np.zeros((shards, depth), np.int64) for _ in range(3))
    at = 0
    for row in rows:
        where = row["shard"], row["level"]
        start[where], size[where], hashes[where] = at, 8 * len(row["bits"]), row["hashes"]
        at += len(row["bits"])
    return Cascade(np.frombuffer(b"".join(row["bits"] for row in rows) or b"\0", np.uint8), start, size, hashes)


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[Rule], *, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``).

    The longest rule that fits decides. Where none does, addresses in
    ``listed`` (``host`` and ``path``) are blocked and all others allowed. A
    null url, or one without ``://``, has an empty host and path, which may be
    listed like any other. Columns of these names are replaced. Repeated urls
    get equal verdicts. A list too large to send to every task is joined.
    """
    shared_dir(pages.sparkSession)
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parsed = pages.select(*kept, host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    keys = ["host", "path"]
    cascade = build_cascade(parsed, listed, keys)
    if cascade is None:
        marked = parsed.join(listed.select(*keys, F.lit(True).alias("_listed")).distinct(), keys, "left").withColumn("_listed", F.coalesce("_listed", F.lit(False)))
    else:
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = cascade.holds(*(batch[c].to_numpy().view(np.uint64) for c in ("_a", "_b")))
                yield batch.drop_columns(["_a", "_b"]).append_column("_listed", pa.array(found))

        hashes = [h.alias(f"_{name}") for h, name in zip(_key(*keys), "ab", strict=True)]
        marked = parsed.select("*", *hashes).mapInArrow(look_up, StructType([*parsed.schema.fields]).add("_listed", BooleanType()))
    rule = longest_rule(F.col("host"), F.col("path"), rules)
    return (marked.withColumn("_rule", rule)
            .select(*kept, "host", "path", F.col("_rule.rule").alias("rule"),
                    F.coalesce("_rule.verdict", F.when(F.col("_listed"), "block").otherwise("allow")).alias("verdict")))

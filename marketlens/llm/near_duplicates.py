"""Near-duplicate documents by one-permutation MinHash.

A document stands for the set of its word shingles. One hash function spreads
a set over equal bins of the hash range, and the smallest hash in each bin is
one entry of the signature. An empty bin borrows from a filled one, chosen by a
fixed random order of the bins, which two documents share (optimal
densification), so short texts get full signatures too. Signatures are cut into
bands; documents that agree on a whole band meet in a bucket.

Documents with equal sets count as one class from the start, however many
there are. Within a bucket each class is first paired with one centre only, which
joins most of what belongs together. Documents of one bucket that are still in
different components are then compared wherever they share one of their rarest
shingles, as all that overlap enough do. Links are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import compact
from marketlens.llm.set_links import cross_pairs, joined, linked, rarest_first, shared_keys, shingle_ranks, star_pairs
from marketlens.llm.text_arrays import mixed, powers, shingle_sets
from marketlens.session import new_run_dir, shared_dir

_ROW_STEP = np.uint64(0xD1342543DE82EF95)


class BandHasher:
    """Band hashes of a set of 64-bit hashes: ``bands`` hashes over ``rows`` bins each.

    Two sets of similarity s share no band with a probability of about
    (1 - s**rows)**bands.
    """

    def __init__(self, bands: int, rows: int):
        n = bands * rows
        self.rows = rows
        self.bounds = np.array([-(-(i << 64) // n) for i in range(n)], dtype=np.uint64)
        self.order = np.random.default_rng(7).random((n, n)).argsort(axis=1).astype(np.int32)
        self.weights = powers(_ROW_STEP, rows)
        self.salt = mixed(np.arange(1, bands + 1, dtype=np.uint64))

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """``hashes`` is sorted and not empty, so a bin's smallest is its first."""
        at = np.searchsorted(hashes, self.bounds)
        filled = at < np.append(at[1:], len(hashes))
        donors, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
        source = np.arange(len(at))
        source[empty] = donors[self.order[empty][:, donors].argmin(axis=1)]
        return mixed(hashes[at[source]].reshape(-1, self.rows) @ self.weights + self.salt)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum([len(v) for v in values], out=offsets[1:])
    flat = np.concatenate(values) if values else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def signatures(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``id``, set size ``n_shingles``, ``set_key`` (equal for equal sets) and band hashes ``bands``."""
    import hashlib

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, none = BandHasher(bands, rows), np.zeros(0, np.uint64)
        for batch in batches:
            sizes, keys, found = [], [], []
            for own in shingle_sets(batch["text"], words):
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                found.append(hasher(own) if len(own) else none)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), _lists(found)],
                ["id", "n_shingles", "set_key", "bands"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set_key binary, bands array<long>")


def prefixes(docs: DataFrame, ranks: np.ndarray, words: int, percent: int) -> DataFrame:
    """The rarest shingles of each document, of which it shares one with every document that it overlaps enough.

    One row each: ``key``, ``id``, set size ``n`` and ``pos``, from 0 for the rarest.
    """

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, counts = [np.zeros(0, np.uint64)], [], []
            for own in shingle_sets(batch["text"], words):
                keys.append(rarest_first(own, ranks, len(own) - -(-len(own) * percent // 100) + 1)[0])
                sizes.append(len(own))
                counts.append(len(keys[-1]))
            counts = np.array(counts, np.int64)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            rows = [pa.array(np.concatenate(keys).view(np.int64)), batch["id"].take(pa.array(np.repeat(np.arange(len(counts)), counts))),
                    pa.array(np.repeat(np.array(sizes, np.int32), counts)), pa.array(place.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(rows, ["key", "id", "n", "pos"])

    return docs.mapInArrow(rarest, f"key long, id {docs.schema['id'].dataType.simpleString()}, n int, pos int")


def near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
    percent: int = 80, bands: int = 40, rows: int = 6,
) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of the
    set of distinct runs of ``words`` words, A-Z read as a-z), ``component_id``
    (the smallest id reachable over links) and ``kept`` (the row's id is that
    smallest id).

    A null text or one without words has no shingles and no links. A text of
    fewer than ``words`` words is one shingle. Rows that share an id count as
    one document: what one of them is linked with, all are. A null id has no
    component and is kept. Other columns of ``docs`` are ignored.

    With the default bands, two documents of similarity 0.8 meet in no bucket
    once in two hundred thousand times.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = signatures(texts, words, bands, rows).checkpoint()
    known = signed.where("set_key is not null and id is not null")
    classes = known.groupBy("set_key").agg(F.min("id").alias("first_id"))
    chosen = known.join(classes.withColumnRenamed("first_id", "id"), ["set_key", "id"], "left_semi")

    members = shared_keys(chosen.select(F.explode("bands").alias("key"), "id", F.col("n_shingles").alias("n")))
    stars = compact(star_pairs(members, percent))
    # Only documents that share a bucket are looked at from here on.
    folder = new_run_dir(spark, "near-duplicates")
    texts.join(members.select("id").distinct(), "id", "left_semi").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    labels = joined(linked(stars, texts, words, percent))

    # Documents of one bucket that are still apart.
    apart = (members.join(labels, members.id == labels.node, "left").select("key", "id", F.coalesce("component", "id").alias("label")))
    mixed_buckets = apart.groupBy("key").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi").select("key")
    left_over = compact(apart.join(mixed_buckets, "key").select("id").distinct())
    rest = texts.join(left_over, "id", "left_semi")
    keys = prefixes(rest, shingle_ranks(rest, words), words, percent)
    labels = joined(linked(compact(cross_pairs(keys, labels, percent)), texts, words, percent), labels)

    found = signed.select("id", "n_shingles", "set_key").join(classes, "set_key", "left")
    found = found.join(labels, F.col("first_id") == F.col("node"), "left")
    component = F.coalesce("component", "first_id", "id")
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))

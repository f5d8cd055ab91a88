"""Nearest neighbours of query vectors by multiprobe p-stable hashing.

Each table projects vectors on a few random lines and cuts the lines into cells;
a bucket is one combination of cells. A true neighbour lies off a query by a
normally distributed step on each line, which gives every bucket an estimated
chance of holding it. Buckets are visited from the likeliest on until their
chances add up to a wanted coverage and enough vectors were met. How long a step is
expected to be is set for each query by a sample, so that queries in tight groups
visit few buckets and outlying ones many. What the visits find is ranked by exact
distance.

Vectors that occur many times are searched once. The index is cut into even
blocks and the queries into chunks; each pair of them is one task's work and
returns only its best rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.sampling import bounded_sample
from marketlens.session import shared_dir


@dataclass
class HashTables:
    """``lines`` has the directions of each table, ``shift`` where its cells begin; ``sample`` tells how far neighbours are."""

    lines: np.ndarray
    shift: np.ndarray
    width: float
    sample: np.ndarray
    k: int
    coverage: float

    @classmethod
    def fit(cls, sample: np.ndarray, k: int, tables: int, lines: int, coverage: float, seed: int = 5) -> HashTables:
        """Cells are as wide as the median distance of the k-th neighbour within the sample."""
        rng = np.random.default_rng(seed)
        directions, shift = rng.normal(size=(tables, sample.shape[1], lines)), rng.random((tables, lines))
        hashing = cls(directions, shift, 1.0, sample, k, coverage)
        hashing.width = float(np.median(hashing.steps(sample[:200])))
        return hashing

    def steps(self, queries: np.ndarray) -> np.ndarray:
        """How far off each query's neighbours may be: the distance of its k-th nearest vector of the sample."""
        squares = (queries**2).sum(axis=1)[:, None] + (self.sample**2).sum(axis=1) - 2 * queries @ self.sample.T
        at = min(self.k, squares.shape[1] - 1)
        return np.maximum(np.sqrt(np.maximum(np.partition(squares, at, axis=1)[:, at], 0)), 1e-12)

    def visits(self, table: int, queries: np.ndarray, steps: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """For each query and vector, whether the query visits the vector's bucket."""
        place = vectors @ self.lines[table] / self.width + self.shift[table]
        buckets, of_vector, sizes = np.unique(np.floor(place), axis=0, return_inverse=True, return_counts=True)
        asked = queries @ self.lines[table] / self.width + self.shift[table]
        chance = np.ones((len(queries), len(buckets)))
        for i in range(buckets.shape[1]):
            cells, at = np.unique(buckets[:, i], return_inverse=True)
            off = (cells - asked[:, i : i + 1]) * self.width / steps[:, None]
            chance *= (_normal_cdf(off + self.width / steps[:, None]) - _normal_cdf(off))[:, at]
        order = np.argsort(-chance, axis=1)
        ordered, held = np.take_along_axis(chance, order, axis=1), sizes[order]
        # Go on while the chances are too small together, and while too few vectors were met.
        more = np.cumsum(ordered, axis=1) - ordered < self.coverage * chance.sum(axis=1, keepdims=True)
        more |= np.cumsum(held, axis=1) - held <= self.k
        visited = np.zeros(chance.shape, bool)
        np.put_along_axis(visited, order, more, axis=1)
        return visited[:, of_vector.ravel()]

    def nearest(self, queries: np.ndarray, vectors: np.ndarray, k: int, at_once: int = 128) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the rows of its k nearest visited vectors, with all that tie with the last, and their distances."""
        for first in range(0, len(queries), at_once):
            some = queries[first : first + at_once]
            found, steps = np.zeros((len(some), len(vectors)), bool), self.steps(some)
            for table in range(len(self.lines)):
                found |= self.visits(table, some, steps, vectors)
            for query, mask in zip(some, found, strict=True):
                rows = np.flatnonzero(mask)
                distance = np.sqrt(((vectors[rows] - query) ** 2).sum(axis=1))
                if len(rows) > k:
                    close = distance <= np.partition(distance, k - 1)[k - 1]
                    rows, distance = rows[close], distance[close]
                yield rows, distance


def _normal_cdf(x: np.ndarray) -> np.ndarray:
    """The normal distribution function, to within 0.0002: a logistic curve with a cubic term."""
    return 1 / (1 + np.exp(-np.clip(1.5976 * x + 0.07056 * x**3, -700, 700)))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 10, *, id_col: str = "vec_id", vector_col: str = "embedding",
    tables: int = 5, lines: int = 8, coverage: float = 0.75, sample_rows: int = 4000, block_rows: int = 8192, query_rows: int = 1024,
) -> DataFrame:
    """The ``k`` nearest vectors found for each row for which the condition ``is_query`` holds.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and ``score``, the
    Euclidean distance, by distance and then id; a query's own id is left out.
    Only where there are fewer than ``k`` other vectors does a query get fewer rows.
    Distances are exact, but a neighbour in a bucket that no table visits is
    missed: ``coverage`` is the chance to find one that each table aims at.

    Null or zero vectors, those with a null or non-finite component, and those
    of another length than most take no part, nor do rows without an id. Rows
    equal in id and vector count once. The tables are scaled on about
    ``sample_rows`` vectors; every vector is indexed.
    """
    shared_dir(vectors.sparkSession)
    v = F.col("v")
    usable = (v.isNotNull() & F.col("id").isNotNull() & F.exists("v", lambda x: x != 0)
              & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .where(usable).withColumn("key", F.concat_ws(":", F.xxhash64("v"), F.xxhash64("v", F.lit(1)))))
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    shape = "query_id long, rank int, {} long, score double".format(id_col)
    if length is None:
        return vectors.sparkSession.createDataFrame([], shape)
    rows = rows.where(F.size("v") == length["n"])

    # The k + 1 smallest ids of equal vectors are all that one query can need.
    by_id = Window.partitionBy("key").orderBy("id")
    first = rows.withColumn("nth", F.dense_rank().over(by_id)).where(F.col("nth") <= k + 1).dropDuplicates(["key", "id"]).checkpoint()
    distinct = first.where("nth = 1").select("key", "v")
    asking = rows.where("asks").select(F.col("id").alias("query_id"), "key", "v").dropDuplicates(["query_id", "key"])
    asked = asking.dropDuplicates(["key"]).select(F.col("key").alias("query_key"), "v")
    sample = bounded_sample(distinct, "key", sample_rows).select("v").toPandas()
    hashing = HashTables.fit(np.stack([np.asarray(x) for x in sample["v"]]), k, tables, lines, coverage)

    blocks, chunks = max(1, math.ceil(distinct.count() / block_rows)), max(1, math.ceil(asked.count() / query_rows))
    index = (distinct.withColumn("block", F.pmod(F.hash("key"), F.lit(blocks)))
             .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    queries = (asked.withColumn("chunk", F.pmod(F.hash("query_key"), F.lit(chunks)))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        at, of, score = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if len(left) and len(right):
            for i, (found, distance) in enumerate(hashing.nearest(_matrix(left["v"]), _matrix(right["v"]), k + 1)):
                at.append(np.full(len(found), i))
                of.append(found)
                score.append(distance)
        return pa.table({"query_key": left["query_key"].take(pa.array(np.concatenate(at))),
                         "key": right["key"].take(pa.array(np.concatenate(of))), "score": np.concatenate(score)})

    found = (queries.groupBy("block", "chunk").cogroup(index.groupBy("block", "chunk"))
             .applyInArrow(search, "query_key string, key string, score double"))
    best = found.withColumn("near", F.rank().over(Window.partitionBy("query_key").orderBy("score"))).where(F.col("near") <= k + 1)
    candidates = (asking.drop("v").withColumnRenamed("key", "query_key").join(best, "query_key")
                  .join(first.select("key", "id"), "key").where("id != query_id"))
    ranked = candidates.dropDuplicates(["query_id", "id", "score"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")

"""Connected components of a link table, by rounds of joins.

Neither links nor components ever leave the executors; each round's links are
checkpointed to the session's shared folder, so lost executors cost one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def compact(df: DataFrame, rows: int = 250_000) -> DataFrame:
    """``df``, checkpointed, in partitions of about ``rows`` rows.

    The tables of later rounds are small. Left in as many partitions as the
    first shuffle had, each round would write a great many tiny files.
    """
    saved = df.checkpoint()
    return saved.coalesce(max(1, math.ceil(saved.count() / rows)))


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links``, a table of two id columns.

    Returns ``node`` and ``component``, the smallest id reachable. Links may
    repeat and go either way. Rows with a null, or that join a node with itself,
    are ignored; no links give no rows.

    Each round turns every node's larger neighbours, then its smaller ones,
    to the smallest node it knows of. That keeps components whole and ends in
    stars around their smallest nodes, after a number of rounds that grows
    with the logarithm of a component's size.
    """
    shared_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = links.where(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    edges = compact(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        larger = (edges.select(F.col("other").alias("node"), F.col("node").alias("far")).join(lowest, "node")
                  .select(F.col("far").alias("node"), F.col("low").alias("other")).distinct())
        lowest = larger.groupBy("node").agg(F.min("other").alias("low"))
        smaller = larger.join(lowest, "node")
        after = compact(smaller.select("node", F.col("low").alias("other"))
                        .unionByName(smaller.where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other")))
                        .distinct())
        roots = after.select(F.col("other").alias("node")).distinct()
        repeated = after.groupBy("node").count().where("count > 1").select("node")
        if after.join(roots, "node", "left_semi").unionByName(after.join(repeated, "node", "left_semi")).isEmpty():
            nodes = after.select("node", F.col("other").alias("component"))
            return nodes.unionByName(roots.select("node", F.col("node").alias("component"))).where("node is not null")
        edges = after

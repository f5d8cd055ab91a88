"""A Merkle manifest: one hash for a dataset, and for each row a short proof that it is part of it.

Rows are the leaves of one tree for each group (a language, say), and the groups'
roots are the leaves of a last one. The leaves of a tree are dealt to aligned parts,
each of which hashes its own subtree. The parts then trade roots as in a butterfly
network: in each round, the ``fanout`` parts that stand at the same place of
neighbouring blocks tell each other their blocks' hashes. Each of them works out the
block above and notes its siblings. After the last round every part knows the root
and the upper half of its rows' proofs, so nothing has to be handed down again.

Digests are lower-case hexadecimal SHA-256, and are hashed as that text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import ordered_chunks

STEP = "struct<before: string, after: string>"


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, ``:`` and its text, or ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def _parents(nodes: Column, fanout: int) -> Column:
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / fanout).cast("int") - 1)
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * fanout + 1, F.lit(fanout)), ""), 256))


def _siblings(nodes: Column, at: Column, fanout: int) -> Column:
    """The digests before and after place ``at`` in its run."""
    place = at % fanout
    return F.struct(F.array_join(F.slice(nodes, at - place + 1, place), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, fanout - 1 - place), "").alias("after"))


def exchange_roots(parts: DataFrame, fanout: int) -> DataFrame:
    """The root of each part's tree, and the proof that leads there from the part's own ``node``.

    ``parts`` has ``tree``, ``part`` (from 0 in each tree), ``parts`` (their number) and ``node``.
    Returns ``tree``, ``part``, ``root`` and ``path``.
    """
    most = parts.agg(F.max("parts")).first()[0] or 1
    now = parts.select("tree", "part", "parts", "node", F.array().cast(f"array<{STEP}>").alias("path"))
    span = 1
    while span < most:
        # Blocks of ``span`` parts know their own hash; a tree of one block is done.
        block, place, busy = F.floor(F.col("part") / span), F.col("part") % span, F.col("parts") > span
        # The last block may lack parts: those that it has stand in for them.
        own = F.least(F.lit(span), F.col("parts") - block * span)
        seats = F.sequence(place, F.when(busy, F.lit(span - 1)).otherwise(place), own)
        met = F.array_sort(F.collect_list(F.struct("block", "node")).over(Window.partitionBy("tree", F.floor(F.col("block") / fanout), "seat"))).node
        sent = now.withColumns({"block": block, "place": place, "seat": F.explode(seats)}).withColumn("met", met).where("seat = place")
        now = sent.select("tree", "part", "parts",
                          F.when(busy, F.sha2(F.array_join("met", ""), 256)).otherwise(F.col("node")).alias("node"),
                          F.when(busy, F.concat("path", F.array(_siblings(F.col("met"), (F.col("block") % fanout).cast("int"), fanout)))).otherwise(F.col("path")).alias("path"))
        span *= fanout
    return now.select("tree", "part", F.col("node").alias("root"), "path")


def merkle_manifest(rows: DataFrame, leaf: Column, *, id_col: str = "doc_id", group_col: str = "lang", carry: Sequence[str] = (),
                    fanout: int = 8, part_levels: int = 3) -> DataFrame:
    """For each row its ``leaf``, its group's ``subroot``, the ``root`` of all and its ``proof``.

    Returns the id, the ``carry`` columns of ``rows`` and these four; ``proof`` lists for
    each level, from the leaf up, the digests ``before`` and ``after`` the row's own in its run.

    In each group, leaves are in the order of their ids, then digests. While there
    are several nodes, every ``fanout`` neighbours (the last run may have fewer, even one)
    make one node above. The groups' roots, in the order of the groups, do the same.
    Null groups and null ids are values like any other and come first. Equal rows are leaves of their own.
    No rows give no rows.
    """
    leaves = ordered_chunks(rows.select(F.col(group_col).alias("group"), F.col(id_col).alias("id"), leaf.alias("leaf"),
                                        F.struct(F.lit(0).alias("_"), *carry).alias("carried")), ["group", "id", "leaf"])
    # One line for each group and chunk gives every row its tree and its place there.
    in_tree = Window.partitionBy("group").orderBy("_chunk")
    lines = leaves.groupBy("group", "_chunk").agg(F.count("*").alias("n")).select(
        F.col("group").alias("_group"), F.col("_chunk").alias("_of"), (F.sum("n").over(in_tree) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("group")).alias("leaves"), (F.dense_rank().over(Window.orderBy("group")) - 1).cast("long").alias("tree"))
    placed = leaves.join(lines, (F.col("_chunk") == F.col("_of")) & F.col("group").eqNullSafe(F.col("_group")))
    place = F.row_number().over(Window.partitionBy("_chunk", "group").orderBy("id", "leaf")) - 1 + F.col("before")
    size = fanout**part_levels
    parts = (placed.withColumn("place", place).groupBy("tree", F.floor(F.col("place") / size).alias("part"))
             .agg(F.array_sort(F.collect_list(F.struct("place", "leaf", "id", "carried"))).alias("rows"), F.ceil(F.first("leaves") / size).alias("parts"))
             .withColumn("level_0", F.col("rows.leaf")))
    for i in range(part_levels):
        nodes = F.col(f"level_{i}")
        parts = parts.withColumn(f"level_{i + 1}", F.when((F.col("parts") > 1) | (F.size(nodes) > 1), _parents(nodes, fanout)))
        parts = parts.withColumn(f"level_{i + 1}", F.coalesce(f"level_{i + 1}", nodes)).withColumn(f"climbs_{i}", (F.col("parts") > 1) | (F.size(nodes) > 1))
    parts = parts.checkpoint()

    upper = exchange_roots(parts.select("tree", "part", "parts", F.col(f"level_{part_levels}")[0].alias("node")), fanout).checkpoint()
    trees = upper.where("part = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("part"), F.col("root").alias("node"))
    trees = trees.withColumn("parts", F.count("*").over(Window.partitionBy("tree")))
    top = exchange_roots(trees, fanout).select(F.col("part").alias("tree"), F.col("root").alias("top_root"), F.col("path").alias("top_path"))

    def proof(at: Column) -> Column:
        steps = [F.when(F.col(f"climbs_{i}"), _siblings(F.col(f"level_{i}"), F.floor(at / fanout**i).cast("int"), fanout)) for i in range(part_levels)]
        return F.concat(F.array_compact(F.array(*steps)), F.col("path"), F.col("top_path"))

    proven = F.transform("rows", lambda row, at: F.struct(row.id.alias("id"), row.carried.alias("carried"), row.leaf.alias("leaf"), proof(at).alias("proof")))
    return (parts.join(upper, ["tree", "part"]).join(top, "tree")
            .select(F.col("root").alias("subroot"), F.col("top_root").alias("root"), F.explode(proven).alias("row"))
            .select(F.col("row.id").alias(id_col), *(F.col("row.carried")[c].alias(c) for c in carry), "row.leaf", "subroot", "root", "row.proof"))

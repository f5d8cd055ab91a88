"""Links between word-shingle sets: which pairs to compare, and the comparison.

Operators give every set some keys, such that sets which overlap enough share a
key. Comparing all sets of a key with each other would cost the square of a large
group of copies. So a key's sets are first compared with one centre only, the set
that shares most keys with others. That joins most of what belongs together.
Then only sets of one key that are still in different components are compared,
and of these only such whose rarest shingles leave room for enough overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.llm.components import compact, connected_components
from marketlens.llm.text_arrays import shingle_sets

#: Counters for how common shingles are. More of them tell rare shingles apart in larger corpora.
SLOTS = 1 << 20

#: Tables of up to so many short rows may be sent to every task.
SMALL_ROWS = 500_000

#: A hot key's sets are dealt to parts of about this size.
PART_ROWS = 2000


def shingle_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each slot are, from 0 (rare) to 255, over all ``texts``.

    A shingle's slot is the remainder of its hash. The counters have a fixed size
    however many shingles there are; slots of several shingles count them together.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for own in shingle_sets(batch["text"], words):
                total[(own % np.uint64(SLOTS)).astype(np.int64)] += 1
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots])], ["slot", "n"])

    counted = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    ranks = np.zeros(SLOTS, np.uint8)
    ranks[counted["slot"].to_numpy()] = np.minimum(255, np.log2(counted["n"].to_numpy()) * 6)
    return ranks


def rarest_first(own: np.ndarray, ranks: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``n`` rarest shingles of a set, in an order that all sets share, and their ranks."""
    rank = ranks[(own % np.uint64(SLOTS)).astype(np.int64)]
    order = np.lexsort((own, rank))[:n]
    return own[order], rank[order]


def enough(n: Column, m: Column, percent: int) -> Column:
    """The smallest overlap at which sets of these sizes are linked."""
    return F.ceil((n + m) * percent / F.lit(100 + percent))


def shared_keys(members: DataFrame) -> DataFrame:
    """The rows of ``members`` (``key``, ``id``, ...) whose key has others too, with ``size``, the number of its rows."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").checkpoint()
    if sizes.count() <= SMALL_ROWS:
        sizes = F.broadcast(sizes)
    return compact(members.join(sizes, "key"))


def star_pairs(shared: DataFrame, percent: int) -> DataFrame:
    """Each key's sets paired with the key's centre: ``a`` (the centre), ``b`` and ``part``.

    ``shared`` has ``key``, its ``size``, ``id`` and the set size ``n``.
    """
    popular = shared.groupBy("id").agg(F.sum("size").alias("popularity"))
    centres = (shared.join(popular, "id").groupBy("key", "size")
               .agg(F.max_by(F.struct("id", "n"), F.struct("popularity", "n", "id")).alias("centre")))
    parts = F.floor(F.col("size") / PART_ROWS)
    everywhere = centres.select("key", "centre", F.explode(F.sequence(F.lit(0).cast("long"), parts)).alias("part"))
    part = F.pmod(F.xxhash64("id"), parts + 1).alias("part")
    return (shared.select("key", "id", "n", part).join(everywhere, ["key", "part"])
            .where((F.col("id") != F.col("centre.id")) & (enough(F.col("n"), F.col("centre.n"), percent) <= F.least("n", "centre.n")))
            .select(F.col("centre.id").alias("a"), F.col("id").alias("b"), "part").groupBy("a", "b").agg(F.min("part").alias("part")))


def cross_pairs(members: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a key, lie in different components, and can still overlap enough: ``a``, ``b`` and ``part``.

    ``members`` has ``key``, ``id``, ``n`` and ``pos``: how many of the set's
    shingles come before the key's in the common order. ``labels`` gives the
    components so far (``node``, ``component``).
    """
    current = (members.join(labels, members.id == labels.node, "left")
               .select("key", "id", "n", "pos", F.coalesce("component", "id").alias("label")))
    by_label = current.groupBy("key", "label").agg(F.count("*").alias("size"))
    # The largest component of a key is never compared with itself.
    lists = (by_label.groupBy("key").agg(F.max(F.struct("size", "label")).alias("most"), F.sum("size").alias("total"))
             .where("total > most.size").select("key", F.col("most.label").alias("main"), F.floor(F.col("total") / PART_ROWS).alias("parts")))
    listed = compact(current.join(lists, "key"))
    asking = listed.where("label != main").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts") + 1))
    other = listed.select("key", F.explode(F.sequence(F.lit(0).cast("long"), "parts")).alias("part"),
                          *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "pos", "label")))
    need = enough(F.col("n"), F.col("n_2"), percent)
    fits = (F.col("pos") <= F.col("n") - need) & (F.col("pos_2") <= F.col("n_2") - need)
    once = (F.col("label_2") == F.col("main")) | (F.col("id") < F.col("id_2"))
    return (asking.join(other, ["key", "part"]).where((F.col("label") != F.col("label_2")) & once & fits)
            .select(F.greatest("id", "id_2").alias("b"), F.least("id", "id_2").alias("a"), "part").groupBy("a", "b").agg(F.min("part").alias("part")))


def linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``, ``part``) whose full shingle sets overlap by ``percent`` or more of their union.

    Texts are sent instead of sets, since they take less room. ``part`` splits the pairs of a much-used ``a``.
    """
    left = pairs.select("a", "part").distinct().join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(left, ["a", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Rows of one a mostly follow each other: its set is built once for all of them.
            ids = batch["a"].to_numpy(zero_copy_only=False)
            text = batch["text_a"].dictionary_encode().indices.to_numpy()
            fresh = np.append(True, (ids[1:] != ids[:-1]) | (text[1:] != text[:-1])) if len(ids) else np.zeros(0, bool)
            centres = shingle_sets(batch["text_a"].take(pa.array(np.flatnonzero(fresh))), words)
            keep = np.zeros(len(ids), bool)
            for i, own in enumerate(shingle_sets(batch["text_b"], words)):
                if fresh[i]:
                    centre = next(centres)
                if len(own) and len(centre):
                    at = np.minimum(np.searchsorted(centre, own), len(centre) - 1)
                    common = int((centre[at] == own).sum())
                    keep[i] = common * 100 >= (len(own) + len(centre) - common) * percent
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    kind = pairs.schema["a"].dataType
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, StructType().add("a", kind).add("b", kind))


def joined(links: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Components (``node``, ``component``) over ``links`` and the components so far."""
    if labels is not None:
        links = links.unionByName(labels.select(F.col("node").alias("a"), F.col("component").alias("b")))
    return compact(connected_components(links.select("a", "b")))

"""An exact join of documents by the Jaccard similarity of their word n-grams.

Two sets that overlap enough share several of their rarest n-grams. How these are
looked for depends on the size of the sets:

* A small set enumerates all pairs of its rarest n-grams. Two small sets that are
  alike have at least one such pair in common, and few others do, even where
  each n-gram alone is very common.
* A large set would have too many pairs. It scans the inverted lists of its
  single rarest n-grams, which hold all sets but those too small to match it.

The boundary between small and large is where the estimated cost is least. Unlike
hashing schemes, this misses no link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import compact
from marketlens.llm.set_links import cross_pairs, joined, linked, rarest_first, shared_keys, shingle_ranks, star_pairs
from marketlens.llm.text_arrays import mixed, shingle_sets
from marketlens.session import shared_dir

#: What one row costs to write, send and sort, in visits to an entry of an inverted list.
ROW_COST = 20

#: Sizes are counted in so many classes between a size and its double.
CLASSES_PER_DOUBLING = 8


def rare_shingles(docs: DataFrame, ranks: np.ndarray, words: int, percent: int) -> DataFrame:
    """Per document ``id``, set size ``n``, ``set_key`` (equal for equal sets), its rarest shingles ``rare`` and ``scan``.

    Those are one more than every linked set must share one of. ``scan`` is the
    estimated length of their inverted lists.
    """
    import hashlib

    # Most slots hold rare shingles only, so the median is what strangers add to a slot.
    lengths = np.maximum(1, 2 ** (np.arange(256) / 6) - 2 ** (np.median(ranks) / 6))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, rare, scan = [], [], [], []
            for own in shingle_sets(batch["text"], words):
                first, rank = rarest_first(own, ranks, len(own) - -(-len(own) * percent // 100) + 2)
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                rare.append(first.view(np.int64))
                scan.append(float(lengths[rank[:-1]].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(rare, pa.list_(pa.int64())), pa.array(scan, pa.float64())],
                ["id", "n", "set_key", "rare", "scan"])

    return docs.mapInArrow(sign, f"id {docs.schema['id'].dataType.simpleString()}, n long, set_key binary, rare array<long>, scan double")


def cheapest_boundary(sets: DataFrame, percent: int) -> int:
    """The set size from which scanning inverted lists costs less than enumerating pairs."""
    rows = F.size("rare").cast("double")
    by_class = (sets.groupBy(F.floor(F.log2("n") * CLASSES_PER_DOUBLING).alias("class"))
                .agg(F.max("n").alias("n"), F.sum(rows * (rows - 1) / 2).alias("pairs"), F.sum(rows - 1).alias("singles"), F.sum("scan").alias("scan"))
                .orderBy("class").toPandas())
    if not len(by_class):
        return 0
    edges = np.append(0, by_class["n"].to_numpy() + 1)
    sizes, pairs, singles, scan = (by_class[c].to_numpy(np.float64) for c in ("n", "pairs", "singles", "scan"))
    cost = [ROW_COST * (pairs[sizes < x].sum() + singles[sizes * 100 >= x * percent].sum()) + scan[sizes >= x].sum() for x in edges]
    return int(edges[int(np.argmin(cost))])


def join_keys(sets: DataFrame, boundary: int, percent: int) -> DataFrame:
    """The keys under which sets meet: ``key``, ``id``, ``n`` and ``pos``, the place of the n-gram in the common order.

    For a pair of n-grams it is the place of the second, less one: so many may
    be missing before it.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, keys, place = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for i, (n, rare) in enumerate(zip(batch["n"].to_numpy(), batch["rare"], strict=True)):
                own = rare.values.to_numpy().view(np.uint64)
                if n < boundary:
                    first, second = np.triu_indices(len(own), 1)
                    keys.append(mixed(own[first] * np.uint64(3) + mixed(own[second])))
                    place.append(second - 1)
                    at.append(np.full(len(first), i))
                if n * 100 >= boundary * percent:
                    keys.append(own[:-1] if len(own) > 1 else own)
                    place.append(np.arange(len(keys[-1])))
                    at.append(np.full(len(keys[-1]), i))
            owner = pa.array(np.concatenate(at))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), batch["id"].take(owner), batch["n"].take(owner).cast(pa.int32()),
                 pa.array(np.concatenate(place).astype(np.int32))], ["key", "id", "n", "pos"])

    kind = sets.schema["id"].dataType.simpleString()
    return sets.select("id", "n", "rare").mapInArrow(spread, f"key long, id {kind}, n int, pos int")


def similar_documents(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80, boundary: int | None = None,
) -> DataFrame:
    """Group documents whose sets of ``words``-word n-grams overlap by ``percent`` or more of their union.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its set,
    with A-Z read as a-z) and ``component_id`` (the smallest id reachable over
    links). Sets below the size ``boundary`` enumerate pairs; by default it is
    chosen by cost, and it never changes the result.

    A null text or one without words has an empty set and no links. A text of
    fewer than ``words`` words is one n-gram. Equal sets count as one, however many
    there are. Rows that share an id count as one document: what one of them is
    linked with, all are. A null id has no component. Other columns are ignored.
    At 50 percent or less, all sets scan lists.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = rare_shingles(texts, shingle_ranks(texts, words), words, percent).checkpoint()
    known = signed.where("set_key is not null and id is not null")
    classes = known.groupBy("set_key").agg(F.min("id").alias("first_id"))
    # Read several times below: stored once, the lists of shingles are not shuffled again each time.
    sets = known.join(classes.withColumnRenamed("first_id", "id"), ["set_key", "id"], "left_semi").select("id", "n", "rare", "scan").checkpoint()
    if percent <= 50:
        # Sets can then be linked by a single n-gram, which makes no pair.
        boundary = 0
    elif boundary is None:
        boundary = cheapest_boundary(sets, percent)

    members = shared_keys(join_keys(sets, boundary, percent))
    labels = joined(linked(compact(star_pairs(members, percent)), texts, words, percent))
    labels = joined(linked(compact(cross_pairs(members, labels, percent)), texts, words, percent), labels)

    found = signed.select("id", "n", "set_key").join(classes, "set_key", "left").join(labels, F.col("first_id") == F.col("node"), "left")
    return found.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "first_id", "id").alias("component_id"))

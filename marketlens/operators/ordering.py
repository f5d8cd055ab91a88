"""Ordered work without hot groups.

Operators that need each row's predecessor or a running maximum (sessions,
journeys, lateness) must order rows within a key, and one key may hold a
large share of all rows. ``ordered_chunks`` splits the rows, in the order
that matters, into contiguous runs of even size with a range repartition;
an operator then works inside (key, chunk) windows and links neighbouring
chunks over one summary row per chunk. No task ever holds more than about
one chunk of rows, however the rows are spread over keys or time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir


def ordered_chunks(df: DataFrame, order: Sequence[str | Column], chunks: int | None = None) -> DataFrame:
    """``df`` with ``_chunk``: the index of the contiguous run of ``order``
    that each row falls in. Runs are cut at sampled range bounds, so they
    hold similar numbers of rows; equal ``order`` values share a run.

    The chunk index comes from the physical partition, so the result is
    checkpointed to the shared checkpoint folder right away: every later
    use (operators read it more than once) then sees the same chunks, and a
    lost executor is recovered from the checkpoint rather than by sampling
    the bounds again. ``chunks`` defaults to the larger of
    ``spark.sql.shuffle.partitions`` and the number of input files, which grows
    with the input, so chunks stay about one file in size.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = chunks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), len(df.inputFiles()))
    chunked = df.repartitionByRange(n, *order).withColumn("_chunk", F.spark_partition_id())
    return chunked.checkpoint(eager=True)


def numbered_rows(df: DataFrame, order: Sequence[str | Column], name: str) -> DataFrame:
    """``df`` with ``name``: each row's number, from 1, in ``order``.

    Rows are numbered within even chunks; only one row per chunk is ever put in
    order in a single task.
    """
    chunked = ordered_chunks(df, order)
    before = F.sum("_n").over(Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    offsets = chunked.groupBy("_chunk").agg(F.count(F.lit(1)).alias("_n")).select("_chunk", before.alias("_before"))
    within = F.row_number().over(Window.partitionBy("_chunk").orderBy(*order))
    return chunked.withColumn("_row", within).join(offsets, "_chunk").withColumn(name, F.col("_row") + F.col("_before")).drop("_chunk", "_row", "_before")


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Sequence[str], name: str) -> DataFrame:
    """``df`` with ``name``: the ``value`` columns, as a struct, of the row before in
    ``order`` among those of equal ``keys``; NULL for the first one.

    A key's rows are ordered within even chunks, and one row per key and chunk
    links each chunk to the one before.
    """
    chunked = ordered_chunks(df, [*keys, *order])
    own = F.struct(*value)
    last = chunked.groupBy(*keys, "_chunk").agg(F.max_by(own, F.struct(*order)).alias("_last"))
    before = last.select(*keys, "_chunk", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_before"))
    within = F.lag(own).over(Window.partitionBy(*keys, "_chunk").orderBy(*order))
    return (chunked.withColumn("_within", within).join(before, [*keys, "_chunk"])
            .withColumn(name, F.coalesce("_within", "_before")).drop("_chunk", "_within", "_before"))


def with_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: Sequence[str] = (), largest: Sequence[str] = ()) -> DataFrame:
    """``df`` with the columns ``sums`` summed up, and those of ``largest`` replaced by the
    largest value so far, over the rows of equal ``keys`` up to each one in ``order``.

    Null values are skipped; there is no result before the first other one. Rows
    are ordered within even chunks, to which one row per key and chunk carries what
    came before, so no task holds all rows of a hot key. No key may be null.
    """
    chunked = ordered_chunks(df, [*keys, *order])
    totals = chunked.groupBy(*keys, "_chunk").agg(*[F.sum(c).alias(c) for c in sums], *[F.max(c).alias(c) for c in largest])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_chunk", *[F.sum(c).over(earlier).alias(f"_{c}") for c in sums], *[F.max(c).over(earlier).alias(f"_{c}") for c in largest])
    so_far = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = chunked.withColumns({c: F.sum(c).over(so_far) for c in sums} | {c: F.max(c).over(so_far) for c in largest}).join(carried, [*keys, "_chunk"])
    total = {c: F.coalesce(F.col(c) + F.col(f"_{c}"), F.col(c), F.col(f"_{c}")) for c in sums}
    return within.withColumns(total | {c: F.greatest(c, f"_{c}") for c in largest}).select(*df.columns)


def lookup(df: DataFrame, dim: DataFrame, key: str, spread_by: Sequence[str]) -> DataFrame:
    """Left join for a ``key`` that many rows of ``df`` lack.

    Rows without a key match nothing, yet a plain join would send them all to
    one task; here a hash of ``spread_by`` spreads them.
    """
    spare = F.when(F.col(key).isNull(), F.pmod(F.xxhash64(*spread_by), F.lit(1 << 20))).otherwise(F.lit(-1))
    return df.withColumn("_spare", spare).join(dim.withColumn("_spare", F.lit(-1).cast("bigint")), [key, "_spare"], "left").drop("_spare")


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], salts: int = 32,
                spread_by: Sequence[str] | None = None) -> DataFrame:
    """Inner equi-join for keys with few distinct values, where one value may
    carry a large share of ``big``.

    ``big`` rows get a salt from a hash of ``spread_by`` (default: all its
    columns) and ``small`` rows are repeated once per salt, so a hot key's
    rows are spread over ``salts`` tasks instead of one. ``small`` should be
    the side with a few rows per key: it grows ``salts`` times.
    """
    spread = list(spread_by) if spread_by else big.columns
    salted = big.withColumn("_salt", F.pmod(F.xxhash64(*spread), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(copies, [*keys, "_salt"]).drop("_salt")

"""Incremental polling of a store table into JSON change events.

Each run reads the rows whose change time falls in the ``lookback`` before
``as_of`` (a range filter that reaches the Parquet scan), drops changes already
sent by earlier runs (an anti join, by key and change time, against what the
outbox holds of the same period), and appends the rest as JSON events. So
overlapping polls never send a change twice, and a row changed again is sent
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.timeframe import Instant, instant
from marketlens.sources.sinks import read_or_empty


def poll_increment(table: DataFrame, ts_col: str, key_col: str, as_of: Instant, lookback_minutes: int = 2,
                   sent: DataFrame | None = None, source: str = "") -> DataFrame:
    """Unsent rows changed in ``[as_of - lookback, as_of]`` as JSON events."""
    at = instant(as_of)
    start = at - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(lookback_minutes))
    recent = table.filter((F.col(ts_col) >= start) & (F.col(ts_col) <= at))
    if sent is not None:
        known = sent.filter(F.col("changed_at") >= start).select(F.col("key").alias(key_col), F.col("changed_at").alias(ts_col))
        recent = recent.join(known, [key_col, ts_col], "left_anti")
    return recent.select(
        F.lit(source).alias("source"),
        F.col(key_col).cast("bigint").alias("key"),
        F.col(ts_col).alias("changed_at"),
        at.alias("polled_at"),
        F.to_json(F.struct(*[F.col(c) for c in table.columns])).alias("payload"),
    )


EVENTS = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("key", T.LongType()),
    T.StructField("changed_at", T.TimestampType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def read_outbox(spark, outbox: str) -> DataFrame:
    """Every event emitted so far."""
    return spark.read.schema(EVENTS).parquet(outbox)


def run_poll(table: DataFrame, ts_col: str, key_col: str, as_of: Instant, outbox: str, source: str,
             lookback_minutes: int = 2) -> None:
    """One poll: append the new events to the outbox at ``outbox``. The
    outbox is also the record of sent keys, so one append is the whole
    commit of a poll."""
    spark = table.sparkSession
    sent = read_or_empty(spark, outbox, EVENTS).filter(F.col("source") == source)
    events = poll_increment(table, ts_col, key_col, as_of, lookback_minutes, sent, source)
    events.write.mode("append").parquet(outbox)

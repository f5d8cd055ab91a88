"""Expiring metric snapshots: a keyed, versioned table of JSON values.

A live-metrics job turns each micro-batch's metric rows into snapshot rows
``(job, batch_id, metric_key, value_json, window_start, written_at,
expires_at)``, so an empty batch leaves older snapshots in place. Of the
snapshots that have not expired, readers are served each key's newest window
and, of that, the newest write.

The store is partitioned by the hour in which snapshots expire. A reader opens
only the folders of hours that live snapshots can be in, however many months
of snapshots lie beside them, and all of a past hour's folder has expired.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.money import TOTAL
from marketlens.functions.timeframe import Instant, instant
from marketlens.sources.sinks import read_or_empty, table_exists, write_partitioned

SNAPSHOT = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("metric_key", T.StringType()),
    T.StructField("value_json", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("expires_at", T.TimestampType()),
])

EXPIRY_HOUR = "expires_hour"
PARTITIONS = (EXPIRY_HOUR, "job", "batch_id")
CDC_TTL_SECONDS = 300
WINDOW_TTL_SECONDS = 3600
CDC_TRANSACTIONS_KEY = "cdc_spark_metrics:transactions"
CDC_PRODUCTS_KEY = "cdc_spark_metrics:products"
WINDOW_TRANSACTIONS_KEY = "metrics:transactions"
WINDOW_PRODUCTS_PREFIX = "metrics:products:"
BEHAVIOUR_PREFIX = "metrics:behavior:"


def _zero_money(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Value columns with NULL money shown as 0 (numbers only)."""
    out = []
    for name in columns:
        dtype = df.schema[name].dataType
        if isinstance(dtype, (T.DecimalType, T.DoubleType, T.FloatType)):
            out.append(F.coalesce(F.col(name), F.lit(0).cast(dtype)).alias(name))
        else:
            out.append(F.col(name))
    return out


def snapshot_rows(metrics: DataFrame, key: Column, values: Sequence[str], job: str, batch_id: int,
                  written_at: Instant, ttl_seconds: int, window_start: Column | None = None) -> DataFrame:
    """One snapshot row per metric row: ``key`` names it and ``values`` (plus
    ``timestamp`` and ``batch_id``) become its JSON value."""
    at = instant(written_at)
    body = F.struct(
        *_zero_money(metrics, values),
        F.date_format(at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("timestamp"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
    )
    return metrics.select(
        F.lit(job).alias("job"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        key.alias("metric_key"),
        F.to_json(body).alias("value_json"),
        (window_start if window_start is not None else at).alias("window_start"),
        at.alias("written_at"),
        (at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))).alias("expires_at"),
    )


def list_snapshot(metrics: DataFrame, key: str, values: Sequence[str], job: str, batch_id: int,
                  written_at: Instant, ttl_seconds: int) -> DataFrame:
    """One snapshot row holding all metric rows as a JSON array (for example
    the per-batch category list). Nothing when ``metrics`` is empty."""
    at = instant(written_at)
    folded = metrics.agg(
        F.count(F.lit(1)).alias("_n"),
        F.to_json(F.sort_array(F.collect_list(F.struct(*_zero_money(metrics, values))))).alias("value_json"),
    ).filter(F.col("_n") > 0)
    return folded.select(
        F.lit(job).alias("job"),
        F.lit(batch_id).cast("bigint").alias("batch_id"),
        F.lit(key).alias("metric_key"),
        "value_json",
        at.alias("window_start"),
        at.alias("written_at"),
        (at + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(ttl_seconds))).alias("expires_at"),
    )


def newest_windows(rows: DataFrame) -> DataFrame:
    """Only the row of the newest window of each key, which is all that readers are served."""
    rest = [f.name for f in SNAPSHOT.fields if f.name != "metric_key"]
    newest = rows.groupBy("metric_key").agg(F.max_by(F.struct(*rest), "window_start").alias("_row"))
    return newest.select("metric_key", "_row.*")


def _by_expiry(rows: DataFrame) -> DataFrame:
    """Snapshot rows with the hour, counted from 1970, in which they expire."""
    return rows.select(*SNAPSHOT.names, F.floor(F.unix_seconds("expires_at") / 3600).alias(EXPIRY_HOUR))


def _last_written(stored: DataFrame) -> DataFrame:
    """Each snapshot once: a batch replayed in a later hour leaves its first rows where they are."""
    key = ["job", "batch_id", "metric_key", "window_start"]
    rest = [c for c in SNAPSHOT.names if c not in key]
    last = stored.groupBy(*key).agg(F.max_by(F.struct(*rest), "written_at").alias("_row"))
    return last.select(*key, "_row.*").select(*SNAPSHOT.names)


def publish_metrics(rows: DataFrame, target: str) -> None:
    """Add a batch's snapshot rows to the store at ``target``; publishing the
    batch again replaces them and leaves every other batch alone."""
    write_partitioned(_by_expiry(rows), target, PARTITIONS, replace_partitions=True)


def read_snapshots(spark: SparkSession, target: str) -> DataFrame:
    """All snapshots at ``target``, expired ones too (no rows before the first publish)."""
    return _last_written(read_or_empty(spark, target, SNAPSHOT))


def read_live_snapshots(spark: SparkSession, target: str, as_of: str | dt.datetime,
                        longest_ttl_seconds: int = WINDOW_TTL_SECONDS) -> DataFrame:
    """The snapshots at ``target`` that were written by ``as_of`` (UTC) and have not expired then.

    Opens and lists only the hours in which they can expire; none may live
    longer than ``longest_ttl_seconds``.
    """
    at = dt.datetime.fromisoformat(str(as_of))
    seconds = int(at.replace(tzinfo=at.tzinfo or dt.timezone.utc).timestamp())
    hours = range(seconds // 3600, (seconds + longest_ttl_seconds) // 3600 + 1)
    folders = [f for f in (f"{target.rstrip('/')}/{EXPIRY_HOUR}={hour}" for hour in hours) if table_exists(spark, f)]
    if not folders:
        return spark.createDataFrame([], SNAPSHOT)
    stored = spark.read.schema(SNAPSHOT).option("basePath", target).parquet(*folders)
    return _last_written(stored.filter(_alive(as_of)))


def expire_snapshots(spark: SparkSession, source: str, target: str, as_of: Instant) -> DataFrame:
    """Write the snapshots at ``source`` that outlive ``as_of`` as the store's new
    version at ``target``, and return it.

    A snapshot whose ``expires_at`` has come is gone, even the newest of its
    key. The old version is left to whoever made it, so a run that fails half
    way loses nothing.
    """
    live = read_snapshots(spark, source).filter(F.col("expires_at") > instant(as_of))
    write_partitioned(_by_expiry(live), target, PARTITIONS, "errorifexists")
    return read_snapshots(spark, target)


def _alive(as_of: Instant) -> Column:
    at = instant(as_of)
    return (F.col("written_at") <= at) & (F.col("expires_at") > at)


def current_metrics(snapshots: DataFrame, prefix: str, as_of: Instant) -> DataFrame:
    """The latest snapshot of every key under ``prefix`` (newest window, then
    newest write, then highest batch) of those written by ``as_of`` that have not
    expired then; ``key`` is the metric key with the prefix stripped."""
    under = snapshots.filter(F.col("metric_key").startswith(prefix) & _alive(as_of))
    latest = under.groupBy("metric_key").agg(
        F.max_by(
            F.struct("job", "batch_id", "value_json", "window_start", "written_at", "expires_at"),
            F.struct("window_start", "written_at", "batch_id", "job"),
        ).alias("s")
    )
    return latest.select(
        F.expr(f"substring(metric_key, {len(prefix) + 1})").alias("key"),
        "metric_key",
        F.col("s.job").alias("job"),
        F.col("s.batch_id").alias("batch_id"),
        F.col("s.value_json").alias("value_json"),
        F.col("s.window_start").alias("window_start"),
        F.col("s.written_at").alias("written_at"),
        F.col("s.expires_at").alias("expires_at"),
    )


TRANSACTION_VALUE = T.StructType([
    T.StructField("total_transactions", T.LongType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("total_revenue", T.DecimalType(22, 2)),
    T.StructField("avg_amount", T.DecimalType(22, 2)),
    T.StructField("avg_transaction_value", T.DoubleType()),
    T.StructField("max_transaction", T.DecimalType(22, 2)),
    T.StructField("min_transaction", T.DecimalType(22, 2)),
    T.StructField("unique_customers", T.LongType()),
    T.StructField("timestamp", T.StringType()),
])


def current_transaction_metrics(snapshots: DataFrame, as_of: Instant) -> DataFrame:
    """The live change-feed transaction snapshot, else the live windowed one
    under the change-feed names, else no row."""
    live = current_metrics(snapshots, CDC_TRANSACTIONS_KEY, as_of).filter(F.col("key") == "")
    windowed = current_metrics(snapshots, WINDOW_TRANSACTIONS_KEY, as_of).filter(F.col("key") == "")
    cdc = live.select(F.lit(1).alias("_priority"), F.lit("change_feed").alias("source"),
                      F.from_json("value_json", TRANSACTION_VALUE).alias("v"), "written_at")
    win = windowed.select(F.lit(2).alias("_priority"), F.lit("windowed").alias("source"),
                          F.from_json("value_json", TRANSACTION_VALUE).alias("v"), "written_at")
    both = cdc.unionByName(win)
    best = both.agg(F.min_by(F.struct("source", "v", "written_at"), F.col("_priority")).alias("b"))
    return best.filter(F.col("b").isNotNull()).select(
        F.col("b.source").alias("source"),
        F.coalesce(F.col("b.v.total_transactions"), F.col("b.v.transaction_count")).alias("total_transactions"),
        F.col("b.v.total_revenue").cast(TOTAL).alias("total_revenue"),
        F.coalesce(F.col("b.v.avg_amount"), F.col("b.v.avg_transaction_value").cast(TOTAL)).cast(TOTAL)
        .alias("avg_amount"),
        F.col("b.v.max_transaction").cast(TOTAL).alias("max_transaction"),
        F.col("b.v.min_transaction").cast(TOTAL).alias("min_transaction"),
        F.col("b.v.unique_customers").alias("unique_customers"),
        F.col("b.written_at").alias("written_at"),
    )


CATEGORY_VALUE = T.StructType([
    T.StructField("category", T.StringType()),
    T.StructField("product_sales", T.LongType()),
    T.StructField("category_revenue", T.DecimalType(22, 2)),
])


def current_product_metrics(snapshots: DataFrame, as_of: Instant) -> DataFrame:
    """The whole live change-feed category list, else every live windowed
    category; the two sources are never mixed."""
    cdc = current_metrics(snapshots, CDC_PRODUCTS_KEY, as_of).filter(F.col("key") == "").select(
        F.lit(1).alias("_priority"), F.lit("change_feed").alias("source"),
        F.inline(F.from_json("value_json", T.ArrayType(CATEGORY_VALUE))),
    )
    windowed = current_metrics(snapshots, WINDOW_PRODUCTS_PREFIX, as_of).select(
        F.lit(2).alias("_priority"), F.lit("windowed").alias("source"),
        F.from_json("value_json", CATEGORY_VALUE).alias("v"), F.col("key"),
    ).select(
        "_priority", "source", F.coalesce(F.col("v.category"), F.col("key")).alias("category"),
        F.col("v.product_sales").alias("product_sales"), F.col("v.category_revenue").alias("category_revenue"),
    )
    both = cdc.unionByName(windowed)
    best = both.agg(F.min("_priority").alias("_priority"))
    return both.join(best, "_priority", "left_semi").select("source", "category", "product_sales", "category_revenue")


def category_totals(snapshot_json: DataFrame, column: str = "value_json") -> DataFrame:
    """Re-sum sales and revenue per category from product snapshot lists; a
    missing category counts as ``unknown``; labels are title-cased after
    grouping."""
    items = snapshot_json.select(F.inline(F.from_json(column, T.ArrayType(CATEGORY_VALUE))))
    grouped = items.groupBy(F.coalesce(F.col("category"), F.lit("unknown")).alias("_c")).agg(
        F.sum("product_sales").alias("product_sales"),
        F.sum("category_revenue").cast(TOTAL).alias("category_revenue"),
    )
    return grouped.select(
        F.initcap("_c").alias("category"), "product_sales", "category_revenue"
    )

"""Stored summaries that answer for any period without another look at the rows.

Distinct customers are kept as one theta sketch a day, capture delays as one quantile
sketch an hour and topic. Sketches of single days or hours merge into those of longer
periods, at a fixed size and error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.changes import TRANSPORT_KEY, message_status
from marketlens.sources.sinks import write_partitioned

#: Customer sketches keep 2**14 hashes: exact up to there, then within about 2 percent.
LG_ENTRIES = 14
#: Quantile sketches of this size are within a quarter of a percentile.
QUANTILE_SIZE = 2000

DAILY_CUSTOMERS = T.StructType([
    T.StructField("events", T.LongType()),
    T.StructField("customers", T.BinaryType()),
    T.StructField("event_date", T.DateType()),
])
HOURLY_DELAYS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("hour", T.TimestampType()),
    T.StructField("messages", T.LongType()),
    T.StructField("within_second", T.LongType()),
    T.StructField("max_ms", T.DoubleType()),
    T.StructField("delays", T.BinaryType()),
    T.StructField("day", T.DateType()),
])


def store_daily_customers(log: DataFrame, path: str) -> None:
    """Write one summary for each day of ``log``, which must hold those days whole; other stored days stay as they are."""
    named = log.filter(F.col("customer_id").isNotNull()).groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"), F.theta_sketch_agg("customer_id", LG_ENTRIES).alias("customers"))
    write_partitioned(named.select(*DAILY_CUSTOMERS.names), path, ["event_date"], replace_partitions=True)


def rolling_customers(daily: DataFrame) -> DataFrame:
    """Distinct customers of each day and of the 7 and 30 days that end with it, and
    how many of the day's were also active in the 7 days before."""
    days = daily.select(F.col("event_date").alias("day"), F.col("customers").alias("today"), F.col("events").alias("own_events"))
    # Each stored day counts for itself and the 29 days after it.
    spread = daily.select("customers", F.posexplode(F.sequence("event_date", F.date_add("event_date", 29))).alias("age", "day"))

    def merged(condition):
        return F.theta_union_agg(F.when(condition, F.col("customers")), LG_ENTRIES)

    age = F.col("age")
    periods = spread.groupBy("day").agg(merged(age < 7).alias("week"), merged(age < 30).alias("month"), merged(age.between(1, 7)).alias("before"))
    found = days.join(periods, "day")
    return found.select(
        F.col("day").alias("event_date"), F.col("own_events").alias("events"), F.theta_sketch_estimate("today").alias("customers_1d"),
        F.theta_sketch_estimate("week").alias("customers_7d"), F.theta_sketch_estimate("month").alias("customers_30d"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("today", "before")), F.lit(0)).alias("returning_7d"))


def store_hourly_delays(messages: DataFrame, path: str) -> None:
    """Write one summary of capture delays for each topic and hour of ``messages``, which must hold those days whole.

    The delay is the time between a change in the store and its message. Messages
    without the time of the change are left out; redelivered ones count once.
    """
    changed_at = F.col("_msg.payload.source.ts_ms")
    timed = message_status(messages).filter(F.col("reason").isNull() & changed_at.isNotNull()).select(
        *TRANSPORT_KEY, "timestamp", ((F.unix_micros("timestamp") - changed_at * 1000) / 1000).alias("ms")).dropDuplicates(list(TRANSPORT_KEY))
    hourly = timed.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(F.col("ms") < 1000).alias("within_second"), F.max("ms").alias("max_ms"),
        F.kll_sketch_agg_double("ms", QUANTILE_SIZE).alias("delays")).withColumn("day", F.to_date("hour"))
    write_partitioned(hourly.select(*HOURLY_DELAYS.names), path, ["day"], replace_partitions=True)


def delays_by_period(hourly: DataFrame) -> DataFrame:
    """Capture delays per topic and hour, and per topic and day merged from its hours."""
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.date_trunc(p, "hour").alias("period_start")) for p in ("hour", "day")])
    merged = hourly.select("*", F.inline(periods)).groupBy("topic", "period", "period_start").agg(
        F.sum("messages").alias("messages"), F.sum("within_second").alias("within_second"), F.max("max_ms").alias("max_ms"),
        F.kll_merge_agg_double("delays", QUANTILE_SIZE).alias("delays"))
    return merged.select("topic", "period", "period_start", "messages", "within_second", "max_ms",
                         *[F.kll_sketch_get_quantile_double("delays", F.lit(p / 100)).alias(f"p{p}_ms") for p in (50, 99)])

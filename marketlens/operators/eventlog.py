"""Analytics over the warehouse event log (one row per captured change).

Every stored row counts unless an operator says otherwise: consumer
re-insertions are visible here and removed only by ``dedupe_event_log``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, mean_of
from marketlens.functions.timeframe import Instant, day, instant
from marketlens.operators.ordering import ordered_chunks
from marketlens.operators.sales import ranked

TRANSACTION, ITEM, BEHAVIOUR, CART = "transaction", "transaction_item", "user_behavior", "cart_event"

LOG_COLUMNS = (
    "id", "event_type", "timestamp", "customer_id", "customer_name", "product_id", "product_name",
    "category", "amount", "session_id", "raw_data", "processed_at", "source",
)


def _is(event_type: str) -> Column:
    return F.col("event_type") == event_type


def event_type_stats(log: DataFrame) -> DataFrame:
    """Per event type: rows, latest time and distinct customers."""
    return log.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.max("timestamp").alias("latest_event"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )


def customer_transaction_stats(log: DataFrame) -> DataFrame:
    """Transaction events per (customer id, name) as stored, NULLs grouped."""
    return log.filter(_is(TRANSACTION)).groupBy("customer_id", "customer_name").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").cast(TOTAL).alias("total_spent"),
        mean_of(F.col("amount")).alias("avg_transaction"),
        F.max("timestamp").alias("last_transaction"),
    )


def category_event_stats(log: DataFrame) -> DataFrame:
    """Events of any type per non-NULL category: rows, amount sum and mean."""
    return log.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("amount").cast(TOTAL).alias("total_amount"),
        mean_of(F.col("amount")).alias("avg_amount"),
    )


def event_overview(log: DataFrame) -> DataFrame:
    """Events, distinct customers, transaction revenue and latest time; one row."""
    return log.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.coalesce(F.sum(F.when(_is(TRANSACTION), F.col("amount"))), F.lit(0)).cast(TOTAL).alias("revenue"),
        F.max("timestamp").alias("latest_event"),
    )


def hourly_activity(log: DataFrame, as_of: Instant, hours: int = 24, keep: int = 24) -> DataFrame:
    """Event counts per UTC clock hour since ``as_of - hours``; the ``keep``
    newest hours with events."""
    recent = log.filter(F.col("timestamp") >= instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(hours)))
    per_hour = recent.groupBy(F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is(TRANSACTION)).alias("transactions"),
        F.count_if(_is(BEHAVIOUR)).alias("behavior_events"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return per_hour.orderBy(F.col("hour").desc()).limit(keep)


def event_log_summary(log: DataFrame) -> DataFrame:
    """Whole-log totals; one row."""
    return log.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is(TRANSACTION)).alias("total_transactions"),
        F.count_if(_is(BEHAVIOUR)).alias("total_behavior"),
        F.countDistinct("customer_id").alias("total_customers"),
        F.countDistinct(F.to_date("timestamp")).alias("active_days"),
        F.min("timestamp").alias("first_event"),
        F.max("timestamp").alias("last_event"),
    )


def daily_transactions(log: DataFrame) -> DataFrame:
    """Transaction events per UTC date: rows, amount sum and mean."""
    return log.filter(_is(TRANSACTION)).groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("amount").cast(TOTAL).alias("revenue"),
        mean_of(F.col("amount")).alias("avg_amount"),
    )


def customer_activity(log: DataFrame) -> DataFrame:
    """Per (customer id, name): all events, transactions and transaction spend."""
    return log.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "customer_name").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_if(_is(TRANSACTION)).alias("transactions"),
        F.coalesce(
            F.sum(F.when(_is(TRANSACTION), F.coalesce(F.col("amount"), F.lit(0)))), F.lit(0)
        ).cast(TOTAL).alias("total_spent"),
    )


def product_performance(log: DataFrame) -> DataFrame:
    """Sold-item events per (product id, name, category) as stored."""
    return log.filter(_is(ITEM)).groupBy("product_id", "product_name", "category").agg(
        F.count(F.lit(1)).alias("times_purchased"),
        F.sum("amount").cast(TOTAL).alias("revenue"),
        mean_of(F.col("amount")).alias("avg_amount"),
    )


def most_active_customers(stats: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with most transaction events."""
    order = [
        F.col("transaction_count").desc(),
        F.col("customer_id").asc_nulls_last(),
        F.col("customer_name").asc_nulls_last(),
    ]
    return ranked(
        stats, order, k,
        ["customer_id", "customer_name", "transaction_count", "total_spent", "avg_transaction", "last_transaction"],
    )


def recent_events(log: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest events."""
    return ranked(
        log, [F.col("timestamp").desc(), F.col("id").desc()], k,
        ["id", "event_type", "timestamp", "customer_name", "product_name", "category", "amount"],
    )


def recent_trend(log: DataFrame, as_of: Instant, minutes: int = 10) -> DataFrame:
    """Transaction count and revenue for each of the ``minutes`` clock minutes
    ending at ``as_of``'s minute, zeros for minutes without transactions.

    The minute grid is a ``sequence`` exploded from one row, and the
    transactions are cut to the same span and aggregated before the join, so
    both join sides have at most ``minutes`` rows.
    """
    last = F.date_trunc("minute", instant(as_of))
    first = last - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes - 1))
    grid = (
        log.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last, F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)))).alias("minute"))
    )
    in_span = log.filter(
        _is(TRANSACTION)
        & (F.col("timestamp") >= first)
        & (F.col("timestamp") < last + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(1)))
    )
    per_minute = in_span.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev")
    )
    return grid.join(F.broadcast(per_minute), "minute", "left").select(
        "minute",
        F.coalesce(F.col("_n"), F.lit(0)).alias("transactions"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )


def dedupe_event_log(log: DataFrame) -> DataFrame:
    """Drop consumer re-insertions: rows equal in every column but ``id`` and
    ``processed_at`` are one event; keep the first-processed copy (then the
    smallest id).

    Written as an aggregate (``min`` of a struct) rather than a ranking
    window, so each copy group is reduced map-side before the shuffle.
    """
    content = [c for c in LOG_COLUMNS if c not in ("id", "processed_at")]
    first = log.groupBy(*content).agg(F.min(F.struct("processed_at", "id")).alias("_first"))
    return first.select(
        F.col("_first.id").alias("id"), *content, F.col("_first.processed_at").alias("processed_at")
    ).select(*LOG_COLUMNS)


def retain_events(log: DataFrame, as_of: Instant, days: int) -> DataFrame:
    """Rows whose UTC date is on or after ``as_of``'s date minus ``days``."""
    if days <= 0:
        raise ValueError("days must be positive")
    cutoff = F.date_sub(day(as_of), days)
    return log.filter(F.col("timestamp") >= cutoff.cast("timestamp"))


# ------------------------------------------------------------------- sessions

SESSION_COLUMNS = (
    "session_id", "customer_id", "start_time", "end_time", "duration_seconds", "pages",
    "outcome", "event_count",
)


def _micros(col: Column) -> Column:
    return F.unix_micros(col)


def sessionize_events(log: DataFrame, gap_minutes: int = 30, chunks: int | None = None, keep_events: bool = False) -> DataFrame:
    """Split each customer's events into sessions at gaps longer than
    ``gap_minutes`` (a gap of exactly ``gap_minutes`` stays in the session).
    ``keep_events`` adds ``events``: each session's events with their times and ids.

    A customer may hold a large share of all events, so its events are never
    ordered in one task. Rows are cut into even, contiguous chunks of
    (customer, time, id) order; sessions are found inside each (customer,
    chunk) window, giving session pieces; the pieces are chained across chunk
    edges over slim rows (one per piece, no event lists), and the event
    lists are gathered only per finished session.
    """
    gap = int(gap_minutes) * 60 * 1_000_000
    events = log.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "id", "event_type", _micros(F.col("timestamp")).alias("_us"),
    )
    chunked = ordered_chunks(events, ["customer_id", "_us", "id"], chunks)
    in_chunk = Window.partitionBy("customer_id", "_chunk").orderBy("_us", "id")
    previous = F.lag("_us").over(in_chunk)
    flagged = chunked.withColumn(
        "_new", F.when(previous.isNull() | ((F.col("_us") - previous) > gap), 1).otherwise(0)
    ).withColumn("_piece", F.sum("_new").over(in_chunk.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = flagged.groupBy("customer_id", "_chunk", "_piece").agg(
        F.min(F.struct("_us", "id")).alias("_first"),
        F.max(F.struct("_us", "id")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
        F.max(F.when(_is(TRANSACTION), 1).otherwise(0)).alias("_has_tx"),
        F.max(F.when(_is(CART), 1).otherwise(0)).alias("_has_cart"),
        F.array_sort(F.collect_list(F.struct("_us", "id", "event_type"))).alias("_events"),
    )
    per_customer = Window.partitionBy("customer_id").orderBy("_first")
    before = F.lag("_last").over(per_customer)
    numbered = (
        pieces.select("customer_id", "_chunk", "_piece", "_first", "_last")
        .withColumn("_new", F.when(before.isNull() | ((F.col("_first._us") - before["_us"]) > gap), 1).otherwise(0))
        .withColumn("_session", F.sum("_new").over(per_customer.rowsBetween(Window.unboundedPreceding, 0)))
        .select("customer_id", "_chunk", "_piece", "_session")
    )
    sessions = pieces.join(numbered, ["customer_id", "_chunk", "_piece"]).groupBy("customer_id", "_session").agg(
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"),
        F.sum("_n").alias("event_count"),
        F.max("_has_tx").alias("_has_tx"),
        F.max("_has_cart").alias("_has_cart"),
        F.array_sort(F.collect_list(F.struct("_first", "_events"))).alias("_parts"),
    )
    start = F.timestamp_micros(F.col("_first._us"))
    end = F.timestamp_micros(F.col("_last._us"))
    events = F.flatten(F.transform("_parts", lambda p: p["_events"]))
    kept = F.transform(events, lambda e: F.struct(F.timestamp_micros(e["_us"]).alias("timestamp"), e["id"].alias("id"), e["event_type"].alias("event_type")))
    return sessions.select(
        F.concat_ws("_", F.col("customer_id").cast("string"), F.unix_seconds(start).cast("string"))
        .alias("session_id"),
        "customer_id",
        start.alias("start_time"),
        end.alias("end_time"),
        ((F.col("_last._us") - F.col("_first._us")) / 1_000_000).cast("bigint").alias("duration_seconds"),
        F.transform(events, lambda e: e["event_type"]).alias("pages"),
        F.when(F.col("_has_tx") == 1, "conversion")
        .when(F.col("_has_cart") == 1, "cart_abandonment")
        .otherwise("bounce")
        .alias("outcome"),
        F.col("event_count").cast("bigint"),
        *([kept.alias("events")] if keep_events else []),
    )


def session_outcomes(sessions: DataFrame) -> DataFrame:
    """Per outcome: sessions and mean duration in seconds."""
    return sessions.groupBy("outcome").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg(F.col("duration_seconds").cast("double")).alias("avg_duration_seconds"),
    )


def closed_sessions(sessions: DataFrame, as_of: Instant, gap_minutes: int = 30) -> DataFrame:
    """Sessions that can no longer grow: their last event is more than one
    gap before ``as_of``."""
    return sessions.filter(
        F.col("end_time") < instant(as_of) - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(gap_minutes))
    )



VIEW_STEP, CART_STEP, BUY_STEP = "v", "c", "t"


def session_conversion_funnel(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per UTC date on which sessions start: all sessions, those with a product
    view, a cart event or a transaction, and those with all three in this order
    (``completed``), whatever lies between them.

    A product view is a behaviour event that names a product.
    """
    step = (
        F.when(_is(BEHAVIOUR) & F.col("product_id").isNotNull(), VIEW_STEP)
        .when(_is(CART), CART_STEP).when(_is(TRANSACTION), BUY_STEP).otherwise("")
    )
    sessions = sessionize_events(log.withColumn("event_type", step), gap_minutes)
    steps = sessions.select(F.to_date("start_time").alias("session_date"), F.array_join("pages", "").alias("_steps"))

    def reached(pattern: str, name: str) -> Column:
        return F.count_if(F.col("_steps").like(pattern)).alias(name)

    return steps.groupBy("session_date").agg(
        F.count(F.lit(1)).alias("sessions"),
        reached(f"%{VIEW_STEP}%", "viewed"), reached(f"%{CART_STEP}%", "carted"), reached(f"%{BUY_STEP}%", "purchased"),
        reached(f"%{VIEW_STEP}%{CART_STEP}%{BUY_STEP}%", "completed"),
    )


def daily_history(log: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per UTC date: events, transactions, revenue, item revenue, distinct
    customers, and the sessions and conversions that began on it. Events without
    a time are one row without a date."""
    def total(event_type: str) -> Column:
        return F.coalesce(F.sum(F.when(_is(event_type), F.col("amount"))), F.lit(0)).cast(TOTAL)

    days = log.groupBy(F.to_date("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(_is(TRANSACTION)).alias("transactions"),
        total(TRANSACTION).alias("revenue"),
        total(ITEM).alias("item_revenue"),
        F.countDistinct("customer_id").alias("customers"),
    )
    begun = sessions.groupBy(F.to_date("start_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("_sessions"), F.count_if(F.col("outcome") == "conversion").alias("_conversions"))
    return days.join(begun, "event_date", "left").select(
        *days.columns, F.coalesce("_sessions", F.lit(0)).alias("sessions"), F.coalesce("_conversions", F.lit(0)).alias("conversions"))

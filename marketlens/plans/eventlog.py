"""Reports over the warehouse event log, and its retention and session jobs.

``as_of`` defaults to the newest event time in the log. DuckDB SQL beside each
report states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import mean_sql
from marketlens.functions.timeframe import day, latest_value
from marketlens.operators import eventlog as ops
from marketlens.session import ensure_utc, new_run_dir
from marketlens.sources.tables import read_table

LOG = "realtime_event"
LOG_AS_OF_SQL = "(SELECT max(timestamp) FROM realtime_event)"
SESSION_GAP_MINUTES = 30
RETENTION_DAYS = 7


def _log(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, LOG)


def log_clock(log: DataFrame) -> str | None:
    """Default ``as_of``: the newest event time in the log (UTC text)."""
    return latest_value(log, "timestamp")


def event_type_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows, latest time and distinct customers per event type."""
    return ops.event_type_stats(_log(spark, root))


EVENT_TYPE_STATS_SQL = """
SELECT event_type, count(*) AS event_count, max(timestamp) AS latest_event,
       count(DISTINCT customer_id) AS unique_customers
FROM realtime_event GROUP BY event_type
"""


def customer_transaction_stats(spark: SparkSession, root: str) -> DataFrame:
    """Transaction events, spend, mean and last time per customer id and name."""
    return ops.customer_transaction_stats(_log(spark, root))


CUSTOMER_TRANSACTION_STATS_SQL = f"""
SELECT customer_id, customer_name, count(*) AS transaction_count,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent,
       {mean_sql('amount')} AS avg_transaction, max(timestamp) AS last_transaction
FROM realtime_event WHERE event_type = 'transaction'
GROUP BY customer_id, customer_name
"""


def category_event_stats(spark: SparkSession, root: str) -> DataFrame:
    """Events of any type, amount sum and mean per category."""
    return ops.category_event_stats(_log(spark, root))


CATEGORY_EVENT_STATS_SQL = f"""
SELECT category, count(*) AS event_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       {mean_sql('amount')} AS avg_amount
FROM realtime_event WHERE category IS NOT NULL GROUP BY category
"""


def event_overview(spark: SparkSession, root: str) -> DataFrame:
    """Events, distinct customers, transaction revenue and latest time."""
    return ops.event_overview(_log(spark, root))


EVENT_OVERVIEW_SQL = """
SELECT count(*) AS total_events, count(DISTINCT customer_id) AS unique_customers,
       CAST(coalesce(sum(amount) FILTER (WHERE event_type = 'transaction'), 0) AS DECIMAL(22,2)) AS revenue,
       max(timestamp) AS latest_event
FROM realtime_event
"""


def hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Event counts per clock hour over the 24 hours before the newest event."""
    log = _log(spark, root)
    return ops.hourly_activity(log, log_clock(log), 24)


HOURLY_ACTIVITY_SQL = f"""
SELECT date_trunc('hour', timestamp) AS hour, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'transaction') AS transactions,
       count(*) FILTER (WHERE event_type = 'user_behavior') AS behavior_events,
       count(DISTINCT customer_id) AS unique_customers
FROM realtime_event
WHERE timestamp >= {LOG_AS_OF_SQL} - INTERVAL 24 HOUR
GROUP BY 1 ORDER BY 1 DESC LIMIT 24
"""


def event_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Whole-log totals."""
    return ops.event_log_summary(_log(spark, root))


EVENT_LOG_SUMMARY_SQL = """
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'transaction') AS total_transactions,
       count(*) FILTER (WHERE event_type = 'user_behavior') AS total_behavior,
       count(DISTINCT customer_id) AS total_customers,
       count(DISTINCT CAST(timestamp AS DATE)) AS active_days,
       min(timestamp) AS first_event, max(timestamp) AS last_event
FROM realtime_event
"""


def daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction events, amount sum and mean per UTC date."""
    return ops.daily_transactions(_log(spark, root))


DAILY_TRANSACTIONS_SQL = f"""
SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS transactions,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, {mean_sql('amount')} AS avg_amount
FROM realtime_event WHERE event_type = 'transaction' GROUP BY 1
"""


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    """All events, transactions and transaction spend per customer."""
    return ops.customer_activity(_log(spark, root))


CUSTOMER_ACTIVITY_SQL = """
SELECT customer_id, customer_name, count(*) AS total_events,
       count(*) FILTER (WHERE event_type = 'transaction') AS transactions,
       CAST(sum(CASE WHEN event_type = 'transaction' THEN coalesce(amount, 0) ELSE 0 END) AS DECIMAL(22,2))
         AS total_spent
FROM realtime_event WHERE customer_id IS NOT NULL
GROUP BY customer_id, customer_name
"""


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    """Sold-item events, revenue and mean amount per product."""
    return ops.product_performance(_log(spark, root))


PRODUCT_PERFORMANCE_SQL = f"""
SELECT product_id, product_name, category, count(*) AS times_purchased,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, {mean_sql('amount')} AS avg_amount
FROM realtime_event WHERE event_type = 'transaction_item'
GROUP BY product_id, product_name, category
"""


def most_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten customers with most transaction events."""
    return ops.most_active_customers(ops.customer_transaction_stats(_log(spark, root)), 10)


MOST_ACTIVE_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_count DESC, customer_id ASC NULLS LAST,
         customer_name ASC NULLS LAST) AS INTEGER) AS rank, *
FROM ({CUSTOMER_TRANSACTION_STATS_SQL})
QUALIFY rank <= 10
"""


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest events."""
    return ops.recent_events(_log(spark, root), 20)


RECENT_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, id DESC) AS INTEGER) AS rank,
       id, event_type, timestamp, customer_name, product_name, category, amount
FROM realtime_event
QUALIFY rank <= 20
"""


def recent_trend(spark: SparkSession, root: str) -> DataFrame:
    """Transactions and revenue per minute over the ten minutes up to the newest event."""
    log = _log(spark, root)
    return ops.recent_trend(log, log_clock(log), 10)


RECENT_TREND_SQL = f"""
WITH grid AS (
  SELECT unnest(generate_series(date_trunc('minute', {LOG_AS_OF_SQL}) - INTERVAL 9 MINUTE,
                                date_trunc('minute', {LOG_AS_OF_SQL}), INTERVAL 1 MINUTE)) AS minute
)
SELECT g.minute, count(e.id) AS transactions, CAST(coalesce(sum(e.amount), 0) AS DECIMAL(22,2)) AS revenue
FROM grid g LEFT JOIN realtime_event e
  ON e.event_type = 'transaction' AND e.timestamp >= g.minute AND e.timestamp < g.minute + INTERVAL 1 MINUTE
GROUP BY g.minute
"""


def dedupe_event_log(spark: SparkSession, root: str) -> DataFrame:
    """The log without consumer re-insertions, first-processed copy kept."""
    return ops.dedupe_event_log(_log(spark, root))


_CONTENT = ("event_type, timestamp, customer_id, customer_name, product_id, product_name, category, "
            "amount, session_id, raw_data, source")

DEDUPE_EVENT_LOG_SQL = f"""
SELECT id, event_type, timestamp, customer_id, customer_name, product_id, product_name, category,
       amount, session_id, raw_data, processed_at, source
FROM realtime_event
QUALIFY row_number() OVER (PARTITION BY {_CONTENT} ORDER BY processed_at, id) = 1
"""


def sessionize_events(spark: SparkSession, root: str) -> DataFrame:
    """Customer sessions of the whole log, split at 30-minute gaps. Those that
    can no longer grow are appended to a session table under the shared folder."""
    from marketlens.streaming.sessions import append_closed

    log = _log(spark, root)
    target = f"{new_run_dir(spark, 'sessions')}/customer_sessions"
    sessions = ops.sessionize_events(log, SESSION_GAP_MINUTES).checkpoint()
    append_closed(sessions, target, latest_value(log, "timestamp"), SESSION_GAP_MINUTES)
    return sessions


SESSIONIZE_EVENTS_SQL = f"""
WITH e AS (
  SELECT customer_id, id, event_type, timestamp, epoch_us(timestamp) AS us
  FROM realtime_event WHERE customer_id IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(us) OVER w IS NULL OR us - lag(us) OVER w > {SESSION_GAP_MINUTES} * 60 * 1000000
                 THEN 1 ELSE 0 END AS new
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY us, id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY us, id ROWS UNBOUNDED PRECEDING) AS sn FROM f)
SELECT customer_id::VARCHAR || '_' || (min(us) // 1000000)::VARCHAR AS session_id, customer_id,
       min(timestamp) AS start_time, max(timestamp) AS end_time,
       CAST((max(us) - min(us)) // 1000000 AS BIGINT) AS duration_seconds,
       list(event_type ORDER BY us, id) AS pages,
       CASE WHEN bool_or(event_type = 'transaction') THEN 'conversion'
            WHEN bool_or(event_type = 'cart_event') THEN 'cart_abandonment' ELSE 'bounce' END AS outcome,
       count(*) AS event_count
FROM s GROUP BY customer_id, sn
"""


def session_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and mean session length per outcome."""
    return ops.session_outcomes(ops.sessionize_events(_log(spark, root), SESSION_GAP_MINUTES))


SESSION_OUTCOMES_SQL = f"""
SELECT outcome, count(*) AS sessions, avg(CAST(duration_seconds AS DOUBLE)) AS avg_duration_seconds
FROM ({SESSIONIZE_EVENTS_SQL}) GROUP BY outcome
"""


def session_conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sessions that reach a product view, a cart event and a transaction."""
    return ops.session_conversion_funnel(_log(spark, root), SESSION_GAP_MINUTES)


SESSION_CONVERSION_FUNNEL_SQL = f"""
WITH e AS (
  SELECT customer_id, id, epoch_us(timestamp) AS us,
         CASE WHEN event_type = 'user_behavior' AND product_id IS NOT NULL THEN 1
              WHEN event_type = 'cart_event' THEN 2 WHEN event_type = 'transaction' THEN 3 END AS step
  FROM realtime_event WHERE customer_id IS NOT NULL),
f AS (
  SELECT *, row_number() OVER w AS n,
         CASE WHEN us - lag(us) OVER w <= {SESSION_GAP_MINUTES} * 60 * 1000000 THEN 0 ELSE 1 END AS new
  FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY us, id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY customer_id ORDER BY n) AS sn FROM f),
ends AS (
  SELECT customer_id, sn, min(us) AS start, min(n) FILTER (WHERE step = 1) AS first_view,
         max(n) FILTER (WHERE step = 3) AS last_buy, coalesce(bool_or(step = 2), false) AS carted
  FROM s GROUP BY 1, 2),
done AS (
  SELECT DISTINCT customer_id, sn FROM s JOIN ends USING (customer_id, sn)
  WHERE step = 2 AND n > first_view AND n < last_buy)
SELECT CAST(make_timestamp(start) AS DATE) AS session_date, count(*) AS sessions,
       count(first_view) AS viewed, count(*) FILTER (WHERE carted) AS carted, count(last_buy) AS purchased,
       count(*) FILTER (WHERE (customer_id, sn) IN (SELECT (customer_id, sn) FROM done)) AS completed
FROM ends GROUP BY 1
"""


def event_log_retention(spark: SparkSession, root: str) -> DataFrame:
    """A version of the log, partitioned by date, that holds its last 7 days.

    The bound is on the event time and reaches the scan; older rows are neither
    shuffled nor written.
    """
    from marketlens.plans.warehouse import read_event_log, write_event_log_version

    log = _log(spark, root)
    cutoff = F.date_sub(day(latest_value(log, "timestamp")), RETENTION_DAYS).cast("timestamp")
    target = write_event_log_version(log.filter(F.col("timestamp") >= cutoff), f"{new_run_dir(spark, 'event-log')}/v1")
    return read_event_log(spark, target).select(*ops.LOG_COLUMNS)


EVENT_LOG_RETENTION_SQL = f"""
SELECT * FROM realtime_event
WHERE CAST(timestamp AS DATE) >= CAST({LOG_AS_OF_SQL} AS DATE) - INTERVAL {RETENTION_DAYS} DAY
"""

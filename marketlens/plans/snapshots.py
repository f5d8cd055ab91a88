"""Metric snapshot reports: publish the live metrics of both feeds, then
serve them the way a dashboard reads them.

The change-feed metrics treat the whole feed as one batch written at the
feed's newest broker time; the windowed metrics cover every 30-second window
of the event feed, written at that feed's newest broker time. Readers are
served as of the later of the two instants, the moment both are fresh.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.timeframe import latest_value
from marketlens.operators import changes as cdc
from marketlens.operators import events as ev
from marketlens.operators import snapshots as snap
from marketlens.session import ensure_utc, new_run_dir
from marketlens.sources.tables import read_table
from marketlens.streaming.live_metrics import KINDS, change_metric_snapshots, window_metric_snapshots

WINDOWED = {"transactions": ev.windowed_transactions, "behaviour": ev.windowed_behavior, "categories": ev.windowed_categories}


def publish_all(spark: SparkSession, root: str, target: str, feeds: Sequence[str] = ("changes", "events"),
                kinds: Sequence[str] = KINDS, all_windows: bool = True) -> str:
    """Publish the snapshots of the named feeds and kinds to ``target``, of past
    windows too unless ``all_windows`` is off; returns the serving instant (UTC
    text)."""
    ensure_utc(spark)
    cdc_at = events_at = None
    parts, cached = [], []

    def shared(df: DataFrame) -> DataFrame:
        """``df``, kept in memory if several metrics read it."""
        if len(kinds) > 1:
            cached.append(df.persist())
        return df

    if "changes" in feeds:
        feed = read_table(spark, root, "change_message")
        if (cdc_at := latest_value(feed, "timestamp")) is not None:
            parts.append(change_metric_snapshots(
                shared(cdc.parse_changes(feed)), read_table(spark, root, "product"), 0, cdc_at, kinds))
    if "events" in feeds:
        messages = read_table(spark, root, "event_message")
        if (events_at := latest_value(messages, "timestamp")) is not None:
            events = shared(ev.distinct_messages(ev.parse_events(messages)))
            windows = window_metric_snapshots(0, events_at, **{kind: WINDOWED[kind](events, dedupe=False) for kind in kinds})
            parts.append(windows if all_windows else snap.newest_windows(windows))
    try:
        if parts:
            snap.publish_metrics(reduce(DataFrame.unionByName, parts), target)
    finally:
        for df in cached:
            df.unpersist()
    return max(x for x in (cdc_at, events_at, "0001-01-01 00:00:00") if x is not None)


def _served(spark: SparkSession, root: str, kind: str, *feeds: str) -> tuple[DataFrame, str]:
    """Snapshots of one kind as a reader finds them, and the serving instant."""
    target = new_run_dir(spark, "metric_snapshots")
    as_of = publish_all(spark, root, target, feeds, [kind], all_windows=False)
    return snap.read_live_snapshots(spark, target, as_of), as_of


def publish_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot table after publishing both feeds' metrics."""
    target = new_run_dir(spark, "metric_snapshots")
    publish_all(spark, root, target)
    return snap.read_snapshots(spark, target)


def current_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The live behaviour snapshots (newest per event type) at serving time."""
    snapshots, as_of = _served(spark, root, "behaviour", "events")
    return snap.current_metrics(snapshots, snap.BEHAVIOUR_PREFIX, as_of)


def current_transaction_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The transaction figures a dashboard shows at serving time."""
    return snap.current_transaction_metrics(*_served(spark, root, "transactions", "changes", "events"))


def current_product_metrics(spark: SparkSession, root: str) -> DataFrame:
    """The category figures a dashboard shows at serving time."""
    return snap.current_product_metrics(*_served(spark, root, "categories", "changes", "events"))


def category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Sales and revenue per title-cased category from the change-feed
    product snapshots."""
    snapshots, _ = _served(spark, root, "categories", "changes")
    return snap.category_totals(snapshots.filter(F.col("metric_key") == snap.CDC_PRODUCTS_KEY))


def expire_metric_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store a snapshot of every 30-second window's event counts, then drop those
    whose hour is over at the feed's newest broker time; returns what is left."""
    ensure_utc(spark)
    messages = read_table(spark, root, "event_message")
    events = ev.distinct_messages(ev.parse_events(messages)).checkpoint()
    counts = ev.windowed_transactions(events, dedupe=False).select(
        "window_start", "window_end", F.lit(snap.WINDOW_TRANSACTIONS_KEY).alias("key"), F.col("transaction_count").alias("event_count"),
    ).unionByName(ev.windowed_behavior(events, dedupe=False).select(
        "window_start", "window_end", F.concat(F.lit(snap.BEHAVIOUR_PREFIX), "event_type").alias("key"), "event_count"))
    rows = snap.snapshot_rows(
        counts, F.col("key"), ["event_count"], "window_counts", 0, F.col("window_end"), snap.WINDOW_TTL_SECONDS, F.col("window_start"))
    base = new_run_dir(spark, "metric_snapshots")
    snap.publish_metrics(rows, f"{base}/v1")
    kept = snap.expire_snapshots(spark, f"{base}/v1", f"{base}/v2", latest_value(messages, "timestamp"))
    return kept.select("metric_key", "window_start", "written_at", "expires_at",
                       F.get_json_object("value_json", "$.event_count").cast("bigint").alias("event_count"))

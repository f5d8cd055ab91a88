"""Live metric jobs: per-micro-batch change metrics and event-time windowed
metrics, both published as expiring snapshots.

``change_metric_snapshots`` and ``window_metric_snapshots`` are the batch
bodies; the ``run_*`` functions wrap them in Structured Streaming queries with
a checkpoint each, so a restart resumes from the last committed batch and a
replayed batch overwrites its own snapshot partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.timeframe import Instant
from marketlens.operators import changes as cdc
from marketlens.operators import events as ev
from marketlens.operators import snapshots as snap

CHANGE_JOB = "change_metrics"
WINDOW_JOB = "window_metrics"
KINDS = ("transactions", "behaviour", "categories")
TRANSACTION_VALUES = (
    "total_transactions", "total_revenue", "avg_amount", "max_transaction", "min_transaction",
    "unique_customers",
)


def change_metric_snapshots(changes: DataFrame, product: DataFrame, batch_id: int, written_at: Instant,
                            kinds: Sequence[str] = KINDS) -> DataFrame:
    """Snapshot rows for one batch of parsed change messages (``parse_changes``
    output): the transaction figures with the payment-method histogram, the
    category list, and one row per behaviour event type, or those of them that
    ``kinds`` names. Empty parts give no rows. Each part reads ``changes``, so
    callers that want several persist it."""
    parts = []
    if "transactions" in kinds:
        typed = cdc.typed_transactions(changes)
        methods = cdc.payment_method_counts(typed).agg(
            F.map_from_entries(F.sort_array(F.collect_list(F.struct("payment_method", "changes")))).alias(
                "payment_methods")
        )
        tx = cdc.change_transaction_metrics(typed).unionByName(methods, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in TRANSACTION_VALUES],
            F.first("payment_methods", ignorenulls=True).alias("payment_methods"),
        ).filter(F.col("total_transactions").isNotNull())
        parts.append(snap.snapshot_rows(
            tx, F.lit(snap.CDC_TRANSACTIONS_KEY), [*TRANSACTION_VALUES, "payment_methods"], CHANGE_JOB, batch_id,
            written_at, snap.CDC_TTL_SECONDS,
        ))
    if "categories" in kinds:
        parts.append(snap.list_snapshot(
            cdc.change_category_sales(cdc.line_changes(changes), product), snap.CDC_PRODUCTS_KEY,
            ["category", "product_sales", "category_revenue"], CHANGE_JOB, batch_id, written_at, snap.CDC_TTL_SECONDS,
        ))
    if "behaviour" in kinds:
        parts.append(snap.snapshot_rows(
            cdc.change_behavior_counts(changes), F.concat(F.lit(snap.BEHAVIOUR_PREFIX), F.col("event_type")),
            ["event_type", "event_count"], CHANGE_JOB, batch_id, written_at, snap.CDC_TTL_SECONDS,
        ))
    return reduce(DataFrame.unionByName, parts)


def window_metric_snapshots(batch_id: int, written_at: Instant, transactions: DataFrame | None = None,
                            behaviour: DataFrame | None = None, categories: DataFrame | None = None) -> DataFrame:
    """Snapshot rows for windowed metric rows of any of the three kinds; each
    keeps its window start, so the newest window wins when read."""
    parts = []
    if transactions is not None:
        parts.append(snap.snapshot_rows(
            transactions, F.lit(snap.WINDOW_TRANSACTIONS_KEY),
            ["transaction_count", "total_revenue", "avg_transaction_value", "max_transaction",
             "min_transaction", "unique_customers"],
            WINDOW_JOB, batch_id, written_at, snap.WINDOW_TTL_SECONDS, F.col("window_start"),
        ))
    if behaviour is not None:
        parts.append(snap.snapshot_rows(
            behaviour, F.concat(F.lit(snap.BEHAVIOUR_PREFIX), F.col("event_type")), ["event_type", "event_count"],
            WINDOW_JOB, batch_id, written_at, snap.WINDOW_TTL_SECONDS, F.col("window_start"),
        ))
    if categories is not None:
        parts.append(snap.snapshot_rows(
            categories.filter(F.col("category").isNotNull()),
            F.concat(F.lit(snap.WINDOW_PRODUCTS_PREFIX), F.col("category")),
            ["category", "product_sales", "category_revenue", "avg_category_value", "total_quantity",
             "unique_customers", "unique_products"],
            WINDOW_JOB, batch_id, written_at, snap.WINDOW_TTL_SECONDS, F.col("window_start"),
        ))
    return reduce(DataFrame.unionByName, parts)


def run_change_metrics(stream: DataFrame, product: DataFrame, target: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch of change messages, publish transaction, category and
    behaviour snapshots. The batch is parsed once and the parsed rows are
    kept in memory for the three aggregates, then released."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        changes = cdc.parse_changes(batch).persist()
        try:
            rows = change_metric_snapshots(changes, product, batch_id, F.current_timestamp())
            snap.publish_metrics(rows, target)
        finally:
            changes.unpersist()

    writer = stream.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "15 seconds"})).start()


def run_windowed_metrics(stream: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                         size: str = "30 seconds", delay: str = "10 seconds",
                         exact: bool = False) -> list[StreamingQuery]:
    """Three stateful update-mode queries (transactions, behaviour,
    categories) over 30-second event-time windows with a watermark; each
    publishes its updated windows as snapshots. Messages delivered again
    within the watermark count once. Rows for windows already
    closed by the watermark are dropped by Spark and counted in the query
    progress as ``numRowsDroppedByWatermark``."""
    events = ev.with_event_time(ev.parse_events(stream), delay).dropDuplicatesWithinWatermark(list(ev.TRANSPORT_KEY))
    plans = {
        "transactions": ev.windowed_transactions(events, size, exact=exact, dedupe=False),
        "behaviour": ev.windowed_behavior(events, size, dedupe=False),
        "categories": ev.windowed_categories(events, size, exact=exact, dedupe=False),
    }
    queries = []
    for name, plan in plans.items():

        def publish(batch: DataFrame, batch_id: int, name: str = name) -> None:
            rows = window_metric_snapshots(batch_id, F.current_timestamp(), **{name: batch})
            snap.publish_metrics(rows.withColumn("job", F.lit(f"{WINDOW_JOB}_{name}")), target)

        query = (
            plan.writeStream.outputMode("update")
            .foreachBatch(publish)
            .option("checkpointLocation", f"{checkpoint}/{name}")
            .trigger(**(trigger or {"processingTime": "30 seconds"}))
            .start()
        )
        queries.append(query)
    return queries


def progress_summary(queries: list[StreamingQuery]) -> dict[str, float]:
    """Throughput and lateness from the queries' recent progress reports:
    input rows, mean input rate (rows per second) and rows dropped by the
    watermark, summed over the queries."""
    rows = rate = dropped = 0.0
    for query in queries:
        for progress in query.recentProgress:
            rows += progress.get("numInputRows", 0) or 0
            rate += progress.get("processedRowsPerSecond", 0) or 0
            for op in progress.get("stateOperators", []):
                dropped += op.get("numRowsDroppedByWatermark", 0) or 0
    reports = sum(len(q.recentProgress) for q in queries) or 1
    return {"input_rows": rows, "rows_per_second": rate / reports, "dropped_by_watermark": dropped}

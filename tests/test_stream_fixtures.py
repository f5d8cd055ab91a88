"""Streaming jobs on hand-built feeds written as one file per trigger:
watermark drops, restarts, redeliveries and late changes."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from marketlens.operators import events as ev
from marketlens.operators import snapshots as snap
from marketlens.sources.schemas import TRANSPORT
from tests.builders import change, event, frame

BASE = dt.datetime(2024, 1, 1)


def _iso(seconds: int) -> str:
    return (BASE + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.000Z")


def _write_files(spark, folder: str, batches: list[list[dict]]) -> None:
    """One Parquet file per batch, in order, with increasing modification times."""
    for i, rows in enumerate(batches):
        frame(spark, "change_message", rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        for name in os.listdir(os.path.join(folder, f"part{i}")):
            path = os.path.join(folder, f"part{i}", name)
            os.utime(path, (1_000_000 + i * 10, 1_000_000 + i * 10))


def _stream(spark, folder: str):
    return spark.readStream.schema(TRANSPORT).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)


def test_watermark_drops_rows_for_closed_windows(spark, scratch_dir):
    def tx(offset, sec, customer, amount):
        return event(offset, {"event_type": "transaction", "customer_id": customer, "total_amount": amount,
                              "timestamp": _iso(sec)})

    feed = os.path.join(scratch_dir, "feed")
    _write_files(spark, feed, [
        [tx(0, 5, 1, 10), tx(1, 29, 2, 20), tx(2, 30, 1, 30)],
        [tx(3, 100, 3, 40)],
        [tx(4, 101, 3, 1)],
        [tx(5, 10, 4, 99), tx(6, 95, 5, 5)],
    ])
    events = ev.with_event_time(ev.parse_events(_stream(spark, feed)), "10 seconds")
    windows = ev.windowed_transactions(events, "30 seconds", exact=True, dedupe=False)
    query = (windows.writeStream.outputMode("update").format("memory").queryName("f6_windows")
             .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    rows = spark.sql("SELECT * FROM f6_windows").collect()
    final = {}
    for r in rows:
        final[(r.window_start - BASE).seconds] = (r.transaction_count, r.total_revenue, r.unique_customers)
    assert final == {0: (2, 30.0, 2), 30: (1, 30.0, 1), 90: (3, 46.0, 2)}
    dropped = sum(
        op.get("numRowsDroppedByWatermark", 0) for p in query.recentProgress for op in p["stateOperators"]
    )
    assert dropped == 1


def test_late_events_match_a_brute_force_replay(spark):
    rows, arrival = [], BASE
    times = [5, 29, 30, 100, 101, 10, 95, 60, 140, 99, 200, 85]
    for i, sec in enumerate(times):
        arrival += dt.timedelta(seconds=7)
        rows.append(event(i, {"event_type": "transaction", "customer_id": 1, "timestamp": _iso(sec)},
                          broker=arrival.strftime("%Y-%m-%d %H:%M:%S")))
    rows.append(event(99, None, raw="not json", broker="2024-01-01 00:00:01"))
    raw = frame(spark, "change_message", rows)
    got = sorted(r.offset for r in ev.late_events(raw, "30 seconds", 10, chunks=4).collect())
    want, seen = [], None
    for i, sec in enumerate(times):
        if seen is not None and (sec // 30 + 1) * 30 <= seen - 10:
            want.append(i)
        seen = sec if seen is None else max(seen, sec)
    assert got == want and want


def test_snapshots_expire_and_fall_back(spark, scratch_dir):
    cdc_metrics = spark.createDataFrame(
        [(3, 150.0, 50.0, 100.0, 0.0, 2)],
        "total_transactions long, total_revenue double, avg_amount double, max_transaction double, "
        "min_transaction double, unique_customers long")
    windowed = spark.createDataFrame(
        [(BASE, 4, None, 12.5, 20.0, 5.0, 3)],
        "window_start timestamp, transaction_count long, total_revenue double, avg_transaction_value double, "
        "max_transaction double, min_transaction double, unique_customers long")
    target = os.path.join(scratch_dir, "snapshots")
    at = "2024-01-01 00:00:00"
    snap.publish_metrics(snap.snapshot_rows(cdc_metrics, F.lit(snap.CDC_TRANSACTIONS_KEY), cdc_metrics.columns,
                                            "cdc", 0, at, snap.CDC_TTL_SECONDS), target)
    snap.publish_metrics(snap.snapshot_rows(windowed, F.lit(snap.WINDOW_TRANSACTIONS_KEY), windowed.columns[1:],
                                            "win", 0, at, snap.WINDOW_TTL_SECONDS, F.col("window_start")), target)
    snapshots = snap.read_snapshots(spark, target)

    def served(seconds):
        when = (BASE + dt.timedelta(seconds=seconds)).isoformat(sep=" ")
        return [tuple(r)[:3] for r in snap.current_transaction_metrics(snapshots, when).collect()]

    assert served(299) == [("change_feed", 3, 150)]
    assert served(300) == [("windowed", 4, 0)]
    assert served(3600) == []
    # Republishing a batch replaces its partition instead of adding to it.
    snap.publish_metrics(snap.snapshot_rows(cdc_metrics, F.lit(snap.CDC_TRANSACTIONS_KEY), cdc_metrics.columns,
                                            "cdc", 0, at, snap.CDC_TTL_SECONDS), target)
    assert snap.read_snapshots(spark, target).count() == 2


def test_readers_open_only_hours_with_live_snapshots(spark, scratch_dir):
    counts = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    target = os.path.join(scratch_dir, "snapshots")

    for hour in range(6):
        snap.publish_metrics(snap.snapshot_rows(counts, F.col("k"), ["n"], "job", hour, f"2024-01-01 0{hour}:30:00", 3600), target)
    first = BASE.replace(tzinfo=dt.timezone.utc).timestamp() // 3600
    live = snap.read_live_snapshots(spark, target, "2024-01-01 05:29:59")
    assert {os.path.basename(os.path.dirname(os.path.dirname(os.path.dirname(f)))) for f in live.inputFiles()} == {
        f"expires_hour={int(first) + hour}" for hour in (5, 6)}
    assert {(r.batch_id, r.metric_key) for r in live.collect()} == {(4, "a"), (4, "b")}
    assert snap.read_live_snapshots(spark, target, "2024-01-02 00:00:00").count() == 0
    assert snap.read_live_snapshots(spark, os.path.join(scratch_dir, "none"), "2024-01-02 00:00:00").count() == 0
    # A batch published again hours later counts once, in all reads.
    for written_at in ("2024-01-01 05:40:00", "2024-01-01 06:10:00"):
        snap.publish_metrics(snap.snapshot_rows(counts, F.col("k"), ["n"], "again", 0, written_at, 3600, F.lit(BASE)), target)
    again = snap.read_snapshots(spark, target).filter("job = 'again'").collect()
    assert sorted((r.metric_key, str(r.written_at)) for r in again) == [("a", "2024-01-01 06:10:00"), ("b", "2024-01-01 06:10:00")]


def test_progress_summary_counts_rows(spark, scratch_dir):
    from marketlens.streaming.live_metrics import progress_summary

    feed = os.path.join(scratch_dir, "feed")
    _write_files(spark, feed, [[event(0, {"event_type": "search", "timestamp": _iso(1)})]])
    query = (ev.parse_events(_stream(spark, feed)).writeStream.format("memory").queryName("progress_rows")
             .option("checkpointLocation", os.path.join(scratch_dir, "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert progress_summary([query])["input_rows"] == 1


def test_change_metrics_are_per_batch_and_replayable(spark, scratch_dir):
    from marketlens.streaming.live_metrics import run_change_metrics

    def tx(offset, tid, total):
        return change("transaction", offset, "c", {"transaction_id": tid, "customer_id": 1, "total_amount": total,
                                                   "payment_method": "Card"})

    feed = os.path.join(scratch_dir, "feed")
    _write_files(spark, feed, [[tx(0, 1, "JxA="), tx(1, 2, "E4g=")], [tx(2, 3, "B88=")]])
    product = frame(spark, "product", [])
    target, ck = os.path.join(scratch_dir, "snapshots"), os.path.join(scratch_dir, "ck")
    for _ in range(2):
        run_change_metrics(_stream(spark, feed), product, target, ck, {"availableNow": True}).awaitTermination()
    rows = snap.read_snapshots(spark, target).filter(F.col("metric_key") == snap.CDC_TRANSACTIONS_KEY).collect()
    totals = {r.batch_id: json.loads(r.value_json)["total_revenue"] for r in rows}
    assert totals == {0: 150.0, 1: 19.99}


def test_windowed_metric_job_publishes_each_kind(spark, scratch_dir):
    from marketlens.streaming.live_metrics import progress_summary, run_windowed_metrics

    feed = os.path.join(scratch_dir, "feed")
    _write_files(spark, feed, [
        [event(0, {"event_type": "transaction", "customer_id": 1, "total_amount": 10.0, "timestamp": _iso(5)}),
         event(1, {"event_type": "search", "customer_id": 1, "timestamp": _iso(6)}),
         event(2, {"event_type": "transaction_item", "customer_id": 1, "category": "Toys", "amount": 4.0,
                   "quantity": 2, "product_id": 9, "timestamp": _iso(7)})],
        [event(3, {"event_type": "transaction", "customer_id": 2, "total_amount": 5.0, "timestamp": _iso(100)})],
    ])
    target, ck = os.path.join(scratch_dir, "snapshots"), os.path.join(scratch_dir, "ck")
    queries = run_windowed_metrics(_stream(spark, feed), target, ck, {"availableNow": True})
    for query in queries:
        query.awaitTermination()
    rows = snap.read_snapshots(spark, target).collect()
    keys = {(r.job, r.metric_key) for r in rows}
    assert ("window_metrics_transactions", snap.WINDOW_TRANSACTIONS_KEY) in keys
    assert ("window_metrics_behaviour", "metrics:behavior:search") in keys
    assert ("window_metrics_categories", "metrics:products:Toys") in keys
    latest = snap.current_metrics(snap.read_snapshots(spark, target), snap.WINDOW_TRANSACTIONS_KEY,
                                  dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).collect()
    assert json.loads(latest[0].value_json)["total_revenue"] == 5.0
    assert progress_summary(queries)["input_rows"] == 12

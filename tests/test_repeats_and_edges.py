"""Redelivered, late, changed and mistyped input, on small made-up rows."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from marketlens.operators import analytics, events, sales
from marketlens.operators import snapshots as snap
from marketlens.streaming import poll
from tests.builders import frame, ts


def test_recommendations_reach_past_what_a_merchant_has_seen(spark):
    products = range(1, 31)
    category = json.dumps({"product_category": "Toys"})
    seen = [{"behavior_id": i, "customer_id": 1, "product_id": i, "event_type": "product_view", "metadata": category} for i in range(1, 21)]
    named = [{"behavior_id": 100 + i, "customer_id": 2, "product_id": i, "event_type": "remove_from_cart", "metadata": category} for i in products]
    orders = frame(spark, "purchase", [{"transaction_id": 1, "status": "completed"}])
    lines = frame(spark, "purchase_detail", [
        {"transaction_detail_id": i, "transaction_id": 1, "product_id": i, "quantity": 100 - i} for i in products])
    rows = analytics.product_recommendations(frame(spark, "behavior", seen + named), lines, orders, k=5).collect()
    assert [(r.customer_id, r.rank, r.product_id) for r in sorted(rows, key=lambda r: r.rank)] == [(1, i, 20 + i) for i in range(1, 6)]


def test_a_fourth_category_can_win(spark):
    def view(i, product, name, merchant=1):
        return {"behavior_id": i, "customer_id": merchant, "product_id": product, "event_type": "product_view",
                "metadata": json.dumps({"product_category": name})}

    # Merchant 1 views three categories twice and a fourth once; the fourth holds the best seller.
    rows = [view(i, i % 3, "ABC"[i % 3]) for i in range(6)] + [view(10, 3, "D")] + [view(20 + p, p, "ABCD"[p % 4], 2) for p in range(4, 8)]
    orders = frame(spark, "purchase", [{"transaction_id": 1, "status": "completed"}])
    lines = frame(spark, "purchase_detail", [
        {"transaction_detail_id": p, "transaction_id": 1, "product_id": p, "quantity": 1000 if p == 7 else 1} for p in range(4, 8)])
    best = analytics.product_recommendations(frame(spark, "behavior", rows), lines, orders, k=1).where("customer_id = 1").first()
    assert (best.product_id, best.category) == (7, "D")


def test_a_row_changed_again_is_sent_again(spark, scratch_dir):
    outbox = os.path.join(scratch_dir, "outbox")
    for changed, polled in (("2024-06-01 10:00:00", "2024-06-01 10:01:00"), ("2024-06-01 10:00:00", "2024-06-01 10:01:30"),
                            ("2024-06-01 10:05:00", "2024-06-01 10:06:00")):
        orders = frame(spark, "purchase", [{"transaction_id": 7, "transaction_date": ts(changed)}])
        poll.run_poll(orders, "transaction_date", "transaction_id", ts(polled), outbox, "purchase")
    assert [str(r.changed_at) for r in poll.read_outbox(spark, outbox).orderBy("changed_at").collect()] == [
        "2024-06-01 10:00:00", "2024-06-01 10:05:00"]


@pytest.mark.parametrize(("field", "value"), [("event_type", 5), ("search_term", {"a": 1}), ("category", True), ("session_id", [1])])
def test_text_fields_of_another_type_are_null(spark, field, value):
    raw = spark.createDataFrame([("t", 0, 1, json.dumps({"event_type": "search", "category": "Toys", field: value}).encode())],
                                "topic string, partition int, offset long, value binary")
    row = events.parse_events(raw.withColumn("timestamp", F.lit(None).cast("timestamp"))).first()
    assert row[field] is None
    assert row["category"] == ("Toys" if field != "category" else None)


def test_snapshots_written_later_are_not_served(spark):
    rows = spark.createDataFrame(
        [("j", 1, "m:a", "{}", ts("2024-06-01 10:00:00"), ts("2024-06-01 10:00:00"), ts("2024-06-01 11:00:00"))], snap.SNAPSHOT)
    assert [snap.current_metrics(rows, "m:", at).count() for at in ("2000-01-01 00:00:00", "2024-06-01 10:30:00", "2024-06-01 11:00:00")] == [0, 1, 0]


def test_products_meet_only_the_lines_of_the_period(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tables = [frame(spark, t, []) for t in ("purchase", "merchant", "purchase_detail", "product")]
        plan = sales.sales_lines(*tables, "2024-06-30 00:00:00")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert "product_id" in joins[0] and "transaction_id" in joins[1]

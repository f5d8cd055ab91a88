"""Buyer reports, the load's reconciliation and snapshot expiry, on small rows and against SQL."""

from __future__ import annotations

import math

import pytest

from marketlens.operators import buyers as ops
from marketlens.operators import snapshots as snap
from marketlens.plans import buyers, snapshots, warehouse
from tests.builders import frame, ts
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (buyers.products_bought_together, buyers.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (buyers.sales_by_region, buyers.SALES_BY_REGION_SQL),
    (warehouse.sales_load_reconciliation, warehouse.SALES_LOAD_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    root = data_root(folder)
    assert_same(report(spark, root), duck(root), sql)


def test_reconciliation_accounts_for_every_loaded_line(spark):
    root = data_root("odd")
    rows = warehouse.sales_load_reconciliation(spark, root).collect()
    assert sum(r.lines - r.lost_lines for r in rows) == warehouse.sales_summary_load(spark, root).count()


def test_lift_counts_an_order_once_per_product(spark):
    orders = frame(spark, "purchase", [{"transaction_id": i, "status": "completed"} for i in (1, 2, 3, 4)]
                   + [{"transaction_id": 5, "status": "failed"}])
    lines = [(1, 10), (1, 10), (1, 20), (2, 10), (3, 20), (3, None), (4, None), (5, 10), (5, 30)]
    detail = frame(spark, "purchase_detail", [{"transaction_detail_id": n, "transaction_id": t, "product_id": p} for n, (t, p) in enumerate(lines)])
    rows = [tuple(r) for r in ops.products_bought_together(orders, detail).collect()]
    assert rows == [(10, 20, 1, 2, 2, 1 * 3 / (2 * 2))]


def test_more_order_lines_are_paired_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(ops, "ROWS_PER_TASK", 10)
    orders = frame(spark, "purchase", [{"transaction_id": t, "status": "completed"} for t in range(100)])
    detail = frame(spark, "purchase_detail", [{"transaction_detail_id": n, "transaction_id": n // 3, "product_id": n % 3} for n in range(300)])
    assert ops.order_baskets(orders, detail).rdd.getNumPartitions() == 30
    rows = sorted(tuple(r) for r in ops.products_bought_together(orders, detail).collect())
    assert rows == [(a, b, 100, 100, 100, 1.0) for a, b in ((0, 1), (0, 2), (1, 2))]


def _orders(spark, amounts: dict[int, list[str]]):
    from decimal import Decimal

    rows = [(b, a) for b, values in amounts.items() for a in values]
    return frame(spark, "purchase", [
        {"transaction_id": n, "buyer_id": b, "total_amount": Decimal(a), "status": "completed"} for n, (b, a) in enumerate(rows)])


def test_segments_part_clear_groups_in_order_of_spend(spark):
    amounts = {b: ["900"] * 2 for b in range(5)} | {b: ["10"] * 9 for b in range(5, 10)} | {b: ["1"] for b in range(10, 15)}
    rows = {r.buyer_id: r.segment for r in ops.buyer_segments(_orders(spark, amounts)).collect()}
    assert rows == {b: 2 - b // 5 for b in range(15)}


def test_fewer_positions_than_segments(spark):
    same = ops.buyer_segments(_orders(spark, {1: ["-5"], 2: ["-5"]})).collect()
    assert {r.segment for r in same} == {0}
    two = {r.buyer_id: r.segment for r in ops.buyer_segments(_orders(spark, {1: ["7"], 2: ["5"], 3: ["7"]})).collect()}
    assert two == {1: 1, 2: 0, 3: 1}


def test_buyers_are_in_the_nearest_segment(spark):
    rows = buyers.buyer_segments(spark, data_root("sf0.01")).collect()
    points = [[math.log(r.orders), math.log1p(max(r.avg_order_value, 0))] for r in rows]
    for axis in (0, 1):
        values = [p[axis] for p in points]
        mean = sum(values) / len(values)
        deviation = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
        for p in points:
            p[axis] = (p[axis] - mean) / deviation
    groups = {s: [p for p, r in zip(points, rows) if r.segment == s] for s in range(3)}
    assert all(groups.values())
    means = {s: [sum(c) / len(own) for c in zip(*own)] for s, own in groups.items()}
    right = sum(math.dist(p, means[r.segment]) <= min(math.dist(p, m) for m in means.values()) + 1e-6 for p, r in zip(points, rows))
    assert right >= 0.99 * len(rows)
    spend = [sum(r.avg_order_value for r in rows if r.segment == s) / len(groups[s]) for s in range(3)]
    assert spend == sorted(spend)


def test_region_is_the_town(spark):
    addresses = ["Calle Nesa 1963, Zelne — apt 99", "Rua Mira 5,  Bel Dor ", "no town", "Road 1,", None]
    df = spark.createDataFrame([(a,) for a in addresses], "a string")
    assert [r[0] for r in df.select(ops.region_of(df.a)).collect()] == ["Zelne", "Bel Dor", None, None, None]


def test_expired_snapshots_are_gone(spark, scratch_dir):
    def row(key: str, expires: str):
        return ("job", 0, key, "{}", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"), ts(expires))

    rows = spark.createDataFrame([row("a", "2024-01-01 01:00:00"), row("b", "2024-01-01 01:00:01")], snap.SNAPSHOT)
    snap.publish_metrics(rows, f"{scratch_dir}/v1")
    for source, target in (("v1", "v2"), ("v2", "v3")):
        kept = snap.expire_snapshots(spark, f"{scratch_dir}/{source}", f"{scratch_dir}/{target}", "2024-01-01 01:00:00")
        assert [r.metric_key for r in kept.collect()] == ["b"]


def test_expiry_keeps_windows_of_the_last_hour(spark):
    kept = snapshots.expire_metric_snapshots(spark, data_root("sf0.01"))
    newest = spark.read.parquet(f"{data_root('sf0.01')}/event_message.parquet").agg({"timestamp": "max"}).first()[0]
    rows = kept.collect()
    assert rows and all(r.expires_at > newest.replace(tzinfo=None) and r.event_count > 0 for r in rows)

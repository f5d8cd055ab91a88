"""Analytics reports on hand-built rows with expected values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from marketlens.operators import analytics as ops
from marketlens.operators import inventory as inv
from tests.builders import frame, ts


def _orders(spark, rows: list[tuple]):
    """Completed orders unless a status is given: (time, buyer, merchant, amount[, status])."""
    return frame(spark, "purchase", [
        {"transaction_id": n, "transaction_date": ts(at), "buyer_id": buyer, "customer_id": merchant,
         "total_amount": None if amount is None else Decimal(amount), "status": status[0] if status else "completed"}
        for n, (at, buyer, merchant, amount, *status) in enumerate(rows)])


def test_alerts_need_twenty_orders_and_more_than_a_fifth_failed(spark):
    cases = {"below": (20, 3), "at": (20, 4), "above": (20, 5), "few": (19, 19)}
    rows = [
        {"transaction_id": 100 * i + n, "transaction_date": ts("2024-01-01 10:59:59"), "payment_method": method,
         "status": "failed" if n < failed else "completed"}
        for i, (method, (orders, failed)) in enumerate(cases.items()) for n in range(orders)]
    found = [tuple(r) for r in ops.failed_payment_alerts(frame(spark, "purchase", rows)).collect()]
    assert found == [(dt.datetime(2024, 1, 1, 10), "above", 20, 5, 0.25)]


def test_growth_needs_the_month_before(spark):
    rows = [("2024-01-31 23:59:59", 1, 1, "100"), ("2024-02-01 00:00:00", 1, 1, "150"), ("2024-04-01 00:00:00", 1, 1, "9"),
            ("2024-02-02 00:00:00", 1, 1, "999", "failed")]
    found = {r.month.month: (r.revenue, r.prev_revenue, r.growth) for r in ops.monthly_growth(_orders(spark, rows)).collect()}
    assert found == {1: (100, None, None), 2: (150, 100, 0.5), 4: (9, None, None)}


def test_cohorts_count_a_buyer_once_a_month(spark):
    rows = [("2024-01-05 00:00:00", 1, 1, "1"), ("2024-01-06 00:00:00", 2, 1, "1"), ("2024-03-01 00:00:00", 1, 1, "1"),
            ("2024-03-02 00:00:00", 1, 1, "1"), ("2024-03-02 00:00:00", 3, 1, "1")]
    found = sorted((r.cohort_month.month, r.months_after, r.cohort_size, r.active_buyers, r.retention)
                   for r in ops.cohort_retention(_orders(spark, rows)).collect())
    assert found == [(1, 0, 2, 2, 1.0), (1, 2, 2, 1, 0.5), (3, 0, 1, 1, 1.0)]


def test_segments_of_merchants(spark):
    merchants = frame(spark, "merchant", [{"customer_id": i} for i in (1, 2, 3, 4)])
    rows = [("2024-01-01 00:00:00", 1, 1, "1000"), ("2024-01-31 00:00:00", 1, 1, "0.01"), ("2024-12-20 00:00:00", 1, 2, "5"),
            ("2024-08-01 00:00:00", 1, 3, "1000"), ("2024-08-01 00:00:00", 1, 9, "5000")]
    found = sorted(tuple(r) for r in ops.rule_based_segments(merchants, _orders(spark, rows), "2024-12-31 00:00:00").collect())
    assert found == [(1, "dormant"), (1, "high_value"), (2, "new")]


def test_one_busy_hour_is_an_anomaly(spark):
    rows = [(f"2024-01-0{1 + n // 24} {n % 24:02d}:00:00", 1, 1, "10") for n in range(30)]
    rows += [("2024-01-05 12:30:00", 1, 1, "10")] * 20
    found = ops.sales_anomaly_flags(_orders(spark, rows)).collect()
    assert [(r.customer_id, r.hour, r.orders, r.revenue) for r in found] == [(1, dt.datetime(2024, 1, 5, 12), 20, 200)]


def test_forecast_is_the_daily_mean_of_four_weeks(spark):
    orders = _orders(spark, [("2024-01-28 10:00:00", 1, 1, "1"), ("2024-01-01 00:00:00", 1, 1, "1"), ("2023-12-31 23:59:59", 1, 1, "1")])
    detail = frame(spark, "purchase_detail", [{"transaction_detail_id": n, "transaction_id": n, "product_id": 5, "quantity": 7} for n in range(3)])
    found = ops.demand_forecast(orders, detail, "2024-01-28 10:00:00").collect()
    assert sorted(r.forecast_date.day for r in found) == [1, 2, 3, 4, 29, 30, 31]
    assert {(r.product_id, r.forecast_units, r.history_units, r.active_days) for r in found} == {(5, 0.5, 14, 2)}


def test_turnover_of_stock(spark):
    moves = frame(spark, "inventory_movement", [
        {"movement_id": n, "product_id": p, "movement_type": kind, "quantity": q, "movement_date": ts(at)}
        for n, (p, kind, q, at) in enumerate([
            (1, "OUT", 6, "2024-01-31 23:59:59"), (1, "IN", 50, "2024-01-05 00:00:00"), (1, "OUT", 9, "2024-02-01 00:00:00"), (2, "OUT", 3, "2024-01-01 00:00:00")])])
    stock = frame(spark, "stock", [{"stock_id": n, "product_id": p, "available_quantity": q} for n, (p, q) in enumerate([(1, 8), (1, 4), (2, 0), (3, 5)])])
    found = sorted(tuple(r) for r in inv.stock_turnover(moves, stock, "2024-01-01", "2024-01-31").collect())
    assert found == [(1, 6, 12, 0.5), (2, 3, 0, None), (3, 0, 5, 0.0)]

"""Sales, merchant and stock operators on hand-built rows with edge cases:
order-window bounds, orders without lines, NULL plans and categories,
non-completed orders and stock NULLs."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from marketlens.operators import customers as cust
from marketlens.operators import inventory as inv
from marketlens.operators import sales as ops
from tests.builders import frame, ts

AS_OF = "2024-03-31 12:00:00"


@pytest.fixture(scope="module")
def store(spark):
    merchant = frame(spark, "merchant", [
        {"customer_id": 1, "business_name": "One", "subscription_plan": "Pro"},
        {"customer_id": 2, "business_name": "Two", "subscription_plan": "Free"},
        {"customer_id": 3, "business_name": "Three", "subscription_plan": "Free"},
        {"customer_id": 4, "business_name": "Four", "subscription_plan": None},
    ])
    product = frame(spark, "product", [
        {"product_id": 10, "name": "Novel", "category": "Books", "price": D("20.00")},
        {"product_id": 11, "name": "Kite", "category": "Toys", "price": D("60.00")},
        {"product_id": 12, "name": "Mystery", "category": None, "price": D("10.00")},
    ])
    orders = [
        (100, 1, "2024-03-30 10:00:00", "100.00", "completed"),
        (101, 1, "2024-01-01 00:00:00", "40.00", "completed"),
        (102, 2, "2024-03-01 11:00:00", "30.00", "failed"),
        (103, 4, "2024-03-31 09:00:00", "10.00", "completed"),
        (104, 1, "2023-12-31 23:59:59", "5.00", "completed"),
        (105, 1, "2024-03-29 00:00:00", "7.00", "completed"),
    ]
    purchase = frame(spark, "purchase", [
        {"transaction_id": t, "customer_id": c, "buyer_id": 9, "transaction_date": ts(d), "total_amount": D(a),
         "payment_method": "Card", "status": s}
        for t, c, d, a, s in orders
    ])
    lines = [(1, 100, 10, 2, "20.00"), (2, 100, 11, 1, "60.00"), (3, 101, 10, 2, "20.00"),
             (4, 102, 11, 1, "30.00"), (5, 103, 12, 1, "10.00"), (6, 104, 10, 1, "5.00")]
    detail = frame(spark, "purchase_detail", [
        {"transaction_detail_id": i, "transaction_id": t, "product_id": p, "quantity": q, "unit_price": D(u)}
        for i, t, p, q, u in lines
    ])
    return purchase, merchant, detail, product


def _kpis(store, grain):
    purchase, merchant, detail, product = store
    period = ops.trailing(purchase, "transaction_date", AS_OF, 90, "midnight")
    row = ops.sales_kpis(ops.joined_orders(period, merchant, detail, product), AS_OF, grain).collect()
    return tuple(row[0])


def test_kpis_line_grain_counts_an_order_once_per_line(store):
    assert _kpis(store, "line") == (D("280.00"), 4, D("56.00"), 3, D("210.00"), 2)


def test_kpis_order_grain_counts_each_order_once(store):
    assert _kpis(store, "order") == (D("180.00"), 4, D("45.00"), 3, D("110.00"), 2)


def test_kpis_empty_period_gives_no_row(store, spark):
    purchase, merchant, detail, product = store
    period = ops.trailing(purchase, "transaction_date", "2030-01-01 00:00:00", 1, "midnight")
    assert ops.sales_kpis(ops.joined_orders(period, merchant, detail, product), AS_OF).count() == 0


def test_sales_lines_drop_orders_without_lines_and_old_orders(store):
    purchase, merchant, detail, product = store
    ids = sorted(r.transaction_id for r in ops.sales_lines(purchase, merchant, detail, product, AS_OF).collect())
    assert ids == [100, 100, 101, 102, 103]


def test_overview_and_categories_over_completed_range(store):
    purchase, merchant, detail, product = store
    orders = ops.joined_orders(ops.completed_orders(purchase, "2024-03-01", "2024-03-31"), merchant, detail, product)
    assert tuple(ops.sales_overview(orders).collect()[0]) == (D("110.00"), 2, D("55.00"))
    lines = ops.completed_sales(purchase, merchant, detail, product, "2024-03-01", "2024-03-31")
    cats = {r.category: (r.revenue, r.lines) for r in ops.category_revenue(lines).collect()}
    assert cats == {"Books": (D("40.00"), 1), "Toys": (D("60.00"), 1)}


def test_overview_of_empty_range_is_one_zero_row(store):
    purchase, merchant, detail, product = store
    orders = ops.joined_orders(ops.completed_orders(purchase, "2030-01-01", "2030-01-02"), merchant, detail, product)
    assert tuple(ops.sales_overview(orders).collect()[0]) == (D("0.00"), 0, None)


def test_customer_metrics_keep_orderless_merchants_and_drop_failed_only(store):
    purchase, merchant, _, _ = store
    got = {r.customer_id: (r.total_transactions, r.total_revenue, r.avg_order_value)
           for r in cust.customer_metrics(merchant, purchase).collect()}
    assert got == {1: (4, D("152.00"), D("38.00")), 4: (1, D("10.00"), D("10.00")), 3: (0, None, None)}
    metrics = cust.customer_metrics(merchant, purchase)
    assert cust.active_customers(metrics).collect()[0][0] == 2
    plans = {r.subscription_plan: (r.revenue, r.merchants) for r in cust.plan_metrics(metrics).collect()}
    assert plans == {"Pro": (D("152.00"), 1), "Free": (D("0.00"), 1)}


def test_stock_labels_at_the_bounds(spark):
    stock = frame(spark, "stock", [
        {"stock_id": i, "product_id": i, "available_quantity": q, "reorder_point": 10}
        for i, q in enumerate([10, 11, 15, 16, None])
    ] + [{"stock_id": 9, "product_id": 9, "available_quantity": 3, "reorder_point": None}])
    got = [r.stock_status for r in inv.classify_stock(stock).orderBy("stock_id").collect()]
    assert got == [inv.CRITICAL, inv.LOW, inv.LOW, inv.OPTIMAL, inv.OPTIMAL, inv.OPTIMAL]
    top = inv.critical_stock(inv.classify_stock(stock), 10).collect()
    assert [(r.rank, r.stock_id) for r in top] == [(1, 0)]


def test_customer_orders_keep_orderless_merchants(store):
    purchase, merchant, _, _ = store
    rows = cust.customer_orders(merchant, purchase).collect()
    assert sorted((r.customer_id, r.transaction_id or 0) for r in rows) == [
        (1, 100), (1, 101), (1, 104), (1, 105), (3, 0), (4, 103)]


def test_full_listing_numbers_every_row(spark):
    df = spark.createDataFrame([(3,), (1,), (2,), (2,)], "v int")
    rows = ops.ranked(df, [F.col("v").desc()], None, ["v"]).collect()
    assert [(r.rank, r.v) for r in rows] == [(1, 3), (2, 2), (3, 2), (4, 1)]

"""Warehouse loads on hand-built rows: partition replacement, reruns and
table creation."""

from __future__ import annotations

import os
from decimal import Decimal as D

from pyspark.sql import functions as F

from marketlens.operators import sales as ops
from marketlens.plans import warehouse
from tests.builders import frame, ts


def _store(spark):
    merchant = frame(spark, "merchant", [{"customer_id": 1, "business_name": "One", "subscription_plan": "Pro"}])
    product = frame(spark, "product", [{"product_id": 10, "name": "Novel", "category": "Books"}])
    purchase = frame(spark, "purchase", [
        {"transaction_id": 1, "customer_id": 1, "transaction_date": ts("2024-03-01 10:00:00"),
         "total_amount": D("10.00"), "status": "completed"},
        {"transaction_id": 2, "customer_id": 1, "transaction_date": ts("2024-03-02 10:00:00"),
         "total_amount": D("20.00"), "status": "pending"},
    ])
    detail = frame(spark, "purchase_detail", [
        {"transaction_detail_id": 1, "transaction_id": 1, "product_id": 10, "quantity": 1, "unit_price": D("10.00")},
        {"transaction_detail_id": 2, "transaction_id": 2, "product_id": 10, "quantity": 2, "unit_price": D("10.00")},
        {"transaction_detail_id": 3, "transaction_id": 2, "product_id": 10, "quantity": 2, "unit_price": D("10.00")},
    ])
    return purchase, merchant, detail, product


def test_kpi_load_replaces_only_its_date(spark, scratch_dir):
    purchase, merchant, detail, product = _store(spark)
    target = os.path.join(scratch_dir, "kpis")

    def load(as_of):
        period = ops.trailing(purchase, "transaction_date", as_of, 90, "midnight")
        return warehouse.load_daily_kpis(ops.joined_orders(period, merchant, detail, product), target, as_of)

    load("2024-03-01 12:00:00")
    load("2024-03-02 12:00:00")
    table = load("2024-03-02 12:00:00")
    by_date = {r.metric_date.isoformat(): r.n for r in table.groupBy("metric_date").agg(F.count("*").alias("n")).collect()}
    assert by_date == {"2024-03-01": 6, "2024-03-02": 6}
    revenue = table.filter((F.col("metric_name") == "total_revenue") & (F.col("metric_date") == "2024-03-02"))
    assert revenue.first().metric_value == D("30.00")


def test_kpi_load_with_no_orders_writes_nothing(spark, scratch_dir):
    purchase, merchant, detail, product = _store(spark)
    target = os.path.join(scratch_dir, "kpis")
    period = ops.trailing(purchase, "transaction_date", "2030-01-01 00:00:00", 1, "midnight")
    table = warehouse.load_daily_kpis(ops.joined_orders(period, merchant, detail, product), target, "2030-01-01")
    assert table.count() == 0 and table.columns == ["metric_name", "metric_value", "metric_date", "processed_at"]


def test_sales_summary_keeps_identical_lines_and_replaces_dates(spark, scratch_dir):
    purchase, merchant, detail, product = _store(spark)
    target = os.path.join(scratch_dir, "sales")
    lines = ops.sales_lines(purchase, merchant, detail, product, "2024-03-02 12:00:00", 90)
    warehouse.load_sales_summary(lines, target)
    table = warehouse.load_sales_summary(lines, target)
    got = sorted((r.transaction_id, r.transaction_date.isoformat(), r.quantity) for r in table.collect())
    assert got == [(1, "2024-03-01", 1), (2, "2024-03-02", 2), (2, "2024-03-02", 2)]


def test_inventory_status_overwrites_and_sorts(spark, scratch_dir):
    stock = frame(spark, "stock", [
        {"stock_id": i, "product_id": i, "available_quantity": q, "reorder_point": 10, "warehouse_location": " North "}
        for i, q in enumerate([50, None, 5, 12])
    ])
    target = os.path.join(scratch_dir, "inventory")
    warehouse.load_inventory_status(stock, target)
    table = warehouse.load_inventory_status(stock, target).collect()
    assert [r.available_quantity for r in table] == [5, 12, 50, None]
    assert {r.warehouse_location for r in table} == {" North "}


def test_warehouse_tables_are_created_once(spark, scratch_dir):
    paths = warehouse.ensure_tables(spark, scratch_dir)
    again = warehouse.ensure_tables(spark, scratch_dir)
    assert paths == again and set(paths) == {
        "kpis_summary", "sales_summary", "inventory_status", "realtime_events", "customer_sessions"}
    assert warehouse.read_warehouse(spark, paths["kpis_summary"], warehouse.KPIS_SUMMARY).count() == 0

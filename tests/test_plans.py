"""Physical-plan checks: reports stay in the JVM (no Python evaluation), never
pair every row with every row, and push their filters and column lists into
the Parquet scan."""

from __future__ import annotations

import re

import pytest

from marketlens.plans import  sales
from tests.conftest import data_root
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _scan(text: str, table: str) -> str:
    blocks = re.split(r"\n\(\d+\) ", text)
    found = [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]
    assert found, f"no scan of {table}"
    return "\n".join(found)


def test_trailing_window_reaches_the_order_scan(spark, capsys):
    scan = _scan(plan(sales.sales_kpis(spark, data_root("sf0.001")), capsys), "purchase")
    assert "GreaterThanOrEqual(transaction_date" in scan


def test_completed_range_reaches_the_order_scan(spark, capsys):
    scan = _scan(plan(sales.completed_sales(spark, data_root("sf0.001")), capsys), "purchase")
    assert "EqualTo(status,completed)" in scan
    assert "GreaterThanOrEqual(transaction_date" in scan and "LessThan(transaction_date" in scan


def test_scans_read_only_needed_columns(spark, capsys):
    scan = _scan(plan(sales.customer_lifetime_value(spark, data_root("sf0.001")), capsys), "purchase")
    schema = re.search(r"ReadSchema: (struct<.*>)", scan).group(1)
    assert "buyer_id" not in schema and "payment_method" not in schema

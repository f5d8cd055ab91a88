"""Sales, merchant and stock reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from marketlens.plans import sales as plans
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (plans.sales_lines, plans.SALES_LINES_SQL),
    (plans.sales_kpis, plans.SALES_KPIS_SQL),
    (plans.sales_kpis_line_grain, plans.SALES_KPIS_LINE_GRAIN_SQL),
    (plans.kpis_long, plans.KPIS_LONG_SQL),
    (plans.completed_sales, plans.COMPLETED_SALES_SQL),
    (plans.sales_overview, plans.SALES_OVERVIEW_SQL),
    (plans.daily_sales, plans.DAILY_SALES_SQL),
    (plans.category_revenue, plans.CATEGORY_REVENUE_SQL),
    (plans.top_categories, plans.TOP_CATEGORIES_SQL),
    (plans.recent_sales, plans.RECENT_SALES_SQL),
    (plans.customer_metrics, plans.CUSTOMER_METRICS_SQL),
    (plans.active_customers, plans.ACTIVE_CUSTOMERS_SQL),
    (plans.plan_metrics, plans.PLAN_METRICS_SQL),
    (plans.top_customers, plans.TOP_CUSTOMERS_SQL),
    (plans.customer_lifetime_value, plans.CUSTOMER_LIFETIME_VALUE_SQL),
    (plans.classify_stock, plans.CLASSIFY_STOCK_SQL),
    (plans.stock_status_counts, plans.STOCK_STATUS_COUNTS_SQL),
    (plans.inventory_summary, plans.INVENTORY_SUMMARY_SQL),
    (plans.critical_stock, plans.CRITICAL_STOCK_SQL),
    (plans.stock_turnover, plans.STOCK_TURNOVER_SQL),
    (plans.table_profile, plans.TABLE_PROFILE_SQL),
    (plans.sales_overview_line_grain, plans.SALES_OVERVIEW_LINE_GRAIN_SQL),
    (plans.daily_sales_line_grain, plans.DAILY_SALES_LINE_GRAIN_SQL),
    (plans.stock_by_warehouse, plans.STOCK_BY_WAREHOUSE_SQL),
    (plans.top_categories_line_grain, plans.TOP_CATEGORIES_LINE_GRAIN_SQL),
    (plans.sales_cube, plans.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    root = data_root(folder)
    assert_same(report(spark, root), duck(root), sql)

"""Analytics reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from marketlens.plans import analytics as plans
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (plans.monthly_growth, plans.MONTHLY_GROWTH_SQL),
    (plans.cohort_retention, plans.COHORT_RETENTION_SQL),
    (plans.customer_journey_transitions, plans.CUSTOMER_JOURNEY_TRANSITIONS_SQL),
    (plans.failed_payment_alerts, plans.FAILED_PAYMENT_ALERTS_SQL),
    (plans.hourly_failed_orders_by_merchant, plans.HOURLY_FAILED_ORDERS_BY_MERCHANT_SQL),
    (plans.rule_based_segments, plans.RULE_BASED_SEGMENTS_SQL),
    (plans.sales_anomaly_flags, plans.SALES_ANOMALY_FLAGS_SQL),
    (plans.demand_forecast, plans.DEMAND_FORECAST_SQL),
    (plans.product_recommendations, plans.PRODUCT_RECOMMENDATIONS_SQL),
    (plans.search_performance, plans.SEARCH_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    root = data_root(folder)
    assert_same(report(spark, root), duck(root), sql)

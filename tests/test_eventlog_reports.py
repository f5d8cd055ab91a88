"""Event-log reports against their DuckDB statements."""

from __future__ import annotations

import pytest

from marketlens.plans import eventlog as plans
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (plans.event_type_stats, plans.EVENT_TYPE_STATS_SQL),
    (plans.customer_transaction_stats, plans.CUSTOMER_TRANSACTION_STATS_SQL),
    (plans.category_event_stats, plans.CATEGORY_EVENT_STATS_SQL),
    (plans.event_overview, plans.EVENT_OVERVIEW_SQL),
    (plans.hourly_activity, plans.HOURLY_ACTIVITY_SQL),
    (plans.event_log_summary, plans.EVENT_LOG_SUMMARY_SQL),
    (plans.daily_transactions, plans.DAILY_TRANSACTIONS_SQL),
    (plans.customer_activity, plans.CUSTOMER_ACTIVITY_SQL),
    (plans.product_performance, plans.PRODUCT_PERFORMANCE_SQL),
    (plans.most_active_customers, plans.MOST_ACTIVE_CUSTOMERS_SQL),
    (plans.recent_events, plans.RECENT_EVENTS_SQL),
    (plans.recent_trend, plans.RECENT_TREND_SQL),
    (plans.dedupe_event_log, plans.DEDUPE_EVENT_LOG_SQL),
    (plans.sessionize_events, plans.SESSIONIZE_EVENTS_SQL),
    (plans.session_outcomes, plans.SESSION_OUTCOMES_SQL),
    (plans.session_conversion_funnel, plans.SESSION_CONVERSION_FUNNEL_SQL),
    (plans.event_log_retention, plans.EVENT_LOG_RETENTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    root = data_root(folder)
    assert_same(report(spark, root), duck(root), sql)


def test_retained_rows_by_date(spark):
    from marketlens.operators.eventlog import retain_events
    from marketlens.sources.tables import read_table

    root = data_root("sf0.01")
    log = read_table(spark, root, "realtime_event")
    as_of = plans.log_clock(log)
    assert_same(retain_events(log, as_of, plans.RETENTION_DAYS), duck(root), plans.EVENT_LOG_RETENTION_SQL)

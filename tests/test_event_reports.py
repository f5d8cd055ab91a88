"""Flat-event reports against their DuckDB statements, plus checks for the
reports SQL cannot state exactly."""

from __future__ import annotations

import pytest

from marketlens.plans import events as plans
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (plans.parse_events, plans.PARSE_EVENTS_SQL),
    (plans.explode_items, plans.EXPLODE_ITEMS_SQL),
    (plans.windowed_transactions, plans.WINDOWED_TRANSACTIONS_SQL),
    (plans.windowed_behavior, plans.WINDOWED_BEHAVIOR_SQL),
    (plans.windowed_categories, plans.WINDOWED_CATEGORIES_SQL),
    (plans.late_event_drops, plans.LATE_EVENT_DROPS_SQL),
    (plans.pack_behavior, plans.PACK_BEHAVIOR_SQL),
    (plans.behavior_to_interactions, plans.BEHAVIOR_TO_INTERACTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    root = data_root(folder)
    assert_same(report(spark, root), duck(root), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_customers_meet_accuracy(spark, folder):
    root = data_root(folder)
    approx = {r["window_start"]: r for r in plans.windowed_unique_customers_approx(spark, root).collect()}
    exact = {r["window_start"]: r for r in plans.windowed_transactions(spark, root).collect()}
    assert approx.keys() == exact.keys()
    within = 0
    for start, row in exact.items():
        est, true = approx[start]["unique_customers_approx"], row["unique_customers"]
        assert approx[start]["transaction_count"] == row["transaction_count"]
        if true <= 10:
            assert abs(est - true) <= 1
        within += abs(est - true) <= 0.1 * true
    assert within >= 0.95 * len(exact)


def test_event_parsing_of_wrong_types_matches_sql(spark):
    import duckdb

    from marketlens.operators import events as ev
    from tests.builders import event, frame

    rows = [
        event(0, {"event_type": "x", "customer_id": "abc", "quantity": 2.5, "total_amount": "1.5",
                  "timestamp": "2024-01-01T00:00:00Z", "items": [{"quantity": "z", "unit_price": 1}]}),
        event(1, None, raw="[1,2]"),
        event(2, None, raw='"text"'),
        event(3, {"event_type": 5, "customer_id": 7, "timestamp": "2024-01-01T10:00:00+02:00"}),
        event(4, None, raw="not json"),
    ]
    raw = frame(spark, "event_message", rows)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("event_message", raw.toPandas())
    assert_same(ev.parse_events(raw), con, plans.PARSE_EVENTS_SQL)

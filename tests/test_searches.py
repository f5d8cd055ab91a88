"""Which search a product view or cart event is credited to."""

import json

from tests.builders import frame, ts

from marketlens.operators.searches import search_performance


def _row(i, kind, at, term=None, customer=1, results=5, metadata=None):
    text = metadata if metadata is not None else json.dumps({"search_term": term, "results_count": results})
    return {"behavior_id": i, "customer_id": customer, "event_type": kind, "timestamp": ts(f"2024-01-01 {at}"), "metadata": text}


def test_only_the_latest_search_within_the_window_is_credited(spark):
    rows = [
        _row(1, "search", "10:00:00", " Red Mug\u00a0"), _row(2, "search", "10:10:00", "lamp", results=0),
        _row(3, "product_view", "10:40:00"), _row(4, "add_to_cart", "10:40:01"),
        _row(5, "search", "11:00:00", "red mug"), _row(6, "add_to_cart", "11:00:00"), _row(7, "add_to_cart", "11:05:00"),
        _row(8, "search", "12:00:00", metadata='{"search_term": "cut'), _row(9, "search", "12:00:00", "", customer=None),
        _row(10, "product_view", "12:00:01", customer=None), _row(11, "product_view", "12:00:01"), _row(12, "Search", "12:00:00", "lamp"),
    ]
    found = {r.search_term: tuple(r)[1:] for r in search_performance(frame(spark, "behavior", rows)).collect()}
    assert found == {"red mug": (2, 0, 0, 1), "lamp": (1, 1, 1, 0), None: (2, 0, 1, 0)}

"""Category figures served from hand-built snapshots."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from marketlens.operators import snapshots as snap

AT = dt.datetime(2024, 6, 1, 12)


def _values(*rows):
    return [{"category": c, "product_sales": n, "category_revenue": r} for c, n, r in rows]


def _snapshot(key, value, written, lives, batch=0):
    start = AT + dt.timedelta(seconds=written)
    fields = {"job": "made_up", "batch_id": batch, "metric_key": key, "value_json": json.dumps(value), "window_start": None,
              "written_at": start, "expires_at": start + dt.timedelta(seconds=lives)}
    return tuple(fields[f.name] for f in snap.SNAPSHOT.fields)


def test_category_totals_add_up_lists_and_title_case_labels(spark):
    lists = [_values(("home garden", 2, 1.5), (None, 1, 2.0)), _values(("home garden", 3, 0.25), ("Home garden", 1, 1.0)), []]
    rows = spark.createDataFrame([(json.dumps(x),) for x in lists] + [(None,)], "value_json string")
    found = sorted((r.category, r.product_sales, r.category_revenue) for r in snap.category_totals(rows).collect())
    assert found == [("Home Garden", 1, Decimal("1.00")), ("Home Garden", 5, Decimal("1.75")), ("Unknown", 1, Decimal("2.00"))]


def test_live_change_feed_list_is_served_whole_else_the_windows(spark):
    toys, books = _values(("Toys", 4, 8.0), ("Books", 1, 2.0)), _values(("Books", 9, 9.0))
    rows = [
        _snapshot(snap.CDC_PRODUCTS_KEY, books, 0, 300), _snapshot(snap.CDC_PRODUCTS_KEY, toys, 10, 300, 1),
        _snapshot(f"{snap.WINDOW_PRODUCTS_PREFIX}Toys", _values(("Toys", 1, 3.0))[0], 0, 3600),
        _snapshot(f"{snap.WINDOW_PRODUCTS_PREFIX}Home", _values((None, 2, 5.0))[0], 0, 3600),
    ]
    table = spark.createDataFrame(rows, snap.SNAPSHOT)

    def served(seconds):
        found = snap.current_product_metrics(table, AT + dt.timedelta(seconds=seconds)).collect()
        return sorted((r.source, r.category, r.product_sales, r.category_revenue) for r in found)

    assert served(309) == [("change_feed", "Books", 1, Decimal("2.00")), ("change_feed", "Toys", 4, Decimal("8.00"))]
    assert served(310) == [("windowed", "Home", 2, Decimal("5.00")), ("windowed", "Toys", 1, Decimal("3.00"))]
    assert served(3600) == []

"""Conforming jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from marketlens.plans import conform as plans
from tests.conftest import data_root
from tests.oracle import assert_same, duck

CASES = [
    (plans.insert_missing_merchants, plans.INSERT_MISSING_MERCHANTS_SQL),
    (plans.resolve_products, plans.RESOLVE_PRODUCTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    root = data_root(folder)
    assert_same(report(spark, root), duck(root), sql)

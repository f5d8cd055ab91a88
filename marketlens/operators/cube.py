"""Sales figures for every choice of dashboard filters, in one table."""

from __future__ import annotations

from functools import reduce
from itertools import product as choices

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL

AXES = {"by_month": "month", "by_plan": "subscription_plan", "by_category": "category"}
MEASURES = ("revenue", "units", "orders", "buyers")


def _cells(cell: Column) -> Column:
    """The eight cells, from all axes to none, that the values ``cell`` count towards."""
    return F.array(*[
        F.struct(*[F.lit(used).alias(flag) for flag, used in zip(AXES, by)],
                 *[(cell[axis] if used else F.lit(None).cast("date" if axis == "month" else "string")).alias(axis) for axis, used in zip(AXES.values(), by)])
        for by in choices((True, False), repeat=len(AXES))])


def _distinct_in_cells(lines: DataFrame, key: str, name: str) -> DataFrame:
    """How many values of ``key`` each cell has. One row per value lists the cells
    that it counts in, so lines are shuffled once instead of once per choice of axes."""
    found = lines.filter(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*AXES.values())).alias("_at"))
    cells = found.select(F.explode(F.array_distinct(F.flatten(F.transform("_at", _cells)))).alias("_cell"))
    return cells.groupBy("_cell").agg(F.count(F.lit(1)).alias(name)).select("_cell.*", name)


def sales_cube(lines: DataFrame) -> DataFrame:
    """Revenue, units, orders and buyers by month, plan and category with all subtotals.

    ``lines`` has ``transaction_id``, ``buyer_id``, the three axes, ``quantity``
    and ``unit_price``. The ``by_`` columns tell by which axes a row is split;
    in the others it has NULL, which is also a value of its own where it is
    stored.
    """
    lines = lines.groupBy(*AXES.values(), "transaction_id", "buyer_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"), F.sum("quantity").alias("units")).checkpoint()
    sums = lines.groupBy(*AXES.values()).agg(F.sum("revenue").alias("revenue"), F.sum("units").alias("units"))
    sums = sums.select(F.explode(_cells(F.struct(*AXES.values()))).alias("_cell"), "revenue", "units").select("_cell.*", "revenue", "units")
    counts = [_distinct_in_cells(lines, "transaction_id", "orders"), _distinct_in_cells(lines, "buyer_id", "buyers")]
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [sums, *counts])
    return both.groupBy(*AXES, *AXES.values()).agg(*[
        F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL if m == "revenue" else "bigint").alias(m) for m in MEASURES])

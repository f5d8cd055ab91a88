"""Stock operators: status labels against reorder points, and stock turnover."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.timeframe import Instant, within_days
from marketlens.operators.sales import ranked

# Stock status labels, in the store's own language: critical, low, optimal.
CRITICAL, LOW, OPTIMAL = "Crítico", "Bajo", "Óptimo"

STOCK_COLUMNS = ("stock_id", "product_id", "available_quantity", "reorder_point", "warehouse_location")


def classify_stock(stock: DataFrame, low_factor: float | Decimal = Decimal("1.5")) -> DataFrame:
    """Label each stock row: critical at or below its reorder point, low at or
    below ``low_factor`` times it, optimal otherwise or when a value is NULL."""
    qty, point = F.col("available_quantity"), F.col("reorder_point")
    factor = F.lit(Decimal(str(low_factor)))
    status = (
        F.when(qty.isNull() | point.isNull(), OPTIMAL)
        .when(qty <= point, CRITICAL)
        .when(qty <= point * factor, LOW)
        .otherwise(OPTIMAL)
    )
    return stock.select(*STOCK_COLUMNS, status.alias("stock_status"))


def stock_status_counts(classified: DataFrame) -> DataFrame:
    """Number of stock rows per status that occurs."""
    return classified.groupBy("stock_status").agg(F.count(F.lit(1)).alias("rows"))


def inventory_summary(classified: DataFrame) -> DataFrame:
    """Total stock rows and how many are critical; one row."""
    return classified.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("stock_status") == CRITICAL).alias("critical_products"),
    )


def critical_stock(classified: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` critical rows with the least stock."""
    order = [F.col(c).asc_nulls_last() for c in ("available_quantity", "product_id", "warehouse_location", "stock_id")]
    return ranked(
        classified.filter(F.col("stock_status") == CRITICAL), order, k,
        ["stock_id", "product_id", "available_quantity", "reorder_point", "warehouse_location"],
    )


def stock_turnover(movement: DataFrame, stock: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Outbound units in [start, end] against units on hand, per product.

    Both sides are reduced to one row per product before the full outer
    join, so the join never sees more than two rows per key.
    """
    is_out = (F.col("movement_type") == "OUT") & within_days(F.col("movement_date"), start, end)
    outbound = (
        movement.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum(F.when(is_out, F.col("quantity"))).alias("_out"))
    )
    on_hand = (
        stock.filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("available_quantity").alias("on_hand"))
    )
    joined = outbound.join(on_hand, "product_id", "full")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_out"), F.lit(0)).cast("bigint").alias("outbound_units"),
        F.col("on_hand").cast("bigint"),
        F.when(F.col("on_hand") != 0, F.coalesce(F.col("_out"), F.lit(0)) / F.col("on_hand"))
        .cast("double").alias("turnover"),
    )


def stock_by_warehouse(classified: DataFrame) -> DataFrame:
    """Per warehouse location as stored (NULL its own group): stock rows,
    distinct products, units on hand and critical rows."""
    return classified.groupBy("warehouse_location").agg(
        F.count(F.lit(1)).alias("stock_rows"),
        F.countDistinct("product_id").alias("products"),
        F.sum("available_quantity").cast("bigint").alias("units_on_hand"),
        F.count_if(F.col("stock_status") == CRITICAL).alias("critical_rows"),
    )


def stock_ledger(movements: DataFrame, stock: DataFrame) -> DataFrame:
    """Each product's stock at the end of every day on which it moved.

    ``balance`` adds up the movements so far; ``closing_units`` counts back from
    today's ``stock``. They differ by what no movement explains. Movements without
    a date come first. A product that never moved has one row without a date.
    """
    kind, units = F.upper(F.trim("movement_type")), F.col("quantity").cast("bigint")
    signed = F.when(kind.isin("IN", "RETURN", "ADJUST"), units).when(kind == "OUT", -units).otherwise(0)
    # One row per product and day: few enough to order, however often a product moves.
    daily = movements.filter(F.col("product_id").isNotNull()).groupBy("product_id", F.to_date("movement_date").alias("ledger_date")).agg(
        F.coalesce(F.sum(signed), F.lit(0)).alias("net_units"))
    on_hand = stock.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.sum("available_quantity").alias("_on_hand"))
    rows = daily.join(on_hand, "product_id", "full").withColumn("net_units", F.coalesce("net_units", F.lit(0)))
    of_product = Window.partitionBy("product_id")
    so_far = of_product.orderBy(F.col("ledger_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    balance = F.sum("net_units").over(so_far)
    return rows.select("product_id", "ledger_date", "net_units", balance.alias("balance"),
                       (F.col("_on_hand") - F.sum("net_units").over(of_product) + balance).alias("closing_units"))

"""Sales operators over the store's orders, order lines, merchants and products.

Two families:

* trailing-window sales (``sales_lines``, ``sales_kpis``) for the daily KPI job,
  over orders of any status;
* completed sales in a calendar range (``completed_sales`` and the reports
  built on it) for the sales dashboard.

Scale notes. Order lines are the big table and one best seller sits on about
a tenth of them, so order-grain figures never shuffle lines by product: lines
are reduced to one row per order (a partial-aggregated count) and joined to
the orders. Merchants and products are dimensions; Spark broadcasts them only
while their measured size is under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a sort-merge join (with adaptive skew splitting) beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, exact_mean, half_up, mean_of
from marketlens.functions.timeframe import Instant, days_before, instant, midnight, within_days
from marketlens.operators.ordering import lookup, numbered_rows

COMPLETED = "completed"


def trailing(df: DataFrame, ts_col: str, as_of: Instant, days: int, align: str = "instant") -> DataFrame:
    """Rows with ``ts_col`` at or after ``days`` before ``as_of``; no upper bound.

    ``align="midnight"`` counts back from the start of ``as_of``'s day.
    """
    start = midnight(as_of) if align == "midnight" else instant(as_of)
    return df.filter(F.col(ts_col) >= start - F.make_dt_interval(F.lit(days)))


def between_dates(df: DataFrame, ts_col: str, start: Instant, end: Instant) -> DataFrame:
    """Rows whose ``ts_col`` falls on a UTC date in [start, end]."""
    return df.filter(within_days(F.col(ts_col), start, end))


def _lines_of(orders: DataFrame, detail: DataFrame, product: DataFrame) -> DataFrame:
    """The lines of ``orders`` with their products. Products come last, so only
    the lines of these orders meet them."""
    return orders.join(detail.select("transaction_id", "product_id", "quantity", "unit_price"), "transaction_id").join(
        product.select(
            "product_id",
            F.col("name").alias("product_name"),
            "category",
            F.col("price").alias("product_price"),
        ),
        "product_id",
    )


def _orders_with_merchant(purchase: DataFrame, merchant: DataFrame) -> DataFrame:
    return purchase.join(
        merchant.select("customer_id", "business_name", "subscription_plan"), "customer_id"
    )


SALES_LINE_COLUMNS = (
    "transaction_id", "transaction_date", "total_amount", "payment_method", "status",
    "customer_id", "business_name", "subscription_plan", "quantity", "unit_price",
    "product_id", "product_name", "category", "product_price",
)


def sales_lines(
    purchase: DataFrame,
    merchant: DataFrame,
    detail: DataFrame,
    product: DataFrame,
    as_of: Instant,
    days: int = 90,
) -> DataFrame:
    """One row per order line of orders placed since ``as_of``'s midnight minus
    ``days``, any status, joined to merchant and product (inner joins)."""
    orders = _orders_with_merchant(trailing(purchase, "transaction_date", as_of, days, "midnight"), merchant)
    return _lines_of(orders, detail, product).select(*SALES_LINE_COLUMNS)


def joined_orders(purchase: DataFrame, merchant: DataFrame, detail: DataFrame, product: DataFrame) -> DataFrame:
    """Orders that survive the four-table inner join, one row each, with
    ``line_count`` = how many joined lines they have.

    The (already period-filtered) orders are joined to the line keys first,
    so only the period's lines are counted; merchants and products enter as
    semi joins and never multiply rows. Lines are grouped per order, where
    no key is hot (an order has a handful of lines).
    """
    orders = purchase.join(merchant.select("customer_id"), "customer_id", "left_semi")
    keep = [c for c in orders.columns if c != "transaction_id"]
    return (
        orders.join(detail.select("transaction_id", "product_id"), "transaction_id")
        .join(product.select("product_id"), "product_id", "left_semi")
        .groupBy("transaction_id")
        .agg(*[F.any_value(c).alias(c) for c in keep], F.count(F.lit(1)).alias("line_count"))
    )


def sales_kpis(orders: DataFrame, as_of: Instant, grain: str = "order") -> DataFrame:
    """Six sales KPIs over ``joined_orders`` (already cut to the period).

    ``grain="order"`` counts each order once. ``grain="line"`` reproduces
    the line-grain arithmetic in which an order's total counts once per
    joined line; order and merchant counts stay distinct either way.
    One row, or none when there are no orders.
    """
    if grain not in ("order", "line"):
        raise ValueError("grain must be 'order' or 'line'")
    weight = F.lit(1) if grain == "order" else F.col("line_count")
    amount = F.col("total_amount") * weight
    recent = F.col("transaction_date") >= days_before(as_of, 30)
    summary = orders.agg(
        F.sum(amount).alias("_revenue"),
        F.sum(F.when(F.col("total_amount").isNotNull(), weight)).alias("_weight"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.countDistinct("customer_id").alias("unique_customers"),
        F.sum(F.when(recent, amount)).alias("_recent"),
        F.count(F.when(recent, F.lit(1))).alias("transactions_30d"),
    ).filter(F.col("total_transactions") > 0)
    return summary.select(
        half_up(F.col("_revenue")).alias("total_revenue"),
        F.col("total_transactions"),
        exact_mean(F.col("_revenue"), F.col("_weight")).alias("avg_order_value"),
        F.col("unique_customers"),
        half_up(F.coalesce(F.col("_recent"), F.lit(0))).alias("revenue_30d"),
        F.col("transactions_30d"),
    )


KPI_NAMES = (
    "total_revenue", "total_transactions", "avg_order_value",
    "unique_customers", "revenue_30d", "transactions_30d",
)


def kpis_long(kpis: DataFrame, as_of: Instant) -> DataFrame:
    """Unpivot the six KPIs to ``metric_name, metric_value, metric_date``."""
    cast = kpis.select([F.col(n).cast("decimal(15,2)").alias(n) for n in KPI_NAMES])
    return cast.unpivot([], list(KPI_NAMES), "metric_name", "metric_value").select(
        "metric_name",
        F.col("metric_value").cast("decimal(15,2)"),
        F.to_date(instant(as_of)).alias("metric_date"),
    )


COMPLETED_SALES_COLUMNS = (
    "transaction_id", "transaction_date", "total_amount", "payment_method",
    "business_name", "subscription_plan", "quantity", "unit_price", "product_name", "category",
)


def completed_orders(purchase: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Orders with status exactly ``completed`` placed on a UTC date in [start, end]."""
    return between_dates(purchase.filter(F.col("status") == COMPLETED), "transaction_date", start, end)


def completed_sales(
    purchase: DataFrame, merchant: DataFrame, detail: DataFrame, product: DataFrame,
    start: Instant, end: Instant,
) -> DataFrame:
    """Completed order lines in a calendar range, with merchant and product details."""
    orders = _orders_with_merchant(completed_orders(purchase, start, end), merchant)
    return _lines_of(orders, detail, product).select(*COMPLETED_SALES_COLUMNS)


def sales_overview(orders: DataFrame) -> DataFrame:
    """Revenue, order count and mean order value; exactly one row."""
    return orders.agg(
        half_up(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        mean_of(F.col("total_amount")).alias("avg_order_value"),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Revenue and order count per UTC date that has orders."""
    return orders.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def category_revenue(lines: DataFrame) -> DataFrame:
    """Line revenue (quantity x unit price) and line count per non-NULL category."""
    return (
        lines.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(
            F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0)).cast(TOTAL).alias("revenue"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


def ranked(df: DataFrame, order: list[Column], k: int | None, columns: list[str]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit(k)`` plans as a per-partition top-k and a merge of k
    rows per partition; only those k rows are then numbered, so no step
    gathers the whole input in one task. Without ``k`` all rows are numbered,
    in even runs of the order.
    """
    if k is None:
        return numbered_rows(df, order, "rank").select(F.col("rank").cast("int").alias("rank"), *columns).orderBy("rank")
    top = df.orderBy(*order).limit(k)
    numbered = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.select("rank", *columns)


def top_categories(category_rev: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with most line revenue."""
    return ranked(
        category_rev, [F.col("revenue").desc(), F.col("category").asc()], k,
        ["category", "revenue"],
    )


def recent_sales(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest completed order lines."""
    order = [F.col("transaction_date").desc_nulls_last()] + [
        F.col(c).asc_nulls_last()
        for c in ("transaction_id", "business_name", "product_name", "total_amount", "payment_method")
    ]
    return ranked(
        lines, order, k,
        ["transaction_date", "transaction_id", "business_name", "product_name", "total_amount", "payment_method"],
    )


def sales_overview_line_grain(lines: DataFrame) -> DataFrame:
    """The dashboard's own arithmetic over completed lines: every joined
    line carries its order's total, so revenue and the mean count an order
    once per line and the transaction count is a line count. Kept beside the
    order-grain overview because it is the number the dashboard showed."""
    return lines.agg(
        half_up(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("total_revenue"),
        F.count(F.lit(1)).alias("total_transactions"),
        mean_of(F.col("total_amount")).alias("avg_order_value"),
    )


def daily_sales_line_grain(lines: DataFrame) -> DataFrame:
    """Per UTC date, the sum of order totals over joined lines (an order
    counts once per line) and the line count."""
    return lines.groupBy(F.to_date("transaction_date").alias("sale_date")).agg(
        F.sum("total_amount").cast(TOTAL).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
    )


def category_revenue_line_grain(lines: DataFrame) -> DataFrame:
    """Per non-NULL category, the sum of order totals over joined lines (an
    order's total counts once per line in each of its categories): the
    dashboard's category figure, kept beside the line-amount one."""
    return (
        lines.filter(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.sum("total_amount").cast(TOTAL).alias("revenue"))
    )


def sales_load_reconciliation(
    purchase: DataFrame, merchant: DataFrame, detail: DataFrame, product: DataFrame, as_of: Instant, days: int = 90,
) -> DataFrame:
    """What ``sales_lines`` loads of each day's orders, and what it leaves out and why.

    One row per order date and outcome, which is the first that holds:
    ``no_order`` (lines whose order does not exist), ``no_date``,
    ``no_merchant``, ``no_lines``, ``no_product`` (none of the lines has a known
    product), ``partial`` (some have none) or ``loaded``. ``lines`` minus
    ``lost_lines``, summed over all rows, is the number of rows loaded.

    Lines of older orders are dropped before the rest meet the products.
    """
    start = midnight(as_of) - F.make_dt_interval(F.lit(days))
    covered = F.col("transaction_date").isNull() | (F.col("transaction_date") >= start)
    known = purchase.select("transaction_id", covered.alias("_covered"))
    lines = detail.select("transaction_id", "product_id").join(known, "transaction_id", "left").filter(
        F.coalesce(F.col("_covered"), F.lit(True)))
    counted = lookup(lines, product.select("product_id", F.lit(1).alias("_found")), "product_id", ["transaction_id"]).groupBy(
        "transaction_id").agg(F.count(F.lit(1)).alias("_lines"), F.count("_found").alias("_found"))
    orders = lookup(
        purchase.filter(covered).select("transaction_id", "transaction_date", "total_amount", "customer_id", F.lit(True).alias("_order")),
        merchant.select("customer_id", F.lit(True).alias("_merchant")), "customer_id", ["transaction_id"])
    outcome = (
        F.when(F.col("_order").isNull(), "no_order").when(F.col("transaction_date").isNull(), "no_date")
        .when(F.col("_merchant").isNull(), "no_merchant").when(F.col("_lines").isNull(), "no_lines")
        .when(F.col("_found") == 0, "no_product").when(F.col("_found") < F.col("_lines"), "partial").otherwise("loaded")
    )
    loaded = F.when(F.col("outcome").isin("partial", "loaded"), F.col("_found")).otherwise(0)
    return (
        orders.join(counted, "transaction_id", "full").withColumn("outcome", outcome)
        .groupBy(F.to_date("transaction_date").alias("order_date"), "outcome").agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL).alias("order_amount"),
            F.coalesce(F.sum("_lines"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum(F.col("_lines") - loaded), F.lit(0)).alias("lost_lines"),
        )
    )

"""Merchant-level operators: completed revenue per merchant and what builds on it.

``customer`` in the store means the merchant who sells. One merchant holds a
large share of all orders, so every per-merchant figure aggregates the orders
first (partial aggregation absorbs the hot key) and only then joins the small
per-merchant result to the merchant table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL, exact_mean
from marketlens.operators.sales import COMPLETED, ranked


def customer_orders(merchant: DataFrame, purchase: DataFrame) -> DataFrame:
    """Merchants left-joined to their orders, then kept where the order is
    completed or there is no order status (no order, or a NULL status).

    The predicate runs after the outer join, not inside its condition, so a
    merchant whose orders are all of another status disappears while one
    without orders stays. The hot merchant's orders sit on the streamed side
    of the join, where adaptive execution may split them.
    """
    joined = merchant.select("customer_id", "business_name", "subscription_plan").join(
        purchase.select("customer_id", "transaction_id", "transaction_date", "total_amount", "status"),
        "customer_id", "left",
    )
    return joined.filter((F.col("status") == COMPLETED) | F.col("status").isNull())


def customer_metrics(merchant: DataFrame, purchase: DataFrame) -> DataFrame:
    """Completed orders, revenue and mean order value per merchant.

    Same result as ``merchant LEFT JOIN purchase`` filtered on
    ``status = 'completed' OR status IS NULL``: merchants without orders stay
    with a count of 0 and NULL revenue, merchants whose orders are all of
    another status vanish, and orders with a NULL status count.
    """
    keep = (F.col("status") == COMPLETED) | F.col("status").isNull()
    per_merchant = (
        purchase.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_orders"),
            F.count(F.when(keep, F.col("transaction_id"))).alias("_kept"),
            F.sum(F.when(keep, F.col("total_amount"))).alias("_revenue"),
            F.count(F.when(keep, F.col("total_amount"))).alias("_priced"),
        )
    )
    joined = merchant.select("customer_id", "business_name", "subscription_plan").join(
        per_merchant, "customer_id", "left"
    )
    return joined.filter(F.col("_orders").isNull() | (F.col("_kept") > 0)).select(
        "customer_id",
        "business_name",
        "subscription_plan",
        F.coalesce(F.col("_kept"), F.lit(0)).alias("total_transactions"),
        F.col("_revenue").cast(TOTAL).alias("total_revenue"),
        exact_mean(F.col("_revenue"), F.col("_priced")).alias("avg_order_value"),
    )


def active_customers(metrics: DataFrame) -> DataFrame:
    """Number of merchants with positive completed revenue."""
    return metrics.agg(F.count_if(F.col("total_revenue") > 0).alias("active_customers"))


def plan_metrics(metrics: DataFrame) -> DataFrame:
    """Completed revenue (0 when all NULL) and merchant count per non-NULL plan."""
    return (
        metrics.filter(F.col("subscription_plan").isNotNull())
        .groupBy("subscription_plan")
        .agg(
            F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
            F.count(F.lit(1)).alias("merchants"),
        )
    )


def top_customers(metrics: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with most completed revenue."""
    return ranked(
        metrics,
        [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc_nulls_last()],
        k,
        ["customer_id", "business_name", "subscription_plan", "total_transactions",
         "total_revenue", "avg_order_value"],
    )


def customer_lifetime_value(purchase: DataFrame) -> DataFrame:
    """Completed revenue, order count, first and last order and tenure per merchant."""
    return (
        purchase.filter((F.col("status") == COMPLETED) & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL).alias("revenue"),
            F.count(F.lit(1)).alias("orders"),
            F.min("transaction_date").alias("first_order"),
            F.max("transaction_date").alias("last_order"),
        )
        .withColumn(
            "tenure_days",
            F.datediff(F.to_date("last_order"), F.to_date("first_order")).cast("int"),
        )
    )


"""Growth, cohort, journey, alerting, segmentation, forecasting and
recommendation analytics over the store tables.

Every operator reduces the big tables with partial aggregates before any
join, and any per-key ordering runs over already-reduced rows (one per month,
hour, bucket or candidate), so a key holding a large share of the data never
lands in one task with all of its raw rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL
from marketlens.functions.timeframe import Instant, day, instant
from marketlens.operators.ordering import numbered_rows, ordered_chunks, salted_join
from marketlens.operators.sales import COMPLETED


def _completed(purchase: DataFrame) -> DataFrame:
    return purchase.filter(F.col("status") == COMPLETED)


def monthly_growth(purchase: DataFrame) -> DataFrame:
    """Completed revenue per UTC month and its change on the month before.

    The previous month is found by joining the (small) monthly table to
    itself shifted by one month, so a month with no orders before it gets a
    NULL previous revenue rather than the revenue of an older month.
    """
    monthly = (
        _completed(purchase)
        .filter(F.col("transaction_date").isNotNull())
        .groupBy(F.trunc("transaction_date", "month").alias("month"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL).alias("revenue"))
    )
    previous = monthly.select(
        F.add_months("month", 1).alias("month"), F.col("revenue").alias("prev_revenue")
    )
    joined = monthly.join(previous, "month", "left")
    growth = F.when(
        F.col("prev_revenue") != 0,
        (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"),
    )
    return joined.select("month", "revenue", "prev_revenue", growth.alias("growth"))


def cohort_retention(purchase: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort of buyers ordering N months later."""
    active = (
        _completed(purchase)
        .filter(F.col("buyer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .select("buyer_id", F.trunc("transaction_date", "month").alias("month"))
        .distinct()
    )
    cohorts = active.groupBy("buyer_id").agg(F.min("month").alias("cohort_month"))
    by_offset = active.join(cohorts, "buyer_id").withColumn(
        "months_after", F.months_between("month", "cohort_month").cast("int")
    )
    counts = by_offset.groupBy("cohort_month", "months_after").agg(F.count(F.lit(1)).alias("active_buyers"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "cohort_size", "active_buyers",
        (F.col("active_buyers") / F.col("cohort_size")).cast("double").alias("retention"),
    )


def customer_journey_transitions(behavior: DataFrame, chunks: int | None = None) -> DataFrame:
    """Counts of consecutive event-type pairs within each session (events in
    timestamp, then behaviour-id order).

    Rows are cut into even, contiguous chunks of (session, time, id) order.
    Successors are found inside (session, chunk) windows; the last event of
    a chunk is linked to the first event of the session's next chunk over
    one summary row per chunk. A session holding a large share of all events
    is therefore never ordered in one task.
    """
    rows = behavior.filter(F.col("session_id").isNotNull() & F.col("event_type").isNotNull()).select(
        "session_id", "behavior_id", "event_type", F.unix_micros("timestamp").alias("_us"),
    )
    chunked = ordered_chunks(rows, ["session_id", "_us", "behavior_id"], chunks)
    in_chunk = Window.partitionBy("session_id", "_chunk").orderBy("_us", "behavior_id")
    inner = chunked.withColumn("to_type", F.lead("event_type").over(in_chunk)).filter(
        F.col("to_type").isNotNull()
    ).select(F.col("event_type").alias("from_type"), "to_type")
    edges = chunked.groupBy("session_id", "_chunk").agg(
        F.min(F.struct("_us", "behavior_id", "event_type")).alias("_first"),
        F.max(F.struct("_us", "behavior_id", "event_type")).alias("_last"),
    )
    across = Window.partitionBy("session_id").orderBy("_chunk")
    linked = edges.withColumn("_next", F.lead("_first").over(across)).filter(F.col("_next").isNotNull()).select(
        F.col("_last.event_type").alias("from_type"), F.col("_next.event_type").alias("to_type")
    )
    return inner.unionByName(linked).groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions")
    )


def failed_payment_alerts(purchase: DataFrame, threshold: float = 0.2, min_orders: int = 20) -> DataFrame:
    """UTC hours and payment methods whose failed-order rate exceeds
    ``threshold`` over at least ``min_orders`` orders."""
    hourly = (
        purchase.filter(F.col("transaction_date").isNotNull() & F.col("status").isNotNull())
        .groupBy(F.date_trunc("hour", "transaction_date").alias("hour"), "payment_method")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
        .withColumn("failure_rate", (F.col("failed") / F.col("orders")).cast("double"))
    )
    return hourly.filter((F.col("orders") >= min_orders) & (F.col("failure_rate") > threshold))


def hourly_failed_orders_by_merchant(purchase: DataFrame) -> DataFrame:
    """Orders, failed orders and failed-order rate per merchant and UTC hour.

    A plain grouped count: Spark combines map-side, so a merchant holding a
    large share of the orders costs one partial row per task before the
    shuffle."""
    return (
        purchase.filter(
            F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & F.col("status").isNotNull()
        )
        .groupBy("customer_id", F.date_trunc("hour", "transaction_date").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("status") == "failed").alias("failed"),
        )
        .withColumn("failure_rate", (F.col("failed") / F.col("orders")).cast("double"))
    )


def rule_based_segments(merchant: DataFrame, purchase: DataFrame, as_of: Instant,
                        monthly_threshold: Decimal = Decimal("1000.00"), new_days: int = 30,
                        dormant_days: int = 180) -> DataFrame:
    """Merchants meeting each rule: ``high_value`` (a calendar month of
    completed revenue above ``monthly_threshold``), ``new`` (first completed
    order in the ``new_days`` before ``as_of``) and ``dormant`` (completed
    orders, but none in the ``dormant_days`` before ``as_of``)."""
    at = instant(as_of)
    orders = _completed(purchase).join(merchant.select("customer_id"), "customer_id", "left_semi")
    monthly = (
        orders.filter(F.col("transaction_date").isNotNull())
        .groupBy("customer_id", F.trunc("transaction_date", "month").alias("_m"))
        .agg(F.sum("total_amount").alias("_rev"))
    )
    high = monthly.filter(F.col("_rev") > F.lit(monthly_threshold)).select("customer_id").distinct()
    recent = (F.col("transaction_date") >= at - F.make_dt_interval(F.lit(dormant_days))) & (
        F.col("transaction_date") <= at
    )
    per_merchant = orders.groupBy("customer_id").agg(
        F.min("transaction_date").alias("_first"),
        F.count_if(recent).alias("_recent"),
    )
    new = per_merchant.filter(
        (F.col("_first") >= at - F.make_dt_interval(F.lit(new_days))) & (F.col("_first") <= at)
    ).select("customer_id")
    dormant = per_merchant.filter(F.col("_recent") == 0).select("customer_id")
    return (
        high.withColumn("segment_name", F.lit("high_value"))
        .unionByName(new.withColumn("segment_name", F.lit("new")))
        .unionByName(dormant.withColumn("segment_name", F.lit("dormant")))
    )


def sales_anomaly_flags(purchase: DataFrame, z_threshold: float = 3.0, min_hours: int = 24) -> DataFrame:
    """Merchant hours whose order count or revenue lies more than
    ``z_threshold`` standard deviations from that merchant's mean over its
    active hours (merchants with at least ``min_hours`` active hours).

    Hourly figures are aggregated first; the per-merchant baseline is a
    second aggregate over those hourly rows, joined back by merchant.
    """
    hourly = (
        purchase.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .groupBy("customer_id", F.date_trunc("hour", "transaction_date").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum("total_amount"), F.lit(0)).cast(TOTAL).alias("revenue"),
        )
    )
    sums = hourly.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.sum("orders").alias("_o1"),
        F.sum(F.col("orders") * F.col("orders")).alias("_o2"),
        F.sum("revenue").alias("_r1"),
        F.sum(F.col("revenue") * F.col("revenue")).alias("_r2"),
    ).filter(F.col("_hours") >= min_hours)
    # Mean and sample deviation from exact sums, so they do not depend on
    # the order in which partial aggregates are combined.
    n = F.col("_hours").cast("double")

    def moments(s1: str, s2: str, prefix: str) -> list[Column]:
        mean = F.col(s1).cast("double") / n
        # n * s2 - s1 * s1 is exact in decimals; in doubles two large numbers would cancel.
        exact = F.col("_hours").cast("decimal(9,0)") * F.col(s2).cast("decimal(28,4)") - F.col(s1).cast("decimal(18,2)") * F.col(s1).cast("decimal(18,2)")
        var = exact.cast("double") / (n * (n - 1))
        return [mean.alias(f"{prefix}_mean"), F.when(var > 0, F.sqrt(var)).alias(f"{prefix}_sd")]

    baseline = sums.select("customer_id", *moments("_o1", "_o2", "_o"), *moments("_r1", "_r2", "_r"))

    def z(value: str, mean: str, sd: str) -> Column:
        return F.when(F.col(sd) > 0, (F.col(value).cast("double") - F.col(mean)) / F.col(sd))

    scored = hourly.join(baseline, "customer_id").select(
        "customer_id", "hour", "orders", "revenue",
        z("orders", "_o_mean", "_o_sd").alias("orders_zscore"),
        z("revenue", "_r_mean", "_r_sd").alias("revenue_zscore"),
    )
    return scored.filter(
        (F.abs(F.col("orders_zscore")) > z_threshold) | (F.abs(F.col("revenue_zscore")) > z_threshold)
    )


def demand_forecast(purchase: DataFrame, detail: DataFrame, as_of: Instant,
                    history_days: int = 28, horizon_days: int = 7) -> DataFrame:
    """Forecast daily units per product for the ``horizon_days`` after
    ``as_of``'s date as the mean daily units of the ``history_days`` ending on
    that date (days without sales count as zero).

    Units come from completed orders' lines; lines are summed per
    (product, day) with partial aggregation before anything else.
    """
    end = day(as_of)
    start = F.date_sub(end, history_days - 1)
    orders = _completed(purchase).filter(
        (F.col("transaction_date") >= start.cast("timestamp"))
        & (F.col("transaction_date") < F.date_add(end, 1).cast("timestamp"))
    ).select("transaction_id", F.to_date("transaction_date").alias("_day"))
    lines = detail.filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull()).select(
        "transaction_id", "product_id", "quantity"
    )
    history = lines.join(orders, "transaction_id").groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("history_units"),
        F.countDistinct("_day").alias("active_days"),
    )
    daily = (F.col("history_units") / F.lit(history_days)).cast("double")
    return history.select(
        "product_id",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_ahead"),
        "history_units",
        "active_days",
        daily.alias("forecast_units"),
    ).select(
        "product_id",
        F.date_add(end, F.col("_ahead")).alias("forecast_date"),
        "forecast_units",
        "history_units",
        "active_days",
    )


# Interest weight of each behaviour event type toward a product.
INTEREST_WEIGHTS = {"product_view": 1.0, "add_to_cart": 3.0, "remove_from_cart": -1.0}


def product_recommendations(behavior: DataFrame, detail: DataFrame, purchase: DataFrame, k: int = 5) -> DataFrame:
    """Recommend up to ``k`` products per merchant (``behavior.customer_id``):
    the best sellers of the categories its shoppers are interested in,
    excluding products they already interacted with.

    * A product's category is the one its behaviour metadata names most often.
    * A merchant's interest in a category sums the weights of its shoppers'
      product events; every category of positive interest counts.
    * score = interest x completed units of the product.

    A merchant that has seen n products of a category finds its best k unseen
    ones among the category's first k + n by units, so it is joined with these
    ranks only: candidates grow with what merchants have seen, and no merchant
    meets a whole category.
    """
    per_product = (
        behavior.filter(
            F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()
            & F.col("event_type").isin(*INTEREST_WEIGHTS)
        )
        .groupBy("customer_id", "product_id", "event_type", F.get_json_object("metadata", "$.product_category").alias("_category"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    named = per_product.filter(F.col("_category").isNotNull()).groupBy("product_id", "_category").agg(F.sum("_n").alias("_n"))
    product_category = named.groupBy("product_id").agg(
        F.max_by("_category", F.struct("_n", F.col("_category"))).alias("category")
    )
    weights = F.create_map(*[F.lit(x) for kv in INTEREST_WEIGHTS.items() for x in kv])
    seen = per_product.groupBy("customer_id", "product_id").agg(F.sum(weights[F.col("event_type")] * F.col("_n")).alias("_interest"))
    liked = (
        seen.join(product_category, "product_id")
        .groupBy("customer_id", "category")
        .agg(F.sum("_interest").alias("interest"), F.count(F.lit(1)).alias("_seen"))
        .filter(F.col("interest") > 0)
    )
    sold = (
        detail.filter(F.col("product_id").isNotNull())
        .join(_completed(purchase).select("transaction_id"), "transaction_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum(F.coalesce(F.col("quantity"), F.lit(0))).alias("units"))
        .join(product_category, "product_id")
    )
    # Places are counted over all products at once: a category may hold most of them.
    numbered = numbered_rows(sold, ["category", F.col("units").desc(), "product_id"], "_number")
    first = numbered.groupBy("category").agg(F.min("_number").alias("_first"))
    best = numbered.join(first, "category").withColumn("_place", F.col("_number") - F.col("_first") + 1)
    wanted = liked.withColumn("_place", F.explode(F.sequence(F.lit(1), (F.col("_seen") + k).cast("int"))))
    # The first places of a popular category are wanted by many merchants: salt that join.
    candidates = salted_join(
        wanted.select("customer_id", "category", "interest", "_place"),
        best.select("category", "_place", "product_id", "units"),
        ["category", "_place"], spread_by=["customer_id"],
    ).join(seen, ["customer_id", "product_id"], "left_anti")
    scored = candidates.withColumn("score", (F.col("interest") * F.col("units")).cast("double"))
    by_score = Window.partitionBy("customer_id").orderBy(F.col("score").desc(), F.col("product_id"))
    return scored.withColumn("rank", F.row_number().over(by_score).cast("int")).filter(F.col("rank") <= k).select(
        "customer_id", "rank", "product_id", "category", "score",
    )

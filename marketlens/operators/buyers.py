"""Reports on buyers: what they buy together, where they live, and segments of alike ones."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import TOTAL
from marketlens.operators.sales import COMPLETED
from marketlens.session import shared_dir

#: Order lines that one task pairs with each other.
ROWS_PER_TASK = 250_000


def order_baskets(purchase: DataFrame, detail: DataFrame) -> DataFrame:
    """Each product of each completed order once: ``transaction_id`` and ``product_id``.

    An order's products are in one partition. There are as many partitions as the
    number of lines asks for, so the memory of a task that forms pairs doesn't
    grow with the tables.
    """
    completed = purchase.filter(F.col("status") == COMPLETED).select("transaction_id")
    lines = detail.filter(F.col("product_id").isNotNull()).select("transaction_id", "product_id")
    parts = max(detail.sparkSession.sparkContext.defaultParallelism, math.ceil(lines.count() / ROWS_PER_TASK))
    return lines.join(completed, "transaction_id", "left_semi").repartition(parts, "transaction_id").distinct()


def products_bought_together(purchase: DataFrame, detail: DataFrame) -> DataFrame:
    """Pairs of products that share a completed order, with their lift.

    An order holds a product once, however many lines it has. ``lift`` is how
    many times more often the two meet than if products were bought
    independently of each other. Pairs are formed within an order only, and
    counted before they are shuffled.
    """
    baskets = order_baskets(purchase, detail)
    pairs = (
        baskets.withColumnRenamed("product_id", "product_a")
        .join(baskets.withColumnRenamed("product_id", "product_b"), "transaction_id")
        .filter(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    held = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.select(F.countDistinct("transaction_id")).scalar()
    return (
        pairs.join(held.select(F.col("product_id").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
        .join(held.select(F.col("product_id").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b")))
            .alias("lift"),
        )
    )


def region_of(address: Column) -> Column:
    """The town of a shipping address: what follows its last comma, without an
    apartment after a dash. NULL if there is no comma or nothing follows."""
    town = F.regexp_extract(address, r",\s*([^,—]*[^,—\s])\s*(?:—[^,]*)?$", 1)
    return F.nullif(town, F.lit(""))


def sales_by_region(purchase: DataFrame, buyer: DataFrame) -> DataFrame:
    """Buyers, completed orders and their revenue per region of the buyer.

    Orders without a known buyer or address are one row with a NULL region, so
    the rows add up to all completed revenue. Orders are summed per buyer
    before the join.
    """
    per_buyer = purchase.filter(F.col("status") == COMPLETED).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_revenue"))
    homes = buyer.select("buyer_id", region_of(F.col("shipping_address")).alias("region"))
    return per_buyer.join(homes, "buyer_id", "left").groupBy("region").agg(
        F.count("buyer_id").alias("buyers"),
        F.sum("_orders").alias("orders"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
    )


# ------------------------------------------------------------------- segments

def _nearest(centres: list[tuple[float, float]]) -> Column:
    """The squared distance to the nearest of ``centres`` and its number; the first of equally near ones."""
    return F.least(*[
        F.struct((F.pow(F.col("_x") - x, F.lit(2)) + F.pow(F.col("_y") - y, F.lit(2))).alias("d"), F.lit(i).alias("i"))
        for i, (x, y) in enumerate([*centres, (math.inf, math.inf)])
    ])


def buyer_segments(purchase: DataFrame, k: int = 3, max_rounds: int = 100) -> DataFrame:
    """Split buyers into ``k`` groups by how often they buy and what they spend per order.

    A buyer's position is the logarithm of both figures, each scaled to mean 0
    and deviation 1 over all buyers. Groups are found by k-means: the first
    centres are the means of ``k`` equal shares of the buyers, from those who buy
    least to those who buy most, then centres move to the means of their groups
    until they move by less than a thousandth. A group left without buyers restarts at the
    buyer farthest from all centres, so there are ``k`` groups wherever there
    are ``k`` different positions. ``segment`` counts from 0 by ascending mean
    spend per order.

    Only centres, one row for each group, ever reach the driver.
    """
    spark = purchase.sparkSession
    shared_dir(spark)
    usable = (F.col("status") == COMPLETED) & F.col("buyer_id").isNotNull() & F.col("total_amount").isNotNull()
    buyers = purchase.filter(usable).groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("double").alias("_spent"),
    ).select("buyer_id", "orders", (F.col("_spent") / F.col("orders")).alias("avg_order_value"))
    logs = {"_x": F.log("orders"), "_y": F.log1p(F.greatest(F.col("avg_order_value"), F.lit(0.0)))}
    placed = buyers.select("*", *[c.alias(name) for name, c in logs.items()])
    spread = placed.agg(*[f(c) for c in logs for f in (F.min, F.max, F.avg, F.stddev_pop)]).first()
    scaled = {
        c: (F.col(c) - mean) / deviation if low is not None and low < high else F.lit(0.0)
        for c, (low, high, mean, deviation) in zip(logs, (spread[:4], spread[4:]), strict=True)
    }
    placed = placed.withColumns(scaled).checkpoint()

    def farthest(centres: list[tuple[float, float]]) -> tuple[float, float] | None:
        """The position farthest from all ``centres``; None if each position is one of them."""
        row = placed.agg(F.max(F.struct(_nearest(centres)["d"].alias("d"), "_x", "_y")).alias("m")).first()["m"]
        return (row["_x"], row["_y"]) if row is not None and row["d"] > 0 else None

    along = F.col("_x") + F.col("_y")
    cuts = placed.agg(F.percentile_approx(along, [i / k for i in range(1, k)] or [1.0]).alias("c")).first()["c"] or []
    share = sum((F.when(along > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    means = placed.groupBy(share.alias("share")).agg(F.avg("_x").alias("x"), F.avg("_y").alias("y")).orderBy("share").collect()
    centres = [(row["x"], row["y"]) for row in means]
    while 0 < len(centres) < k and (new := farthest(centres)) is not None:
        centres.append(new)

    order: list[int] = []
    for rounds_left in reversed(range(max_rounds if centres else 0)):
        groups = placed.groupBy(_nearest(centres)["i"].alias("i")).agg(
            F.avg("_x").alias("x"), F.avg("_y").alias("y"), F.avg("avg_order_value").alias("spend")).collect()
        order = [row["i"] for row in sorted(groups, key=lambda row: (row["spend"], row["i"]))]
        moved = {row["i"]: (row["x"], row["y"]) for row in groups}
        after = [moved.get(i) for i in range(len(centres))]
        for i, centre in enumerate(after):
            if centre is None:
                after[i] = farthest([c for c in after if c is not None]) or centres[i]
        if not rounds_left or max(math.dist(a, b) for a, b in zip(centres, after, strict=True)) < 1e-3:
            break
        centres = after

    segment = F.lit(None).cast("int")
    for number, i in enumerate(order):
        segment = F.when(_nearest(centres)["i"] == i, number).otherwise(segment)
    return placed.select("buyer_id", "orders", "avg_order_value", segment.cast("int").alias("segment"))

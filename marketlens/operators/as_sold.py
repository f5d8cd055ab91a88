"""What held when an order line was sold: its product's description and stock at that moment.

Lines, product versions and stock movements are put in one order of time per
product, cut into even chunks, and every line reads off what came before it. That
takes no join over time ranges, and a best seller's lines are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import decode_wire_decimal
from marketlens.functions.topics import ORDER_LINE_TOPICS
from marketlens.operators.changes import TRANSPORT_KEY, field, message_status
from marketlens.operators.ordering import lookup, with_previous, with_running

DESCRIPTION = ("name", "category", "price")


def sold_lines(messages: DataFrame) -> DataFrame:
    """Each order-line create, update or snapshot once, with the time of its message as ``sold_at``."""
    parsed = message_status(messages.filter(F.col("topic").isin(*ORDER_LINE_TOPICS))).filter(F.col("reason").isNull())
    images = parsed.filter((F.col("_msg.payload.op") != "d") & F.col("_msg.payload.after").isNotNull()).select(
        *TRANSPORT_KEY, F.col("timestamp").alias("sold_at"), F.col("_msg.payload.after").alias("after")).dropDuplicates(list(TRANSPORT_KEY))
    return images.select(
        *TRANSPORT_KEY, "sold_at", *[field("after", c, "bigint").alias(c) for c in ("transaction_detail_id", "transaction_id", "product_id")],
        field("after", "quantity", "int").alias("quantity"), decode_wire_decimal(field("after", "unit_price")).alias("unit_price"))


def units_over_time(stock_changes: DataFrame) -> DataFrame:
    """What each change of a stock row adds to or takes from a product's ``units`` on hand.

    ``stock_changes`` has a stock row's key (``topic``, ``stock_id``), the change's
    position and time, its ``product_id`` and ``available_quantity``, and whether it
    ``deleted`` the row. ``rows`` counts the stock rows with a known quantity, so that
    none can be told from zero units. A change that was overtaken by a later
    position before its own time changes nothing.
    """
    row, order = ("topic", "stock_id"), ("alert_time", "partition", "offset")
    holds = ~F.col("deleted") & F.col("product_id").isNotNull() & F.col("available_quantity").isNotNull()
    own = F.struct("partition", "offset")
    ranked = stock_changes.select(*row, *order, F.when(holds, F.struct("product_id", "available_quantity")).alias("held"), own.alias("newest"))
    valid = with_running(ranked, row, order, largest=["newest"]).filter(F.col("newest") == own)
    both = with_previous(valid, row, order, ["held"], "_previous")
    steps = F.array(F.struct(F.col("held").alias("held"), F.lit(1).alias("sign")), F.struct(F.col("_previous.held").alias("held"), F.lit(-1).alias("sign")))
    return both.select(F.col("alert_time").alias("at"), F.explode(steps).alias("step")).filter(F.col("step.held").isNotNull()).select(
        F.col("step.held.product_id").alias("product_id"), "at",
        (F.col("step.held.available_quantity") * F.col("step.sign")).cast("bigint").alias("units"), F.col("step.sign").cast("bigint").alias("rows"))


def lines_as_sold(lines: DataFrame, versions: DataFrame, units: DataFrame, product: DataFrame) -> DataFrame:
    """``lines`` with ``product_name``, ``category``, ``list_price`` and ``units_on_hand`` as they were at ``sold_at``.

    The description is that of the product's highest version begun by then, or
    NULL if that had ended. Before a product's first version, today's catalogue stands in.
    """
    described = F.struct("version", F.struct("valid_to", *DESCRIPTION).alias("as"))
    nothing = {"line": lines.select(F.struct(*lines.columns)).schema[0].dataType, "version": versions.select(described).schema[0].dataType}
    # At one moment, what changes a product comes before its sales.
    events = (
        versions.select("product_id", F.col("valid_from").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast(nothing["line"]).alias("line"),
                        described.alias("version"), F.lit(None).cast("bigint").alias("units"), F.lit(None).cast("bigint").alias("rows"))
        .unionByName(units.select("product_id", "at", F.lit(0).alias("kind"), F.lit(None).cast(nothing["line"]).alias("line"),
                                  F.lit(None).cast(nothing["version"]).alias("version"), "units", "rows"))
        .unionByName(lines.filter(F.col("product_id").isNotNull()).select(
            "product_id", F.col("sold_at").alias("at"), F.lit(1).alias("kind"), F.struct(*lines.columns).alias("line"),
            F.lit(None).cast(nothing["version"]).alias("version"), F.lit(None).cast("bigint").alias("units"), F.lit(None).cast("bigint").alias("rows"))))
    known = with_running(events, ["product_id"], ["at", "kind"], sums=["units", "rows"], largest=["version"]).filter("kind = 1")
    today = product.select("product_id", *[F.col(c).alias(f"_{c}") for c in DESCRIPTION])
    found = lookup(known.select("line.*", "version", "units", "rows").unionByName(lines.filter(F.col("product_id").isNull()), allowMissingColumns=True),
                   today, "product_id", TRANSPORT_KEY)
    ended = F.col("version.as.valid_to") <= F.col("sold_at")

    def held(name: str):
        return F.when(F.col("version").isNull(), F.col(f"_{name}")).when(ended, None).otherwise(F.col("version.as")[name])

    return found.select(*lines.columns, held("name").alias("product_name"), held("category").alias("category"), held("price").alias("list_price"),
                        F.when(F.col("rows") > 0, F.col("units")).alias("units_on_hand"))

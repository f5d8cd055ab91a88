"""Change-capture operators: from raw feed messages to typed tables, metrics,
event-log rows and current state.

A feed message carries a JSON envelope ``{"payload": {"op", "before",
"after", "source": {"table", ...}, "ts_ms"}}``. Row images are read as string
maps so that one schema serves every captured table; each operator then casts
the fields it needs with ``try_cast`` (wire data is never trusted to cast).

All operators are batch functions over a DataFrame of transport rows; the
streaming jobs apply them to each micro-batch.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.money import MONEY, TOTAL, decode_wire_decimal, exact_mean, half_up
from marketlens.functions.timeframe import Instant, day
from marketlens.functions.topics import ORDER_LINE_TOPICS, route_topic, topic_table
from marketlens.operators.ordering import lookup
from marketlens.sources.schemas import CHANGE_ENVELOPE, PURCHASE

TRANSPORT_KEY = ("topic", "partition", "offset")
UPSERT_OPS = ("c", "u")
DEFAULT_LINE_AMOUNT = Decimal("10.00")
DEFAULT_UNIT_PRICE = Decimal("10.00")
# Stand-in categories by product-id block, in block order.
ID_RANGE_CATEGORIES = ("electronics", "clothing", "home", "sports", "books")


def route_topics(raw: DataFrame) -> DataFrame:
    """Rewrite capture topics to routed table topics; all columns kept."""
    return raw.withColumn("topic", route_topic(F.col("topic"))).select(*raw.columns)


def _text(col: str = "value") -> Column:
    return F.col(col).cast("string")


# Strict JSON: a value with single-quoted names is not JSON.
JSON_OPTIONS = {"allowSingleQuotes": "false"}


def _envelope(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_text", _text()).withColumn(
        "_msg", F.from_json("_text", CHANGE_ENVELOPE, JSON_OPTIONS)
    )


def message_status(raw: DataFrame) -> DataFrame:
    """Every message with its parsed envelope ``_msg`` and a ``reason`` that is
    NULL for usable messages, else one of null_value, empty, bad_json,
    no_payload.

    The value is parsed once; only messages without a payload are looked at
    a second time, to tell text that is not a JSON object from an object
    without a payload."""
    parsed = _envelope(raw)
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.length(F.col("value")) == 0, F.lit("empty"))
        .when(F.col("_msg.payload").isNotNull(), F.lit(None).cast("string"))
        .when(F.json_object_keys("_text").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("no_payload"))
    )
    return parsed.withColumn("reason", reason)


def rejected_changes(raw: DataFrame) -> DataFrame:
    """Messages the consumer cannot use, each with its reason."""
    return message_status(raw).filter(F.col("reason").isNotNull()).select(*TRANSPORT_KEY, "reason")


def parse_changes(raw: DataFrame, keep_image_text: bool = False) -> DataFrame:
    """Unwrap usable messages to ``topic, partition, offset, table_name, op,
    after, before, ts_ms``. The table falls back to the topic's last part.

    ``keep_image_text`` adds ``raw_data``: the describing image (``before``
    for deletes) exactly as the message wrote it, numbers as numbers, which
    the string maps cannot give back."""
    return unwrap(message_status(raw), keep_image_text)


def unwrap(status: DataFrame, keep_image_text: bool = False) -> DataFrame:
    """``parse_changes`` over messages already classified by ``message_status``."""
    usable = status.filter(F.col("reason").isNull())
    extra = []
    if keep_image_text:
        text = F.when(
            F.col("_msg.payload.op") == "d", F.get_json_object("_text", "$.payload.before")
        ).otherwise(F.get_json_object("_text", "$.payload.after"))
        extra.append(text.alias("raw_data"))
    return usable.select(
        "topic", "partition", "offset",
        F.coalesce(F.col("_msg.payload.source.table"), topic_table(F.col("topic"))).alias("table_name"),
        F.col("_msg.payload.op").alias("op"),
        F.col("_msg.payload.after").alias("after"),
        F.col("_msg.payload.before").alias("before"),
        F.col("_msg.payload.ts_ms").alias("ts_ms"),
        *extra,
    )


def field(image: str, name: str, dtype: str | None = None) -> Column:
    """One field of a row image, optionally cast (NULL when not castable)."""
    value = F.col(image).getItem(name)
    return value.try_cast(dtype) if dtype else value


def select_tables(changes: DataFrame, names: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep the changes of an include-list of topics (one branch per table)."""
    return changes.filter(F.col("topic").isin(*names))


def upserts(changes: DataFrame, topics: tuple[str, ...], required: str) -> DataFrame:
    """Creates and updates on ``topics`` whose after image has ``required``."""
    return changes.filter(
        F.col("topic").isin(*topics)
        & F.col("op").isin(*UPSERT_OPS)
        & field("after", required).isNotNull()
    )


def micros_to_timestamp(col: Column) -> Column:
    """Epoch microseconds (the images' time encoding) to a timestamp."""
    return F.timestamp_micros(col)


def typed_image(schema: T.StructType, image: str = "after") -> list[Column]:
    """Columns of a row image cast to a store table's schema: timestamps from
    epoch microseconds, decimals decoded from the wire encoding, everything
    else with ``try_cast`` (NULL when missing or not castable)."""
    out = []
    for f in schema.fields:
        raw = field(image, f.name)
        if isinstance(f.dataType, T.TimestampType):
            value = micros_to_timestamp(raw.try_cast("bigint"))
        elif isinstance(f.dataType, T.DecimalType):
            value = decode_wire_decimal(raw, f.dataType.scale, f.dataType)
        elif isinstance(f.dataType, T.StringType):
            value = raw
        else:
            value = raw.try_cast(f.dataType)
        out.append(value.alias(f.name))
    return out


def typed_changes(changes: DataFrame, topic: str, schema: T.StructType, required: str) -> DataFrame:
    """Creates and updates of one table as typed rows (transport position and
    op first, then the table's columns); the raw image is kept as ``after``
    because a missing field and an undecodable one can need different
    defaults downstream."""
    rows = upserts(changes, (topic,), required)
    return rows.select("offset", "partition", "op", *typed_image(schema), "after")


def typed_transactions(changes: DataFrame) -> DataFrame:
    """Typed order headers from transaction creates and updates."""
    typed = typed_changes(changes, "transaction", PURCHASE, "transaction_id")
    return typed.select("offset", "partition", "op", *[f.name for f in PURCHASE.fields])


def change_transaction_metrics(transactions: DataFrame) -> DataFrame:
    """Per-batch sales figures over typed transaction changes; each create or
    update counts as a sale and a missing amount as 0.00. The distinct
    customer count includes NULL as one value. One row, none when empty."""
    amount = F.coalesce(F.col("total_amount"), F.lit(Decimal("0.00")))
    summary = transactions.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum(amount).alias("_revenue"),
        F.max(amount).alias("max_transaction"),
        F.min(amount).alias("min_transaction"),
        (F.countDistinct("customer_id") + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0)))
        .alias("unique_customers"),
    ).filter(F.col("total_transactions") > 0)
    return summary.select(
        "total_transactions",
        half_up(F.col("_revenue")).alias("total_revenue"),
        exact_mean(F.col("_revenue"), F.col("total_transactions")).alias("avg_amount"),
        F.col("max_transaction").cast(MONEY),
        F.col("min_transaction").cast(MONEY),
        F.col("unique_customers").cast("bigint"),
    )


def payment_method_counts(transactions: DataFrame) -> DataFrame:
    """Changes per payment method; NULL or empty shown as Unknown."""
    method = F.coalesce(F.nullif(F.col("payment_method"), F.lit("")), F.lit("Unknown"))
    return transactions.groupBy(method.alias("payment_method")).agg(F.count(F.lit(1)).alias("changes"))


def line_changes(changes: DataFrame) -> DataFrame:
    """Order-line creates and updates with ``product_id`` and a line amount.

    Amount rules: a missing quantity is 1, a missing unit price is 10.00, a
    present but undecodable price is 0, and a quantity that is not an integer
    makes the whole line 10.00.
    """
    rows = upserts(changes, ORDER_LINE_TOPICS, "product_id")
    qty_text, price_text = field("after", "quantity"), field("after", "unit_price")
    qty = qty_text.try_cast("int")
    price = F.when(price_text.isNull(), F.lit(DEFAULT_UNIT_PRICE)).otherwise(
        F.coalesce(decode_wire_decimal(price_text), F.lit(Decimal("0.00")))
    )
    amount = F.when(qty_text.isNotNull() & qty.isNull(), F.lit(DEFAULT_LINE_AMOUNT)).otherwise(
        F.coalesce(qty, F.lit(1)) * price
    )
    return rows.select(
        "topic", "partition", "offset",
        field("after", "product_id", "bigint").alias("product_id"),
        amount.cast(TOTAL).alias("amount"),
    )


def change_category_sales(lines: DataFrame, product: DataFrame) -> DataFrame:
    """Line changes and revenue per product category (exactly as stored).

    Lines are first reduced to one row per product (partial aggregation, so
    a best seller's many lines cost one row), then joined to the catalogue
    and re-summed per category.
    """
    per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_rev")
    )
    with_category = per_product.join(
        product.select("product_id", "category").filter(F.col("category").isNotNull()), "product_id"
    )
    return with_category.groupBy("category").agg(
        F.sum("_n").alias("product_sales"),
        F.sum("_rev").cast(TOTAL).alias("category_revenue"),
    )


def category_by_id_range(lines: DataFrame, width: int = 2000,
                         labels: tuple[str, ...] = ID_RANGE_CATEGORIES) -> DataFrame:
    """Line changes and revenue per stand-in category taken from product-id
    blocks of ``width``; ids outside 1..len(labels) x width are dropped."""
    pid = F.col("product_id")
    in_range = lines.filter((pid >= 1) & (pid <= len(labels) * width))
    block = F.floor((pid - 1) / F.lit(width)).cast("int")
    category = F.element_at(F.array(*[F.lit(x) for x in labels]), block + 1)
    return in_range.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("product_sales"),
        F.sum("amount").cast(TOTAL).alias("category_revenue"),
    )


def change_behavior_counts(changes: DataFrame) -> DataFrame:
    """Behaviour events per type from behaviour row creates and updates."""
    rows = upserts(changes, ("userbehavior",), "event_type")
    return rows.groupBy(field("after", "event_type").alias("event_type")).agg(
        F.count(F.lit(1)).alias("event_count")
    )


def ingest_stats(raw: DataFrame) -> DataFrame:
    """Counts of usable messages overall and per source table, and of
    rejected messages; one pass over the feed, one row."""
    return ingest_stats_of(message_status(raw))


def ingest_stats_of(status: DataFrame) -> DataFrame:
    """``ingest_stats`` over messages already classified by ``message_status``."""
    status = status.select(
        "reason",
        F.coalesce(F.col("_msg.payload.source.table"), topic_table(F.col("topic"))).alias("table_name"),
    )
    usable = F.col("reason").isNull()
    return status.agg(
        F.count_if(usable).alias("total_events"),
        F.count_if(usable & (F.col("table_name") == "transaction")).alias("transactions"),
        F.count_if(usable & (F.col("table_name") == "customer")).alias("customers"),
        F.count_if(usable & (F.col("table_name") == "product")).alias("products"),
        F.count_if(~usable).alias("errors"),
    )


def row_image(op: Column | None = None) -> Column:
    """The image that describes a change: ``after``, or ``before`` for deletes."""
    op = F.col("op") if op is None else op
    return F.when(op == "d", F.col("before")).otherwise(F.col("after"))


def enrich_changes(changes: DataFrame, product: DataFrame, merchant: DataFrame) -> DataFrame:
    """Attach product name, category and merchant name to transaction and
    order-line changes. The merchant is looked up by the image's
    ``customer_id``, else by the product's owner."""
    routed = changes.filter(route_topic(F.col("topic")).isin("transaction", "transaction_items"))
    keyed = routed.select(
        "topic", "partition", "offset", "op",
        row_image().getItem("product_id").try_cast("bigint").alias("product_id"),
        row_image().getItem("customer_id").try_cast("bigint").alias("customer_id"),
    )
    products = product.select(
        "product_id", F.col("name").alias("product_name"), "category", F.col("customer_id").alias("_owner")
    )
    direct = merchant.select(F.col("customer_id"), F.col("name").alias("_direct"), F.lit(True).alias("_hit"))
    owner = merchant.select(F.col("customer_id").alias("_owner"), F.col("name").alias("_owner_name"))
    joined = lookup(keyed, products, "product_id", TRANSPORT_KEY)
    joined = lookup(lookup(joined, direct, "customer_id", TRANSPORT_KEY), owner, "_owner", TRANSPORT_KEY)
    return joined.select(
        "topic", "partition", "offset", "op", "product_id", "customer_id", "product_name", "category",
        F.when(F.col("_hit"), F.col("_direct")).otherwise(F.col("_owner_name")).alias("merchant_name"),
    )


LOG_ROW_COLUMNS = (
    "topic", "partition", "offset", "source_table", "op", "event_type", "event_time", "event_date",
    "customer_id", "product_id", "amount", "customer_name", "product_name", "category",
)


def log_rows(changes: DataFrame) -> DataFrame:
    """Map changes from any table to event-log rows, still without names and categories.

    ``event_type`` is delete for deletes, transaction or transaction_item for
    order headers and lines, user_behavior otherwise; ``event_time`` is the
    capture time; ``raw_data`` keeps the image as JSON text (the message's
    own text when ``changes`` carries it, see ``parse_changes``).
    """
    source_table = topic_table(F.col("topic"))
    is_line = source_table.isin(*ORDER_LINE_TOPICS)
    is_tx = source_table == "transaction"
    image = row_image()
    customer = F.coalesce(
        image.getItem("customer_id").try_cast("bigint"),
        F.when(is_tx, image.getItem("buyer_id").try_cast("bigint")),
    )
    tx_amount = F.coalesce(decode_wire_decimal(image.getItem("total_amount")), F.lit(Decimal("0.00")))
    line_amount = (image.getItem("quantity").try_cast("int") * decode_wire_decimal(image.getItem("unit_price"))).try_cast(MONEY)
    deleted = F.col("op") == "d"
    return changes.select(
        "topic", "partition", "offset",
        F.when(is_line, "transaction_items").otherwise(source_table).alias("source_table"),
        "op",
        F.when(deleted, "delete").when(is_tx, "transaction").when(is_line, "transaction_item")
        .otherwise("user_behavior").alias("event_type"),
        F.timestamp_millis(F.col("ts_ms")).alias("event_time"),
        customer.alias("customer_id"),
        image.getItem("product_id").try_cast("bigint").alias("product_id"),
        F.when(deleted, None).when(is_tx, tx_amount).when(is_line, line_amount).cast(MONEY).alias("amount"),
        (F.col("raw_data") if "raw_data" in changes.columns else F.to_json(image)).alias("raw_data"),
        image.getItem("session_id").alias("session_id"),
    ).withColumn("event_date", F.to_date("event_time"))


def normalize_changes(changes: DataFrame, product: DataFrame, merchant: DataFrame) -> DataFrame:
    """``log_rows`` with names and categories from the catalogue (a left join, so no change is lost)."""
    rows = log_rows(changes)
    products = product.select("product_id", F.col("name").alias("product_name"), "category")
    names = merchant.select("customer_id", F.col("name").alias("customer_name"))
    joined = lookup(lookup(rows, products, "product_id", TRANSPORT_KEY), names, "customer_id", TRANSPORT_KEY)
    return joined.select(*LOG_ROW_COLUMNS, "raw_data", "session_id")


# ---------------------------------------------------------------- current state

def current_state(changes: DataFrame, topic: str, key: str) -> DataFrame:
    """Last change per key on ``topic`` (by partition, then offset), with the
    winning ``op`` and ``after`` image; deletes are kept as markers.

    ``max_by`` is an ordinary aggregate, so even a key that receives a large
    share of all changes is reduced map-side before the shuffle.
    """
    keyed = changes.filter(F.col("topic") == topic).withColumn(
        "_key", F.coalesce(field("after", key), field("before", key)).try_cast("bigint")
    ).filter(F.col("_key").isNotNull())
    last = keyed.groupBy("_key").agg(
        F.max_by(F.struct("op", "after", "partition", "offset"), F.struct("partition", "offset")).alias("_w")
    )
    return last.select(
        F.col("_key").alias(key),
        F.col("_w.op").alias("op"),
        F.col("_w.after").alias("after"),
        F.col("_w.partition").alias("last_partition"),
        F.col("_w.offset").alias("last_offset"),
    )


def live_rows(state: DataFrame) -> DataFrame:
    """Current rows only: keys whose last change is not a delete."""
    return state.filter(F.col("op") != "d")


def current_transactions(state: DataFrame) -> DataFrame:
    """Typed current order headers from the transaction state."""
    return live_rows(state).select(
        "transaction_id",
        field("after", "buyer_id", "bigint").alias("buyer_id"),
        field("after", "customer_id", "bigint").alias("customer_id"),
        micros_to_timestamp(field("after", "transaction_date", "bigint")).alias("transaction_date"),
        decode_wire_decimal(field("after", "total_amount")).alias("total_amount"),
        field("after", "payment_method").alias("payment_method"),
        field("after", "status").alias("status"),
        "last_offset",
    )


# Topics whose current rows the running totals count, with their keys.
STATE_KEYS = {"transaction": "transaction_id", "customer": "customer_id", "product": "product_id"}


def running_totals(changes: DataFrame, as_of: Instant) -> DataFrame:
    """Cumulative store totals: current transactions, merchants and products,
    changes seen (each transport position once), revenue, and today's
    transactions and revenue (today = ``as_of``'s UTC date).

    One pass: positions are de-duplicated once (the exchange is shared by
    both uses), the last change per (topic, key) is one ``max_by``
    aggregate over all three tables, and the totals are conditional counts
    and sums over those last changes.
    """
    positions = changes.dropDuplicates(list(TRANSPORT_KEY))
    key = None
    for topic, name in STATE_KEYS.items():
        value = F.coalesce(field("after", name), field("before", name))
        key = F.when(F.col("topic") == topic, value) if key is None else key.when(F.col("topic") == topic, value)
    keyed = positions.filter(F.col("topic").isin(*STATE_KEYS)).withColumn("_key", key.try_cast("bigint")).filter(
        F.col("_key").isNotNull()
    )
    last = keyed.groupBy("topic", "_key").agg(
        F.max_by(
            F.struct("op", field("after", "total_amount").alias("amount"),
                     field("after", "transaction_date", "bigint").alias("date")),
            F.struct("partition", "offset"),
        ).alias("_w")
    ).filter(F.col("_w.op") != "d")
    is_tx = F.col("topic") == "transaction"
    amount = decode_wire_decimal(F.col("_w.amount"))
    today = is_tx & (F.to_date(micros_to_timestamp(F.col("_w.date"))) == day(as_of))
    state_totals = last.agg(
        F.count_if(is_tx).alias("total_transactions"),
        F.count_if(F.col("topic") == "customer").alias("total_customers"),
        F.count_if(F.col("topic") == "product").alias("total_products"),
        F.coalesce(F.sum(F.when(is_tx, amount)), F.lit(0)).cast(TOTAL).alias("revenue_total"),
        F.count_if(today).alias("transactions_today"),
        F.coalesce(F.sum(F.when(today, amount)), F.lit(0)).cast(TOTAL).alias("revenue_today"),
    )
    events = positions.agg(F.count(F.lit(1)).alias("total_events"))
    columns = (
        "total_transactions", "total_customers", "total_products", "total_events",
        "revenue_total", "transactions_today", "revenue_today",
    )
    # Two one-row aggregates stacked and folded into one row.
    stacked = state_totals.unionByName(events, allowMissingColumns=True)
    return stacked.agg(*[F.max(c).alias(c) for c in columns])

"""Flat JSON event operators: parsing, item explosion, event-time windows,
behaviour rows and CRM interactions.

The window operators accept batch and streaming frames alike. On a stream,
exact distinct counts are not available to Spark's state store, so
``exact=True`` switches to the size of a per-window ``collect_set`` (bounded by
the distinct customers active in one window); the default approximate count
keeps fixed-size state per window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.ordering import ordered_chunks
from marketlens.sources.schemas import FLAT_EVENT

TRANSPORT_KEY = ("topic", "partition", "offset")
BEHAVIOUR_TYPES = ("page_view", "product_view", "search", "add_to_cart", "remove_from_cart")
PRODUCT_EVENT_TYPES = ("product_view", "add_to_cart", "remove_from_cart")

EVENT_COLUMNS = (
    "event_type", "transaction_id", "customer_id", "total_amount", "timestamp", "session_id",
    "product_id", "product_name", "search_term", "category", "amount", "quantity", "unit_price",
    "source", "items",
)


_TEXT_FIELDS = {f.name for f in FLAT_EVENT.fields if isinstance(f.dataType, T.StringType)}
_LOOSE_EVENT = T.StructType([T.StructField(f.name, T.VariantType()) if f.name in _TEXT_FIELDS else f for f in FLAT_EVENT.fields])


def parse_events(raw: DataFrame, with_arrival: bool = False) -> DataFrame:
    """Parse each message's JSON value into the typed event schema; fields
    missing, NULL or of the wrong type are NULL, ``timestamp`` is ISO text read
    as UTC. Transport position columns are kept, and with ``with_arrival``
    the broker time as ``arrival_time``."""
    arrival = [F.col("timestamp").alias("arrival_time")] if with_arrival else []
    parsed = raw.select(
        "topic", "partition", "offset", *arrival,
        F.from_json(F.col("value").cast("string"), _LOOSE_EVENT).alias("e"),
    )

    def typed(name: str) -> Column:
        field = F.col(f"e.{name}")
        if name in _TEXT_FIELDS:
            # Read as text, a number or an object would become its JSON text.
            field = F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string"))
        return (field.try_cast("timestamp") if name == "timestamp" else field).alias(name)

    return parsed.select(
        "topic", "partition", "offset", *(["arrival_time"] if with_arrival else []),
        *map(typed, EVENT_COLUMNS),
    )


def distinct_messages(events: DataFrame) -> DataFrame:
    """One row per transport position: redelivered copies removed."""
    return events.dropDuplicates(list(TRANSPORT_KEY))


def explode_items(events: DataFrame) -> DataFrame:
    """One ``transaction_item`` row per element of each transaction's items,
    carrying the header's ids, time and session."""
    headers = distinct_messages(
        events.filter((F.col("event_type") == "transaction") & (F.size("items") > 0))
    )
    exploded = headers.select(
        "topic", "partition", "offset", "transaction_id", "customer_id", "timestamp", "session_id",
        F.posexplode("items").alias("item_index", "item"),
    )
    return exploded.select(
        "topic", "partition", "offset",
        F.col("item_index").cast("int"),
        F.lit("transaction_item").alias("event_type"),
        "transaction_id", "customer_id", "timestamp", "session_id",
        F.col("item.product_name").alias("product_name"),
        F.col("item.category").alias("category"),
        F.col("item.quantity").alias("quantity"),
        F.col("item.unit_price").alias("unit_price"),
        (F.col("item.quantity") * F.col("item.unit_price")).alias("amount"),
    )


def with_event_time(events: DataFrame, delay: str = "10 seconds") -> DataFrame:
    """Attach the event-time watermark used by the streaming windows."""
    return events.withWatermark("timestamp", delay)


def exact_sum(col: str) -> Column:
    """Sum of a double column carried out in decimal, then returned as double.

    Floating-point addition depends on the order rows arrive in, so a plain
    double sum can change with partitioning; summing the values' decimal
    forms is exact, and the result is the same on any cluster.
    """
    return F.sum(F.col(col).cast("decimal(38,10)")).cast("double")


def exact_avg(col: str) -> Column:
    """Mean of the non-NULL values: the exact sum divided by their count."""
    return exact_sum(col) / F.count(col)


def _distinct_count(col: str, exact: bool, streaming: bool) -> Column:
    if not exact:
        return F.approx_count_distinct(col)
    if streaming:
        return F.size(F.collect_set(col)).cast("bigint")
    return F.countDistinct(col)


def _windowed(events: DataFrame, size: str) -> Column:
    return F.window("timestamp", size)


def _bounds() -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def _prepared(events: DataFrame, condition: Column, dedupe: bool) -> DataFrame:
    rows = events.filter(condition & F.col("timestamp").isNotNull())
    if not dedupe:
        return rows
    return rows.dropDuplicatesWithinWatermark(list(TRANSPORT_KEY)) if events.isStreaming else distinct_messages(rows)


def windowed_transactions(events: DataFrame, size: str = "30 seconds", exact: bool = True,
                          dedupe: bool = True) -> DataFrame:
    """Transaction events per tumbling event-time window: count, revenue,
    mean, max, min of ``total_amount`` and distinct customers."""
    rows = _prepared(events, F.col("event_type") == "transaction", dedupe)
    agg = rows.groupBy(_windowed(rows, size).alias("w")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum("total_amount").alias("total_revenue"),
        exact_avg("total_amount").alias("avg_transaction_value"),
        F.max("total_amount").alias("max_transaction"),
        F.min("total_amount").alias("min_transaction"),
        _distinct_count("customer_id", exact, events.isStreaming).alias("unique_customers"),
    )
    return agg.select(*_bounds(), *[c for c in agg.columns if c != "w"])


def windowed_unique_customers_approx(events: DataFrame, size: str = "30 seconds", rsd: float = 0.02,
                                     dedupe: bool = True) -> DataFrame:
    """Approximate distinct customers per window (HyperLogLog++, fixed-size
    state per window) beside the exact transaction count."""
    rows = _prepared(events, F.col("event_type") == "transaction", dedupe)
    agg = rows.groupBy(_windowed(rows, size).alias("w")).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.approx_count_distinct("customer_id", rsd).alias("unique_customers_approx"),
    )
    return agg.select(F.col("w.start").alias("window_start"), "transaction_count", "unique_customers_approx")


def windowed_behavior(events: DataFrame, size: str = "30 seconds", dedupe: bool = True) -> DataFrame:
    """Events per window and type, for every non-NULL type except transaction."""
    condition = F.col("event_type").isNotNull() & (F.col("event_type") != "transaction")
    rows = _prepared(events, condition, dedupe)
    agg = rows.groupBy(_windowed(rows, size).alias("w"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count")
    )
    return agg.select(*_bounds(), "event_type", "event_count")


def windowed_categories(events: DataFrame, size: str = "30 seconds", exact: bool = True,
                        dedupe: bool = True) -> DataFrame:
    """Item events per window and category (NULL its own group): count,
    revenue, mean, units and distinct customers and products."""
    rows = _prepared(events, F.col("event_type") == "transaction_item", dedupe)
    agg = rows.groupBy(_windowed(rows, size).alias("w"), "category").agg(
        F.count(F.lit(1)).alias("product_sales"),
        exact_sum("amount").alias("category_revenue"),
        exact_avg("amount").alias("avg_category_value"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        _distinct_count("customer_id", exact, events.isStreaming).alias("unique_customers"),
        _distinct_count("product_id", exact, events.isStreaming).alias("unique_products"),
    )
    return agg.select(*_bounds(), *[c for c in agg.columns if c != "w"])


def late_events(raw: DataFrame, size: str = "30 seconds", delay_seconds: int = 10,
                chunks: int | None = None) -> DataFrame:
    """Events that a stream read in arrival order would drop as too late.

    The watermark when an event arrives is the largest event time among
    events that arrived before it, minus ``delay_seconds``; an event is
    dropped when its window has already closed, i.e. its window end is at or
    before that watermark. Arrival order is broker time, then position.

    The running maximum is a prefix maximum in two levels, so no step orders
    the whole stream in one task: inside even, contiguous chunks of arrival
    order, and across chunks over one row per chunk.
    """
    events = parse_events(raw, with_arrival=True)
    order = ["arrival_time", "topic", "partition", "offset"]
    rows = distinct_messages(events.filter(F.col("timestamp").isNotNull())).select(
        "topic", "partition", "offset", "event_type", F.col("timestamp").alias("event_time"),
        "arrival_time", F.window("timestamp", size).alias("w"),
    )
    chunked = ordered_chunks(rows, order, chunks)
    in_chunk = Window.partitionBy("_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("_local_max", F.max("event_time").over(in_chunk))
    per_chunk = chunked.groupBy("_chunk").agg(F.max("event_time").alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumn("_carry", F.max("_chunk_max").over(before)).select("_chunk", "_carry")
    seen_max = F.greatest(F.col("_local_max"), F.col("_carry"))
    watermark = seen_max - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(delay_seconds))
    flagged = local.join(carried, "_chunk").withColumn("watermark", watermark)
    return flagged.filter(F.col("w.end") <= F.col("watermark")).select(
        "topic", "partition", "offset", "event_type", "event_time", "arrival_time", "watermark",
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
    )


def pack_behavior(events: DataFrame) -> DataFrame:
    """Behaviour table rows from behaviour events: JSON metadata by event
    type and ``session_<customer>_<epoch seconds>`` session ids."""
    rows = distinct_messages(events.filter(F.col("event_type").isin(*BEHAVIOUR_TYPES)))
    search = F.to_json(
        F.struct(F.col("search_term"), F.lit(0).alias("results_count")), {"ignoreNullFields": "false"}
    )
    product = F.to_json(
        F.struct(
            F.col("product_name"), F.col("category").alias("product_category"),
            F.col("unit_price").alias("product_price"),
        ),
        {"ignoreNullFields": "false"},
    )
    metadata = (
        F.when(F.col("event_type") == "search", search)
        .when(F.col("event_type").isin(*PRODUCT_EVENT_TYPES), product)
        .otherwise(F.lit("{}"))
    )
    session = F.concat(
        F.lit("session_"), F.col("customer_id").cast("string"), F.lit("_"),
        F.unix_seconds("timestamp").cast("string"),
    )
    return rows.select(
        "topic", "partition", "offset", "customer_id", "event_type", "product_id",
        session.alias("session_id"), "timestamp", metadata.alias("metadata"),
    )


# Behaviour event type to CRM interaction type, exact match.
INTERACTION_TYPES = {
    "page_view": "website_visit",
    "product_view": "product_inquiry",
    "search": "search_query",
    "add_to_cart": "purchase_intent",
    "remove_from_cart": "cart_abandonment",
}


def behavior_to_interactions(behavior: DataFrame, channel: str = "website") -> DataFrame:
    """One completed CRM interaction per behaviour row."""
    mapping = F.create_map(*[F.lit(x) for pair in INTERACTION_TYPES.items() for x in pair])
    kind = F.coalesce(F.when(F.col("event_type").isNotNull(), mapping[F.col("event_type")]), F.lit("general"))
    return behavior.select(
        F.col("behavior_id").alias("interaction_id"),
        "customer_id",
        kind.alias("interaction_type"),
        F.lit(channel).alias("channel"),
        F.col("timestamp").alias("interaction_date"),
        F.lit("completed").alias("status"),
    )

"""Declared schemas of the store tables, the transport row and the JSON payloads.

Reading with a declared schema (instead of inference) keeps types stable across
files, turns naive stored timestamps into UTC instants in a UTC session, and
lets the Parquet reader prune every column a query does not use.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, TS, B = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType(), T.BinaryType()

MERCHANT = _schema(
    ("customer_id", L), ("name", S), ("business_name", S), ("email", S), ("phone", S),
    ("subscription_plan", S), ("logo_url", S), ("store_url", S),
)
BUYER = _schema(("buyer_id", L), ("name", S), ("email", S), ("phone", S), ("shipping_address", S))
PRODUCT = _schema(
    ("product_id", L), ("customer_id", L), ("name", S), ("description", S), ("category", S),
    ("price", MONEY), ("currency", S), ("status", S), ("image_url", S),
)
PURCHASE = _schema(
    ("transaction_id", L), ("buyer_id", L), ("customer_id", L), ("transaction_date", TS),
    ("total_amount", MONEY), ("payment_method", S), ("status", S),
)
PURCHASE_DETAIL = _schema(
    ("transaction_detail_id", L), ("transaction_id", L), ("product_id", L),
    ("quantity", I), ("unit_price", MONEY),
)
STOCK = _schema(
    ("stock_id", L), ("product_id", L), ("available_quantity", I), ("reorder_point", I),
    ("warehouse_location", S),
)
INVENTORY_MOVEMENT = _schema(
    ("movement_id", L), ("product_id", L), ("movement_date", TS), ("movement_type", S),
    ("quantity", I), ("reason", S),
)
BEHAVIOR = _schema(
    ("behavior_id", L), ("customer_id", L), ("event_type", S), ("product_id", L),
    ("session_id", S), ("timestamp", TS), ("metadata", S),
)
# The columns of Spark's Kafka source; file copies of a feed use the same row.
TRANSPORT = _schema(
    ("key", B), ("value", B), ("topic", S), ("partition", I), ("offset", L), ("timestamp", TS),
)
REALTIME_EVENT = _schema(
    ("id", L), ("event_type", S), ("timestamp", TS), ("customer_id", L), ("customer_name", S),
    ("product_id", L), ("product_name", S), ("category", S), ("amount", MONEY),
    ("session_id", S), ("raw_data", S), ("processed_at", TS), ("source", S),
)

TABLES: dict[str, T.StructType] = {
    "merchant": MERCHANT,
    "buyer": BUYER,
    "product": PRODUCT,
    "purchase": PURCHASE,
    "purchase_detail": PURCHASE_DETAIL,
    "stock": STOCK,
    "inventory_movement": INVENTORY_MOVEMENT,
    "behavior": BEHAVIOR,
    "change_message": TRANSPORT,
    "event_message": TRANSPORT,
    "realtime_event": REALTIME_EVENT,
}

# Key column of each store table, in the order the table profile lists them.
STORE_KEYS: dict[str, str] = {
    "merchant": "customer_id",
    "buyer": "buyer_id",
    "product": "product_id",
    "purchase": "transaction_id",
    "purchase_detail": "transaction_detail_id",
    "stock": "stock_id",
    "inventory_movement": "movement_id",
    "behavior": "behavior_id",
}

# Change-capture envelope. Row images stay string maps: numbers keep their JSON
# text and JSON null becomes a map NULL, whatever table the row came from.
IMAGE = T.MapType(S, S)
CHANGE_ENVELOPE = _schema(
    ("payload", _schema(
        ("before", IMAGE),
        ("after", IMAGE),
        ("source", _schema(("table", S), ("ts_ms", L))),
        ("op", S),
        ("ts_ms", L),
    )),
)

# Flat JSON event as the event producers write it. Money is a JSON number.
EVENT_ITEM = _schema(
    ("product_name", S), ("category", S), ("quantity", I), ("unit_price", T.DoubleType()),
    ("product_price", T.DoubleType()),
)
FLAT_EVENT = _schema(
    ("event_type", S), ("transaction_id", L), ("customer_id", L), ("total_amount", T.DoubleType()),
    ("timestamp", S), ("session_id", S), ("product_id", L), ("product_name", S),
    ("search_term", S), ("category", S), ("amount", T.DoubleType()), ("quantity", I),
    ("unit_price", T.DoubleType()), ("source", S), ("items", T.ArrayType(EVENT_ITEM)),
)

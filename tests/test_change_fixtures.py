"""Change-feed operators on hand-built messages: wire decimals, a batch with
an update, a NULL merchant, a snapshot read, a delete, a tombstone and a
malformed value, and order lines with missing or bad fields."""

from __future__ import annotations

from decimal import Decimal as D

import duckdb
import pytest
from pyspark.sql import functions as F

from marketlens.functions.money import decode_wire_decimal, wire_decimal_sql
from marketlens.operators import changes as cdc
from tests.builders import change, frame, wire

WIRE_VECTORS = [
    ("AA==", "0.00"), ("fw==", "1.27"), ("AIA=", "1.28"), ("B88=", "19.99"), ("E4g=", "50.00"),
    ("JxA=", "100.00"), ("AYaf", "999.99"), ("AIAAAA==", "83886.08"), ("/w==", "-0.01"),
    ("+x4=", "-12.50"), ("AOjUpQ//", "9999999999.99"), ("/xcrWvAB", "-9999999999.99"),
    ("!!", None), ("A", None), ("", None), (None, None),
]


def test_wire_decimals_decode_in_spark_and_duckdb(spark):
    df = spark.createDataFrame([(w,) for w, _ in WIRE_VECTORS], "w string")
    got = [r[0] for r in df.select(decode_wire_decimal(F.col("w"))).collect()]
    want = [None if v is None else D(v) for _, v in WIRE_VECTORS]
    assert got == want
    con = duckdb.connect()
    for encoded, value in WIRE_VECTORS:
        literal = "NULL" if encoded is None else f"'{encoded}'"
        (result,) = con.execute(f"SELECT {wire_decimal_sql(literal)}").fetchone()
        assert result == (None if value is None else D(value)), encoded


def test_wire_encoder_round_trips(spark):
    values = ["0.00", "0.01", "-0.01", "1.28", "-128.00", "12345678.90", "-9999999999.99"]
    df = spark.createDataFrame([(wire(v),) for v in values], "w string")
    assert [r[0] for r in df.select(decode_wire_decimal(F.col("w"))).collect()] == [D(v) for v in values]


def _tx(tid, merchant, total, method):
    return {"transaction_id": tid, "buyer_id": 9, "customer_id": merchant, "total_amount": total,
            "payment_method": method, "status": "completed", "transaction_date": 1704067200000000}


@pytest.fixture(scope="module")
def batch(spark):
    rows = [
        change("transaction", 0, "c", _tx(1, 7, "JxA=", "PayPal")),
        change("transaction", 1, "u", _tx(1, 7, "E4g=", "PayPal")),
        change("transaction", 2, "c", _tx(2, None, None, "")),
        change("transaction", 3, "r", _tx(3, 8, "B88=", "Wire")),
        change("transaction", 4, "d", None, before=_tx(2, None, None, "")),
        change("transaction", 5, None, value=None),
        change("transaction", 6, None, value="{bad"),
        change("transaction", 7, None, value=""),
        change("transaction", 8, None, value='{"schema": {}}'),
    ]
    return frame(spark, "change_message", rows)


def test_transaction_metrics_count_each_create_and_update(batch):
    typed = cdc.typed_transactions(cdc.parse_changes(batch))
    row = cdc.change_transaction_metrics(typed).collect()[0]
    assert tuple(row) == (3, D("150.00"), D("50.00"), D("100.00"), D("0.00"), 2)
    methods = {r.payment_method: r.changes for r in cdc.payment_method_counts(typed).collect()}
    assert methods == {"PayPal": 2, "Unknown": 1}


def test_rejected_messages_have_reasons(batch):
    got = {r.offset: r.reason for r in cdc.rejected_changes(batch).collect()}
    assert got == {5: "null_value", 6: "bad_json", 7: "empty", 8: "no_payload"}
    stats = cdc.ingest_stats(batch).collect()[0]
    assert (stats.total_events, stats.transactions, stats.errors) == (5, 5, 4)


def test_event_log_rows_keep_deletes_and_use_buyer_when_no_merchant(spark, batch):
    product = frame(spark, "product", [])
    merchant = frame(spark, "merchant", [{"customer_id": 7, "name": "Seven"}])
    rows = {r.offset: r for r in cdc.normalize_changes(cdc.parse_changes(batch), product, merchant).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert [rows[i].event_type for i in range(5)] == ["transaction"] * 4 + ["delete"]
    assert (rows[2].customer_id, rows[2].amount) == (9, D("0.00"))
    assert rows[4].amount is None and rows[0].customer_name == "Seven"


def test_current_state_applies_the_last_change_per_key(batch):
    state = cdc.current_state(cdc.parse_changes(batch), "transaction", "transaction_id")
    got = {r.transaction_id: r.total_amount for r in cdc.current_transactions(state).collect()}
    assert got == {1: D("50.00"), 3: D("19.99")}


def test_order_line_amount_rules_and_id_ranges(spark):
    def line(offset, pid, qty, price):
        after = {"transaction_detail_id": offset, "transaction_id": 1, "product_id": pid}
        if qty is not None:
            after["quantity"] = qty
        if price is not None:
            after["unit_price"] = price
        return change("transaction_items", offset, "c", after)

    feed = frame(spark, "change_message", [
        line(0, 1, 2, "E4g="), line(1, 2000, None, "B88="), line(2, 2001, 3, None), line(3, 4001, "x", "JxA="),
        line(4, 10000, 1, "!!"), line(5, 10001, 1, "JxA="), line(6, 0, 1, "JxA="),
    ])
    lines = cdc.line_changes(cdc.parse_changes(feed))
    got = {r.category: (r.product_sales, r.category_revenue) for r in cdc.category_by_id_range(lines).collect()}
    assert got == {"electronics": (2, D("119.99")), "clothing": (1, D("30.00")), "home": (1, D("10.00")),
                   "books": (1, D("0.00"))}
    product = frame(spark, "product", [{"product_id": 1, "category": "Toys"}, {"product_id": 2000, "category": None}])
    by_catalogue = {r.category: (r.product_sales, r.category_revenue)
                    for r in cdc.change_category_sales(lines, product).collect()}
    assert by_catalogue == {"Toys": (1, D("100.00"))}


def test_topic_routing_rewrites_whole_names_only(spark):
    feed = frame(spark, "change_message", [
        change(t, i, "c", {}) for i, t in enumerate(
            ["erp.public.stock", "shop.public.transactiondetail", "transactiondetail", "a.b", "a.b.c.d", "x..y"])
    ])
    got = [r.topic for r in cdc.route_topics(feed).orderBy("offset").collect()]
    assert got == ["stock", "transaction_items", "transaction_items", "a.b", "a.b.c.d", "x..y"]


def test_running_totals_count_current_rows(batch):
    row = cdc.running_totals(cdc.parse_changes(batch), "2024-01-01 12:00:00").collect()[0]
    assert (row.total_transactions, row.total_events, row.revenue_total) == (2, 5, D("69.99"))
    assert (row.transactions_today, row.revenue_today) == (2, D("69.99"))


def test_typed_changes_cast_every_store_column(spark):
    from marketlens.sources.schemas import STOCK

    feed = frame(spark, "change_message", [
        change("stock", 0, "c", {"stock_id": 1, "product_id": 2, "available_quantity": "x", "reorder_point": 10,
                                 "warehouse_location": "North"}),
        change("stock", 1, "d", None, before={"stock_id": 1}),
        change("product", 2, "c", {"stock_id": 3}),
    ])
    rows = cdc.typed_changes(cdc.parse_changes(feed), "stock", STOCK, "stock_id").collect()
    assert [(r.stock_id, r.available_quantity, r.reorder_point, r.warehouse_location) for r in rows] == [
        (1, None, 10, "North")]
    assert cdc.select_tables(cdc.parse_changes(feed), ["product"]).count() == 1


def test_typed_rows_round_trip_the_order_table(spark):
    """Encode every order of a sample folder as a change envelope (money as
    eight-byte two's-complement base64, times as epoch microseconds), parse
    it back, and get the order table again."""
    from marketlens.sources.tables import read_table
    from tests.conftest import data_root

    purchase = read_table(spark, data_root("sf0.01"), "purchase")
    unscaled = (F.col("total_amount") * 100).cast("bigint")
    image = F.create_map(
        F.lit("transaction_id"), F.col("transaction_id").cast("string"),
        F.lit("buyer_id"), F.col("buyer_id").cast("string"),
        F.lit("customer_id"), F.col("customer_id").cast("string"),
        F.lit("transaction_date"), F.unix_micros("transaction_date").cast("string"),
        F.lit("total_amount"), F.base64(F.unhex(F.lpad(F.hex(unscaled), 16, "0"))),
        F.lit("payment_method"), F.col("payment_method"),
        F.lit("status"), F.col("status"),
    )
    envelope = F.to_json(F.struct(F.struct(
        F.lit("c").alias("op"), image.alias("after"), F.lit(1704067200000).alias("ts_ms"),
        F.struct(F.lit("transaction").alias("table")).alias("source"),
    ).alias("payload")))
    feed = purchase.select(
        F.lit(b"{}").alias("key"), envelope.cast("binary").alias("value"), F.lit("transaction").alias("topic"),
        F.lit(0).alias("partition"), F.col("transaction_id").alias("offset"), F.col("transaction_date").alias("timestamp"),
    )
    typed = cdc.typed_transactions(cdc.parse_changes(feed)).drop("offset", "partition", "op")
    assert typed.exceptAll(purchase).count() == 0
    assert purchase.exceptAll(typed).count() == 0

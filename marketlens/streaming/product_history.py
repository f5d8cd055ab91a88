"""A product dimension with every past version, from the change feed.

A version holds from the change that opened it until the next one opens or the
product is deleted. The table has one row per product with its changes and
versions; a batch writes the rows of the products that it touches anew, so
changes may arrive in any order. A product is changed rarely: its row stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.money import decode_wire_decimal
from marketlens.operators.changes import TRANSPORT_KEY, field, message_status
from marketlens.session import shared_dir
from marketlens.streaming.keyed_table import read_newest, write_newest

TOPIC = "product"
POSITION = ("partition", "offset")
TRACKED = ("customer_id", "name", "category", "price", "currency", "status")

HISTORY = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DecimalType(12, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
])
CHANGE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("deleted", T.BooleanType()),
    *[HISTORY[c] for c in TRACKED],
])
STORED = T.StructType([
    HISTORY["product_id"],
    T.StructField("changes", T.ArrayType(CHANGE)),
    T.StructField("versions", T.ArrayType(T.StructType([f for f in HISTORY.fields if f.name != "product_id"]))),
])


def product_changes(messages: DataFrame) -> DataFrame:
    """Each product change once: position, time, whether it deletes, and the tracked columns."""
    parsed = message_status(messages.filter(F.col("topic") == TOPIC)).filter(F.col("reason").isNull())
    images = parsed.select(
        *TRANSPORT_KEY, "timestamp", F.coalesce(F.col("_msg.payload.op") == "d", F.lit(False)).alias("deleted"),
        F.col("_msg.payload.after").alias("after"), F.col("_msg.payload.before").alias("before"),
    ).dropDuplicates(list(TRANSPORT_KEY)).filter(F.col("deleted") | F.col("after").isNotNull())
    return images.select(
        F.coalesce(field("after", "product_id"), field("before", "product_id")).try_cast("bigint").alias("product_id"),
        *POSITION, "timestamp", "deleted",
        field("after", "customer_id", "bigint").alias("customer_id"),
        decode_wire_decimal(field("after", "price")).alias("price"),
        *[field("after", c).alias(c) for c in ("name", "category", "currency", "status")],
    ).filter(F.col("product_id").isNotNull())


def product_versions(changes: DataFrame) -> DataFrame:
    """The versions that the ``changes`` of each product (see ``product_changes``) make."""
    in_order = Window.partitionBy("product_id").orderBy(*POSITION)
    before = F.lag(F.struct("deleted", *TRACKED)).over(in_order)
    ordered = changes.withColumn("_before", before)
    there = F.coalesce(~F.col("_before.deleted"), F.lit(False))
    same = F.struct(*TRACKED).eqNullSafe(F.struct(*[F.col("_before")[c].alias(c) for c in TRACKED]))
    # What opens or ends a version; all other changes leave the dimension as it is.
    edges = ordered.withColumn("_opens", ~F.col("deleted") & ~(there & same)).filter(F.col("_opens") | (F.col("deleted") & there))
    version = F.sum(F.col("_opens").cast("int")).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return edges.select(
        "_opens", "product_id", version.cast("int").alias("version"), *TRACKED,
        F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(in_order).alias("valid_to"),
    ).filter("_opens").select(*HISTORY.names)


def write_history_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Add one micro-batch's changes to the dimension at ``path``; changes that it knows already alter nothing."""
    shared_dir(batch.sparkSession)
    new = product_changes(batch).groupBy("product_id").agg(F.collect_set(F.struct(*CHANGE.names)).alias("_new"))
    stored = read_newest(batch.sparkSession, path, STORED, ["product_id"], ["batch_id"], batch_id).select("product_id", "changes")
    known = F.coalesce("changes", F.array().cast(STORED["changes"].dataType))
    merged = new.join(stored, "product_id", "left").select("product_id", F.array_union(known, "_new").alias("changes")).checkpoint()
    versions = product_versions(merged.select("product_id", F.inline("changes"))).groupBy("product_id").agg(
        F.collect_list(F.struct(*[c for c in HISTORY.names if c != "product_id"])).alias("versions"))
    write_newest(merged.join(versions, "product_id", "left").select(*STORED.names), path, batch_id, ["product_id"], ["batch_id"])


def run_product_history(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the dimension at ``path`` up to date from a stream of change messages."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_history_batch(batch, batch_id, path)

    return (
        stream.filter(F.col("topic") == TOPIC).writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "15 seconds"}))
        .start()
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions of all products."""
    return read_newest(spark, path, STORED, ["product_id"], ["batch_id"]).select("product_id", F.inline("versions"))

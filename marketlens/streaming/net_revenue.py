"""Revenue per day and merchant that stays right while orders change, from the change feed.

An order that is changed takes back what it counted for before and counts anew, maybe
on another day; one that is deleted only takes back. A batch thus adds a few signed
amounts to the stored totals, whatever the number of orders. Amounts come from the
orders' state before and after the batch, so repeated messages and replayed batches
add nothing, and changes may arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.money import TOTAL
from marketlens.operators import changes as cdc
from marketlens.session import shared_dir
from marketlens.sources.sinks import read_or_empty, write_partitioned
from marketlens.streaming.current_state import POSITION, state_schema
from marketlens.streaming.keyed_table import FULL_EVERY, newest, read_newest, write_newest

TOPIC, KEY = "transaction", "transaction_id"
GROUP = ("order_date", "customer_id")
FIGURES = ("orders", "revenue", "completed_revenue")

TOTALS = T.StructType([
    T.StructField("order_date", T.DateType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("orders", T.LongType()),
    T.StructField("revenue", TOTAL),
    T.StructField("completed_revenue", TOTAL),
])


def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP).agg(*[F.sum(c).cast(TOTALS[c].dataType).alias(c) for c in FIGURES])


def signed_revenue(orders: DataFrame, sign: int) -> DataFrame:
    """What current ``orders`` add to (1) or take from (-1) the totals."""
    amount = F.coalesce("total_amount", F.lit(0)).cast(TOTAL) * sign
    return orders.select(
        F.to_date("transaction_date").alias("order_date"), "customer_id", F.lit(sign).cast("bigint").alias("orders"), amount.cast(TOTAL).alias("revenue"),
        F.when(F.col("status") == "completed", amount).otherwise(0).cast(TOTAL).alias("completed_revenue"))


def write_revenue_batch(batch: DataFrame, batch_id: int, totals_path: str, state_path: str) -> None:
    """Add what one micro-batch of change messages changes in the totals, then store its orders' new state."""
    spark = batch.sparkSession
    shared_dir(spark)
    new = cdc.current_state(cdc.parse_changes(batch), TOPIC, KEY).checkpoint()
    schema = state_schema(KEY)
    before = read_newest(spark, state_path, schema, [KEY], POSITION, batch_id).join(new.select(KEY), KEY, "left_semi").select(*schema.names).checkpoint()
    after = newest(before.unionByName(new), schema, [KEY], POSITION)
    changed = _summed(signed_revenue(cdc.current_transactions(before), -1).unionByName(signed_revenue(cdc.current_transactions(after), 1)))
    if batch_id and batch_id % FULL_EVERY == 0:
        changed = _summed(changed.unionByName(read_totals(spark, totals_path, batch_id)))
    kept = changed.filter(" or ".join(f"{c} <> 0" for c in FIGURES)).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    write_partitioned(kept, totals_path, ["batch_id"], replace_partitions=True)
    write_newest(new, state_path, batch_id, [KEY], POSITION)


def read_totals(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The totals as of the batch ``before`` (default: now); groups without orders have no row."""
    stored = read_or_empty(spark, path, T.StructType([*TOTALS.fields, T.StructField("batch_id", T.LongType())]))
    if before is None:
        last = stored.agg(F.max("batch_id")).first()[0]
        before = 0 if last is None else last + 1
    # Every so often a batch stores the sums of all before it, and reads begin there.
    base = (before - 1) // FULL_EVERY * FULL_EVERY
    return _summed(stored.filter((F.col("batch_id") >= base) & (F.col("batch_id") < before))).filter("orders > 0")


def run_net_revenue(stream: DataFrame, totals_path: str, state_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the totals up to date from a stream of change messages."""
    def process(batch: DataFrame, batch_id: int) -> None:
        write_revenue_batch(batch, batch_id, totals_path, state_path)

    return (
        stream.filter(F.col("topic") == TOPIC).writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "15 seconds"}))
        .start()
    )

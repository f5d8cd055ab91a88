"""Warehouse batch jobs: the daily KPI load, the sales fact load, the inventory
status load, and event-log layout and retention.

Tables are Parquet folders. A job that replaces part of a table uses dynamic
partition overwrite, so only the partitions present in its output change and
a rerun with the same input leaves the same rows. A job never deletes a
folder it was given; where a table must lose rows it writes a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.timeframe import Instant, day, latest_value
from marketlens.operators import eventlog as log_ops
from marketlens.operators import inventory as inv
from marketlens.operators import sales as ops
from marketlens.session import ensure_utc, new_run_dir
from marketlens.sources.schemas import REALTIME_EVENT
from marketlens.sources.sinks import table_exists, write_partitioned
from marketlens.sources.tables import read_table

KPIS_SUMMARY = T.StructType([
    T.StructField("metric_name", T.StringType()),
    T.StructField("metric_value", T.DecimalType(15, 2)),
    T.StructField("metric_date", T.DateType()),
    T.StructField("processed_at", T.TimestampType()),
])
SALES_SUMMARY = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("total_amount", T.DecimalType(12, 2)),
    T.StructField("payment_method", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("business_name", T.StringType()),
    T.StructField("subscription_plan", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("processed_at", T.TimestampType()),
])
INVENTORY_STATUS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("available_quantity", T.IntegerType()),
    T.StructField("reorder_point", T.IntegerType()),
    T.StructField("warehouse_location", T.StringType()),
    T.StructField("stock_status", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
])
EVENT_LOG_TABLE = T.StructType(list(REALTIME_EVENT.fields) + [T.StructField("event_date", T.DateType())])


def _columns_in_order(schema: T.StructType, partition: str | None) -> list[str]:
    names = [f.name for f in schema.fields if f.name != partition]
    return names + ([partition] if partition else [])


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str | None = None) -> str:
    """Create an empty Parquet table at ``path`` unless one is there already."""
    if table_exists(spark, path):
        return path
    empty = spark.createDataFrame([], schema).select(*_columns_in_order(schema, partition))
    writer = empty.write.mode("append")
    if partition:
        writer = writer.partitionBy(partition)
    writer.parquet(path)
    return path


def read_warehouse(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a warehouse table with its declared schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def _replace_partitions(df: DataFrame, path: str, partition: str) -> None:
    write_partitioned(df, path, [partition], replace_partitions=True)


def load_daily_kpis(orders: DataFrame, target: str, as_of: Instant, grain: str = "order") -> DataFrame:
    """Compute the six KPIs over ``joined_orders`` and replace ``as_of``'s
    date in the KPI table at ``target``; other dates are kept.

    With no qualifying orders nothing is written. Returns the rows written.
    """
    spark = orders.sparkSession
    ensure_table(spark, target, KPIS_SUMMARY, "metric_date")
    rows = ops.kpis_long(ops.sales_kpis(orders, as_of, grain), as_of).withColumn(
        "processed_at", F.current_timestamp()
    )
    _replace_partitions(rows.select(*_columns_in_order(KPIS_SUMMARY, "metric_date")), target, "metric_date")
    return read_warehouse(spark, target, KPIS_SUMMARY)


def load_sales_summary(lines: DataFrame, target: str) -> DataFrame:
    """Write line-grain sales rows, replacing every date present in ``lines``."""
    spark = lines.sparkSession
    ensure_table(spark, target, SALES_SUMMARY, "transaction_date")
    rows = lines.select(
        "transaction_id",
        F.to_date("transaction_date").alias("transaction_date"),
        "total_amount", "payment_method", "customer_id", "business_name", "subscription_plan",
        "product_name", "category", "quantity",
        F.current_timestamp().alias("processed_at"),
    )
    _replace_partitions(rows.select(*_columns_in_order(SALES_SUMMARY, "transaction_date")), target, "transaction_date")
    return read_warehouse(spark, target, SALES_SUMMARY)


def load_inventory_status(stock: DataFrame, target: str, low_factor: float = 1.5) -> DataFrame:
    """Classify every stock row and overwrite the inventory status table,
    rows stored by available quantity ascending (NULLs last)."""
    spark = stock.sparkSession
    ensure_table(spark, target, INVENTORY_STATUS)
    rows = (
        inv.classify_stock(stock, low_factor)
        .select(
            "product_id", "available_quantity", "reorder_point", "warehouse_location", "stock_status",
            F.current_timestamp().alias("processed_at"),
        )
        .orderBy(F.col("available_quantity").asc_nulls_last())
    )
    rows.write.mode("overwrite").parquet(target)
    return read_warehouse(spark, target, INVENTORY_STATUS)


def write_event_log_version(log: DataFrame, target: str) -> str:
    """Lay out event-log rows as a table partitioned by UTC event date."""
    write_partitioned(log.withColumn("event_date", F.to_date("timestamp")), target, ["event_date"], "errorifexists")
    return target


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a date-partitioned event-log table (with its ``event_date`` column)."""
    return spark.read.schema(EVENT_LOG_TABLE).parquet(path)


def apply_retention(spark: SparkSession, source: str, target: str, as_of: Instant, days: int) -> DataFrame:
    """Write the rows of the event-log table at ``source`` whose date is on or
    after ``as_of``'s date minus ``days`` as a new version at ``target``.

    Only retained date partitions are read (the filter is on the partition
    column), so expired partitions cost nothing and are absent from the new
    version. Returns the new version's rows without the partition column.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    cutoff = F.date_sub(day(as_of), days)
    kept = read_event_log(spark, source).filter(F.col("event_date") >= cutoff)
    write_partitioned(kept, target, ["event_date"], "errorifexists")
    return read_event_log(spark, target).select(*log_ops.LOG_COLUMNS)


def ensure_tables(spark: SparkSession, warehouse: str) -> dict[str, str]:
    """Create the warehouse's tables under ``warehouse`` if they are absent:
    the KPI summary (by metric date), the sales summary (by transaction
    date), the inventory status, the event log (by event date) and the
    session table. Returns each table's path by name."""
    from marketlens.streaming.event_log import LOG_TABLE
    from marketlens.streaming.sessions import SESSION_TABLE

    tables = {
        "kpis_summary": (KPIS_SUMMARY, "metric_date"),
        "sales_summary": (SALES_SUMMARY, "transaction_date"),
        "inventory_status": (INVENTORY_STATUS, None),
        "realtime_events": (LOG_TABLE, "event_date"),
        "customer_sessions": (SESSION_TABLE, None),
    }
    root = warehouse.rstrip("/")
    return {name: ensure_table(spark, f"{root}/{name}", schema, part) for name, (schema, part) in tables.items()}


# ------------------------------------------------------------ registered jobs

def _store(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def daily_kpi_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the six order-grain KPIs for the newest order's date into a fresh
    KPI table under the shared folder, and return the table. A rerun for the
    same date replaces that date's six rows."""
    purchase, merchant, detail, product = _store(spark, root, "purchase", "merchant", "purchase_detail", "product")
    as_of = latest_value(purchase, "transaction_date")
    period = ops.trailing(purchase, "transaction_date", as_of, 90, "midnight")
    orders = ops.joined_orders(period, merchant, detail, product)
    target = new_run_dir(spark, "kpis_summary")
    return load_daily_kpis(orders, target, as_of)


def sales_summary_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the trailing-90-day line-grain sales fact table and return it."""
    purchase, merchant, detail, product = _store(spark, root, "purchase", "merchant", "purchase_detail", "product")
    as_of = latest_value(purchase, "transaction_date")
    lines = ops.sales_lines(purchase, merchant, detail, product, as_of, 90)
    return load_sales_summary(lines, new_run_dir(spark, "sales_summary"))


def inventory_status_load(spark: SparkSession, root: str) -> DataFrame:
    """Classify all stock rows into a fresh inventory status table and return it."""
    (stock,) = _store(spark, root, "stock")
    return load_inventory_status(stock, new_run_dir(spark, "inventory_status"))


def sales_load_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """What the trailing-90-day sales load leaves out, per order date and reason."""
    purchase, merchant, detail, product = _store(spark, root, "purchase", "merchant", "purchase_detail", "product")
    return ops.sales_load_reconciliation(purchase, merchant, detail, product, latest_value(purchase, "transaction_date"))


SALES_LOAD_RECONCILIATION_SQL = """
WITH o AS (
  SELECT * FROM purchase WHERE transaction_date IS NULL
    OR transaction_date >= date_trunc('day', (SELECT max(transaction_date) FROM purchase)) - INTERVAL 90 DAY),
l AS (
  SELECT transaction_id, count(*) AS n,
         count(*) FILTER (WHERE product_id IN (SELECT product_id FROM product)) AS found
  FROM purchase_detail GROUP BY 1),
r AS (
  SELECT CAST(transaction_date AS DATE) AS order_date, total_amount, coalesce(n, 0) AS n, coalesce(found, 0) AS found,
         CASE WHEN transaction_date IS NULL THEN 'no_date'
              WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM merchant) THEN 'no_merchant'
              WHEN n IS NULL THEN 'no_lines' WHEN found = 0 THEN 'no_product'
              WHEN found < n THEN 'partial' ELSE 'loaded' END AS outcome
  FROM o LEFT JOIN l USING (transaction_id)
  UNION ALL
  SELECT NULL, NULL, n, 0, 'no_order' FROM l WHERE transaction_id NOT IN (SELECT transaction_id FROM purchase))
SELECT order_date, outcome, count(*) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS order_amount,
       CAST(sum(n) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN outcome IN ('partial', 'loaded') THEN n - found ELSE n END) AS BIGINT) AS lost_lines
FROM r GROUP BY 1, 2
"""

"""Dimension-conforming jobs: placeholder merchants and product resolution.

Both write their output table as a new version in a fresh folder under the
shared checkpoint directory; the table they read is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import conform as ops
from marketlens.operators import events as ev
from marketlens.plans.events import EXPLODE_ITEMS_SQL
from marketlens.session import ensure_utc, new_run_dir
from marketlens.sources.schemas import MERCHANT
from marketlens.sources.tables import read_table


def insert_missing_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Write the merchant table plus placeholders for merchant ids that orders
    reference, as a new version, and return it."""
    ensure_utc(spark)
    merchant, purchase = read_table(spark, root, "merchant"), read_table(spark, root, "purchase")
    target = f"{new_run_dir(spark, 'merchant')}/v1"
    ops.insert_missing_merchants(merchant, purchase).write.mode("errorifexists").parquet(target)
    return spark.read.schema(MERCHANT).parquet(target)


INSERT_MISSING_MERCHANTS_SQL = """
SELECT * FROM merchant
UNION ALL
SELECT DISTINCT customer_id, 'Customer ' || CAST(customer_id AS VARCHAR), 'Business ' || CAST(customer_id AS VARCHAR),
       NULL, NULL, NULL, NULL, NULL
FROM purchase
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM merchant)
"""


def resolve_products(spark: SparkSession, root: str) -> DataFrame:
    """Resolve the items of the event feed's transactions to catalogue ids,
    write the catalogue with the new products appended as a new version, and
    return one row per (merchant, product name)."""
    ensure_utc(spark)
    product = read_table(spark, root, "product")
    items = ev.explode_items(ev.parse_events(read_table(spark, root, "event_message")))
    resolved, additions = ops.resolve_products(items, product)
    target = f"{new_run_dir(spark, 'product')}/v1"
    product.unionByName(additions).write.mode("errorifexists").parquet(target)
    return resolved


RESOLVE_PRODUCTS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT customer_id, product_name FROM ({EXPLODE_ITEMS_SQL})
  WHERE customer_id IS NOT NULL AND product_name IS NOT NULL),
known AS (
  SELECT customer_id, name AS product_name, min(product_id) AS product_id FROM product
  WHERE name IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2),
found AS (SELECT p.customer_id, p.product_name, k.product_id FROM pairs p LEFT JOIN known k
          USING (customer_id, product_name))
SELECT customer_id, product_name, product_id, false AS is_new FROM found WHERE product_id IS NOT NULL
UNION ALL
SELECT customer_id, product_name,
       CAST((SELECT coalesce(max(product_id), 0) FROM product)
            + row_number() OVER (ORDER BY customer_id, product_name) AS BIGINT),
       true
FROM found WHERE product_id IS NULL
"""


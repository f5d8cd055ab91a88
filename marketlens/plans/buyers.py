"""Buyer reports over a folder of store tables, with DuckDB SQL that states what they return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import buyers as ops
from marketlens.session import ensure_utc
from marketlens.sources.tables import read_table


def _store(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products that shares a completed order, with its lift."""
    return ops.products_bought_together(*_store(spark, root, "purchase", "purchase_detail"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (
  SELECT DISTINCT transaction_id, product_id FROM purchase_detail
  WHERE product_id IS NOT NULL
    AND transaction_id IN (SELECT transaction_id FROM purchase WHERE status = 'completed')),
h AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (
  SELECT l.product_id AS product_a, r.product_id AS product_b, count(*) AS orders_together
  FROM b l JOIN b r ON l.transaction_id = r.transaction_id AND l.product_id < r.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together, x.n AS orders_a, y.n AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT transaction_id) FROM b)
         / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM p JOIN h x ON x.product_id = product_a JOIN h y ON y.product_id = product_b
"""


def sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders and revenue per town of the buyer's shipping address."""
    return ops.sales_by_region(*_store(spark, root, "purchase", "buyer"))


SALES_BY_REGION_SQL = """
SELECT nullif(trim(split_part(CASE WHEN contains(shipping_address, ',')
                                   THEN string_split(shipping_address, ',')[-1] END, '—', 1)), '') AS region,
       count(DISTINCT p.buyer_id) AS buyers, count(*) AS orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
FROM purchase p LEFT JOIN buyer b ON p.buyer_id = b.buyer_id
WHERE status = 'completed' GROUP BY 1
"""


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Buyers in three segments by number of orders and spend per order."""
    return ops.buyer_segments(*_store(spark, root, "purchase"))

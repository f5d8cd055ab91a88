"""Sales, merchant and stock reports over a folder of store tables.

Each report takes ``(spark, root)``: it reads the tables it needs from
``root`` with their declared schemas, fills in its parameters and returns a
lazy DataFrame. Time parameters default to the data's own clock: ``as_of`` is
the newest order time in ``purchase`` and a date range is the 31 days ending on
that date, so a report over historical data means the same thing as one over
live data. Pass explicit values to the operators for anything else.

Beside each report sits DuckDB SQL stating what it returns over the same
tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import mean_sql
from marketlens.functions.timeframe import day, latest_value
from marketlens.operators import cube
from marketlens.operators import customers as cust
from marketlens.operators import inventory as inv
from marketlens.operators import sales as ops
from marketlens.session import ensure_utc
from marketlens.sources.tables import read_table

RANGE_DAYS = 30


def _store(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def order_clock(purchase: DataFrame) -> str | None:
    """Default ``as_of``: the newest order time in the data (UTC text)."""
    return latest_value(purchase, "transaction_date")


def order_range(purchase: DataFrame) -> tuple[Column, Column]:
    """Default date range: the 31 UTC dates ending on the newest order's date."""
    end = day(order_clock(purchase))
    return F.date_sub(end, RANGE_DAYS), end


AS_OF_SQL = "(SELECT max(transaction_date) FROM purchase)"
END_SQL = f"CAST({AS_OF_SQL} AS DATE)"
START_SQL = f"CAST({AS_OF_SQL} AS DATE) - INTERVAL {RANGE_DAYS} DAY"


# ---------------------------------------------------------------- trailing sales

def sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines of the trailing 90 days, any status, with merchant and product."""
    purchase, merchant, detail, product = _store(spark, root, "purchase", "merchant", "purchase_detail", "product")
    return ops.sales_lines(purchase, merchant, detail, product, order_clock(purchase))


SALES_LINES_SQL = f"""
SELECT p.transaction_id, p.transaction_date, p.total_amount, p.payment_method, p.status,
       p.customer_id, m.business_name, m.subscription_plan, d.quantity, d.unit_price,
       d.product_id, pr.name AS product_name, pr.category, pr.price AS product_price
FROM purchase p
JOIN merchant m ON p.customer_id = m.customer_id
JOIN purchase_detail d ON p.transaction_id = d.transaction_id
JOIN product pr ON d.product_id = pr.product_id
WHERE p.transaction_date >= date_trunc('day', {AS_OF_SQL}) - INTERVAL 90 DAY
"""


def _kpis(spark: SparkSession, root: str, grain: str) -> DataFrame:
    purchase, merchant, detail, product = _store(spark, root, "purchase", "merchant", "purchase_detail", "product")
    as_of = order_clock(purchase)
    period = ops.trailing(purchase, "transaction_date", as_of, 90, "midnight")
    orders = ops.joined_orders(period, merchant, detail, product)
    return ops.sales_kpis(orders, as_of, grain)


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Six trailing-90-day KPIs, each order counted once."""
    return _kpis(spark, root, "order")


def sales_kpis_line_grain(spark: SparkSession, root: str) -> DataFrame:
    """The six KPIs with an order's total counted once per joined line."""
    return _kpis(spark, root, "line")


_LINES_CTE = f"""
lines AS ({SALES_LINES_SQL}),
per_line AS (SELECT *, transaction_date >= {AS_OF_SQL} - INTERVAL 30 DAY AS recent FROM lines)
"""

SALES_KPIS_SQL = f"""
WITH {_LINES_CTE},
orders AS (SELECT DISTINCT transaction_id, total_amount, customer_id, recent FROM per_line)
SELECT CAST(round(sum(total_amount), 2) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_transactions,
       {mean_sql('total_amount')} AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(coalesce(sum(CASE WHEN recent THEN total_amount END), 0) AS DECIMAL(22,2)) AS revenue_30d,
       count(*) FILTER (WHERE recent) AS transactions_30d
FROM orders
HAVING count(*) > 0
"""

SALES_KPIS_LINE_GRAIN_SQL = f"""
WITH {_LINES_CTE}
SELECT CAST(sum(total_amount) AS DECIMAL(22,2)) AS total_revenue,
       count(DISTINCT transaction_id) AS total_transactions,
       {mean_sql('total_amount')} AS avg_order_value,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(coalesce(sum(CASE WHEN recent THEN total_amount END), 0) AS DECIMAL(22,2)) AS revenue_30d,
       count(DISTINCT CASE WHEN recent THEN transaction_id END) AS transactions_30d
FROM per_line
HAVING count(*) > 0
"""


def kpis_long(spark: SparkSession, root: str) -> DataFrame:
    """The six order-grain KPIs as ``metric_name, metric_value, metric_date`` rows."""
    purchase = _store(spark, root, "purchase")[0]
    return ops.kpis_long(sales_kpis(spark, root), order_clock(purchase))


KPIS_LONG_SQL = f"""
WITH k AS ({SALES_KPIS_SQL})
SELECT metric_name, CAST(metric_value AS DECIMAL(15,2)) AS metric_value, {END_SQL} AS metric_date
FROM (
  SELECT 'total_revenue' AS metric_name, CAST(total_revenue AS DECIMAL(15,2)) AS metric_value FROM k
  UNION ALL SELECT 'total_transactions', CAST(total_transactions AS DECIMAL(15,2)) FROM k
  UNION ALL SELECT 'avg_order_value', CAST(avg_order_value AS DECIMAL(15,2)) FROM k
  UNION ALL SELECT 'unique_customers', CAST(unique_customers AS DECIMAL(15,2)) FROM k
  UNION ALL SELECT 'revenue_30d', CAST(revenue_30d AS DECIMAL(15,2)) FROM k
  UNION ALL SELECT 'transactions_30d', CAST(transactions_30d AS DECIMAL(15,2)) FROM k
)
"""


# ------------------------------------------------------- completed sales in range

def _completed(spark: SparkSession, root: str) -> tuple[DataFrame, ...]:
    return tuple(_store(spark, root, "purchase", "merchant", "purchase_detail", "product"))


def completed_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed order lines in the default date range."""
    purchase, merchant, detail, product = _completed(spark, root)
    start, end = order_range(purchase)
    return ops.completed_sales(purchase, merchant, detail, product, start, end)


COMPLETED_SALES_SQL = f"""
SELECT p.transaction_id, p.transaction_date, p.total_amount, p.payment_method,
       m.business_name, m.subscription_plan, d.quantity, d.unit_price,
       pr.name AS product_name, pr.category
FROM purchase p
JOIN merchant m ON p.customer_id = m.customer_id
JOIN purchase_detail d ON p.transaction_id = d.transaction_id
JOIN product pr ON d.product_id = pr.product_id
WHERE p.status = 'completed'
  AND CAST(p.transaction_date AS DATE) BETWEEN {START_SQL} AND {END_SQL}
"""


def _range_orders(spark: SparkSession, root: str) -> DataFrame:
    purchase, merchant, detail, product = _completed(spark, root)
    start, end = order_range(purchase)
    return ops.joined_orders(ops.completed_orders(purchase, start, end), merchant, detail, product)


def sales_overview(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, orders and mean order value of completed sales in the range."""
    return ops.sales_overview(_range_orders(spark, root))


_RANGE_ORDERS_SQL = f"""
SELECT * FROM purchase p
WHERE p.status = 'completed'
  AND CAST(p.transaction_date AS DATE) BETWEEN {START_SQL} AND {END_SQL}
  AND EXISTS (SELECT 1 FROM merchant m WHERE m.customer_id = p.customer_id)
  AND EXISTS (SELECT 1 FROM purchase_detail d JOIN product pr ON d.product_id = pr.product_id
              WHERE d.transaction_id = p.transaction_id)
"""

SALES_OVERVIEW_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue,
       count(*) AS total_transactions,
       {mean_sql('total_amount')} AS avg_order_value
FROM ({_RANGE_ORDERS_SQL})
"""


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and orders per UTC date in the range."""
    return ops.daily_sales(_range_orders(spark, root))


DAILY_SALES_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS sale_date,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS orders
FROM ({_RANGE_ORDERS_SQL})
GROUP BY 1
"""


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Completed line revenue and line count per category in the range."""
    return ops.category_revenue(completed_sales(spark, root))


CATEGORY_REVENUE_SQL = f"""
SELECT category, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(22,2)) AS revenue,
       count(*) AS lines
FROM ({COMPLETED_SALES_SQL})
WHERE category IS NOT NULL
GROUP BY category
"""


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with most completed line revenue in the range."""
    return ops.top_categories(category_revenue(spark, root), 10)


TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC) AS INTEGER) AS rank,
       category, revenue
FROM ({CATEGORY_REVENUE_SQL})
QUALIFY rank <= 10
"""


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    """The twenty newest completed order lines in the range."""
    return ops.recent_sales(completed_sales(spark, root), 20)


RECENT_SALES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY transaction_date DESC NULLS LAST,
         transaction_id ASC NULLS LAST, business_name ASC NULLS LAST, product_name ASC NULLS LAST,
         total_amount ASC NULLS LAST, payment_method ASC NULLS LAST) AS INTEGER) AS rank,
       transaction_date, transaction_id, business_name, product_name, total_amount, payment_method
FROM ({COMPLETED_SALES_SQL})
QUALIFY rank <= 20
"""


# --------------------------------------------------------------------- merchants

def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Completed orders, revenue and mean order value per merchant."""
    merchant, purchase = _store(spark, root, "merchant", "purchase")
    return cust.customer_metrics(merchant, purchase)


CUSTOMER_METRICS_SQL = f"""
SELECT m.customer_id, m.business_name, m.subscription_plan,
       count(p.transaction_id) AS total_transactions,
       CAST(sum(p.total_amount) AS DECIMAL(22,2)) AS total_revenue,
       {mean_sql('p.total_amount')} AS avg_order_value
FROM merchant m LEFT JOIN purchase p ON m.customer_id = p.customer_id
WHERE p.status = 'completed' OR p.status IS NULL
GROUP BY m.customer_id, m.business_name, m.subscription_plan
"""


def active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Number of merchants with positive completed revenue."""
    return cust.active_customers(customer_metrics(spark, root))


ACTIVE_CUSTOMERS_SQL = f"""
SELECT count(*) FILTER (WHERE total_revenue > 0) AS active_customers FROM ({CUSTOMER_METRICS_SQL})
"""


def plan_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue and merchant count per subscription plan."""
    return cust.plan_metrics(customer_metrics(spark, root))


PLAN_METRICS_SQL = f"""
SELECT subscription_plan, CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(22,2)) AS revenue,
       count(*) AS merchants
FROM ({CUSTOMER_METRICS_SQL})
WHERE subscription_plan IS NOT NULL
GROUP BY subscription_plan
"""


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ten merchants with most completed revenue."""
    return cust.top_customers(customer_metrics(spark, root), 10)


TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id ASC) AS INTEGER) AS rank,
       customer_id, business_name, subscription_plan, total_transactions, total_revenue, avg_order_value
FROM ({CUSTOMER_METRICS_SQL})
QUALIFY rank <= 10
"""


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue, orders and tenure per merchant."""
    (purchase,) = _store(spark, root, "purchase")
    return cust.customer_lifetime_value(purchase)


CUSTOMER_LIFETIME_VALUE_SQL = """
SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue,
       count(*) AS orders, min(transaction_date) AS first_order, max(transaction_date) AS last_order,
       CAST(date_diff('day', CAST(min(transaction_date) AS DATE), CAST(max(transaction_date) AS DATE)) AS INTEGER)
         AS tenure_days
FROM purchase
WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY customer_id
"""


# ------------------------------------------------------------------------- stock

def _classified(spark: SparkSession, root: str) -> DataFrame:
    (stock,) = _store(spark, root, "stock")
    return inv.classify_stock(stock)


def classify_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every stock row with its status against the reorder point."""
    return _classified(spark, root)


CLASSIFY_STOCK_SQL = """
SELECT stock_id, product_id, available_quantity, reorder_point, warehouse_location,
       CASE WHEN available_quantity IS NULL OR reorder_point IS NULL THEN 'Óptimo'
            WHEN available_quantity <= reorder_point THEN 'Crítico'
            WHEN available_quantity <= reorder_point * 1.5 THEN 'Bajo'
            ELSE 'Óptimo' END AS stock_status
FROM stock
"""


def stock_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows per status."""
    return inv.stock_status_counts(_classified(spark, root))


STOCK_STATUS_COUNTS_SQL = f"""
SELECT stock_status, count(*) AS rows FROM ({CLASSIFY_STOCK_SQL}) GROUP BY stock_status
"""


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    """Total stock rows and critical rows."""
    return inv.inventory_summary(_classified(spark, root))


INVENTORY_SUMMARY_SQL = f"""
SELECT count(*) AS total_products, count(*) FILTER (WHERE stock_status = 'Crítico') AS critical_products
FROM ({CLASSIFY_STOCK_SQL})
"""


def critical_stock(spark: SparkSession, root: str) -> DataFrame:
    """The ten critical stock rows with the least stock."""
    return inv.critical_stock(_classified(spark, root), 10)


CRITICAL_STOCK_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY available_quantity ASC NULLS LAST, product_id ASC NULLS LAST,
         warehouse_location ASC NULLS LAST, stock_id ASC NULLS LAST) AS INTEGER) AS rank,
       stock_id, product_id, available_quantity, reorder_point, warehouse_location
FROM ({CLASSIFY_STOCK_SQL})
WHERE stock_status = 'Crítico'
QUALIFY rank <= 10
"""


def stock_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Outbound units against units on hand per product, over the 31 days
    ending on the newest movement's date."""
    movement, stock = _store(spark, root, "inventory_movement", "stock")
    end = day(latest_value(movement, "movement_date"))
    return inv.stock_turnover(movement, stock, F.date_sub(end, RANGE_DAYS), end)


STOCK_TURNOVER_SQL = f"""
WITH bounds AS (SELECT CAST(max(movement_date) AS DATE) AS e FROM inventory_movement),
outbound AS (
  SELECT product_id,
         sum(CASE WHEN movement_type = 'OUT'
                   AND CAST(movement_date AS DATE) BETWEEN (SELECT e FROM bounds) - INTERVAL {RANGE_DAYS} DAY
                                                       AND (SELECT e FROM bounds)
                  THEN quantity END) AS o
  FROM inventory_movement WHERE product_id IS NOT NULL GROUP BY product_id),
hand AS (SELECT product_id, sum(available_quantity) AS on_hand FROM stock
         WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT coalesce(outbound.product_id, hand.product_id) AS product_id,
       CAST(coalesce(o, 0) AS BIGINT) AS outbound_units,
       CAST(on_hand AS BIGINT) AS on_hand,
       CASE WHEN on_hand <> 0 THEN CAST(coalesce(o, 0) AS DOUBLE) / on_hand END AS turnover
FROM outbound FULL OUTER JOIN hand ON outbound.product_id = hand.product_id
"""


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count and highest key of each store table."""
    from marketlens.operators.conform import table_profile as profile
    from marketlens.sources.schemas import STORE_KEYS

    ensure_utc(spark)
    return profile({name: read_table(spark, root, name) for name in STORE_KEYS}, STORE_KEYS)


TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST(max({k}) AS BIGINT) AS max_id FROM {t}"
    for t, k in (
        ("merchant", "customer_id"), ("buyer", "buyer_id"), ("product", "product_id"),
        ("purchase", "transaction_id"), ("purchase_detail", "transaction_detail_id"),
        ("stock", "stock_id"), ("inventory_movement", "movement_id"), ("behavior", "behavior_id"),
    )
)



# ------------------------------------------------------------- added reports

def sales_overview_line_grain(spark: SparkSession, root: str) -> DataFrame:
    """The completed-sales overview with the dashboard's line-grain arithmetic."""
    return ops.sales_overview_line_grain(completed_sales(spark, root))


SALES_OVERVIEW_LINE_GRAIN_SQL = f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS total_revenue, count(*) AS total_transactions,
       {mean_sql('total_amount')} AS avg_order_value
FROM ({COMPLETED_SALES_SQL})
"""


def daily_sales_line_grain(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per day with the dashboard's line-grain arithmetic."""
    return ops.daily_sales_line_grain(completed_sales(spark, root))


DAILY_SALES_LINE_GRAIN_SQL = f"""
SELECT CAST(transaction_date AS DATE) AS sale_date, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue,
       count(*) AS lines
FROM ({COMPLETED_SALES_SQL}) GROUP BY 1
"""


def stock_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Stock rows, products, units on hand and critical rows per warehouse."""
    return inv.stock_by_warehouse(_classified(spark, root))


STOCK_BY_WAREHOUSE_SQL = f"""
SELECT warehouse_location, count(*) AS stock_rows, count(DISTINCT product_id) AS products,
       CAST(sum(available_quantity) AS BIGINT) AS units_on_hand,
       count(*) FILTER (WHERE stock_status = 'Crítico') AS critical_rows
FROM ({CLASSIFY_STOCK_SQL}) GROUP BY warehouse_location
"""


def top_categories_line_grain(spark: SparkSession, root: str) -> DataFrame:
    """The ten categories with most completed revenue by the dashboard's
    line-grain arithmetic (order totals summed over lines)."""
    return ops.top_categories(ops.category_revenue_line_grain(completed_sales(spark, root)), 10)


TOP_CATEGORIES_LINE_GRAIN_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category ASC) AS INTEGER) AS rank, category, revenue
FROM (SELECT category, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue FROM ({COMPLETED_SALES_SQL})
      WHERE category IS NOT NULL GROUP BY category)
QUALIFY rank <= 10
"""


def sales_cube(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales of all time by month, plan and category, with all subtotals."""
    purchase, merchant, detail, product = _completed(spark, root)
    orders = purchase.filter((F.col("status") == ops.COMPLETED) & F.col("transaction_date").isNotNull()).select(
        "transaction_id", "customer_id", "buyer_id", F.trunc("transaction_date", "month").alias("month"))
    return cube.sales_cube(
        orders.join(merchant.select("customer_id", "subscription_plan"), "customer_id")
        .join(detail.select("transaction_id", "product_id", "quantity", "unit_price"), "transaction_id")
        .join(product.select("product_id", "category"), "product_id"))


SALES_CUBE_SQL = """
SELECT grouping(month) = 0 AS by_month, grouping(subscription_plan) = 0 AS by_plan, grouping(category) = 0 AS by_category,
       month, subscription_plan, category, CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(22,2)) AS revenue,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units, count(DISTINCT transaction_id) AS orders, count(DISTINCT buyer_id) AS buyers
FROM (
  SELECT CAST(date_trunc('month', p.transaction_date) AS DATE) AS month, m.subscription_plan, pr.category, d.quantity, d.unit_price,
         p.transaction_id, p.buyer_id
  FROM purchase p JOIN merchant m ON p.customer_id = m.customer_id JOIN purchase_detail d ON p.transaction_id = d.transaction_id
  JOIN product pr ON d.product_id = pr.product_id
  WHERE p.status = 'completed' AND p.transaction_date IS NOT NULL)
GROUP BY CUBE (month, subscription_plan, category) HAVING count(*) > 0
"""

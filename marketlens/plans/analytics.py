"""Analytics reports: growth, cohorts, journeys, alerts, segments, anomalies,
demand forecast and product recommendations.

``as_of`` defaults to the newest order time in ``purchase``. DuckDB SQL beside
each report states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.timeframe import latest_value
from marketlens.operators import analytics as ops
from marketlens.operators import searches
from marketlens.session import ensure_utc
from marketlens.sources.tables import read_table

AS_OF_SQL = "(SELECT max(transaction_date) FROM purchase)"


def _store(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    ensure_utc(spark)
    return [read_table(spark, root, n) for n in names]


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Completed revenue per month and its change on the month before."""
    (purchase,) = _store(spark, root, "purchase")
    return ops.monthly_growth(purchase)


MONTHLY_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM purchase WHERE status = 'completed' AND transaction_date IS NOT NULL GROUP BY 1)
SELECT m.month, m.revenue, p.revenue AS prev_revenue,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue - p.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Buyer retention by first-order month and months since."""
    (purchase,) = _store(spark, root, "purchase")
    return ops.cohort_retention(purchase)


COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT buyer_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month
  FROM purchase WHERE status = 'completed' AND buyer_id IS NOT NULL AND transaction_date IS NOT NULL),
c AS (SELECT buyer_id, min(month) AS cohort_month FROM a GROUP BY buyer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_after,
       s.cohort_size, count(*) AS active_buyers, CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN c USING (buyer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_after, s.cohort_size
"""


def customer_journey_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of consecutive behaviour event-type pairs within sessions."""
    (behavior,) = _store(spark, root, "behavior")
    return ops.customer_journey_transitions(behavior)


CUSTOMER_JOURNEY_TRANSITIONS_SQL = """
SELECT from_type, to_type, count(*) AS transitions FROM (
  SELECT event_type AS from_type,
         lead(event_type) OVER (PARTITION BY session_id ORDER BY timestamp, behavior_id) AS to_type
  FROM behavior WHERE session_id IS NOT NULL AND event_type IS NOT NULL)
WHERE to_type IS NOT NULL GROUP BY 1, 2
"""


def failed_payment_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Hours and payment methods with a failed-order rate above 20% over 20+ orders."""
    (purchase,) = _store(spark, root, "purchase")
    return ops.failed_payment_alerts(purchase)


FAILED_PAYMENT_ALERTS_SQL = """
SELECT * FROM (
  SELECT date_trunc('hour', transaction_date) AS hour, payment_method, count(*) AS orders,
         count(*) FILTER (WHERE status = 'failed') AS failed,
         CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_rate
  FROM purchase WHERE transaction_date IS NOT NULL AND status IS NOT NULL GROUP BY 1, 2)
WHERE orders >= 20 AND failure_rate > 0.2
"""


def hourly_failed_orders_by_merchant(spark: SparkSession, root: str) -> DataFrame:
    """Per merchant and hour: orders, failed orders and the failed-order rate."""
    (purchase,) = _store(spark, root, "purchase")
    return ops.hourly_failed_orders_by_merchant(purchase)


HOURLY_FAILED_ORDERS_BY_MERCHANT_SQL = """
SELECT customer_id, date_trunc('hour', transaction_date) AS hour, count(*) AS orders,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       CAST(count(*) FILTER (WHERE status = 'failed') AS DOUBLE) / count(*) AS failure_rate
FROM purchase
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND status IS NOT NULL
GROUP BY 1, 2
"""


def rule_based_segments(spark: SparkSession, root: str) -> DataFrame:
    """Merchants in the high_value, new and dormant segments as of the newest order."""
    merchant, purchase = _store(spark, root, "merchant", "purchase")
    return ops.rule_based_segments(merchant, purchase, latest_value(purchase, "transaction_date"))


RULE_BASED_SEGMENTS_SQL = f"""
WITH o AS (SELECT * FROM purchase WHERE status = 'completed'
           AND customer_id IN (SELECT customer_id FROM merchant)),
per AS (SELECT customer_id, min(transaction_date) AS first_order,
               count(*) FILTER (WHERE transaction_date >= {AS_OF_SQL} - INTERVAL 180 DAY
                                 AND transaction_date <= {AS_OF_SQL}) AS recent
        FROM o GROUP BY customer_id)
SELECT DISTINCT customer_id, 'high_value' AS segment_name FROM (
  SELECT customer_id, date_trunc('month', transaction_date) AS m, sum(total_amount) AS r
  FROM o WHERE transaction_date IS NOT NULL GROUP BY 1, 2) WHERE r > 1000.00
UNION ALL
SELECT customer_id, 'new' FROM per
WHERE first_order >= {AS_OF_SQL} - INTERVAL 30 DAY AND first_order <= {AS_OF_SQL}
UNION ALL
SELECT customer_id, 'dormant' FROM per WHERE recent = 0
"""


def sales_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Merchant hours with abnormal order counts or revenue (|z| > 3)."""
    (purchase,) = _store(spark, root, "purchase")
    return ops.sales_anomaly_flags(purchase)


SALES_ANOMALY_FLAGS_SQL = """
WITH h AS (
  SELECT customer_id, date_trunc('hour', transaction_date) AS hour, count(*) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(22,2)) AS revenue
  FROM purchase WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL GROUP BY 1, 2),
s AS (
  SELECT customer_id, CAST(count(*) AS DOUBLE) AS n, sum(orders) AS o1, sum(orders * orders) AS o2,
         sum(revenue) AS r1, sum(revenue * revenue) AS r2
  FROM h GROUP BY customer_id HAVING count(*) >= 24),
v AS (
  SELECT customer_id, CAST(o1 AS DOUBLE) / n AS om,
         (CAST(o2 AS DOUBLE) - CAST(o1 AS DOUBLE) * CAST(o1 AS DOUBLE) / n) / (n - 1) AS ov,
         CAST(r1 AS DOUBLE) / n AS rm,
         (CAST(r2 AS DOUBLE) - CAST(r1 AS DOUBLE) * CAST(r1 AS DOUBLE) / n) / (n - 1) AS rv
  FROM s),
b AS (
  SELECT customer_id, om, CASE WHEN ov > 0 THEN sqrt(ov) END AS osd, rm, CASE WHEN rv > 0 THEN sqrt(rv) END AS rsd
  FROM v),
z AS (
  SELECT h.customer_id, h.hour, h.orders, h.revenue,
         CASE WHEN osd > 0 THEN (CAST(h.orders AS DOUBLE) - om) / osd END AS orders_zscore,
         CASE WHEN rsd > 0 THEN (CAST(h.revenue AS DOUBLE) - rm) / rsd END AS revenue_zscore
  FROM h JOIN b USING (customer_id))
SELECT * FROM z WHERE abs(orders_zscore) > 3.0 OR abs(revenue_zscore) > 3.0
"""


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day unit forecast per product from the 28 days up to the newest order."""
    purchase, detail = _store(spark, root, "purchase", "purchase_detail")
    return ops.demand_forecast(purchase, detail, latest_value(purchase, "transaction_date"))


DEMAND_FORECAST_SQL = f"""
WITH o AS (
  SELECT transaction_id, CAST(transaction_date AS DATE) AS d FROM purchase
  WHERE status = 'completed'
    AND CAST(transaction_date AS DATE) BETWEEN CAST({AS_OF_SQL} AS DATE) - INTERVAL 27 DAY
                                          AND CAST({AS_OF_SQL} AS DATE)),
h AS (
  SELECT l.product_id, CAST(sum(l.quantity) AS BIGINT) AS history_units, count(DISTINCT o.d) AS active_days
  FROM purchase_detail l JOIN o USING (transaction_id)
  WHERE l.product_id IS NOT NULL AND l.quantity IS NOT NULL GROUP BY l.product_id)
SELECT h.product_id, CAST(CAST({AS_OF_SQL} AS DATE) + CAST(a AS INTEGER) AS DATE) AS forecast_date,
       CAST(history_units AS DOUBLE) / 28 AS forecast_units, history_units, active_days
FROM h, range(1, 8) t(a)
"""


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Up to five product recommendations per merchant from shopper interest
    and category best sellers."""
    behavior, detail, purchase = _store(spark, root, "behavior", "purchase_detail", "purchase")
    return ops.product_recommendations(behavior, detail, purchase)


PRODUCT_RECOMMENDATIONS_SQL = """
WITH e AS (
  SELECT customer_id, product_id, event_type,
         json_extract_string(metadata, '$.product_category') AS cat
  FROM behavior
  WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    AND event_type IN ('product_view', 'add_to_cart', 'remove_from_cart')),
named AS (SELECT product_id, cat, count(*) AS n FROM e WHERE cat IS NOT NULL GROUP BY 1, 2),
pc AS (SELECT product_id, arg_max(cat, (n, cat)) AS category FROM named GROUP BY product_id),
interest AS (
  SELECT e.customer_id, pc.category,
         sum(CASE e.event_type WHEN 'product_view' THEN 1.0 WHEN 'add_to_cart' THEN 3.0 ELSE -1.0 END)
           AS interest
  FROM e JOIN pc USING (product_id) GROUP BY 1, 2 HAVING sum(CASE e.event_type WHEN 'product_view' THEN 1.0
           WHEN 'add_to_cart' THEN 3.0 ELSE -1.0 END) > 0),
sold AS (
  SELECT d.product_id, sum(coalesce(d.quantity, 0)) AS units FROM purchase_detail d
  WHERE d.product_id IS NOT NULL
    AND d.transaction_id IN (SELECT transaction_id FROM purchase WHERE status = 'completed')
  GROUP BY 1),
best AS (SELECT pc.category, s.product_id, s.units FROM sold s JOIN pc USING (product_id)),
cand AS (
  SELECT l.customer_id, b.product_id, b.category, CAST(l.interest * b.units AS DOUBLE) AS score
  FROM interest l JOIN best b USING (category)
  WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.customer_id = l.customer_id AND e.product_id = b.product_id))
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER)
         AS rank, product_id, category, score
FROM cand QUALIFY rank <= 5
"""


def search_performance(spark: SparkSession, root: str) -> DataFrame:
    """Searches per term, and how many find nothing or lead to a product."""
    ensure_utc(spark)
    return searches.search_performance(read_table(spark, root, "behavior"))


SEARCH_PERFORMANCE_SQL = r"""
WITH b AS (
  SELECT customer_id, "timestamp", behavior_id, event_type, CASE WHEN json_valid(metadata) THEN metadata END AS js
  FROM behavior WHERE event_type IN ('search', 'product_view', 'add_to_cart')),
t AS (
  SELECT *, event_type = 'search' AS searches, CASE WHEN event_type = 'search' THEN
         nullif(lower(regexp_replace(js ->> '$.search_term', '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '') END AS term
  FROM b),
k AS (
  SELECT *, max(CASE WHEN searches THEN {'at': "timestamp", 'id': coalesce(behavior_id, -1), 'term': coalesce(term, '')} END)
              OVER (PARTITION BY customer_id ORDER BY "timestamp", behavior_id NULLS FIRST, searches ROWS UNBOUNDED PRECEDING) AS s
  FROM t WHERE customer_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (
  SELECT customer_id, s, bool_or(event_type = 'product_view') AS viewed, bool_or(event_type = 'add_to_cart') AS carted
  FROM k WHERE NOT searches AND "timestamp" - s.at <= INTERVAL 30 MINUTE GROUP BY 1, 2),
n AS (
  SELECT term, 1 AS searches, coalesce(TRY_CAST(js ->> '$.results_count' AS DOUBLE) = 0, false)::INT AS no_results, 0 AS viewed, 0 AS carted
  FROM t WHERE searches
  UNION ALL SELECT nullif(s.term, ''), 0, 0, viewed::INT, carted::INT FROM c)
SELECT term AS search_term, CAST(sum(searches) AS BIGINT) AS searches, CAST(sum(no_results) AS BIGINT) AS no_results,
       CAST(sum(viewed) AS BIGINT) AS viewed, CAST(sum(carted) AS BIGINT) AS carted
FROM n GROUP BY 1
"""

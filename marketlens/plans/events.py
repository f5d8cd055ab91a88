"""Reports over the flat JSON event feed (``event_message``) and the
behaviour table.

Window reports read the feed as one batch and see every row, with no
lateness cut-off; ``late_event_drops`` lists what a stream with a watermark
would drop. DuckDB SQL beside each report states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import events as ops
from marketlens.session import ensure_utc
from marketlens.sources.tables import read_table

FEED = "event_message"
WINDOW = "30 seconds"


def _feed(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, FEED)


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return ops.parse_events(_feed(spark, root))


# ----------------------------------------------------------------------- SQL blocks

def _int(name: str, dtype: str = "BIGINT") -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.{name}') AS {dtype}) END")


def _dbl(name: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{name}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(j, '$.{name}') AS DOUBLE) END")


def _str(name: str) -> str:
    return f"CASE WHEN json_type(j, '$.{name}') = 'VARCHAR' THEN json_extract_string(j, '$.{name}') END"


_ITEMS = ("'[{\"product_name\": \"VARCHAR\", \"category\": \"VARCHAR\", \"quantity\": \"INTEGER\", "
          "\"unit_price\": \"DOUBLE\", \"product_price\": \"DOUBLE\"}]'")

PARSE_EVENTS_SQL = f"""
SELECT topic, "partition", "offset",
       {_str('event_type')} AS event_type, {_int('transaction_id')} AS transaction_id,
       {_int('customer_id')} AS customer_id, {_dbl('total_amount')} AS total_amount,
       timezone('UTC', TRY_CAST({_str('timestamp')} AS TIMESTAMPTZ)) AS timestamp,
       {_str('session_id')} AS session_id, {_int('product_id')} AS product_id,
       {_str('product_name')} AS product_name, {_str('search_term')} AS search_term,
       {_str('category')} AS category, {_dbl('amount')} AS amount, {_int('quantity', 'INTEGER')} AS quantity,
       {_dbl('unit_price')} AS unit_price, {_str('source')} AS source,
       CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN json_transform(json_extract(j, '$.items'), {_ITEMS}) END
         AS items
FROM (SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
      FROM (SELECT *, decode(value) AS txt FROM event_message))
"""

_DISTINCT_EVENTS_SQL = f"""
SELECT * FROM ({PARSE_EVENTS_SQL})
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""


def _exact_sum(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(38,10))) AS DOUBLE)"


def _window_sql(ts: str) -> str:
    return f"make_timestamp(epoch_us({ts}) // 30000000 * 30000000)"


# ------------------------------------------------------------------------- reports

def parse_events(spark: SparkSession, root: str) -> DataFrame:
    """Every event message parsed into the typed event schema."""
    return _parsed(spark, root)


def explode_items(spark: SparkSession, root: str) -> DataFrame:
    """One item row per element of each transaction event's items."""
    return ops.explode_items(_parsed(spark, root))


EXPLODE_ITEMS_SQL = f"""
SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS item_index, 'transaction_item' AS event_type,
       transaction_id, customer_id, timestamp, session_id,
       items[i + 1].product_name AS product_name, items[i + 1].category AS category,
       items[i + 1].quantity AS quantity, items[i + 1].unit_price AS unit_price,
       items[i + 1].quantity * items[i + 1].unit_price AS amount
FROM (SELECT *, unnest(range(len(items))) AS i FROM ({_DISTINCT_EVENTS_SQL})
      WHERE event_type = 'transaction' AND len(items) > 0)
"""


def windowed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction events per 30-second window with exact distinct customers."""
    return ops.windowed_transactions(_parsed(spark, root), WINDOW, exact=True)


WINDOWED_TRANSACTIONS_SQL = f"""
SELECT {_window_sql('timestamp')} AS window_start,
       {_window_sql('timestamp')} + INTERVAL 30 SECOND AS window_end,
       count(*) AS transaction_count, {_exact_sum('total_amount')} AS total_revenue,
       {_exact_sum('total_amount')} / count(total_amount) AS avg_transaction_value, max(total_amount) AS max_transaction,
       min(total_amount) AS min_transaction, count(DISTINCT customer_id) AS unique_customers
FROM ({_DISTINCT_EVENTS_SQL})
WHERE event_type = 'transaction' AND timestamp IS NOT NULL
GROUP BY 1, 2
"""


def windowed_unique_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per 30-second window of transactions."""
    return ops.windowed_unique_customers_approx(_parsed(spark, root), WINDOW)


def windowed_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Events per 30-second window and non-transaction type."""
    return ops.windowed_behavior(_parsed(spark, root), WINDOW)


WINDOWED_BEHAVIOR_SQL = f"""
SELECT {_window_sql('timestamp')} AS window_start,
       {_window_sql('timestamp')} + INTERVAL 30 SECOND AS window_end,
       event_type, count(*) AS event_count
FROM ({_DISTINCT_EVENTS_SQL})
WHERE event_type IS NOT NULL AND event_type <> 'transaction' AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""


def windowed_categories(spark: SparkSession, root: str) -> DataFrame:
    """Item events per 30-second window and category."""
    return ops.windowed_categories(_parsed(spark, root), WINDOW, exact=True)


WINDOWED_CATEGORIES_SQL = f"""
SELECT {_window_sql('timestamp')} AS window_start,
       {_window_sql('timestamp')} + INTERVAL 30 SECOND AS window_end,
       category, count(*) AS product_sales, {_exact_sum('amount')} AS category_revenue,
       {_exact_sum('amount')} / count(amount) AS avg_category_value, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM ({_DISTINCT_EVENTS_SQL})
WHERE event_type = 'transaction_item' AND timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""


def late_event_drops(spark: SparkSession, root: str) -> DataFrame:
    """Events a 10-second-watermark stream of 30-second windows would drop."""
    return ops.late_events(_feed(spark, root), WINDOW, 10)


LATE_EVENT_DROPS_SQL = f"""
WITH e AS (
  SELECT p.topic, p."partition", p."offset", p.event_type, p.timestamp AS event_time, m."timestamp" AS arrival_time
  FROM ({_DISTINCT_EVENTS_SQL}) p
  JOIN (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM event_message) m
    USING (topic, "partition", "offset")
  WHERE p.timestamp IS NOT NULL),
w AS (
  SELECT *, max(event_time) OVER (ORDER BY arrival_time, topic, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark,
         {_window_sql('event_time')} AS window_start
  FROM e)
SELECT topic, "partition", "offset", event_type, event_time, arrival_time, watermark, window_start,
       window_start + INTERVAL 30 SECOND AS window_end
FROM w WHERE window_start + INTERVAL 30 SECOND <= watermark
"""


def pack_behavior(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour table rows built from behaviour events."""
    return ops.pack_behavior(_parsed(spark, root))


PACK_BEHAVIOR_SQL = f"""
SELECT topic, "partition", "offset", customer_id, event_type, product_id,
       'session_' || CAST(customer_id AS VARCHAR) || '_' || CAST(epoch_us(timestamp) // 1000000 AS VARCHAR)
         AS session_id,
       timestamp,
       CASE WHEN event_type = 'search' THEN json_object('search_term', search_term, 'results_count', 0)::VARCHAR
            WHEN event_type IN ('product_view', 'add_to_cart', 'remove_from_cart')
              THEN json_object('product_name', product_name, 'product_category', category,
                               'product_price', unit_price)::VARCHAR
            ELSE '{{}}' END AS metadata
FROM ({_DISTINCT_EVENTS_SQL})
WHERE event_type IN ('page_view', 'product_view', 'search', 'add_to_cart', 'remove_from_cart')
"""


def behavior_to_interactions(spark: SparkSession, root: str) -> DataFrame:
    """A completed website interaction per behaviour row."""
    ensure_utc(spark)
    return ops.behavior_to_interactions(read_table(spark, root, "behavior"))


BEHAVIOR_TO_INTERACTIONS_SQL = """
SELECT behavior_id AS interaction_id, customer_id,
       CASE event_type WHEN 'page_view' THEN 'website_visit' WHEN 'product_view' THEN 'product_inquiry'
                       WHEN 'search' THEN 'search_query' WHEN 'add_to_cart' THEN 'purchase_intent'
                       WHEN 'remove_from_cart' THEN 'cart_abandonment' ELSE 'general' END AS interaction_type,
       'website' AS channel, timestamp AS interaction_date, 'completed' AS status
FROM behavior
"""

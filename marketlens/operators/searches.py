"""What shoppers search for, and whether it leads them to a product."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import with_running

SEARCH, VIEW, CART = "search", "product_view", "add_to_cart"
#: White space of any kind at either end.
OUTER_SPACE = r"^[\s\p{Z}\x{85}\x{1C}-\x{1F}]+|[\s\p{Z}\x{85}\x{1C}-\x{1F}]+$"


def search_performance(behavior: DataFrame, window_minutes: int = 30) -> DataFrame:
    """Per search term: searches, those without results, and those followed by a
    product view or a cart event.

    Such an event is credited to the customer's latest earlier search, if that
    is at most ``window_minutes`` older. Events are ordered in even chunks, so
    a customer who makes most of them is spread over tasks. Searches without a
    readable term share a row with a NULL term.
    """
    readable = F.when(F.json_object_keys("metadata").isNotNull(), F.col("metadata"))
    term = F.lower(F.regexp_replace(F.get_json_object(readable, "$.search_term"), OUTER_SPACE, ""))
    is_search = F.col("event_type") == SEARCH
    events = behavior.filter(F.col("event_type").isin(SEARCH, VIEW, CART)).select(
        "customer_id", "timestamp", "behavior_id", "event_type",
        F.when(is_search & (term != ""), term).alias("search_term"),
        (is_search & F.coalesce(F.get_json_object(readable, "$.results_count").try_cast("double") == 0, F.lit(False))).alias("_none"))
    searches = events.filter(is_search).groupBy("search_term").agg(F.count(F.lit(1)).alias("searches"), F.count_if("_none").alias("no_results"))

    # An event and a search of the same time and id: the search is not the earlier one.
    ordered = events.filter(F.col("customer_id").isNotNull() & F.col("timestamp").isNotNull()).select(
        "customer_id", "timestamp", "behavior_id", is_search.alias("_searches"), "event_type",
        F.when(is_search, F.struct("timestamp", "behavior_id", "search_term")).alias("_search"))
    known = with_running(ordered, ["customer_id"], ["timestamp", "behavior_id", "_searches"], largest=["_search"])
    age = F.unix_micros("timestamp") - F.unix_micros("_search.timestamp")
    credited = known.filter(~F.col("_searches") & (age <= window_minutes * 60_000_000)).groupBy("customer_id", "_search").agg(
        F.max((F.col("event_type") == VIEW).cast("int")).alias("viewed"), F.max((F.col("event_type") == CART).cast("int")).alias("carted"))
    followed = credited.groupBy("_search.search_term").agg(F.sum("viewed").alias("viewed"), F.sum("carted").alias("carted"))
    return searches.unionByName(followed, allowMissingColumns=True).groupBy("search_term").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("searches", "no_results", "viewed", "carted")])

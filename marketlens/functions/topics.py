"""Topic routing for change-capture feeds.

The capture connectors publish each table to ``<server>.<schema>.<table>``;
routing rewrites that to the bare table name, then renames the order-line
table's topic. Both rules match whole names only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Routing rules in the order they apply: (anchored pattern, replacement).
ROUTES: tuple[tuple[str, str], ...] = (
    (r"^([^.]+)\.([^.]+)\.([^.]+)$", "$3"),
    (r"^transactiondetail$", "transaction_items"),
)

# Both names under which order-line changes arrive.
ORDER_LINE_TOPICS: tuple[str, ...] = ("transaction_items", "transactiondetail")


def route_topic(topic: Column, routes: tuple[tuple[str, str], ...] = ROUTES) -> Column:
    """Apply the routing rules to a topic name, one after the other."""
    for pattern, replacement in routes:
        topic = F.regexp_replace(topic, pattern, replacement)
    return topic


def topic_table(topic: Column) -> Column:
    """The table a topic carries: the last dot-separated part of its name."""
    return F.element_at(F.split(topic, r"\."), -1)

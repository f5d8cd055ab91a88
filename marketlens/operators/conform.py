"""Conforming operators: keep dimension tables complete and orders well formed.

These replace row-by-row "get or create" lookups with set operations: an
anti join finds what is missing, new ids are numbered only over the missing
rows, and the result is written as a new table version (Parquet has no
in-place MERGE).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import numbered_rows


def table_profile(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Row count and highest key of each table, one row per table in ``keys``."""
    parts = [
        tables[name].agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.max(key).cast("bigint").alias("max_id"),
        )
        for name, key in keys.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def insert_missing(dim: DataFrame, referenced: DataFrame, key: str, defaults: Mapping[str, Column]) -> DataFrame:
    """``dim`` plus one placeholder row for every non-NULL ``key`` value of
    ``referenced`` that ``dim`` lacks. Existing rows always win, so running
    it on its own output adds nothing.

    ``defaults`` gives expressions (over the key column) for placeholder
    columns; every other column of ``dim`` is NULL.
    """
    missing = (
        referenced.select(key).filter(F.col(key).isNotNull()).distinct()
        .join(dim.select(key), key, "left_anti")
    )
    placeholders = missing.select(
        *[
            (defaults[f.name] if f.name in defaults else F.col(key) if f.name == key else F.lit(None))
            .cast(f.dataType).alias(f.name)
            for f in dim.schema.fields
        ]
    )
    return dim.unionByName(placeholders)


def insert_missing_merchants(merchant: DataFrame, purchase: DataFrame) -> DataFrame:
    """Merchants plus placeholders (``Customer <id>``, ``Business <id>``) for
    merchant ids that orders reference but the merchant table lacks."""
    return insert_missing(
        merchant, purchase, "customer_id",
        {
            "name": F.format_string("Customer %d", F.col("customer_id")),
            "business_name": F.format_string("Business %d", F.col("customer_id")),
        },
    )


def resolve_products(pairs: DataFrame, product: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Look up ``product_id`` for (customer_id, product_name) pairs by exact
    name and owner; unseen pairs get new ids above the catalogue's maximum.

    Returns ``(resolved, new_products)``: one row per distinct pair with
    ``product_id`` and ``is_new``, and the catalogue rows to append.

    Known pairs take the lowest id of their duplicates (an aggregate). New
    ids are numbered in (customer_id, product_name) order, in even chunks, so
    a merchant with many new products is split.
    """
    wanted = pairs.select("customer_id", "product_name").filter(
        F.col("customer_id").isNotNull() & F.col("product_name").isNotNull()
    ).distinct()
    known = product.filter(F.col("name").isNotNull() & F.col("customer_id").isNotNull()).groupBy(
        "customer_id", F.col("name").alias("product_name")
    ).agg(F.min("product_id").alias("product_id"))
    found = wanted.join(known, ["customer_id", "product_name"], "left")
    old = found.filter(F.col("product_id").isNotNull()).withColumn("is_new", F.lit(False))
    new = found.filter(F.col("product_id").isNull()).drop("product_id")
    ceiling = F.coalesce(product.select(F.max("product_id")).scalar(), F.lit(0))
    numbered = (
        numbered_rows(new, ["customer_id", "product_name"], "_number")
        .withColumn("product_id", (ceiling + F.col("_number")).cast("bigint"))
        .select("customer_id", "product_name", "product_id", F.lit(True).alias("is_new"))
    )
    resolved = old.select("customer_id", "product_name", "product_id", "is_new").unionByName(numbered)
    additions = numbered.select(
        *[
            (
                F.col("product_id") if f.name == "product_id"
                else F.col("customer_id") if f.name == "customer_id"
                else F.col("product_name") if f.name == "name"
                else F.lit("USD") if f.name == "currency"
                else F.lit("active") if f.name == "status"
                else F.lit(None)
            ).cast(f.dataType).alias(f.name)
            for f in product.schema.fields
        ]
    )
    return resolved, additions


def carts_to_orders(carts: DataFrame) -> DataFrame:
    """Split carts (``transaction_id``, ``discount``, ``items`` array of
    ``product_id, quantity, unit_price``) into one header row per cart and
    one line row per item with a product id.

    The header total is ``round(sum(unit_price x quantity) x (1 - discount), 2)``
    over items with both values, rounded half-up; items without a product id
    count in the total but give no line. ``line_index`` is the item's 0-based
    position in the cart and NULL on header rows.
    """
    subtotal = F.aggregate(
        "items", F.lit(0).cast("decimal(22,2)"),
        lambda acc, x: (acc + F.coalesce(x["unit_price"] * x["quantity"], F.lit(0))).cast("decimal(22,2)"),
    )
    total = F.round(subtotal * (F.lit(1) - F.col("discount")), 2).cast("decimal(22,2)")
    headers = carts.select(
        "transaction_id",
        F.lit(None).cast("int").alias("line_index"),
        total.alias("total_amount"),
        F.lit(None).cast("bigint").alias("product_id"),
        F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("decimal(12,2)").alias("unit_price"),
    )
    lines = carts.select("transaction_id", F.posexplode("items").alias("line_index", "item")).filter(
        F.col("item.product_id").isNotNull()
    ).select(
        "transaction_id",
        F.col("line_index").cast("int"),
        F.lit(None).cast("decimal(22,2)").alias("total_amount"),
        F.col("item.product_id").cast("bigint").alias("product_id"),
        F.col("item.quantity").cast("int").alias("quantity"),
        F.col("item.unit_price").cast("decimal(12,2)").alias("unit_price"),
    )
    return headers.unionByName(lines)

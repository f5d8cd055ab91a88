"""Batch readers for the store tables.

``read_table`` is the one entry point the reports use. Parquet is the default
format; a JDBC database is read through ``read_jdbc`` with a partitioned scan so
that no single task pulls a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read store table ``name`` from ``{root}/{name}.{fmt}`` with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).format(fmt).load(f"{root.rstrip('/')}/{name}.{fmt}")


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    name: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` from a database and conform it to store table ``name``.

    Give ``partition_column`` (an integer key) with its bounds to split the
    scan into ``num_partitions`` range queries that run in parallel.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    raw = reader.load()
    schema = TABLES[name]
    return raw.select([raw[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

"""Writers for partitioned Parquet tables.

Rows are rebalanced on the partition columns before writing (the
``REBALANCE`` hint): adaptive execution then splits a partition value that
holds many rows over several tasks and packs small ones together, so a
date-partitioned table gets a few right-sized files per date instead of one
file per task per date, and a hot date never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], mode: str = "append",
                      replace_partitions: bool = False) -> None:
    """Write ``df`` to ``path`` partitioned by ``partition_by``.

    ``replace_partitions`` overwrites only the partitions present in ``df``
    (dynamic partition overwrite) and keeps every other partition.
    """
    cols = list(partition_by)
    writer = df.hint("rebalance", *cols).write
    if replace_partitions:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode(mode)
    writer.partitionBy(*cols).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``. A table that is there but cannot
    be read still exists, so reading it fails instead of passing for empty."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path`` with ``schema``, or no rows when a job has
    not written it yet (for instance because its input was empty)."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])

"""Readers: declared schemas, UTC instants and column pruning."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq

from marketlens.sources import schemas
from marketlens.sources.tables import read_table
from tests.conftest import data_root


def test_every_store_table_reads_with_its_declared_schema(spark):
    root = data_root("sf0.001")
    for name, schema in schemas.TABLES.items():
        df = read_table(spark, root, name)
        assert df.schema == schema, name
        stored = pq.ParquetFile(f"{root}/{name}.parquet").schema_arrow.names
        assert [f.name for f in schema.fields] == stored, name


def test_stored_times_read_as_utc_instants(spark):
    root = data_root("sf0.001")
    spark_min = read_table(spark, root, "purchase").agg({"transaction_date": "min"}).first()[0]
    arrow_min = pq.read_table(f"{root}/purchase.parquet", columns=["transaction_date"]).column(0).to_pylist()
    assert spark_min == min(v for v in arrow_min if v is not None)
    assert isinstance(spark_min, dt.datetime)

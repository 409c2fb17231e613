"""Parquet tables of a market data folder.

A folder holds one Parquet dataset per table (``stored_bars.parquet``,
``bar_feed.parquet`` ...). Reads use the declared schemas: a column of another type
fails the read, a column that is missing comes back as nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark import schemas

_SCHEMAS = {
    "stored_bars": schemas.BARS,
    "bar_feed": schemas.BAR_FEED,
    "deliveries": schemas.DELIVERIES,
    "instruments": schemas.INSTRUMENTS,
    "cross_specs": schemas.CROSS_SPECS,
    "regime_models": schemas.REGIME_MODELS,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base, name))


def read_bars(spark: SparkSession, base: str, table: str = "stored_bars") -> DataFrame:
    """The stored bar table, one row per (Ticker, Date).

    The table's key is unique, so no de-duplication shuffle is added here.
    """
    return read_table(spark, base, table)


def read_models(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "regime_models")

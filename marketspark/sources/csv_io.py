"""Headered CSV exchange files with declared schemas.

Reads validate the header against the declared schema
(``enforceSchema=false``), so a file whose column names or order differ fails
instead of shifting values into the wrong columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_csv(df: DataFrame, path: str, sort_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with headered CSV; with ``sort_by`` the part files
    are range partitioned, so reading them in name order gives sorted rows."""
    if sort_by:
        df = df.orderBy(*sort_by)
    df.write.mode("overwrite").option("header", True).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headered CSV with ``schema``, failing on a header that does not match."""
    return (spark.read.schema(schema).option("header", True)
            .option("enforceSchema", False).option("mode", "FAILFAST").csv(path))

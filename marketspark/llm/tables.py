"""Readers of the corpus tables and tables written between two steps of a job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.session import run_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which ends its lineage.

    The table outlives lost executors and is computed once however often it is used.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(doc_id: Column, text: Column) -> Column:
    """A key by which decisions about a document row find it again.

    Rows that agree in id and text share it, so they get the same decision and
    keep their number; rows that share only the id stay apart.
    """
    return F.struct(F.coalesce(doc_id, F.lit(-1)).alias("id"),
                    F.xxhash64(doc_id.isNull(), F.coalesce(text, F.lit(""))).alias("text"))


def crc_fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))

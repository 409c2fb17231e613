"""Landed vendor CSV files.

Every file starts with a header line, and a line belongs to a ``source_file`` and a
``symbol``. A delivery of one symbol names both in its folder,
``source_file=NAME/symbol=SYMBOL/``; a file of many deliveries has them as columns.
Vendors order the columns as they like, so every file is read by the names in its
own first line. Dates stay text, as vendors repeat header lines inside a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.joins import join_checked_small
from marketspark.schemas import PRICE_COLUMNS

FILE_COLUMNS = ["Date", *PRICE_COLUMNS, "Volume"]
OWNERS = ["source_file", "symbol"]
CSV_FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """source_file, symbol, Date (text), prices and Volume of every line under ``path``.

    Header lines come back as rows whose Date is no date. Fields that hold no
    number are NULL. Raises ValueError if a file lacks a needed column; other
    columns are ignored. Quoted fields may hold line breaks, so one task reads a file.
    """
    width = spark.read.text(path).agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    places = [f"_{i}" for i in range(width)]
    # Names that no folder gives are columns behind the last field, and so NULL.
    lines = spark.read.schema(", ".join(f"{c} string" for c in [*places, *OWNERS])).options(**CSV_FORMAT) \
        .csv(path, multiLine=True).select(*OWNERS, F.array(*places).alias("fields"), F.col("_metadata.file_path").alias("file"))
    headers = lines.withColumn("line", F.monotonically_increasing_id()).groupBy("file").agg(
        F.min_by("fields", "line").alias("header"), F.first("source_file").isNotNull().alias("in_folder"))
    needed = F.array(*map(F.lit, FILE_COLUMNS))
    needed = F.when(F.col("in_folder"), needed).otherwise(F.concat(F.array(*map(F.lit, OWNERS)), needed))
    lacking = headers.select("file", F.array_except(needed, "header").alias("missing")).where("size(missing) > 0").first()
    if lacking:
        raise ValueError(f"{lacking['file']} lacks the columns {', '.join(lacking['missing'])}")

    def field(name: str):
        return F.get("fields", F.array_position("header", F.lit(name)).cast("int") - 1)

    return join_checked_small(lines, headers.drop("in_folder"), "file", "inner").select(
        *[F.coalesce(c, field(c)).alias(c) for c in OWNERS], field("Date").alias("Date"),
        *[field(c).try_cast("double").alias(c) for c in PRICE_COLUMNS], field("Volume").try_cast("long").alias("Volume"))

"""A bar table kept as numbered versions.

Every refresh writes only its new bars, into a folder that nobody reads yet. One
small file then publishes the next version: it lists the folders that make it up,
and storage shows it whole or not at all. So readers see the old or the new
version, a run that stops midway changes nothing, and old versions stay readable.
One refresh runs at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.schemas import BAR_COLUMNS, BARS


def versions(spark: SparkSession, table: str) -> dict[int, list[str]]:
    """The folders of every published version, by its number; none for a new table."""
    try:
        rows = spark.read.schema("version int, parts array<string>").json(f"{table}/versions").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return {r["version"]: list(r["parts"] or []) for r in sorted(rows)}


def _publish(spark: SparkSession, table: str, bars: DataFrame | None, kept: list[str], version: int) -> int:
    """Write ``bars`` as a new folder and publish ``version``, made up of it and the folders ``kept``."""
    part = uuid.uuid4().hex
    if bars is not None:
        bars.select(*BAR_COLUMNS).repartition("Ticker").sortWithinPartitions("Ticker", "Date").write.parquet(f"{table}/parts/part={part}")
        kept = [*kept, part]
    spark.createDataFrame([(kept,)], "parts array<string>").coalesce(1).write.json(f"{table}/versions/version={version}")
    return version


def append_version(spark: SparkSession, table: str, bars: DataFrame) -> int:
    """Publish the next version: all rows of the current one and ``bars``. Returns its number."""
    published = versions(spark, table)
    current = max(published, default=0)
    return _publish(spark, table, bars, published.get(current, []), current + 1)


def read_version(spark: SparkSession, table: str, version: int | None = None) -> DataFrame:
    """The bars of a version, of the current one by default."""
    published = versions(spark, table)
    if not published or version not in (None, *published):
        raise ValueError(f"{table} has no version {version or 1}")
    parts = published[version or max(published)]
    if not parts:
        return spark.createDataFrame([], BARS).select(*BAR_COLUMNS)
    return spark.read.schema(BARS).parquet(*(f"{table}/parts/part={p}" for p in parts)).select(*BAR_COLUMNS)


def merge_parts(spark: SparkSession, table: str) -> int:
    """Publish the current version's rows again as one folder, for tables grown by many small refreshes."""
    return _publish(spark, table, read_version(spark, table), [], max(versions(spark, table)) + 1)


def version_report(spark: SparkSession, table: str) -> DataFrame:
    """(version, Ticker, rows, last_date, added) for every version, from one scan of the table.

    ``added`` counts the rows that the version before lacks.
    """
    published = spark.read.schema("version int, parts array<string>").json(f"{table}/versions") \
        .select("version", F.explode("parts").alias("part"))
    parts = spark.read.option("basePath", f"{table}/parts").schema("Date date, Ticker string, part string") \
        .parquet(f"{table}/parts").groupBy("part", "Ticker").agg(F.count(F.lit(1)).alias("rows"), F.max("Date").alias("last_date"))
    counts = parts.join(published, "part").groupBy("version", "Ticker") \
        .agg(F.sum("rows").alias("rows"), F.max("last_date").alias("last_date"))
    before = F.lag("rows", 1, 0).over(Window.partitionBy("Ticker").orderBy("version"))
    return counts.select("version", "Ticker", "rows", "last_date", (F.col("rows") - before).alias("added"))

"""Streaming jobs run to completion over a data folder.

The folder's feed and delivery tables are read as streams (every file present
is available at once); the jobs stop when all input is processed and return
the final table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.session import run_dir
from marketspark.sources.tables import read_bars, read_table
from marketspark.streaming.health import start_health_stream
from marketspark.streaming.refresh import refreshed_table, start_refresh_stream


def stream_source(base: str, name: str) -> str:
    """A path the file stream source accepts for table ``name`` of ``base``.

    The source needs a folder or a glob; a one-file glob works for a table
    stored as a single Parquet file as well as for a folder of part files.
    """
    return f"{base.rstrip('/')}/{name}.parq[u]et"


def stream_refresh_bars(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed feed into a bar table holding stored_bars."""
    work = run_dir(spark, "stream-refresh")
    stored = read_bars(spark, base)
    query = start_refresh_stream(spark, stream_source(base, "bar_feed"), stored,
                                 read_table(spark, base, "instruments"), f"{work}/out",
                                 f"{work}/checkpoint")
    query.awaitTermination()
    return refreshed_table(spark, stored, f"{work}/out")


def stream_download_health(spark: SparkSession, base: str) -> DataFrame:
    """Stream the delivery log into the per-symbol health table."""
    work = run_dir(spark, "stream-health")
    query = start_health_stream(spark, stream_source(base, "deliveries"),
                                read_table(spark, base, "instruments"), f"{work}/health",
                                f"{work}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{work}/health")

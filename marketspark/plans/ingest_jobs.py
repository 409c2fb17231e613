"""Ingest jobs: parse landed vendor rows, refresh the bar table, report.

Jobs that write (refresh, first load, CSV export) work inside a fresh folder
under the shared work folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.columns import finite
from marketspark.operators import ingest
from marketspark.schemas import BAR_COLUMNS, BARS, PRICE_COLUMNS
from marketspark.session import run_dir
from marketspark.sources.bar_store import (
    append_to_store, bars_summary, read_bar_store, write_bars_by_ticker,
)
from marketspark.sources.csv_io import read_csv, write_csv
from marketspark.sources.tables import read_bars, read_table
from marketspark.sources.vendor import read_landed_files
from marketspark.sources.versioned_bars import append_version, read_version


def _inputs(spark: SparkSession, base: str):
    return (read_table(spark, base, "bar_feed"), read_table(spark, base, "instruments"))


def parse_vendor_bars(spark: SparkSession, base: str) -> DataFrame:
    """Typed bars of every landed row that is a bar, any symbol."""
    parsed = ingest.vendor_bars(ingest.parse_feed(read_table(spark, base, "bar_feed")))
    return parsed.select("source_file", "symbol", "Date", *PRICE_COLUMNS, "Volume", "delivered_at")


def tag_tickers(spark: SparkSession, base: str) -> DataFrame:
    """Parsed bars of registered symbols with their registry ticker."""
    feed, instruments = _inputs(spark, base)
    tagged = ingest.tag_tickers(ingest.vendor_bars(ingest.parse_feed(feed)), instruments)
    return tagged.select("source_file", "Ticker", "Date", *PRICE_COLUMNS, "Volume", "delivered_at")


def high_water_marks(spark: SparkSession, base: str) -> DataFrame:
    """Last stored date and resume date of each stored ticker."""
    return ingest.high_water_marks(read_bars(spark, base))


def new_bars(spark: SparkSession, base: str) -> DataFrame:
    """The landed bars a refresh accepts, with the file each came from."""
    feed, instruments = _inputs(spark, base)
    return ingest.accepted_bars(feed, instruments, read_bars(spark, base))


def merge_bars_keep_first(spark: SparkSession, base: str) -> DataFrame:
    """Stored history merged with every registered bar, first candidate wins."""
    feed, instruments = _inputs(spark, base)
    return ingest.merge_keep_first(read_bars(spark, base), feed, instruments)


def feed_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Landed rows a refresh does not load, with the reason."""
    feed, instruments = _inputs(spark, base)
    return ingest.feed_rejects(feed, instruments, read_bars(spark, base))


def download_health(spark: SparkSession, base: str) -> DataFrame:
    """Per vendor symbol: attempt counts by outcome and the latest outcome."""
    return ingest.download_health(read_table(spark, base, "deliveries"),
                                  read_table(spark, base, "instruments"))


def bar_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars with missing or inconsistent prices, one row per failed check."""
    return ingest.bar_anomalies(read_bars(spark, base))


def add_landed(spark: SparkSession, store: str, feed: DataFrame, instruments: DataFrame,
               deliveries: DataFrame | None, work: str) -> dict[str, str]:
    """Add the landed bars a refresh accepts to the Ticker-partitioned bar table at ``store``.

    Writes every landed row with the reason it was set aside and the load report
    under ``work``; returns their paths.
    """
    stored = read_bar_store(spark, store)
    landed_path = f"{work}/landed"
    ingest.classify_feed(feed, instruments, stored).write.mode("overwrite").parquet(landed_path)
    new = ingest.accepted_of(spark.read.parquet(landed_path))
    report_path = f"{work}/load_report"
    ingest.load_report(instruments, stored, new, deliveries).write.mode("overwrite") \
        .parquet(report_path)
    append_to_store(new, store)
    return {"bars": store, "landed": landed_path, "load_report": report_path}


def write_summary(bars: DataFrame, work: str) -> str:
    """Write a one-row summary (total rows, distinct tickers) under ``work``; returns its path."""
    path = f"{work}/summary"
    bars_summary(bars).write.mode("overwrite").parquet(path)
    return path


def run_refresh(spark: SparkSession, store: str, feed: DataFrame, instruments: DataFrame,
                deliveries: DataFrame | None, work: str) -> dict[str, str]:
    """Refresh the bar table at ``store`` in place, as :func:`add_landed`, and summarise it."""
    paths = add_landed(spark, store, feed, instruments, deliveries, work)
    return {**paths, "summary": write_summary(read_bar_store(spark, store), work)}


def refresh_version(spark: SparkSession, table: str, feed: DataFrame, instruments: DataFrame) -> int:
    """Publish the next version of a versioned bar table: the current one plus the landed bars a refresh accepts."""
    return append_version(spark, table, ingest.accepted_bars(feed, instruments, read_version(spark, table)))


def seed_store(spark: SparkSession, base: str, store: str) -> None:
    """Create a bar table at ``store`` holding a folder's stored_bars."""
    write_bars_by_ticker(read_bars(spark, base), store)


def refresh_bars(spark: SparkSession, base: str) -> DataFrame:
    """Refresh a bar table holding ``stored_bars`` with the landed feed.

    The table is created in a fresh work folder, refreshed in place, and
    returned as read back.
    """
    work = run_dir(spark, "refresh")
    store = f"{work}/bars"
    seed_store(spark, base, store)
    feed, instruments = _inputs(spark, base)
    run_refresh(spark, store, feed, instruments, read_table(spark, base, "deliveries"), work)
    return read_bar_store(spark, store)


def refreshed_bars(spark: SparkSession, base: str) -> DataFrame:
    """What a refresh makes of ``stored_bars``, without a store: the accepted bars are written once and added."""
    feed, instruments = _inputs(spark, base)
    stored, path = read_bars(spark, base), f"{run_dir(spark, 'accepted')}/accepted"
    ingest.accepted_bars(feed, instruments, stored).write.parquet(path)
    return ingest.refreshed_bars(stored, spark.read.parquet(path))


def load_report(spark: SparkSession, base: str) -> DataFrame:
    """Per registered ticker: rows found and added, status and last download."""
    feed, instruments = _inputs(spark, base)
    stored = read_bars(spark, base)
    return ingest.load_report(instruments, stored, ingest.accepted_bars(feed, instruments, stored),
                              read_table(spark, base, "deliveries"))


def initial_load_bars(spark: SparkSession, base: str) -> DataFrame:
    """Build the bar table from all landed files with an empty store."""
    work = run_dir(spark, "initial-load")
    store = f"{work}/bars"
    feed, instruments = _inputs(spark, base)
    new_path = f"{work}/accepted"
    ingest.accepted_bars(feed, instruments, None).write.mode("overwrite").parquet(new_path)
    new = spark.read.parquet(new_path)
    write_bars_by_ticker(new, store)
    ingest.load_report(instruments, None, new, read_table(spark, base, "deliveries")) \
        .write.mode("overwrite").parquet(f"{work}/load_report")
    return read_bar_store(spark, store)


def load_vendor_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed bars of all landed vendor CSV files under ``path``, equal rows once."""
    prices = [finite(F.col(c)).alias(c) for c in PRICE_COLUMNS]
    return read_landed_files(spark, path).select("source_file", "symbol", ingest.trading_day().alias("Date"), *prices, "Volume") \
        .where(F.col("Date").isNotNull()).distinct()


def bars_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Export the bar table as headered CSV in Ticker, Date order and read it back."""
    path = f"{run_dir(spark, 'csv-export')}/bars_csv"
    write_csv(read_bars(spark, base).select(*BAR_COLUMNS), path, sort_by=["Ticker", "Date"])
    return read_csv(spark, path, BARS)

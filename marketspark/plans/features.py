"""Feature table: every bar plus 35 indicator, cross-market and label columns.

The plan has two branches over the same bars: per-ticker indicators (one hash
exchange on Ticker) and the per-date cross-market table (aggregated by date,
blocked by time). They meet in a join on Date whose small side has
one row per calendar date and is broadcast after its size is checked. Rows
are neither dropped nor repeated.

Filters on dates belong after the features: applied before, they would change
warm-up rows, exponential means, cumulative returns and labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark import schemas
from marketspark.operators.cross_market import (
    attach_by_date, default_cross_features, require_series,
)
from marketspark.operators.indicators import per_ticker_features
from marketspark.operators.long_series import features_by_block
from marketspark.session import shared_dir, tasks_for_rows


def build_features(bars: DataFrame, check_series: bool = True,
                   tickers: DataFrame | None = None,
                   partitions: int | None = None, ticker: str | None = None,
                   long_series: bool = False, rows: int | None = None,
                   market: DataFrame | None = None) -> DataFrame:
    """Bars plus all 35 feature and label columns, in the table's column order.

    With ``tickers`` (a one-column ``Ticker`` table) only those tickers' rows
    are returned; the calendar and cross-market features still use every bar.
    ``ticker`` does the same for one name, as a filter that reaches the scan.
    With ``partitions`` the per-ticker rows are hash-partitioned on Ticker into
    that many partitions (instead of the adaptive shuffle count), a layout
    later per-ticker steps reuse. Without, a table of many rows gets as many
    partitions as bound the rows of each; ``rows`` is the number of bars where it
    is known, else they are counted. With ``long_series`` one ticker's rows spread
    over several tasks, which pays from some hundred thousand rows per ticker.
    ``market`` is the :func:`market_by_date` of the bars, where it is needed more than once.
    """
    if check_series:
        require_series(bars)
    own = bars if tickers is None else bars.join(tickers, "Ticker", "left_semi")
    if ticker is not None:
        own = own.where(F.col("Ticker") == ticker)
    elif tickers is None and not partitions:
        partitions = tasks_for_rows(bars.sparkSession, bars.count() if rows is None else rows)
    if partitions:
        own = own.repartition(partitions, "Ticker")
    per_ticker = features_by_block(own) if long_series else per_ticker_features(own)
    out = attach_by_date(per_ticker, default_cross_features(bars) if market is None else market)
    return out.select(*schemas.BAR_COLUMNS, *schemas.FEATURE_COLUMNS)


def market_by_date(bars: DataFrame) -> DataFrame:
    """The cross-market features per calendar date, computed once for several feature tables."""
    shared_dir(bars.sparkSession)
    return default_cross_features(bars).checkpoint()


def features_in_range(bars: DataFrame, first: str, last: str) -> DataFrame:
    """Feature rows dated in [first, last], computed over the full history."""
    feats = build_features(bars)
    return feats.where(F.col("Date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))


def latest_snapshot(bars: DataFrame) -> DataFrame:
    """Each ticker's latest bar (even with a missing close) and key indicators."""
    cols = ["Close", "return", "return_21d", "volatility_30d", "sma_50", "sma_200", "rsi"]
    feats = per_ticker_features(bars)
    latest = feats.groupBy("Ticker").agg(
        F.max_by(F.struct(*cols), F.col("Date")).alias("_r"), F.max("Date").alias("Date"))
    return latest.select("Ticker", "Date", *[F.col(f"_r.{c}").alias(c) for c in cols])


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite ``path`` with ``df`` as Parquet, rows sorted by Ticker and Date
    inside each file."""
    writer = df.sortWithinPartitions("Ticker", "Date").write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)

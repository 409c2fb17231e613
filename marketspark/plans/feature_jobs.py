"""Per-ticker feature jobs over a data folder's ``stored_bars`` table.

Each job takes a SparkSession and the folder and returns a DataFrame keyed by
(Ticker, Date) with one row per stored bar. They all select from the same
indicators (:func:`per_ticker_features`), computed in one pass over each series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.indicators import per_ticker_features, volume_indicators
from marketspark.plans.features import build_features, features_in_range, latest_snapshot, \
    write_table
from marketspark.session import run_dir
from marketspark.sources.tables import read_bars


def _per_ticker(spark: SparkSession, base: str, columns: list[str],
                unknown_label_null: bool = False) -> DataFrame:
    feats = per_ticker_features(read_bars(spark, base), unknown_label_null=unknown_label_null)
    return feats.select("Ticker", "Date", *columns)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Weekday (Monday 0), month and quarter of each bar's date."""
    return _per_ticker(spark, base, ["day_of_week", "month", "quarter"])


def volume_features(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 20-row mean volume and each row's volume relative to it."""
    return volume_indicators(read_bars(spark, base))


def simple_returns(spark: SparkSession, base: str) -> DataFrame:
    """1-, 5- and 21-row simple returns of the carried-forward close."""
    return _per_ticker(spark, base, ["return", "return_5d", "return_21d"])


def log_returns(spark: SparkSession, base: str) -> DataFrame:
    """One-row log return of the unfilled close."""
    return _per_ticker(spark, base, ["log_return"])


def cumulative_return(spark: SparkSession, base: str) -> DataFrame:
    """Running growth factor: product of (1 + return) so far."""
    return _per_ticker(spark, base, ["cum_return"])


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 10- and 30-row sample standard deviation of simple returns."""
    return _per_ticker(spark, base, ["volatility_10d", "volatility_30d"])


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    """Trailing 20-, 50- and 200-row means of the close."""
    return _per_ticker(spark, base, ["sma_20", "sma_50", "sma_200"])


def exponential_averages(spark: SparkSession, base: str) -> DataFrame:
    """Span-20 and span-50 weight-normalised exponential means of the close."""
    return _per_ticker(spark, base, ["ema_20", "ema_50"])


def rsi_14(spark: SparkSession, base: str) -> DataFrame:
    """14-row relative strength index from simple means of gains and losses."""
    return _per_ticker(spark, base, ["rsi"])


def macd_lines(spark: SparkSession, base: str) -> DataFrame:
    """MACD (12-span minus 26-span EWMA) and its 9-span signal line."""
    return _per_ticker(spark, base, ["macd", "macd_signal"])


def bollinger_bands(spark: SparkSession, base: str) -> DataFrame:
    """20-row mean plus and minus two sample standard deviations."""
    return _per_ticker(spark, base, ["bollinger_upper", "bollinger_lower"])


def direction_labels(spark: SparkSession, base: str) -> DataFrame:
    """0/1 labels: is the close 1, 5, 21 rows ahead strictly higher (unknown = 0)."""
    return _per_ticker(spark, base, ["target_1d", "target_5d", "target_21d"])


def direction_labels_unknown_null(spark: SparkSession, base: str) -> DataFrame:
    """Direction labels with NULL where the outcome is unknown."""
    return _per_ticker(spark, base, ["target_1d", "target_5d", "target_21d"],
                       unknown_label_null=True)


def forward_volatility(spark: SparkSession, base: str) -> DataFrame:
    """Sample standard deviation of the next 5 and next 21 simple returns."""
    return _per_ticker(spark, base, ["target_volatility_5d", "target_volatility_21d"])


def forward_returns(spark: SparkSession, base: str) -> DataFrame:
    """Simple return from today's close to the close 1, 5 and 21 rows ahead."""
    return _per_ticker(spark, base, ["evolution_1d", "evolution_5d", "evolution_21d"])


def build_feature_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the full feature table and return it, ordered by Ticker and Date.

    The written table is read back, which also cuts the lineage of the window
    plan. ``out`` defaults to a fresh folder under the shared work folder.
    """
    out = out or f"{run_dir(spark, 'features')}/features"
    write_table(build_features(read_bars(spark, base)), out)
    return spark.read.parquet(out).orderBy("Ticker", "Date")


def features_for_date_range(spark: SparkSession, base: str, first: str = "2024-01-01",
                            last: str = "2024-12-31") -> DataFrame:
    """Feature rows dated in [first, last], computed over all of history."""
    return features_in_range(read_bars(spark, base), first, last)


def latest_bar_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """One row per ticker: its latest bar and key indicators."""
    return latest_snapshot(read_bars(spark, base))

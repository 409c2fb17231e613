"""Cross-market jobs over a data folder's ``stored_bars`` (and ``cross_specs``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.cross_market import (
    DEFAULT_COLUMNS, attach_by_date, daily_means, default_cross_features, filled_closes, known_at_close,
)
from marketspark.operators.pair_features import pair_features
from marketspark.schemas import MARKET_SERIES
from marketspark.sources.tables import read_bars, read_table


def pivot_closes(spark: SparkSession, base: str) -> DataFrame:
    """Wide daily mean closes of the eleven market series on the union calendar."""
    return daily_means(read_bars(spark, base), MARKET_SERIES).select("Date", *MARKET_SERIES)


def filled_market_closes(spark: SparkSession, base: str) -> DataFrame:
    """Market closes carried forward over the union calendar."""
    return filled_closes(read_bars(spark, base), MARKET_SERIES).select("Date", *MARKET_SERIES)


def price_correlations(spark: SparkSession, base: str) -> DataFrame:
    """60-date rolling correlations of SP500's filled level with VIX, GOLD, OIL."""
    return default_cross_features(read_bars(spark, base)).select(
        "Date", "sp500_vix_corr", "sp500_gold_corr", "sp500_oil_corr")


def us10y_change(spark: SparkSession, base: str) -> DataFrame:
    """Relative change of the filled ten-year yield from the previous calendar date."""
    return default_cross_features(read_bars(spark, base)).select("Date", "us10y_change")


def level_features(spark: SparkSession, base: str) -> DataFrame:
    """Gold minus dollar, gold over oil and the VIX-above-30 flag per calendar date."""
    return default_cross_features(read_bars(spark, base)).select(
        "Date", "gold_dollar_spread", "gold_oil_ratio", "vix_high")


def cross_market_features(spark: SparkSession, base: str) -> DataFrame:
    """The seven default cross-market features per calendar date."""
    return default_cross_features(read_bars(spark, base))


def attach_market(spark: SparkSession, base: str) -> DataFrame:
    """Every stored bar with the cross-market features of its date."""
    bars = read_bars(spark, base)
    cross = default_cross_features(bars)
    return attach_by_date(bars.select("Ticker", "Date"), cross).select(
        "Ticker", "Date", *DEFAULT_COLUMNS)


def market_known_at_close(spark: SparkSession, base: str) -> DataFrame:
    """Every stored bar with the latest cross-market features its market could know at its close."""
    bars = read_bars(spark, base)
    known = known_at_close(bars, default_cross_features(bars), read_table(spark, base, "instruments"))
    return known.select("Ticker", "Date", "market_date", *DEFAULT_COLUMNS)


def cross_features_from_specs(spark: SparkSession, base: str) -> DataFrame:
    """Every enabled feature of the cross_specs table, one row per date and feature."""
    return pair_features(read_bars(spark, base), read_table(spark, base, "cross_specs"))

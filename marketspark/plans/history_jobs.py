"""Jobs that check, correct and backtest on the stored price history of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import backtest, exposures, history
from marketspark.plans.ingest_jobs import refreshed_bars
from marketspark.session import run_dir
from marketspark.sources.tables import read_bars, read_table


def vendor_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Stored closes that the vendor has since revised or supplied."""
    return history.vendor_revisions(read_bars(spark, base), read_table(spark, base, "bar_feed"),
                                    read_table(spark, base, "instruments"))


def missing_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Gaps in each ticker's history, with how many of their days have landed."""
    return history.missing_sessions(read_bars(spark, base), read_table(spark, base, "bar_feed"),
                                    read_table(spark, base, "instruments"))


def adjust_bars_for_actions(spark: SparkSession, base: str) -> DataFrame:
    """Prices and returns adjusted for dividends and bonus issues."""
    return history.adjust_for_actions(read_bars(spark, base), read_table(spark, base, "corporate_actions"))


def factor_exposures(spark: SparkSession, base: str) -> DataFrame:
    """Yearly exposure of every equity's adjusted returns to stocks, rates, gold, oil and the dollar."""
    bars = refreshed_bars(spark, base)
    equities = read_table(spark, base, "instruments").where("asset_class = 'equity'").selectExpr("ticker AS Ticker")
    own = bars.join(equities, "Ticker", "left_semi")
    return exposures.factor_exposures(history.adjust_for_actions(own, read_table(spark, base, "corporate_actions")), bars)


def trend_strategy_backtest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Growth of a moving-average strategy per ticker; writes the equity of every date to ``out``."""
    out = out or run_dir(spark, "trend-equity")
    backtest.trend_equity(read_bars(spark, base)).write.parquet(out)
    return backtest.strategy_summary(spark.read.parquet(out))

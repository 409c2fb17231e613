"""Backtest of a moving-average trend strategy against holding."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.columns import cumulative, series_window
from marketspark.operators.indicators import per_ticker_features

MARGIN = 1e-9  # averages closer than this share of the slow one count as equal


def trend_equity(bars: DataFrame) -> DataFrame:
    """Ticker, Date, held, entry, equity, hold_equity, drawdown of every bar.

    A row is held if the 50-row average stood above the 200-row one on the row
    before, so a row's own close never decides about it. A missing return counts
    as 0. Equity starts at 1; the drawdown is measured from its highest value so far.
    """
    own = series_window()
    so_far = cumulative(own)
    above = F.coalesce(F.col("sma_50") - F.col("sma_200") > MARGIN * F.abs("sma_200"), F.lit(False))
    growth = 1 + F.coalesce(F.col("return"), F.lit(0.0))
    rows = per_ticker_features(bars).select("Ticker", "Date", growth.alias("growth"), above.alias("above")) \
        .withColumn("held", F.lag("above", 1, False).over(own)) \
        .withColumns({"entry": F.col("held") & ~F.lag("held", 1, False).over(own),
                      "equity": F.product(F.when(F.col("held"), F.col("growth")).otherwise(1.0)).over(so_far),
                      "hold_equity": F.product("growth").over(so_far)}) \
        .withColumn("peak", F.max("equity").over(so_far))
    return rows.select("Ticker", "Date", "held", "entry", "equity", "hold_equity",
                       (1 - F.col("equity") / F.greatest("peak", F.lit(1.0))).alias("drawdown"))


def strategy_summary(equity: DataFrame) -> DataFrame:
    """One row per ticker of ``trend_equity``: rows held, entries, final growth and deepest drawdown."""
    return equity.groupBy("Ticker").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("held").alias("rows_held"), F.count_if("entry").alias("entries"),
        F.max_by("equity", "Date").alias("growth"), F.max_by("hold_equity", "Date").alias("hold_growth"),
        F.max("drawdown").alias("max_drawdown"))

"""Per-ticker indicators of very long series, spread over several tasks.

The rows of a ticker are numbered and cut into blocks. A block also gets the rows
before it that its windows and exponential means still feel, and the few rows after
it that its labels look at, and is then computed like a series of its own. What
reaches further back is carried from block to block in a small table: the last known
close and the growth so far. All columns equal those of the whole series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import cumulative, finite, series_window
from marketspark.functions.ewma import min_block_rows
from marketspark.operators.indicators import DEFAULT_WINDOWS, Windows, per_ticker_features

BLOCK_ROWS = 16_384


def numbered(bars: DataFrame) -> DataFrame:
    """``bars`` with ``at``, the place of each row in its ticker's series, from 0.

    Rows are counted per ticker and year, so no window runs over a whole series.
    """
    yearly = bars.withColumn("year", F.year("Date"))
    earlier = F.sum("rows").over(Window.partitionBy("Ticker").orderBy("year").rowsBetween(Window.unboundedPreceding, -1))
    offsets = yearly.groupBy("Ticker", "year").agg(F.count(F.lit(1)).alias("rows")) \
        .select("Ticker", "year", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("Ticker", "year").orderBy("Date")) - 1
    return yearly.withColumn("place", place).join(offsets, ["Ticker", "year"]) \
        .withColumn("at", F.col("earlier") + F.col("place")).drop("year", "place", "earlier")


def features_by_block(bars: DataFrame, unknown_label_null: bool = False, windows: Windows = DEFAULT_WINDOWS,
                      block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The columns of :func:`per_ticker_features` for ``bars`` with the schema of stored bars.

    Tickers with a stretch of missing closes so long that an exponential mean would
    have to reach behind a block's warm-up are computed whole.
    """
    fade = min_block_rows([*windows.ema, windows.macd_fast, windows.macd_slow, windows.macd_signal])
    fade = max(fade, *windows.sma, windows.bollinger) + max(windows.return_lags) + 1
    warm, ahead = 2 * fade, max(*windows.horizons, *windows.volatility_horizons)
    size = max(block_rows, warm)
    rows = numbered(bars).withColumn("block", F.floor(F.col("at") / size))

    # The last known close before each block's warm-up, and the row it stands in.
    known = F.when(finite(F.col("Close")).isNotNull(), F.struct("at", F.col("Close").alias("close")))
    in_tail = F.col("at") >= (F.col("block") + 1) * size - warm
    by_block = Window.partitionBy("Ticker").orderBy("block")
    state = rows.groupBy("Ticker", "block").agg(F.max(F.when(~in_tail, known)).alias("body"), F.max(known).alias("any")) \
        .withColumn("before", F.max("any").over(by_block.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("older", F.max("any").over(by_block.rowsBetween(Window.unboundedPreceding, -2))) \
        .withColumn("seed", F.greatest("older", F.lag("body").over(by_block))["close"])
    whole = state.where(F.col("before.at") < F.col("block") * size - fade).select("Ticker").distinct()
    seeds = state.select("Ticker", F.col("block").alias("part"), "seed")

    into = F.array_compact(F.array(
        "block", F.when(in_tail, F.col("block") + 1),
        F.when((F.col("block") > 0) & (F.col("at") < F.col("block") * size + ahead), F.col("block") - 1)))
    opens = (F.col("part") > 0) & (F.col("at") == F.col("part") * size - warm)
    dealt = rows.join(whole, "Ticker", "left_anti").withColumn("part", F.explode(into)) \
        .join(seeds, ["Ticker", "part"]) \
        .withColumn("own", F.col("part") == F.col("block")) \
        .withColumn("Seeded", F.when(opens, F.coalesce(finite(F.col("Close")), "seed")).otherwise(F.col("Close"))) \
        .withColumn("series", F.struct("Ticker", "part"))
    found = per_ticker_features(dealt, "series", "Date", "Seeded", unknown_label_null, windows).where("own")

    # Growth over all blocks before, times growth inside the block.
    growth = F.product(F.lit(1.0) + F.col("return"))
    carried = found.groupBy("series").agg(growth.alias("grown")).select(
        "series", F.coalesce(F.product("grown").over(Window.partitionBy("series.Ticker").orderBy("series.part")
                                                     .rowsBetween(Window.unboundedPreceding, -1)), F.lit(1.0)).alias("carried"))
    found = found.withColumn("inside", growth.over(cumulative(series_window("series")))).join(carried, "series") \
        .withColumn("cum_return", finite(F.when(F.col("return").isNotNull(), F.col("inside") * F.col("carried"))))
    rest = per_ticker_features(bars.join(whole, "Ticker", "left_semi"), unknown_label_null=unknown_label_null, windows=windows)
    columns = dict.fromkeys([*bars.columns, *rest.columns])
    return found.select(*columns).unionByName(rest)

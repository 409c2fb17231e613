"""Cross-market features defined by a specification table, in long form.

Specifications stay rows throughout: every one gets a row per calendar date, with
the carried-forward closes of its two tickers, and all windows partition by
specification and calendar block. The plan therefore has the same size for ten
specifications and for a hundred thousand, and tickers may have any name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import finite, ratio_change, safe_div
from marketspark.operators.cross_market import ROW_BLOCK, forward_fill_calendar

# Rows are ordered by their place on the calendar in units of the specification's own
# window, so this one frame holds exactly the trailing rows of each window length.
_FRAME = "OVER (PARTITION BY feature, g ORDER BY place RANGE BETWEEN 0.9999999D PRECEDING AND CURRENT ROW)"
KINDS = ("corr", "spread", "ratio", "flag", "change")


def carried_closes(closes: DataFrame, calendar: DataFrame, tickers: DataFrame) -> DataFrame:
    """(ticker, rn, close): each ticker's daily mean close on every calendar date from its first one on.

    A close holds until the ticker's next one, so it is repeated over the dates between.
    """
    daily = closes.join(tickers.withColumnRenamed("ticker", "Ticker"), "Ticker", "left_semi") \
        .groupBy("Ticker", "Date").agg(F.avg("x").alias("close")).join(calendar, "Date")
    until = F.lead("rn").over(Window.partitionBy("Ticker").orderBy("rn"))
    return daily.withColumn("until", F.coalesce(until, F.col("dates"))) \
        .select(F.col("Ticker").alias("ticker"), F.explode(F.expr("sequence(rn, until - 1)")).alias("rn"), "close")


def pair_features(bars: DataFrame, specs: DataFrame, block: int = ROW_BLOCK) -> DataFrame:
    """(Date, feature, value): one row per calendar date and enabled specification.

    ``specs`` has the columns feature (unique), kind, left_ticker, right_ticker,
    window_rows, threshold and enabled. The calendar is every date on which any ticker
    has a finite close. Flags are 1 or 0; other kinds are null where an input is, and
    for tickers without bars throughout. An unknown kind fails the job.
    """
    closes = bars.select("Ticker", "Date", finite(F.col("Close")).alias("x")).where("x IS NOT NULL")
    numbered = forward_fill_calendar(closes.select("Date").distinct(), []).select("Date", F.col("_rn").alias("rn"))
    calendar = numbered.crossJoin(F.broadcast(numbered.agg(F.count(F.lit(1)).alias("dates"))))
    wanted = specs.where("enabled").drop("enabled")
    tickers = wanted.select(F.explode(F.array("left_ticker", "right_ticker")).alias("ticker")).where("ticker IS NOT NULL").distinct()
    filled = carried_closes(closes, calendar, tickers)

    # Each block of a specification also gets the rows before it that its windows reach back to.
    reach = F.when(F.col("kind") == "corr", F.col("window_rows") - 1).otherwise(1)
    home = F.floor(F.col("rn") / F.col("size"))
    spill = F.when(F.col("rn") - home * F.col("size") >= F.col("size") - F.col("reach"), home + 1)
    rows = wanted.withColumn("reach", reach).withColumn("size", F.greatest(F.lit(block), F.col("reach") + 1)) \
        .crossJoin(F.broadcast(numbered.agg(F.count(F.lit(1)).alias("dates")))).where("dates > 0") \
        .withColumn("rn", F.explode(F.expr("sequence(0L, dates - 1)"))) \
        .join(filled.withColumnsRenamed({"ticker": "left_ticker", "close": "l"}), ["left_ticker", "rn"], "left") \
        .join(filled.withColumnsRenamed({"ticker": "right_ticker", "close": "r"}), ["right_ticker", "rn"], "left") \
        .withColumn("home", home).withColumn("g", F.explode(F.array_compact(F.array(home, spill)))) \
        .withColumn("place", F.col("rn") / F.coalesce("window_rows", F.lit(1)))
    both = f"count(CASE WHEN l IS NOT NULL AND r IS NOT NULL THEN 1 END) {_FRAME}"
    windows = rows.withColumns({
        "n": F.expr(both), "cov": F.expr(f"covar_samp(l, r) {_FRAME}"), "sl": F.expr(f"stddev_samp(l) {_FRAME}"),
        "sr": F.expr(f"stddev_samp(r) {_FRAME}"),
        "before": F.lag("l").over(Window.partitionBy("feature", "g").orderBy("place"))}).where("g = home")
    corr = F.when(F.col("n") == F.col("window_rows"), safe_div(F.col("cov"), F.col("sl") * F.col("sr")))
    values = {"corr": F.when(corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))),
              "spread": finite(F.col("l") - F.col("r")), "ratio": safe_div(F.col("l"), F.col("r")),
              "flag": F.coalesce((F.col("l") > F.col("threshold")).cast("double"), F.lit(0.0)),
              "change": ratio_change(F.col("l"), F.col("before"))}
    value = F.when(~F.col("kind").isin(*KINDS) | F.col("kind").isNull(),
                   F.raise_error(F.concat(F.lit("unknown kind of feature "), "feature")).cast("double"))
    for kind in KINDS:
        value = value.when(F.col("kind") == kind, values[kind])
    return windows.withColumn("value", value).join(numbered, "rn").select("Date", "feature", "value")

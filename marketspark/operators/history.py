"""Checks and corrections of the stored price history: revisions, gaps and corporate actions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import cumulative, finite
from marketspark.operators.indicators import per_ticker_features
from marketspark.operators.ingest import parse_feed, tag_tickers, vendor_bars
from marketspark.schemas import PRICE_COLUMNS


def vendor_revisions(stored: DataFrame, feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Stored bars whose close the vendor has since changed or supplied.

    Landed bars are reduced to one row per ticker and day before the join, so a
    series that is sent over and over costs no more than any other.
    """
    landed = tag_tickers(vendor_bars(parse_feed(feed)), instruments).where(F.col("Close").isNotNull())
    latest = landed.groupBy("Ticker", "Date").agg(
        F.max(F.struct("delivered_at", "source_file", "Close"))["Close"].alias("latest_close"),
        F.count_distinct("source_file").alias("files"))
    held = stored.select("Ticker", "Date", finite(F.col("Close")).alias("stored_close"))
    return held.join(latest, ["Ticker", "Date"]) \
        .where(~F.col("stored_close").eqNullSafe(F.col("latest_close"))) \
        .select("Ticker", "Date", "stored_close", "latest_close",
                (F.try_divide("latest_close", "stored_close") - 1).alias("change"), "files")


def missing_sessions(stored: DataFrame, feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Runs of calendar sessions inside a ticker's history on which it has no bar.

    The sessions of a calendar are the days on which any of its tickers has one;
    numbering them makes a gap a jump between two neighbouring bars.
    """
    calendars = instruments.select(F.col("ticker").alias("Ticker"), "calendar")
    held = stored.select("Ticker", "Date").distinct().join(calendars, "Ticker")
    in_order = Window.partitionBy("calendar").orderBy("Date")  # one row per day of a calendar
    sessions = held.select("calendar", "Date").distinct().select(
        "calendar", "Date", F.row_number().over(in_order).alias("number"),
        F.lag("Date").over(in_order).alias("before"), F.lead("Date").over(in_order).alias("after"))
    own = Window.partitionBy("Ticker").orderBy("Date")
    gaps = held.join(sessions, ["calendar", "Date"]).select(
        "Ticker", F.lag("after").over(own).alias("first_missing"), F.col("before").alias("last_missing"),
        (F.col("number") - F.lag("number").over(own) - 1).cast("long").alias("sessions")).where("sessions > 0")

    days = tag_tickers(vendor_bars(parse_feed(feed)), instruments).select("Ticker", "Date").distinct()
    sent = days.join(held, ["Ticker", "Date"], "left_anti").join(calendars, "Ticker") \
        .join(sessions.select("calendar", "Date"), ["calendar", "Date"], "left_semi").select("Ticker", "Date")
    inside = F.col("Date").between(F.col("first_missing"), F.col("last_missing"))
    found = gaps.join(sent.withColumnRenamed("Ticker", "_sent"), (F.col("Ticker") == F.col("_sent")) & inside, "left")
    return found.groupBy("Ticker", "first_missing", "last_missing", "sessions").agg(F.count("Date").alias("in_feed"))


def adjust_for_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    """Bars with prices multiplied by the factors of all later dividends and bonus issues.

    Bars and actions of a ticker share one ordered pass: forwards it finds the last
    close before each action, backwards the product of the factors still to come.
    Both are running values, so the work grows with the length of a series, not its square.
    An action stands before the bar of its day, which already trades without it.
    """
    prices = [finite(F.col(c)).alias(c) for c in PRICE_COLUMNS]
    own = bars.select("Ticker", "Date", *prices, F.lit(1).alias("_bar"))
    other = actions.select(F.col("ticker").alias("Ticker"), F.col("ex_date").alias("Date"), "kind", "amount", "ratio",
                           F.lit(0).alias("_bar"))
    rows = own.unionByName(other, allowMissingColumns=True)
    own_rows = Window.partitionBy("Ticker")
    so_far = cumulative(own_rows.orderBy("Date", "_bar"))
    to_come = cumulative(own_rows.orderBy(F.desc("Date"), F.desc("_bar")))
    rows = rows.withColumns({"_p": F.last("Close", ignorenulls=True).over(so_far),
                             "_more": F.max("_bar").over(to_come)})
    factor = finite(F.when(F.col("kind") == "split", F.try_divide(F.lit(1.0), F.col("ratio")))
                    .when(F.col("kind") == "dividend", 1 - F.try_divide("amount", "_p")))
    counts = (F.col("_bar") == 0) & (F.col("_more") == 1) & (factor > 0)
    rows = rows.withColumn("_f", F.when(counts, factor).otherwise(1.0)) \
        .withColumn("factor", F.product("_f").over(to_come)).where("_bar = 1")
    adjusted = rows.select("Ticker", "Date", *[(F.col(c) * F.col("factor")).alias(c) for c in PRICE_COLUMNS], "factor")
    return per_ticker_features(adjusted).select("Ticker", "Date", *PRICE_COLUMNS, "factor", "return")

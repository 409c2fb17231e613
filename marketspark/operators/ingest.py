"""Ingest rules: turn landed vendor rows into bars and merge them into history.

Landed rows are replayed file by file in (delivered_at, source_file) order. A
bar of ticker T for day d in file f is *accepted* when d >= the start date
and d is later than every stored date of T and every bar day of T in files
replayed before f. Stored bars are never revised and old gaps are not filled.

Scale: acceptance is decided with pre-aggregated marks, never a window over
the bars themselves. Each file is first reduced to one row (its ticker and
last bar day) with a map-side combined aggregate, and the stored history to
one row per ticker; the per-ticker running maximum runs over those rows only;
the result is joined back to the bars by file, a key that spreads even one
ticker's rows over many tasks. A ticker whose vendor re-sends the same sessions over and over (one
series can be a large share of all rows) therefore costs one small row per
file in the per-ticker window instead of all its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import finite
from marketspark.schemas import BAR_COLUMNS, PRICE_COLUMNS

DEFAULT_START = "2000-01-01"
_DAY_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_FILE_ORDER = ["delivered_at", "source_file"]


def trading_day(text: str = "Date") -> Column:
    """The day named by the first ten characters of a vendor's date text, NULL on header lines."""
    head = F.substring(F.col(text), 1, 10)
    return F.when(head.rlike(_DAY_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def parse_feed(feed: DataFrame) -> DataFrame:
    """Typed view of landed vendor rows, one row per distinct landed row.

    Adds ``raw_date`` (the text as landed), ``Date`` (the trading day from the
    first ten characters, NULL on header lines) and ``is_bar``. Non-finite
    prices become NULL; Volume passes through. A file that landed twice has
    identical rows, which collapse here (a shuffle keyed on file and date text,
    whose groups hold at most the copies of one row).
    """
    rows = feed.dropDuplicates(["source_file", "Date"])
    return rows.select(
        "source_file", "symbol", F.col("Date").alias("raw_date"), trading_day().alias("Date"),
        *[finite(F.col(c)).alias(c) for c in PRICE_COLUMNS],
        "Volume", "batch_id", "delivered_at",
    ).withColumn("is_bar", F.col("Date").isNotNull())


def vendor_bars(parsed: DataFrame) -> DataFrame:
    """Parsed rows that are bars (header lines dropped)."""
    return parsed.where(F.col("is_bar"))


def registry(instruments: DataFrame) -> DataFrame:
    """symbol -> Ticker pairs of the registry (the active flag is ignored)."""
    return instruments.select("symbol", F.col("ticker").alias("Ticker"))


def tag_tickers(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Attach the registry ticker to bars of registered symbols (exact match).

    The registry is a dimension table; Spark broadcasts it when its measured
    size is under the broadcast threshold and shuffles otherwise.
    """
    return bars.join(registry(instruments), "symbol", "inner")


def high_water_marks(stored: DataFrame) -> DataFrame:
    """Per stored ticker: the last stored date and the next calendar day."""
    return (stored.groupBy("Ticker").agg(F.max("Date").alias("last_date"))
            .withColumn("resume_date", F.date_add("last_date", 1)))


def history_marks(stored: DataFrame) -> DataFrame:
    """One mark per stored ticker: its last day, as a file that comes before all landed ones."""
    return stored.groupBy("Ticker").agg(F.max("Date").alias("last_day")).select(
        "Ticker", F.lit(None).cast("timestamp").alias("delivered_at"),
        F.lit(None).cast("string").alias("source_file"), "last_day")


def file_marks(tagged: DataFrame, marks: DataFrame | None = None) -> DataFrame:
    """One row per file of a registered ticker with the last bar day it holds.

    ``marks`` adds the stored history and files known from before, also where
    more rows of such a file land now.
    """
    days = tagged.where(F.col("Ticker").isNotNull() & F.col("Date").isNotNull()).select(
        "Ticker", *_FILE_ORDER, F.col("Date").alias("last_day"))
    if marks is not None:
        days = days.unionByName(marks)
    return days.groupBy("Ticker", *_FILE_ORDER).agg(F.max("last_day").alias("last_day"))


def latest_marks(files: DataFrame) -> DataFrame:
    """At most two marks per ticker: its latest file, and all earlier ones as history."""
    place = F.row_number().over(Window.partitionBy("Ticker").orderBy(
        *[F.col(c).desc_nulls_last() for c in _FILE_ORDER]))
    ranked = files.withColumn("_place", place)
    return ranked.groupBy("Ticker", *[F.when(F.col("_place") == 1, F.col(c)).alias(c) for c in _FILE_ORDER]) \
        .agg(F.max("last_day").alias("last_day"))


def mark_acceptance(tagged: DataFrame, stored: DataFrame | None, start: str = DEFAULT_START,
                    marks: DataFrame | None = None) -> DataFrame:
    """Add ``accepted`` to registered bars, per the replay rule.

    ``stored`` may be None for a first load with an empty store; ``marks``
    stands for the history of a replay that goes on.
    """
    if marks is None and stored is not None:
        marks = history_marks(stored)
    earlier = (Window.partitionBy("Ticker")
               .orderBy(*[F.col(c).asc_nulls_first() for c in _FILE_ORDER])
               .rowsBetween(Window.unboundedPreceding, -1))
    prior = (file_marks(tagged, marks)
             .select("Ticker", *_FILE_ORDER, F.max("last_day").over(earlier).alias("prior_max"))
             .where(F.col("source_file").isNotNull()))
    df = tagged.join(prior, ["Ticker", *_FILE_ORDER], "left")
    d = F.col("Date")
    accepted = ((d >= F.lit(start).cast("date"))
                & (F.col("prior_max").isNull() | (d > F.col("prior_max"))))
    return df.withColumn("accepted", accepted).drop("prior_max")


def classify_feed(feed: DataFrame, instruments: DataFrame, stored: DataFrame | None,
                  start: str = DEFAULT_START, marks: DataFrame | None = None) -> DataFrame:
    """Every distinct landed row with its Ticker and the ``reason`` it is not loaded.

    header: not a bar; unregistered: no registry symbol; not_new: an old gap,
    re-send or revision; NULL: the refresh accepts the bar. Landed rows are
    parsed once and keep their number through both joins.
    """
    reg = registry(instruments).withColumnRenamed("symbol", "_symbol").where("_symbol IS NOT NULL")
    parsed = parse_feed(feed)
    tagged = parsed.join(reg, F.col("is_bar") & (F.col("symbol") == F.col("_symbol")), "left").drop("_symbol")
    marked = mark_acceptance(tagged, stored, start, marks)
    reason = (F.when(~F.col("is_bar"), "header").when(F.col("Ticker").isNull(), "unregistered")
              .when(~F.col("accepted"), "not_new"))
    return marked.withColumn("reason", reason).drop("accepted", "is_bar")


def accepted_of(classified: DataFrame) -> DataFrame:
    """Bars a refresh appends: Ticker, Date, prices, source_file, delivered_at."""
    return classified.where(F.col("reason").isNull()).select(
        "Ticker", "Date", *PRICE_COLUMNS, "Volume", "source_file", "delivered_at")


def rejects_of(classified: DataFrame) -> DataFrame:
    """Landed rows a refresh sets aside, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "source_file", "symbol", F.col("raw_date").alias("Date"), "reason")


def accepted_bars(feed: DataFrame, instruments: DataFrame, stored: DataFrame | None,
                  start: str = DEFAULT_START) -> DataFrame:
    """The accepted rows alone; other landed rows are dropped before the replay."""
    tagged = tag_tickers(vendor_bars(parse_feed(feed)), instruments)
    marked = mark_acceptance(tagged, stored, start)
    return accepted_of(marked.where(F.col("accepted")).withColumn("reason", F.lit(None).cast("string")))


def refreshed_bars(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored history unchanged plus the accepted bars, in bar-table columns."""
    return stored.select(*BAR_COLUMNS).unionByName(new.select(*BAR_COLUMNS))


def merge_keep_first(stored: DataFrame, feed: DataFrame, instruments: DataFrame) -> DataFrame:
    """Merge every registered bar into history; the first candidate wins whole.

    Candidates of a (Ticker, Date) are the stored row, then landed bars in
    replay order. Old gaps and early days are filled too. One aggregation
    keyed on (Ticker, Date) with a struct minimum, which combines map-side.
    """
    tagged = tag_tickers(vendor_bars(parse_feed(feed)), instruments)
    values = [*PRICE_COLUMNS, "Volume"]
    cands = (stored.select("Ticker", "Date", F.lit(0).alias("_src"),
                           F.lit(None).cast("timestamp").alias("delivered_at"),
                           F.lit(None).cast("string").alias("source_file"), *values)
             .unionByName(tagged.select("Ticker", "Date", F.lit(1).alias("_src"),
                                        "delivered_at", "source_file", *values)))
    won = cands.groupBy("Ticker", "Date").agg(
        F.min(F.struct("_src", "delivered_at", "source_file", *values)).alias("_w"))
    return won.select(*[F.col(f"_w.{c}").alias(c) if c in values else F.col(c)
                        for c in BAR_COLUMNS])


def feed_rejects(feed: DataFrame, instruments: DataFrame, stored: DataFrame | None,
                 start: str = DEFAULT_START) -> DataFrame:
    """Distinct landed rows a refresh does not load, with the reason."""
    return rejects_of(classify_feed(feed, instruments, stored, start))


def latest_attempts(deliveries: DataFrame) -> DataFrame:
    """Per symbol: attempt counts by status, latest attempt and latest ok time."""
    status = F.col("status")
    order = F.struct("delivered_at", "delivery_id")
    return deliveries.groupBy("symbol").agg(
        F.count(F.when(status == "ok", 1)).alias("ok_attempts"),
        F.count(F.when(status == "empty", 1)).alias("empty_attempts"),
        F.count(F.when(status == "error", 1)).alias("error_attempts"),
        F.max_by(F.struct(status.alias("last_status"), F.col("delivered_at").alias("last_at"),
                          F.col("message").alias("last_message")), order).alias("_last"),
        F.max(F.when(status == "ok", F.col("delivered_at"))).alias("last_ok_at"),
    ).select("symbol", "ok_attempts", "empty_attempts", "error_attempts",
             "_last.last_status", "_last.last_at", "_last.last_message", "last_ok_at")


def download_health(deliveries: DataFrame, instruments: DataFrame) -> DataFrame:
    """Per delivered symbol: attempt counts, latest outcome and its ticker."""
    health = latest_attempts(deliveries)
    return health.join(registry(instruments), "symbol", "left").select(
        "symbol", "Ticker", "ok_attempts", "empty_attempts", "error_attempts",
        "last_status", "last_at", "last_message", "last_ok_at")


def load_report(instruments: DataFrame, stored: DataFrame | None, new: DataFrame,
                deliveries: DataFrame | None) -> DataFrame:
    """Per registered ticker: stored and new row counts, load status and the
    status and message of its latest download attempt."""
    reg = instruments.select(F.col("ticker").alias("Ticker"), "symbol")
    new_counts = new.groupBy("Ticker").agg(F.count(F.lit(1)).alias("new_rows"))
    df = reg.join(new_counts, "Ticker", "left")
    if stored is not None:
        stored_counts = stored.groupBy("Ticker").agg(F.count(F.lit(1)).alias("stored_rows"))
        df = df.join(stored_counts, "Ticker", "left")
    else:
        df = df.withColumn("stored_rows", F.lit(0).cast("bigint"))
    if deliveries is not None:
        last = deliveries.groupBy("symbol").agg(F.max_by(
            F.struct(F.col("status").alias("last_attempt"), F.col("message").alias("last_message")),
            F.struct("delivered_at", "delivery_id")).alias("_l"))
        df = df.join(last.select("symbol", "_l.last_attempt", "_l.last_message"), "symbol", "left")
    else:
        df = df.withColumns({"last_attempt": F.lit(None).cast("string"),
                             "last_message": F.lit(None).cast("string")})
    stored_rows = F.coalesce(F.col("stored_rows"), F.lit(0)).cast("bigint")
    new_rows = F.coalesce(F.col("new_rows"), F.lit(0)).cast("bigint")
    status = (F.when((stored_rows == 0) & (new_rows > 0), "full")
              .when((stored_rows > 0) & (new_rows > 0), "updated")
              .when(stored_rows > 0, "current")
              .otherwise("unavailable"))
    return df.select("Ticker", stored_rows.alias("stored_rows"), new_rows.alias("new_rows"),
                     status.alias("status"), "last_attempt", "last_message")


def bar_anomalies(bars: DataFrame) -> DataFrame:
    """One row per bar and failed check (close_missing, close_not_positive,
    high_below_low, close_outside_range, volume_missing)."""
    close, high, low = (finite(F.col(c)) for c in ("Close", "High", "Low"))
    checks = F.array(
        F.when(close.isNull(), F.lit("close_missing")),
        F.when(close <= 0, F.lit("close_not_positive")),
        F.when(high < low, F.lit("high_below_low")),
        F.when((close > high) | (close < low), F.lit("close_outside_range")),
        F.when(F.col("Volume").isNull(), F.lit("volume_missing")),
    )
    return bars.select("Ticker", "Date", F.explode(F.array_compact(checks)).alias("check"))

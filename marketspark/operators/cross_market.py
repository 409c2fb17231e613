"""Cross-market features on the union calendar of all tickers.

The calendar is every date on which any ticker has a finite close. Each
series' daily mean close is carried forward over the dates it did not trade,
then spreads, ratios, threshold flags, relative changes and rolling
correlations are computed per calendar date, where 'k rows back' counts
calendar dates.

Date-ordered windows have no natural partition key, and an unpartitioned
window runs in a single task. Here the calendar is cut into time blocks:

* forward fill runs inside each block and takes a carry-in from a small table
  of every block's last known values;
* global row numbers come from per-block counts;
* trailing windows of up to ``h`` rows are evaluated on row-number blocks that
  also receive a copy of the previous block's last ``h - 1`` rows (a halo),
  which are dropped afterwards.

The per-block tables have one row per block (a few per year of history), and
the per-date result has one row per calendar date, a size bounded by the
length of the calendar rather than by the number of tickers. It is counted
before it is broadcast to the bars.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import finite, ratio_change, safe_div
from marketspark.operators.joins import join_checked_small

# Calendar days per fill block, and calendar rows per rolling-window block.
FILL_BLOCK_DAYS = 366
ROW_BLOCK = 512


@dataclass(frozen=True)
class CrossSpec:
    """One cross-market feature: kind is corr, spread, ratio, flag or change."""

    feature: str
    kind: str
    left: str
    right: str | None = None
    window_rows: int | None = None
    threshold: float | None = None


# The seven default features.
DEFAULT_SPECS = (
    CrossSpec("sp500_vix_corr", "corr", "SP500", "VIX", 60),
    CrossSpec("sp500_gold_corr", "corr", "SP500", "GOLD", 60),
    CrossSpec("sp500_oil_corr", "corr", "SP500", "OIL", 60),
    CrossSpec("gold_dollar_spread", "spread", "GOLD", "DOLLAR"),
    CrossSpec("gold_oil_ratio", "ratio", "GOLD", "OIL"),
    CrossSpec("vix_high", "flag", "VIX", threshold=30.0),
    CrossSpec("us10y_change", "change", "US10Y"),
)
DEFAULT_COLUMNS = [s.feature for s in DEFAULT_SPECS]
REQUIRED_SERIES = ("SP500", "VIX", "GOLD", "OIL", "DOLLAR", "US10Y")


def named(name: str) -> Column:
    """The column of that very name, which may hold dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def daily_means(bars: DataFrame, tickers, key: str = "Ticker", date: str = "Date",
                close: str = "Close") -> DataFrame:
    """W(T, d): one row per calendar date, the mean finite close of each ticker.

    Rows of every ticker count toward the calendar; only ``tickers`` get a
    column. One aggregation keyed on date, combined map-side.
    """
    x = finite(F.col(close))
    rows = bars.select(date, key, x.alias("_x")).where(F.col("_x").isNotNull())
    aggs = [F.avg(F.when(F.col(key) == t, F.col("_x"))).alias(t) for t in tickers]
    return rows.groupBy(date).agg(*aggs)


def forward_fill_calendar(wide: DataFrame, columns, date: str = "Date",
                          block_days: int = FILL_BLOCK_DAYS) -> DataFrame:
    """F(T, d): each column carried forward over the calendar, plus ``_rn``.

    ``_rn`` is the 0-based position of the date on the calendar.
    """
    blk = F.floor(F.datediff(F.col(date), F.lit("1970-01-01").cast("date")) / block_days)
    wide = wide.withColumn("_blk", blk)
    lasts = [F.max_by(named(c), F.when(named(c).isNotNull(), F.col(date))).alias(f"_last_{i}")
             for i, c in enumerate(columns)]
    blocks = wide.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"), *lasts)
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = blocks.select(
        "_blk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        *[F.last(f"_last_{i}", ignorenulls=True).over(before).alias(f"_carry_{i}")
          for i in range(len(columns))])
    inside = Window.partitionBy("_blk").orderBy(date)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # ``carries`` has one row per block of ``block_days`` days, so its size is
    # bounded by the span of dates (under 28 rows per decade) and it is
    # broadcast; a left join keeps both uses of ``wide`` identical, so the
    # aggregation exchange is computed once and reused
    filled = (wide.join(F.broadcast(carries), "_blk", "left")
              .select(date,
                      (F.col("_offset") + F.row_number().over(inside) - 1).alias("_rn"),
                      *[F.coalesce(F.last(named(c), ignorenulls=True).over(upto), F.col(f"_carry_{i}"))
                        .alias(c) for i, c in enumerate(columns)]))
    return filled


def with_halo(filled: DataFrame, halo: int, block: int = ROW_BLOCK) -> DataFrame:
    """Assign calendar rows to row blocks ``_g``, copying each block's last
    ``halo`` rows into the next block; ``_own`` marks a row's home block."""
    block = max(block, halo + 1)
    home = F.floor(F.col("_rn") / block)
    spill = F.when(F.col("_rn") - home * block >= block - halo, home + 1)
    return (filled.withColumn("_home", home)
            .withColumn("_g", F.explode(F.array_compact(F.array(home, spill))))
            .withColumn("_own", F.col("_g") == F.col("_home"))
            .drop("_home"))


def rolling_corr_parts(a: str, b: str, n: int, w: Window, prefix: str) -> dict:
    """Window aggregates of a trailing n-row Pearson correlation, as helper
    columns (see :func:`corr_from_parts`)."""
    a, b = named(a), named(b)
    frame = w.rowsBetween(1 - n, Window.currentRow)
    return {
        f"{prefix}_n": F.count(F.when(a.isNotNull() & b.isNotNull(), 1)).over(frame),
        f"{prefix}_cov": F.covar_samp(a, b).over(frame),
        f"{prefix}_sa": F.stddev_samp(a).over(frame),
        f"{prefix}_sb": F.stddev_samp(b).over(frame),
    }


def corr_from_parts(n: int, prefix: str) -> Column:
    """Correlation from the helper columns: NULL unless all n rows hold both
    values, or when either side is constant; clipped to [-1, 1]."""
    r = F.when(F.col(f"{prefix}_n") == n,
               safe_div(F.col(f"{prefix}_cov"), F.col(f"{prefix}_sa") * F.col(f"{prefix}_sb")))
    # rounding can push |r| a hair past 1; least/greatest skip NULLs, so guard them
    return F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))


def cross_features(bars: DataFrame, specs=DEFAULT_SPECS, date: str = "Date",
                   key: str = "Ticker", close: str = "Close") -> DataFrame:
    """One row per calendar date with one double column per spec.

    Flags are 1.0 / 0.0 and never NULL; other kinds are NULL where an input is.
    """
    specs = list(specs)
    tickers = sorted({s.left for s in specs} | {s.right for s in specs if s.right})
    filled = filled_closes(bars, tickers, date, key, close)
    halo = max([1] + [int(s.window_rows) - 1 for s in specs if s.kind == "corr"])
    blocked = with_halo(filled, halo)
    w = Window.partitionBy("_g").orderBy("_rn")
    raw = {}
    for i, s in enumerate(specs):
        if s.kind == "corr":
            raw.update(rolling_corr_parts(s.left, s.right, int(s.window_rows), w, f"_c{i}"))
        elif s.kind == "change":
            raw[f"_lag{i}"] = F.lag(named(s.left), 1).over(w)
    blocked = blocked.withColumns(raw) if raw else blocked
    cols = []
    for i, s in enumerate(specs):
        left = named(s.left)
        right = named(s.right) if s.right else None
        if s.kind == "corr":
            value = corr_from_parts(int(s.window_rows), f"_c{i}")
        elif s.kind == "spread":
            value = finite(left - right)
        elif s.kind == "ratio":
            value = safe_div(left, right)
        elif s.kind == "flag":
            value = F.coalesce((left > F.lit(float(s.threshold))).cast("double"), F.lit(0.0))
        elif s.kind == "change":
            value = ratio_change(left, F.col(f"_lag{i}"))
        else:
            raise ValueError(f"unknown cross feature kind {s.kind!r} for {s.feature}")
        cols.append(value.alias(s.feature))
    return blocked.where(F.col("_own")).select(date, *cols)


def filled_closes(bars: DataFrame, tickers, date: str = "Date", key: str = "Ticker",
                  close: str = "Close") -> DataFrame:
    """Calendar dates with each ticker's carried-forward mean close and ``_rn``."""
    wide = daily_means(bars, tickers, key, date, close)
    return forward_fill_calendar(wide, list(tickers), date)


def default_cross_features(bars: DataFrame) -> DataFrame:
    """The seven default cross-market columns per calendar date (vix_high as int)."""
    out = cross_features(bars, DEFAULT_SPECS)
    return out.withColumn("vix_high", F.col("vix_high").cast("int")).select("Date", *DEFAULT_COLUMNS)


def known_at_close(bars: DataFrame, per_date: DataFrame, instruments: DataFrame, late: tuple[str, ...] = ("US", "GL")) -> DataFrame:
    """Each bar's Ticker and Date with the market features known when its own market closed.

    ``per_date`` is known once trading ends on the ``late`` calendars. Their bars get
    the latest row up to their own date, all others the latest one before it.
    ``market_date`` tells which; it and the features are NULL before the first.
    """
    closes = instruments.select(F.col("ticker").alias("Ticker"), F.col("calendar").isin(*late).alias("closes_late"))
    asked = F.when(F.col("closes_late"), F.col("Date")).otherwise(F.date_sub("Date", 1))
    rows = bars.select("Ticker", "Date").join(closes, "Ticker", "left").select("Ticker", "Date", asked.alias("asked"))
    market = per_date.withColumn("market_date", F.col("Date"))
    days = rows.select(F.col("asked").alias("Date"), F.lit(None).cast("date").alias("market_date")) \
        .unionByName(market.select("Date", "market_date")).groupBy("Date").agg(F.max("market_date").alias("market_date"))
    known = forward_fill_calendar(days, ["market_date"]).select(F.col("Date").alias("asked"), "market_date")
    return attach_by_date(rows, known.join(market.drop("Date"), "market_date", "left"), "asked").drop("asked")


def attach_by_date(bars: DataFrame, per_date: DataFrame, date: str = "Date") -> DataFrame:
    """Left-join a per-calendar-date table onto the bars.

    The per-date side has at most one row per calendar date. It is
    materialised and counted, then broadcast under a row bound (see
    :func:`marketspark.operators.joins.join_checked_small`).
    """
    return join_checked_small(bars, per_date, date, "left")


def require_series(bars: DataFrame, names=REQUIRED_SERIES, key: str = "Ticker") -> None:
    """Raise if any required market series has no row in ``bars``."""
    present = {r[0] for r in bars.select(key).where(F.col(key).isin(list(names)))
               .distinct().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"required market series missing from the bars: {missing}")

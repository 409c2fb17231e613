"""Per-ticker technical indicators and forward labels.

A ticker's rows are taken in Date order and periods count rows, not calendar
days. Rolling values need a full window: an n-row statistic is NULL unless all
n rows exist and carry a value. Close values that are NaN or infinite count as
missing. One hash exchange on Ticker brings each series together, and NumPy
computes its indicators in one go: as window expressions, some forty of them, they
cost many times the work of reading and writing the bars.

Skew note: a series has one row per trading day, so its length is bounded by
the calendar, not by the size of the table. A table that grows holds more
tickers, and every ticker is an independent partition key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.functions.columns import series_window, trailing
from marketspark.functions.rolling import (
    carried_forward, exponential_mean, only_finite, shifted, trailing_deviations, trailing_means,
)


@dataclass(frozen=True)
class Windows:
    """Window lengths (rows) and spans of the feature set; defaults are the
    standard set. Column names follow the lengths (``sma_20``, ``ema_50`` ...)."""

    return_lags: tuple[int, ...] = (5, 21)
    volatility: tuple[int, ...] = (10, 30)
    sma: tuple[int, ...] = (20, 50, 200)
    ema: tuple[int, ...] = (20, 50)
    rsi: int = 14
    macd_fast: int = 12
    macd_slow: int = 26
    macd_signal: int = 9
    bollinger: int = 20
    bollinger_k: float = 2.0
    horizons: tuple[int, ...] = (1, 5, 21)
    volatility_horizons: tuple[int, ...] = (5, 21)


DEFAULT_WINDOWS = Windows()


def calendar_parts(df: DataFrame, date: str = "Date") -> DataFrame:
    """day_of_week (Monday 0 .. Sunday 6), month (1-12) and quarter (1-4)."""
    d = F.col(date)
    return df.withColumns({
        "day_of_week": F.weekday(d).cast("int"),
        "month": F.month(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
    })


def series_indicators(close: np.ndarray, windows: Windows = DEFAULT_WINDOWS) -> dict[str, np.ndarray]:
    """Indicators and forward labels of one series of closes in time order, NaN where unknown."""
    x = only_finite(close)
    last, before = carried_forward(x), shifted(x, 1)
    means = trailing_means(x, {*windows.sma, windows.bollinger})
    middle = means[windows.bollinger]
    band = windows.bollinger_k * trailing_deviations(x, [windows.bollinger])[windows.bollinger]
    growth = x / before
    out = {"log_return": only_finite(np.log(np.where(growth > 0, growth, np.nan))),
           "bollinger_upper": only_finite(middle + band), "bollinger_lower": only_finite(middle - band)}
    out |= {f"sma_{n}": means[n] for n in windows.sma}
    for h in windows.horizons:
        ahead = shifted(x, -h)
        out[f"target_{h}d"] = np.where(np.isnan(ahead) | np.isnan(x), np.nan, ahead > x)
        out[f"evolution_{h}d"] = only_finite(ahead / x - 1)

    # returns of the carried-forward close
    returns = out["return"] = only_finite(last / shifted(last, 1) - 1)
    out |= {f"return_{n}d": only_finite(last / shifted(last, n) - 1) for n in windows.return_lags}
    unknown = np.isnan(returns)
    out["cum_return"] = only_finite(np.where(unknown, np.nan, np.cumprod(np.where(unknown, 1.0, 1 + returns))))
    spread = trailing_deviations(returns, {*windows.volatility, *windows.volatility_horizons})
    out |= {f"volatility_{n}d": spread[n] for n in windows.volatility}
    for h in windows.volatility_horizons:
        out[f"target_volatility_{h}d"] = shifted(spread[h], -h)
        out[f"target_volatility_{h}d"][:h - 1] = np.nan

    change = x - before
    gain, loss = (trailing_means(np.maximum(c, 0.0), [windows.rsi])[windows.rsi] for c in (change, -change))
    out["rsi"] = 100 * only_finite(gain / (gain + loss))

    out |= {f"ema_{s}": exponential_mean(x, s) for s in windows.ema}
    out["macd"] = only_finite(exponential_mean(x, windows.macd_fast) - exponential_mean(x, windows.macd_slow))
    out["macd_signal"] = exponential_mean(out["macd"], windows.macd_signal)
    return out


def per_ticker_features(bars: DataFrame, key: str = "Ticker", order: str = "Date",
                        close: str = "Close", unknown_label_null: bool = False,
                        windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Add the 20 per-ticker indicator columns and the 8 forward labels.

    Each series is one group of one exchange on ``key`` and comes out in ``order``.
    With ``unknown_label_null`` the direction labels are NULL where the outcome
    is unknown instead of 0.
    """
    names = list(series_indicators(np.empty(0), windows))
    labels = {f"target_{h}d" for h in windows.horizons}
    types = {n: T.IntegerType() if n in labels else T.DoubleType() for n in names}

    def with_indicators(series: pa.Table) -> pa.Table:
        series = series.take(pc.sort_indices(series, [(order, "ascending")], null_placement="at_start"))
        with np.errstate(all="ignore"):
            found = series_indicators(series[close].to_numpy().astype(float), windows)
        for name in names:
            values = pa.array(found[name], from_pandas=True)
            if name in labels:
                values = values.cast(pa.int32()) if unknown_label_null else values.cast(pa.int32()).fill_null(0)
            series = series.append_column(name, values)
        return series

    schema = T.StructType([*bars.schema.fields, *[T.StructField(n, t) for n, t in types.items()]])
    return calendar_parts(bars.groupBy(key).applyInArrow(with_indicators, schema), order)


def volume_indicators(bars: DataFrame, rows: int = 20) -> DataFrame:
    """Ticker, Date, mean Volume of the last ``rows`` rows and the row's ratio to it.

    The mean is NULL unless all rows exist and have a volume; the ratio is also
    NULL where the mean is 0, as in series that trade without volume.
    """
    frame = trailing(series_window("Ticker"), rows)
    volume = F.col("Volume")
    mean = F.when(F.count(volume).over(frame) == rows, F.avg(volume).over(frame))
    out = bars.select("Ticker", "Date", "Volume", mean.alias(f"volume_sma_{rows}"))
    return out.select("Ticker", "Date", f"volume_sma_{rows}",
                      F.try_divide(volume, f"volume_sma_{rows}").alias("volume_ratio"))

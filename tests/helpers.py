"""Small inputs built by the tests themselves."""

from __future__ import annotations

import datetime as dt

from marketspark.schemas import BARS

START = dt.date(2024, 1, 1)


def bars_rows(ticker: str, closes, start: dt.date = START, step_days: int = 1):
    """Bar rows of one ticker on consecutive days; prices other than Close are 1."""
    rows = []
    for i, c in enumerate(closes):
        close = None if c is None else float(c)
        rows.append((start + dt.timedelta(days=i * step_days), close, 1.0, 1.0, 1.0, 1, ticker))
    return rows


def bars_df(spark, *series):
    rows = []
    for item in series:
        rows += bars_rows(*item) if isinstance(item, tuple) else item
    return spark.createDataFrame(rows, BARS)


def column(df, name, ticker=None, order="Date"):
    if ticker is not None:
        df = df.where(df.Ticker == ticker)
    return [None if v is None else v for v in (r[0] for r in df.orderBy(order).select(name).collect())]


def rounded(values, places=6):
    return [None if v is None else round(v, places) for v in values]

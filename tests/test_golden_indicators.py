"""Hand-checkable indicator cases with shortened windows."""

import math

import pytest

from marketspark.operators.indicators import Windows, per_ticker_features
from tests.helpers import bars_df, column, rounded

SHORT = Windows(return_lags=(1,), volatility=(2,), sma=(3,), ema=(3,), rsi=2,
                bollinger=3, horizons=(1,), volatility_horizons=(2,))
ORDINARY = [100, 110, 99, 99, 118.8, 95.04]


@pytest.fixture(scope="module")
def feats(spark):
    bars = bars_df(spark, ("A", ORDINARY), ("B", [10, None, 12, 15]), ("C", [20, -40, 10]),
                   ("Z", [10, 0, 5]), ("N", [float("nan"), 5.0, float("inf"), 6.0]),
                   ("F", [70.0] * 40))
    return per_ticker_features(bars, windows=SHORT).cache()


def test_ordinary_series(feats):
    assert rounded(column(feats, "return", "A")) == [None, 0.1, -0.1, 0, 0.2, -0.2]
    assert rounded(column(feats, "log_return", "A")) == [None, 0.09531, -0.105361, 0, 0.182322, -0.223144]
    assert rounded(column(feats, "cum_return", "A")) == [None, 1.1, 0.99, 0.99, 1.188, 0.9504]
    assert rounded(column(feats, "volatility_2d", "A")) == [None, None, 0.141421, 0.070711, 0.141421, 0.282843]
    assert rounded(column(feats, "sma_3", "A")) == [None, None, 103, 102.666667, 105.6, 104.28]
    assert rounded(column(feats, "ema_3", "A")) == [100, 106.666667, 102.285714, 100.533333, 109.96129, 102.382222]
    assert rounded(column(feats, "rsi", "A")) == [None, None, 47.619048, 0, 100, 45.454545]
    assert column(feats, "target_1d", "A") == [1, 0, 0, 1, 0, 0]
    assert rounded(column(feats, "target_volatility_2d", "A")) == [None, 0.070711, 0.141421, 0.282843, None, None]
    assert rounded(column(feats, "evolution_1d", "A")) == [0.1, -0.1, 0, 0.2, -0.2, None]


def test_missing_close(feats):
    assert rounded(column(feats, "return", "B")) == [None, 0, 0.2, 0.25]
    assert rounded(column(feats, "log_return", "B")) == [None, None, None, 0.223144]
    assert rounded(column(feats, "cum_return", "B")) == [None, 1, 1.2, 1.5]
    assert column(feats, "sma_3", "B") == [None, None, None, None]
    assert rounded(column(feats, "ema_3", "B")) == [10, 10, 11.6, 13.692308]
    assert column(feats, "target_1d", "B") == [0, 0, 1, 0]
    assert rounded(column(feats, "evolution_1d", "B")) == [None, None, 0.25, None]


def test_negative_close(feats):
    assert rounded(column(feats, "return", "C")) == [None, -3, -1.25]
    assert column(feats, "log_return", "C") == [None, None, None]
    assert rounded(column(feats, "cum_return", "C")) == [None, -2, 0.5]
    assert column(feats, "target_1d", "C") == [0, 1, 0]
    assert rounded(column(feats, "evolution_1d", "C")) == [-3, -1.25, None]


def test_zero_close_gives_nulls(feats):
    assert rounded(column(feats, "return", "Z")) == [None, -1, None]


def test_non_finite_closes_are_missing(feats):
    assert column(feats, "return", "N") == [None, None, 0.0, pytest.approx(0.2)]
    ema = column(feats, "ema_3", "N")
    assert ema[0] is None and ema[1] == pytest.approx(5.0) and ema[2] == pytest.approx(5.0)


def test_flat_series(feats):
    vol = column(feats, "volatility_2d", "F")
    assert all(v == 0 for v in vol[2:])
    assert column(feats, "rsi", "F") == [None] * 40
    up, low = column(feats, "bollinger_upper", "F"), column(feats, "bollinger_lower", "F")
    assert all(u == 70.0 and lo == 70.0 for u, lo in zip(up[2:], low[2:]))


def test_unknown_labels_null(spark):
    bars = bars_df(spark, ("A", ORDINARY), ("B", [10, None, 12, 15]))
    feats = per_ticker_features(bars, windows=SHORT, unknown_label_null=True)
    assert column(feats, "target_1d", "A") == [1, 0, 0, 1, 0, None]
    assert column(feats, "target_1d", "B") == [None, None, 1, None]


def test_rsi_bounds_and_calendar(spark):
    import random
    rnd = random.Random(7)
    closes = [100.0]
    for _ in range(300):
        closes.append(closes[-1] * (1 + rnd.uniform(-0.05, 0.05)))
    feats = per_ticker_features(bars_df(spark, ("R", closes)))
    rsi = [v for v in column(feats, "rsi") if v is not None]
    assert rsi and all(0 <= v <= 100 for v in rsi)
    row = feats.orderBy("Date").select("Date", "day_of_week", "month", "quarter").first()
    assert (row.day_of_week, row.month, row.quarter) == (row.Date.weekday(), row.Date.month,
                                                         (row.Date.month - 1) // 3 + 1)
    assert not math.isnan(rsi[0])

"""Indicators computed block by block equal those of whole series."""
import numpy as np
import pytest

from marketspark.operators.indicators import Windows, per_ticker_features
from marketspark.operators.long_series import features_by_block, numbered
from tests.compare import frames_match
from tests.helpers import bars_df

# Short windows, so that made-up series of some hundred rows have many blocks.
SHORT = Windows(return_lags=(2, 3), volatility=(3, 4), sma=(2, 3, 5), ema=(2, 3), rsi=3, macd_fast=2, macd_slow=4, macd_signal=2,
                bollinger=4, horizons=(1, 2, 3), volatility_horizons=(2, 3))


@pytest.fixture(scope="module")
def bars(spark):
    """Made-up closes: complete, with gaps, with a late start, with a gap longer than any warm-up, and very short."""
    rng = np.random.default_rng(2)
    closes = lambda n, missing: [None if rng.random() < missing else float(x) for x in 50 * np.exp(rng.normal(0, 0.02, n).cumsum())]
    gap = closes(700, 0)
    gap[250:520] = [None] * 270
    return bars_df(spark, ("full", closes(900, 0)), ("gaps", closes(700, 0.4)), ("late", [None] * 320 + closes(300, 0.1)),
                   ("gap", gap), ("short", closes(3, 0)), ("none", [None] * 400)).persist()


@pytest.mark.parametrize("unknown_label_null", [False, True])
def test_blocks_equal_whole_series(bars, unknown_label_null):
    whole = per_ticker_features(bars, unknown_label_null=unknown_label_null, windows=SHORT)
    blocks = features_by_block(bars, unknown_label_null, SHORT, block_rows=1)
    assert blocks.columns == whole.columns
    assert frames_match(blocks.toPandas(), whole.toPandas(), ["Ticker", "Date"]) == []


def test_rows_are_numbered_in_date_order(bars):
    for row in numbered(bars).groupBy("Ticker").agg({"at": "max", "*": "count"}).collect():
        assert row["max(at)"] == row["count(1)"] - 1

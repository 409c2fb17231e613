"""Rolling statistics of one series against pandas, and the plan that uses them."""

import numpy as np
import pandas as pd
import pytest

from marketspark.functions import rolling
from marketspark.functions.ewma import ewma_column_reference
from marketspark.operators.indicators import per_ticker_features
from tests.helpers import bars_df


def gappy(rows: int) -> np.ndarray:
    """Made-up values with some missing."""
    rnd = np.random.default_rng(rows)
    return np.where(rnd.random(rows) < 0.02, np.nan, rnd.uniform(-50, 150, rows))


@pytest.mark.parametrize("rows", [0, 1, 7, 900])
def test_rolling_statistics_equal_pandas(rows):
    x = gappy(rows)
    for n, found in rolling.trailing_means(x, [3, 20]).items():
        np.testing.assert_allclose(found, pd.Series(x).rolling(n).mean(), rtol=1e-9, atol=1e-9)
    for n, found in rolling.trailing_deviations(x, [2, 10, 30]).items():
        np.testing.assert_allclose(found, pd.Series(x).rolling(n).std(), rtol=1e-9, atol=1e-9)
    for k in (-3, 0, 2, 1000):
        np.testing.assert_array_equal(rolling.shifted(x, k), pd.Series(x).shift(k))
    np.testing.assert_array_equal(rolling.carried_forward(x), pd.Series(x).ffill())


def test_exponential_mean_of_span_one_is_the_latest_value():
    x = gappy(300)
    np.testing.assert_array_equal(rolling.exponential_mean(x, 1), pd.Series(x).ffill())


@pytest.mark.parametrize("span", [9, 50])
def test_exponential_mean_equals_its_recurrence(span):
    x = gappy(3000)
    x[500:2500] = np.nan  # a gap in which all older weights fade
    want = ewma_column_reference([None if np.isnan(v) else v for v in x], span)
    np.testing.assert_allclose(rolling.exponential_mean(x, span), np.array(want, float), rtol=1e-9, atol=1e-9)


def test_a_series_is_passed_over_once_for_all_indicators(spark):
    plan = per_ticker_features(bars_df(spark, ("A", [1, 2, 3])))._jdf.queryExecution().optimizedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Window" not in plan

"""Spec-driven cross-market features against plain pandas, for any ticker name."""
import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException

from marketspark.operators.cross_market import cross_features, CrossSpec
from marketspark.operators.pair_features import pair_features
from marketspark.schemas import CROSS_SPECS
from tests.helpers import bars_df

SPECS = [("corr 5", "corr", "BRK.B", "a`b c", 5, None, True), ("corr 60", "corr", "BRK.B", "X", 60, None, True),
         ("corr none", "corr", "BRK.B", "flat", 5, None, True), ("spread", "spread", "X", "BRK.B", None, None, True),
         ("ratio", "ratio", "X", "zero", None, None, True), ("high", "flag", "X", None, None, 1.0, True),
         ("change", "change", "a`b c", None, None, None, True), ("absent", "spread", "X", "not there", None, None, True),
         ("off", "spread", "X", "X", None, None, False)]


@pytest.fixture(scope="module")
def closes():
    """Made-up closes with gaps, late starts and infinities."""
    rng = np.random.default_rng(8)
    out = {t: [None if rng.random() < 0.3 else float(x) for x in rng.normal(1, 1, 150)] for t in ("BRK.B", "a`b c", "X")}
    out["X"][:20] = [None] * 20
    out["X"][40] = float("inf")
    return out | {"flat": [2.0] * 150, "zero": [0.0] * 150}


def expected(closes):
    wide = pd.DataFrame(closes).replace(np.inf, np.nan).astype(float).ffill()
    wide["not there"] = np.nan
    out = {}
    for name, kind, left, right, window, threshold, enabled in SPECS:
        a, b = wide[left], wide.get(right)
        out[name] = {"corr": lambda: a.rolling(window).corr(b), "spread": lambda: a - b, "ratio": lambda: a / b,
                     "flag": lambda: (a > threshold).astype(float), "change": lambda: a / a.shift() - 1}[kind]()
    return pd.DataFrame(out).drop(columns="off").replace([np.inf, -np.inf], np.nan)


@pytest.mark.parametrize("block", [7, 512])
def test_features_equal_pandas(spark, closes, block):
    found = pair_features(bars_df(spark, *closes.items()), spark.createDataFrame(SPECS, CROSS_SPECS), block).toPandas()
    wide = found.pivot(index="Date", columns="feature", values="value").sort_index()
    want = expected(closes)
    assert sorted(wide.columns) == sorted(want.columns) and len(found) == 150 * len(want.columns)
    for name in want:
        assert np.allclose(wide[name].to_numpy(float), want[name].to_numpy(), atol=1e-9, equal_nan=True), name


def test_wide_features_take_any_ticker_name(spark, closes):
    specs = [CrossSpec("a", "corr", "BRK.B", "a`b c", 5), CrossSpec("b", "change", "BRK.B")]
    found = cross_features(bars_df(spark, *closes.items()), specs).toPandas().sort_values("Date")
    assert np.allclose(found["a"].to_numpy(float), expected(closes)["corr 5"].to_numpy(), atol=1e-9, equal_nan=True)


def test_a_thousand_specifications_run_in_one_plan(spark):
    bars = bars_df(spark, ("A", [1.0, 2.0, 4.0]), ("B", [3.0, 1.0, 2.0]))
    many = spark.range(1000).selectExpr("concat('f', id) AS feature", "'corr' AS kind", "'A' AS left_ticker", "'B' AS right_ticker",
                                        "int(2 + id % 2) AS window_rows", "double(NULL) AS threshold", "true AS enabled")
    found = pair_features(bars, many).groupBy("feature").count().collect()
    assert len(found) == 1000 and {r["count"] for r in found} == {3}


def test_odd_inputs(spark):
    specs = spark.createDataFrame(SPECS, CROSS_SPECS)
    assert pair_features(bars_df(spark, ("X", [None])), specs).count() == 0
    assert pair_features(bars_df(spark, ("X", [1.0])), specs.limit(0)).count() == 0
    with pytest.raises(PySparkException, match="unknown kind"):
        pair_features(bars_df(spark, ("X", [1.0])), spark.createDataFrame([("f", "sum", "X", "X", 1, 1.0, True)], CROSS_SPECS)).collect()

"""Factor exposures against NumPy's least squares."""
import numpy as np
import pandas as pd

from marketspark.operators.exposures import factor_exposures
from marketspark.operators.history import adjust_for_actions
from marketspark.plans import history_jobs
from tests.helpers import bars_df

FACTORS = {"a": "A", "b": "B.1"}


def test_fits_equal_least_squares(spark):
    """Made-up factors, one stock that follows them with gaps, one constant stock and one short one."""
    rng = np.random.default_rng(4)
    a, b = (100 * np.exp(rng.normal(0, 0.02, 500).cumsum()) for _ in range(2))
    a[rng.random(500) < 0.1] = np.nan
    bars = bars_df(spark, ("A", [None if np.isnan(x) else float(x) for x in a]), ("B.1", b.tolist()))
    dates = pd.date_range("2024-01-01", periods=500).date
    levels = pd.DataFrame({"a": a, "b": b}).ffill()
    rows = np.sort(rng.choice(500, 400, replace=False))
    change = levels.iloc[rows].pct_change(fill_method=None)
    follows = 0.001 + 0.7 * change["a"] - 0.2 * change["b"] + rng.normal(0, 0.001, 400)
    data = [("S", dates[i], None if np.isnan(r) else float(r)) for i, r in zip(rows, follows)]
    data += [("flat", d, 0.0) for d in dates] + [("short", d, float(i % 3)) for i, d in enumerate(dates[:50])]
    found = factor_exposures(spark.createDataFrame(data, "Ticker string, Date date, return double"), bars, FACTORS) \
        .toPandas().set_index(["Ticker", "year"])
    frame = change.assign(r=follows, year=[dates[i].year for i in rows]).dropna()
    for year, own in frame.groupby("year"):
        x = np.column_stack([np.ones(len(own)), own["a"], own["b"]])
        fit, residual = np.linalg.lstsq(x, own["r"], rcond=None)[:2]
        got = found.loc["S", year]
        assert got["rows"] == len(own) and np.allclose(got[["alpha", "beta_a", "beta_b"]].to_numpy(float), fit)
        assert np.isclose(got["r_squared"], 1 - residual[0] / ((own["r"] - own["r"].mean()) ** 2).sum())
    assert found.loc["flat"]["alpha"].isna().all() and found.loc["short"]["alpha"].isna().all() and len(found) == 5
    twice = factor_exposures(spark.createDataFrame(data, "Ticker string, Date date, return double"), bars, {"a": "B.1", "b": "B.1"})
    assert twice.where("alpha IS NOT NULL").count() == 0


def test_job_covers_the_equities(spark, sf0001):
    found = history_jobs.factor_exposures(spark, sf0001).toPandas()
    assert len(found) and found["Ticker"].str.startswith("E").all() and found["r_squared"].dropna().between(0, 1).all()


def test_corrections_of_a_series_take_one_pass(spark):
    """Frames that end at the last row are summed anew for every row, so a series would cost the square of its length."""
    bars = bars_df(spark, ("A", [8.0, 9.0]))
    actions = spark.createDataFrame([], "ticker string, ex_date date, kind string, amount double, ratio double")
    plan = adjust_for_actions(bars, actions)._jdf.queryExecution().optimizedPlan().toString()
    assert "unboundedpreceding$" in plan and "unboundedfollowing$" not in plan

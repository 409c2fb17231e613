"""Drift, staleness and look-ahead checks against plain pandas."""
import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest

from marketspark.operators import regimes
from marketspark.operators.cross_market import known_at_close
from marketspark.operators.drift import feature_drift
from marketspark.plans import cross_jobs, regime_jobs
from marketspark.schemas import INSTRUMENTS, REGIME_MODELS
from marketspark.sources.tables import read_models

NAMES = ["volatility_30d", "x"]


def model(key, ticker, through, means=(0.0, 3.0)):
    """A made-up two-state model of one feature."""
    return (key, ticker, through, 2, ["x"], [0.0], [1.0], [0.5, 0.5], [[0.9, 0.1], [0.1, 0.9]], [[m] for m in means],
            [[[1.0]], [[1.0]]], [0, 1])


@pytest.fixture(scope="module")
def obs(spark):
    """Made-up rows: ticker A moves far away after a year, B stays."""
    rng = np.random.default_rng(5)
    rows = [(t, dt.date(2020, 1, 1) + dt.timedelta(days=i), 1.0, round(float(rng.normal(12 if t == "A" and i > 365 else 0)), 1))
            for t in "AB" for i in range(500)]
    return spark.createDataFrame(rows, "Ticker string, Date date, volatility_30d double, x double").persist()


def test_only_the_model_of_the_changed_series_is_stale(spark, obs):
    through = dt.date(2020, 12, 31)
    models = spark.createDataFrame([model("a", "A", through), model("b", "B", through), model("early", "B", dt.date(2019, 1, 1)),
                                    model("late", "B", dt.date(2021, 5, 1)), model("none", "C", through)], REGIME_MODELS)
    found = {r["model_key"]: r for r in regimes.stale_models(obs, models).collect()}
    assert {k: r["stale"] for k, r in found.items()} == {"a": True, "b": False, "early": None, "late": None, "none": None}
    assert (found["a"]["training_rows"], found["a"]["recent_rows"], found["none"]["recent_rows"]) == (366, 134, 0)
    scores = {r["model_key"]: r["log_likelihood"] for r in regimes.score_models(obs, models).collect()}
    b = found["b"]
    assert np.isclose(b["training_rows"] * b["training_per_row"] + b["recent_rows"] * b["recent_per_row"], scores["b"])


def test_drift_equals_the_two_sample_distance(spark, obs):
    through = dt.date(2020, 12, 31)
    models = spark.createDataFrame([model("a", "A", through), model("b", "B", through), model("early", "B", dt.date(2019, 1, 1))], REGIME_MODELS)
    found = feature_drift(obs, models, NAMES).toPandas().set_index(["model_key", "month"])
    data = obs.toPandas()
    data["Date"] = pd.to_datetime(data["Date"])
    for key, ticker in (("a", "A"), ("b", "B")):
        own = data[data["Ticker"] == ticker]
        trained = own.loc[own["Date"] <= "2020-12-31", "x"].to_numpy()
        later = own[own["Date"] > "2020-12-31"]
        for month, rows in later.groupby(later["Date"].dt.to_period("M")):
            x, r = rows["x"].to_numpy(), found.loc[key, month.start_time.date()]
            points = np.concatenate([trained, x])
            distance = max(abs((x <= v).mean() - (trained <= v).mean()) for v in points)
            assert np.isclose(r["distance"], distance) and (r["rows"], r["training_rows"]) == (len(x), 366)
            assert np.isclose(r["shift"], (x.mean() - trained.mean()) / trained.std())
    early = found.loc["early"]
    assert len(early) == 17 and early["distance"].isna().all() and early["shift"].isna().all() and (early["training_rows"] == 0).all()


def test_no_bar_sees_a_later_close(spark):
    day = lambda n: dt.date(2024, 1, n)
    bars = spark.createDataFrame([(t, day(n)) for t in ("us", "jp", "unknown") for n in (1, 2, 5, 9)], "Ticker string, Date date")
    market = spark.createDataFrame([(day(2), 1.0), (day(4), None), (day(5), 3.0)], "Date date, f double")
    registry = spark.createDataFrame([(t, t, t, "equity", "USD", c, None, None, True) for t, c in (("us", "US"), ("jp", "JP"))], INSTRUMENTS)
    found = {(r["Ticker"], r["Date"].day): (r["market_date"] and r["market_date"].day, r["f"])
             for r in known_at_close(bars, market, registry).collect()}
    early = {1: (None, None), 2: (None, None), 5: (4, None), 9: (5, 3.0)}
    assert found == {("us", 1): (None, None), ("us", 2): (2, 1.0), ("us", 5): (5, 3.0), ("us", 9): (5, 3.0),
                     **{(t, n): v for t in ("jp", "unknown") for n, v in early.items()}}


def test_jobs_cover_every_model_and_bar(spark, sf0001):
    keys = {r["model_key"] for r in read_models(spark, sf0001).collect()}
    stale = regime_jobs.stale_models(spark, sf0001).toPandas()
    assert set(stale["model_key"]) == keys
    drift = regime_jobs.feature_drift(spark, sf0001).toPandas()
    assert drift["distance"].dropna().between(0, 1).all() and not drift.duplicated(["model_key", "feature", "month"]).any()
    known = cross_jobs.market_known_at_close(spark, sf0001).toPandas()
    assert len(known) == len(pd.read_parquet(os.path.join(sf0001, "stored_bars.parquet")))

"""Models fitted and decoded by date block equal those of one task over the whole series."""
import datetime as dt

import numpy as np
import pytest

from marketspark.operators import hmm, regimes
from marketspark.operators.series_blocks import decode_blocks, fit_series, pack_blocks
from marketspark.plans import regime_jobs
from marketspark.schemas import MODEL_FEATURES
from marketspark.sources.tables import read_bars, read_models

NAMES = ["volatility_30d", "x"]


@pytest.fixture(scope="module")
def series(spark):
    """A made-up series that changes between a calm and a wild state, with gaps in its dates."""
    rng = np.random.default_rng(3)
    rows, wild = [], False
    for i in range(420):
        wild = wild ^ (rng.random() < 0.05)
        day = dt.date(2015, 1, 1) + dt.timedelta(days=3 * i + (400 if i > 300 else 0))
        rows.append(("T", day, float(rng.normal(3 if wild else 1, 0.4)), float(rng.normal(0, 2 if wild else 0.5))))
    return spark.createDataFrame(rows, "Ticker string, Date date, volatility_30d double, x double").coalesce(1)


@pytest.mark.parametrize("block_days", [200, 100_000])
def test_block_fit_reaches_the_keyed_likelihood(spark, series, block_days):
    keyed = regimes.fit_models(series, 3, 12, NAMES).collect()[0]
    blocks = fit_series(series, NAMES, 3, 12, block_days).collect()[0]
    for field in ("model_key", "ticker", "trained_through", "features", "state_rank"):
        assert blocks[field] == keyed[field]
    for field in ("center", "scale", "start_prob", "transition", "means", "covariances"):
        assert np.allclose(np.array(blocks[field]), np.array(keyed[field]), atol=1e-6)
    z = (series.orderBy("Date").select(*NAMES).toPandas().to_numpy() - keyed["center"]) / np.array(keyed["scale"])
    score = [hmm.log_likelihood(regimes._model_from_row(m)[0], z) for m in (keyed, blocks)]
    assert abs(score[0] - score[1]) < 1e-6


def test_a_series_without_rows_gets_no_model(series):
    assert fit_series(series.limit(0), NAMES, 3, 5).count() == 0


@pytest.mark.parametrize("block_days", [150, 3_653])
def test_block_paths_equal_the_keyed_ones_for_every_stored_model(spark, sf001, block_days):
    models = read_models(spark, sf001)
    obs = regime_jobs.observations(read_bars(spark, sf001), models.selectExpr("ticker AS Ticker").distinct()).persist()
    keyed = sorted(map(tuple, regimes.decode_states(obs, models).collect()))
    blocks = decode_blocks(pack_blocks(obs, MODEL_FEATURES[::-1], block_days), models)
    assert sorted(map(tuple, blocks.collect())) == keyed and keyed
    obs.unpersist()


def test_long_series_take_the_block_way(spark, sf0001, monkeypatch):
    short = regime_jobs.attach_regimes(spark, sf0001).collect()
    monkeypatch.setattr(regime_jobs, "LONG_SERIES", 100)
    assert sorted(regime_jobs.attach_regimes(spark, sf0001).collect()) == sorted(short)

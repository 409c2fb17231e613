"""Results of the daily run, forward regimes and per-ticker fits, each against another way to get them."""
import numpy as np
import pandas as pd

from marketspark.operators import hmm, regimes
from marketspark.plans import regime_jobs
from marketspark.plans.ingest_jobs import refreshed_bars
from marketspark.schemas import MODEL_FEATURES
from marketspark.sources.tables import read_bars
from tests.compare import frames_match


def test_regime_targets_look_the_stated_rows_ahead(spark, sf0001):
    now = regime_jobs.attach_regimes(spark, sf0001).toPandas().sort_values(["Ticker", "Date"])
    for rows in (5, 10):
        now[f"target_regime_{rows}d"] = now.groupby("Ticker")["regime"].shift(-rows)
    found = regime_jobs.regime_targets(spark, sf0001).toPandas()
    assert found["target_regime_5d"].notna().any()
    assert frames_match(found, now.drop(columns="regime"), ["Ticker", "Date"]) == []


def test_fits_by_ticker_beat_their_start_and_rank_calm_states_first(spark, sf001):
    obs = regime_jobs.observations(read_bars(spark, sf001)).toPandas()
    rows = obs.groupby("Ticker").size()
    models = {m["ticker"]: m for m in regime_jobs.fit_regime_models_by_ticker(spark, sf001).collect()}
    assert set(models) <= set(rows[rows >= regimes.MIN_ROWS_PER_TICKER].index) and len(models) > 3
    for ticker, row in list(models.items())[:4]:
        own = obs[obs["Ticker"] == ticker].sort_values("Date")
        model, center, scale, names = regimes._model_from_row(row)
        x, volatility = own[MODEL_FEATURES].to_numpy(float), own["volatility_30d"].to_numpy(float)
        assert np.allclose(center, x.mean(axis=0)) and names == MODEL_FEATURES
        z = (x - center) / scale
        start = hmm.counted_model(z, hmm.quantile_states(volatility, 5), 5)
        assert hmm.log_likelihood(model, z) >= hmm.log_likelihood(start, z) - 1e-6
        means = pd.Series(volatility).groupby(hmm.viterbi(model, z)).mean().sort_values()
        assert [row["state_rank"][s] for s in means.index] == list(range(len(means)))

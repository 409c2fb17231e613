"""Regime jobs against straightforward NumPy/pandas versions on the sample data.

Each stored model is decoded and scored here a second way: a log-space
Viterbi with inverse covariances and a log-sum-exp forward pass, written
independently of the library kernels. Profiles, ranks, regimes, episodes,
transition counts and per-regime returns are then recomputed with pandas
from those paths.
"""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from marketspark.operators import regimes as R
from marketspark.operators.model_checks import validate_models
from marketspark.plans import cross_jobs, feature_jobs, regime_jobs
from marketspark.plans.features import build_features
from marketspark.schemas import MODEL_FEATURES, REGIME_MODELS
from marketspark.sources.tables import read_bars, read_models
from tests.compare import frames_match


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def models_pdf(base):
    return pd.read_parquet(os.path.join(base, "regime_models.parquet"))


@pytest.fixture(scope="module")
def obs_pdf(spark, base, models_pdf):
    bars = read_bars(spark, base)
    tickers = spark.createDataFrame([(t,) for t in models_pdf["ticker"].unique()], "Ticker string")
    return regime_jobs.observations(bars, tickers).toPandas().sort_values(["Ticker", "Date"])


def _params(row):
    start = np.asarray(row["start_prob"], float)
    trans = np.array([list(r) for r in row["transition"]], float)
    means = np.array([list(r) for r in row["means"]], float)
    covs = np.array([[list(r) for r in m] for m in row["covariances"]], float)
    return start, trans, means, covs


def _z(obs, row):
    x = obs[list(row["features"])].to_numpy(float)
    return (x - np.asarray(row["center"], float)) / np.asarray(row["scale"], float)


def _log_emissions(z, means, covs):
    d = z.shape[1]
    out = np.empty((len(z), len(means)))
    for k, (mu, cov) in enumerate(zip(means, covs)):
        diff = z - mu
        _, logdet = np.linalg.slogdet(cov)
        maha = np.einsum("ti,ij,tj->t", diff, np.linalg.inv(cov), diff)
        out[:, k] = -0.5 * (d * np.log(2 * np.pi) + logdet + maha)
    return out


def _best_path(start, trans, log_b):
    log_a = np.log(trans)
    score = np.log(start) + log_b[0]
    back = []
    for t in range(1, len(log_b)):
        cand = score[:, None] + log_a
        back.append(cand.argmax(axis=0))
        score = cand.max(axis=0) + log_b[t]
    path = [int(score.argmax())]
    for ptr in reversed(back):
        path.append(int(ptr[path[-1]]))
    return np.array(path[::-1])


def _path_score(start, trans, log_b, path):
    steps = np.log(trans)[path[:-1], path[1:]].sum()
    return np.log(start[path[0]]) + steps + log_b[np.arange(len(path)), path].sum()


def _log_likelihood(start, trans, log_b):
    log_a = np.log(trans)
    alpha = np.log(start) + log_b[0]
    for t in range(1, len(log_b)):
        alpha = np.logaddexp.reduce(alpha[:, None] + log_a, axis=0) + log_b[t]
    return float(np.logaddexp.reduce(alpha))


@pytest.fixture(scope="module")
def expected_regimes(models_pdf, obs_pdf):
    """model_key, Date, state, regime and volatility_30d by dynamic programming."""
    frames = []
    for _, row in models_pdf.iterrows():
        obs = obs_pdf[obs_pdf["Ticker"] == row["ticker"]]
        if obs.empty:
            continue
        start, trans, means, covs = _params(row)
        path = _best_path(start, trans, _log_emissions(_z(obs, row), means, covs))
        ranks = list(row["state_rank"])
        frames.append(pd.DataFrame({
            "model_key": row["model_key"], "Date": obs["Date"].to_numpy(), "state": path,
            "regime": [None if ranks[s] is None or pd.isna(ranks[s]) else int(ranks[s])
                       for s in path],
            "volatility_30d": obs["volatility_30d"].to_numpy()}))
    return pd.concat(frames, ignore_index=True)


def test_decoded_paths_are_best_paths(spark, base, models_pdf, obs_pdf, expected_regimes):
    got = regime_jobs.decode_states(spark, base).toPandas()
    assert len(got) == len(expected_regimes)
    for _, row in models_pdf.iterrows():
        obs = obs_pdf[obs_pdf["Ticker"] == row["ticker"]]
        mine = got[got["model_key"] == row["model_key"]].sort_values("Date")
        want = expected_regimes[expected_regimes["model_key"] == row["model_key"]]
        assert mine["Date"].astype(str).tolist() == want["Date"].astype(str).tolist()
        start, trans, means, covs = _params(row)
        log_b = _log_emissions(_z(obs, row), means, covs)
        best = _path_score(start, trans, log_b, want["state"].to_numpy())
        assert _path_score(start, trans, log_b, mine["state"].to_numpy()) == \
            pytest.approx(best, rel=1e-9, abs=1e-6)


def test_profile_ranks_and_relabel(spark, base, expected_regimes):
    want = (expected_regimes.groupby(["model_key", "state"])
            .agg(rows=("Date", "size"), mean_volatility=("volatility_30d", "mean")).reset_index())
    got = regime_jobs.state_profile(spark, base).toPandas()
    assert frames_match(got, want, ["model_key", "state"]) == []
    want["rank"] = (want.sort_values(["mean_volatility", "state"])
                    .groupby("model_key").cumcount())
    ranks = regime_jobs.rank_states(spark, base).toPandas()
    assert frames_match(ranks, want[["model_key", "state", "rank"]], ["model_key", "state"]) == []
    relabelled = regime_jobs.relabel_states(spark, base).toPandas()
    assert frames_match(relabelled, expected_regimes[["model_key", "Date", "state", "regime"]],
                        ["model_key", "Date"]) == []


def test_log_likelihood_sums_all_paths(spark, base, models_pdf, obs_pdf):
    got = regime_jobs.regime_model_log_likelihood(spark, base).toPandas().set_index("model_key")
    for _, row in models_pdf.iterrows():
        obs = obs_pdf[obs_pdf["Ticker"] == row["ticker"]]
        if obs.empty:
            assert got.loc[row["model_key"], "rows"] == 0
            continue
        start, trans, means, covs = _params(row)
        ll = _log_likelihood(start, trans, _log_emissions(_z(obs, row), means, covs))
        assert got.loc[row["model_key"], "rows"] == len(obs)
        assert got.loc[row["model_key"], "log_likelihood"] == pytest.approx(ll, rel=1e-9)
        assert got.loc[row["model_key"], "per_row"] == pytest.approx(ll / len(obs), rel=1e-9)


def _runs(df):
    rows = []
    for key, g in df.sort_values("Date").groupby("model_key"):
        current = None
        for date, regime in zip(g["Date"], g["regime"]):
            if current is not None and (current[3] == regime or
                                        (pd.isna(current[3]) and pd.isna(regime))):
                current[1], current[2] = date, current[2] + 1
            else:
                if current is not None:
                    rows.append((key, *current))
                current = [date, date, 1, regime]
        rows.append((key, *current))
    return pd.DataFrame(rows, columns=["model_key", "start_date", "end_date", "rows", "regime"])


def test_episodes_and_transitions(spark, base, expected_regimes):
    got = regime_jobs.regime_episodes(spark, base).toPandas()
    assert frames_match(got, _runs(expected_regimes), ["model_key", "start_date"]) == []
    pairs = []
    for key, g in expected_regimes.sort_values("Date").groupby("model_key"):
        r = g["regime"].tolist()
        pairs += [(key, a, b) for a, b in zip(r[:-1], r[1:])]
    want = (pd.DataFrame(pairs, columns=["model_key", "from_regime", "to_regime"])
            .astype({"from_regime": "Int64", "to_regime": "Int64"})
            .groupby(["model_key", "from_regime", "to_regime"], dropna=False)
            .size().rename("transitions").reset_index())
    got = regime_jobs.regime_transition_counts(spark, base).toPandas()
    for df in (got, want):
        for c in ("from_regime", "to_regime"):
            df[c] = df[c].astype("Int64").astype(str)
    assert frames_match(got, want, ["model_key", "from_regime", "to_regime"]) == []


def _anchor_regime(models_pdf, expected_regimes):
    anchor = (models_pdf[models_pdf["ticker"] == R.ANCHOR]
              .sort_values(["trained_through", "model_key"]).iloc[-1]["model_key"])
    rows = expected_regimes[expected_regimes["model_key"] == anchor]
    return dict(zip(rows["Date"].astype(str), rows["regime"]))


def test_attached_regimes_and_conditional_returns(spark, base, models_pdf, expected_regimes):
    by_date = _anchor_regime(models_pdf, expected_regimes)
    bars = pd.read_parquet(os.path.join(base, "stored_bars.parquet"))
    got = regime_jobs.attach_regimes(spark, base).toPandas()
    assert len(got) == len(bars)
    want = bars[["Ticker", "Date"]].copy()
    want["regime"] = [by_date.get(str(d)) for d in want["Date"]]
    assert frames_match(got, want, ["Ticker", "Date"]) == []

    fwd = feature_jobs.forward_returns(spark, base).toPandas()
    labels = feature_jobs.direction_labels(spark, base).toPandas()
    rows = fwd.merge(labels, on=["Ticker", "Date"])
    rows["regime"] = [by_date.get(str(d)) for d in rows["Date"]]
    rows = rows[rows["regime"].notna()]
    want = rows.groupby(["Ticker", "regime"]).agg(
        rows=("Date", "size"), mean_evolution_5d=("evolution_5d", "mean"),
        mean_evolution_21d=("evolution_21d", "mean"),
        up_share_21d=("target_21d", "mean")).reset_index()
    want["regime"] = want["regime"].astype(int)
    got = regime_jobs.regime_conditional_returns(spark, base).toPandas()
    assert frames_match(got, want, ["Ticker", "regime"]) == []


def test_regime_table_keeps_every_bar_with_anchor_regime(spark, base, models_pdf,
                                                         expected_regimes):
    by_date = _anchor_regime(models_pdf, expected_regimes)
    bars = pd.read_parquet(os.path.join(base, "stored_bars.parquet"))
    got = regime_jobs.label_regime_table(spark, base).toPandas()
    want = bars[["Ticker", "Date", "Close"]].copy()
    want["regime"] = [by_date.get(str(d)) for d in want["Date"]]
    assert len(got) == len(bars)
    assert frames_match(got, want, ["Ticker", "Date"]) == []


def test_scaler_and_standardised_rows(spark, base, models_pdf, obs_pdf):
    spx = obs_pdf[obs_pdf["Ticker"] == R.ANCHOR]
    got = regime_jobs.fit_scaler(spark, base).toPandas().set_index("feature")
    for i, name in enumerate(MODEL_FEATURES):
        values = spx[name].to_numpy(float)
        scale = values.std(ddof=0)
        assert got.loc[name, "position"] == i
        assert got.loc[name, "center"] == pytest.approx(values.mean(), rel=1e-9, abs=1e-12)
        assert got.loc[name, "scale"] == pytest.approx(scale if scale > 0 else 1.0, rel=1e-9)

    z = regime_jobs.standardize_observations(spark, base).toPandas()
    for _, row in models_pdf.iterrows():
        obs = obs_pdf[obs_pdf["Ticker"] == row["ticker"]]
        mine = z[z["model_key"] == row["model_key"]].sort_values("Date")
        assert len(mine) == len(obs)
        assert np.allclose(np.stack(mine["z"].to_numpy()), _z(obs, row), rtol=1e-12, atol=1e-12)


def test_model_table_round_trip(spark, base):
    want = read_models(spark, base)
    got = regime_jobs.model_store_roundtrip(spark, base)
    assert got.schema == want.schema
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _model(key, **changes):
    k, d = 2, 2
    row = {"model_key": key, "ticker": "X", "trained_through": None, "n_states": k,
           "features": ["a", "b"], "center": [0.0] * d, "scale": [1.0] * d,
           "start_prob": [0.5, 0.5], "transition": [[0.9, 0.1], [0.2, 0.8]],
           "means": [[0.0, 0.0], [1.0, 1.0]],
           "covariances": [[[1.0, 0.0], [0.0, 1.0]], [[2.0, 0.5], [0.5, 1.0]]],
           "state_rank": [1, 0]}
    row.update(changes)
    return row


def test_model_checks_in_order(spark):
    rows = [
        _model("good"),
        _model("unvisited", state_rank=[0, None]),
        _model("short_center", center=[0.0]),
        _model("zero_scale", scale=[1.0, 0.0]),
        _model("row_sum", transition=[[0.9, 0.2], [0.2, 0.8]]),
        _model("negative", start_prob=[1.5, -0.5]),
        _model("asymmetric", covariances=[[[1.0, 0.1], [0.0, 1.0]], [[1.0, 0.0], [0.0, 1.0]]]),
        _model("indefinite", covariances=[[[1.0, 2.0], [2.0, 1.0]], [[1.0, 0.0], [0.0, 1.0]]]),
        _model("rank_gap", state_rank=[0, 2]),
        _model("rank_size", state_rank=[0]),
    ]
    got = {r["model_key"]: (r["ok"], r["problem"]) for r in
           validate_models(spark.createDataFrame(rows, REGIME_MODELS)).collect()}
    assert got == {
        "good": (True, None), "unvisited": (True, None), "short_center": (False, "shape"),
        "zero_scale": (False, "scale"), "row_sum": (False, "probability"),
        "negative": (False, "probability"), "asymmetric": (False, "covariance"),
        "indefinite": (False, "covariance"), "rank_gap": (False, "rank"),
        "rank_size": (False, "rank"),
    }


def test_fitted_anchor_model_is_consistent(spark, base):
    models = regime_jobs.fit_regime_model(spark, base)
    assert models.count() == 1
    assert validate_models(models).where(~F.col("ok")).count() == 0
    # the stored ranking is the ranking its own training rows decode to
    bars = read_bars(spark, base)
    obs = regime_jobs.observations(bars, ticker=R.ANCHOR)
    ranks = R.rank_states(R.state_profile(R.decode_states(obs, models))).toPandas()
    stored = models.first()["state_rank"]
    assert {int(r.state): int(r.rank) for r in ranks.itertuples()} == \
        {s: r for s, r in enumerate(stored) if r is not None}


def test_latest_snapshot_and_date_range(spark, base):
    feats = build_features(read_bars(spark, base))
    full = feats.toPandas()
    latest = full.sort_values("Date").groupby("Ticker").tail(1)
    cols = ["Ticker", "Date", "Close", "return", "return_21d", "volatility_30d",
            "sma_50", "sma_200", "rsi"]
    got = feature_jobs.latest_bar_snapshot(spark, base).toPandas()
    assert frames_match(got, latest[cols], ["Ticker"]) == []

    ranged = feature_jobs.features_for_date_range(spark, base, "2023-03-01", "2023-06-30")
    want = feats.where(F.col("Date").between(F.lit("2023-03-01").cast("date"),
                                             F.lit("2023-06-30").cast("date")))
    assert ranged.count() == want.count() > 0
    assert ranged.exceptAll(want).count() == 0 and want.exceptAll(ranged).count() == 0


def test_default_specs_equal_wide_cross_features(spark, base):
    long = cross_jobs.cross_features_from_specs(spark, base).toPandas()
    specs = pd.read_parquet(os.path.join(base, "cross_specs.parquet"))
    assert set(long["feature"]) == set(specs.loc[specs["enabled"], "feature"])
    wide = cross_jobs.cross_market_features(spark, base).toPandas()
    for name in set(wide.columns) & set(long["feature"]) - {"Date"}:
        want = wide[["Date", name]].rename(columns={name: "value"})
        want["value"] = want["value"].astype(float)
        got = long[long["feature"] == name][["Date", "value"]]
        assert frames_match(got, want, ["Date"]) == [], name

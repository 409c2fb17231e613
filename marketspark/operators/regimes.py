"""Regime models as Spark jobs: scaler, fit, decode, rank and relabel.

Observation rows (one per trading day of a series) are grouped per ticker
into one task with ``applyInPandas`` / ``cogroup``, where the NumPy kernels
of :mod:`marketspark.operators.hmm` fit or score them. Many series run in
parallel, one group each; a group holds one series, whose length is bounded by
the calendar. Models are rows of the model table (arrays of parameters), so
one job serves one anchor series or thousands of tickers.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.operators import hmm
from marketspark.schemas import MODEL_COLUMNS, MODEL_FEATURES, REGIME_MODELS

ANCHOR = "SP500"
N_STATES = 5
MAX_ITER = 100
MIN_ROWS_PER_TICKER = 250
RANK_BY = "volatility_30d"

DECODED = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("Ticker", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("state", T.IntegerType()),
    T.StructField(RANK_BY, T.DoubleType()),
])
FILTERED = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("probabilities", T.ArrayType(T.DoubleType())),
    T.StructField("state", T.IntegerType()),
])
EXPLAINED = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trained_through", T.DateType()),
    T.StructField("training_rows", T.LongType()),
    T.StructField("recent_rows", T.LongType()),
    T.StructField("training_per_row", T.DoubleType()),
    T.StructField("training_deviation", T.DoubleType()),
    T.StructField("recent_per_row", T.DoubleType()),
])
SCORED = T.StructType([
    T.StructField("model_key", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("log_likelihood", T.DoubleType()),
])


def model_input(features: DataFrame, ticker: str | None = None,
                names: list[str] = MODEL_FEATURES) -> DataFrame:
    """Complete observation rows: Ticker, Date, Close and the model features
    (vix_high as double); rows missing any of them are dropped."""
    df = features if ticker is None else features.where(F.col("Ticker") == ticker)
    cols = ["Close", *names]
    df = df.select("Ticker", "Date", *[F.col(c).cast("double").alias(c) for c in cols])
    return df.dropna(subset=cols)


def fit_scaler(obs: DataFrame, names: list[str] = MODEL_FEATURES, key: str = "Ticker") -> DataFrame:
    """Per key and feature: center = mean, scale = population standard deviation
    (1 for a feature constant over the input). One map-side combined aggregate."""
    aggs = []
    for n in names:
        aggs += [F.avg(n).alias(f"{n}__c"), F.stddev_pop(n).alias(f"{n}__s")]
    stats = obs.groupBy(key).agg(*aggs)
    rows = []
    for i, n in enumerate(names):
        c, s = F.col(f"{n}__c"), F.col(f"{n}__s")
        tiny = s <= F.lit(1e-12) * F.greatest(F.lit(1.0), F.abs(c))
        rows.append(F.struct(F.lit(n).alias("feature"), F.lit(i).alias("position"),
                             c.alias("center"), F.when(tiny, 1.0).otherwise(s).alias("scale")))
    return stats.select(key, F.explode(F.array(*rows)).alias("_f")).select(key, "_f.*")


def _feature_map(names: list[str]) -> Column:
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                             F.array(*[F.col(n) for n in names]))


def standardize(obs: DataFrame, models: DataFrame, names: list[str] = MODEL_FEATURES) -> DataFrame:
    """One row per model and observation row of its ticker: model_key, Date and
    z = (x - center) / scale in the model's feature order, with the stored
    training statistics."""
    m = models.select("model_key", F.col("ticker").alias("Ticker"), "features", "center", "scale")
    joined = obs.withColumn("_x", _feature_map(names)).join(m, "Ticker")
    z = F.transform("features", lambda f, i: F.try_divide(
        F.element_at(F.col("_x"), f) - F.col("center")[i], F.col("scale")[i]))
    return joined.select("model_key", "Date", z.alias("z"))


def anchor_model(models: DataFrame, ticker: str = ANCHOR) -> DataFrame:
    """The anchor's model: latest trained_through, then greatest model_key."""
    w = Window.partitionBy("ticker").orderBy(F.desc("trained_through"), F.desc("model_key"))
    return (models.where(F.col("ticker") == ticker)
            .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r"))


def _model_from_row(row) -> tuple[hmm.GaussianHMM, np.ndarray, np.ndarray, list[str]]:
    start = np.asarray(row["start_prob"], dtype=float)
    trans = np.array([list(r) for r in row["transition"]], dtype=float)
    means = np.array([list(r) for r in row["means"]], dtype=float)
    covs = np.array([[list(r) for r in m] for m in row["covariances"]], dtype=float)
    center = np.asarray(row["center"], dtype=float)
    scale = np.asarray(row["scale"], dtype=float)
    scale = np.where(scale == 0, 1.0, scale)  # a feature that was constant in training
    return hmm.GaussianHMM(start, trans, means, covs), center, scale, list(row["features"])


def _observations(obs_pdf: pd.DataFrame, names: list[str]) -> np.ndarray:
    return obs_pdf[names].to_numpy(dtype=float)


def _decode_group(key, obs_pdf: pd.DataFrame, models_pdf: pd.DataFrame) -> pd.DataFrame:
    obs_pdf = obs_pdf.sort_values("Date")
    out = []
    for _, row in models_pdf.iterrows():
        if obs_pdf.empty:
            continue
        model, center, scale, names = _model_from_row(row)
        z = (_observations(obs_pdf, names) - center) / scale
        path = hmm.viterbi(model, z)
        out.append(pd.DataFrame({
            "model_key": row["model_key"], "Ticker": obs_pdf["Ticker"].to_numpy(),
            "Date": obs_pdf["Date"].to_numpy(), "state": path.astype("int32"),
            RANK_BY: obs_pdf[RANK_BY].to_numpy(dtype=float)}))
    if not out:
        return pd.DataFrame({f.name: pd.Series(dtype=object) for f in DECODED.fields})
    return pd.concat(out, ignore_index=True)


def _score_group(key, obs_pdf: pd.DataFrame, models_pdf: pd.DataFrame) -> pd.DataFrame:
    obs_pdf = obs_pdf.sort_values("Date")
    out = []
    for _, row in models_pdf.iterrows():
        if obs_pdf.empty:
            out.append((row["model_key"], 0, None))
            continue
        model, center, scale, names = _model_from_row(row)
        z = (_observations(obs_pdf, names) - center) / scale
        ll = hmm.log_likelihood(model, z)
        out.append((row["model_key"], len(z), ll if np.isfinite(ll) else None))
    return pd.DataFrame(out, columns=["model_key", "rows", "log_likelihood"])


def series_partitions(spark) -> int:
    """Partition count for the per-series model jobs: at least twice the
    cluster's cores and at least ``spark.sql.shuffle.partitions``.

    Fits and decodes cost CPU, not bytes. Their input is small, so adaptive
    execution would coalesce its shuffle into a few tasks and run many series
    one after another; hash-partitioning the observations on Ticker into this
    many partitions up front keeps every core busy, and the group-by that
    runs the kernels reuses that partitioning.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * spark.sparkContext.defaultParallelism, shuffle)


def _cogroup(obs: DataFrame, models: DataFrame, fn, schema) -> DataFrame:
    """Run ``fn`` once per model, with the observations of its ticker (none if it has no rows)."""
    m = models.select(*MODEL_COLUMNS)
    owned = obs.join(m.select(F.col("model_key").alias("_model"), F.col("ticker").alias("Ticker")), "Ticker")
    parts = series_partitions(obs.sparkSession)
    return (owned.repartition(parts, "_model").groupBy("_model")
            .cogroup(m.repartition(parts, "model_key").groupBy("model_key")).applyInPandas(fn, schema=schema))


def decode_states(obs: DataFrame, models: DataFrame) -> DataFrame:
    """Viterbi path of every model over its ticker's standardised observations:
    model_key, Ticker, Date, state and the row's unscaled volatility_30d."""
    return _cogroup(obs, models, _decode_group, DECODED)


def score_models(obs: DataFrame, models: DataFrame) -> DataFrame:
    """Per model: input rows and log-likelihood of the whole sequence
    (rows 0 and NULL when its ticker has no input)."""
    scored = _cogroup(obs, models, _score_group, SCORED)
    return scored.select("model_key", "rows", "log_likelihood",
                         F.try_divide(F.col("log_likelihood"), F.col("rows")).alias("per_row"))


def _filter_group(key, obs_pdf: pd.DataFrame, models_pdf: pd.DataFrame) -> pd.DataFrame:
    obs_pdf = obs_pdf.sort_values("Date")
    if obs_pdf.empty:
        return pd.DataFrame({f.name: pd.Series(dtype=object) for f in FILTERED.fields})
    row = models_pdf.iloc[0]
    model, center, scale, names = _model_from_row(row)
    chances, _ = hmm.filtered(model, (_observations(obs_pdf, names) - center) / scale)
    return pd.DataFrame({"model_key": row["model_key"], "Date": obs_pdf["Date"].to_numpy(),
                         "probabilities": list(chances), "state": chances.argmax(axis=1).astype("int32")})


def filter_states(obs: DataFrame, models: DataFrame) -> DataFrame:
    """Per model and observation row: the probability of each state given the rows
    so far, the likeliest state (the lowest on a tie) and its stored rank."""
    return relabel(_cogroup(obs, models, _filter_group, FILTERED), models).select(
        "model_key", "Date", "probabilities", "state", "regime")


def _explain_group(key, obs_pdf: pd.DataFrame, models_pdf: pd.DataFrame) -> pd.DataFrame:
    obs_pdf, row = obs_pdf.sort_values("Date"), models_pdf.iloc[0]
    model, center, scale, names = _model_from_row(row)
    density = hmm.filtered(model, (_observations(obs_pdf, names) - center) / scale)[1] if len(obs_pdf) else np.empty(0)
    past = (pd.to_datetime(obs_pdf["Date"]) <= pd.Timestamp(row["trained_through"])).to_numpy(bool)
    training, recent = density[past], density[~past]
    return pd.DataFrame([(row["model_key"], row["ticker"], row["trained_through"], len(training), len(recent),
                          training.mean() if len(training) else None, training.std() if len(training) else None,
                          recent.mean() if len(recent) else None)], columns=EXPLAINED.fieldNames())


def stale_models(obs: DataFrame, models: DataFrame, deviations: float = 2.0, min_recent: int = 21) -> DataFrame:
    """How well each model explains its ticker's rows since its training, against the training rows.

    Every row is scored by its log density given the rows before it. A model is
    ``stale`` if the recent mean lies more than ``deviations`` standard deviations of
    the training rows below theirs; NULL without training rows or with fewer than
    ``min_recent`` later ones.
    """
    limit = F.col("training_per_row") - deviations * F.col("training_deviation")
    known = (F.col("training_rows") > 0) & (F.col("recent_rows") >= min_recent)
    return _cogroup(obs, models, _explain_group, EXPLAINED).withColumn("stale", F.when(known, F.col("recent_per_row") < limit))


def state_profile(decoded: DataFrame) -> DataFrame:
    """Per model and visited state: rows and mean unscaled volatility_30d."""
    return decoded.groupBy("model_key", "state").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(RANK_BY).alias("mean_volatility"))


def rank_states(profile: DataFrame) -> DataFrame:
    """Rank visited states by mean volatility (0 = calmest; ties by state)."""
    w = Window.partitionBy("model_key").orderBy("mean_volatility", "state")
    return profile.select("model_key", "state", (F.row_number().over(w) - 1).cast("int").alias("rank"))


def relabel(decoded: DataFrame, models: DataFrame) -> DataFrame:
    """regime = the model's stored state_rank at the decoded state (NULL if unranked)."""
    ranks = models.select("model_key", "state_rank")
    return decoded.join(ranks, "model_key").withColumn(
        "regime", F.try_element_at(F.col("state_rank"), F.col("state") + 1).cast("int")
    ).drop("state_rank")


def episodes(regimes: DataFrame) -> DataFrame:
    """Maximal runs of consecutive observation rows with the same regime (NULL
    regimes form runs of their own): model_key, start_date, end_date, rows, regime."""
    w = Window.partitionBy("model_key").orderBy("Date")
    starts = ~F.col("regime").eqNullSafe(F.lag("regime").over(w)) | F.lag("Date").over(w).isNull()
    runs = regimes.withColumn("_new", starts.cast("int")).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("model_key", "_run").agg(
        F.min("Date").alias("start_date"), F.max("Date").alias("end_date"),
        F.count(F.lit(1)).alias("rows"), F.first("regime").alias("regime"),
    ).drop("_run")


def transition_counts(regimes: DataFrame) -> DataFrame:
    """Counts of (previous regime, regime) over consecutive observation rows."""
    w = Window.partitionBy("model_key").orderBy("Date")
    pairs = regimes.select("model_key", F.lag("regime").over(w).alias("from_regime"),
                           F.col("regime").alias("to_regime"),
                           F.lag("Date").over(w).alias("_prev"))
    return (pairs.where(F.col("_prev").isNotNull())
            .groupBy("model_key", "from_regime", "to_regime")
            .agg(F.count(F.lit(1)).alias("transitions")))


def _fit_group(n_states: int, max_iter: int, names: list[str], min_rows: int):
    def fit_one(obs_pdf: pd.DataFrame) -> pd.DataFrame:
        obs_pdf = obs_pdf.sort_values("Date")
        if len(obs_pdf) < max(min_rows, n_states + 1):
            return pd.DataFrame({f.name: pd.Series(dtype=object) for f in REGIME_MODELS.fields})
        x = _observations(obs_pdf, names)
        center, scale = hmm.standardise(x)
        z = (x - center) / scale
        vol = obs_pdf[RANK_BY].to_numpy(dtype=float)
        init = hmm.counted_model(z, hmm.quantile_states(vol, n_states), n_states)
        model, _ = hmm.fit(z, init, max_iter)
        path = hmm.viterbi(model, z)
        ticker = str(obs_pdf["Ticker"].iloc[0])
        through = pd.Timestamp(obs_pdf["Date"].iloc[-1])
        return pd.DataFrame([{
            "model_key": f"hmm-{ticker}-{through:%Y%m%d}",
            "ticker": ticker,
            "trained_through": through.date(),
            "n_states": n_states,
            "features": list(names),
            "center": center.tolist(),
            "scale": scale.tolist(),
            "start_prob": model.start.tolist(),
            "transition": model.trans.tolist(),
            "means": model.means.tolist(),
            "covariances": model.covs.tolist(),
            "state_rank": hmm.rank_by(vol, path, n_states),
        }])
    return fit_one


def fit_models(obs: DataFrame, n_states: int = N_STATES, max_iter: int = MAX_ITER,
               names: list[str] = MODEL_FEATURES, min_rows: int = 1) -> DataFrame:
    """Fit one Gaussian HMM per ticker of ``obs`` (Baum-Welch from a
    volatility-quantile start), with its scaler and volatility ranking.

    Tickers with fewer than ``min_rows`` observation rows get no model.
    """
    return (obs.groupBy("Ticker")
            .applyInPandas(_fit_group(n_states, max_iter, list(names), min_rows),
                           schema=REGIME_MODELS))

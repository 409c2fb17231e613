"""Regime jobs: model input, scaling, fitting, decoding and regime labels.

Every job derives its observations from the stored bars through the feature
plan, so model input always matches the feature definitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.columns import series_window
from marketspark.operators import drift
from marketspark.operators import regimes as R
from marketspark.operators.cross_market import attach_by_date
from marketspark.operators.model_checks import validate_models
from marketspark.operators.series_blocks import decode_blocks, fit_series, pack_blocks
from marketspark.plans.features import build_features, market_by_date, write_table
from marketspark.plans.ingest_jobs import refreshed_bars
from marketspark.schemas import MODEL_FEATURES
from marketspark.session import run_dir
from marketspark.sources.model_store import load_models, save_models
from marketspark.sources.tables import read_bars, read_models


LONG_SERIES = 20_000  # rows from which one series is spread over several tasks, by date block


def is_long(bars: DataFrame, ticker: str) -> bool:
    return bars.where(F.col("Ticker") == ticker).count() > LONG_SERIES


def observations(bars: DataFrame, tickers: DataFrame | None = None,
                 ticker: str | None = None) -> DataFrame:
    """Model input rows of the given tickers (all when both are None),
    hash-partitioned on Ticker for the per-series kernels."""
    parts = R.series_partitions(bars.sparkSession)
    return R.model_input(build_features(bars, tickers=tickers, partitions=parts, ticker=ticker))


def _model_tickers(models: DataFrame) -> DataFrame:
    return models.select(F.col("ticker").alias("Ticker")).distinct()


def decoded(bars: DataFrame, models: DataFrame) -> DataFrame:
    return R.decode_states(observations(bars, _model_tickers(models)), models)


def regimes_of(bars: DataFrame, models: DataFrame) -> DataFrame:
    """model_key, Date, state and regime of every model's observation rows."""
    return R.relabel(decoded(bars, models), models)


def anchor_regimes(bars: DataFrame, models: DataFrame, anchor: str = R.ANCHOR) -> DataFrame:
    """Date and regime of the anchor model's observation rows."""
    model, obs = R.anchor_model(models, anchor), observations(bars, ticker=anchor)
    decoded_rows = decode_blocks(pack_blocks(obs, MODEL_FEATURES), model) if is_long(bars, anchor) \
        else R.decode_states(obs, model)
    return R.relabel(decoded_rows, model).select("Date", "regime")


def with_regime(df: DataFrame, bars: DataFrame, models: DataFrame,
                anchor: str = R.ANCHOR) -> DataFrame:
    """Attach the anchor regime of each row's exact date (NULL when the date is
    not in the anchor's observations). One row per date, broadcast after a size check."""
    return attach_by_date(df, anchor_regimes(bars, models, anchor))


def with_regime_from_features(df: DataFrame, features: DataFrame, models: DataFrame,
                              anchor: str = R.ANCHOR) -> DataFrame:
    """As :func:`with_regime`, taking the anchor's model input from ``features``
    instead of building it from bars: a stored feature table, or the anchor's rows alone."""
    model = R.anchor_model(models, anchor)
    obs = R.model_input(features, ticker=anchor)
    regimes = R.relabel(R.decode_states(obs, model), model).select("Date", "regime")
    return attach_by_date(df, regimes)


def _features_and_anchor(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feature table of all bars and that of the anchor, whose rows alone are read for it."""
    market = market_by_date(bars)
    return build_features(bars, market=market), build_features(bars, False, ticker=R.ANCHOR, market=market)


def require_anchor(models: DataFrame, anchor: str = R.ANCHOR) -> None:
    if models.where(F.col("ticker") == anchor).limit(1).count() == 0:
        raise ValueError(f"no stored regime model for the anchor series {anchor}")


# jobs over a data folder ---------------------------------------------------

def model_input(spark: SparkSession, base: str, ticker: str = R.ANCHOR) -> DataFrame:
    """One series' complete observation rows: Date, Close and the ten features."""
    obs = observations(read_bars(spark, base), ticker=ticker)
    return obs.select("Date", "Close", *MODEL_FEATURES)


def fit_scaler(spark: SparkSession, base: str, ticker: str = R.ANCHOR) -> DataFrame:
    """Training mean and population standard deviation of each model feature."""
    obs = observations(read_bars(spark, base), ticker=ticker)
    return R.fit_scaler(obs).select("feature", "position", "center", "scale")


def standardize_observations(spark: SparkSession, base: str) -> DataFrame:
    """Each stored model's observation rows standardised with its own statistics."""
    models = read_models(spark, base)
    obs = observations(read_bars(spark, base), _model_tickers(models))
    return R.standardize(obs, models)


def decode_states(spark: SparkSession, base: str) -> DataFrame:
    """Most likely state path of each stored model over its series."""
    return decoded(read_bars(spark, base), read_models(spark, base)).select(
        "model_key", "Date", "state")


def state_profile(spark: SparkSession, base: str) -> DataFrame:
    """Rows and mean unscaled 30-day volatility of each decoded state."""
    return R.state_profile(decoded(read_bars(spark, base), read_models(spark, base)))


def rank_states(spark: SparkSession, base: str) -> DataFrame:
    """Visited states of each model ranked by mean volatility (0 = calmest)."""
    profile = R.state_profile(decoded(read_bars(spark, base), read_models(spark, base)))
    return R.rank_states(profile)


def relabel_states(spark: SparkSession, base: str) -> DataFrame:
    """Decoded states replaced by the model's stored volatility rank."""
    return regimes_of(read_bars(spark, base), read_models(spark, base)).select(
        "model_key", "Date", "state", "regime")


def attach_regimes(spark: SparkSession, base: str) -> DataFrame:
    """Every stored bar with the anchor market regime of its exact date."""
    bars = read_bars(spark, base)
    models = read_models(spark, base)
    require_anchor(models)
    return with_regime(bars.select("Ticker", "Date"), bars, models).select(
        "Ticker", "Date", "regime")


def regime_targets(spark: SparkSession, base: str) -> DataFrame:
    """The anchor market regime 5 and 10 rows ahead of each bar, NULL where it is unknown."""
    ahead = [F.lead("regime", h).over(series_window()).alias(f"target_regime_{h}d") for h in (5, 10)]
    return attach_regimes(spark, base).select("Ticker", "Date", *ahead)


def label_regime_table(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the regime table (all feature columns plus regime) and return its
    Ticker, Date, Close and regime."""
    bars = read_bars(spark, base)
    models = read_models(spark, base)
    require_anchor(models)
    out = out or f"{run_dir(spark, 'regimes')}/regimes"
    feats, anchor = _features_and_anchor(bars)
    write_table(with_regime_from_features(feats, anchor, models), out)
    return spark.read.parquet(out).select("Ticker", "Date", "Close", "regime")


def _store(spark: SparkSession, models: DataFrame, name: str) -> DataFrame:
    """Store fitted models; those that fail a check are listed in a ``failed_checks`` table beside them."""
    work = run_dir(spark, name)
    save_models(models, f"{work}/regime_models")
    return passing_models(load_models(spark, f"{work}/regime_models"), f"{work}/failed_checks")


def passing_models(models: DataFrame, failures: str) -> DataFrame:
    """The models that pass all checks; the others' first failures are written to ``failures``."""
    validate_models(models).where(~F.col("ok")).write.parquet(failures)
    failed = models.sparkSession.read.parquet(failures).select("model_key")
    return models.join(failed, "model_key", "left_anti").select(*models.columns)


def fit_regime_model(spark: SparkSession, base: str, ticker: str = R.ANCHOR) -> DataFrame:
    """Fit, check and store the anchor series' five-state regime model.

    A long series is fitted block by block, with the same result as in one task.
    """
    bars = read_bars(spark, base)
    obs = observations(bars, ticker=ticker)
    fitted = fit_series(obs, MODEL_FEATURES, R.N_STATES, R.MAX_ITER) if is_long(bars, ticker) else R.fit_models(obs)
    models = _store(spark, fitted, "fit-anchor")
    if models.limit(1).count() == 0:
        raise RuntimeError(f"regime model fit for {ticker} produced no model")
    return models


def fit_regime_models_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """One checked regime model per ticker with at least 250 observation rows."""
    obs = observations(read_bars(spark, base))
    return _store(spark, R.fit_models(obs, min_rows=R.MIN_ROWS_PER_TICKER), "fit-by-ticker")


def validate_regime_models(spark: SparkSession, base: str) -> DataFrame:
    """First failing well-formedness check of every stored model."""
    return validate_models(read_models(spark, base))


def model_store_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Stored models written to a model table twice and read back unchanged."""
    path = f"{run_dir(spark, 'models')}/regime_models"
    models = read_models(spark, base)
    save_models(models, path)
    save_models(models, path)
    return load_models(spark, path)


def regime_model_log_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log-likelihood of each stored model on its own series' observations."""
    models = read_models(spark, base)
    obs = observations(read_bars(spark, base), _model_tickers(models))
    return R.score_models(obs, models)


def _refreshed_observations(spark: SparkSession, base: str, models: DataFrame) -> DataFrame:
    return observations(refreshed_bars(spark, base), _model_tickers(models))


def stale_models(spark: SparkSession, base: str) -> DataFrame:
    """Stored models against the bars since their training, landed ones included."""
    models = read_models(spark, base)
    return R.stale_models(_refreshed_observations(spark, base, models), models)


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per stored model, feature and month since its training: how far the feature has moved."""
    models = read_models(spark, base)
    return drift.feature_drift(_refreshed_observations(spark, base, models), models)


def regime_forward_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """State probabilities of each stored model per date, from observations up to that date."""
    models = read_models(spark, base)
    obs = observations(read_bars(spark, base), _model_tickers(models))
    return R.filter_states(obs, models)


def regime_episodes(spark: SparkSession, base: str) -> DataFrame:
    """Runs of consecutive observation rows in one regime, per stored model."""
    return R.episodes(regimes_of(read_bars(spark, base), read_models(spark, base)))


def regime_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of regime pairs over consecutive observation rows, per model."""
    return R.transition_counts(regimes_of(read_bars(spark, base), read_models(spark, base)))


def regime_conditional_returns(spark: SparkSession, base: str) -> DataFrame:
    """Per ticker and anchor regime: rows, mean forward returns and up share."""
    bars = read_bars(spark, base)
    models = read_models(spark, base)
    require_anchor(models)
    feats, anchor = _features_and_anchor(bars)
    picked = feats.select("Ticker", "Date", "evolution_5d", "evolution_21d", "target_21d")
    labelled = with_regime_from_features(picked, anchor, models).where(F.col("regime").isNotNull())
    return labelled.groupBy("Ticker", "regime").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("evolution_5d").alias("mean_evolution_5d"),
        F.avg("evolution_21d").alias("mean_evolution_21d"),
        F.avg("target_21d").alias("up_share_21d"))

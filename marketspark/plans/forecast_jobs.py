"""Jobs that train a forecast on stored bars and score it on later dates.

Each job writes the labelled rows, the trained model and its quality under a
fresh work folder (or ``out``) as ``rows``, ``model`` and ``quality``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import forecasts
from marketspark.plans.features import build_features
from marketspark.session import run_dir
from marketspark.sources.tables import read_bars

LEAST_CHANCE = 0.01  # probabilities stay this far from 0 and 1


def _train(rows: DataFrame, label: str, out: str, forecast: Column, quality: dict[str, Column],
           depth: int, least_rows: int) -> DataFrame:
    """Train on labels known by the split date; return the rows after it with their forecast."""
    spark = rows.sparkSession
    rows.write.parquet(f"{out}/rows")
    rows = spark.read.parquet(f"{out}/rows")
    split = forecasts.split_date(rows)
    training = rows.where(F.col("known_on") <= F.lit(split))
    if training.isEmpty():
        raise ValueError("no complete row has a label that is known by the split date")
    model = forecasts.fit_forest(training, label, depth, least_rows)
    model.write().save(f"{out}/model")
    later = F.col("Date") > F.lit(split)
    scored = model.transform(rows.where(later | (F.col("known_on") <= F.lit(split)))).withColumn("forecast", forecast)
    scored.groupBy(F.when(later, "later").otherwise("training").alias("part")).agg(
        F.count(F.lit(1)).alias("rows"), *(value.alias(name) for name, value in quality.items())) \
        .write.parquet(f"{out}/quality")
    return scored.where(later)


def train_trend_model(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Chance that a ticker's close rises on its next row, for the last fifth of the rows."""
    rows = forecasts.labelled_rows(build_features(read_bars(spark, base)), forecasts.rises_next(), "target_1d", 1)
    chance, rose = F.col("forecast"), F.col("target_1d") == 1
    quality = {"log_loss": F.avg(-F.ln(F.when(rose, chance).otherwise(1 - chance))),
               "accuracy": F.avg(((chance >= 0.5) == rose).cast("int"))}
    inside = F.greatest(F.lit(LEAST_CHANCE), F.least(F.lit(1 - LEAST_CHANCE), chance))
    scored = _train(rows, "target_1d", out or run_dir(spark, "trend-model"), inside, quality, depth=3, least_rows=100)
    return scored.select("Ticker", "Date", F.col("forecast").alias("up_probability"), "target_1d")


def forecast_volatility(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Forecast volatility of each ticker's next 21 returns, for the last fifth of the rows."""
    label = "target_volatility_21d"
    rows = forecasts.labelled_rows(build_features(read_bars(spark, base)), F.col(label), label, 21)
    quality = {"mean_absolute_error": F.avg(F.abs(F.col("forecast") - F.col(label)))}
    scored = _train(rows, label, out or run_dir(spark, "volatility-model"), F.col("forecast"), quality,
                    depth=8, least_rows=10)
    return scored.select("Ticker", "Date", F.col("forecast").alias("volatility_forecast"), label)

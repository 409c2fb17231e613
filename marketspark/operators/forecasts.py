"""Forecasts of what follows each bar, trained on the past and scored on later dates.

A label looks some rows ahead, so a row may only be learned from once the last
row its label uses is past. The forests need no scaling and no guard against
outlying inputs, and Spark trains them distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.columns import finite, series_window
from marketspark.schemas import MODEL_FEATURES
from marketspark.session import tasks_for_rows

TRAIN_PERCENT = 80
SEED = 15


def rises_next(close: str = "Close") -> Column:
    """1 if the next row's close is higher, 0 if not, NULL if either is missing."""
    clean = finite(F.col(close))
    return (F.lead(clean, 1).over(series_window()) > clean).cast("int")


def labelled_rows(features: DataFrame, label: Column, name: str, rows_ahead: int) -> DataFrame:
    """Ticker, Date, the model inputs, the label and ``known_on``, the date its last row has.

    Rows without a close, an input or a label are dropped; rows ahead are counted before that.
    """
    known_on = F.lead("Date", rows_ahead).over(series_window())
    rows = features.select("Ticker", "Date", "Close", *MODEL_FEATURES, label.alias(name), known_on.alias("known_on"))
    return rows.dropna(subset=["Close", *MODEL_FEATURES, name]).drop("Close")


def split_date(rows: DataFrame, percent: int = TRAIN_PERCENT):
    """The earliest date with at least ``percent`` of all rows on or before it; None without rows."""
    per_day = rows.groupBy("Date").agg(F.count(F.lit(1)).alias("n"))
    so_far = F.sum("n").over(Window.orderBy("Date"))  # one row per calendar date
    total = F.sum("n").over(Window.partitionBy())
    return per_day.select("Date", (100 * so_far >= percent * total).alias("reached")) \
        .where("reached").agg(F.min("Date")).first()[0]


def in_bounded_parts(training: DataFrame) -> DataFrame:
    """``training`` in parts of bounded size, in an order that reruns repeat; few rows stay as they are."""
    parts = tasks_for_rows(training.sparkSession, training.count())
    return training.repartition(parts, "Ticker", "Date").sortWithinPartitions("Ticker", "Date") if parts else training


def fit_forest(training: DataFrame, label: str, depth: int, least_rows: int) -> PipelineModel:
    """A forest whose ``forecast`` is the mean label of the training rows a row falls in with.

    Its trees pass over the cached training rows many times, a part of them per task.
    """
    forest = RandomForestRegressor(featuresCol="inputs", labelCol=label, predictionCol="forecast", numTrees=40,
                                   maxDepth=depth, minInstancesPerNode=least_rows, subsamplingRate=0.7, seed=SEED)
    return Pipeline(stages=[VectorAssembler(inputCols=MODEL_FEATURES, outputCol="inputs"), forest]).fit(in_bounded_parts(training))

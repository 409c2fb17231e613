"""How far the inputs of stored models have moved from what the models were trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.schemas import MODEL_FEATURES

DECIMALS = 9  # values closer than that count as equal


def feature_drift(obs: DataFrame, models: DataFrame, names: list[str] = MODEL_FEATURES) -> DataFrame:
    """(model_key, feature, month, rows, training_rows, distance, shift) for every month after a model's training.

    ``distance`` is the greatest gap between the shares of the month's and of the
    training values up to any number (the two-sample Kolmogorov-Smirnov distance),
    ``shift`` the difference of the means in training standard deviations. Both are
    NULL without training rows, ``shift`` also for a feature constant in training.

    Equal values are counted together first, and shares come from running sums over
    those counts, so no list of values is ever built.
    """
    values = F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*(F.round(n, DECIMALS) for n in names)))
    wanted = models.select("model_key", F.col("ticker").alias("Ticker"), "trained_through", "features")
    month = F.when(F.col("Date") > F.col("trained_through"), F.trunc("Date", "month"))
    rows = obs.select("Ticker", "Date", values.alias("values")).join(wanted, "Ticker") \
        .select("model_key", month.alias("month"), "values", F.explode("features").alias("feature")) \
        .select("model_key", "feature", "month", F.element_at("values", F.col("feature")).alias("value"))
    counts = rows.groupBy("model_key", "feature", "month", "value").agg(F.count(F.lit(1)).alias("n"))

    series = ["model_key", "feature"]
    upto = lambda *by: Window.partitionBy(*by).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    trained = F.when(F.col("month").isNull(), F.col("n"))
    running = counts.withColumns({
        "trained": F.coalesce(F.sum(trained).over(upto(*series)), F.lit(0)),
        "trained_here": F.coalesce(F.sum(trained).over(Window.partitionBy(*series, "value")), F.lit(0)),
        "later": F.sum("n").over(upto(*series, "month"))})
    training = counts.where("month IS NULL").groupBy(*series).agg(
        F.sum("n").alias("training_rows"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("training_mean"),
        (F.min("value") == F.max("value")).alias("constant"))
    spread = counts.where("month IS NULL").join(training, series).groupBy(*series).agg(F.sqrt(
        F.sum(F.col("n") * F.pow(F.col("value") - F.col("training_mean"), 2)) / F.sum("n")).alias("deviation"))
    monthly = counts.where("month IS NOT NULL").groupBy(*series, "month").agg(
        F.sum("n").alias("rows"), (F.sum(F.col("n") * F.col("value")) / F.sum("n")).alias("mean")) \
        .join(training.join(spread, series), series, "left")
    # Both shares are steps, so the gap is greatest at one of the month's values or just below it.
    at = F.abs(F.col("later") / F.col("rows") - F.col("trained") / F.col("training_rows"))
    below = F.abs((F.col("later") - F.col("n")) / F.col("rows")
                  - (F.col("trained") - F.col("trained_here")) / F.col("training_rows"))
    distances = running.where("month IS NOT NULL").join(monthly.select(*series, "month", "rows", "training_rows"), [*series, "month"]) \
        .groupBy(*series, "month").agg(F.max(F.greatest(at, below)).alias("distance"))
    shift = F.when(~F.col("constant"), F.try_divide(F.col("mean") - F.col("training_mean"), F.col("deviation")))
    return monthly.join(distances, [*series, "month"]).select(
        "model_key", "feature", "month", "rows", F.coalesce("training_rows", F.lit(0)).cast("long").alias("training_rows"),
        "distance", shift.alias("shift"))

"""The regime model table: one row per model, parameters as nested arrays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.schemas import MODEL_COLUMNS, REGIME_MODELS


def save_models(models: DataFrame, path: str) -> None:
    """Replace the model table at ``path`` (never appends)."""
    models.select(*MODEL_COLUMNS).write.mode("overwrite").parquet(path)


def load_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the model table with its declared schema."""
    return spark.read.schema(REGIME_MODELS).parquet(path)

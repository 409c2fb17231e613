"""Streaming download health: per-symbol attempt counts and latest outcome.

The aggregation is a Structured Streaming aggregation keyed by symbol; its
state lives in the checkpoint, so a restart neither loses nor double counts
attempts. The latest attempt is a max over (delivered_at, delivery_id), so an
attempt arriving after a later one still counts but does not become the
latest. Each micro-batch replaces the result table with the complete
aggregate joined to the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.ingest import registry
from marketspark.schemas import DELIVERIES


def health_aggregate(deliveries: DataFrame) -> DataFrame:
    status = F.col("status")
    return deliveries.groupBy("symbol").agg(
        F.count(F.when(status == "ok", 1)).alias("ok_attempts"),
        F.count(F.when(status == "empty", 1)).alias("empty_attempts"),
        F.count(F.when(status == "error", 1)).alias("error_attempts"),
        F.max(F.struct("delivered_at", "delivery_id", status.alias("last_status"),
                       F.col("message").alias("last_message"))).alias("_last"))


def start_health_stream(spark: SparkSession, source: str, instruments: DataFrame, out: str,
                        checkpoint: str, files_per_batch: int | None = None):
    """Start the stream over Parquet delivery files in ``source``."""
    reader = spark.readStream.schema(DELIVERIES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    agg = health_aggregate(reader.parquet(source))
    reg = registry(instruments)

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = batch.join(reg, "symbol", "left").select(
            "symbol", "Ticker", "ok_attempts", "empty_attempts", "error_attempts",
            "_last.last_status", F.col("_last.delivered_at").alias("last_at"),
            "_last.last_message")
        result.write.mode("overwrite").parquet(out)

    return (agg.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())

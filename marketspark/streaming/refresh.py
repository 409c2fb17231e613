"""Continuous bar refresh: landed feed files streamed into the bar table.

Each micro-batch is replayed with the batch rules of
:mod:`marketspark.operators.ingest`. A batch can end inside a vendor file, so the
state keeps two marks per ticker: the last day of everything before its latest
file, against which the rest of that file is judged, and the latest file with its
own last day. The days already accepted from the latest file are kept too, so a
file that lands again counts once.

Every landed row is written once, with the reason it was set aside if it was,
under a folder keyed by the batch; Spark overwrites it when it replays the batch
after a restart. The state of a batch goes to one of two folders in turn, so the
state before it stays until the batch is done and old states do not pile up.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import ingest
from marketspark.schemas import BAR_FEED, BARS

_DAY = ["Ticker", "source_file", "delivered_at", "Date"]


def _state(state: str, name: str, batch_id: int) -> str:
    return f"{state}/{name}/{batch_id % 2}"


def process_batch(spark: SparkSession, feed: DataFrame, batch_id: int, stored: DataFrame,
                  instruments: DataFrame, out: str, state: str,
                  start: str = ingest.DEFAULT_START) -> None:
    """Apply one micro-batch of landed rows; idempotent per batch id."""
    if batch_id == 0:
        marks = ingest.history_marks(stored)
        taken = spark.createDataFrame([], "Ticker string, source_file string, delivered_at timestamp, Date date")
    else:
        marks = spark.read.parquet(_state(state, "marks", batch_id - 1))
        taken = spark.read.parquet(_state(state, "taken", batch_id - 1))
    landed_path = f"{out}/landed/batch={batch_id}"
    again = taken.withColumn("_again", F.lit(True))
    classified = ingest.classify_feed(feed, instruments, None, start, marks).join(again, _DAY, "left")
    reason = F.coalesce("reason", F.when(F.col("_again"), "landed_again"))
    classified.withColumn("reason", reason).drop("_again").write.mode("overwrite").parquet(landed_path)

    landed = spark.read.parquet(landed_path)
    latest = ingest.latest_marks(ingest.file_marks(landed, marks))
    latest.write.mode("overwrite").parquet(_state(state, "marks", batch_id))
    files = spark.read.parquet(_state(state, "marks", batch_id)).where("source_file IS NOT NULL")
    days = taken.unionByName(landed.where("reason IS NULL").select(*_DAY))
    days.join(files, ["Ticker", "source_file", "delivered_at"], "left_semi").select(*_DAY) \
        .write.mode("overwrite").parquet(_state(state, "taken", batch_id))


def start_refresh_stream(spark: SparkSession, landing: str, stored: DataFrame,
                         instruments: DataFrame, out: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True):
    """Start the stream over Parquet feed files in ``landing``; returns the query.

    Files are taken oldest first (by modification time), which is landing order.
    """
    reader = spark.readStream.schema(BAR_FEED).option("latestFirst", False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    feed = reader.parquet(landing)
    state = f"{out}/_state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, stored, instruments, out, state)

    writer = feed.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def refreshed_table(spark: SparkSession, stored: DataFrame, out: str) -> DataFrame:
    """Stored bars plus every bar the stream has accepted so far."""
    try:
        new = ingest.accepted_of(spark.read.parquet(f"{out}/landed"))
    except AnalysisException:
        new = spark.createDataFrame([], BARS)
    return ingest.refreshed_bars(stored, new)


def quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Landed rows the stream set aside, with their reason."""
    return ingest.rejects_of(spark.read.parquet(f"{out}/landed"))

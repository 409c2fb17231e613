"""Cleans and mixes a corpus: toxic documents, recurring lines, near-duplicates and
benchmark passages go, then the sources are mixed to their target weights.

Each stage takes (spark, docs, folder) and works on all rows the stage before it
kept; all but the last return the columns of ``documents``. Null and empty texts pass
every stage: they are neither toxic nor copies, hold no lines to cut, and have size 0
in the mix. Repeated rows share every decision but that of the mix. Columns beyond
doc_id, text and source are handed on unread, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.llm.decontamination import without_benchmark_text
from marketspark.llm.jobs import bound_batches
from marketspark.llm.line_dedup import drop_recurring_lines
from marketspark.llm.near_duplicates import one_of_each_group
from marketspark.llm.source_mix import mix_sources
from marketspark.llm.tables import read_table, saved
from marketspark.llm.toxicity import fit_toxicity

SIMILARITY = 80  # per cent of shared shingles


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the toxicity model scores below one half.

    The model learns from the folder's labels. Without labels of both kinds all
    documents have one score, the share of toxic labels.
    """
    bound_batches(spark)
    model = fit_toxicity(docs, read_table(spark, folder, "labels"))
    return docs.where(model.score_column(F.col("text")) < 0.5)


def drop_recurring(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that recur in later documents; ``n_chars``, where there is one, follows the text.

    The document with the largest id keeps the line; rows that share that id all do.
    """
    bound_batches(spark)
    cut = drop_recurring_lines(docs)
    new = {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(F.col("n_dropped") > 0, F.length("kept").cast(docs.schema["n_chars"].dataType)) \
            .otherwise(F.col("doc.n_chars"))
    return cut.select(*(new.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id.

    Documents are near-duplicates from four fifths of shared shingles on.
    """
    bound_batches(spark)
    return one_of_each_group(docs, SIMILARITY)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item, also one with single words changed."""
    bound_batches(spark)
    return without_benchmark_text(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each remaining document the mix takes; a null source is one of its own."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_recurring),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_text),
    ("source_mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), f"corpus-{name}")
    return docs

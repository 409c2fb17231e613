"""The corpus jobs over a data folder: each reads its tables whole and returns the full report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketspark.llm import (context_tree, decontamination, licenses, line_dedup, near_duplicates, page_text,
                             personal_data, source_divergence, source_mix, token_counts, tokenizer_alignment, toxicity,
                             vector_neighbours)
from marketspark.llm.tables import read_table

BATCH_BYTES = 16 << 20


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, folder, "documents")


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches of bounded bytes, since their lengths differ widely."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "20000")


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents by context-tree weighting."""
    return context_tree.score_texts(_documents(spark, folder))


def rate_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, learned from the labels table."""
    return toxicity.toxicity_report(_documents(spark, folder), read_table(spark, folder, "labels"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every copy of a benchmark item in a document, also with single words changed."""
    return decontamination.overlap_report(_documents(spark, folder), read_table(spark, folder, "benchmark"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes."""
    return source_mix.mix_sources(_documents(spark, folder))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the lines that recur in later ones."""
    return line_dedup.line_report(_documents(spark, folder))


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(_documents(spark, folder))


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    bound_batches(spark)
    return vector_neighbours.linked_vectors(read_table(spark, folder, "embeddings"))


def count_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer`` is the path of a definition on the machine that starts the job."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    return token_counts.token_report(_documents(spark, folder), definition)


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data spans of every document."""
    return personal_data.personal_data_report(_documents(spark, folder))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder))


def align_tokenizers(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document; ``tokenizers`` is the folder of their files
    on the machine that starts the job."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(files, "byte_bpe_50k.json"), encoding="utf-8") as byte_level, \
            open(os.path.join(files, "piece_bpe_32k.model"), "rb") as pieces:
        return tokenizer_alignment.alignment_report(_documents(spark, folder), byte_level.read(), pieces.read())


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart in their use of words, and the words that mark them."""
    return source_divergence.source_divergences(_documents(spark, folder))


def extract_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page of the pages table."""
    bound_batches(spark)
    return page_text.extract_pages(read_table(spark, folder, "pages"))

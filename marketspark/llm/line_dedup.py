"""Removes lines that recur across documents, with levelled sorted runs of line hashes.

Every batch of documents adds one sorted run to level 0: per line hash, the
number of documents that hold the line and the largest of their ids. When a level
has ``fanout`` runs they are merged into one run of the next level, so a long
history stays a handful of tables. A batch's lines are then merge-joined with the
recurring lines of the runs: an occurrence stays unless the runs hold its line
for a later document. Everything is DataFrame operations on the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import row_key, saved

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FANOUT = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPACE = " \t\n\x0b\x0c\r"
_HASH = ["h1", "h2"]
_NO_ID = -(1 << 63)  # a null id comes before all others


def line_key(line: Column) -> Column:
    """A line without surrounding ASCII white space and with A to Z in lower case.

    ``lower`` is fast and right on ASCII; lines with other characters keep their other capitals.
    """
    trimmed = F.btrim(line, F.lit(_SPACE))
    ascii_only = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(ascii_only, F.lower(trimmed)).otherwise(F.translate(trimmed, _UPPER, _LOWER))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(key, doc_id, at, h1, h2, first): each line of enough characters and its place in the text.

    ``first`` marks one occurrence of each line in a document.
    """
    lines = F.filter(F.transform(F.split("text", "\n", -1),
                                 lambda line, at: F.struct(line_key(line).alias("line"), at.alias("at"))),
                     lambda x: F.length(x["line"]) >= min_chars)
    hashes = F.array_sort(F.transform(lines, lambda x: F.struct(
        F.xxhash64(x["line"]).alias("h1"), F.hash(x["line"]).alias("h2"), x["at"].alias("at"))))
    rows = docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"),
                       F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), hashes.alias("lines")) \
        .where(F.size("lines") > 0)
    before = F.concat(F.array(F.lit(None).cast("struct<h1:long,h2:int,at:int>")), F.col("lines"))
    marked = F.zip_with("lines", before, lambda x, y: F.struct(
        x["h1"].alias("h1"), x["h2"].alias("h2"), x["at"].alias("at"),
        (y.isNull() | (x["h1"] != y["h1"]) | (x["h2"] != y["h2"])).alias("first")))
    return rows.select("key", "doc_id", F.inline(marked)).where("at IS NOT NULL")


class LineRuns:
    """Sorted runs of (h1, h2, n_docs, last_doc), a few on each level."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add the run of one batch of ``line_hashes`` and merge the levels that are full."""
        run = lines.where("first").groupBy(*_HASH).agg(
            F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc"))
        level = 0
        while True:
            run = saved(run.sortWithinPartitions(*_HASH), f"line-run-{level}")
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run, self.levels[level] = _merged(self.levels[level]), []
            level += 1

    def recurring(self, min_docs: int = MIN_DOCS) -> DataFrame:
        """(h1, h2, last_doc) of the lines that at least ``min_docs`` documents of all runs hold."""
        runs = [run for level in self.levels for run in level]
        merged = runs[0] if len(runs) == 1 else _merged(runs)
        return merged.where(F.col("n_docs") >= min_docs).select(*_HASH, "last_doc")


def _merged(runs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, runs).groupBy(*_HASH).agg(
        F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def drop_recurring_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                         batches: int = BATCHES) -> DataFrame:
    """(doc, n_lines, n_dropped, kept): ``doc`` is the row as it came, ``kept`` its text afterwards.

    A line of at least ``min_chars`` characters found in at least ``min_docs``
    documents stays only in the largest doc_id that holds it. Null and empty texts
    are one empty line and stay as they are. Each row is a document, so repeated
    rows count separately; those that share the largest id all keep the line.
    """
    lines = saved(line_hashes(docs, min_chars), "lines")
    runs = LineRuns()
    for batch in range(batches):
        runs.add(lines.where(F.pmod(F.xxhash64("key"), F.lit(batches)) == batch))
    last = runs.recurring(min_docs)
    dropped = lines.join(last, _HASH).where("last_doc > doc_id").groupBy("key").agg(F.collect_set("at").alias("gone"))

    rows = docs.select(F.struct(*docs.columns).alias("doc"), row_key(F.col("doc_id"), F.col("text")).alias("key"))
    text = F.col("doc")["text"]
    split = F.split(F.coalesce(text, F.lit("")), "\n", -1)
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    kept = F.when(F.col("gone").isNull(), text).otherwise(
        F.array_join(F.transform(stays, lambda i: F.get("lines", i)), "\n"))
    return rows.join(dropped, "key", "left").withColumn("lines", split).select(
        "doc", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept"))


def line_report(docs: DataFrame) -> DataFrame:
    """Line counts of every document and the SHA-256 of the text it keeps (of "" for a null text)."""
    return drop_recurring_lines(docs.select("doc_id", "text")).select(
        F.col("doc.doc_id").alias("doc_id"), "n_lines", "n_dropped",
        F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))

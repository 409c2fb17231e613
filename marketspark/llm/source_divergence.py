"""How differently the sources of a language use its words.

Texts are split and counted by Arrow's own functions inside each task, so only
counts leave it. The counts of a language are then dealt into shards by term. A
shard holds a block of terms for all sources as columns and sums what each pair of
sources differs there. All numbers are whole, so the order of the sums does not
matter and reruns agree exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.tables import saved

NOT_A_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCS = 10  # documents of a language that must hold a term
TOP_TERMS = 10
SLICE_BYTES = 4 << 20  # of a batch that are split into words at once
BLOCK_ROWS = 1 << 19  # partial counts that a task holds before it merges them
SHARD_CELLS = 200_000  # terms times sources of one shard
_KEYS = ["lang", "source", "term"]


def count_batch(batch: pa.RecordBatch) -> pa.Table:
    """(lang, source, term, n, docs): occurrences and documents of each term in a batch.

    Every group of the batch also has a row with an empty term and zero counts.
    """
    groups = {c: batch.column(c).fill_null("") for c in ("lang", "source")}
    words = pc.split_pattern_regex(pc.ascii_lower(batch.column("text").fill_null("")), NOT_A_TERM)
    terms = pc.list_flatten(words).dictionary_encode()
    found = pa.table({"doc": pc.list_parent_indices(words), "code": terms.indices})
    per_doc = found.group_by(["doc", "code"]).aggregate([([], "count_all")])
    counted = pa.table({**{c: v.take(per_doc["doc"]) for c, v in groups.items()},
                        "term": terms.dictionary.take(per_doc["code"]), "n": per_doc["count_all"],
                        "docs": pa.array(np.ones(len(per_doc), np.int64))})
    counted = counted.filter(pc.not_equal(counted["term"], ""))
    zero = pa.array(np.zeros(len(batch), np.int64))
    present = pa.table({**groups, "term": pa.array([""] * len(batch)), "n": zero, "docs": zero})
    return merged([counted, present])


def merged(tables: list[pa.Table]) -> pa.Table:
    """Add up the counts of equal keys."""
    total = pa.concat_tables(tables).group_by(_KEYS).aggregate([("n", "sum"), ("docs", "sum")])
    return pa.table({c: total[c if c in _KEYS else f"{c}_sum"] for c in (*_KEYS, "n", "docs")})


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, len(batch) * SLICE_BYTES // max(1, batch.nbytes))
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for part in _slices(batches):
        held.append(count_batch(part))
        if sum(map(len, held)) > BLOCK_ROWS:
            held = [merged(held)]
            if len(held[0]) > BLOCK_ROWS // 2:
                yield from held.pop().to_batches(50_000)
    if held:
        yield from merged(held).to_batches(50_000)


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, kept): occurrences of each term, and whether its language keeps it."""
    columns = [F.col(c).cast("string").alias(c) for c in ("text", "lang", "source")]
    partial = docs.select(*columns).mapInArrow(
        _partial_counts, "lang string, source string, term string, n long, docs long")
    # Spread by term, so all sources of a term meet in one task and no second shuffle is needed.
    counts = partial.repartition("lang", "term").groupBy(*_KEYS).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = F.sum("docs").over(Window.partitionBy("lang", "term"))
    return counts.select(*_KEYS, "n", ((F.col("term") != "") & (in_lang >= LEAST_DOCS)).alias("kept")) \
        .where("kept OR term = ''")


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), exact for totals up to 9 * 10^15.

    The quotient is taken in three steps of three digits, which keeps all products
    inside 64 bits.
    """
    whole = totals + 2 * terms
    quotient, rest = np.divmod(counts + 2, whole)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        quotient = quotient * 1000 + digits
    return quotient + 1


def differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _compare(counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Differences of a shard: for each pair of sources the sum, for each source its leading terms."""
    groups = groups.sort_by("source")
    sources, total, n_terms = groups["source"].to_pylist(), groups["total"].to_numpy(), groups["terms"][0].as_py()
    rows: dict[str, list] = {"source": [], "part": [], "item": [], "value": []}

    def add(source: str, part: str, items: list[str], values: list[int]) -> None:
        rows["source"] += [source] * len(items)
        rows["part"] += [part] * len(items)
        rows["item"] += items
        rows["value"] += values

    sums = np.zeros((len(sources), len(sources)), np.int64)
    if len(counts):
        terms = np.array(sorted(set(counts["term"].to_pylist())), object)
        n = np.zeros((len(sources), len(terms)), np.int64)
        n[pc.index_in(counts["source"], groups["source"]).to_numpy(),
          pc.index_in(counts["term"], pa.array(terms)).to_numpy()] = counts["n"].to_numpy()
        p, q = shares(n, total[:, None], n_terms), shares(n.sum(axis=0), total.sum(), n_terms)
        for i, source in enumerate(sources):
            for j in range(i):
                sums[i, j] = sums[j, i] = differences(p[i], p[j]).sum()
            more = np.flatnonzero((n[i] > 0) & (p[i] > q))
            value = differences(p[i][more], q[more])
            first = np.argsort(-value, kind="stable")[:TOP_TERMS]
            add(source, "term", terms[more[first]].tolist(), value[first].tolist())
    for i, source in enumerate(sources):
        others = [j for j in range(len(sources)) if j != i]
        add(source, "pair", [sources[j] for j in others], sums[i, others].tolist())
    lang = pa.array([groups["lang"][0].as_py()] * len(rows["item"]), pa.string())
    return pa.table({"lang": lang, **{c: pa.array(v, pa.int64() if c == "value" else pa.string()) for c, v in rows.items()}})


def source_divergences(docs: DataFrame, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """(lang, source, part, item, value, rank): how far sources of a language lie apart, and by which terms.

    Part ``pair`` has a row for every other source of the language, part ``term`` the
    ten terms that mark a source most against its language as a whole. Null texts,
    languages and sources count as empty ones, groups without terms take part with
    counts of zero, repeated rows count as often as they occur, and an empty table
    gives no rows. Columns other than text, lang and source are not read.
    """
    counts = saved(term_counts(docs), "term-counts")
    by_source = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_lang = counts.where("kept").groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = saved(by_source.join(by_lang, "lang", "left").fillna(0, ["terms"]), "term-groups")
    cells = groups.groupBy("lang").agg((F.count(F.lit(1)) * F.max("terms")).alias("cells")).agg(F.max("cells")).first()[0]
    shards = (cells or 0) // shard_cells + 1
    dealt = groups.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    found = counts.where("kept").withColumn("shard", F.pmod(F.xxhash64("term"), F.lit(shards)).cast("int")) \
        .groupBy("lang", "shard").cogroup(dealt.groupBy("lang", "shard")) \
        .applyInArrow(_compare, "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return summed.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= TOP_TERMS))

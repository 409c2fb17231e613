"""Finds benchmark passages in documents, also where single words were changed.

Spaced seeds hash the words at fixed positions of a short window and ignore the
positions between them, so a changed word spoils only the masks that look at it.
The benchmark's seed hashes fill a Bloom filter of fixed size; documents send on
only the seeds that pass it. A join of seeds then names the item and the shift
between the two texts, and the words around the hits are compared along it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import row_key, saved
from marketspark.llm.word_hashes import as_long, combined, word_hashes

# Positions that each mask looks at; every window of 13 words with two words changed keeps a hit of some mask
# unless the changes stand close to the middle in the least lucky way.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 3, 6, 7), (0, 2, 3, 5, 8), (0, 1, 4, 5, 9))
MIN_WORDS = 13
MIN_SHARE = 0.8
FILTER_BITS = 1 << 24
_PROBES = 3


def _seeds(words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for number, mask in enumerate(MASKS):
        yield number, combined(words, mask) ^ np.uint64(number)


def _probe(seeds: np.ndarray, k: int) -> np.ndarray:
    return ((seeds >> np.uint64(k * 20)) & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def best_overlap(document: np.ndarray, item: np.ndarray, shift: int, min_words: int,
                 min_share: float) -> tuple[int, int, int] | None:
    """(document start, words, equal words) of the longest aligned stretch that counts as a copy.

    ``shift`` is a word's place in the document minus its place in the item. The
    stretch starts and ends with an equal word and holds at least ``min_share``
    equal words; it needs ``min_words`` words, or the whole item if that is shorter.
    """
    first = max(0, -shift)
    last = min(len(item), len(document) - shift)
    same = document[first + shift:last + shift] == item[first:last]
    needed = min(min_words, len(item))
    # A stretch (i, j] qualifies if the running sum of (equal - share) does not fall from i to j.
    level = np.concatenate([[0.0], np.cumsum(same - min_share)]) + 1e-9 * np.arange(len(same) + 1)
    lowest, best = np.minimum.accumulate(level), None
    for j in np.flatnonzero(same) + 1:
        i = int(np.searchsorted(-lowest, -level[j]))  # the earliest start not above the level at j
        if i < j and (best is None or j - i > best[1]):
            best = (first + shift + i, int(j - i), int(same[i:j].sum()))
    return best if best and best[1] >= needed else None


def _item_seeds(benchmark: DataFrame) -> DataFrame:
    """(item_id, words, at, seeds) of each item: the seeds of all masks with their positions."""
    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = word_hashes(text)
                found = [f for _, f in _seeds(words)]
                rows.append((item_id, as_long(words), np.concatenate([np.arange(len(f)) for f in found]),
                             as_long(np.concatenate(found))))
            yield pd.DataFrame(rows, columns=["item_id", "words", "at", "seeds"])
    items = benchmark.select("item_id", "text").where("item_id IS NOT NULL AND text IS NOT NULL").dropDuplicates()
    return items.mapInPandas(seeds, "item_id long, words array<long>, at array<int>, seeds array<long>")


def _exploded(rows: DataFrame, name: str) -> DataFrame:
    """(name, at, seed), one row per seed."""
    return rows.select(name, F.explode(F.arrays_zip("at", "seeds")).alias("s")) \
        .select(name, F.col("s.at").alias("at"), F.col("s.seeds").alias("seed"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, min_words: int = MIN_WORDS,
                  min_share: float = MIN_SHARE) -> DataFrame:
    """(key, doc_id, item_id, start, n_words, n_equal): copies of benchmark items in documents.

    One row per document row key and item, for the longest copy; ``start`` counts words from 0.
    Null and blank texts and items of fewer than five words overlap with nothing.
    Repeated documents share a key and are reported once; so are items that share an id.
    """
    items = saved(_item_seeds(benchmark), "benchmark-seeds")
    item_seeds = _exploded(items, "item_id").withColumnRenamed("at", "item_at")
    bits = np.zeros((_PROBES, FILTER_BITS), bool)
    for k in range(_PROBES):  # at most FILTER_BITS numbers each, however large the benchmark
        place = F.shiftrightunsigned("seed", k * 20).bitwiseAND(F.lit(FILTER_BITS - 1))
        bits[k, item_seeds.select(place.cast("int").alias("p")).distinct().toPandas()["p"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(bits, axis=1, bitorder="little"))

    def passing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packed = shared.value
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"]):
                words, at, hits = word_hashes(text), [], []
                for _, seeds in _seeds(words):
                    places = np.arange(len(seeds))
                    for k in range(_PROBES):
                        probe = _probe(seeds, k)
                        ok = (packed[k][probe >> 3] >> (probe & 7).astype(np.uint8)) & 1 == 1
                        seeds, places = seeds[ok], places[ok]
                    at.append(places)
                    hits.append(as_long(seeds))
                if any(map(len, at)):
                    rows.append((doc_id, key, as_long(words), np.concatenate(at), np.concatenate(hits)))
            yield pd.DataFrame(rows, columns=["doc_id", "key", "words", "at", "seeds"]).astype({"doc_id": "Int64"})

    keyed = docs.select("doc_id", F.to_json(row_key(F.col("doc_id"), F.col("text"))).alias("key"), "text")
    hit = saved(keyed.mapInPandas(
        passing, "doc_id long, key string, words array<long>, at array<int>, seeds array<long>"), "seed-hits")
    shifts = _exploded(hit, "key").join(item_seeds, "seed") \
        .select("key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    @F.pandas_udf("struct<start:int,n_words:int,n_equal:int>")
    def compare(words: pd.Series, item_words: pd.Series, shift: pd.Series) -> pd.DataFrame:
        found = [best_overlap(d, i, s, min_words, min_share) or (None,) * 3
                 for d, i, s in zip(words, item_words, shift)]
        return pd.DataFrame(found, columns=["start", "n_words", "n_equal"]).astype("Int32")

    texts = hit.dropDuplicates(["key"]).select("key", "doc_id", "words")
    item_texts = items.select("item_id", F.col("words").alias("item_words"))
    checked = shifts.join(texts, "key").join(item_texts, "item_id") \
        .select("key", "doc_id", "item_id", compare("words", "item_words", "shift").alias("o")).where("o.start IS NOT NULL")
    longest = F.max(F.struct("o.n_words", "o.n_equal", (-F.col("o.start")).alias("start"))).alias("o")
    return checked.groupBy("key", "doc_id", "item_id").agg(longest).select(
        "key", "doc_id", "item_id", (-F.col("o.start")).alias("start"), "o.n_words", "o.n_equal")


def overlap_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The copies that ``find_overlaps`` finds, without the row key."""
    return find_overlaps(docs, benchmark).drop("key")


def without_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The document rows that hold no copy of a benchmark item, with all their columns."""
    leaks = find_overlaps(docs, benchmark).select("key").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"),
                       F.to_json(row_key(F.col("doc_id"), F.col("text"))).alias("key"))
    return rows.join(leaks, "key", "left_anti").select("doc.*")

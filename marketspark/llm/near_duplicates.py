"""Near-duplicate documents by MinHash with tensored banding.

A document is the set of its word shingles. Two small collections of short
minhash groups are computed; a table key joins one group of each, so m groups on
either side give m * m tables for 2 * m groups of hashing. Documents that share a
key are candidates. Each bucket first compares its members with three of them, its
smallest id and two picked by a hash that differs from bucket to bucket, which
connects most of what belongs together. The other members are then compared with
each other as far as they are not connected yet, in groups of bounded size that
return links only. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.components import connected_components
from marketspark.llm.tables import saved
from marketspark.llm.word_hashes import as_long, combined, mix, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 85  # per cent of the union that the intersection must reach
GROUPS = 9  # minhash groups on each side
GROUP_SIZE = 3  # minhashes in a group
PART = 1_000_000  # shingles compared with each other in one group, a document counting PER_DOC more
PER_DOC = 1_000
_FACTORS = np.random.Generator(np.random.PCG64(5)).integers(0, 1 << 63, 2 * GROUPS * GROUP_SIZE, np.uint64) \
    | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of a text's shingles; a shorter text is one shingle, a blank one has none."""
    words = word_hashes(text)
    if not len(words):
        return words
    return np.unique(combined(words, tuple(range(min(SHINGLE_WORDS, len(words))))))


def are_similar(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Whether the Jaccard similarity of two sorted sets reaches ``similarity`` per cent."""
    if not len(a) or not len(b) or 100 * min(len(a), len(b)) < similarity * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= similarity * (len(both) - shared)


def minhash_groups(shingles: np.ndarray) -> np.ndarray:
    """2 * GROUPS hashes, each of GROUP_SIZE minhashes."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        lowest = np.minimum(lowest, (shingles[i:i + 4096] * _FACTORS[:, None]).min(axis=1))
    out = np.zeros(2 * GROUPS, np.uint64)
    for part in lowest.reshape(2 * GROUPS, GROUP_SIZE).T:
        out = mix(out + part)
    return out


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            shingles = shingle_set(text)
            if len(shingles):
                same = f"{len(shingles)}:{int(shingles.sum()):x}:{int(mix(shingles).sum()):x}"
                rows.append((doc_id, len(shingles), same, as_long(minhash_groups(shingles))))
            else:
                rows.append((doc_id, 0, None, None))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "same", "groups"]).astype({"doc_id": "Int64"})


def _classes_with_company(classes: DataFrame) -> DataFrame:
    """The classes that share one of their first groups with another class, and which ones (``sides``).

    The others share no table key, so only these are dealt into all tables.
    """
    firsts = classes.select("id", F.posexplode(F.slice("groups", 1, GROUPS)).alias("side", "first"))
    common = firsts.groupBy("side", "first").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    sides = firsts.join(common.hint("merge"), ["side", "first"], "left_semi").groupBy("id").agg(F.collect_set("side").alias("sides"))
    return classes.join(sides.hint("merge"), "id")


def _candidates(classes: DataFrame, similarity: int) -> DataFrame:
    """Distinct (a, b, side): pairs of classes a < b that share a table key with a leader of its bucket.

    Rows without b are classes that share a bucket with others that do not lead it
    either; ``side`` is the table's first minhash group.
    """
    tables = F.array(*(F.struct(F.xxhash64(F.lit(i * GROUPS + j), F.col("groups")[i], F.col("groups")[GROUPS + j])
                                .alias("bucket"), F.lit(i).cast("byte").alias("side"))
                       for i in range(GROUPS) for j in range(GROUPS)))
    member = F.struct("id", "n")
    keys = _classes_with_company(classes) \
        .select("id", "n", F.inline(F.filter(tables, lambda t: F.array_contains("sides", t["side"].cast("int")))))
    leaders = keys.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("members"), F.min(member).alias("first"),
        F.min(F.struct(F.xxhash64("bucket", "id"), "id", "n")).alias("low"),
        F.max(F.struct(F.xxhash64("bucket", "id"), "id", "n")).alias("high")) \
        .where("members > 1").select("bucket", "members", F.array_distinct(F.array(
            "first", F.struct("low.id", "low.n"), F.struct("high.id", "high.n"))).alias("leaders"))
    near = F.filter("leaders", lambda to: (to["id"] != F.col("id"))
                    & (100 * F.least("n", to["n"]) >= similarity * F.greatest("n", to["n"])))
    pairs = F.transform(near, lambda to: F.struct(F.least("id", to["id"]).alias("a"), F.greatest("id", to["id"]).alias("b"),
                                                  F.lit(None).cast("byte").alias("side")))
    follows = (F.col("members") > F.size("leaders") + 1) & ~F.exists("leaders", lambda to: to["id"] == F.col("id"))
    follower = F.struct(F.col("id").alias("a"), F.lit(None).cast("long").alias("b"), "side")
    return keys.join(leaders, "bucket").select(F.inline(F.when(follows, F.array_append(pairs, follower)).otherwise(pairs))) \
        .distinct()


def _new_links(group: pd.DataFrame, similarity: int) -> list[tuple[int, int]]:
    """Pairs of components that similar documents of a group connect, as few as connect them all."""
    sets = [shingle_set(t) for t in group["text"]]
    sizes = np.array([len(x) for x in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    component, bucket, side, part = (group[c].to_numpy() for c in ("component", "bucket", "side", "part"))
    connected, mixed = component.copy(), part.min() != part.max()
    hashes = np.stack(group["groups"].to_list())
    marked = np.zeros(len(codes), bool)
    out = []
    for a in range(len(sets) - 1):
        others = a + 1 + np.flatnonzero((bucket[a + 1:] == bucket[a]) & (connected[a + 1:] != connected[a]))
        if mixed:
            others = others[part[others] != part[a]]
        others = others[100 * np.minimum(sizes[others], sizes[a]) >= similarity * np.maximum(sizes[others], sizes[a])]
        # Of the buckets that two documents share, the first one compares them.
        same = hashes[others] == hashes[a]
        others = others[same[:, GROUPS:].any(axis=1) & (same[:, :GROUPS].argmax(axis=1) == side[a])]
        if not len(others):
            continue
        mine = codes[starts[a]:starts[a + 1]]
        marked[mine] = True
        for b in others:
            if connected[b] != connected[a]:
                shared = int(np.count_nonzero(marked[codes[starts[b]:starts[b + 1]]]))
                if 100 * shared >= similarity * (sizes[a] + sizes[b] - shared):
                    out.append((component[a], component[b]))
                    connected[connected == connected[b]] = connected[a]
        marked[mine] = False
    return out


def _links_of_followers(followers: DataFrame, classes: DataFrame, roots: DataFrame, texts: DataFrame,
                        similarity: int) -> DataFrame:
    """(a, b): components to connect, as members of a bucket that do not lead it are similar.

    Small buckets share a bin; a large one is dealt into parts, and each pair of
    parts is one group.
    """
    members = followers.join(classes.select("id", "n", "groups"), "id").join(roots, "id", "left") \
        .select("id", "n", "groups", "side", F.coalesce("component", "id").alias("component"),
                F.xxhash64("side", F.element_at("groups", F.col("side") + 1)).alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.sum(F.col("n") + PER_DOC).alias("weight")) \
        .where("low < high").select("bucket", "weight")
    split = saved(members.join(buckets, "bucket"), "unconnected")
    total = split.agg(F.coalesce(F.sum(F.col("n") + PER_DOC), F.lit(0))).first()[0]
    dealt = split.withColumn("parts", F.ceil(F.col("weight") / PART).cast("int")) \
        .withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")) \
        .withColumn("bin", F.when(F.col("parts") > 1, F.col("bucket"))
                    .otherwise(F.pmod(F.xxhash64("bucket"), F.lit(total // PART + 1)))) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_new_links(group, similarity), columns=["a", "b"], dtype="int64")

    return dealt.join(texts, "id").where("trim(text) <> ''") \
        .groupBy("bin", F.col("parts") > 1, F.least("part", "with"), F.greatest("part", "with")) \
        .applyInPandas(compare, "a long, b long")


def near_duplicate_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document row.

    Documents are linked if their shingle sets' Jaccard similarity reaches
    ``similarity`` per cent; ``component_id`` is the smallest id reachable by links
    and ``kept`` marks the document that has it. Null and blank texts and rows
    without an id link with nothing. Rows that share an id are one document.
    Columns other than doc_id and text are not read.
    """
    signed = saved(docs.select("doc_id", "text").mapInPandas(
        _signatures, "doc_id long, n_shingles long, same string, groups array<long>"), "minhash")
    classes = saved(signed.where("same IS NOT NULL AND doc_id IS NOT NULL").groupBy("same").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("groups").alias("groups")), "classes")
    candidates = saved(_candidates(classes, similarity), "candidates")
    pairs = candidates.where("b IS NOT NULL").select("a", "b")
    followers = candidates.where("b IS NULL").select(F.col("a").alias("id"), "side")

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        last, sets = None, None
        out = []
        for x, y in zip(a, b):
            if x != last:
                last, sets = x, shingle_set(x)
            out.append(are_similar(sets, shingle_set(y), similarity))
        return pd.Series(out, dtype=bool)

    # One pass over the texts picks those of the candidates; a merge join does so alike at every size.
    wanted = candidates.select(F.explode(F.array("a", "b")).alias("id")).where("id IS NOT NULL").distinct()
    texts = saved(docs.select(F.col("doc_id").alias("id"), "text").join(wanted.hint("merge"), "id", "left_semi").distinct(),
                  "candidate-texts")
    with_a = pairs.join(texts.withColumnsRenamed({"id": "a", "text": "text_a"}), "a")
    with_both = with_a.join(texts.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    links = with_both.where(confirmed("text_a", "text_b")).select("a", "b")
    # Rows of one id with different texts belong together, so their classes do too.
    same_id = signed.where("same IS NOT NULL").join(classes.select("same", "id"), "same") \
        .select(F.col("doc_id").alias("a"), F.col("id").alias("b"))
    roots = connected_components(links.unionByName(same_id))
    merged = connected_components(_links_of_followers(followers, classes, roots, texts, similarity)) \
        .withColumnsRenamed({"id": "part_of", "component": "whole"})
    found = signed.join(roots, F.col("doc_id") == F.col("id"), "left") \
        .join(merged, F.coalesce("component", "doc_id") == F.col("part_of"), "left")
    component = F.coalesce("whole", "component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))


def one_of_each_group(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """The document rows that are not near-duplicates of one with a smaller id, with all their columns."""
    gone = near_duplicate_groups(docs, similarity).where("NOT kept").select(F.col("doc_id").alias("gone")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("gone"))
    return rows.join(gone, "gone", "left_anti").select("doc.*")

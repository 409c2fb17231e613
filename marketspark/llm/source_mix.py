"""Mixes sources to target weights, counted in words.

Each source has a target number of words. Documents that fit whole are taken
whole as often as the target allows; the rest of the budget goes to a subset of
the source's documents. Only word counts decide which subset fits: documents are
counted by exact length, most of the budget is spread over all lengths in
proportion, and a bounded-knapsack dynamic program over the remaining lengths
fills what is left as exactly as possible. A seeded order then picks the
documents of each length.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.llm.tables import saved

WEIGHTS = (5, 2, 1)
SHARE = 1.5  # of all words, what the mix holds
MAX_REPEATS = 2
EXACT_WORDS = 16_384  # budget left to the dynamic program
LONG_STEPS = 1 << 18  # steps in which longer documents are measured against the budget
SLOT_DOCS = 256  # documents ordered together when some of one length are picked


def word_count(text: str = "text"):
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def best_fill(lengths: Sequence[int], available: Sequence[int], budget: int) -> list[int]:
    """How many documents of each length to take so that their sum is the largest not above ``budget``.

    Bit s of ``reach`` says whether sum s can be made. Taking up to m documents of
    one length is split into packs of 1, 2, 4 ... documents, so each pack is one
    shift of the bits.
    """
    reach, packs = 1, []
    mask = (1 << (budget + 1)) - 1
    for i, (length, left) in enumerate(zip(lengths, available)):
        left = min(left, budget // length)
        pack = 1
        while left > 0:
            pack = min(pack, left)
            packs.append((i, pack, reach))
            reach |= (reach << (pack * length)) & mask
            left -= pack
            pack *= 2
    taken, total = [0] * len(lengths), reach.bit_length() - 1
    for i, pack, before in reversed(packs):
        if not before >> total & 1:
            taken[i] += pack
            total -= pack * lengths[i]
    return taken


def choose_counts(lengths: Sequence[int], counts: Sequence[int], budget: int,
                  exact_words: int = EXACT_WORDS) -> list[int]:
    """Documents to take of each length (positive, descending) for a total near ``budget``.

    Documents longer than ``exact_words`` compete for all that the even spread leaves,
    the shorter ones then fill the rest exactly.
    """
    total = sum(n * c for n, c in zip(lengths, counts))
    if budget >= total:
        return list(counts)
    spread = max(0, budget - (2 * lengths[0] if lengths[0] > exact_words else exact_words))
    taken, used, due = [], 0, 0
    for length, count in zip(lengths, counts):
        due += length * count * spread
        taken.append(max(0, min(count, (due // total - used) // length)))
        used += taken[-1] * length

    def fill(which: list[int], unit: int) -> None:
        """Fill the rest of the budget from some of the lengths, measured in units that round them up."""
        nonlocal used
        which = [i for i in which if counts[i] > taken[i]]
        more = best_fill([-(-lengths[i] // unit) for i in which], [counts[i] - taken[i] for i in which], (budget - used) // unit)
        for i, n in zip(which, more):
            taken[i] += n
            used += n * lengths[i]

    fill([i for i, length in enumerate(lengths) if length > exact_words], (budget - used) // LONG_STEPS + 1)
    for i, length in enumerate(lengths):  # bring the rest down to what the exact step handles
        more = max(0, min(counts[i] - taken[i], (budget - exact_words - used) // length))
        taken[i] += more
        used += more * length
    fill([i for i, length in enumerate(lengths) if length <= exact_words], 1)
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target): sources in code point order, null last, take the weights in turn.

    A target stops at ``max_repeats`` times its source's size and the rest is
    shared again. That ends at one level L where every target is the smaller of L
    times the weight and the limit; sources reach their limit in the order of
    limit over weight, so running sums find L. The window has one row per source.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (place % len(weights) + 1).cast("int"))
    ordered = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - (F.sum("limit").over(ordered) - F.col("limit"))) \
        / (F.sum("weight").over(everything) - F.sum("weight").over(ordered) + F.col("weight"))
    below_limit = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("order", "level"))
    rows = by_source.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats)) \
        .withColumn("level", level).withColumn("order", F.row_number().over(ordered)) \
        .withColumn("final", F.min(below_limit).over(everything)["level"])
    target = F.least(F.col("limit"), F.coalesce(F.col("final") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, seed: int = 7, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(doc_id, size, source_size, target, taken) per document row.

    ``taken`` is the size times the number of copies the mix holds, 0 to
    ``max_repeats``. Null and empty texts have size 0 and are never taken. A null
    source is a source of its own. Repeated rows are documents of their own. The
    same rows and seed give the same mix; other columns are not read.
    """
    sized = saved(docs.select("doc_id", "source", word_count().alias("size"),
                              F.xxhash64(F.lit(seed), "doc_id").alias("pick")), "mix-sizes")
    targets = source_targets(sized, weights, share, max_repeats)
    by_length = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")) \
        .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        """All lengths of one source: as many rows as its documents have different word counts."""
        lengths = lengths.sort_values("size", ascending=False)
        total, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        whole = int(target // total) if total else 0
        filled = lengths["size"] > 0
        counts = pd.Series(0, index=lengths.index)
        if filled.any():
            rest = round(target - whole * total)
            counts[filled] = choose_counts(lengths["size"][filled].tolist(), lengths["n"][filled].tolist(), rest)
        return lengths.assign(whole=whole, extra=counts)

    plan = saved(by_length.groupBy("source").applyInPandas(
        choose, "source string, size long, n long, source_size long, target double, whole long, extra long"),
        "mix-plan")

    # Documents of one length are dealt into small slots; whole slots are taken up
    # to the one where the count is reached, and only inside a slot are rows ordered.
    planned = sized.join(plan.withColumnsRenamed({"source": "of", "size": "length"}),
                         F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("length"))) \
        .withColumn("slot", F.pmod("pick", F.floor(F.col("n") / SLOT_DOCS) + 1))
    partly = planned.where("extra > 0 AND extra < n")
    group = ["of", "length"]
    before = F.sum("in_slot").over(Window.partitionBy(*group).orderBy("slot")) - F.col("in_slot")
    slots = partly.groupBy(*group, "slot").agg(F.count(F.lit(1)).alias("in_slot")).withColumn("before", before) \
        .select(*(F.col(c).alias(f"s_{c}") for c in (*group, "slot")), "before")
    place = F.row_number().over(Window.partitionBy(*group, "slot").orderBy("pick", "doc_id"))
    chosen = partly.withColumn("place", place).join(
        slots, F.col("of").eqNullSafe(F.col("s_of")) & (F.col("length") == F.col("s_length"))
        & (F.col("slot") == F.col("s_slot"))) \
        .withColumn("more", (F.col("before") + F.col("place") <= F.col("extra")).cast("long"))
    settled = planned.where("extra = 0 OR extra = n").withColumn("more", (F.col("extra") > 0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", (F.col("size") * (F.col("whole") + F.col("more"))).alias("taken")]
    return chosen.select(*columns).unionByName(settled.select(*columns))

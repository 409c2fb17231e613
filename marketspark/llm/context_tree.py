"""Scores texts by context-tree weighting over bytes.

A byte is eight binary decisions, each with its own context tree: the node of
depth d holds how often a 0 and a 1 followed the last d bytes. Every node weighs
its own Krichevsky-Trofimov estimate against what its deeper contexts say, by the
probability that each gave the training text, so all depths are mixed.

The counts of the longest contexts give all others, so the corpus is counted once
as windows of ``DEPTH`` + 1 bytes. Documents are dealt into blocks of bounded
size; a block sends its distinct words and windows, not its text, and gets their
values back by a join. Nothing that grows with the corpus is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import crc_fold, saved
from marketspark.llm.word_hashes import as_long, word_hashes

DEPTH = 5
ROOT_DEPTH = 2  # contexts of this depth are the roots of subtrees that separate tasks fill
BLOCK_BYTES = 20 << 20
_SLICE_BYTES = 1 << 20
_END = -1  # stands for the end of a text among word keys
_WORD = np.int64(-1 << 63)  # this bit tells the keys of words from those of windows
_HALF = np.log(0.5)


def coded_text(text: str | None) -> bytes:
    """What is scored: the words in lower case (A to Z), one space between them, and an end mark."""
    return b" ".join((text or "").encode().lower().split()) + b"\n"


def windows(data: np.ndarray) -> np.ndarray:
    """For each byte, the byte itself and the DEPTH bytes before it (0 before the start), nearest lowest."""
    out = data.astype(np.int64)
    for back in range(1, DEPTH + 1):
        out[back:] |= data[:-back].astype(np.int64) << (8 * back)
    return out


def _text_windows(texts: list[bytes]) -> np.ndarray:
    """Windows of several texts in turn, each starting afresh."""
    gap = b"\0" * DEPTH
    joined = np.frombuffer(gap.join([b"", *texts]), np.uint8)
    inside = np.ones(len(joined), bool)
    starts = np.cumsum([DEPTH + len(t) for t in texts]) - np.array([len(t) for t in texts])
    for k in range(1, DEPTH + 1):
        inside[starts - k] = False
    return windows(joined)[inside]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after shifting the argument by 7; right to about 1e-11 for x >= 0.5."""
    shift = np.ones_like(x)
    for k in range(7):
        shift *= x + k
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) \
        + 1 / (1260 * y ** 5) - np.log(shift)


def kt_log_probability(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1.0)


def _merge(parents: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray):
    """Parent nodes with their counts, the sum of their children's log probabilities, and each child's parent."""
    nodes, parent = np.unique(parents, return_inverse=True)
    total = lambda x: np.bincount(parent, x, len(nodes))
    return nodes, parent, total(zeros), total(ones), total(below)


def _weighted(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's weighted log probability and the weight of its own estimate."""
    own = _HALF + kt_log_probability(zeros, ones)
    both = np.logaddexp(own, _HALF + below)
    return both, np.exp(own - both)


def _chance(zeros: np.ndarray, ones: np.ndarray, bit: np.ndarray) -> np.ndarray:
    return (np.where(bit, ones, zeros) + 0.5) / (zeros + ones + 1.0)


def fill_subtrees(keys: np.ndarray, n: np.ndarray) -> tuple[pd.DataFrame, np.ndarray]:
    """The trees below depth ROOT_DEPTH over windows ``keys`` that occur ``n`` times in training.

    Returns the root nodes (context and bit prefix) with counts and weighted log
    probability, and per window and bit the mixed probability of the bit at its
    root (NaN if the root context never came up in training).
    """
    roots, mixed = [], np.empty((8, len(keys)))
    last = keys & 255
    for i in range(8):
        prefix, bit = (256 | last) >> (8 - i), (last >> (7 - i) & 1).astype(bool)
        levels = []
        nodes, at = np.unique((keys >> 8) << 8 | prefix, return_inverse=True)
        zeros, ones = np.bincount(at, n * ~bit, len(nodes)), np.bincount(at, n * bit, len(nodes))
        log_p = kt_log_probability(zeros, ones)
        levels.append((at, zeros, ones, np.ones(len(nodes))))
        for depth in range(DEPTH - 1, ROOT_DEPTH - 1, -1):
            context = nodes >> 8 & ((1 << 8 * depth) - 1)
            nodes, parent, zeros, ones, below = _merge(context << 8 | nodes & 255, zeros, ones, log_p)
            log_p, weight = _weighted(zeros, ones, below)
            at = parent[at]
            levels.append((at, zeros, ones, weight))
        roots.append(pd.DataFrame({"node": nodes, "zeros": zeros, "ones": ones, "log_p": log_p}))
        chance = np.full(len(keys), np.nan)
        for at, zeros, ones, weight in levels:
            chance = _mix(chance, zeros[at], ones[at], weight[at], bit)
        mixed[i] = chance
    return pd.concat(roots), mixed


def _mix(deeper: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """A node's prediction: its own alone where deeper contexts are new, unknown where it is new itself."""
    own = _chance(zeros, ones, bit)
    mixed = np.where(np.isnan(deeper), own, weight * own + (1 - weight) * deeper)
    return np.where(zeros + ones > 0, mixed, np.nan)


class TreeTop:
    """The nodes of depths 0 and 1 as arrays by last byte and bit prefix: 65,536 entries at most."""

    def __init__(self, nodes: pd.DataFrame):
        shape = (256, 256)
        self.zeros, self.ones, below = (np.zeros(shape) for _ in range(3))
        at = (nodes["node"].to_numpy() >> 8, nodes["node"].to_numpy() & 255)
        self.zeros[at], self.ones[at], below[at] = nodes["zeros"], nodes["ones"], nodes["below"]
        log_p, self.weight = _weighted(self.zeros, self.ones, below)
        self.zeros0, self.ones0 = self.zeros.sum(axis=0), self.ones.sum(axis=0)
        self.weight0 = _weighted(self.zeros0, self.ones0, log_p.sum(axis=0))[1]

    def log10_probability(self, keys: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Log10 probability of each window's last byte after the bytes before it."""
        last, before, total = keys & 255, keys >> 8 & 255, np.zeros(len(keys))
        for i in range(8):
            prefix, bit = (256 | last) >> (8 - i), (last >> (7 - i) & 1).astype(bool)
            at = (before, prefix)
            chance = _mix(mixed[i], self.zeros[at], self.ones[at], self.weight[at], bit)
            chance = _mix(chance, self.zeros0[prefix], self.ones0[prefix], self.weight0[prefix], bit)
            total += np.log10(np.where(np.isnan(chance), 0.5, chance))
        return total


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Consecutive rows of about _SLICE_BYTES of text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= _SLICE_BYTES:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def _counted(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def _text_words(text: str | None) -> np.ndarray:
    """The key of each word and of the text's end; all are negative."""
    return np.append(as_long(word_hashes(text)) | _WORD, _END)


def _block_units(block: pd.DataFrame) -> pd.DataFrame:
    """The distinct words and windows of a block's texts, with how often its training texts hold them."""
    parts = []
    for rows in _slices(block["text"]):
        for held_out, texts in block.iloc[rows].groupby("held_out")["text"]:
            texts = texts.tolist()
            for found in (np.concatenate([_text_words(t) for t in texts]), _text_windows([coded_text(t) for t in texts])):
                keys, n = np.unique(found, return_counts=True)
                parts.append((keys, n * (not held_out)))
        if len(parts) >= 12:  # keeps what waits to be merged small
            parts = [_counted(parts)]
    return pd.DataFrame(dict(zip(("key", "n"), _counted(parts)))).assign(block=block["block"].iloc[0])


def score_texts(docs: DataFrame, folds: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score every document row by a model of the rows outside fold 0.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (log10 probability under smoothed word
    frequencies), score (under the context trees) and bits_per_byte of the coded
    text. A null text scores as an empty one, which still has its end; repeated
    rows are all learned from and returned; other columns are not read. Without
    training rows every bit has probability 1/2 and base_score is 0.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(4 * spark.sparkContext.defaultParallelism, size // block_bytes + 1)
    blocks = docs.select("doc_id", text.alias("text"), (crc_fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                         F.pmod(F.xxhash64("doc_id", text), F.lit(n_blocks)).alias("block"))

    units = saved(blocks.groupBy("block").applyInPandas(
        _block_units, "key long, n long, block long"), "block-units")
    counts = saved(units.groupBy("key").agg(F.sum("n").alias("n")), "unit-counts")
    seen = counts.where("key < 0").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                                       F.count_if(F.col("n") > 0).alias("v")).first()
    train_tokens, smoothed = seen["n"], seen["n"] + 0.1 * (seen["v"] + 1)

    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * ROOT_DEPTH) - 1))
    grams = counts.where("key >= 0").withColumn("root", context)

    def roots(group: pd.DataFrame) -> pd.DataFrame:
        return fill_subtrees(group["key"].to_numpy(), group["n"].to_numpy())[0]

    nodes = grams.groupBy("root").applyInPandas(roots, "node long, zeros double, ones double, log_p double")
    above = (F.shiftright("node", 8).bitwiseAND(F.lit(255)) * 256 + F.col("node").bitwiseAND(F.lit(255))).alias("node")
    top = TreeTop(nodes.groupBy(above).agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"),
                                           F.sum("log_p").alias("below")).toPandas())  # 65,536 rows at most

    def valued(group: pd.DataFrame) -> pd.DataFrame:
        keys = group["key"].to_numpy()
        mixed = fill_subtrees(keys, group["n"].to_numpy())[1]
        return pd.DataFrame({"key": keys, "value": top.log10_probability(keys, mixed).astype(np.float32)})

    values = counts.where("key < 0").select("key", F.col("n").cast("double").alias("value")) \
        .unionByName(grams.groupBy("root").applyInPandas(valued, "key long, value double"))
    known = units.select("block", "key").join(values, "key")

    def score(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        index, found, out = pd.Index(values["key"].to_numpy()), values["value"].to_numpy(), []
        for rows in _slices(texts["text"]):
            part = texts.iloc[rows]
            words, coded = [_text_words(t) for t in part["text"]], [coded_text(t) for t in part["text"]]
            n = found[index.get_indexer(np.concatenate(words))]
            log_p = found[index.get_indexer(_text_windows(coded))]
            n_tokens, n_bytes = np.array(list(map(len, words))), np.array(list(map(len, coded)))
            per_text = lambda x, sizes: np.add.reduceat(x, np.cumsum(sizes) - sizes)
            score = per_text(log_p, n_bytes)
            out.append(pd.DataFrame({
                "doc_id": part["doc_id"].astype("Int64").to_numpy(), "held_out": part["held_out"].to_numpy(),
                "n_tokens": n_tokens, "n_known": per_text((n > 0).astype(np.int64), n_tokens),
                "train_tokens": train_tokens, "base_score": per_text(np.log10((n + 0.1) / smoothed), n_tokens),
                "score": score, "bits_per_byte": -score / np.log10(2) / n_bytes}))
        return pd.concat(out) if out else pd.DataFrame()

    return blocks.groupBy("block").cogroup(known.groupBy("block")).applyInPandas(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
               "base_score double, score double, bits_per_byte double")

"""Aligns two tokenizers' tokens of the same text and counts which token pairs go together.

Both tokenizers cut the same bytes. Where tokens of both end at one byte, a group
ends. Tokens mostly correspond one to one, so the aligner compares the end offsets
of both sides at the current index shift in probes that double in length, and so
jumps whole stretches of equal ends at once. Where the ends differ it walks to the
next common end and goes on with the new shift.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import saved

PAIR = 1 << 32  # an id pair's code is the first id times this plus the second
FIRST_PROBE = 4  # end offsets compared at once at the start of a stretch
BROADCAST_PAIRS = 1_000_000  # counts of at most so many id pairs are sent to every executor
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_COLUMNS = {"row": "long", "doc_id": "long", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
            "groups_sha256": "string", "pairs": "array<long>", "times": "array<int>"}


class Side(NamedTuple):
    """One tokenizer: how it encodes a text and which bytes each of its tokens stands for."""
    encode: Callable[[str], Sequence[int]]
    token_bytes: np.ndarray
    lengths: np.ndarray


def _side(encode: Callable[[str], Sequence[int]], token_bytes: list[bytes]) -> Side:
    return Side(encode, np.array(token_bytes, object), np.array([len(x) for x in token_bytes]))


@lru_cache(maxsize=2)
def byte_level_side(definition: str) -> Side:
    """A byte-level BPE tokenizer from its JSON definition; a space is put before the text.

    The vocabulary's ids follow the order of the merges, so they serve as ranks.
    """
    import tiktoken
    model = json.loads(definition)
    if model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"]:
        raise ValueError("the first tokenizer must be a plain byte-level one")
    special = {t["content"] for t in model["added_tokens"]}
    # Printable bytes stand for themselves in the vocabulary, the others for characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    token_bytes = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        token_bytes[i] = token
    return _side(lambda text: encoding.encode_ordinary(" " + text), token_bytes)


@lru_cache(maxsize=2)
def piece_side(model: bytes) -> Side:
    """A sentencepiece tokenizer from its model file's content; it puts the space there itself."""
    import sentencepiece
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    token_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
                   else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(pieces.vocab_size())]
    return _side(pieces.encode, token_bytes)


def common_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before each end offset that both sides have.

    ``a`` and ``b`` are the ascending end offsets; the last ones are equal.
    """
    n, a, b = len(a), [*a, -1], [*b, -2]  # the last entries differ, so no probe passes the end
    starts, shifts, counts = [], [], []  # stretches of equal ends
    i = shift = 0
    while i < n:
        start, step = i, FIRST_PROBE
        while a[i:i + step] == b[i + shift:i + shift + step]:
            i += step
            step *= 2
        while step := step // 2:
            if a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
        starts.append(start)
        shifts.append(shift)
        counts.append(i - start)
        if i < n:  # walk to the next common end, which begins the next stretch
            j = i + shift
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
            shift = j - i
    counts = np.array(counts)
    cut_a = np.arange(1, counts.sum() + 1) + np.repeat(starts - counts.cumsum() + counts, counts)
    return cut_a, cut_a + np.repeat(shifts, counts)


@lru_cache(maxsize=4)
def _written(count: int, end: str) -> np.ndarray:
    """The ids below ``count`` in decimal, each followed by ``end``."""
    return np.array([f"{i}{end}" for i in range(count)], object)


def groups_text(a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray, sizes: tuple[int, int]) -> str:
    """The groups as ``a1,a2|b1;a3|b2,b3``: ids of each side in order, groups parted by semicolons."""
    out = np.empty(len(a) + len(b), object)
    at_a = np.arange(len(a)) + np.repeat(np.append(0, cut_b[:-1]), np.diff(cut_a, prepend=0))
    at_b = np.arange(len(b)) + np.repeat(cut_a, np.diff(cut_b, prepend=0))
    out[at_a], out[at_b] = _written(sizes[0], ",")[a], _written(sizes[1], ",")[b]
    out[at_a[cut_a - 1]] = _written(sizes[0], "|")[a[cut_a - 1]]
    out[at_b[cut_b - 1]] = _written(sizes[1], ";")[b[cut_b - 1]]
    return "".join(out.tolist())[:-1]


def align(text: str | None, first: Side, second: Side) -> tuple:
    """(n_a, n_b, n_groups, n_links, SHA-256 of the groups, id pairs, how often each is linked)."""
    nothing = (0, 0, 0, 0, "", [], [])
    if not text:
        return nothing
    a, b = (np.array(side.encode(text), np.int64) for side in (first, second))
    if any(b"".join(side.token_bytes[ids].tolist()) != b" " + text.encode() for side, ids in ((first, a), (second, b))):
        return nothing
    end_a, end_b = first.lengths[a].cumsum(), second.lengths[b].cumsum()
    cut_a, cut_b = common_ends(end_a.tolist(), end_b.tolist())
    digest = hashlib.sha256(groups_text(a, b, cut_a, cut_b, (len(first.lengths), len(second.lengths))).encode())
    # Two tokens overlap up to the end of the shorter one, so every distinct end is one link.
    inner = np.ones(len(b), bool)
    inner[cut_b - 1] = False
    links = np.concatenate([a * PAIR + b[np.searchsorted(end_b, end_a)],
                            a[np.searchsorted(end_a, end_b[inner])] * PAIR + b[inner]])
    pairs, times = np.unique(links, return_counts=True)
    return len(a), len(b), len(cut_a), len(links), digest.hexdigest(), pairs, times.astype(np.int32)


def aligned_texts(docs: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row per document row with its counts and its linked id pairs; ``row`` tells rows apart."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first, second = byte_level_side(byte_level), piece_side(pieces)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.iloc[start:start + 1000]
                rows = [(row + i, doc_id, *align(text, first, second))
                        for i, (doc_id, text) in enumerate(zip(part["doc_id"], part["text"]))]
                row += len(part)
                yield pd.DataFrame(rows, columns=list(_COLUMNS)).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(run, ", ".join(f"{c} {t}" for c, t in _COLUMNS.items()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, documents, best): how many documents link an id pair, and whether no pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    highest = counts.groupBy(F.expr(f"pair DIV {PAIR}").alias("first")).agg(F.max("documents").alias("highest"))
    return counts.join(highest, F.expr(f"pair DIV {PAIR}") == F.col("first")) \
        .select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))


def alignment_report(docs: DataFrame, byte_level: str, pieces: bytes,
                     broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per document row.

    ``byte_level`` is the JSON definition of a byte-level BPE tokenizer, ``pieces``
    the content of a sentencepiece model, so executors need no files. Null and empty
    texts, and texts that a tokenizer does not give back byte by byte, have no
    tokens: zeros and an empty hash. Repeated rows are documents of their own.
    Columns other than doc_id and text are not read.

    Counts of id pairs are joined to the documents on each executor. Of more than
    ``broadcast_pairs`` pairs only those that hold at least that share of all rows
    are sent there; the rare others, none of which is a hot key, are joined by a shuffle.
    """
    aligned = saved(aligned_texts(docs, byte_level, pieces), "aligned")
    counts = saved(pair_counts(aligned), "pair-counts")
    n_pairs, total = counts.agg(F.count(F.lit(1)), F.coalesce(F.sum("documents"), F.lit(0))).first()
    links = aligned.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("documents") * F.col("times")).alias("count_sum")]
    if n_pairs <= broadcast_pairs:
        scores = links.join(F.broadcast(counts), "pair").groupBy("row").agg(*sums)
    else:
        frequent = F.col("documents") * broadcast_pairs >= total
        rare = links.join(F.broadcast(counts.where(frequent).select("pair")), "pair", "left_anti")
        scores = links.join(F.broadcast(counts.where(frequent)), "pair").groupBy("row").agg(*sums) \
            .unionByName(rare.join(counts.where(~frequent), "pair").groupBy("row").agg(*sums)) \
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "times").join(scores, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")

"""Token counts of whole documents under a public tokenizer.

Short texts are encoded whole. A huge text is cut into overlapping chunks that
Spark spreads over tasks. Each chunk is encoded with offsets and counts only the
tokens between its two splice points. A splice point is a single space between
two characters that are not white space: the tokenizer's split pattern always
starts a new piece there, so both chunks that overlap it must break there too.
Every chunk checks that they do; a document for which one fails is encoded again
with overlaps eight times as wide, at last whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import row_key, saved

CHUNK_CHARS = 40_000
OVERLAP_CHARS = 256
TOKEN_LIMIT = 1024
_SPLICE = re.compile(r"(?<=\S) (?=\S)")
CHUNK_TYPE = "array<struct<part:int,text:string,core_start:int,core_end:int>>"


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunks(text: str, chunk_chars: int, overlap: int) -> list[tuple[int, str, int, int]]:
    """(part, chunk text, core start, core end): cores tile the text, chunks overlap around them."""
    cuts = [0]
    while len(text) - cuts[-1] > chunk_chars and (m := _SPLICE.search(text, cuts[-1] + chunk_chars)):
        cuts.append(m.start())
    cuts.append(len(text))
    out = []
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        start = max(0, a - overlap)
        out.append((part, text[start:b + overlap], a - start, b - start))
    return out


def core_tokens(encoding, core_start: int, core_end: int) -> int | None:
    """Tokens inside the core; None if a token crosses one of its ends."""
    count = 0
    for a, b in encoding.offsets:
        if a < core_start < b or a < core_end < b:
            return None
        count += core_start <= a < core_end
    return count


def _whole_counts(definition: str):
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(definition)
        for texts in batches:
            counts = []
            for i in range(0, len(texts), 64):
                counts += map(len, tokenizer.encode_batch_fast(texts.iloc[i:i + 64].tolist(), add_special_tokens=False))
            yield pd.Series(counts, dtype="int64")
    return count


def _chunk_counts(definition: str):
    @F.pandas_udf("long")
    def count(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        tokenizer = _tokenizer(definition)
        for texts, starts, ends in batches:
            yield pd.Series([core_tokens(tokenizer.encode(t, add_special_tokens=False), a, b)
                             for t, a, b in zip(texts, starts, ends)], dtype="Int64")
    return count


def _cut(chunk_chars: int, overlap: int):
    @F.pandas_udf(CHUNK_TYPE)
    def cut(texts: pd.Series) -> pd.Series:
        names = ("part", "text", "core_start", "core_end")
        return pd.Series([[dict(zip(names, c)) for c in chunks(t, chunk_chars, overlap)] for t in texts], dtype=object)
    return cut


def _spliced(huge: DataFrame, definition: str, chunk_chars: int, overlap: int) -> DataFrame:
    """(key, n_tokens) of each distinct huge text; n_tokens is null where a splice failed."""
    parts = huge.select("key", F.explode(_cut(chunk_chars, overlap)("text")).alias("c")).select("key", "c.*")
    spread = parts.repartition(F.xxhash64("key", "part"))
    counted = spread.select("key", "part", _chunk_counts(definition)("text", "core_start", "core_end").alias("n"))
    once = counted.groupBy("key", "part").agg(F.max("n").alias("n"))
    return once.groupBy("key").agg(
        F.when(F.count("n") == F.count(F.lit(1)), F.sum("n")).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) per document row.

    ``tokenizer_json`` is the tokenizer's definition, not a path, so executors
    need no file. Null and empty texts have 0 bytes and 0 tokens; repeated rows
    are all returned; columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    is_huge: Column = F.length("text") > chunk_chars
    short = rows.where(~is_huge).select("doc_id", "n_bytes", _whole_counts(tokenizer_json)("text").alias("n_tokens"))
    huge = rows.where(is_huge).withColumn("key", row_key(F.col("doc_id"), F.col("text")))
    counts = saved(_spliced(huge, tokenizer_json, chunk_chars, overlap), "token-counts")
    while failed := counts.where("n_tokens IS NULL").count():
        overlap *= 8
        chunk_chars *= 8
        again = huge.join(counts.where("n_tokens IS NULL").select("key"), "key", "left_semi")
        redone = _spliced(again, tokenizer_json, chunk_chars, overlap)
        counts = saved(counts.where("n_tokens IS NOT NULL").unionByName(redone), f"token-counts-{failed}")
    long_rows = huge.select("doc_id", "n_bytes", "key").join(counts, "key").select("doc_id", "n_bytes", "n_tokens")
    return short.unionByName(long_rows)


def token_report(docs: DataFrame, tokenizer_json: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Token counts with a flag for documents longer than ``limit`` tokens."""
    return count_tokens(docs, tokenizer_json).withColumn("over_limit", F.col("n_tokens") > limit)

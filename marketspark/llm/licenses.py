"""Finds license notices in documents by an exact set-similarity join.

A text block is a window of words that starts every half window, so any notice
of up to half a window lies whole in some block. Every template is compared with
windows of its own size. A block matches it if it holds at least ``threshold`` of the
template's distinct words, among them those that name the license.
Template words are ordered by the number of documents they occur in, rarest
first. A matching block must then share one of the first few words of that order
with the template (prefix filter), hold enough template words at all (length
filter) and have enough of them left after the shared word (positional filter);
only the pairs that pass are compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.tables import row_key, saved

# Phrases that count wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Notices by which public licenses are declared: label, text, and the words that tell the license from others.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at", "apache 2"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", "redistribution binary"),
    ("bsd", "Released under the BSD License", "bsd"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", "cc nc"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", "cc sa"),
    ("gpl-3.0", "Licensed under the GNU General Public License, version 3", "gnu general 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
                "option) any later version", "gnu general 3"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
                  "and associated documentation files, to deal in the Software without restriction", "granted charge"),
    ("mpl-2.0", "Licensed under the Mozilla Public License, version 2.0", "mozilla 2"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at", "mozilla 2"),
)
THRESHOLD = 0.8

# ASCII letters and digits stay, in lower case; other ASCII separates words; all else belongs to words.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SCAN_TYPE = ("struct<n_words:long,places:array<struct<word:long,label:string>>,"
              "blocks:array<struct<half:int,tokens:array<int>>>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORD_BYTES).split()


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(index of the first word, label) of every place where a phrase's words are consecutive."""
    line, places = b" " + b" ".join(words) + b" ", []
    for phrase, label in phrases.items():
        wanted = f" {phrase} ".encode()
        at, counted, word = line.find(wanted), 0, 0
        while at >= 0:
            word += line.count(b" ", counted, at)
            counted = at
            places.append((word, label))
            at = line.find(wanted, at + 1)
    return sorted(places)


def half_window(notice: str) -> int:
    """Half the words of the windows that a notice is compared with: its length, up to the next power of two."""
    return 1 << (len(words_of(notice)) - 1).bit_length()


def text_blocks(words: list[bytes], rank: Mapping[bytes, int],
                rare: Mapping[int, frozenset[bytes]]) -> list[tuple[int, list[int]]]:
    """(half, sorted template word ranks) of each window that holds one of the ``rare`` words for its size."""
    blocks = []
    for half, prefixes in rare.items():
        if not prefixes.isdisjoint(words):
            starts = {max(0, i // half - k) * half for i, w in enumerate(words) if w in prefixes for k in (0, 1)}
            blocks += [(half, sorted({rank[w] for w in words[s:s + 2 * half] if w in rank})) for s in sorted(starts)]
    return blocks


def _vocabulary_udf(vocabulary: frozenset[bytes]):
    @F.pandas_udf("array<string>")
    def present(texts: pd.Series) -> pd.Series:
        return pd.Series([[w.decode() for w in vocabulary.intersection(words_of(t))] for t in texts], dtype=object)
    return present


def _scan_udf(phrases: Mapping[str, str], rank: Mapping[bytes, int], rare: Mapping[int, frozenset[bytes]]):
    @F.pandas_udf(_SCAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                rows.append((len(words), [{"word": i, "label": x} for i, x in phrase_places(words, phrases)],
                             [{"half": h, "tokens": t} for h, t in text_blocks(words, rank, rare)]))
            yield pd.DataFrame(rows, columns=["n_words", "places", "blocks"])
    return scan


def license_report(docs: DataFrame, phrases: Mapping[str, str] = PHRASES,
                   notices: Sequence[tuple[str, str, str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """Phrase places and license labels of every document row.

    ``labels`` holds the phrase labels and those of matched notices; ``score`` is
    1 where a phrase stands and otherwise the best share of a notice's words
    found. Null and empty texts have no words, labels or score; repeated rows are
    all returned; columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    vocabulary = frozenset(w for _, text, _ in notices for w in words_of(text))

    found_in = docs.select(F.explode(_vocabulary_udf(vocabulary)("text")).alias("word")).groupBy("word").count()
    n_docs = {r["word"].encode(): r["count"] for r in found_in.collect()}  # one row per template word
    rank = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (n_docs.get(w, 0), w)))}

    index, rare = [], {}
    by_rank = {i: w for w, i in rank.items()}
    for label, text, names in notices:
        order, half = sorted({rank[w] for w in words_of(text)}), half_window(text)
        needed = math.ceil(threshold * len(order) - 1e-9)
        prefix = order[:len(order) - needed + 1]
        index += [(t, half, i, label, order, [rank[w] for w in words_of(names)], needed) for i, t in enumerate(prefix)]
        rare[half] = rare.get(half, frozenset()).union(by_rank[t] for t in prefix)
    prefixes = spark.createDataFrame(
        index, "token int, half int, template_at int, label string, template array<int>, names array<int>, needed int")

    scanned = saved(docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"),
                                _scan_udf(phrases, rank, rare)("text").alias("s"))
                    .select("doc_id", "key", "s.*"), "license-scan")
    blocks = scanned.where(F.size("blocks") > 0).select("key", F.explode("blocks").alias("b")) \
        .select("key", "b.half", "b.tokens", F.posexplode("b.tokens").alias("block_at", "token"))
    left = F.least(F.size("template") - F.col("template_at"), F.size("tokens") - F.col("block_at"))
    shared = F.size(F.array_intersect("tokens", "template"))
    matches = blocks.join(F.broadcast(prefixes), ["token", "half"]) \
        .where((F.size("tokens") >= F.col("needed")) & (left >= F.col("needed"))) \
        .withColumn("shared", shared).where("shared >= needed AND size(array_except(names, tokens)) = 0") \
        .groupBy("key").agg(F.collect_set("label").alias("notices"),
                            F.max(F.col("shared") / F.size("template")).alias("containment"))

    joined = scanned.join(matches, "key", "left")
    base = F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"])))
    starts = F.transform("places", lambda p: p["word"])
    return joined.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.coalesce("notices", F.array().cast("array<string>")))),
                     ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"))

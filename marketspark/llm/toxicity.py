"""Scores documents for toxicity after undoing disguised spellings.

Disguise is treated as a noisy channel: a writer replaces letters by look-alike
digits and signs, repeats them, or puts spaces and marks between them. Each odd
token, or run of single characters, is a lattice of the letters every character may
stand for, in which a gap may join two letters or part two words. The Viterbi
algorithm picks the reading that a character trigram model of the whole corpus
finds likeliest.

A lexicon of telling words and word beginnings is learned from labelled documents.
A logistic regression on how many restored words of a document it covers, next to
how many words there are, gives the score.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.llm.near_duplicates import shingle_set
from marketspark.llm.tables import crc_fold, saved

LETTERS = 28  # a word's edge, a to z, and one class for all other letters
# Letters that a sign commonly stands for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e"}
# Natural-log costs of a look-alike, of an inserted sign and of a letter written twice.
SWAP_COST, DROP_COST, REPEAT_COST = 0.5, 2.0, 1.5
SAMPLE_DOCS = 10_000  # labelled documents the model is fitted on, at most
STEM_LETTERS = (5, 7)  # beginnings of longer words that can enter the lexicon
LEXICON = 2_000  # entries at most
LIFT_SHARE, LEAST_LIFT = 0.3, 3.0  # of the most telling entry's lift, and at least, what an entry needs
RIDGE = 0.01

_SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~€«»¿¡„“”’…"
_LONG_RUN = re.compile(r"(.)\1{2,}")
_DOUBLE = re.compile(r"(.)\1")
_NO_LOOKALIKES = "".join(c for c in _SIGNS if c not in LOOKALIKES)
_SINGLE = rf"(?:[^\W_]|[{re.escape(''.join(LOOKALIKES))}])"
_SPACED = re.compile(rf"(?<!\S)(?:{_SINGLE}\s{{1,3}}){{2,60}}{_SINGLE}(?!\S)")  # longer runs are read in parts
_CLASSES = np.zeros(256, np.int64)
_CLASSES[97:123] = _CLASSES[65:91] = range(1, 27)
_CLASSES[128:] = 27


def _letter_class(c: str) -> int:
    return ord(c) - 96 if "a" <= c <= "z" else 27


def restore(token: str, logp: np.ndarray) -> str:
    """The likeliest plain spelling of an odd token under trigram log probabilities [a, b, next].

    A space in the token may part two words of the spelling or mean nothing.
    """
    paths = {(0, 0): (0.0, "")}  # the last two letter classes -> best score and spelling
    last = ""
    for c in token:
        if c == " ":
            for (a, b), (score, spelt) in list(paths.items()):
                parted = score + logp[a, b, 0]
                if b and ((0, 0) not in paths or parted > paths[0, 0][0]):
                    paths[0, 0] = (parted, f"{spelt} ")
            continue
        if c.isalpha():
            choices = [(c, 0.0)] + ([("", REPEAT_COST)] if c == last else [])
        else:
            choices = [(x, SWAP_COST) for x in LOOKALIKES.get(c, "")]
            if not (choices and c.isdigit()):
                choices.append(("", DROP_COST))
        last, step = c, {}
        for (a, b), (score, spelt) in paths.items():
            for letter, cost in choices:
                to = (b, _letter_class(letter)) if letter else (a, b)
                new = score - cost + (logp[a, b, to[1]] if letter else 0.0)
                if to not in step or new > step[to][0]:
                    step[to] = (new, spelt + letter)
        paths = step
    return max((score + logp[a, b, 0], spelt) for (a, b), (score, spelt) in paths.items())[1]


def plain_word(token: str, logp: np.ndarray) -> str:
    """A lower-case token without surrounding signs, restored if it looks disguised."""
    core = token.strip(_SIGNS)
    swapped_start = token[:1] in LOOKALIKES and token[1:2].isalpha()
    if core.isalpha() and not swapped_start and not _LONG_RUN.search(core):
        return core
    if not any(map(str.isalpha, core)):
        return ""
    core = token if swapped_start else core
    return restore(_LONG_RUN.sub(r"\1\1", core.rstrip(_SIGNS)), logp)


def readings(token: str, logp: np.ndarray) -> list[str]:
    """The words a lower-case token may stand for.

    A doubled letter may belong to the word or disguise it, so such a token is read
    both ways. A token of look-alikes only is read as letters. A run of single
    characters with spaces between them is read as the words it spells.
    """
    if " " in token:
        return sorted(set(restore(token, logp).split()))
    found = {plain_word(token, logp)}
    core = token.strip(_SIGNS)
    if core.isalpha() and _DOUBLE.search(core):
        short = _LONG_RUN.sub(r"\1\1", core)
        found |= {short, restore(short, logp)}
    for part in {core, token.strip(_NO_LOOKALIKES)}:
        if part and all(c in LOOKALIKES for c in part):
            found.add(restore(_LONG_RUN.sub(r"\1\1", part), logp))
    return sorted(found - {""})


def document_words(text: str | None, known: dict, read) -> list:
    """``read`` of each distinct token of a text, spaced-out words included; ``known`` remembers its results."""
    if not text:
        return []
    low = text.lower()
    tokens = set(low.split())
    tokens.update(" ".join(m[0].split()) for m in _SPACED.finditer(low) if any(map(str.isalpha, m[0])))
    out = []
    for token in tokens:
        found = known.get(token)
        if found is None:
            found = read(token)
            if len(known) < 500_000:
                known[token] = found
        out.append(found)
    return out


def entries_of(word: str) -> list[str]:
    """The lexicon entries that cover a word: itself and its beginnings, marked with a star."""
    return [word, *(f"{word[:n]}*" for n in STEM_LETTERS if len(word) > n)] if word else []


def trigram_log_probabilities(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter class given the two before it, from all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LETTERS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    x = _CLASSES[np.frombuffer(f"  {text}  ".encode(), np.uint8)]
                    total += np.bincount((x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:], minlength=LETTERS ** 3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    rows = docs.select("text").mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    counts = np.full(LETTERS ** 3, 0.1)
    for r in rows.collect():  # at most LETTERS ** 3 rows
        counts[r["gram"]] += r["n"]
    counts = counts.reshape(LETTERS, LETTERS, LETTERS)
    counts[0, 0] = counts[:, 0].sum(axis=0)  # a word's first letter, whatever stands before the gap
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def _features(telling, words) -> np.ndarray:
    """Rows of the regression from the number of telling words and of all words."""
    telling, words = np.asarray(telling, float), np.asarray(words, float)
    return np.stack([np.log1p(telling), telling > 0, np.log1p(words), np.ones(len(words))], axis=1)


@dataclass
class ToxicityModel:
    """A lexicon and the weights of the regression, with the character model that restores words."""

    logp: np.ndarray
    weights: np.ndarray
    lexicon: frozenset[str] = frozenset()

    def score_column(self, text):
        """Probability that a text is toxic; a null text counts as an empty one."""
        logp, weights, lexicon = self.logp, self.weights, self.lexicon

        def is_telling(token: str) -> bool:
            return any(not lexicon.isdisjoint(entries_of(w)) for w in readings(token, logp))

        @F.pandas_udf("double")
        def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            known: dict[str, bool] = {}
            for texts in batches:
                found = [document_words(t, known, is_telling) for t in texts]
                margin = _features(list(map(sum, found)), list(map(len, found))) @ weights
                yield pd.Series(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

        return score(text)


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Newton's method for ridge-penalised logistic regression; the last column is the intercept."""
    w = np.zeros(x.shape[1])
    penalty = np.full(len(w), ridge)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
        w += step * min(1.0, 5 / (np.abs(step).max() + 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, sample_docs: int = SAMPLE_DOCS,
                 max_entries: int = LEXICON) -> ToxicityModel:
    """Fit on labelled documents outside fold 0, at most ``sample_docs`` of them.

    The lexicon holds the ``max_entries`` most telling entries at most; the bound on the
    labelled documents bounds how many there are to choose from.

    Null labels are skipped and a document labelled twice counts as toxic if any
    label says so. Without labels of both kinds, every text gets the share of
    toxic labels (0 without any).
    """
    logp = trigram_log_probabilities(docs)
    fold = crc_fold(F.col("doc_id"), folds)
    sample = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & (fold != 0)) \
        .groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs)

    def entries(token: str) -> list[str]:
        return [e for w in readings(token, logp) for e in entries_of(w)]

    @F.pandas_udf("struct<family:long,entries:array<array<string>>>")
    def read(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, list[str]] = {}
        for texts in batches:
            shingles = [shingle_set(t) for t in texts]
            yield pd.DataFrame({"family": [int(x.min().astype(np.int64)) if len(x) else 0 for x in shingles],
                                "entries": [document_words(t, known, entries) for t in texts]})

    # Copies of one text mostly share their smallest shingle hash and count once.
    sampled = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # sample_docs rows at most
                    .select("doc_id", "toxic", read("text").alias("r")).groupBy("toxic", "r.family")
                    .agg(F.min_by("r.entries", F.struct("doc_id", "r.entries")).alias("entries")), "toxicity-sample")
    totals = sampled.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    n, bad = totals["n"], totals["bad"]
    if not 0 < bad < n:
        rate = min(max(bad / n if n else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel(logp, np.array([0.0, 0.0, 0.0, math.log(rate / (1 - rate))]))
    in_bad, expected = F.sum("toxic"), F.count(F.lit(1)) * (bad / n)
    found = sampled.select("toxic", F.explode(F.array_distinct(F.flatten("entries"))).alias("entry")).groupBy("entry") \
        .agg(((in_bad - expected) / F.sqrt(expected + 1)).alias("lift")) \
        .orderBy(F.desc("lift"), "entry").limit(max_entries).collect()
    needed = max(LEAST_LIFT, LIFT_SHARE * found[0]["lift"]) if found else 0
    lexicon = frozenset(r["entry"] for r in found if r["lift"] >= needed)
    listed = F.array(*map(F.lit, sorted(lexicon))).cast("array<string>")
    rows = sampled.select("toxic", F.size(F.filter("entries", lambda e: F.arrays_overlap(e, listed))).alias("telling"),
                          F.size("entries").alias("words")).toPandas()  # sample_docs rows at most
    weights = _fit_logistic(_features(rows["telling"], rows["words"]), rows["toxic"].to_numpy(float), RIDGE)
    return ToxicityModel(logp, weights, lexicon)


def toxicity_report(docs: DataFrame, labels: DataFrame, folds: int = 5) -> DataFrame:
    """(doc_id, held_out, score, predicted) per document row; fold 0 is held out from fitting.

    Repeated rows are all scored; columns other than doc_id and text are not read.
    """
    model = fit_toxicity(docs, labels, folds)
    scored = docs.select("doc_id", (crc_fold(F.col("doc_id"), folds) == 0).alias("held_out"),
                         model.score_column(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

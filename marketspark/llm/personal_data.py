"""Finds personal data in text.

Regular expressions propose spans, checksums (Luhn for payment cards, mod-97 for
bank account numbers) and value ranges confirm them, and words just before a
span raise its score. Spans of the kinds in ``ALWAYS`` are kept once confirmed;
the other kinds need a score of at least ``min_score``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
ALWAYS = ("email", "ip", "card", "phone")

# How sure a confirmed span is without context, and the words that make it surer.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "ssn": 0.3}
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|debit|payment", re.I),
    "phone": re.compile(r"phone|mobile|\btel\b|call|fax", re.I),
    "iban": re.compile(r"iban|account|bank", re.I),
    "ssn": re.compile(r"ssn|social security|tax id", re.I),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGIT = re.compile(r"[0-9]")
# A run of digits either starts a match at its first digit or holds none, so the
# possessive forms find what the plain ones do, in linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an account number by country.
_IBAN_LENGTHS = {c[:2]: int(c[2:]) for c in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30").split()}
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # digit sums of twice 0 to 9

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"


def passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, without capitals and digits that follow them."""
    found = _IBAN.search(text)
    while found:
        start, end = found.span()
        length, ends = _IBAN_LENGTHS.get(text[start:start + 2]), [end]
        for at in range(start, end):
            if text[at] == " " and at - start - text.count(" ", start, at) == length:
                ends.insert(0, at)
        end = next((e for e in ends if passes_mod97(text[start:e].replace(" ", ""))), None)
        if end:
            yield start, end
        found = _IBAN.search(text, end or start + 1)


def _confirmed(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in found.split("."))
    if kind == "ssn":
        return True
    n_digits = len(digits := re.sub(r"[^0-9]", "", found))
    return 8 <= n_digits <= 15 if kind == "phone" else 16 <= n_digits <= 19 and passes_luhn(digits)


def find_spans(text: str | None, min_score: float = 0.5) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span by kind, then start; offsets in code points."""
    if not text:
        return []
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE), ("iban", None), ("ssn", _SSN)):
            spans += [(kind, *at) for at in _ibans(text)] if kind == "iban" else \
                [(kind, *m.span()) for m in pattern.finditer(text) if _confirmed(kind, m[0])]
    scored = []
    for kind, start, end in spans:
        near = CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, PRIOR[kind] + (CONTEXT_BONUS if near else 0.0))
        if kind in ALWAYS or score >= min_score:
            scored.append((kind, start, end, score))
    return scored


def personal_data_spans(text: Column, min_score: float = 0.5) -> Column:
    """Array of (kind, start, end, score) found in a text column; empty for null or empty text."""
    @F.pandas_udf(SPANS_TYPE)
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t, min_score)]
                             for t in texts], dtype=object)

    return spans(text)


def redacted(text: str | None, spans: list[tuple[str, int, int, float]]) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlaps go to the earlier span."""
    if text is None:
        return None
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"<{kind}>"]
            done = end
    return "".join(out) + text[done:]


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and positions of personal data per document.

    Null and empty texts give zero counts and empty strings; repeated rows are
    reported as often as they occur; columns other than doc_id and text are ignored.
    """
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = docs.select("doc_id", personal_data_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in ALWAYS),
        F.sha2(joined(F.filter("found", lambda s: s["kind"].isin(*ALWAYS))), 256).alias("base_sha256"),
        joined(F.col("found")).alias("spans"),
        F.coalesce(F.array_max(F.transform("found", lambda s: s["score"])), F.lit(0.0)).alias("top_score"))

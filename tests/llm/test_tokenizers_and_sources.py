"""Tokenizer alignment and source divergence against plain versions on whole tables."""
import hashlib
import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from marketspark.llm import source_divergence, tokenizer_alignment

# Made-up texts with what tokenizers treat specially.
ODD_TEXTS = ["", None, " ", "\n\n  x", "a  b\t c ", "<|endoftext|> </s><s> <0x0A>", "it's 12345 WE'LL", "日本語 текст ß é é",
             "▁ underline", "nul \x00 here", "👩‍👩‍👧 family", " 　wide", "x" * 5000, "\r\n", "ﬁ ½ Å"]


@pytest.fixture(scope="session")
def tokenizer_files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text("utf-8"), (folder / "piece_bpe_32k.model").read_bytes()


def plain_alignment(texts, tokenizer_files):
    """Groups and links of each text from the tokenizers' own libraries and every pair of tokens near each other."""
    import sentencepiece
    from tokenizers import Tokenizer
    first = Tokenizer.from_str(tokenizer_files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_files[1])
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def spans(tokens):
        at, out = 0, []
        for token, data in tokens:
            out.append((token, at, at + len(data)))
            at += len(data)
        return out

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    results = []
    for text in texts:
        encoded = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
        b = [(i, piece_bytes(i)) for i in second.encode(text or "")]
        wanted = b" " + (text or "").encode()
        if not text or any(b"".join(x for _, x in side) != wanted for side in (a, b)):
            results.append((0, 0, 0, [], ""))
            continue
        a, b = spans(a), spans(b)
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [(",".join(str(i) for i, s, e in a if low < e <= high), ",".join(str(i) for i, s, e in b if low < e <= high))
                  for low, high in zip([0, *ends], ends)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        results.append((len(a), len(b), len(groups), links,
                        hashlib.sha256(";".join(f"{x}|{y}" for x, y in groups).encode()).hexdigest()))
    documents = Counter(pair for r in results for pair in set(r[3]))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    return [(na, nb, ng, len(links), sum(documents[p] == best[p[0]] for p in links), sum(documents[p] for p in links), sha)
            for na, nb, ng, links, sha in results]


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 3])
def test_alignment_equals_all_overlapping_pairs(make_docs, tokenizer_files, broadcast_pairs):
    rng = random.Random(4)
    texts = ODD_TEXTS + ["".join(rng.choices("abeht .'1é日\n", k=rng.randint(1, 80))) for _ in range(60)] + ["the cat"] * 3
    found = tokenizer_alignment.alignment_report(make_docs(enumerate(texts)), *tokenizer_files, broadcast_pairs)
    rows = {r["doc_id"]: tuple(r)[1:] for r in found.collect()}
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [rows[i] for i in range(len(texts))] == plain_alignment(texts, tokenizer_files)


def test_common_ends_equal_the_intersection():
    rng = random.Random(5)
    for _ in range(500):
        last = rng.randint(1, 60)
        dense = rng.choice([0.2, 0.9])
        a, b = (sorted({last, *(i for i in range(1, last) if rng.random() < dense)}) for _ in range(2))
        cut_a, cut_b = tokenizer_alignment.common_ends(a, b)
        both = sorted(set(a) & set(b))
        assert [a[i - 1] for i in cut_a] == [b[i - 1] for i in cut_b] == both


def test_alignment_of_odd_rows(make_docs, odd_rows, tokenizer_files):
    rows = tokenizer_alignment.alignment_report(make_docs(odd_rows), *tokenizer_files).collect()
    assert len(rows) == len(odd_rows)
    twice = [tuple(r) for r in rows if r["doc_id"] == 5]
    assert len(twice) == 2 and twice[0] == twice[1]
    assert tokenizer_alignment.alignment_report(make_docs([]), *tokenizer_files).count() == 0


def divergence_by_sql(docs):
    documents = docs.toPandas()
    connection = duckdb.connect()
    connection.register("documents", documents)
    query = (Path(source_divergence.__file__).parent / "source_divergence.sql").read_text()
    return sorted(connection.sql(query).fetchall())


@pytest.mark.parametrize("shard_cells", [4_000_000, 50])
def test_divergence_equals_its_sql(spark, make_docs, shard_cells):
    rng = random.Random(6)
    # Made-up texts: odd separators, upper case outside ASCII, terms at the limit of ten documents, empty groups.
    words = ["the", "The", "ÉTÉ", "été", "a-b", "x1y", "日本", "nul\x00nul"] + [f"w{c}" for c in "abcdefghij"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 25))), rng.choice(["de", "en", None]), rng.choice(["s1", "s2", "é", None]))
            for i in range(150)] + [(200, None, "en", "silent"), (201, "only one", "xx", "a"), (202, "", "xx", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string") \
        .selectExpr("*", "'c' AS term", "1 AS n", "'d' AS kept")
    found = source_divergence.source_divergences(docs, shard_cells)
    assert sorted(map(tuple, found.collect())) == divergence_by_sql(docs)


def test_divergence_of_no_documents_and_of_real_ones(spark, make_docs, sf0001):
    assert source_divergence.source_divergences(make_docs([])).count() == 0
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert sorted(map(tuple, source_divergence.source_divergences(docs).collect())) == divergence_by_sql(docs)


def test_shares_stay_exact_for_very_large_counts():
    import numpy as np
    counts, total, terms = np.array([0, 7, 10**15, 4 * 10**15]), np.array(5 * 10**15 + 7), 1234
    exact = [1 + 10**9 * (int(c) + 2) // (int(total) + 2 * terms) for c in counts]
    assert source_divergence.shares(counts, total, terms).tolist() == exact

"""Per-document reports against plain Python on whole texts."""
import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pytest

from marketspark.llm import licenses, personal_data, token_counts, toxicity

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if kind == "ip" and max(int(p) for p in m[0].split(".")) > 255:
                continue
            if kind == "card" and not (16 <= len(digits) <= 19 and personal_data.passes_luhn(digits)):
                continue
            if kind == "phone" and not 8 <= len(digits) <= 15:
                continue
            out.append((kind, *m.span()))
    return out


def test_spans_equal_the_plain_patterns_on_random_text():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices("a1@.+- _2550(é", k=rng.randint(0, 60)))
        assert [s[:3] for s in personal_data.find_spans(text) if s[0] in PATTERNS] == plain_spans(text)


def test_checksums_and_context():
    # Public example numbers, not real accounts.
    text = "Card 4111 1111 1111 1111, bank GB82 WEST 1234 5698 7654 32, ssn 123-45-6789 or 123-45-6780."
    kinds = [s[0] for s in personal_data.find_spans(text)]
    assert kinds == ["card", "iban", "ssn", "ssn"]
    assert not personal_data.find_spans("4111 1111 1111 1112 GB82 WEST 1234 5698 7654 33 123-45-6789")
    assert personal_data.redacted("to a@b.co now", personal_data.find_spans("to a@b.co now")) == "to <email> now"


def test_account_numbers_end_before_what_follows():
    # Public example numbers, not real accounts.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    for text, expected in ((f"IBAN {german} BIC COBADEFFXXX", [german]), (f"{german} 2024", [german]),
                           (f"{german} {british} X1", [german, british]), (f"AB12 CODE {british}", [british]),
                           (f"{german.replace(' ', '')} BIC", [german.replace(" ", "")])):
        assert [text[a:b] for kind, a, b, _ in personal_data.find_spans(text) if kind == "iban"] == expected


def test_personal_data_report_handles_odd_rows(make_docs, odd_rows):
    rows = personal_data.personal_data_report(make_docs([*odd_rows, (99, "a@b.co +1 555 0100 22")])).collect()
    assert len(rows) == len(odd_rows) + 1
    empty = hashlib.sha256(b"").hexdigest()
    assert all(r["base_sha256"] == empty and r["spans"] == "" for r in rows if r["doc_id"] != 99)
    assert next(r for r in rows if r["doc_id"] == 99)["spans"] == "email:0:6,phone:7:21"


def test_license_phrases_and_notices(make_docs, odd_rows):
    texts = {100: "x CC-BY y cc by", 101: "Released under the\nMIT License.", 102: "License MIT? not under any",
             103: "word " * 500 + "licensed under the Apache License, Version 2.0 " + "word " * 500}
    rows = {r["doc_id"]: r for r in licenses.license_report(make_docs([*odd_rows, *texts.items()])).collect()}
    assert (rows[100]["n_base"], rows[100]["first_word"], rows[100]["last_word"], rows[100]["labels"]) == (2, 1, 4, "cc-by")
    assert rows[101]["labels"] == "mit" and rows[101]["base_labels"] == ""
    assert rows[102]["labels"] == "" and rows[103]["labels"] == "apache-2.0"
    assert rows[1]["n_words"] == 0 and rows[1]["first_word"] is None


def test_no_notice_gets_the_label_of_another_license(make_docs):
    texts = {"released under the Creative Commons license": "", "Released under the Apache License": "",
             "Licensed under the Mozilla Public License, version 2.0": "mpl-2.0", "Licensed under the Apache License 2.0": "apache-2.0",
             "licensed under the GNU General Public License, version 3": "gpl,gpl-3.0", "Released under the MIT license": "mit"}
    padded = {i: "w " * (7 * i) + text + " w" * 40 for i, text in enumerate(texts)}
    rows = licenses.license_report(make_docs(padded.items())).collect()
    assert {list(texts)[r["doc_id"]]: r["labels"] for r in rows} == texts


def test_joined_notices_equal_all_comparisons(make_docs):
    """Every window against every template, on made-up texts from template words."""
    rng = random.Random(2)
    pieces = [text for _, text, _ in licenses.NOTICES]
    texts = []
    for _ in range(150):
        words = rng.choices("some other words here".split(), k=rng.randint(0, 50))
        for notice in rng.sample(pieces, rng.randint(0, 2)):
            at = rng.randint(0, len(words))
            words[at:at] = [w for w in notice.split() if rng.random() < 0.9]
        texts.append(" ".join(words))
    expected = []
    for text in texts:
        words, labels = licenses.words_of(text), {label for _, label in licenses.phrase_places(licenses.words_of(text), licenses.PHRASES)}
        for label, notice, names in licenses.NOTICES:
            half, template = licenses.half_window(notice), set(licenses.words_of(notice))
            for start in range(0, max(1, len(words)), half):
                window = set(words[start:start + 2 * half])
                if len(template & window) >= 0.8 * len(template) - 1e-9 and window.issuperset(licenses.words_of(names)):
                    labels.add(label)
        expected.append(",".join(sorted(labels)))
    found = {r["doc_id"]: r["labels"] for r in licenses.license_report(make_docs(enumerate(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == expected and len(set(expected)) > 10


def test_a_million_words_of_phrases_take_seconds():
    words = licenses.words_of("cc by " * 500_000)
    began = time.process_time()
    places = licenses.phrase_places(words, licenses.PHRASES)
    assert [w for w, _ in places] == list(range(0, 1_000_000, 2)) and time.process_time() - began < 20


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_spliced_chunks_count_like_whole_texts(make_docs, odd_rows, tokenizer_json):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_str(tokenizer_json)
    texts = [*odd_rows, (70, "don't  stop\n\n 12,5 <|endoftext|> é漢字 " * 300), (71, "   \n" * 900 + "a b")]
    expected = sorted((str(i), len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False)))
                      for i, t in texts)
    found = token_counts.count_tokens(make_docs(texts), tokenizer_json, chunk_chars=500, overlap=20).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], r["n_tokens"]) for r in found) == expected


def test_a_token_across_a_splice_is_noticed():
    class Encoding:
        offsets = [(0, 3), (3, 7), (7, 9)]
    assert token_counts.core_tokens(Encoding, 3, 7) == 1
    assert token_counts.core_tokens(Encoding, 3, 8) is None


def test_toxicity_is_learned_and_disguise_undone(make_docs, spark):
    """Invented insults mark the toxic rows; the held-out fold also has them in disguise."""
    rng = random.Random(5)
    calm = ["river", "stone", "garden", "window", "letter", "morning", "ribbon", "planet"]
    rude = ["blorgish", "snarfle", "grubnik"]
    disguised = {"blorgish": "bl0rg!sh", "snarfle": "s.n.a.r.f.l.e", "grubnik": "gruuubnik"}
    docs, labels = [(None, None), (0, "")], [(0, 0), (None, 1), (1, None)]
    for i in range(1, 900):
        words, toxic = rng.choices(calm, k=40), i % 3 == 0
        for place in (5, 15, 25) if toxic else ():
            words[place] = rng.choice(rude)
        docs.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    docs.append((5000, " ".join(rng.choices(calm, k=30) + list(disguised.values()))))
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    rows = toxicity.toxicity_report(make_docs(docs), table).collect()
    assert len(rows) == len(docs)
    held_out = [r for r in rows if r["held_out"] and r["doc_id"]]
    assert held_out and all(r["predicted"] == (r["doc_id"] % 3 == 0) for r in held_out if r["doc_id"] < 5000)
    assert next(r for r in rows if r["doc_id"] == 5000)["predicted"] == 1


def character_model(*words):
    counts = np.full((toxicity.LETTERS,) * 3, 0.01)
    for word in words:
        x = [0, 0, *(ord(c) - 96 for c in word), 0]
        for gram in zip(x, x[1:], x[2:]):
            counts[gram] += 1
    return np.log(counts / counts.sum(axis=2, keepdims=True))


def test_doubled_letters_and_words_of_signs_are_read():
    """Invented disguises of words that the character model knows."""
    logp = character_model("stupid", "sol", "glass")
    assert "stupid" in toxicity.readings("stuupid", logp) and "sol" in toxicity.readings("$0|,", logp)
    assert "sol" in toxicity.readings("501", logp) and "glass" in toxicity.readings("glass", logp)
    assert toxicity.readings("12/05", logp) == toxicity.readings("--", logp) == []


def test_spaced_letters_are_joined_and_parted():
    logp = character_model("stupid", "you", "are")
    read = lambda text: {w for found in toxicity.document_words(text, {}, lambda t: toxicity.readings(t, logp)) for w in found}
    for text in ("s t u p i d", "y o u s t u p i d", "so $ t u p i d .", "y  o  u  s  t  u  p  i  d", "you a r e s t u p 1 d"):
        assert "stupid" in read(text), text
    assert {"you", "are"} <= read("y o u a r e s t u p i d") and "stupid" not in read("1 2 3 4 5")


def test_restored_spelling_is_the_best_of_all_readings():
    """Every reading of short made-up tokens, scored as a whole."""
    rng, logp = random.Random(7), character_model("stupid", "see", "ill", "cat", "a")

    def readings_with_scores(token):
        options, last = [], ""
        for c in token:
            if c == " ":
                options.append([("", 0.0), (" ", 0.0)])
                continue
            if c.isalpha():
                options.append([(c, 0.0)] + [("", toxicity.REPEAT_COST)] * (c == last))
            else:
                swaps = [(x, toxicity.SWAP_COST) for x in toxicity.LOOKALIKES.get(c, "")]
                options.append(swaps + [("", toxicity.DROP_COST)] * (not (swaps and c.isdigit())))
            last = c
        for choice in itertools.product(*options):
            spelt = "".join(x for x, _ in choice)
            if spelt != spelt.strip() or "  " in spelt:
                continue
            score = -sum(cost for _, cost in choice)
            for word in spelt.split(" "):
                x = [0, 0, *(ord(c) - 96 for c in word), 0]
                score += sum(logp[gram] for gram in zip(x, x[1:], x[2:]))
            yield score, spelt

    for _ in range(400):
        token = " ".join("".join(rng.choices("stupidcael1$.", k=rng.randint(1, 3))) for _ in range(rng.randint(1, 3)))
        scores = sorted(readings_with_scores(token), reverse=True)
        best = {spelt for score, spelt in scores if score > scores[0][0] - 1e-9}
        assert toxicity.restore(token, logp).strip() in best, token


def test_without_labels_every_text_gets_one_score(make_docs, odd_rows, spark):
    rows = toxicity.toxicity_report(make_docs(odd_rows), spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(rows) == len(odd_rows) and {r["predicted"] for r in rows} == {0}

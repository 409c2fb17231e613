"""Operators that compare documents or vectors, against brute force."""
import hashlib
import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from marketspark.llm import context_tree, decontamination, line_dedup, near_duplicates, source_mix, vector_neighbours
from marketspark.llm.components import connected_components
from marketspark.llm.word_hashes import word_hashes


def groups_of(links, nodes):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_word_hashes_tell_words_apart():
    words = [f"{a}{b}" for a in "abcXé" for b in ("", "a", "ab", "ba", "1" * 200)]
    text = " \n".join(words) + "\t"
    hashes = word_hashes(text)
    assert len(set(hashes.tolist())) == len({w.encode().lower() for w in words}) and len(hashes) == len(words)
    assert (word_hashes("pad " + text)[1:] == hashes).all()
    assert not len(word_hashes(None)) and not len(word_hashes(" \n"))


def test_components_of_paths_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(30)]
    rng.shuffle(links)
    nodes = {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in found} == {n: c for n, c in groups_of(links, range(300)).items() if n in nodes}


def test_near_duplicates_equal_brute_force(make_docs, odd_rows):
    rng = random.Random(6)
    base = odd_rows[4][1].split()
    rows = list(odd_rows)
    for i in range(200, 260):  # copies with up to three changed words
        words = list(base)
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = rng.choice(("p", "q", "r"))
        rows.append((i, " ".join(words)))
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        if i is not None:
            sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets
             if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    root = groups_of(links, sets)
    found = near_duplicates.near_duplicate_groups(make_docs(rows)).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            i = r["doc_id"]
            assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), root[i], root[i] == i)
    docs = make_docs(rows)
    left = near_duplicates.one_of_each_group(docs)
    assert left.columns == docs.columns and left.count() == sum(r["kept"] for r in found)


def test_pairs_inside_a_large_family_are_found(make_docs):
    """Made-up pages of one template: 0.8 alike, and 0.9 in pairs, so only the pairs are links."""
    page = " ".join(f"t{k}" for k in range(400))
    own = lambda name: " ".join(f"{name}.{k}" for k in range(23))
    rows = [(i, f"{page} {own(f'pair{i // 2}')} {own(f'page{i}')}") for i in range(600)]
    found = near_duplicates.near_duplicate_groups(make_docs(rows)).collect()
    missed = [r for r in found if r["component_id"] != r["doc_id"] // 2 * 2]
    assert len(found) == 600 and not missed


def test_parts_of_a_large_bucket_are_compared(make_docs, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART", 20_000)
    test_pairs_inside_a_large_family_are_found(make_docs)


def test_recurring_lines_stay_in_the_last_document(make_docs, odd_rows):
    shared = "This line is shared by several documents"
    rows = [*odd_rows, (300, f"a\n {shared}\t\nb"), (301, shared.upper()), (302, f"{shared}\n{shared}\n"), (303, "É" + shared),
            (304, "é" + shared), (305, "short\nshort"), (306, "short"), (307, "short")]
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    holders, last = Counter(), defaultdict(lambda: -1)
    for i, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            holders[k] += 1
            last[k] = max(last[k], -1 if i is None else i)
    expected = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or holders[key(x)] < 3 or last[key(x)] == (-1 if i is None else i)]
        expected.append((str(i), len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    found = line_dedup.line_report(make_docs(rows)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_benchmark_text_is_found_with_changed_words(make_docs, odd_rows, spark):
    rng = random.Random(8)
    item = [f"item{i}" for i in range(26)]
    def with_changes(n):
        words = list(item)
        for at in rng.sample(range(2, 24), n):
            words[at] = "new"
        return " ".join(["before"] * 7 + words + ["after"] * 9)
    rows = [*odd_rows, *((400 + n, with_changes(n)) for n in range(4)), (410, " ".join(item[:9])), (411, " ".join(item[:13]))]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, None), (None, "x y z"), (3, ""), (1, " ".join(item))],
                                  "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.overlap_report(make_docs(rows), bench).collect()}
    assert sorted(found) == [400, 401, 402, 403, 411]
    assert (found[402]["start"], found[402]["n_words"], found[402]["n_equal"]) == (7, 26, 24)
    assert decontamination.without_benchmark_text(make_docs(rows), bench).count() == len(rows) - 5
    assert decontamination.overlap_report(make_docs(rows), bench.limit(0)).count() == 0


def test_masks_find_any_two_changes_in_a_short_passage():
    for a in range(13):
        for b in range(a):
            assert any(not {a, b} & {s + o for o in mask} for mask in decontamination.MASKS for s in range(13 - mask[-1]))


def test_best_fill_reaches_the_best_sum():
    rng = random.Random(9)
    for _ in range(200):
        lengths = rng.sample(range(1, 15), 4)
        counts, budget = [rng.randint(0, 4) for _ in lengths], rng.randint(0, 60)
        sums = {0}
        for n, c in zip(lengths, counts):
            sums = {s + k * n for s in sums for k in range(c + 1)}
        taken = source_mix.best_fill(lengths, counts, budget)
        assert all(0 <= t <= c for t, c in zip(taken, counts))
        assert sum(t * n for t, n in zip(taken, lengths)) == max(s for s in sums if s <= budget)


def test_long_documents_fill_a_budget_as_well():
    choose = source_mix.choose_counts
    assert choose([20_000], [3], 40_000) == [2]
    assert choose([20_000], [3], 30_000) == [1]
    assert choose([20_000, 17_000], [1, 2], 34_000) == [0, 2]
    assert choose([300_000, 20_000, 5], [4, 3, 10], 640_015) == [2, 2, 3]
    for budget in range(0, 700_000, 7_001):
        lengths, counts = [90_001, 40_000, 17_003, 900, 31, 2], [3, 2, 5, 20, 40, 60]
        taken = choose(lengths, counts, budget)
        rest = budget - sum(n * c for n, c in zip(lengths, taken))
        assert all(0 <= t <= c for t, c in zip(taken, counts)) and rest >= 0 or taken == counts
        assert all(n > rest for n, t, c in zip(lengths, taken, counts) if t < c)


def test_mix_meets_its_targets(make_docs, odd_rows):
    rng = random.Random(10)
    rows = [*odd_rows, *((i, "w " * rng.randint(1, 30), rng.choice(["a", "b", "b", "c", None])) for i in range(1000, 3000))]
    found = source_mix.mix_sources(make_docs(rows)).collect()
    assert len(found) == len(rows)
    assert Counter(found) == Counter(source_mix.mix_sources(make_docs(rows[::-1])).collect())
    taken, targets, left = Counter(), {}, {}
    for r in found:
        if r["size"] and r["taken"] < 2 * r["size"]:
            left[r["source_size"]] = min(r["size"], left.get(r["source_size"], r["size"]))
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source_size"]] += r["taken"]
        targets[r["source_size"]] = r["target"]
    assert len(targets) == 5 and math.isclose(sum(targets.values()), 1.5 * sum(targets))
    # A source either meets its target or has nothing left that fits.
    assert all(abs(taken[s] - targets[s]) <= 1 or 0 < targets[s] - taken[s] < left[s] for s in targets)


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((700, 16))
    x[100:160] = x[100] + 0.2 * rng.standard_normal((60, 16))
    x[200:203] = x[200]
    x[210] = x[200] * 3.0
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, []), (None, [1.0] * 16)]
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    root = groups_of([(a, b) for a, b in zip(*np.nonzero(near)) if a < b], range(700))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r for r in vector_neighbours.linked_vectors(table).collect()}
    assert len(found) == len(rows)
    for i in range(700):
        assert (found[i]["n_links"], found[i]["component_id"]) == (near[i].sum() - 1, root[i])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (900, 901, 902, 903, 904, None))


def test_tight_groups_that_are_linked_are_one_component(spark):
    rng = np.random.default_rng(2)
    centres = np.eye(32)[[0, 0]]
    centres[1, :2] = 0.93, (1 - 0.93 ** 2) ** 0.5
    x = np.repeat(centres, 60, axis=0) + 0.01 * rng.standard_normal((120, 32))
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u @ u.T >= 0.9
    assert near[:60, 60:].any()
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = vector_neighbours.linked_vectors(table).collect()
    assert {(r["vec_id"], r["n_links"], r["component_id"]) for r in found} == {(i, near[i].sum() - 1, 0) for i in range(120)}


def test_context_trees_code_every_next_byte():
    """The chances of all bytes after a context sum to 1, and known text costs less than one byte a byte."""
    texts = [context_tree.coded_text("the cat sat on the mat and the cat ran " * 20)]
    keys, n = np.unique(context_tree._text_windows(texts), return_counts=True)
    context = int(keys[len(keys) // 2]) >> 8
    every = np.union1d(keys, np.array([context << 8 | b for b in range(256)]))
    counts = np.zeros(len(every), np.int64)
    counts[np.searchsorted(every, keys)] = n
    nodes, mixed = context_tree.fill_subtrees(every, counts)
    at = nodes["node"].to_numpy()
    nodes = nodes.assign(node=(at >> 8 & 255) * 256 + (at & 255)).groupby("node").sum().reset_index()
    top = context_tree.TreeTop(nodes.rename(columns={"log_p": "below"}))
    log_p = top.log10_probability(every, mixed)
    assert math.isclose((10 ** log_p[every >> 8 == context]).sum(), 1, rel_tol=1e-9)
    assert -(log_p * counts).sum() / np.log10(2) / counts.sum() < 1


def test_kt_estimate_multiplies_its_steps():
    zeros = ones = 0
    log_p = 0.0
    for bit in (0, 1, 1, 0, 1, 1, 1):
        log_p += math.log(((ones if bit else zeros) + 0.5) / (zeros + ones + 1))
        zeros, ones = zeros + (not bit), ones + bit
    assert math.isclose(context_tree.kt_log_probability(np.array([2.0]), np.array([5.0]))[0], log_p, rel_tol=1e-9)


def test_document_scores_against_word_counts(make_docs, odd_rows):
    held = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    tokens = lambda t: (t or "").encode().lower().split() + ["end"]
    counts = Counter(w for i, t in odd_rows if not held(i) for w in tokens(t))
    total, smoothed = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    found = context_tree.score_texts(make_docs(odd_rows)).collect()
    expected = sorted((str(i), held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), total,
                       round(sum(math.log10((counts[w] + 0.1) / smoothed) for w in tokens(t)), 3)) for i, t in odd_rows)
    assert sorted((str(r[0]), *r[1:5], round(r["base_score"], 3)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)


def test_empty_tables(make_docs, spark):
    none = make_docs([(1, "x")]).limit(0)
    for job in (context_tree.score_texts, near_duplicates.near_duplicate_groups, line_dedup.line_report, source_mix.mix_sources):
        assert job(none).count() == 0
    assert vector_neighbours.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0

"""The corpus stages in a row, on made-up documents whose fate is known."""
import random

import pytest

import corpus_pipeline

CALM = ["river", "stone", "garden", "window", "letter", "morning", "ribbon", "planet", "harbour", "candle", "meadow", "copper"]
LINE = "this footer line stands in several documents"


@pytest.fixture(scope="module")
def corpus(spark, make_docs, tmp_path_factory):
    """Clean documents, toxic ones with an invented insult, a near copy, a benchmark copy, repeated and empty rows."""
    rng = random.Random(11)
    prose = lambda n: " ".join(rng.choice(CALM) + rng.choice(["", "s", "ed", "ing"]) + str(rng.randint(0, 30)) for _ in range(n))
    rows, labels = [(1, None), (2, ""), (2, ""), (None, prose(40))], [(1, 0), (1, None), (None, 1)]
    for i in range(10, 400):
        toxic = i % 5 == 0
        rows.append((i, prose(50) + (" blorgish blorgish you blorgish" if toxic else ""), f"s{i % 3}"))
        labels.append((i, int(toxic)))
    text = prose(100)
    near = text.split()
    near[50] = "changed"
    item = prose(30)
    rows += [(500, text), (501, " ".join(near)), (502, f"{prose(20)} {item} {prose(20)}"), *((i, f"{prose(30)}\n{LINE}") for i in (600, 601, 602))]
    folder = str(tmp_path_factory.mktemp("corpus"))
    make_docs(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_takes_effect(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, corpus).persist()
        ids[name] = sorted((str(r["doc_id"]) for r in docs.select("doc_id").collect()))
        assert name == "source_mix" or docs.columns == columns
        if name == "line_dedup":
            lines = {r["doc_id"]: (LINE in r["text"], r["n_chars"] == len(r["text"])) for r in docs.where("doc_id >= 600").collect()}
            assert lines == {600: (False, True), 601: (False, True), 602: (True, True)}
    assert not [i for i in ids["toxicity"] if i != "None" and 10 <= int(i) < 400 and int(i) % 5 == 0]
    assert len(ids["toxicity"]) == 4 + 312 + 6 == len(ids["line_dedup"])
    assert set(ids["line_dedup"]) - set(ids["near_duplicates"]) == {"501"}
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) == {"502"}
    assert ids["source_mix"] == ids["decontamination"] and ids["source_mix"].count("2") == 2


def test_the_whole_run_and_an_empty_table(spark, corpus, make_docs, tmp_path):
    assert corpus_pipeline.run(spark, corpus).where("taken > 0").count() > 100
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    make_docs([]).drop("n_chars").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

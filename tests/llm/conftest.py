import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, kept string, key string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or (doc_id, text, source), with extra columns whose names operators use inside."""
    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or ""), "a", "b", "c") for r in rows]
        return spark.createDataFrame(full, SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts: null, empty and blank ones, a null id, repeated rows, a very long text and copies."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base = prose(120)
    near = base.split()
    near[60] = "changed"
    return [(1, None), (2, ""), (3, " \n\t "), (4, "Été É x ß"), (5, base), (5, base), (6, base.upper()),
            (7, " ".join(near)), (None, prose(30)), (8, prose(30_000)), (9, "one two"), (10, "x" * 5000),
            *((i, prose(rng.randint(1, 60))) for i in range(20, 60))]

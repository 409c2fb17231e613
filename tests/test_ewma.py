"""The blocked EWMA equals the plain recurrence across blocks and long gaps."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Window

from marketspark.functions.ewma import add_ewmas, block_rows, ewma_column_reference


def _series(spark, values, rows):
    df = spark.createDataFrame([("T", i, v) for i, v in enumerate(values)],
                               "Ticker string, i int, x double")
    df = df.withColumn("_i", F.row_number().over(Window.partitionBy("Ticker").orderBy("i")) - 1)
    out = add_ewmas(df, [("e", "x", 1.5), ("f", "x", 3.0)], rows=rows)
    return out.orderBy("i")


@pytest.mark.parametrize("rows", [64, 100, 1024])
def test_blocks_match_recurrence(spark, rows):
    rnd = random.Random(rows)
    values = []
    for i in range(400):
        if 100 <= i < 100 + 2 * rows:
            values.append(None)  # a gap longer than a block
        elif rnd.random() < 0.1:
            values.append(None)
        else:
            values.append(rnd.uniform(-50, 150))
    values[0] = None
    out = _series(spark, values, rows if rows < 1024 else None).collect()
    for col, span in (("e", 1.5), ("f", 3.0)):
        want = ewma_column_reference(values, span)
        got = [r[col] for r in out]
        for g, w in zip(got, want):
            assert (g is None) == (w is None)
            if w is not None:
                assert g == pytest.approx(w, rel=1e-9, abs=1e-9)


def test_too_small_blocks_rejected(spark):
    df = spark.createDataFrame([("T", 0, 1.0)], "Ticker string, _i int, x double")
    with pytest.raises(ValueError):
        add_ewmas(df, [("e", "x", 9.0)], rows=16)


def test_block_rows_bounds():
    rows = block_rows([9, 12, 20, 26, 50])
    assert rows == 1024
    with pytest.raises(ValueError):
        block_rows([1.5, 5000])

"""Exponential means across long gaps, refreshes cut at any place, and reruns. All input is made up."""
import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketspark.functions.ewma import ewma_column_reference
from marketspark.operators import hmm, ingest
from marketspark.operators.indicators import per_ticker_features, volume_indicators
from marketspark.plans import regime_jobs
from marketspark.schemas import BAR_FEED, BARS
from marketspark.sources.tables import read_bars, read_table
from marketspark.streaming.refresh import refreshed_table, start_refresh_stream

DAY = dt.date(2020, 1, 1)


def bars(spark, closes, ticker="A"):
    rows = [(DAY + dt.timedelta(i), c, c, c, c, 10, ticker) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, BARS)


def test_exponential_means_repeat_over_gaps_longer_than_a_block(spark):
    closes = [100 + 20 * np.sin(i / 40) + i / 50 for i in range(1030)] + [None] * 1100 + [90.0, 95.0]
    closes = [None if c is None else float(c) for c in closes]
    rows = per_ticker_features(bars(spark, closes)).orderBy("Date").select("ema_50", "macd", "macd_signal").collect()
    ema = ewma_column_reference(closes, 50)
    macd = [a - b for a, b in zip(ewma_column_reference(closes, 12), ewma_column_reference(closes, 26))]
    signal = ewma_column_reference(macd, 9)
    for got, want in zip(rows, zip(ema, macd, signal)):
        assert np.allclose(got, want, rtol=1e-9, atol=1e-9)


def feed_rows(file, delivered, days, symbol="^A"):
    at = dt.datetime(2020, 2, delivered)
    return [(file, symbol, str(DAY + dt.timedelta(d)), 1.0 + d, 1.0, 1.0, 1.0, 5, delivered, at) for d in days]


@pytest.mark.parametrize("files_per_batch", [None, 1])
def test_stream_equals_batch_wherever_a_file_is_cut(spark, files_per_batch):
    instruments = spark.createDataFrame([("A", "^A")], "ticker string, symbol string")
    parts = [feed_rows("f1", 1, [3, 5]), feed_rows("f1", 1, [2, 4]), feed_rows("f1", 1, [3, 5]),
             feed_rows("f2", 2, [5, 6]) + feed_rows("x", 2, [1], "^NONE"), feed_rows("f2", 2, [7]),
             feed_rows("f1", 1, [2, 4])]
    stored = bars(spark, [1.0, 2.0])
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{work}/landing"
    os.makedirs(landing)

    def land(numbers):
        for n in numbers:
            rows = spark.createDataFrame(parts[n], BAR_FEED).toPandas()
            rows.to_parquet(f"{landing}/part-{n}.parquet", coerce_timestamps="us")
            os.utime(f"{landing}/part-{n}.parquet", (1_600_000_000 + n, 1_600_000_000 + n))

    def run():
        start_refresh_stream(spark, landing, stored, instruments, f"{work}/out", f"{work}/checkpoint",
                             files_per_batch).awaitTermination()

    land(range(2))
    run()
    land(range(2, 6))
    run()
    whole = spark.createDataFrame([r for p in parts for r in p], BAR_FEED)
    expected = ingest.refreshed_bars(stored, ingest.accepted_bars(whole, instruments, stored))
    assert sorted(refreshed_table(spark, stored, f"{work}/out").collect()) == sorted(expected.collect())
    assert expected.count() == 8


def test_volume_means_and_ratios(spark):
    rows = [(DAY + dt.timedelta(i), 1.0, 1.0, 1.0, 1.0, v, t) for t, volumes in
            (("A", [10] * 19 + [30, 0, None]), ("Z", [0] * 21)) for i, v in enumerate(volumes)]
    found = {(r[0], (r[1] - DAY).days): (r[2], r[3]) for r in volume_indicators(spark.createDataFrame(rows, BARS)).collect()}
    assert found["A", 18] == (None, None) and found["A", 19] == (11.0, 30 / 11)
    assert found["A", 20] == (10.5, 0.0) and found["A", 21] == (None, None)
    assert found["Z", 20] == (0.0, None)


def test_filtered_states_use_no_later_rows():
    model = hmm.GaussianHMM(np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.2, 0.8]]), np.array([[0.0], [3.0]]),
                            np.ones((2, 1, 1)))
    z = np.array([[0.1], [2.9], [1e4], [3.1]])
    chances, density_given_past = hmm.filtered(model, z)
    assert np.isclose(density_given_past[:2].sum(), hmm.log_likelihood(model, z[:2]))
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-12)
    assert np.allclose(hmm.filtered(model, z[:2])[0], chances[:2])
    density = np.exp(-0.5 * (z[:2] - np.array([0.0, 3.0])) ** 2)
    first = density[0] / density[0].sum()
    second = first @ model.trans * density[1]
    assert np.allclose(chances[:2], [first, second / second.sum()])


def test_one_failing_model_leaves_the_others(spark, sf0001):
    models = read_table(spark, sf0001, "regime_models")
    key = models.first()["model_key"]
    broken = models.withColumn("n_states", F.when(F.col("model_key") == key, 99).otherwise(F.col("n_states")))
    failures = f"{tempfile.mkdtemp(prefix='models-test-')}/failed"
    good = regime_jobs.passing_models(broken, failures)
    assert good.count() == models.count() - 1
    assert [r["model_key"] for r in spark.read.parquet(failures).collect()] == [key]


def test_two_models_of_one_ticker_are_decoded_alike(spark, sf0001):
    stored = read_bars(spark, sf0001)
    model = read_table(spark, sf0001, "regime_models").where("ticker = 'SP500'").limit(1)
    both = model.unionByName(model.withColumn("model_key", F.lit("copy")))
    counts = regime_jobs.decoded(stored, both).groupBy("model_key").agg(F.count("state"), F.sum("state")).collect()
    assert len(counts) == 2 and counts[0][1:] == counts[1][1:] and counts[0][1] > 0

"""Replay, merge and export rules on small inputs built here."""

import datetime as dt
import os
import tempfile

import pytest

from marketspark.operators import ingest
from marketspark.schemas import BAR_FEED, BARS, INSTRUMENTS
from marketspark.sources.csv_io import read_csv, write_csv

D = [dt.date(2024, 1, d) for d in range(1, 10)]
T0 = dt.datetime(2024, 2, 1, 18, 0)


def _feed(spark, rows):
    """rows: (file, symbol, date text, close, landed hour offset)."""
    data = [(f, s, d, c, c, c, c, 10, 1, T0 + dt.timedelta(hours=h)) for f, s, d, c, h in rows]
    return spark.createDataFrame(data, BAR_FEED)


def _registry(spark):
    return spark.createDataFrame(
        [("AAA", "A.X", "A", "equity", "USD", "US", None, None, True),
         ("BBB", "B.X", None, "equity", None, "US", None, None, False)], INSTRUMENTS)


def _stored(spark, rows):
    return spark.createDataFrame([(d, c, c, c, c, 1, t) for t, d, c in rows], BARS)


def test_keep_first_merge(spark):
    stored = _stored(spark, [("AAA", D[0], 10.0), ("AAA", D[1], 11.0)])
    feed = _feed(spark, [("f1", "A.X", "2024-01-02", 99.0, 0), ("f1", "A.X", "2024-01-03", 12.0, 0)])
    merged = ingest.merge_keep_first(stored, feed, _registry(spark)).orderBy("Date")
    assert [r.Close for r in merged.collect()] == [10.0, 11.0, 12.0]


def test_late_bar_not_backfilled(spark):
    stored = _stored(spark, [("AAA", D[0], 10.0), ("AAA", D[2], 12.0)])
    feed = _feed(spark, [("f1", "A.X", "2024-01-02", 11.0, 0), ("f1", "A.X", "2024-01-04", 13.0, 0)])
    new = ingest.accepted_bars(feed, _registry(spark), stored)
    assert [r.Date for r in new.collect()] == [D[3]]


def test_replay_order_headers_and_copies(spark):
    # made-up vendor files: a header line, a file landed twice, an unregistered symbol
    feed = _feed(spark, [
        ("f1", "A.X", "Date", float("nan"), 0),
        ("f1", "A.X", "2024-01-05 00:00:00", 15.0, 0),
        ("f1", "A.X", "2024-01-05 00:00:00", 15.0, 0),
        ("f2", "A.X", "2024-01-04+09:00", 14.0, 1),
        ("f2", "A.X", "2024-01-06", float("inf"), 1),
        ("f3", "ZZ1", "2024-01-06", 1.0, 1),
    ])
    reg = _registry(spark)
    new = ingest.accepted_bars(feed, reg, None).orderBy("Date").collect()
    assert [(r.Date, r.Close) for r in new] == [(D[4], 15.0), (D[5], None)]
    rejects = {(r.source_file, r.Date, r.reason) for r in ingest.feed_rejects(feed, reg, None).collect()}
    assert rejects == {("f1", "Date", "header"), ("f2", "2024-01-04+09:00", "not_new"),
                       ("f3", "2024-01-06", "unregistered")}


def test_csv_header_is_validated(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "bars")
    bars = _stored(spark, [("AAA", D[0], 10.0), ("AAA", D[1], None)])
    write_csv(bars, path, ["Ticker", "Date"])
    back = read_csv(spark, path, BARS).orderBy("Date").collect()
    assert [r.Close for r in back] == [10.0, None]
    swapped = os.path.join(os.path.dirname(path), "swapped")
    write_csv(bars.select("Close", "Date", "High", "Low", "Open", "Volume", "Ticker"), swapped)
    with pytest.raises(Exception):
        read_csv(spark, swapped, BARS).collect()


def test_anomaly_checks(spark):
    bars = spark.createDataFrame([
        (D[0], None, 2.0, 1.0, 1.0, None, "A"),
        (D[1], -1.0, 1.0, 2.0, 1.0, 5, "A"),
        (D[2], 3.0, 2.0, 1.0, 1.0, 5, "A"),
    ], BARS)
    got = {(r.Date, r.check) for r in ingest.bar_anomalies(bars).collect()}
    assert got == {(D[0], "close_missing"), (D[0], "volume_missing"), (D[1], "close_not_positive"),
                   (D[1], "high_below_low"), (D[1], "close_outside_range"),
                   (D[2], "close_outside_range")}

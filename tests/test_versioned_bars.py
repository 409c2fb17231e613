"""Numbered versions of the bar table: whole, unchanged and readable by number."""
import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marketspark.plans.ingest_jobs import refresh_bars, refresh_version
from marketspark.session import run_dir
from marketspark.sources.tables import read_bars, read_table
from marketspark.sources.versioned_bars import (
    append_version, merge_parts, read_version, version_report, versions,
)
from tests.helpers import START, bars_df


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_versions_stay_as_they_were(spark):
    table = f"{run_dir(spark, 'test-versions')}/bars"
    assert versions(spark, table) == {}
    with pytest.raises(ValueError):
        read_version(spark, table)
    first, more = bars_df(spark, ("A", [1, 2]), ("B", [5])), bars_df(spark, ("A", [3], START + dt.timedelta(days=9)))
    assert append_version(spark, table, first) == 1
    assert append_version(spark, table, more) == 2
    assert append_version(spark, table, more.limit(0)) == 3
    assert rows(read_version(spark, table, 1)) == rows(first)
    assert rows(read_version(spark, table)) == rows(read_version(spark, table, 2)) == rows(first.unionByName(more))
    assert merge_parts(spark, table) == 4 and len(versions(spark, table)[4]) == 1
    assert rows(read_version(spark, table)) == rows(read_version(spark, table, 2))
    report = {(r["version"], r["Ticker"]): (r["rows"], r["added"]) for r in version_report(spark, table).collect()}
    assert report == {(1, "A"): (2, 2), (1, "B"): (1, 1), (2, "A"): (3, 1), (2, "B"): (1, 0), (3, "A"): (3, 0), (3, "B"): (1, 0),
                      (4, "A"): (3, 0), (4, "B"): (1, 0)}
    with pytest.raises(ValueError):
        read_version(spark, table, 5)


def test_a_refresh_that_fails_publishes_nothing(spark):
    table = f"{run_dir(spark, 'test-versions')}/bars"
    bars = bars_df(spark, ("A", [1, 2]))
    append_version(spark, table, bars)
    with pytest.raises(PySparkException):
        append_version(spark, table, bars.withColumn("Close", F.raise_error(F.lit("stopped midway")).cast("double")))
    assert list(versions(spark, table)) == [1]
    assert rows(read_version(spark, table)) == rows(bars)


def test_yearly_refreshes_end_where_one_refresh_does(spark, sf0001):
    table = f"{run_dir(spark, 'test-versions')}/bars"
    feed, instruments = read_table(spark, sf0001, "bar_feed"), read_table(spark, sf0001, "instruments")
    append_version(spark, table, read_bars(spark, sf0001))
    for year in sorted(r[0] for r in feed.select(F.year("delivered_at")).distinct().collect()):
        refresh_version(spark, table, feed.where(F.year("delivered_at") == year), instruments)
    last = read_version(spark, table)
    assert rows(last) == rows(refresh_bars(spark, sf0001))
    again = refresh_version(spark, table, feed, instruments)
    assert read_version(spark, table, again).count() == last.count()

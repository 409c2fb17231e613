"""Forecast splits, the trend backtest, vendor CSV files and store compaction."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from marketspark import session
from marketspark.operators import forecasts
from marketspark.operators.backtest import strategy_summary, trend_equity
from marketspark.operators.forecasts import labelled_rows, rises_next, split_date
from marketspark.plans.features import build_features
from marketspark.plans.forecast_jobs import forecast_volatility, train_trend_model
from marketspark.plans.ingest_jobs import load_vendor_files
from marketspark.schemas import MODEL_FEATURES
from tests.helpers import START, bars_df


def day(n):
    return START + dt.timedelta(days=n)


def test_split_date_is_the_first_that_reaches_the_share(spark):
    rows = spark.createDataFrame([(day(n),) for n in [0, 1, 2, 3, 3, 3, 3, 3, 4, 5]], "Date date")
    assert split_date(rows, 80) == day(3)
    assert split_date(rows, 81) == day(4)
    assert split_date(rows.limit(0)) is None


def test_labels_are_known_when_their_last_row_is_past(spark):
    features = bars_df(spark, ("A", [1, 2, None, 3, 3, 4])).withColumns({c: F.lit(1.0) for c in MODEL_FEATURES})
    rows = labelled_rows(features, rises_next(), "up", 1).orderBy("Date").select("Date", "up", "known_on").collect()
    assert [tuple(r) for r in rows] == [(day(0), 1, day(1)), (day(3), 0, day(4)), (day(4), 1, day(5))]


def test_trend_model_learns_nothing_after_the_split(spark, sf0001, tmp_path):
    scored = train_trend_model(spark, sf0001, str(tmp_path / "trend")).toPandas()
    assert scored["up_probability"].between(0, 1, inclusive="neither").all()
    rows = spark.read.parquet(str(tmp_path / "trend/rows"))
    split = split_date(rows)
    assert scored["Date"].min() > split
    parts = {r["part"]: r for r in spark.read.parquet(str(tmp_path / "trend/quality")).collect()}
    assert parts["training"]["rows"] == rows.where(F.col("known_on") <= F.lit(split)).count()
    assert parts["later"]["rows"] == len(scored)
    assert parts["later"]["log_loss"] < 0.73


def test_volatility_forecast_beats_the_training_mean(spark, sf001, tmp_path):
    scored = forecast_volatility(spark, sf001, str(tmp_path / "vol")).toPandas()
    rows = spark.read.parquet(str(tmp_path / "vol/rows"))
    mean = rows.where(F.col("known_on") <= F.lit(split_date(rows))).agg(F.avg("target_volatility_21d")).first()[0]
    label = scored["target_volatility_21d"]
    assert (scored["volatility_forecast"] >= 0).all()
    assert (scored["volatility_forecast"] - label).abs().mean() < 0.7 * (label - mean).abs().mean()


def test_strategy_holds_from_the_row_after_the_averages_cross(spark):
    closes = [100.0] * 200 + [110.0, 121.0, 60.5]
    got = strategy_summary(trend_equity(bars_df(spark, ("A", closes), ("B", [5.0, None, 6.0])))).orderBy("Ticker").collect()
    a, b = got
    # The averages cross on the row that closes at 110; the two rows after it are held.
    assert (a["rows"], a["rows_held"], a["entries"]) == (203, 2, 1)
    assert a["growth"] == pytest.approx(1.1 * 0.5) and a["hold_growth"] == pytest.approx(0.605)
    assert a["max_drawdown"] == pytest.approx(0.5)
    assert (b["rows_held"], b["growth"], b["max_drawdown"]) == (0, 1.0, 0.0) and b["hold_growth"] == pytest.approx(1.2)


def land(folder, name, symbol, text):
    target = folder / f"source_file={name}" / f"symbol={symbol}"
    target.mkdir(parents=True)
    (target / "part.csv").write_text(text)


def test_vendor_files_are_read_by_their_own_headers(spark, tmp_path):
    # made-up vendor files
    land(tmp_path, "a%2F1.csv", "007", "Date,Close,High,Low,Open,Volume\n2024-01-02,1,2,3,4,5\nDate,,,,,\n2024-01-02,1,2,3,4,5\n")
    land(tmp_path, "b.csv", "%5EX", "Volume,Open,Note,Low,High,Close,Date\n5,4,x,3,2,1,2024-01-02 00:00:00\n,,,,NaN,,2024-01-03\n")
    rows = load_vendor_files(spark, str(tmp_path)).orderBy("source_file", "Date").collect()
    full = (dt.date(2024, 1, 2), 1.0, 2.0, 3.0, 4.0, 5)
    assert [tuple(r) for r in rows] == [("a/1.csv", "007", *full), ("b.csv", "^X", *full),
                                        ("b.csv", "^X", dt.date(2024, 1, 3), None, None, None, None, None)]
    notes = ",".join(f"note{i}" for i in range(60))
    land(tmp_path, "wide.csv", "W", f'{notes},Volume,Open,Low,High,Close,"Date"\n{"," * 59}"a, b",5,4,3,2,1,2024-01-02\n')
    assert [tuple(r) for r in load_vendor_files(spark, str(tmp_path)).where("symbol = 'W'").collect()] == [("wide.csv", "W", *full)]
    land(tmp_path, "c.csv", "Y", "Date,Close,High,Low,Volume\n2024-01-02,1,2,3,5\n")
    with pytest.raises(ValueError, match="Open"):
        load_vendor_files(spark, str(tmp_path))


def test_one_vendor_file_may_hold_many_deliveries(spark, tmp_path):
    # made-up vendor files
    (tmp_path / "even.csv").write_text('source_file,symbol,Date,Close,High,Low,Open,Volume\na/1.csv,007,2024-01-02,1,2,3,4,5\n'
                                       '"b ""new"", 2\n.csv", ^X\\,2024-01-02,1,2,3,4,5\nb,Y,Date,,,,,\n')
    (tmp_path / "odd.csv").write_text("Open,High,Low,Close,Date,Volume,symbol,source_file\n4,2,3,1,2024-01-02,5,Z,c\n")
    rows = load_vendor_files(spark, str(tmp_path)).orderBy("source_file").collect()
    full = (dt.date(2024, 1, 2), 1.0, 2.0, 3.0, 4.0, 5)
    assert [tuple(r) for r in rows] == [("a/1.csv", "007", *full), ('b "new", 2\n.csv', " ^X\\", *full), ("c", "Z", *full)]
    (tmp_path / "nameless.csv").write_text("Date,Close,High,Low,Open,Volume,symbol\n2024-01-02,1,2,3,4,5,Z\n")
    with pytest.raises(ValueError, match="source_file"):
        load_vendor_files(spark, str(tmp_path))


def test_training_rows_are_dealt_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100, raising=False)
    rows = bars_df(spark, ("A", [1.0] * 2000)).coalesce(1)
    seen = []
    monkeypatch.setattr(forecasts.Pipeline, "fit", lambda self, training: seen.append(training))
    forecasts.fit_forest(rows, "Close", 2, 1)
    parts = seen[0].groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 2000 and max(r["count"] for r in parts) < 200


def test_feature_tasks_stay_bounded_as_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10, raising=False)
    bars = bars_df(spark, *((t, [1.0, 2.0, 3.0]) for t in map(str, range(100))))
    assert build_features(bars, check_series=False).rdd.getNumPartitions() == 30

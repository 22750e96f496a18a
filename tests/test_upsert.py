"""Incremental latest-arrival load: final table, restarts and the batch report."""

from __future__ import annotations

import tempfile
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from pluvial.operators.upsert import LatestArrivalTable
from pluvial.plans.climate import _current_sql
from pluvial.plans.upsert import arrival_month, observation_upsert_load
from pluvial.sources.tables import observations
from tests.compare import assert_same_rows

KEY = ["station_id", "Date"]


def test_load_gives_latest_per_key(spark, duck, sf_dir):
    df = observation_upsert_load(spark, sf_dir)
    assert_same_rows(df, duck, _current_sql("* EXCLUDE (_rn)"), key=KEY)


def test_restart_inside_a_month_loses_nothing(spark, sf_dir):
    feed = observations(spark, sf_dir)
    table = LatestArrivalTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    table.load(feed.where(F.col("received_at") < F.lit("2022-03-15").cast("timestamp_ntz")), arrival_month())
    table.compact()
    table.load(feed, arrival_month())
    assert table.load(feed, arrival_month()).count() == 0
    table.compact()
    keys = feed.select(*KEY).distinct().count()
    assert table.log().agg(F.sum("inserted")).first()[0] == keys
    fresh = LatestArrivalTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    fresh.load(feed, arrival_month())
    a, b = table.current(), fresh.current()
    assert a.count() == keys and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_named_batches_apply_once_and_survive_compaction(spark):
    def rows(*values):
        return spark.createDataFrame([(1, k, at) for k, at in values], "station_id long, Date int, received_at int")

    table = LatestArrivalTable(spark, tempfile.mkdtemp(prefix="upsert-"), part="string(Date div 2)")
    table.apply_once(rows((1, 5), (2, 5)), "b-1")
    table.compact()
    table.apply_once(rows((1, 7), (3, 1)), "a-1")  # sorts before the compacted batch
    assert table.apply_once(rows((1, 9)), "a-1").count() == 0
    assert sorted((r.Date, r.received_at) for r in table.current().collect()) == [(1, 7), (2, 5), (3, 1)]


def test_compaction_writes_only_the_months_a_load_touches(spark):
    def rows(*values):
        return spark.createDataFrame([(1, date.fromisoformat(day), at) for day, at in values],
                                     "station_id long, Date date, received_at int")

    def files():
        return {p.relative_to(root): p.stat().st_mtime_ns for p in root.glob("snapshots/*/*/*.parquet")}

    root = Path(tempfile.mkdtemp(prefix="upsert-"))
    table = LatestArrivalTable(spark, str(root))
    table.load(rows(("2024-01-05", 1), ("2024-02-05", 1), ("2024-03-05", 1)), F.lit("a"))
    table.compact()
    before = files()
    table.load(rows(("2024-02-05", 2), ("2024-02-06", 2), ("2024-03-05", 1)), F.lit("b"))
    table.compact()
    after = files()
    assert before.items() <= after.items()
    assert {p.parts[2] for p in after.keys() - before.keys()} == {"part=2024-02"}
    assert sorted((str(r.Date), r.received_at) for r in table.current().collect()) == [
        ("2024-01-05", 1), ("2024-02-05", 2), ("2024-02-06", 2), ("2024-03-05", 1)]


def test_a_load_and_its_compaction_shuffle_whole_rows_once_each(spark, sf_small):
    def shuffles(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return plan.count("Exchange ")

    feed = observations(spark, sf_small).withColumn("batch", arrival_month())
    table = LatestArrivalTable(spark, tempfile.mkdtemp(prefix="upsert-"))
    latest = table._latest_by("batch", feed)
    assert shuffles(latest) == 1
    want = feed.groupBy("batch", *KEY).agg(F.max("received_at").alias("received_at"))
    got = latest.select("batch", *KEY, "received_at")
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


def test_the_report_counts_inserted_and_replaced_keys(spark):
    def rows(*values):
        return spark.createDataFrame([(1, k, at) for k, at in values], "station_id long, Date int, received_at int")

    table = LatestArrivalTable(spark, tempfile.mkdtemp(prefix="upsert-"), part="string(Date div 2)")
    batch = F.col("received_at").cast("string")
    table.load(rows((1, 1), (1, 1), (2, 1), (1, 2)), batch)
    table.load(rows((1, 1), (1, 3), (4, 3)), batch)
    assert sorted((r.batch, r.inserted, r.replaced, r.rows) for r in table.log().collect()) == [
        ("1+1", 2, 0, 2), ("2+1", 0, 1, 1), ("3+2", 1, 1, 2)]

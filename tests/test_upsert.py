"""Daily merges against a one-shot build, on made-up billing lines."""

import datetime as dt

from pyspark.sql import functions as F

from hourwise.plans import cost_series as CS
from hourwise.plans.upsert import CostSeriesStore
from hourwise.session import work_dir
from hourwise.sources import schemas

D = dt.datetime


def _lines(spark):
    rows = [
        (1, "a", "aws", "vm", D(2024, 1, 1, 3, 5), D(2024, 1, 1, 3, 50), 1.5, "x", "{}", D(2024, 1, 1, 6)),
        (2, "a", "aws", "vm", D(2024, 1, 1, 3, 20), D(2024, 1, 1, 3, 40), None, "x", "{}", D(2024, 1, 1, 7)),
        (3, "b", "azure", "vm", D(2024, 1, 2, 0, 0), D(2024, 1, 2, 0, 30), 2.0, "x", "{}", D(2024, 1, 2, 1)),
        # correction of record 1 on a later day, and a late line for an old hour
        (1, "a", "aws", "vm", D(2024, 1, 1, 3, 5), D(2024, 1, 1, 3, 50), 0.5, "x", "{}", D(2024, 1, 3, 9)),
        (4, "a", "aws", "vm", D(2024, 1, 1, 5, 0), D(2024, 1, 1, 5, 30), -0.25, "x", "{}", D(2024, 1, 3, 10)),
        (4, "a", "aws", "vm", D(2024, 1, 1, 5, 0), D(2024, 1, 1, 5, 30), -0.25, "x", "{}", D(2024, 1, 3, 10)),
        (5, "c", "aws", "vm", D(2024, 1, 3, 2, 0), D(2024, 1, 3, 2, 30), float("inf"), "x", "{}", D(2024, 1, 3, 11)),
    ]
    return spark.createDataFrame(rows, schemas.COST_RECORDS)


def _rows(df):
    return sorted((r.series_id, r.hour, round(r.cost, 12)) for r in df.collect())


def test_daily_merge_equals_full_build(spark):
    records = _lines(spark)
    store = CostSeriesStore(work_dir(spark, "upsert_test"))
    store.merge_by_day(spark, records)
    assert _rows(store.read_series(spark)) == _rows(CS.hourly_cost_series(records))
    got = {(r.series_id, r.hour): r.cost for r in store.read_series(spark).where(F.col("cost") != 0).collect()}
    # Series c has only a non-finite cost, which counts as 0: it exists, with zero cost everywhere.
    assert got == {("a", 3): 0.5, ("a", 5): -0.25, ("b", 24): 2.0}
    assert store.read_series(spark).where(F.col("series_id") == "c").count() == CS.SPAN_HOURS


def test_merging_a_day_twice_changes_nothing(spark):
    records = _lines(spark)
    store = CostSeriesStore(work_dir(spark, "upsert_twice"))
    store.merge_by_day(spark, records)
    before = _rows(store.read_series(spark))
    day = dt.date(2024, 1, 3)
    store.merge(spark, records.where(F.to_date("ingested_at") == F.lit(day)), day)
    assert _rows(store.read_series(spark)) == before
    store.merge_by_day(spark, records)
    assert _rows(store.read_series(spark)) == before


def test_an_old_day_merged_again_keeps_later_corrections(spark):
    records = _lines(spark)
    store = CostSeriesStore(work_dir(spark, "upsert_old_day"))
    store.merge_by_day(spark, records)
    before = _rows(store.read_series(spark))
    day = dt.date(2024, 1, 1)
    store.merge(spark, records.where(F.to_date("ingested_at") == F.lit(day)), day)
    assert _rows(store.read_series(spark)) == before
    assert store.last_merged(spark) == dt.date(2024, 1, 3)


def test_store_under_a_uri(spark):
    root = work_dir(spark, "upsert_uri")
    store = CostSeriesStore(root if root.startswith("file:") else f"file://{root}")
    store.merge_by_day(spark, _lines(spark))
    assert _rows(store.read_series(spark)) == _rows(CS.hourly_cost_series(_lines(spark)))


def test_a_line_moves_to_another_series(spark):
    old = (1, "a", "aws", "vm", D(2024, 1, 1, 3, 5), D(2024, 1, 1, 3, 50), 1.5, "x", "{}", D(2024, 1, 1, 6))
    kept = (2, "b", "aws", "vm", D(2024, 1, 1, 4, 5), D(2024, 1, 1, 4, 50), 2.0, "x", "{}", D(2024, 1, 1, 6))
    rows = [old, kept, (1, "b", *old[2:9], D(2024, 1, 2, 6)), (None, *kept[1:]), (None, *kept[1:6], 0.5, *kept[7:9], D(2024, 1, 3)),
            (7, *kept[1:9], None)]
    records = spark.createDataFrame(rows, schemas.COST_RECORDS)
    store = CostSeriesStore(work_dir(spark, "upsert_move"))
    store.merge_by_day(spark, records)
    series = store.read_series(spark)
    assert {(r.series_id, r.hour): r.cost for r in series.where("cost != 0").collect()} == {("b", 3): 1.5, ("b", 4): 2.5}
    assert _rows(series) == _rows(CS.hourly_cost_series(records))
    # The move changed one hour of each of the two series.
    assert spark.read.parquet(f"{store.hours}/batch=2").count() == 2


def test_an_unfinished_batch_does_not_count(spark):
    records = _lines(spark)
    store = CostSeriesStore(work_dir(spark, "upsert_crash"))
    first, last = F.col("ingested_at") < "2024-01-02", F.to_date("ingested_at") == "2024-01-03"
    store.merge_by_day(spark, records.where(first))
    before = _rows(store.read_series(spark))
    commits, store.commits = store.commits, store.commits + "-lost"
    spark.read.parquet(commits).write.parquet(store.commits)
    store.merge(spark, records.where(last), dt.date(2024, 1, 3))
    store.commits = commits
    assert _rows(store.read_series(spark)) == before
    store.merge_by_day(spark, records)
    assert _rows(store.read_series(spark)) == _rows(CS.hourly_cost_series(records))


def test_a_merge_does_not_shuffle_the_stored_lines(spark, capsys):
    records = _lines(spark)
    store = CostSeriesStore(work_dir(spark, "upsert_shuffle"))
    store.merge_by_day(spark, records.where("ingested_at < '2024-01-03'"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        last = records.where("ingested_at >= '2024-01-03'")
        stored = store.stored_versions(spark, last, 2, 4)
        assert [r.record_id for r in stored.collect()] == [1]
        stored.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        store.merge_by_day(spark, records)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert _rows(store.read_series(spark)) == _rows(CS.hourly_cost_series(records))

"""Spend per team and provider. All billing lines are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from hourwise.plans import allocation, cost_series
from hourwise.sources.tables import read_table
from tests.conftest import assert_same, duck


def test_team_is_taken_as_written(spark):
    tags = {'{"team":"Data "}': "Data ", '{"env":"x","team":"a/b\\u00e9\\""}': 'a/bé"', '{"team":" "}': " ", '{"team":""}': "untagged",
            '{"team":5}': "untagged", '{"team":null}': "untagged", '{"team":["a"]}': "untagged", '{"team":{"team":"a"}}': "untagged",
            '{"x":{"team":"a"}}': "untagged", '{"Team":"a"}': "untagged", '["team"]': "untagged", '{"team":"a"': "untagged",
            '{"team":"a"} x': "untagged", "": "untagged", "team": "untagged", '{"team":"true"}': "true", '{"team":"5"}': "5"}
    df = spark.createDataFrame([(t,) for t in tags], "t string")
    assert {r.t: r.team for r in df.select("t", allocation.team_of(F.col("t")).alias("team")).collect()} == tags


def test_every_current_line_counts_once(spark):
    at = lambda day, month=1: datetime.datetime(2024, month, day)
    team = '{"team":"ml"}'
    rows = [(1, at(5), "acc/a", at(1), " AWS\t", "VM", 2.0, team), (1, at(6), "acc/a", at(1), "aws", "vm ", 3.0, team),  # corrected
            (2, at(5), "acc/b", at(31), "Aws", "vm", -0.5, team), (2, at(5), "acc/b", at(31), "Aws", "vm", -0.5, team),  # delivered twice
            (3, at(5), "acc", at(2), "aws", "\nvm", float("nan"), team), (4, at(5), "acc/c/d", at(2), "aws", "vm", None, team),
            (5, at(5), "acc/a", at(1, 2), "gcp", "K8S", 1.0, team), (6, at(5), "acc/a", at(1, 2), "gcp", None, float("inf"), "{}")]
    df = spark.createDataFrame(rows, "record_id long, ingested_at timestamp, series_id string, usage_start timestamp, provider string, "
                                     "service_type string, cost double, tags string")
    got = sorted(tuple(r) for r in allocation.cost_allocation_report(df).collect())
    january, february = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
    assert got == [(january, "acc", "ml", "aws", "vm", 3.0, -0.5, 2.5, 4, 2),
                   (february, "acc", "ml", "gcp", "kubernetes", 1.0, 0.0, 1.0, 1, 0),
                   (february, "acc", "untagged", "gcp", "other", 0.0, 0.0, 0.0, 1, 1)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_reports_match_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    records = read_table(spark, d, "cost_records")
    report = allocation.cost_allocation_report(records)
    assert_same(report, duck(d), allocation.COST_ALLOCATION_REPORT_SQL, report.columns)
    split = cost_series.hourly_cost_by_provider(records)
    assert_same(split, duck(d), cost_series.HOURLY_COST_BY_PROVIDER_SQL, split.columns)
    whole = {(r.series_id, r.hour): r.cost for r in cost_series.hourly_cost_series(records).collect()}
    added = {(r.series_id, r.hour): r.cost for r in split.groupBy("series_id", "hour").agg(F.sum("cost").alias("cost")).collect()}
    assert added == pytest.approx(whole)

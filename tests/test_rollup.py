"""Hourly costs kept up to date from a stream of billing lines."""

from datetime import datetime, timedelta

import pytest

from hourwise.session import work_dir
from hourwise.streaming.rollup import ROLLUP_SCHEMA, HourlyRollup, batch_rollup, read_changelog, rollup_writer

START = datetime(2024, 1, 1)
COLUMNS = "record_id long, series_id string, usage_start timestamp, cost double, ingested_at timestamp"


def _lines():
    """Made-up billing lines: a correction, a line that moves to another hour and series, a repeat, and a late line."""
    def line(record, series, hour, cost, at):
        return record, series, START + timedelta(hours=hour, minutes=20), cost, START + timedelta(hours=at)
    return [line(1, "a", 0, 1.0, 2), line(2, "a", 0, 2.0, 2), line(3, "a", 1, 4.0, 3), line(1, "a", 0, 8.0, 4),
            line(3, "b", 2, 16.0, 5), line(2, "a", 0, 2.0, 2), line(4, "a", 40, 32.0, 41), line(5, "a", 3, 64.0, 42)]


@pytest.mark.parametrize("cuts", [[8], [3, 8], [1, 2, 3, 4, 5, 6, 7, 8]])
def test_batches_equal_all_lines_at_once_also_when_repeated(spark, cuts):
    root, first = work_dir(spark, "rollup-test"), 0
    write = rollup_writer(f"{root}/hours", f"{root}/closed")
    for batch_id, cut in enumerate(cuts):
        batch = spark.createDataFrame(_lines()[first:cut], COLUMNS)
        for _ in range(2):  # as after a restart
            write(batch, batch_id)
        first = cut
    columns = [f.name for f in ROLLUP_SCHEMA]
    want = sorted(map(tuple, batch_rollup(spark.createDataFrame(_lines(), COLUMNS)).select(*columns).collect()))
    assert sorted(map(tuple, read_changelog(spark, f"{root}/hours").select(*columns).collect())) == want
    closed = spark.read.schema(ROLLUP_SCHEMA).parquet(f"{root}/closed").select(*columns).collect()
    assert sorted(map(tuple, closed)) == [row for row in want if row[1] < START + timedelta(hours=16)]


def test_lines_of_closed_hours_are_not_kept(spark):
    rollup = HourlyRollup(work_dir(spark, "rollup-test"))
    for batch_id, part in enumerate((_lines()[:6], _lines()[6:], _lines()[6:7])):
        hours = {r.window_start for r in rollup.add(spark.createDataFrame(part, COLUMNS), batch_id).collect()}
    assert hours == {START + timedelta(hours=40)}

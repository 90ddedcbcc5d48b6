"""The replay of budget alerts against rebuilt days. All billing lines are made up."""

import datetime

import pytest
from pyspark.sql import functions as F

from hourwise.plans import backtests
from hourwise.sources.tables import read_table
from tests.conftest import assert_same, duck

START = datetime.datetime(2024, 1, 1)
SCHEMA = "record_id long, series_id string, usage_start timestamp, cost double, ingested_at timestamp"


def line(i, hour, cost, ingested_hour, series="a"):
    return (i, series, START + datetime.timedelta(hours=hour, minutes=5), cost, START + datetime.timedelta(hours=ingested_hour))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_equals_rebuilding_every_day(spark, request, folder):
    d = request.getfixturevalue(folder)
    out = backtests.alert_backtest(read_table(spark, d, "cost_records"))
    assert_same(out, duck(d), backtests.ALERT_BACKTEST_SQL, out.columns)


def test_one_day_by_hand(spark):
    day = datetime.date(2024, 1, 10)  # hour 216; its threshold window starts at hour 16
    rows = [line(i, i, 1.0, i + 1) for i in range(216)]  # a dollar an hour
    rows += [line(300 + i, i, 1.0, i + 1) for i in range(48, 68)]  # 20 hours at 2: the 90th percentile lies between 1 and 2
    rows += [line(400, 216, 5.0, 217), line(401, 220, 5.0, 221)]
    out = backtests.alert_backtest(spark.createDataFrame(rows, SCHEMA), (day, day)).first()
    # 180 hours at 1 and 20 at 2: place 179.1 is 0.9 * 1 + 0.1 * 2. The week before repeats hours 48 to 67 as the first 20.
    assert (out.n_hours, out.n_alerts, out.n_breaches, out.n_hits) == (48, 20, 2, 2)
    assert (out.precision, out.recall, out.missed_cost) == (0.1, 1.0, 0.0)
    late = rows + [line(500, 100, 50.0, 216), line(400, 216, 0.5, 2000)]  # known from the day's first second on
    out = backtests.alert_backtest(spark.createDataFrame(late, SCHEMA), (day, day)).first()
    assert (out.n_alerts, out.n_breaches, out.n_hits) == (20, 1, 1)


def test_lines_ingested_later_never_change_a_days_alerts(spark, sf001):
    records = read_table(spark, sf001, "cost_records")
    day = datetime.date(2024, 2, 20)
    cut = F.col("ingested_at") < F.lit("2024-02-20").cast("timestamp")
    changed = records.withColumn("cost", F.when(cut, F.col("cost")).otherwise(F.lit(99.0)))
    alerts = [{r.series_id: r.n_alerts for r in backtests.alert_backtest(t, (day, day)).collect()} for t in (records, changed)]
    assert alerts[0] == alerts[1] and any(alerts[0].values())


def test_series_without_current_lines_or_alerts(spark):
    rows = [line(1, 100, 3.0, 101, "moved"), line(1, 100, 3.0, 150, "b"), line(2, 2183, None, 2183, "quiet")]
    out = {r.series_id: r for r in backtests.alert_backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(out) == {"b", "quiet"}
    assert out["quiet"].n_alerts == 81 * 48 and out["quiet"].precision == 0 and out["quiet"].recall is None

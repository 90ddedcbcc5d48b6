"""Forecasts renewed from a stream of billing lines against the batch forecast of the same hours."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from hourwise import jobs
from hourwise.plans import forecast as fc
from hourwise.session import work_dir
from hourwise.sources import schemas
from hourwise.streaming import live_forecast as lf
from hourwise.streaming.alerts import series_from_rollup
from hourwise.streaming.rollup import batch_rollup

START = datetime(2024, 1, 1)


def _series(spark, costs, n_hours):
    rows = [(s, START + timedelta(hours=h), h, costs.get((s, h), 0.0)) for s in sorted({s for s, _ in costs}) for h in range(n_hours)]
    return spark.createDataFrame(rows, "series_id string, ts timestamp, hour long, cost double")


@pytest.mark.parametrize("cuts", [[700], [1, 2, 30, 500, 700], [400, 400, 700]])
def test_state_equals_whole_history(spark, cuts):
    rng = random.Random(len(cuts))
    costs = {(s, h): rng.uniform(-1, 9) for s, first in (("early", 0), ("late", 350), ("rare", 2)) for h in range(first, 700)
             if s != "rare" or h % 97 == 2}
    state, before = spark.createDataFrame([], lf.STATE_SCHEMA), 0
    for cut in cuts:
        closed = [(s, h, c) for (s, h), c in costs.items() if before <= h < cut and (s, h) != ("early", 480)]
        if cut == 700:
            closed.append(("early", 480, costs["early", 480]))  # closes after later hours have
        state = lf.advanced(state, spark.createDataFrame(closed, "series_id string, hour long, cost double"), before, cut).checkpoint()
        before = cut
    got = {r.series_id: r for r in lf.forecast_starts(state).collect()}
    want = fc.history_rows(_series(spark, costs, 700)).collect()
    assert len(got) == len(want) == 3
    for row in want:
        assert got[row.series_id].history == pytest.approx(row.history)
        assert got[row.series_id].last_ts == row.last_ts
        for name in ("ewma_6h", "ewma_24h", "ewma_168h"):
            assert got[row.series_id][name] == pytest.approx(row[name])


def test_stream_equals_batch_and_survives_a_restart(spark, sf001):
    """Made-up billing lines of ten days: a late line, a correction, a repeated line, and a series that ends early."""
    day, lines = 24, []
    for i, (series, hour) in enumerate([("busy", h) for h in range(240)] + [("short", h) for h in range(50)]):
        at = START + timedelta(hours=hour, minutes=90)
        lines.append((i, series, START + timedelta(hours=hour), 1.0 + hour % day, at))
    lines += [(5, "busy", START + timedelta(hours=5), 40.0, START + timedelta(hours=20)), lines[7],
              (900, "busy", START + timedelta(hours=6), 500.0, START + timedelta(hours=60)),  # too late to count
              (901, "other", START + timedelta(hours=100), 3.0, START + timedelta(hours=300))]
    lines.sort(key=lambda line: line[4])
    root = work_dir(spark, "live-forecast-test")
    columns = "record_id long, series_id string, usage_start timestamp, cost double, ingested_at timestamp"
    table = spark.createDataFrame(lines, columns)
    model = fc.served_model(*jobs._models(spark, sf001))
    for part in (F.col("ingested_at") < START + timedelta(hours=130), F.col("ingested_at") >= START + timedelta(hours=130)):
        table.where(part).coalesce(1).write.mode("append").parquet(f"{root}/in")
        sink = lf.ForecastSink(f"{root}/sink", model, span_hours=240)
        stream = spark.readStream.schema(schemas.COST_RECORDS).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        lf.start_forecasts(stream, sink).awaitTermination()
    sink.close_until(spark, 240)
    got = sink.forecasts(spark).collect()
    assert {r.as_of for r in got} == {START + timedelta(hours=240)}
    series = series_from_rollup(batch_rollup(table), span_hours=240)
    want = fc.unpriced_paths(fc.history_rows(series), model).collect()
    assert len(want) == 2 * 48
    assert ({(r.series_id, r.hour_ahead): r.predicted_cost for r in got}
            == pytest.approx({(r.series_id, r.hour_ahead): r.predicted_cost for r in want}))

"""Exports, report texts, the variance budget, catalogs and request bands on made-up rows."""

import datetime as dt

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from hourwise import jobs
from hourwise.plans import forecast as fc
from hourwise.plans import reports as rp
from hourwise.session import work_dir
from hourwise.sources import schemas

FORECAST = "series_id string, provider string, hour_ahead int, ts timestamp, predicted_cost double"
HOUR = dt.datetime(2024, 4, 1)


def test_csv_round_trip_keeps_every_id(spark):
    ids = [" padded ", "", None, 'with "quotes", and comma', "back\\slash", "two\nlines"]
    rows = [(s, "aws", 1, HOUR, 0.1 + i / 3) for i, s in enumerate(ids)]
    path = work_dir(spark, "csv-test")
    rp.write_forecast_csv(spark.createDataFrame(rows, FORECAST), path)
    got = {(r.series_id, r.predicted_cost) for r in rp.read_forecast_csv(spark, path).collect()}
    assert got == {(r[0], r[4]) for r in rows}


def test_large_savings_are_printed_in_full(spark):
    rows = [("a", "aws", 1, HOUR, 12_000_000.5), ("a", "azure", 1, HOUR, 2_000_000.25),
            ("b", "aws", 1, HOUR, 1.0), ("b", "azure", 1, HOUR, 3.0)]
    text = {r.series_id: r.recommendation for r in rp.provider_comparison(spark.createDataFrame(rows, FORECAST)).collect()}
    assert "saves $10000000.25 over" in text["a"]
    assert "saves $2.0 over" in text["b"] and "(66.7%)" in text["b"]


def test_variance_budget_finds_the_planted_parts(spark):
    rng = np.random.default_rng(5)
    hours = np.arange(24 * 7 * 12)
    residual = np.zeros(len(hours))
    for i in range(1, len(hours)):
        residual[i] = 0.8 * residual[i - 1] + rng.normal(0, 0.1)
    cost = np.exp(0.5 * np.sin(hours % 24 / 24 * 2 * np.pi) + 0.3 * (hours // 24 % 7 >= 5) + residual)
    cost[rng.random(len(hours)) < 0.4] = 0  # empty hours must not shorten the lag
    start = dt.datetime(2024, 1, 1)
    rows = [("s", start + dt.timedelta(hours=int(h)), int(h), float(c)) for h, c in zip(hours, cost)]
    got = rp.variance_budget(spark.createDataFrame(rows, "series_id string, ts timestamp, hour long, cost double")).first()
    assert got.n_hours == (cost > 0).sum()
    assert got.ar_coef == pytest.approx(0.8, abs=0.07)
    assert got.diurnal_var == pytest.approx(0.125, abs=0.02)
    assert got.weekly_var == pytest.approx(0.3 ** 2 * 2 / 7 * 5 / 7, abs=0.01)


def test_damaged_catalog_is_reported_but_rate_card_falls_back(spark, tmp_path):
    for name in ("aws_products", "azure_prices"):
        folder = tmp_path / f"{name}.parquet"
        spark.createDataFrame([], schemas.BY_NAME[name]).write.parquet(f"file://{folder}")
        (folder / "part-damaged.parquet").write_bytes(b"not a parquet file")
    with pytest.raises(Py4JJavaError, match="part-damaged.parquet"):
        jobs.aws_catalog_flatten(spark, str(tmp_path)).collect()
    assert jobs.rate_card_build(spark, str(tmp_path)).count() == 2


def test_model_bands_are_used_where_they_exist(spark):
    rows = [("a", 10.0, 8.123456, 12.5), ("b", 10.0, None, None), ("c", 10.0, float("nan"), float("nan"))]
    got = fc.bands_or_fixed(spark.createDataFrame(rows, "series_id string, predicted_cost double, lower double, upper double"))
    assert {r.series_id: (r.lower, r.upper) for r in got.collect()} == {"a": (8.1235, 12.5), "b": (8.5, 11.5), "c": (8.5, 11.5)}

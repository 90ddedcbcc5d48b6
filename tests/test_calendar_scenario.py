import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourwise.functions.calendar import diurnal_log, load_factor
from hourwise.plans import features as FE


def test_diurnal_check_values(spark):
    df = spark.createDataFrame([(h,) for h in (0, 4, 9, 14, 23)], "h int")
    got = [r.d for r in df.select(diurnal_log(F.col("h")).alias("d")).collect()]
    assert np.allclose(got, [-0.069386, -0.237502, 0.242323, 0.356507, 0.012830], atol=1e-6)


def test_load_factor_check_values(spark):
    rows = [(dt.datetime(2024, 1, 1, 14),), (dt.datetime(2024, 1, 6, 4),), (dt.datetime(2024, 12, 2, 14),)]
    df = spark.createDataFrame(rows, "ts timestamp")
    got = [r.lf for r in df.select(load_factor("ts").alias("lf")).collect()]
    assert np.allclose(got, [1.501563, 0.454980, 1.639115], atol=1e-6)


def test_scenario_residual_is_ar1(spark):
    rows = [("s", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h), h, 1.0) for h in range(700)]
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, hour bigint, cost double")
    got = FE.seasonal_cost_series(df).orderBy("hour").toPandas()
    z = got["ar_residual"].to_numpy()
    assert z[0] == 0.0
    shocks = z[1:] - FE.AR_COEF * z[:-1]
    assert abs(shocks.std() - FE.AR_SIGMA) < 0.02 and abs(shocks.mean()) < 0.02
    assert (got["cost"] >= 0.05).all()
    again = FE.seasonal_cost_series(df.repartition(3)).orderBy("hour").toPandas()
    assert np.allclose(again["cost"], got["cost"], rtol=1e-12)


@pytest.mark.parametrize("span", [6, 24, 168])
def test_rolling_frames_agree_with_doubling(spark, span):
    rng = np.random.default_rng(span)
    vals = rng.exponential(1.0, 900)
    vals[100:160] = 2.0
    rows = [("s", h, float(v)) for h, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "series_id string, hour bigint, cost double")
    from hourwise.operators.windows import rolling_columns
    fast = FE.with_rolling(df, (span,)).orderBy("hour").toPandas()
    slow = df.withColumns(rolling_columns("cost", ["series_id"], "hour", (span,))).orderBy("hour").toPandas()
    for stat in ("mean", "std", "min", "max"):
        c = f"roll_{stat}_{span}h"
        assert np.allclose(fast[c], slow[c], rtol=1e-9, atol=1e-12, equal_nan=True), c

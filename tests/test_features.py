"""Features against formulas written independently in pandas."""

import math

import numpy as np
import pandas as pd
import pytest

from hourwise.plans import cost_series as CS
from hourwise.plans import features as FE
from hourwise.sources.tables import read_table


@pytest.fixture(scope="module")
def series(spark, sf01):
    return CS.hourly_cost_series(read_table(spark, sf01, "cost_records")).cache()


@pytest.fixture(scope="module")
def table(series):
    return FE.feature_table(series).toPandas().sort_values(["series_id", "hour"]).reset_index(drop=True)


def expected(pdf: pd.DataFrame) -> pd.DataFrame:
    out = []
    for sid, g in pdf.groupby("series_id"):
        g = g.sort_values("hour").reset_index(drop=True)
        c = g["cost"]
        prev = c.shift(1)
        med = c.median()
        e = pd.DataFrame({"series_id": sid, "hour": g["hour"]})
        for k in FE.LONG_LAGS:
            e[f"lag_cost_{k}h"] = c.shift(k)
        for w in FE.LONG_WINDOWS:
            r = prev.rolling(w, min_periods=1)
            e[f"roll_mean_{w}h"] = r.mean()
            e[f"roll_std_{w}h"] = r.std(ddof=1).fillna(0.0)
            e[f"roll_min_{w}h"] = r.min()
            e[f"roll_max_{w}h"] = r.max()
        for s in FE.EWMA_SPANS:
            e[f"ewma_{s}h"] = prev.ewm(span=s, adjust=False).mean()
        e["lag_log_cost_1h"] = np.log1p(prev.fillna(med))
        e["lag_log_cost_24h"] = np.log1p(c.shift(24).fillna(med))
        e["cost_delta_1h"] = prev - c.shift(2)
        e["cost_delta_2h"] = prev - c.shift(3)
        e["cost_delta_24h"] = prev - c.shift(25)
        e["cost_accel_1h"] = prev - 2 * c.shift(2) + c.shift(3)
        e["lag_cost_0h"] = c
        e["lag_log_cost_0h"] = np.log1p(c)
        e["lag_cost_1h_sq"] = prev.fillna(med) ** 2
        e["ar_residual_0h"] = (c - e["ewma_6h"]).fillna(0.0)
        r24 = prev.rolling(24, min_periods=1)
        lo, hi, n = r24.min(), r24.max(), r24.count().fillna(0)
        rng = (hi - lo).where((hi - lo) != 0, 1e-6)
        e["cost_pctile_24h"] = np.where(n < 6, 0.5, ((c - lo) / rng).clip(0, 1))
        L = prev.fillna(med)
        q1 = L / (prev.rolling(6, min_periods=1).mean() + 1e-6)
        q2 = L / (prev.rolling(3, min_periods=1).max() + 1e-6)
        e["lag_ratio_1h_6h"] = q1.replace([np.inf, -np.inf], np.nan).fillna(0.0)
        e["lag_pct_of_3h_max"] = q2.replace([np.inf, -np.inf], np.nan).fillna(0.0)
        out.append(e)
    return pd.concat(out).reset_index(drop=True)


def test_features_match_pandas(series, table):
    pdf = series.toPandas()
    exp = expected(pdf).sort_values(["series_id", "hour"]).reset_index(drop=True)
    raw = FE.raw_feature_table(series).toPandas().sort_values(["series_id", "hour"]).reset_index(drop=True)
    for col in exp.columns[2:]:
        a, b = raw[col].to_numpy(dtype=float), exp[col].to_numpy(dtype=float)
        assert np.allclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True), col


def test_fill_and_clean(table):
    assert not table[FE.ALL_FEATURES].isna().any().any()
    first = table[table["hour"] == 0]
    assert np.allclose(first["lag_cost_5h"], first["cost"])
    assert len(FE.SHORT_FEATURES) == 60 and len(FE.LONG_FEATURES) == 57


def test_ewma_check_values(spark):
    df = spark.createDataFrame([("s", i, float(c)) for i, c in enumerate([1, 2, 4, 8, 3])],
                               "series_id string, hour bigint, cost double")
    got = [r.ewma_6h for r in FE.with_ewma(df).orderBy("hour").collect()]
    assert got[0] is None
    assert np.allclose(got[1:], [1, 1.285714, 2.061224, 3.758017], atol=1e-6)


def test_ewma_long_series_exact(spark):
    rng = np.random.default_rng(0)
    costs = rng.exponential(1.0, 3000)
    df = spark.createDataFrame([("a", i, float(c)) for i, c in enumerate(costs)],
                               "series_id string, hour bigint, cost double")
    got = FE.with_ewma(df).orderBy("hour").toPandas()
    for s in FE.EWMA_SPANS:
        exp = pd.Series(costs).shift(1).ewm(span=s, adjust=False).mean()
        assert np.allclose(got[f"ewma_{s}h"], exp, rtol=1e-12, equal_nan=True)


def test_range_position_checks(spark):
    rows = [("s", i, 1.0) for i in range(7)]
    df = spark.createDataFrame(rows, "series_id string, hour bigint, cost double")
    got = [r.cost_pctile_24h for r in FE.with_range_position(df).orderBy("hour").collect()]
    assert got[5] == 0.5 and got[6] == 0.0


def test_targets_and_split(series):
    t = FE.chronological_split(FE.horizon_targets(series))
    per = t.groupBy("series_id", "horizon", "split").count().toPandas()
    h48 = per[per.horizon == 48].pivot(index="series_id", columns="split", values="count")
    assert (h48["train"] == 1708).all() and (h48["test"] == 428).all()
    assert math.isclose(len(per[per.horizon == 1]) / per.series_id.nunique(), 2)

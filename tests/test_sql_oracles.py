"""Jobs against their DuckDB statements on the odd-rows tables."""

import pytest

from hourwise.plans import alerts as A
from hourwise.plans import cost_series as CS
from hourwise.plans import features as FE
from hourwise.plans import reports as RP
from hourwise.sources.tables import read_table
from tests.conftest import assert_same, duck


@pytest.fixture(scope="module")
def env(spark, odd):
    series = CS.hourly_cost_series(read_table(spark, odd, "cost_records")).cache()
    views = {"cost_series": CS.HOURLY_COST_SERIES_SQL}
    con = duck(odd, views)
    con.execute(f"CREATE VIEW forecast AS {A.WEEKLY_NAIVE_FORECAST_SQL}")
    return series, con


def _cols(df):
    return [c for c in df.columns]


@pytest.mark.parametrize("name", ["lag", "rolling", "log_lags", "deltas", "range", "targets", "split"])
def test_feature_sql(env, name):
    series, con = env
    jobs = {
        "lag": (FE.with_lags(series).select("series_id", "ts", *FE.lag_names(FE.LONG_LAGS)), FE.LAG_FEATURES_SQL),
        "rolling": (FE.with_rolling(series).select("series_id", "ts", *FE.roll_names(FE.LONG_WINDOWS)),
                    FE.ROLLING_STATS_SQL),
        "log_lags": (FE.with_log_lags(series).select("series_id", "ts", *FE.LOG_LAG_NAMES), FE.LOG_LAGS_SQL),
        "deltas": (FE.with_deltas(series).select("series_id", "ts", "cost_delta_1h", "cost_delta_2h",
                                                  "cost_delta_24h", "cost_accel_1h"), FE.COST_DELTAS_SQL),
        "range": (FE.with_range_position(series).select("series_id", "ts", "cost_pctile_24h"), FE.RANGE_POSITION_SQL),
        "targets": (FE.horizon_targets(series).select("series_id", "ts", "horizon", "target", "label"),
                    FE.HORIZON_TARGETS_SQL),
        "split": (FE.chronological_split(FE.horizon_targets(series)).select("series_id", "ts", "horizon", "row_no",
                                                                            "split"), FE.CHRONOLOGICAL_SPLIT_SQL),
    }
    df, sql = jobs[name]
    cols = _cols(df)
    assert_same(df, con, sql, cols)


def test_report_sql(env):
    series, con = env
    fc = A.weekly_naive_forecast(series)
    for df, sql in ((RP.history_stats(series), RP.HISTORY_STATS_SQL), (RP.forecast_union(fc), RP.FORECAST_UNION_SQL),
                    (RP.hourly_comparison(fc), RP.HOURLY_COMPARISON_SQL)):
        cols = _cols(df)
        assert_same(df, con, sql, cols)

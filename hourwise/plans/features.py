"""Training features of the dense hourly cost series, targets and the chronological split.

``c[t]`` is a series' cost at its hour ``t``. Every feature is a window over
the series in hour order; series never mix. The short set (60 columns) feeds
models for horizons under 24 hours and the long set (57 columns) the others.
The feature tables group the hours by series once and compute every column in
one vectorised pass; jobs that need a few columns use window functions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hourwise.functions.calendar import calendar_columns, cpu_proxy, diurnal_log, load_factor, memory_proxy
from hourwise.functions.calendar import day_of_week, hour_of_day, weekly_log
from hourwise.functions.numeric import clip, finite_or_zero
from hourwise.operators.series_features import cost_features
from hourwise.operators.windows import (ewma_columns_frame, fill_forward_backward, lag_columns, ordered, trailing,
                                        whole, with_rolling_stats)

KEYS = ("series_id",)
ORDER = "hour"

SHORT_LAGS = (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 24, 48, 168)
LONG_LAGS = SHORT_LAGS + (336,)
SHORT_WINDOWS = (6, 12, 24, 48, 168)
LONG_WINDOWS = SHORT_WINDOWS + (336,)
EWMA_SPANS = (6, 24, 168)
HORIZONS = (1, 6, 24, 48)
LONG_FROM_HORIZON = 24
TRAIN_SHARE = 0.8
FILL_PREFIXES = ("lag_cost_", "roll_", "ewma_", "lag_log_", "cost_delta_")

ROLL_STATS = ("mean", "std", "min", "max")


def lag_names(lags):
    return [f"lag_cost_{k}h" for k in lags]


def roll_names(widths):
    return [f"roll_{s}_{w}h" for w in widths for s in ROLL_STATS]


EWMA_NAMES = [f"ewma_{s}h" for s in EWMA_SPANS]
LOG_LAG_NAMES = ["lag_log_cost_1h", "lag_log_cost_24h"]
DELTA_NAMES = ["cost_delta_1h", "cost_delta_24h"]
SHORT_ONLY_NAMES = ["lag_cost_0h", "lag_log_cost_0h", "lag_cost_1h_sq", "ar_residual_0h", "cost_pctile_24h",
                    "lag_ratio_1h_6h", "cost_delta_2h", "cost_accel_1h", "lag_pct_of_3h_max"]
CYCLICAL_NAMES = ["hour_sin", "hour_cos", "dow_sin", "dow_cos", "month_sin", "month_cos"]
PROXY_NAMES = ["load_factor", "cpu_usage", "memory_usage"]

SHORT_FEATURES = (lag_names(SHORT_LAGS) + roll_names(SHORT_WINDOWS) + EWMA_NAMES + LOG_LAG_NAMES
                  + DELTA_NAMES + SHORT_ONLY_NAMES + CYCLICAL_NAMES + PROXY_NAMES)
LONG_FEATURES = (lag_names(LONG_LAGS) + roll_names(LONG_WINDOWS) + EWMA_NAMES + LOG_LAG_NAMES
                 + DELTA_NAMES + CYCLICAL_NAMES + ["hour_x_dow"] + PROXY_NAMES)
ALL_FEATURES = list(dict.fromkeys(SHORT_FEATURES + LONG_FEATURES))
COST_FEATURES = [n for n in ALL_FEATURES if n not in (*CYCLICAL_NAMES, "hour_x_dow", *PROXY_NAMES)]


def features_for_horizon(h: int) -> list[str]:
    return SHORT_FEATURES if h < LONG_FROM_HORIZON else LONG_FEATURES


def _median():
    return F.median("cost").over(whole(KEYS))


def log1p_or_null(c):
    return F.when(c > -1, F.log1p(c))


def with_lags(df: DataFrame, lags=LONG_LAGS) -> DataFrame:
    return df.withColumns(lag_columns("cost", KEYS, ORDER, lags))


def with_rolling(df: DataFrame, widths=LONG_WINDOWS) -> DataFrame:
    return with_rolling_stats(df, "cost", KEYS, ORDER, widths)


def with_ewma(df: DataFrame, spans=EWMA_SPANS) -> DataFrame:
    return ewma_columns_frame(df, "cost", KEYS, ORDER, spans)


def with_log_lags(df: DataFrame) -> DataFrame:
    w = ordered(KEYS, ORDER)
    m = _median()
    return df.withColumns({
        "lag_log_cost_1h": log1p_or_null(F.coalesce(F.lag("cost", 1).over(w), m)),
        "lag_log_cost_24h": log1p_or_null(F.coalesce(F.lag("cost", 24).over(w), m)),
    })


def with_deltas(df: DataFrame) -> DataFrame:
    w = ordered(KEYS, ORDER)
    l1, l2, l3, l25 = (F.lag("cost", k).over(w) for k in (1, 2, 3, 25))
    return df.withColumns({
        "cost_delta_1h": l1 - l2,
        "cost_delta_2h": l1 - l3,
        "cost_delta_24h": l1 - l25,
        "cost_accel_1h": l1 - F.lit(2.0) * l2 + l3,
    })


def with_current_observation(df: DataFrame) -> DataFrame:
    """Needs ``ewma_6h``."""
    w = ordered(KEYS, ORDER)
    prev = F.coalesce(F.lag("cost", 1).over(w), _median())
    return df.withColumns({
        "lag_cost_0h": F.col("cost"),
        "lag_log_cost_0h": log1p_or_null(F.col("cost")),
        "lag_cost_1h_sq": prev * prev,
        "ar_residual_0h": F.coalesce(F.col("cost") - F.col("ewma_6h"), F.lit(0.0)),
    })


def with_range_position(df: DataFrame) -> DataFrame:
    frame = trailing(KEYS, ORDER, 24)
    lo, hi, n = F.min("cost").over(frame), F.max("cost").over(frame), F.count("cost").over(frame)
    df = df.withColumns({"_lo": lo, "_hi": hi, "_n": n})
    rng = F.when(F.col("_hi") - F.col("_lo") == 0, F.lit(1e-6)).otherwise(F.col("_hi") - F.col("_lo"))
    pos = F.when(F.col("_n") < 6, F.lit(0.5)).otherwise(clip((F.col("cost") - F.col("_lo")) / rng, 0.0, 1.0))
    return df.withColumn("cost_pctile_24h", pos).drop("_lo", "_hi", "_n")


def with_lag_ratios(df: DataFrame) -> DataFrame:
    w = ordered(KEYS, ORDER)
    prev = F.coalesce(F.lag("cost", 1).over(w), _median())
    mean6 = F.avg("cost").over(trailing(KEYS, ORDER, 6))
    max3 = F.max("cost").over(trailing(KEYS, ORDER, 3))
    return df.withColumns({
        "lag_ratio_1h_6h": finite_or_zero(prev / (mean6 + F.lit(1e-6))),
        "lag_pct_of_3h_max": finite_or_zero(prev / (max3 + F.lit(1e-6))),
    })


def with_calendar(df: DataFrame, with_parts: bool = False) -> DataFrame:
    return df.withColumns(calendar_columns("ts", with_parts=with_parts))


def load_factor_columns(ts="ts") -> dict:
    ts = F.col(ts) if isinstance(ts, str) else ts
    lf = load_factor(ts)
    return {"load_factor": lf, "cpu_usage": cpu_proxy(lf), "memory_usage": memory_proxy(lf)}


def with_load_factor(df: DataFrame, with_parts: bool = False) -> DataFrame:
    cols = {}
    if with_parts:
        ts = F.col("ts")
        cols.update(diurnal_log=diurnal_log(hour_of_day(ts)), weekly_log=weekly_log(day_of_week(ts)))
    cols.update(load_factor_columns("ts"))
    return df.withColumns(cols)


def raw_feature_table(series: DataFrame) -> DataFrame:
    """Every feature column of both sets, before gap filling, beside ``series_id, ts, hour, cost``."""
    return _with_calendar_and_load(_cost_features(series, COST_FEATURES, filled=False))


def _with_calendar_and_load(df: DataFrame) -> DataFrame:
    return with_load_factor(with_calendar(df))


def _cost_features(series: DataFrame, names: list[str], filled: bool, at: str | None = None) -> DataFrame:
    """Groups the hours by series once and computes all cost features of a series together."""
    rows = series.select("series_id", "ts", "hour", "cost")
    instant = None if at is None else pd.Timestamp(at)

    def compute(hours: pd.DataFrame) -> pd.DataFrame:
        hours = hours.sort_values(ORDER, ignore_index=True)
        found = cost_features(hours["cost"].to_numpy(dtype=float), LONG_LAGS, LONG_WINDOWS, EWMA_SPANS)[names]
        if filled:
            gaps = [c for c in names if c.startswith(FILL_PREFIXES)]
            found[gaps] = found[gaps].ffill().bfill()
            found = found.where(np.isfinite(found), 0.0)
        out = pd.concat([hours, found], axis=1)
        return out if instant is None else out[out["ts"] == instant]

    fields = [*rows.schema.fields, *(StructField(n, DoubleType()) for n in names)]
    return rows.groupBy(*KEYS).applyInPandas(compute, StructType(fields))


def fill_gaps(df: DataFrame, cols=None, keys=KEYS, order: str = ORDER) -> DataFrame:
    """Forward then backward fill within each series of every column with a fill prefix."""
    cols = [c for c in (cols or df.columns) if c.startswith(FILL_PREFIXES)]
    return df.withColumns(fill_forward_backward(cols, keys, order))


def feature_table(series: DataFrame, names: list[str] = ALL_FEATURES, at: str | None = None) -> DataFrame:
    """The features ``names`` with ``series_id, ts, hour, cost``, at the instant ``at`` only if one is given.

    Warm-up gaps take the nearest value of the series; what is still missing or infinite is 0.
    """
    from_costs = [n for n in names if n in COST_FEATURES]
    table = _with_calendar_and_load(_cost_features(series, from_costs, filled=True, at=at))
    return table.select("series_id", "ts", "hour", "cost", *names)


def feature_matrix(series: DataFrame, long: bool = False) -> DataFrame:
    names = LONG_FEATURES if long else SHORT_FEATURES
    return feature_table(series, names).select("series_id", "ts", *names)


def horizon_targets(series: DataFrame, horizons=HORIZONS) -> DataFrame:
    """``series_id, ts, horizon, target, label``: the cost ``h`` hours ahead of each hour."""
    w = ordered(KEYS, ORDER)
    leads = {}
    for h in horizons:
        leads[f"_at{h}"] = F.lead("hour", h).over(w)
        leads[f"_y{h}"] = F.lead("cost", h).over(w)
    pairs = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_at{h}").alias("at"),
                               F.col(f"_y{h}").alias("target")) for h in horizons])
    return (series.select("series_id", "ts", "hour", "cost").withColumns(leads)
            .select("series_id", "ts", "hour", F.explode(pairs).alias("p"))
            .where(F.col("p.at").isNotNull())
            .select("series_id", "ts", "hour", F.col("p.horizon").cast("int").alias("horizon"),
                    F.col("p.target").alias("target"), log1p_or_null(F.col("p.target")).alias("label")))


def chronological_split(targets: DataFrame, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Adds ``row_no`` and ``split``: the first ``floor(0.8 n)`` rows of each series and horizon train."""
    w = Window.partitionBy("series_id", "horizon").orderBy("ts")
    n = F.count("*").over(Window.partitionBy("series_id", "horizon"))
    return (targets.withColumn("row_no", F.row_number().over(w).cast("int"))
            .withColumn("_n", n)
            .withColumn("split", F.when(F.col("row_no") <= F.floor(F.col("_n") * F.lit(train_share)), "train")
                        .otherwise("test"))
            .drop("_n"))


def calendar_features(series: DataFrame) -> DataFrame:
    return with_calendar(series.select("series_id", "ts"), with_parts=True)


def load_factor_table(series: DataFrame) -> DataFrame:
    return with_load_factor(series.select("series_id", "ts"), with_parts=True).select(
        "series_id", "ts", "diurnal_log", "weekly_log", "load_factor", "cpu_usage", "memory_usage")



# DuckDB statements over a ``cost_series`` view of the hourly series.
_W = "PARTITION BY series_id ORDER BY hour"

LAG_FEATURES_SQL = ("SELECT series_id, ts, "
                    + ", ".join(f"lag(cost, {k}) OVER ({_W}) AS lag_cost_{k}h" for k in LONG_LAGS)
                    + " FROM cost_series")

ROLLING_STATS_SQL = ("SELECT series_id, ts, " + ", ".join(
    f"avg(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) "
    f"AS roll_mean_{w}h, "
    f"coalesce(stddev_samp(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN {w} PRECEDING "
    f"AND 1 PRECEDING), 0) AS roll_std_{w}h, "
    f"min(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) "
    f"AS roll_min_{w}h, "
    f"max(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN {w} PRECEDING AND 1 PRECEDING) "
    f"AS roll_max_{w}h" for w in LONG_WINDOWS) + " FROM cost_series")

LOG_LAGS_SQL = f"""
SELECT series_id, ts,
  CASE WHEN coalesce(lag(cost, 1) OVER ({_W}), m) > -1 THEN ln(1 + coalesce(lag(cost, 1) OVER ({_W}), m)) END
    AS lag_log_cost_1h,
  CASE WHEN coalesce(lag(cost, 24) OVER ({_W}), m) > -1 THEN ln(1 + coalesce(lag(cost, 24) OVER ({_W}), m)) END
    AS lag_log_cost_24h
FROM (SELECT *, median(cost) OVER (PARTITION BY series_id) AS m FROM cost_series)
"""

COST_DELTAS_SQL = f"""
SELECT series_id, ts, l1 - l2 AS cost_delta_1h, l1 - l3 AS cost_delta_2h, l1 - l25 AS cost_delta_24h,
       l1 - 2 * l2 + l3 AS cost_accel_1h
FROM (SELECT series_id, ts, lag(cost, 1) OVER ({_W}) AS l1, lag(cost, 2) OVER ({_W}) AS l2,
             lag(cost, 3) OVER ({_W}) AS l3, lag(cost, 25) OVER ({_W}) AS l25 FROM cost_series)
"""

RANGE_POSITION_SQL = """
SELECT series_id, ts,
  CASE WHEN n < 6 THEN 0.5
       ELSE least(greatest((cost - lo) / CASE WHEN hi - lo = 0 THEN 1e-6 ELSE hi - lo END, 0), 1) END
    AS cost_pctile_24h
FROM (SELECT series_id, ts, cost,
        min(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS lo,
        max(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS hi,
        count(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS n
      FROM cost_series)
"""

HORIZON_TARGETS_SQL = """
SELECT a.series_id, a.ts, CAST(h.horizon AS INTEGER) AS horizon, b.cost AS target,
       CASE WHEN b.cost > -1 THEN ln(1 + b.cost) END AS label
FROM cost_series a, (VALUES (1), (6), (24), (48)) h(horizon), cost_series b
WHERE b.series_id = a.series_id AND b.hour = a.hour + h.horizon
"""

CHRONOLOGICAL_SPLIT_SQL = f"""
SELECT series_id, ts, horizon, CAST(row_no AS INTEGER) AS row_no,
       CASE WHEN row_no <= floor(n * 0.8) THEN 'train' ELSE 'test' END AS split
FROM (SELECT *, row_number() OVER (PARTITION BY series_id, horizon ORDER BY ts) AS row_no,
             count(*) OVER (PARTITION BY series_id, horizon) AS n FROM ({HORIZON_TARGETS_SQL}))
"""


# ---- scenario costs ----------------------------------------------------------------------------------------

AR_COEF, AR_SIGMA, NOISE_SIGMA = 0.7, 0.12, 0.10
SPIKE_PROB, SPIKE_RANGE = 0.01, (0.41, 0.92)
SCENARIO_FLOOR = 0.05


def seasonal_cost_series(series: DataFrame, seed: int = 42, ar_coef: float = AR_COEF, ar_sigma: float = AR_SIGMA,
                         noise_sigma: float = NOISE_SIGMA, spikes: bool = True) -> DataFrame:
    """A scenario cost for every hour: ``max(0.05, load_factor * exp(z + spike + noise))``.

    ``z`` is an AR(1) residual, ``z[0] = 0`` and ``z[t] = 0.7 z[t-1] + N(0, 0.12)``, computed
    with the same blocked prefix scan as the EWMA; draws come from seeded hashes of the
    series and hour, so a recomputed partition draws the same values.
    """
    from hourwise.functions.draws import normal, uniform
    from hourwise.operators.windows import linear_recurrences
    first = F.row_number().over(ordered(KEYS, ORDER)) == 1
    df = series.select("series_id", "ts", "hour", "cost").withColumn("_first", first)
    shock = F.when(F.col("_first"), F.lit(0.0)).otherwise(F.lit(ar_sigma) * normal(seed, F.lit("ar"), "series_id",
                                                                                      "hour"))
    df = linear_recurrences(df.withColumn("_u", shock), KEYS, ORDER, [(F.col("_u"), ar_coef, "ar_residual")])
    spike = F.lit(0.0)
    if spikes:
        hit = uniform(seed, F.lit("spike"), "series_id", "hour") < F.lit(SPIKE_PROB)
        size = F.lit(SPIKE_RANGE[0]) + F.lit(SPIKE_RANGE[1] - SPIKE_RANGE[0]) * uniform(
            seed, F.lit("size"), "series_id", "hour")
        spike = F.when(hit, size).otherwise(F.lit(0.0))
    noise = F.lit(noise_sigma) * normal(seed, F.lit("noise"), "series_id", "hour")
    lf = load_factor(F.col("ts"))
    return df.select("series_id", "ts", "hour", F.col("cost").alias("observed_cost"), lf.alias("load_factor"),
                     "ar_residual", spike.alias("spike"), noise.alias("noise"),
                     F.greatest(F.lit(SCENARIO_FLOOR), lf * F.exp(F.col("ar_residual") + spike + noise)).alias("cost"))


_UTC = "(ts AT TIME ZONE 'UTC')"
_H, _D, _M = f"hour({_UTC})", f"(isodow({_UTC}) - 1)", f"month({_UTC})"
_DIURNAL = (f"(0.35 * exp(-0.5 * pow(({_H} - 14) / 3.5, 2)) + 0.15 * exp(-0.5 * pow(({_H} - 9) / 2.0, 2))"
            f" - 0.25 * exp(-0.5 * pow(({_H} - 4) / 2.5, 2)))")
_WEEKLY = f"(CASE WHEN {_D} <= 4 THEN 0.05 ELSE -0.55 END)"
LOAD_FACTOR_EXPR_SQL = f"exp({_DIURNAL} + {_WEEKLY} + ({_M} - 1) * ln(1.008))"

CALENDAR_FEATURES_SQL = f"""
SELECT series_id, ts, CAST({_H} AS INTEGER) AS hour_of_day, CAST({_D} AS INTEGER) AS day_of_week,
       CAST({_M} AS INTEGER) AS month,
       sin(2 * pi() * {_H} / 24) AS hour_sin, cos(2 * pi() * {_H} / 24) AS hour_cos,
       sin(2 * pi() * {_D} / 7) AS dow_sin, cos(2 * pi() * {_D} / 7) AS dow_cos,
       sin(2 * pi() * {_M} / 12) AS month_sin, cos(2 * pi() * {_M} / 12) AS month_cos,
       sin(2 * pi() * {_H} / 24) * sin(2 * pi() * {_D} / 7) AS hour_x_dow
FROM cost_series
"""

LOAD_FACTOR_SQL = f"""
SELECT series_id, ts, {_DIURNAL} AS diurnal_log, {_WEEKLY} AS weekly_log, lf AS load_factor,
       least(greatest(32 * lf, 3.2), 64) AS cpu_usage, least(greatest(128 * lf, 12.8), 256) AS memory_usage
FROM (SELECT *, {LOAD_FACTOR_EXPR_SQL} AS lf FROM cost_series)
"""


def _finite0_sql(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE ({x}) END)"


LAG_RATIOS_SQL = f"""
SELECT series_id, ts,
       {_finite0_sql("l / (avg(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) + 1e-6)")}
         AS lag_ratio_1h_6h,
       {_finite0_sql("l / (max(cost) OVER (PARTITION BY series_id ORDER BY hour ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) + 1e-6)")}
         AS lag_pct_of_3h_max
FROM (SELECT *, coalesce(lag(cost, 1) OVER ({_W}), median(cost) OVER (PARTITION BY series_id)) AS l FROM cost_series)
"""

FILL_GAPS_SQL = ("SELECT series_id, ts, " + ", ".join(
    f"coalesce(lag(cost, {k}) OVER ({_W}), first_value(cost) OVER ({_W})) AS lag_cost_{k}h" for k in LONG_LAGS)
    + " FROM cost_series")

EWMA_FEATURES_SQL = """
WITH RECURSIVE r AS (
  SELECT series_id, hour, ts, cost AS y6, cost AS y24, cost AS y168,
         CAST(NULL AS DOUBLE) AS e6, CAST(NULL AS DOUBLE) AS e24, CAST(NULL AS DOUBLE) AS e168
  FROM cost_series WHERE hour = 0
  UNION ALL
  SELECT c.series_id, c.hour, c.ts,
         (2.0 / 7) * c.cost + (1 - 2.0 / 7) * r.y6, (2.0 / 25) * c.cost + (1 - 2.0 / 25) * r.y24,
         (2.0 / 169) * c.cost + (1 - 2.0 / 169) * r.y168, r.y6, r.y24, r.y168
  FROM r JOIN cost_series c ON c.series_id = r.series_id AND c.hour = r.hour + 1
)
SELECT series_id, ts, e6 AS ewma_6h, e24 AS ewma_24h, e168 AS ewma_168h FROM r
"""

CURRENT_OBSERVATION_SQL = f"""
WITH e AS ({EWMA_FEATURES_SQL}),
s AS (SELECT *, coalesce(lag(cost, 1) OVER ({_W}), median(cost) OVER (PARTITION BY series_id)) AS p FROM cost_series)
SELECT s.series_id, s.ts, s.cost AS lag_cost_0h, CASE WHEN s.cost > -1 THEN ln(1 + s.cost) END AS lag_log_cost_0h,
       s.p * s.p AS lag_cost_1h_sq, coalesce(s.cost - e.ewma_6h, 0.0) AS ar_residual_0h
FROM s JOIN e USING (series_id, ts)
"""


def _feature_matrix_sql(names) -> str:
    """The filled, zeroed feature set as one DuckDB statement over ``cost_series``."""
    w = "PARTITION BY series_id ORDER BY hour"
    allrows = f"({w} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    running = f"({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    raw = {}
    for k in LONG_LAGS:
        raw[f"lag_cost_{k}h"] = f"lag(cost, {k}) OVER ({w})"
    for n in LONG_WINDOWS:
        frame = f"({w} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
        raw[f"roll_mean_{n}h"] = f"avg(cost) OVER {frame}"
        raw[f"roll_std_{n}h"] = f"coalesce(stddev_samp(cost) OVER {frame}, 0)"
        raw[f"roll_min_{n}h"] = f"min(cost) OVER {frame}"
        raw[f"roll_max_{n}h"] = f"max(cost) OVER {frame}"
    for s in EWMA_SPANS:
        raw[f"ewma_{s}h"] = f"e.ewma_{s}h"
    med = "median(cost) OVER (PARTITION BY series_id)"
    raw["lag_log_cost_1h"] = (f"CASE WHEN coalesce(lag(cost, 1) OVER ({w}), {med}) > -1 "
                              f"THEN ln(1 + coalesce(lag(cost, 1) OVER ({w}), {med})) END")
    raw["lag_log_cost_24h"] = (f"CASE WHEN coalesce(lag(cost, 24) OVER ({w}), {med}) > -1 "
                               f"THEN ln(1 + coalesce(lag(cost, 24) OVER ({w}), {med})) END")
    raw["cost_delta_1h"] = f"lag(cost, 1) OVER ({w}) - lag(cost, 2) OVER ({w})"
    raw["cost_delta_24h"] = f"lag(cost, 1) OVER ({w}) - lag(cost, 25) OVER ({w})"
    prev = f"coalesce(lag(cost, 1) OVER ({w}), {med})"
    f24 = f"({w} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)"
    lo, hi, cnt = f"min(cost) OVER {f24}", f"max(cost) OVER {f24}", f"count(cost) OVER {f24}"
    short = {
        "lag_cost_0h": "cost",
        "lag_log_cost_0h": "CASE WHEN cost > -1 THEN ln(1 + cost) END",
        "lag_cost_1h_sq": f"{prev} * {prev}",
        "ar_residual_0h": "coalesce(cost - e.ewma_6h, 0.0)",
        "cost_pctile_24h": (f"CASE WHEN {cnt} < 6 THEN 0.5 ELSE least(greatest((cost - {lo}) / "
                            f"CASE WHEN {hi} - {lo} = 0 THEN 1e-6 ELSE {hi} - {lo} END, 0), 1) END"),
        "lag_ratio_1h_6h": _finite0_sql(f"{prev} / (avg(cost) OVER ({w} ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)"
                                        f" + 1e-6)"),
        "lag_pct_of_3h_max": _finite0_sql(f"{prev} / (max(cost) OVER ({w} ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)"
                                          f" + 1e-6)"),
        "cost_delta_2h": f"lag(cost, 1) OVER ({w}) - lag(cost, 3) OVER ({w})",
        "cost_accel_1h": f"lag(cost, 1) OVER ({w}) - 2 * lag(cost, 2) OVER ({w}) + lag(cost, 3) OVER ({w})",
    }
    raw.update({k: v for k, v in short.items() if k in names})
    h, d, m = "hour(ts AT TIME ZONE 'UTC')", "(isodow(ts AT TIME ZONE 'UTC') - 1)", "month(ts AT TIME ZONE 'UTC')"
    calendar = {"hour_sin": f"sin(2 * pi() * {h} / 24)", "hour_cos": f"cos(2 * pi() * {h} / 24)",
                "dow_sin": f"sin(2 * pi() * {d} / 7)", "dow_cos": f"cos(2 * pi() * {d} / 7)",
                "month_sin": f"sin(2 * pi() * {m} / 12)", "month_cos": f"cos(2 * pi() * {m} / 12)",
                "hour_x_dow": f"sin(2 * pi() * {h} / 24) * sin(2 * pi() * {d} / 7)",
                "load_factor": LOAD_FACTOR_EXPR_SQL,
                "cpu_usage": f"least(greatest(32 * {LOAD_FACTOR_EXPR_SQL}, 3.2), 64)",
                "memory_usage": f"least(greatest(128 * {LOAD_FACTOR_EXPR_SQL}, 12.8), 256)"}
    inner = ", ".join(f"{v} AS {k}" for k, v in raw.items())
    filled = []
    for c in names:
        if c in calendar:
            expr = calendar[c]
        elif c.startswith(FILL_PREFIXES):
            expr = (f"coalesce(last_value({c} IGNORE NULLS) OVER {running}, "
                    f"first_value({c} IGNORE NULLS) OVER {allrows})")
        else:
            expr = c
        filled.append(f"CASE WHEN ({expr}) IS NULL OR isnan({expr}) OR isinf({expr}) THEN 0.0 ELSE ({expr}) END AS {c}")
    return f"""
WITH e AS ({EWMA_FEATURES_SQL}),
r AS (SELECT s.series_id, s.ts, s.hour, {inner} FROM cost_series s JOIN e USING (series_id, ts))
SELECT series_id, ts, {", ".join(filled)} FROM r
"""


FEATURE_MATRIX_LONG_SQL = _feature_matrix_sql(LONG_FEATURES)
FEATURE_MATRIX_SQL = _feature_matrix_sql(SHORT_FEATURES)

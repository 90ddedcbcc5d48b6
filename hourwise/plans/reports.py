"""Reports over the hourly history and a two-provider forecast table.

Money that is shown rounded is summed as decimals, so totals are exact and do
not depend on row order. Rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.calendar import (day_of_week, diurnal_log, hour_of_day, is_weekend, month_of, trend_log,
                                         weekly_log)
from hourwise.functions.numeric import round_half_away
from hourwise.operators.metrics import error_metrics
from hourwise.plans.alerts import AS_OF, THRESHOLD_QUANTILE, THRESHOLD_WINDOW, hours_from
from hourwise.plans.cost_series import SPAN_HOURS, SPAN_START
from hourwise.plans.features import HORIZONS, KEYS, ORDER, TRAIN_SHARE
from hourwise.operators.windows import ordered

BAND = 0.15
WEEK = 168
# Published recursive-model accuracy per horizon: (horizon, R2 in dollars, R2 in log space, MdAPE %).
PUBLISHED_BASELINE = ((1, 0.717, 0.907, 11.45), (6, 0.650, 0.820, 13.20),
                      (24, 0.520, 0.650, 17.80), (48, 0.410, 0.510, 22.50))
BASELINE_COST_PER_HOUR = 1.10


def _money(c, digits=4):
    return round_half_away(c, digits)


def history_stats(series: DataFrame, window: int = THRESHOLD_WINDOW, span_hours: int = SPAN_HOURS) -> DataFrame:
    recent = series.where(F.col("hour") >= span_hours - window)
    return recent.groupBy("series_id").agg(
        F.count("*").alias("n"),
        _money(F.min("cost")).alias("min_cost"),
        _money(F.max("cost")).alias("max_cost"),
        _money(F.avg("cost")).alias("mean_cost"),
        _money(F.stddev_pop("cost")).alias("std_cost"),
        _money(F.percentile("cost", THRESHOLD_QUANTILE)).alias("budget"))


def _rounded_forecast(forecast: DataFrame, hours: int) -> DataFrame:
    return (forecast.where(F.col("hour_ahead") <= hours)
            .withColumn("c4", round_half_away("predicted_cost", 4).cast("decimal(24,4)")))


def forecast_summary(forecast: DataFrame, thresholds: DataFrame, hours: int = 24) -> DataFrame:
    if not 1 <= hours <= 48:
        raise ValueError("hours must be between 1 and 48")
    rows = _rounded_forecast(forecast, hours).join(thresholds.select("series_id", "threshold"), "series_id")
    agg = rows.groupBy("series_id", "provider").agg(
        F.sum("c4").alias("_sum"), F.min("c4").alias("_min"), F.max("c4").alias("_max"),
        F.first("threshold").alias("_thr"),
        F.count_if(F.col("c4").cast("double") > F.col("threshold")).alias("hours_over_budget"))
    return agg.select(
        "series_id", "provider", F.lit(hours).cast("int").alias("hours"),
        F.round(F.col("_sum"), 2).cast("double").alias("total_cost"),
        F.round(F.col("_sum") / F.lit(hours), 4).cast("double").alias("avg_cost"),
        F.col("_min").cast("double").alias("min_cost"), F.col("_max").cast("double").alias("max_cost"),
        _money(F.col("_thr")).alias("budget_threshold"),
        F.col("hours_over_budget").cast("bigint").alias("hours_over_budget"))


def _number_text(c, decimals: int):
    """The shortest decimal form with one decimal at least, never an exponent."""
    return F.regexp_replace(c.cast(f"decimal(38,{decimals})").cast("string"), r"(\.\d+?)0+$", "$1")


def provider_comparison(forecast: DataFrame, hours: int = 48) -> DataFrame:
    rows = _rounded_forecast(forecast, hours)
    agg = rows.groupBy("series_id").agg(
        F.sum(F.when(F.col("provider") == "aws", F.col("c4"))).alias("_aws"),
        F.sum(F.when(F.col("provider") == "azure", F.col("c4"))).alias("_az"))
    aws_total = F.coalesce(F.round("_aws", 2), F.lit(0).cast("decimal(24,2)"))
    az_total = F.coalesce(F.round("_az", 2), F.lit(0).cast("decimal(24,2)"))
    out = agg.select("series_id", aws_total.alias("_a"), az_total.alias("_z"))
    saving = F.round(F.abs(F.col("_a") - F.col("_z")), 2)
    top = F.greatest("_a", "_z")
    out = out.select(
        "series_id", F.lit(hours).cast("int").alias("hours"),
        F.col("_a").cast("double").alias("aws_total"), F.col("_z").cast("double").alias("azure_total"),
        F.round(F.col("_a") / F.lit(hours), 4).cast("double").alias("aws_avg"),
        F.round(F.col("_z") / F.lit(hours), 4).cast("double").alias("azure_avg"),
        F.when(F.col("_a") < F.col("_z"), "aws").otherwise("azure").alias("cheaper_provider"),
        saving.cast("double").alias("saving"),
        F.when(top != 0, F.round(saving / top * F.lit(100), 1)).cast("double").alias("saving_pct"))
    text = F.concat(F.lit("Use "), F.upper("cheaper_provider"), F.lit(" — saves $"), _number_text(F.col("saving"), 2),
                    F.lit(f" over {hours} hours ("), F.coalesce(_number_text(F.col("saving_pct"), 1), F.lit("0.0")),
                    F.lit("%)"))
    return out.withColumn("recommendation", text)


def hourly_comparison(forecast: DataFrame) -> DataFrame:
    hourly = forecast.groupBy("series_id", "hour_ahead", "ts").agg(
        F.max(F.when(F.col("provider") == "aws", F.col("predicted_cost"))).alias("aws_cost"),
        F.max(F.when(F.col("provider") == "azure", F.col("predicted_cost"))).alias("azure_cost"))
    hourly = hourly.withColumn("aws_cheaper", F.col("aws_cost") < F.col("azure_cost"))
    totals = forecast.groupBy("series_id").agg(
        F.sum(F.when(F.col("provider") == "aws", F.col("predicted_cost").cast("decimal(38,18)")))
        .cast("double").alias("aws_cost"),
        F.sum(F.when(F.col("provider") == "azure", F.col("predicted_cost").cast("decimal(38,18)")))
        .cast("double").alias("azure_cost"))
    totals = totals.select("series_id", F.lit(None).cast("int").alias("hour_ahead"),
                           F.lit(None).cast("timestamp").alias("ts"), "aws_cost", "azure_cost",
                           F.lit(None).cast("boolean").alias("aws_cheaper"))
    return hourly.select("series_id", "hour_ahead", "ts", "aws_cost", "azure_cost", "aws_cheaper").unionByName(totals)


def forecast_union(forecast: DataFrame) -> DataFrame:
    by_provider = Window.partitionBy("series_id", "provider").orderBy("ts")
    stacked = Window.partitionBy("series_id").orderBy("provider", "ts")
    return forecast.select(
        "series_id", F.row_number().over(stacked).cast("int").alias("row_no"), "provider",
        F.row_number().over(by_provider).cast("int").alias("hour_ahead"),
        F.col("ts").alias("timestamp"), "predicted_cost")


def forecast_timeline(series: DataFrame, forecast: DataFrame, thresholds: DataFrame, as_of: str = AS_OF,
                      span_start: str = SPAN_START, actual_hours: int = 24) -> DataFrame:
    end = hours_from(span_start, as_of)
    actual = series.where((F.col("hour") >= end - actual_hours) & (F.col("hour") < end)).select(
        "series_id", F.lit("actual").alias("kind"), F.lit(None).cast("string").alias("provider"), "ts",
        "cost", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"))
    fc = forecast.select(
        "series_id", F.lit("forecast").alias("kind"), "provider", "ts", F.col("predicted_cost").alias("cost"),
        round_half_away(F.col("predicted_cost") * F.lit(1 - BAND), 4).alias("lower"),
        round_half_away(F.col("predicted_cost") * F.lit(1 + BAND), 4).alias("upper"))
    return (actual.unionByName(fc).join(thresholds.select("series_id", F.col("threshold").alias("budget")),
                                        "series_id")
            .withColumn("is_weekend", is_weekend("ts")))


def export_rows(forecast: DataFrame) -> DataFrame:
    """Rows of the combined forecast file: ISO text timestamps, one line per provider hour."""
    u = forecast_union(forecast)
    return u.select("series_id", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss").alias("timestamp"),
                    "predicted_cost", "provider", "hour_ahead")


EXPORT_SCHEMA = "series_id STRING, timestamp STRING, predicted_cost DOUBLE, provider STRING, hour_ahead INT"


#: Every text reads back as it was: spaces stay, and null differs from empty.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "\\N", "escape": '"', "multiLine": True}


def write_forecast_csv(forecast: DataFrame, path: str) -> None:
    """CSV files with a header; doubles are written in a form that reads back to the same value."""
    (export_rows(forecast).repartition("series_id").sortWithinPartitions("series_id", "provider", "hour_ahead")
     .write.mode("overwrite").options(**CSV_OPTIONS).csv(path))


def read_forecast_csv(spark, path: str) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(EXPORT_SCHEMA).csv(path)


def weekly_naive_scored(series: DataFrame, horizons=HORIZONS, train_share: float = TRAIN_SHARE) -> DataFrame:
    """Test rows of the chronological split, predicted by the same hour one week before the target.

    ``series_id, ts, horizon, actual, predicted, lower, upper`` with a +-15 % band.
    """
    w = ordered(KEYS, ORDER)
    cols = {}
    for h in horizons:
        cols[f"_at{h}"] = F.lead("hour", h).over(w)
        cols[f"_y{h}"] = F.lead("cost", h).over(w)
        cols[f"_p{h}"] = F.lag("cost", WEEK - h).over(w)
    pairs = F.array(*[F.struct(F.lit(h).alias("horizon"), F.col(f"_at{h}").alias("at"),
                               F.col(f"_y{h}").alias("actual"), F.col(f"_p{h}").alias("predicted"))
                      for h in horizons])
    rows = (series.select("series_id", "ts", "hour", "cost").withColumns(cols)
            .select("series_id", "ts", F.explode(pairs).alias("p"))
            .where(F.col("p.at").isNotNull())
            .select("series_id", "ts", F.col("p.horizon").cast("int").alias("horizon"),
                    F.col("p.actual").alias("actual"), F.col("p.predicted").alias("predicted")))
    by = Window.partitionBy("series_id", "horizon")
    rows = (rows.withColumn("_r", F.row_number().over(by.orderBy("ts")))
            .withColumn("_n", F.count("*").over(by))
            .where(F.col("_r") > F.floor(F.col("_n") * F.lit(train_share))))
    return rows.select("series_id", "ts", "horizon", "actual", "predicted",
                       (F.col("predicted") * F.lit(1 - BAND)).alias("lower"),
                       (F.col("predicted") * F.lit(1 + BAND)).alias("upper"))


def forecast_accuracy(scored: DataFrame) -> DataFrame:
    return error_metrics(scored, ["series_id", "horizon"])


def baseline_comparison(spark, scored: DataFrame) -> DataFrame:
    pooled = error_metrics(scored, ["horizon"], lower=None, upper=None, pooled=True).select("horizon", "r2", "r2_log", "mdape")
    base = spark.createDataFrame(list(PUBLISHED_BASELINE), "horizon INT, v1_r2 DOUBLE, v1_r2_log DOUBLE, v1_mdape DOUBLE")
    return (pooled.join(F.broadcast(base), "horizon")
            .select("horizon", "r2", "r2_log", "mdape", "v1_r2", "v1_r2_log", "v1_mdape",
                    (F.col("r2") - F.col("v1_r2")).alias("r2_gain"),
                    (F.col("r2_log") - F.col("v1_r2_log")).alias("r2_log_gain")))


def variance_budget(series: DataFrame) -> DataFrame:
    """Shares of each series' log-cost variance: hour of day, day of week, linear trend, and an AR(1) residual.

    The parts are fitted to the series one after another: the mean per hour of the day, the mean of what
    is left per day of the week, then a straight line. The residual's predictable part is
    ``phi^2 var(residual)`` with ``phi`` its correlation with the hour before. ``ceiling`` is the sum of the
    parts over the total variance, what seasonality plus one lag could at best explain. Hours with a cost
    of 0 or less have no logarithm and are left out; they are no one's hour before.
    """
    ts, w = F.col("ts"), Window.partitionBy
    df = (series.select("series_id", "hour", hour_of_day(ts).alias("hod"), day_of_week(ts).alias("dow"),
                        F.when(F.col("cost") > 0, F.log("cost")).alias("y"))
          .withColumn("d", F.avg("y").over(w("series_id", "hod"))).withColumn("left", F.col("y") - F.col("d"))
          .withColumn("w", F.avg("left").over(w("series_id", "dow"))).withColumn("left", F.col("left") - F.col("w"))
          .withColumn("t", F.col("hour") * F.coalesce(F.regr_slope("left", "hour").over(w("series_id")), F.lit(0.0)))
          .withColumn("r", F.col("left") - F.col("t")))
    df = df.withColumn("r_prev", F.lag("r", 1).over(ordered(KEYS, ORDER))).where("y IS NOT NULL")
    agg = df.groupBy("series_id").agg(
        F.count("*").alias("n_hours"), F.var_pop("y").alias("total_var"), F.var_pop("d").alias("diurnal_var"),
        F.var_pop("w").alias("weekly_var"), F.var_pop("t").alias("trend_var"), F.var_pop("r").alias("_rvar"),
        F.corr("r", "r_prev").alias("ar_coef"))
    agg = agg.withColumn("ar_var", F.coalesce(F.col("ar_coef") * F.col("ar_coef"), F.lit(0.0)) * F.col("_rvar"))
    ceiling = (F.col("diurnal_var") + F.col("weekly_var") + F.col("trend_var") + F.col("ar_var")) / F.col("total_var")
    return agg.select("series_id", "n_hours", "total_var", "diurnal_var", "weekly_var", "trend_var", "ar_coef",
                      "ar_var", F.when(F.col("total_var") > 0, ceiling).alias("ceiling"))


# DuckDB statements over ``cost_series`` and the stand-in forecast as ``forecast``.
HISTORY_STATS_SQL = """
SELECT series_id, count(*) AS n, round(min(cost), 4) AS min_cost, round(max(cost), 4) AS max_cost,
       round(avg(cost), 4) AS mean_cost, round(stddev_pop(cost), 4) AS std_cost,
       round(quantile_cont(cost, 0.9), 4) AS budget
FROM cost_series WHERE hour >= 1984 GROUP BY series_id
"""

FORECAST_UNION_SQL = """
SELECT series_id, CAST(row_number() OVER (PARTITION BY series_id ORDER BY provider, ts) AS INTEGER) AS row_no,
       provider, CAST(row_number() OVER (PARTITION BY series_id, provider ORDER BY ts) AS INTEGER) AS hour_ahead,
       ts AS timestamp, predicted_cost
FROM forecast
"""

HOURLY_COMPARISON_SQL = """
SELECT series_id, hour_ahead, ts, max(predicted_cost) FILTER (provider = 'aws') AS aws_cost,
       max(predicted_cost) FILTER (provider = 'azure') AS azure_cost,
       max(predicted_cost) FILTER (provider = 'aws') < max(predicted_cost) FILTER (provider = 'azure') AS aws_cheaper
FROM forecast GROUP BY series_id, hour_ahead, ts
UNION ALL
SELECT series_id, NULL, NULL,
       CAST(sum(CAST(predicted_cost AS DECIMAL(38,18))) FILTER (provider = 'aws') AS DOUBLE),
       CAST(sum(CAST(predicted_cost AS DECIMAL(38,18))) FILTER (provider = 'azure') AS DOUBLE), NULL
FROM forecast GROUP BY series_id
"""

FORECAST_SUMMARY_SQL = """
WITH th AS (SELECT series_id, quantile_cont(cost, 0.9) AS threshold FROM cost_series WHERE hour >= 1984
            GROUP BY series_id),
f AS (SELECT series_id, provider, CAST(round(predicted_cost, 4) AS DECIMAL(24,4)) AS c4 FROM forecast
      WHERE hour_ahead <= 24)
SELECT f.series_id, provider, 24 AS hours, CAST(round(sum(c4), 2) AS DOUBLE) AS total_cost,
       CAST(round(sum(c4) / 24, 4) AS DOUBLE) AS avg_cost, CAST(min(c4) AS DOUBLE) AS min_cost,
       CAST(max(c4) AS DOUBLE) AS max_cost, round(any_value(threshold), 4) AS budget_threshold,
       count(*) FILTER (CAST(c4 AS DOUBLE) > threshold) AS hours_over_budget
FROM f JOIN th USING (series_id) GROUP BY f.series_id, provider
"""

PROVIDER_COMPARISON_SQL = """
WITH f AS (SELECT series_id, provider, CAST(round(predicted_cost, 4) AS DECIMAL(24,4)) AS c4 FROM forecast
           WHERE hour_ahead <= 48),
t AS (SELECT series_id, coalesce(round(sum(c4) FILTER (provider = 'aws'), 2), 0) AS a,
             coalesce(round(sum(c4) FILTER (provider = 'azure'), 2), 0) AS z FROM f GROUP BY series_id),
s AS (SELECT *, CASE WHEN a < z THEN 'aws' ELSE 'azure' END AS cheaper, round(abs(a - z), 2) AS saving,
             CASE WHEN greatest(a, z) <> 0 THEN round(round(abs(a - z), 2) / greatest(a, z) * 100, 1) END AS pct
      FROM t)
SELECT series_id, 48 AS hours, CAST(a AS DOUBLE) AS aws_total, CAST(z AS DOUBLE) AS azure_total,
       CAST(round(a / 48, 4) AS DOUBLE) AS aws_avg, CAST(round(z / 48, 4) AS DOUBLE) AS azure_avg,
       cheaper AS cheaper_provider, CAST(saving AS DOUBLE) AS saving, CAST(pct AS DOUBLE) AS saving_pct,
       'Use ' || upper(cheaper) || ' — saves $' || CAST(CAST(saving AS DOUBLE) AS VARCHAR) || ' over 48 hours ('
         || coalesce(CAST(CAST(pct AS DOUBLE) AS VARCHAR), '0.0') || '%)' AS recommendation
FROM s
"""

FORECAST_ACCURACY_SQL = """
WITH t AS (
  SELECT series_id, ts, lead(cost, 1) OVER w AS y1, lag(cost, 167) OVER w AS p1, lead(cost, 6) OVER w AS y6, lag(cost, 162) OVER w AS p6, lead(cost, 24) OVER w AS y24, lag(cost, 144) OVER w AS p24, lead(cost, 48) OVER w AS y48, lag(cost, 120) OVER w AS p48,
         row_number() OVER w AS r, count(*) OVER (PARTITION BY series_id) AS total
  FROM cost_series WINDOW w AS (PARTITION BY series_id ORDER BY hour)
), u AS (
  SELECT series_id, ts, 1 AS horizon, y1 AS y, p1 AS yhat, r, total - 1 AS n FROM t WHERE y1 IS NOT NULL
  UNION ALL SELECT series_id, ts, 6 AS horizon, y6 AS y, p6 AS yhat, r, total - 6 AS n FROM t WHERE y6 IS NOT NULL
  UNION ALL SELECT series_id, ts, 24 AS horizon, y24 AS y, p24 AS yhat, r, total - 24 AS n FROM t WHERE y24 IS NOT NULL
  UNION ALL SELECT series_id, ts, 48 AS horizon, y48 AS y, p48 AS yhat, r, total - 48 AS n FROM t WHERE y48 IS NOT NULL
), x AS (
  SELECT *, ln(1 + greatest(y, 1e-6)) AS ly, ln(1 + greatest(yhat, 1e-6)) AS lp FROM u WHERE r > floor(n * 0.8)
)
SELECT series_id, horizon, count(*) AS n, avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse,
       CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - yhat) * (y - yhat)) / var_pop(y) END AS r2,
       100 * quantile_cont(abs(y - yhat) / greatest(y, 1e-6), 0.5) AS mdape,
       sqrt(avg((ly - lp) * (ly - lp))) AS rmsle,
       CASE WHEN var_pop(ly) > 0 THEN 1 - avg((ly - lp) * (ly - lp)) / var_pop(ly) END AS r2_log,
       100 * avg(CASE WHEN y BETWEEN 0.85 * yhat AND 1.15 * yhat THEN 1.0 ELSE 0.0 END) AS coverage,
       avg(0.3 * yhat) AS avg_width
FROM x GROUP BY series_id, horizon
"""

FORECAST_TIMELINE_SQL = """
WITH th AS (SELECT series_id, quantile_cont(cost, 0.9) AS threshold FROM cost_series WHERE hour >= 1984
            GROUP BY series_id),
u AS (
  SELECT series_id, 'actual' AS kind, CAST(NULL AS VARCHAR) AS provider, ts, cost, CAST(NULL AS DOUBLE) AS lower,
         CAST(NULL AS DOUBLE) AS upper FROM cost_series WHERE hour BETWEEN 2160 AND 2183
  UNION ALL
  SELECT series_id, 'forecast', provider, ts, predicted_cost, round(predicted_cost * 0.85, 4),
         round(predicted_cost * 1.15, 4) FROM forecast
)
SELECT u.series_id, kind, provider, ts, cost, lower, upper, th.threshold AS budget,
       isodow(ts AT TIME ZONE 'UTC') >= 6 AS is_weekend
FROM u JOIN th USING (series_id)
"""

FORECAST_CSV_EXPORT_SQL = """
SELECT series_id, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS timestamp, predicted_cost, provider,
       CAST(row_number() OVER (PARTITION BY series_id, provider ORDER BY ts) AS INTEGER) AS hour_ahead
FROM forecast
"""

_SCORED_SQL = """
WITH t AS (
  SELECT series_id, ts, lead(cost, 1) OVER w AS y1, lag(cost, 167) OVER w AS p1, lead(cost, 6) OVER w AS y6, lag(cost, 162) OVER w AS p6, lead(cost, 24) OVER w AS y24, lag(cost, 144) OVER w AS p24, lead(cost, 48) OVER w AS y48, lag(cost, 120) OVER w AS p48,
         row_number() OVER w AS r, count(*) OVER (PARTITION BY series_id) AS total
  FROM cost_series WINDOW w AS (PARTITION BY series_id ORDER BY hour)
), u AS (
  SELECT series_id, ts, 1 AS horizon, y1 AS y, p1 AS yhat, r, total - 1 AS n FROM t WHERE y1 IS NOT NULL
  UNION ALL SELECT series_id, ts, 6 AS horizon, y6 AS y, p6 AS yhat, r, total - 6 AS n FROM t WHERE y6 IS NOT NULL
  UNION ALL SELECT series_id, ts, 24 AS horizon, y24 AS y, p24 AS yhat, r, total - 24 AS n FROM t WHERE y24 IS NOT NULL
  UNION ALL SELECT series_id, ts, 48 AS horizon, y48 AS y, p48 AS yhat, r, total - 48 AS n FROM t WHERE y48 IS NOT NULL
), x AS (
  SELECT *, ln(1 + greatest(y, 1e-6)) AS ly, ln(1 + greatest(yhat, 1e-6)) AS lp FROM u WHERE r > floor(n * 0.8)
)
SELECT * FROM x
"""

BASELINE_COMPARISON_SQL = f"""
WITH x AS ({_SCORED_SQL}),
p AS (
  SELECT horizon, CASE WHEN var_pop(y) > 0 THEN 1 - avg((y - yhat) * (y - yhat)) / var_pop(y) END AS r2,
         CASE WHEN var_pop(ly) > 0 THEN 1 - avg((ly - lp) * (ly - lp)) / var_pop(ly) END AS r2_log,
         100 * quantile_cont(abs(y - yhat) / greatest(y, 1e-6), 0.5) AS mdape
  FROM x GROUP BY horizon
), b AS (SELECT * FROM (VALUES (1, 0.717::DOUBLE, 0.907::DOUBLE, 11.45::DOUBLE), (6, 0.650, 0.820, 13.20),
                               (24, 0.520, 0.650, 17.80), (48, 0.410, 0.510, 22.50)) t(horizon, v1_r2, v1_r2_log, v1_mdape))
SELECT CAST(horizon AS INTEGER) AS horizon, r2, r2_log, mdape, v1_r2, v1_r2_log, v1_mdape, r2 - v1_r2 AS r2_gain,
       r2_log - v1_r2_log AS r2_log_gain
FROM p JOIN b USING (horizon)
"""

VARIANCE_BUDGET_SQL = """
WITH y AS (SELECT series_id, hour, hour(ts AT TIME ZONE 'UTC') AS hod, isodow(ts AT TIME ZONE 'UTC') AS dow,
                  CASE WHEN cost > 0 THEN ln(cost) END AS y FROM cost_series),
d AS (SELECT *, avg(y) OVER (PARTITION BY series_id, hod) AS d FROM y),
w AS (SELECT *, avg(y - d) OVER (PARTITION BY series_id, dow) AS w FROM d),
c AS (SELECT *, hour * coalesce(regr_slope(y - d - w, hour) OVER (PARTITION BY series_id), 0) AS t FROM w
), r AS (SELECT *, y - d - w - t AS r FROM c),
l AS (SELECT *, lag(r) OVER (PARTITION BY series_id ORDER BY hour) AS r_prev FROM r),
a AS (SELECT series_id, count(*) AS n_hours, var_pop(y) AS total_var, var_pop(d) AS diurnal_var,
             var_pop(w) AS weekly_var, var_pop(t) AS trend_var, var_pop(r) AS rvar, corr(r, r_prev) AS ar_coef
      FROM l WHERE y IS NOT NULL GROUP BY series_id)
SELECT series_id, n_hours, total_var, diurnal_var, weekly_var, trend_var, ar_coef,
       coalesce(ar_coef * ar_coef, 0.0) * rvar AS ar_var,
       CASE WHEN total_var > 0 THEN (diurnal_var + weekly_var + trend_var + coalesce(ar_coef * ar_coef, 0.0) * rvar)
            / total_var END AS ceiling
FROM a
"""

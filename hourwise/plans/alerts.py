"""Budget thresholds, the weekly stand-in forecast and ranked budget alerts.

The stand-in forecast repeats the same hour of the previous week, so the alert
and report jobs run without a trained model; any forecast table with the same
columns can replace it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.numeric import round_half_away
from hourwise.plans.cost_series import SPAN_HOURS, SPAN_START

AS_OF = "2024-04-01 00:00:00"
HORIZON = 48
WEEK = 168
PRICE_FLOOR = 0.05
# Default vCPU-hour rates: aws 0.048 and azure 0.053, so azure costs 0.053/0.048 of aws.
DEFAULT_PROVIDER_FACTORS = (("aws", 1.0), ("azure", 0.053 / 0.048))
THRESHOLD_WINDOW = 200
THRESHOLD_QUANTILE = 0.9
SEVERITY_ORDER = ("critical", "high", "medium")


def hours_from(origin: str, instant: str) -> int:
    fmt = "%Y-%m-%d %H:%M:%S"
    return int((datetime.strptime(instant, fmt) - datetime.strptime(origin, fmt)).total_seconds() // 3600)


def provider_factors_column(factors=DEFAULT_PROVIDER_FACTORS):
    return F.array(*[F.struct(F.lit(p).alias("provider"), F.lit(float(f)).alias("factor"))
                     for p, f in factors])


def weekly_naive_forecast(series: DataFrame, as_of: str = AS_OF, span_start: str = SPAN_START,
                          horizon: int = HORIZON, factors=DEFAULT_PROVIDER_FACTORS) -> DataFrame:
    """``series_id, provider, hour_ahead, ts, predicted_cost`` for the hours after ``as_of``.

    Hour ``k`` repeats the cost of the same hour one week earlier, times the provider
    factor, floored at 5 cents. It is a filter and a projection of the series table:
    no join and no shuffle.
    """
    if not 1 <= horizon <= WEEK:
        raise ValueError("horizon must be between 1 and 168 hours")
    first = hours_from(span_start, as_of) - WEEK
    return (series.where((F.col("hour") >= first) & (F.col("hour") < first + horizon))
            .select("series_id",
                    (F.col("hour") - F.lit(first - 1)).cast("int").alias("hour_ahead"),
                    (F.col("ts") + F.expr(f"INTERVAL {WEEK} HOURS")).alias("ts"),
                    "cost",
                    F.explode(provider_factors_column(factors)).alias("p"))
            .select("series_id", F.col("p.provider").alias("provider"), "hour_ahead", "ts",
                    F.greatest(F.lit(PRICE_FLOOR), F.col("cost") * F.col("p.factor")).alias("predicted_cost")))


def budget_threshold(series: DataFrame, window: int = THRESHOLD_WINDOW, override: float | None = None,
                     span_hours: int = SPAN_HOURS) -> DataFrame:
    """``series_id, threshold, n_hours``: the 90th percentile of the last ``window`` hours.

    The percentile is exact, interpolated linearly between order statistics. The hour
    filter reaches the scan of a published series table, so only the window is read.
    """
    recent = series.where(F.col("hour") >= span_hours - window)
    out = recent.groupBy("series_id").agg(
        F.percentile("cost", THRESHOLD_QUANTILE).alias("threshold"),
        F.count("*").alias("n_hours"))
    if override is not None:
        out = out.withColumn("threshold", F.lit(float(override)))
    return out


def severity(overage, threshold):
    return (F.when(overage > F.lit(0.3) * threshold, "critical")
            .when(overage > F.lit(0.1) * threshold, "high")
            .otherwise("medium"))


def severity_rank(col):
    out = F.when(col == SEVERITY_ORDER[0], 0)
    for i, name in enumerate(SEVERITY_ORDER[1:], start=1):
        out = out.when(col == name, i)
    return out.otherwise(len(SEVERITY_ORDER))


def raw_alerts(forecast: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Forecast hours strictly above their series threshold, with overage and severity."""
    return (forecast.join(thresholds.select("series_id", "threshold"), "series_id")
            .where(F.col("predicted_cost") > F.col("threshold"))
            .withColumn("overage", F.col("predicted_cost") - F.col("threshold"))
            .withColumn("severity", severity(F.col("overage"), F.col("threshold")))
            .withColumn("id", F.concat_ws("-", "provider", F.col("hour_ahead").cast("string"))))


def active_dismissals(dismissals: DataFrame) -> DataFrame:
    """``series_id, provider, ts`` of alerts dismissed after the series' latest clear.

    Ops are compared trimmed and lower-cased; other ops (``undo``) are ignored.
    """
    ev = dismissals.select("series_id", F.lower("provider").alias("provider"),
                           F.col("alert_ts").alias("ts"), F.lower(F.trim("op")).alias("op"),
                           "event_time")
    clears = (ev.where(F.col("op") == "clear").groupBy("series_id")
              .agg(F.max("event_time").alias("last_clear")))
    return (ev.where(F.col("op") == "dismiss")
            .join(clears, "series_id", "left")
            .where(F.col("last_clear").isNull() | (F.col("event_time") > F.col("last_clear")))
            .select("series_id", "provider", "ts").distinct())


def rank_alerts(alerts: DataFrame) -> DataFrame:
    w = Window.partitionBy("series_id").orderBy(
        severity_rank(F.col("severity")), round_half_away("overage", 4).desc(),
        F.col("provider"), F.col("hour_ahead"))
    return alerts.withColumn("rank", F.row_number().over(w).cast("int"))


ALERT_COLUMNS = ("series_id", "id", "hour_ahead", "ts", "provider", "predicted_cost", "threshold",
                 "overage", "severity", "rank")


def finish_alerts(alerts: DataFrame) -> DataFrame:
    ranked = rank_alerts(alerts)
    return ranked.select(
        "series_id", "id", "hour_ahead", "ts", "provider",
        round_half_away("predicted_cost", 4).alias("predicted_cost"),
        round_half_away("threshold", 4).alias("threshold"),
        round_half_away("overage", 4).alias("overage"),
        "severity", "rank")


def budget_alerts(forecast: DataFrame, thresholds: DataFrame, dismissals: DataFrame | None = None,
                  unrounded: bool = False) -> DataFrame:
    """Active, ranked budget alerts of a forecast table against per-series thresholds."""
    alerts = raw_alerts(forecast, thresholds)
    if dismissals is not None:
        alerts = alerts.join(active_dismissals(dismissals), ["series_id", "provider", "ts"], "left_anti")
    if unrounded:
        return rank_alerts(alerts)
    return finish_alerts(alerts)


def budget_alert_job(series: DataFrame, dismissals: DataFrame, as_of: str = AS_OF,
                     horizon: int = HORIZON) -> DataFrame:
    """Ranked alerts for the next ``horizon`` hours of every series and provider."""
    forecast = weekly_naive_forecast(series, as_of=as_of, horizon=horizon)
    return budget_alerts(forecast, budget_threshold(series), dismissals)


def publish_alerts(alerts: DataFrame, path: str) -> None:
    """Replace the active alert table at ``path``; rewriting the same alerts leaves it unchanged."""
    alerts.repartition("series_id").write.mode("overwrite").parquet(path)


def clamp_hours(hours: int, lo: int = 1, hi: int = HORIZON) -> int:
    return max(lo, min(hi, int(hours)))


def alert_totals(series: DataFrame, alerts: DataFrame, forecast_hours: int = 24) -> DataFrame:
    """Active alert count per series within ``forecast_hours`` (clamped to 1..48), zero when none."""
    hours = clamp_hours(forecast_hours)
    counts = (alerts.where(F.col("hour_ahead") <= hours).groupBy("series_id")
              .agg(F.count("*").alias("n")))
    return (budget_threshold(series).join(counts, "series_id", "left")
            .select("series_id", F.lit(hours).cast("int").alias("forecast_hours"),
                    round_half_away("threshold", 4).alias("threshold"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("total_alerts")))


# DuckDB statements over a ``cost_series`` view of the hourly series and ``alert_dismissals``.
BUDGET_THRESHOLD_SQL = """
SELECT series_id, quantile_cont(cost, 0.9) AS threshold, count(*) AS n_hours
FROM cost_series WHERE hour >= 1984 GROUP BY series_id
"""

WEEKLY_NAIVE_FORECAST_SQL = """
SELECT s.series_id, p.provider, CAST(s.hour - 2015 AS INTEGER) AS hour_ahead,
       s.ts + INTERVAL 168 HOUR AS ts, greatest(0.05, s.cost * p.factor) AS predicted_cost
FROM cost_series s, (VALUES ('aws', 1.0::DOUBLE), ('azure', 0.053 / 0.048)) p(provider, factor)
WHERE s.hour BETWEEN 2016 AND 2063
"""

ACTIVE_ALERTS_SQL = f"""
WITH fc AS ({WEEKLY_NAIVE_FORECAST_SQL}), th AS ({BUDGET_THRESHOLD_SQL}),
al AS (
  SELECT fc.*, th.threshold, fc.predicted_cost - th.threshold AS overage
  FROM fc JOIN th USING (series_id) WHERE fc.predicted_cost > th.threshold
), ev AS (
  SELECT series_id, lower(provider) AS provider, alert_ts AS ts, lower(trim(op)) AS op, event_time
  FROM alert_dismissals
), clr AS (SELECT series_id, max(event_time) AS last_clear FROM ev WHERE op = 'clear' GROUP BY 1),
dis AS (
  SELECT DISTINCT ev.series_id, ev.provider, ev.ts FROM ev LEFT JOIN clr USING (series_id)
  WHERE ev.op = 'dismiss' AND (clr.last_clear IS NULL OR ev.event_time > clr.last_clear)
), act AS (
  SELECT al.*, CASE WHEN overage > 0.3 * threshold THEN 'critical'
                    WHEN overage > 0.1 * threshold THEN 'high' ELSE 'medium' END AS severity
  FROM al WHERE NOT EXISTS (SELECT 1 FROM dis WHERE dis.series_id = al.series_id
                            AND dis.provider = al.provider AND dis.ts = al.ts)
)
SELECT * FROM act
"""

BUDGET_ALERT_JOB_SQL = f"""
WITH act AS ({ACTIVE_ALERTS_SQL})
SELECT series_id, provider || '-' || CAST(hour_ahead AS VARCHAR) AS id, hour_ahead, ts, provider,
       round(predicted_cost, 4) AS predicted_cost, round(threshold, 4) AS threshold,
       round(overage, 4) AS overage, severity,
       CAST(row_number() OVER (PARTITION BY series_id ORDER BY
            CASE severity WHEN 'critical' THEN 0 WHEN 'high' THEN 1 ELSE 2 END,
            round(overage, 4) DESC, provider, hour_ahead) AS INTEGER) AS rank
FROM act
"""

ALERT_TOTALS_SQL = f"""
WITH al AS ({BUDGET_ALERT_JOB_SQL}), th AS ({BUDGET_THRESHOLD_SQL})
SELECT th.series_id, 24 AS forecast_hours, round(th.threshold, 4) AS threshold,
       (SELECT count(*) FROM al WHERE al.series_id = th.series_id AND al.hour_ahead <= 24) AS total_alerts
FROM th
"""

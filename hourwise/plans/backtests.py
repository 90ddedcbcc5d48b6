"""Replays of past days: budget alerts and served forecasts, as they would have been on the day itself."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.calendar import hours_between
from hourwise.functions.numeric import exact_sum, finite_or_zero
from hourwise.operators import recursion
from hourwise.operators.metrics import error_metrics
from hourwise.plans.alerts import HORIZON, PRICE_FLOOR, THRESHOLD_QUANTILE, THRESHOLD_WINDOW, WEEK
from hourwise.plans.cost_series import SPAN_HOURS, SPAN_START
from hourwise.plans.forecast import histories_before, served_model, start_arrays

#: First and last day on which alerts are replayed.
ALERT_DAYS = (date(2024, 1, 10), date(2024, 3, 30))
#: The same for forecasts: the days in the last fifth of the span that have a whole horizon left.
FORECAST_DAYS = (date(2024, 3, 14), date(2024, 3, 30))


def line_versions(records: DataFrame, span_start: str = SPAN_START) -> DataFrame:
    """Every version of a billing line with the days at whose start it was the known one.

    ``since`` and ``until`` count days from ``span_start``; the current version has no ``until``. Of the versions of
    one line that arrive on one day, only the last is ever seen at the start of a day.
    """
    day = F.datediff("ingested_at", F.lit(span_start).cast("timestamp")) + 1
    last = (records.select("record_id", day.alias("since"), "ingested_at", "series_id", "usage_start", "cost")
            .groupBy("record_id", "since").agg(F.max_by(F.struct("series_id", "usage_start", "cost"), "ingested_at").alias("line")))
    next_day = F.lead("since").over(Window.partitionBy("record_id").orderBy("since"))
    return last.select("record_id", "since", next_day.alias("until"), "line.*")


def costs_as_known(records: DataFrame, days_seen: int, span_start: str = SPAN_START, span_hours: int = SPAN_HOURS) -> DataFrame:
    """``series_id, hour, cost`` and ``known``: the hour's cost as it stood at the start of each of the next days.

    One aggregation gives the values of all days, since every version knows its own. Hours without a line are left
    out; ``current`` is false where only replaced versions fell into the hour.
    """
    lines = (line_versions(records, span_start)
             .select("series_id", "since", "until", hours_between("usage_start", span_start).alias("hour"), finite_or_zero("cost").alias("cost"))
             .where((F.col("hour") >= 0) & (F.col("hour") < span_hours)))

    def at(days_later: int) -> Column:
        day = F.floor(F.col("hour") / 24) + 1 + days_later
        seen = (F.col("since") <= day) & (F.col("until").isNull() | (F.col("until") > day))
        return F.coalesce(exact_sum(F.when(seen, F.col("cost"))), F.lit(0.0))

    current = F.col("until").isNull()
    return lines.groupBy("series_id", "hour").agg(
        F.coalesce(exact_sum(F.when(current, F.col("cost"))), F.lit(0.0)).alias("cost"), F.max(current).alias("current"),
        F.array(*[at(i) for i in range(days_seen)]).alias("known"))


def upper_quantile(values: np.ndarray, share: float) -> np.ndarray:
    """The quantile of each row, linear between neighbours and exact where they are equal."""
    values = np.sort(values, axis=1)
    place = share * (values.shape[1] - 1)
    low = int(place)
    below, above = values[:, low], values[:, min(low + 1, values.shape[1] - 1)]
    return np.where(below == above, below, (low + 1 - place) * below + (place - low) * above)


def alert_backtest(records: DataFrame, days: tuple[date, date] = ALERT_DAYS, span_start: str = SPAN_START,
                   span_hours: int = SPAN_HOURS) -> DataFrame:
    """Per series: budget alerts of every past day against the hours that did run over the threshold.

    Thresholds and forecasts of a day use only lines ingested before it; breaches use today's costs. A series is
    replayed as one small group: at most one row per hour of the span, however many lines it has.
    """
    first, last = ((d - date.fromisoformat(span_start[:10])).days for d in days)
    starts = 24 * np.arange(first, last + 1)
    if starts[0] < THRESHOLD_WINDOW or starts[-1] + HORIZON > span_hours:
        raise ValueError("a replayed day needs its threshold window before it and its alert hours after it")
    window = starts[:, None] + np.arange(-THRESHOLD_WINDOW, 0)
    week_ago = starts[:, None] + np.arange(HORIZON) - WEEK
    ahead = starts[:, None] + np.arange(HORIZON)
    day_of = starts[:, None] // 24
    days_seen = (THRESHOLD_WINDOW - 1) // 24 + 1

    def replay(hours: pd.DataFrame) -> pd.DataFrame:
        cost, known = np.zeros(span_hours), np.zeros((span_hours, days_seen))
        cost[hours["hour"]] = hours["cost"]
        known[hours["hour"]] = np.stack(hours["known"])
        threshold = upper_quantile(known[window, day_of - window // 24 - 1], THRESHOLD_QUANTILE)[:, None]
        alert = np.maximum(known[week_ago, day_of - week_ago // 24 - 1], PRICE_FLOOR) > threshold
        breach = cost[ahead] > threshold
        row = pd.DataFrame({"series_id": hours["series_id"].iloc[:1], "n_hours": alert.size, "n_alerts": alert.sum(),
                             "n_breaches": breach.sum(), "n_hits": (alert & breach).sum(),
                             "missed_cost": np.where(breach & ~alert, cost[ahead] - threshold, 0.0).sum()})
        return row[:int(hours["current"].any())]  # a series that all lines have left has no row

    counts = costs_as_known(records, days_seen, span_start, span_hours).groupBy("series_id").applyInPandas(
        replay, "series_id string, n_hours long, n_alerts long, n_breaches long, n_hits long, missed_cost double")
    return counts.select("series_id", "n_hours", "n_alerts", "n_breaches", "n_hits",
                         F.try_divide("n_hits", "n_alerts").alias("precision"), F.try_divide("n_hits", "n_breaches").alias("recall"), "missed_cost")


def served_forecast_backtest(series: DataFrame, models: DataFrame, nodes: DataFrame, days: tuple[date, date] = FORECAST_DAYS,
                             steps: int = HORIZON, span_start: str = SPAN_START) -> DataFrame:
    """Error of the served recursive forecast for each hour ahead, over all series and past days.

    Every series is forecast from the start of every day with the costs before it. All these starts run through
    the recursion together, many series and days in one call.
    """
    first, last = ((d - date.fromisoformat(span_start[:10])).days for d in days)
    starts = histories_before(series, [24 * day for day in range(first, last + 1)], steps)
    model = served_model(models, nodes)
    shipped = series.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for rows in batches:
            if rows.empty:
                continue
            history, smoothed, epoch, median = start_arrays(rows, recursion.HISTORY_ROWS)
            (path,) = recursion.recursive_paths(history, smoothed, epoch, median, np.ones(len(rows)), [shipped.value], steps, PRICE_FLOOR)
            yield pd.DataFrame({"hour_ahead": np.tile(np.arange(1, steps + 1, dtype=np.int32), len(rows)), "predicted": path.ravel(),
                                "actual": np.concatenate(rows["actual"].to_list()), "week_ago": np.concatenate(rows["week_ago"].to_list())})

    paths = starts.mapInPandas(run, "hour_ahead int, predicted double, actual double, week_ago double").checkpoint()
    errors = error_metrics(paths, ["hour_ahead"], lower=None, pooled=True).select("hour_ahead", "n", "mae", "rmsle", "mdape")
    others = paths.groupBy("hour_ahead").agg(F.avg(F.col("predicted") - F.col("actual")).alias("bias"),
                                             F.avg(F.abs(F.col("actual") - F.col("week_ago"))).alias("naive_mae"))
    return errors.join(others, "hour_ahead").select("hour_ahead", "n", "mae", "bias", "rmsle", "mdape", "naive_mae")


# DuckDB statement of the same replay, day by day, over the raw ``cost_records`` table.
ALERT_BACKTEST_SQL = """
WITH days AS (SELECT CAST(d AS TIMESTAMPTZ) AS as_of, CAST((epoch(d) - 1704067200) / 3600 AS BIGINT) AS a
              FROM generate_series(TIMESTAMP '2024-01-10', TIMESTAMP '2024-03-30', INTERVAL 1 DAY) t(d)),
lines AS (
  SELECT record_id, series_id, ingested_at, CAST(floor((epoch_us(usage_start) - 1704067200000000) / 3600000000) AS BIGINT) AS hour,
         CAST(CASE WHEN cost IS NULL OR isnan(cost) OR isinf(cost) THEN 0 ELSE cost END AS DECIMAL(38,18)) AS cost
  FROM cost_records),
final AS (
  SELECT series_id, hour, CAST(sum(cost) AS DOUBLE) AS c
  FROM (SELECT * FROM lines QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1)
  WHERE hour >= 0 AND hour < 2184 GROUP BY ALL),
known AS (
  SELECT a, series_id, hour, CAST(sum(cost) AS DOUBLE) AS k
  FROM (SELECT days.a, lines.* FROM days JOIN lines ON ingested_at < as_of
        QUALIFY row_number() OVER (PARTITION BY a, record_id ORDER BY ingested_at DESC) = 1)
  WHERE hour >= a - 200 AND hour < a GROUP BY ALL),
cells AS (SELECT series_id, a, CAST(o AS BIGINT) AS o FROM (SELECT DISTINCT series_id FROM final), days, range(-200, 48) r(o)),
seen AS (
  SELECT cells.*, coalesce(known.k, 0) AS k FROM cells
  LEFT JOIN known ON known.series_id = cells.series_id AND known.a = cells.a AND known.hour = cells.a + cells.o),
thresholds AS (SELECT series_id, a, quantile_cont(k, 0.9) AS threshold FROM seen WHERE o < 0 GROUP BY ALL),
hours AS (
  SELECT s.series_id, t.threshold, coalesce(f.c, 0) AS c, greatest(0.05, w.k) > t.threshold AS alert, coalesce(f.c, 0) > t.threshold AS breach
  FROM seen s JOIN thresholds t USING (series_id, a)
  JOIN seen w ON w.series_id = s.series_id AND w.a = s.a AND w.o = s.o - 168
  LEFT JOIN final f ON f.series_id = s.series_id AND f.hour = s.a + s.o
  WHERE s.o >= 0)
SELECT series_id, count(*) AS n_hours, count_if(alert) AS n_alerts, count_if(breach) AS n_breaches, count_if(alert AND breach) AS n_hits,
       count_if(alert AND breach) / nullif(count_if(alert), 0) AS precision, count_if(alert AND breach) / nullif(count_if(breach), 0) AS recall,
       coalesce(sum(c - threshold) FILTER (WHERE breach AND NOT alert), 0) AS missed_cost
FROM hours GROUP BY series_id
"""

"""The forecast of every series, renewed from a stream of billing lines as hours close.

An hour closes when no more lines count for it. It closes for all series at once: a series without a line in it
had no cost. So every forecast starts at the same hour, and quiet series don't fall behind.

Per series, only what the next forecast needs is kept: the costs of the longest lag or window, and the EWMAs over
all hours. An EWMA is a weighted sum, so a batch's hours are added by their age in one aggregation. Two folders take
turns: a batch reads the table that an earlier one wrote and writes the other. A batch that is repeated after a
restart reads the same table again, so no hour is lost or counted twice.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourwise.functions.calendar import hour_to_ts, hours_between
from hourwise.operators.recursion import EWMA_SPANS, HISTORY_ROWS
from hourwise.plans.cost_series import SPAN_HOURS, SPAN_START
from hourwise.plans.forecast import unpriced_paths
from hourwise.sources.tables import read_written
from hourwise.streaming.rollup import ROLLUP_SCHEMA, rollup_writer

#: ``n_hours`` closed hours since the start of the span, the newest costs, and the EWMA of each span over all hours.
STATE_SCHEMA = "series_id string, history array<double>, ewma array<double>, n_hours long, batch_id long"


def _keep(span: int) -> float:
    """The share of an EWMA that is left after an hour."""
    return 1 - 2 / (span + 1)


def _weight(hour: Column, n_hours: int, span: int) -> Column:
    """The weight of an hour's cost in the EWMA after ``n_hours``; the first hour starts the EWMA."""
    left = F.pow(F.lit(_keep(span)), F.lit(n_hours - 1) - hour)
    return F.when(hour == 0, left).otherwise((1 - _keep(span)) * left)


def advanced(state: DataFrame, closed: DataFrame, before: int, n_hours: int) -> DataFrame:
    """The state after ``n_hours``, from the one after ``before`` and the costs (``series_id, hour, cost``) of hours closed since.

    Every hour of a series closes once. One that closes late is added in its place.
    """
    oldest = max(0, n_hours - HISTORY_ROWS)
    new = closed.groupBy("series_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("hour") >= oldest, F.struct("hour", "cost")))).alias("_costs"),
        F.array(*[F.sum(F.col("cost") * _weight(F.col("hour"), n_hours, s)) for s in EWMA_SPANS]).alias("_ewma"))
    first = F.lit(max(0, before - HISTORY_ROWS))

    def cost(hour: Column) -> Column:
        return (F.coalesce(F.get("history", (hour - first).cast("int")), F.lit(0.0))
                + F.coalesce(F.try_element_at("_costs", hour), F.lit(0.0)))

    ewma = [F.coalesce(F.col("ewma")[i] * _keep(s) ** (n_hours - before), F.lit(0.0)) + F.coalesce(F.col("_ewma")[i], F.lit(0.0))
            for i, s in enumerate(EWMA_SPANS)]
    return state.select("series_id", "history", "ewma").join(new, "series_id", "full_outer").select(
        "series_id", F.transform(F.sequence(F.lit(oldest).cast("long"), F.lit(n_hours - 1).cast("long")), cost).alias("history"),
        F.array(*ewma).alias("ewma"), F.lit(n_hours).cast("long").alias("n_hours"))


def forecast_starts(state: DataFrame, span_start: str = SPAN_START) -> DataFrame:
    """The state as the recursive forecast reads it: with EWMAs of the hours before the newest one."""
    newest = F.element_at("history", -1)
    return state.select(
        "series_id", "history", hour_to_ts(F.col("n_hours") - 1, span_start).alias("last_ts"),
        *[F.when(F.col("n_hours") > 1, (F.col("ewma")[i] - (1 - _keep(s)) * newest) / _keep(s)).alias(f"ewma_{s}h")
          for i, s in enumerate(EWMA_SPANS)],
        F.lit(0.0).alias("median"))  # stands in for lags that are missing in the first day only


class ForecastSink:
    """The folders of one forecast stream: hourly values, closed hours, and two each for the state and the forecasts."""

    def __init__(self, root: str, model: object, span_start: str = SPAN_START, span_hours: int = SPAN_HOURS):
        self.root, self.model, self.span_start, self.span_hours = root, model, span_start, span_hours
        self.hourly, self.closed = os.path.join(root, "hourly"), os.path.join(root, "closed")
        self.checkpoint = os.path.join(root, "checkpoint")

    def _folder(self, table: str, turn: int) -> str:
        return os.path.join(self.root, f"{table}-{turn}")

    def _newest(self, spark: SparkSession, before: int | None = None) -> tuple[int, int, int]:
        """The newest state of a batch earlier than ``before``: its turn, its batch and its closed hours."""
        found = []
        for turn in (0, 1):
            state = read_written(spark, STATE_SCHEMA, self._folder("state", turn))
            if before is not None:
                state = state.where(F.col("batch_id") < before)
            batch_id, n_hours = state.agg(F.max("batch_id"), F.max("n_hours")).first()
            found.append((-1 if batch_id is None else batch_id, turn, n_hours or 0))
        batch_id, turn, n_hours = max(found)
        return turn, batch_id, n_hours

    def _advance(self, spark: SparkSession, closed: DataFrame, n_hours: int, batch_id: int) -> None:
        turn, known, before = self._newest(spark, batch_id)
        n_hours = max(n_hours, before)
        state = read_written(spark, STATE_SCHEMA, self._folder("state", turn)).where(F.col("batch_id") == known)
        target = self._folder("state", 1 - turn)
        advanced(state, closed, before, n_hours).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(target)
        starts = forecast_starts(read_written(spark, STATE_SCHEMA, target), self.span_start)
        unpriced_paths(starts, self.model).write.mode("overwrite").parquet(self._folder("forecasts", 1 - turn))

    def write(self, lines: DataFrame, batch_id: int) -> None:
        """Adds a batch of billing lines to the hourly values, and renews all forecasts if hours have closed."""
        spark = lines.sparkSession
        rollup_writer(self.hourly, self.closed)(lines, batch_id)
        closed = (spark.read.schema(ROLLUP_SCHEMA).parquet(os.path.join(self.closed, f"batch_id={batch_id}"))
                  .select("series_id", hours_between("window_start", self.span_start).alias("hour"), "cost")
                  .where((F.col("hour") >= 0) & (F.col("hour") < self.span_hours)))
        newest = closed.agg(F.max("hour")).first()[0]
        if newest is not None:
            self._advance(spark, closed, newest + 1, batch_id)

    def close_until(self, spark: SparkSession, n_hours: int) -> None:
        """Closes the span's first ``n_hours`` after the stream has ended, where no series has a line in the last ones."""
        _, batch_id, known = self._newest(spark)
        if 0 < known < n_hours:
            self._advance(spark, spark.createDataFrame([], "series_id string, hour long, cost double"), n_hours, batch_id + 1)

    def forecasts(self, spark: SparkSession) -> DataFrame:
        """``series_id, as_of, hour_ahead, predicted_cost``: 48 hours for every series from the hour that closed last."""
        turn, _, n_hours = self._newest(spark)
        paths = read_written(spark, "series_id string, hour_ahead int, ts timestamp, predicted_cost double", self._folder("forecasts", turn))
        return paths.select("series_id", hour_to_ts(F.lit(n_hours), self.span_start).alias("as_of"), "hour_ahead", "predicted_cost")


def start_forecasts(lines: DataFrame, sink: ForecastSink, available_now: bool = True) -> StreamingQuery:
    """Starts the stream from billing lines to the forecasts in ``sink``."""
    writer = lines.writeStream.foreachBatch(sink.write).option("checkpointLocation", sink.checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()

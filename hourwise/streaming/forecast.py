"""Forecasts refreshed as hours close, from a stream of final hourly costs.

The input is the closed-hour output of the roll-up stream. State per series
is bounded: the last 337 hourly costs (enough for the longest lag and window)
and the EWMAs over all hours. Hours with no billing lines never close on their
own, so a gap between closed hours counts as 0, as in the dense series. Hours
may arrive in any order: an EWMA is a weighted sum, so a late hour is added
with the weight of its age. After each batch the 48-hour paths of its series are
recomputed with the saved horizon-1 model, one path per provider price scale,
many series at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from hourwise.operators import recursion
from hourwise.plans.alerts import HORIZON
from hourwise.plans.forecast import priced_paths

FORECAST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("as_of", T.TimestampType()),
    T.StructField("provider", T.StringType()), T.StructField("hour_ahead", T.IntegerType()),
    T.StructField("ts", T.TimestampType()), T.StructField("predicted_cost", T.DoubleType())])
STATE_SCHEMA = T.StructType([
    T.StructField("history", T.ArrayType(T.DoubleType())), T.StructField("first", T.LongType()),
    T.StructField("first_cost", T.DoubleType()), T.StructField("last", T.LongType()),
    T.StructField("ewma", T.ArrayType(T.DoubleType()))])
START_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("history", T.ArrayType(T.DoubleType())),
    T.StructField("last_ts", T.TimestampType()), *[T.StructField(f"ewma_{s}h", T.DoubleType()) for s in recursion.EWMA_SPANS],
    T.StructField("median", T.DoubleType())])
ALPHA = np.array([2.0 / (s + 1.0) for s in recursion.EWMA_SPANS])


@dataclass
class SeriesHours:
    """One series' closed hours, numbered since 1970: the newest costs, and EWMAs over all of them.

    Every hour closes once. An hour older than ``history`` counts in the EWMAs alone.
    """

    history: list[float]
    first: int
    first_cost: float
    last: int
    ewma: np.ndarray

    @classmethod
    def start(cls, hour: int, cost: float) -> SeriesHours:
        return cls([cost], hour, cost, hour, np.full(len(ALPHA), cost))

    def add(self, hour: int, cost: float) -> None:
        if hour > self.last:
            gap = hour - self.last
            self.history = [*self.history, *[0.0] * (gap - 1), cost]
            self.ewma = self.ewma * (1 - ALPHA) ** gap + ALPHA * cost
            self.last = hour
        elif hour < self.first:
            # The first hour has full weight, which passes on to the new one.
            known = self.last - self.first
            self.ewma = (self.ewma - (1 - ALPHA) ** (known + 1) * self.first_cost
                         + (1 - ALPHA) ** (self.last - hour) * cost)
            if len(self.history) == known + 1:
                self.history = [cost, *[0.0] * (self.first - hour - 1), *self.history]
            self.first, self.first_cost = hour, cost
        else:
            age = self.last - hour
            self.ewma = self.ewma + ALPHA * (1 - ALPHA) ** age * cost
            if age < len(self.history):
                self.history[-1 - age] = cost
        self.history = self.history[-recursion.HISTORY_ROWS:]

    def ewma_before(self) -> np.ndarray:
        """The EWMAs without the newest hour."""
        if self.first == self.last:
            return np.full(len(ALPHA), np.nan)
        return (self.ewma - ALPHA * self.history[-1]) / (1 - ALPHA)


def _update_series(key, pdfs, state):
    """Adds a series' closed hours to its state and returns the start of its next forecast."""
    (series_id,) = key
    known = None
    if state.exists:
        history, first, first_cost, last, ewma = state.get
        known = SeriesHours(list(history), first, first_cost, last, np.array(ewma))
    for pdf in pdfs:
        hours = (pd.to_datetime(pdf["window_start"], utc=True) - pd.Timestamp(0, tz="UTC")) // pd.Timedelta(hours=1)
        for hour, cost in zip(hours.tolist(), pdf["cost"].tolist()):
            if known is None:
                known = SeriesHours.start(hour, cost)
            else:
                known.add(hour, cost)
    if known is None:
        return
    state.update((known.history, known.first, known.first_cost, known.last, known.ewma.tolist()))
    before = {f"ewma_{s}h": [e] for s, e in zip(recursion.EWMA_SPANS, known.ewma_before())}
    yield pd.DataFrame({"series_id": [series_id], "history": [known.history], "last_ts": [pd.Timestamp(known.last * 3600, unit="s", tz="UTC")],
                        **before, "median": [float(np.median(known.history))]})


def forecast_stream(closed_hours: DataFrame, ensemble, scales: dict, steps: int = HORIZON) -> DataFrame:
    """Streaming forecast updates keyed by series from a stream of closed hourly costs."""
    starts = closed_hours.groupBy("series_id").applyInPandasWithState(
        _update_series, START_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)
    as_of = F.col("ts") - F.make_dt_interval(hours=F.col("hour_ahead") - 1)
    return priced_paths(starts, [ensemble], scales, steps).select(
        "series_id", as_of.alias("as_of"), "provider", "hour_ahead", "ts", "predicted_cost")

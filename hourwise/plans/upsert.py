"""Incremental maintenance of the stored hourly cost series from daily batches of billing lines.

The store is a log of two tables with one folder per batch. ``lines`` holds the versions of billing lines that a
batch made current, each beside the version that it replaced. ``hours`` holds what that changes in single hours of
single series, as exact decimal amounts. So a corrected line writes its own old and new hour and nothing else, also
when it moves to another series, and the sum over all batches is the current series.

A batch counts once it is committed, which is its last step. Readers and later batches see committed batches only, and
a restart after a crash writes the unfinished batch again. Lines that are not newer than their stored version change
nothing, so merging a day twice is harmless. A line without an ingestion time is no version of anything and is left out.

The log of lines grows with every batch, so a merge must not shuffle it. The ids of a day's lines go to where the log
is read, and only the stored versions of these lines are moved.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.calendar import hour_to_ts, hours_between
from hourwise.functions.numeric import finite_or_zero
from hourwise.operators.hourly import dense_hourly_sum
from hourwise.plans.cost_series import SPAN_HOURS, SPAN_START
from hourwise.sources.tables import read_written

VERSION = "series_id string, hour bigint, cost decimal(38,18)"
LINES = f"record_id bigint, ingested_at timestamp, new struct<{VERSION}>, old struct<{VERSION}>, batch int"
HOURS = f"{VERSION}, n_lines bigint, batch int"
COMMITS = "number int, day date"
#: A batch of more lines is joined with the log by a shuffle, since its ids would fill the memory of each machine.
BROADCAST_LINES = 2_000_000


class CostSeriesStore:
    def __init__(self, root: str, span_start: str = SPAN_START, span_hours: int = SPAN_HOURS):
        self.lines, self.hours, self.commits = (os.path.join(root, name) for name in ("lines", "hours", "commits"))
        self.span_start, self.span_hours = span_start, span_hours

    def _committed(self, spark: SparkSession) -> tuple[int, dt.date | None]:
        """The number of the last committed batch (0: none), and the latest merged day."""
        return tuple(read_written(spark, COMMITS, self.commits).agg(F.coalesce(F.max("number"), F.lit(0)), F.max("day")).first())

    def last_merged(self, spark: SparkSession) -> dt.date | None:
        return self._committed(spark)[1]

    def _versions(self, records: DataFrame) -> DataFrame:
        """The versions of lines in a batch; ``hour`` is null outside of the span."""
        hour = hours_between("usage_start", self.span_start)
        version = F.struct("series_id", F.when(hour.between(0, self.span_hours - 1), hour).cast("bigint").alias("hour"),
                           finite_or_zero("cost").cast("decimal(38,18)").alias("cost"))
        return records.where("ingested_at IS NOT NULL").select("record_id", version.alias("version"), F.col("ingested_at").alias("arrived"))

    def stored_versions(self, spark: SparkSession, batch: DataFrame, done: int, n_lines: int) -> DataFrame:
        """What the batches up to ``done`` hold of the lines in a batch of ``n_lines``."""
        ids = batch.where("ingested_at IS NOT NULL").select(F.col("record_id").alias("id"))
        ids = F.broadcast(ids) if n_lines <= BROADCAST_LINES else ids
        return (read_written(spark, LINES, self.lines).where(F.col("batch") <= done)
                .join(ids, F.col("record_id").eqNullSafe(F.col("id")), "left_semi")
                .select("record_id", F.col("new").alias("version"), F.col("ingested_at").alias("known")))

    def merge(self, spark: SparkSession, batch: DataFrame, day: dt.date, done: int | None = None, n_lines: int | None = None) -> int:
        """Merge one day's lines after batch ``done`` (the last committed one) and return the new batch's number."""
        done = self._committed(spark)[0] if done is None else done
        number = done + 1
        stored = self.stored_versions(spark, batch, done, batch.count() if n_lines is None else n_lines)
        changed = (self._versions(batch).unionByName(stored, allowMissingColumns=True).groupBy("record_id")
                   .agg(F.max("arrived").alias("ingested_at"), F.max("known").alias("known"),
                        F.max_by("version", "arrived").alias("new"), F.max_by("version", "known").alias("old"))
                   .where("known IS NULL OR ingested_at > known").drop("known"))
        lines = os.path.join(self.lines, f"batch={number}")
        changed.write.mode("overwrite").parquet(lines)

        changed = spark.read.schema(changed.schema).parquet(lines)
        amounts = changed.select("new.*", F.lit(1).alias("n_lines")).union(
            changed.select("old.series_id", "old.hour", -F.col("old.cost"), F.lit(-1)))
        (amounts.where("hour IS NOT NULL").groupBy("series_id", "hour")
         .agg(F.sum("cost").cast("decimal(38,18)").alias("cost"), F.sum("n_lines").alias("n_lines"))
         .write.mode("overwrite").parquet(os.path.join(self.hours, f"batch={number}")))
        commit = spark.range(0, 1, 1, 1).select(F.lit(number).alias("number"), F.lit(day).alias("day"))
        commit.write.mode("append").parquet(self.commits)
        return number

    def merge_by_day(self, spark: SparkSession, records: DataFrame) -> None:
        """Merge every ingestion day after the last merged one, oldest first."""
        number, done = self._committed(spark)
        later = records if done is None else records.where(F.col("ingested_at") >= F.lit(done + dt.timedelta(days=1)).cast("timestamp"))
        days = later.where("ingested_at IS NOT NULL").groupBy(F.to_date("ingested_at").alias("day")).count().orderBy("day").collect()
        for day, n_lines in days:
            start, end = (F.lit(d).cast("timestamp") for d in (day, day + dt.timedelta(days=1)))
            number = self.merge(spark, records.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end)), day, number, n_lines)

    def read_series(self, spark: SparkSession) -> DataFrame:
        """The series as of the last committed batch: every hour of the span for each series with a current line in it."""
        done, _ = self._committed(spark)
        hours = (read_written(spark, HOURS, self.hours).where(F.col("batch") <= done).groupBy("series_id", "hour")
                 .agg(F.sum("cost").alias("cost"), F.sum("n_lines").alias("n_lines")).where("n_lines > 0"))
        dense = dense_hourly_sum(hours, ["series_id"], "hour", "cost", self.span_hours)
        return dense.select("series_id", hour_to_ts("hour", self.span_start).alias("ts"), "hour", "cost")

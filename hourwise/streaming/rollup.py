"""Hourly cost per series from a stream of billing lines, tolerating late and re-delivered lines.

A line belongs to the clock hour of ``usage_start`` and counts if it was
ingested at most 24 hours after that hour ended. Per ``record_id`` only the
latest counted version is kept. An hour is open until the stream has passed its
allowance. Each micro-batch joins its lines with those of the open hours in one
aggregation, so the work and the stored lines stay bounded by the batch and
roughly one day.

The sink is an append-only change log: each micro-batch writes its hours and all
open ones to a folder named by its batch id. Replaying a batch after a restart
rewrites the same folder with the same rows, so the sink is idempotent; the
current table is the newest row per (series, hour).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.numeric import finite_or_zero
from hourwise.sources.tables import read_written

ALLOWANCE_HOURS = 24
#: How far lines may be out of order before the hours behind them close.
DELAY_HOURS = 1
HOUR_MICROS = 3_600_000_000

ROLLUP_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("cost", T.DoubleType()),
    T.StructField("n_lines", T.LongType())])
HOUR = "struct<series_id: string, window_start: timestamp>"
#: ``known_in`` is the hour in which a line was counted before the batch; ``seen`` is how far the stream has come.
LINES_SCHEMA = f"record_id long, ingested_at timestamp, hour {HOUR}, cost double, known_in {HOUR}, seen long, batch_id long"


def counted_lines(records: DataFrame, allowance_hours: int = ALLOWANCE_HOURS) -> DataFrame:
    """Lines inside the allowance with their hour and cleaned cost (works on batch and stream input)."""
    hour = F.date_trunc("hour", "usage_start")
    limit = hour + F.make_interval(hours=F.lit(allowance_hours + 1))
    return (records.select("record_id", "series_id", "ingested_at", hour.alias("window_start"),
                           finite_or_zero("cost").alias("cost"))
            .where(F.col("ingested_at") <= limit))


def batch_rollup(records: DataFrame, allowance_hours: int = ALLOWANCE_HOURS) -> DataFrame:
    """The same rules as the stream, computed in one batch."""
    lines = counted_lines(records, allowance_hours)
    latest = (lines.groupBy("record_id")
              .agg(F.max_by(F.struct("series_id", "window_start", "cost"), "ingested_at").alias("r"))
              .select("record_id", "r.*"))
    return (latest.groupBy("series_id", "window_start")
            .agg(F.sum(F.col("cost").cast("decimal(38,18)")).cast("double").alias("cost"),
                 F.count("*").alias("n_lines"))
            .select("series_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                    "cost", "n_lines"))


CLOSED_SCHEMA = T.StructType(list(ROLLUP_SCHEMA.fields) + [T.StructField("closed", T.BooleanType())])


class HourlyRollup:
    """Hourly costs kept up to date batch by batch.

    The lines of open hours lie in two folders that take turns: a batch reads those that the batch before it wrote, and
    writes the other folder. So a batch that is repeated after a restart finds the same lines again.
    """

    def __init__(self, root: str, allowance_hours: int = ALLOWANCE_HOURS):
        self.root, self.allowance_hours = root, allowance_hours

    def _folder(self, batch_id: int) -> str:
        return os.path.join(self.root, f"lines-{batch_id % 2}")

    def _closed(self, hour: str) -> Column:
        return F.unix_micros(hour) + (self.allowance_hours + 1 + DELAY_HOURS) * HOUR_MICROS < F.col("seen")

    def add(self, records: DataFrame, batch_id: int) -> DataFrame:
        """The hours of a batch's lines and all open hours, with their costs so far; ``closed`` ones won't change again.

        Late lines don't count, but they show how far the stream has come, so they close hours too.
        """
        spark = records.sparkSession
        before = read_written(spark, LINES_SCHEMA, self._folder(batch_id - 1)).where(F.col("batch_id") == batch_id - 1)
        seen = records.select(F.unix_micros("ingested_at").alias("seen")).union(before.select("seen")).agg(F.max("seen")).first()[0]
        new = counted_lines(records, self.allowance_hours).select(
            "record_id", "ingested_at", F.struct("series_id", "window_start").alias("hour"), "cost")
        known = (before.where(~self._closed("hour.window_start")).select("record_id", "ingested_at", "hour", "cost")
                 .withColumn("known_in", F.col("hour")))
        (new.unionByName(known, allowMissingColumns=True).groupBy("record_id")
         .agg(F.max_by(F.struct("ingested_at", "hour", "cost"), "ingested_at").alias("line"), F.max("known_in").alias("known_in"))
         .select("record_id", "line.*", "known_in", F.lit(seen).cast("long").alias("seen"), F.lit(batch_id).cast("long").alias("batch_id"))
         .write.mode("overwrite").parquet(self._folder(batch_id)))

        lines = read_written(spark, LINES_SCHEMA, self._folder(batch_id))
        amount = F.col("cost").cast("decimal(38,18)")
        # An hour that a line has left is listed too, so that it loses the line's cost.
        left = lines.where("known_in != hour").select("known_in.*", F.lit(0).cast("decimal(38,18)"), F.lit(0), "seen")
        return (lines.select("hour.*", amount.alias("cost"), F.lit(1).alias("n_lines"), "seen").union(left)
                .groupBy("series_id", "window_start", "seen")
                .agg(F.sum("cost").cast("double").alias("cost"), F.sum("n_lines").alias("n_lines"))
                .select("series_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "cost", "n_lines", self._closed("window_start").alias("closed")))


def rollup_writer(sink: str, closed_sink: str | None = None):
    """A ``foreachBatch`` function that adds a batch of billing lines and writes its hours to ``sink/batch_id=<id>``.

    With ``closed_sink``, hours whose allowance has passed are also appended there,
    once each, for consumers that need final hourly values in order.
    """
    rollup = HourlyRollup(f"{sink}-open")

    def write(records: DataFrame, batch_id: int) -> None:
        path = os.path.join(sink, f"batch_id={batch_id}")
        rollup.add(records, batch_id).write.mode("overwrite").parquet(path)
        if closed_sink:
            hours = read_written(records.sparkSession, CLOSED_SCHEMA, path)
            (hours.where("closed AND n_lines > 0").drop("closed").write.mode("overwrite")
             .parquet(os.path.join(closed_sink, f"batch_id={batch_id}")))
    return write


def changelog_writer_plain(sink: str):
    """A ``foreachBatch`` function writing each batch as it is to ``sink/batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))
    return write


def read_changelog(spark: SparkSession, sink: str, keys=("series_id", "window_start"),
                   schema: T.StructType = ROLLUP_SCHEMA) -> DataFrame:
    """The newest row per key over all written batches, without hours that have lost all their lines."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = spark.read.schema(full).parquet(sink)
    cols = [f.name for f in schema.fields if f.name not in keys]
    newest = (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
              .select(*keys, *[F.col("r")[c].alias(c) for c in cols]))
    return newest.where("n_lines > 0") if "n_lines" in cols else newest


def start_rollup(records_stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True,
                 closed_sink: str | None = None):
    writer = (records_stream.writeStream.foreachBatch(rollup_writer(sink, closed_sink))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# DuckDB statement of the same rules over the whole ``cost_records`` table.
STREAM_HOURLY_ROLLUP_SQL = """
WITH l AS (
  SELECT record_id, series_id, ingested_at, to_timestamp(floor(epoch(usage_start) / 3600) * 3600) AS window_start,
         CASE WHEN cost IS NULL OR isnan(cost) OR isinf(cost) THEN 0.0 ELSE cost END AS cost
  FROM cost_records
), c AS (SELECT * FROM l WHERE ingested_at <= window_start + INTERVAL 25 HOUR),
cur AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1)
SELECT series_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       CAST(sum(CAST(cost AS DECIMAL(38,18))) AS DOUBLE) AS cost, count(*) AS n_lines
FROM cur GROUP BY series_id, window_start
"""

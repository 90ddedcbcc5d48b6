"""Budget alerts kept current while billing lines and dismissal events stream in.

One streaming query reads both streams. Each micro-batch adds its billing lines
to the hourly roll-up and appends its dismissal events to a log. It then
recomputes the alerts of the series it touched, writing
them over those series' buckets of the alert table. Recomputing a bucket from
the logs gives the same rows however often it runs, so replays and restarts
leave the table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.calendar import hour_to_ts, hours_between
from hourwise.operators.hourly import dense_hourly_sum
from hourwise.plans import alerts as alerts_plan
from hourwise.plans.cost_series import SERIES_BUCKETS, SPAN_HOURS, SPAN_START
from hourwise.sources import schemas
from hourwise.sources.tables import read_written
from hourwise.streaming.rollup import STREAM_HOURLY_ROLLUP_SQL, read_changelog, rollup_writer

EVENT_COLUMNS = ("event_id", "series_id", "provider", "alert_ts", "op", "event_time")
LINE_COLUMNS = ("record_id", "series_id", "usage_start", "cost", "ingested_at")
EVENT_SCHEMA = T.StructType([f for f in schemas.ALERT_DISMISSALS.fields if f.name in EVENT_COLUMNS])


def _bucket(col="series_id"):
    return F.pmod(F.xxhash64(col), F.lit(SERIES_BUCKETS))


def series_from_rollup(hourly: DataFrame, span_start: str = SPAN_START, span_hours: int = SPAN_HOURS) -> DataFrame:
    """Hourly roll-up rows placed on the dense span, 0 for hours without counted lines."""
    rows = (hourly.select("series_id", hours_between("window_start", span_start).alias("hour"), "cost")
            .where((F.col("hour") >= 0) & (F.col("hour") < span_hours)))
    dense = dense_hourly_sum(rows, ["series_id"], "hour", "cost", span_hours)
    return dense.select("series_id", hour_to_ts("hour", span_start).alias("ts"), "hour", "cost")


class AlertSink:
    """Folders of one alert stream: the two change logs and the bucketed alert table."""

    def __init__(self, root: str):
        self.root = root
        self.hourly = os.path.join(root, "hourly_log")
        self.events = os.path.join(root, "event_log")
        self.alerts = os.path.join(root, "alerts")
        self.checkpoint = os.path.join(root, "checkpoint")

    def refresh(self, spark: SparkSession, touched: DataFrame) -> None:
        """Recomputes the alerts of all series in the buckets of ``touched`` series."""
        buckets = [r[0] for r in touched.select(_bucket().alias("b")).distinct().collect()]
        if not buckets:
            return
        hourly = read_changelog(spark, self.hourly).where(_bucket().isin(buckets))
        events = self.read_events(spark).where(_bucket().isin(buckets))
        # Thresholds and forecasts both read the newest hours only.
        recent = series_from_rollup(hourly).where(F.col("hour") >= SPAN_HOURS - alerts_plan.THRESHOLD_WINDOW).persist()
        alerts = alerts_plan.budget_alert_job(recent, events).withColumn("series_bucket", _bucket())
        # A row without a series in every bucket, so that one whose series all lost their alerts is written over too.
        marks = spark.range(SERIES_BUCKETS).select(F.col("id").alias("series_bucket")).where(F.col("series_bucket").isin(buckets))
        (alerts.unionByName(marks, allowMissingColumns=True).repartition("series_bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("series_bucket").parquet(self.alerts))
        recent.unpersist()

    def read_events(self, spark: SparkSession) -> DataFrame:
        full = T.StructType(list(EVENT_SCHEMA.fields) + [T.StructField("batch_id", T.LongType())])
        return read_written(spark, full, self.events).drop("batch_id").dropDuplicates(["event_id"])

    def read_alerts(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.alerts).where("rank IS NOT NULL").select(*alerts_plan.ALERT_COLUMNS)

    def writer(self):
        add_lines = rollup_writer(self.hourly)

        def write(batch: DataFrame, batch_id: int) -> None:
            add_lines(batch.where("event_id IS NULL").select(*LINE_COLUMNS), batch_id)
            (batch.where("event_id IS NOT NULL").select(*EVENT_COLUMNS)
             .write.mode("overwrite").parquet(os.path.join(self.events, f"batch_id={batch_id}")))
            self.refresh(batch.sparkSession, batch)
        return write


def start_alert_stream(records_stream: DataFrame, events_stream: DataFrame, sink: AlertSink,
                       available_now: bool = True):
    both = records_stream.select(*LINE_COLUMNS).unionByName(events_stream.select(*EVENT_COLUMNS), allowMissingColumns=True)
    writer = both.writeStream.foreachBatch(sink.writer()).option("checkpointLocation", sink.checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# DuckDB statement of the dense series built from the roll-up rules, for the batch equivalent of the stream.
STREAM_SERIES_SQL = f"""
WITH h AS ({STREAM_HOURLY_ROLLUP_SQL}),
i AS (SELECT * FROM (SELECT series_id, CAST(floor((epoch_us(window_start) - 1704067200000000) / 3600000000) AS BIGINT)
                            AS hour, cost FROM h) WHERE hour >= 0 AND hour < 2184),
spine AS (SELECT s.series_id, g.range AS hour FROM (SELECT DISTINCT series_id FROM i) s, range(0, 2184) g)
SELECT sp.series_id, to_timestamp(1704067200 + sp.hour * 3600) AS ts, sp.hour,
       CAST(coalesce(sum(CAST(i.cost AS DECIMAL(38,18))), 0) AS DOUBLE) AS cost
FROM spine sp LEFT JOIN i USING (series_id, hour) GROUP BY sp.series_id, sp.hour
"""

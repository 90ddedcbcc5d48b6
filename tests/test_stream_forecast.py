"""Forecasts from a stream of closed hours against the batch forecast on the same hours."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hourwise import jobs
from hourwise.plans import forecast as fc
from hourwise.session import work_dir
from hourwise.streaming import forecast as sf
from hourwise.streaming.rollup import ROLLUP_SCHEMA, changelog_writer_plain, read_changelog


def test_stream_equals_batch_forecast(spark, sf001):
    series = jobs.hourly_cost_series(spark, sf001).where("cost > 0")
    few = series.join(series.groupBy("series_id").count().orderBy(F.desc("count"), "series_id").limit(3), "series_id")
    closed = few.select("series_id", F.col("ts").alias("window_start"), (F.col("ts") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                        "cost", F.lit(1).cast("long").alias("n_lines"))
    root = work_dir(spark, "stream-forecast-test")
    closed.repartition(7, F.xxhash64("window_start")).write.parquet(f"{root}/closed")  # hours lie across files
    models = jobs._models(spark, sf001)
    scales = {"aws": 1.0, "azure": 0.9}
    latest, ensembles = fc.chosen_models(*models)
    stream = spark.readStream.schema(ROLLUP_SCHEMA).option("maxFilesPerTrigger", 3).parquet(f"{root}/closed")
    (sf.forecast_stream(stream, ensembles[latest[1]["point_model_id"]], scales).writeStream
     .foreachBatch(changelog_writer_plain(f"{root}/paths")).option("checkpointLocation", f"{root}/checkpoint")
     .outputMode("update").trigger(availableNow=True).start().awaitTermination())
    got = {(r.series_id, r.provider, r.hour_ahead): r.predicted_cost
           for r in read_changelog(spark, f"{root}/paths", ("series_id", "provider", "hour_ahead"), sf.FORECAST_SCHEMA).collect()}
    span = few.groupBy("series_id").agg(F.min("hour").alias("a"), F.max("hour").alias("b"))
    dense = jobs.hourly_cost_series(spark, sf001).join(span, "series_id").where("hour BETWEEN a AND b").select("series_id", "ts", "hour", F.greatest("cost", F.lit(0.0)).alias("cost"))
    want = {(r.series_id, r.provider, r.hour_ahead): r.predicted_cost for r in fc.recursive_forecast(dense, *models, scales).collect()}
    assert got == pytest.approx(want)
    assert len(want) == 3 * 2 * 48


class RowCounter:
    """Stands in for a model: predicts the number of rows that it is called with."""

    feature_names = ["lag_cost_0h"]

    def predict_log(self, x):
        return np.full(len(x), np.log1p(len(x)))


def test_series_of_a_batch_are_forecast_together(spark):
    root = work_dir(spark, "stream-forecast-together")
    (spark.range(40).select(F.concat(F.lit("s"), "id").alias("series_id"), F.lit("2024-01-05 00:00:00").cast("timestamp").alias("window_start"),
                            F.lit("2024-01-05 01:00:00").cast("timestamp").alias("window_end"), F.lit(1.0).alias("cost"), F.lit(1).cast("long").alias("n_lines"))
     .write.parquet(f"{root}/closed"))
    stream = spark.readStream.schema(ROLLUP_SCHEMA).parquet(f"{root}/closed")
    (sf.forecast_stream(stream, RowCounter(), {"aws": 1.0, "azure": 1.0}, steps=2).writeStream.foreachBatch(changelog_writer_plain(f"{root}/paths"))
     .option("checkpointLocation", f"{root}/checkpoint").outputMode("update").trigger(availableNow=True).start().awaitTermination())
    n, least, most = spark.read.parquet(f"{root}/paths").agg(F.count("*"), F.min("predicted_cost"), F.max("predicted_cost")).first()
    assert n == 40 * 2 * 2
    assert least > 1.5 and most > 2.5

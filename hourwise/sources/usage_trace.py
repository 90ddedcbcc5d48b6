"""Usage traces as text files with one JSON object per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.json import whole_object

_FIELDS = ("sample_id string, series_id string, start_time string, average_usage string, cpu_usage string, "
           "memory_usage string")


def read_usage_trace(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the trace: its fields as in the usage table, or the line itself as ``damaged``.

    A line is damaged if it is not one complete JSON object. Fields of another type than expected read as null.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    rows = lines.select("value", whole_object(F.col("value"), _FIELDS).alias("o"))
    return rows.select(
        F.when(F.col("o").isNull(), F.col("value")).alias("damaged"),
        F.col("o.sample_id").try_cast("bigint").alias("sample_id"), "o.series_id",
        F.col("o.start_time").try_cast("timestamp").alias("start_time"),
        whole_object(F.col("o.average_usage"), "cpus double, memory double").alias("average_usage"),
        "o.cpu_usage", "o.memory_usage")

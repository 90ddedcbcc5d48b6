"""The dense hourly cost series: the input of every forecasting, alerting and decision job.

Billing lines are deduplicated to their latest ingestion per ``record_id``,
cleaned (null, NaN and infinite costs count as 0; credits stay negative),
assigned to the clock hour of ``usage_start`` and summed per series and hour on
a dense span. Each series then has exactly ``span_hours`` rows, however many
lines it had, so later per-series windows see bounded partitions even for a
series that carries a third of all billing lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.calendar import hour_to_ts, hours_between
from hourwise.functions.numeric import finite_or_zero
from hourwise.operators.hourly import dense_hourly_sum, latest_version
from hourwise.sources import schemas

SPAN_START = "2024-01-01 00:00:00"
SPAN_HOURS = 2184
SERIES_BUCKETS = 64


def current_lines(records: DataFrame) -> DataFrame:
    """The current version of every billing line: its latest ingestion."""
    return latest_version(records, "record_id", "ingested_at")


def plain_name(name: Column) -> Column:
    """A provider or service name without white space at its ends, in lower case."""
    return F.lower(F.trim(name, F.lit(" \t\r\n")))


def _dense_costs(records: DataFrame, keys: dict[str, Column], span_start: str, span_hours: int) -> DataFrame:
    """The current lines' costs per key and hour, with all hours of the span for every key that has a line in it."""
    lines = (current_lines(records)
             .select(*[c.alias(name) for name, c in keys.items()],
                     hours_between("usage_start", span_start).alias("hour"),
                     finite_or_zero("cost").alias("cost"))
             .where((F.col("hour") >= 0) & (F.col("hour") < span_hours)))
    dense = dense_hourly_sum(lines, list(keys), "hour", "cost", span_hours)
    return dense.select(*keys, hour_to_ts("hour", span_start).alias("ts"), "hour", "cost")


def hourly_cost_series(records: DataFrame, span_start: str = SPAN_START,
                       span_hours: int = SPAN_HOURS) -> DataFrame:
    """``series_id, ts, hour, cost``: one row per series with a current line in the span and per hour."""
    return _dense_costs(records.select("record_id", "series_id", "usage_start", "cost", "ingested_at"),
                        {"series_id": F.col("series_id")}, span_start, span_hours)


def hourly_cost_by_provider(records: DataFrame, span_start: str = SPAN_START, span_hours: int = SPAN_HOURS) -> DataFrame:
    """The hourly series split by provider; over all providers, the costs add up to the whole series.

    A provider is the one of a line's current version. Names other than the known ones stay apart.
    """
    return _dense_costs(records.select("record_id", "series_id", "provider", "usage_start", "cost", "ingested_at"),
                        {"series_id": F.col("series_id"), "provider": plain_name(F.col("provider"))}, span_start, span_hours)


def publish_cost_series(series: DataFrame, path: str, buckets: int = SERIES_BUCKETS) -> None:
    """Write the series table, hash-partitioned by series into ``buckets`` folders.

    A folder per series would explode into millions of directories; a fixed number
    of hash buckets keeps each series in one folder, sorted by hour, so readers that
    filter on ``series_bucket`` prune files.
    """
    (series.withColumn("series_bucket", F.pmod(F.xxhash64("series_id"), F.lit(buckets)))
     .repartition(buckets, "series_bucket")
     .sortWithinPartitions("series_id", "hour")
     .write.mode("overwrite").partitionBy("series_bucket").parquet(path))


def read_cost_series(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType(list(schemas.COST_SERIES.fields) + [T.StructField("series_bucket", T.LongType())])
    return spark.read.schema(schema).parquet(path).drop("series_bucket")


# DuckDB statement of the same result over the raw ``cost_records`` table.
HOURLY_COST_SERIES_SQL = """
WITH cur AS (
  SELECT * FROM cost_records
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1
), lines AS (
  SELECT series_id,
         CAST(floor((epoch_us(usage_start) - 1704067200000000) / 3600000000) AS BIGINT) AS hour,
         CASE WHEN cost IS NULL OR isnan(cost) OR isinf(cost) THEN 0 ELSE cost END AS cost
  FROM cur
), inspan AS (SELECT * FROM lines WHERE hour >= 0 AND hour < 2184),
spine AS (
  SELECT s.series_id, h.range AS hour
  FROM (SELECT DISTINCT series_id FROM inspan) s, range(0, 2184) h
)
SELECT sp.series_id, to_timestamp(1704067200 + sp.hour * 3600) AS ts, sp.hour,
       CAST(COALESCE(SUM(CAST(i.cost AS DECIMAL(38,18))), 0) AS DOUBLE) AS cost
FROM spine sp LEFT JOIN inspan i ON i.series_id = sp.series_id AND i.hour = sp.hour
GROUP BY sp.series_id, sp.hour
"""

HOURLY_COST_BY_PROVIDER_SQL = """
WITH l AS (
  SELECT series_id, lower(trim(provider, ' ' || chr(9) || chr(10) || chr(13))) AS provider,
         CAST(floor((epoch_us(usage_start) - 1704067200000000) / 3600000000) AS BIGINT) AS hour,
         CASE WHEN cost IS NULL OR isnan(cost) OR isinf(cost) THEN 0 ELSE cost END AS cost
  FROM (SELECT * FROM cost_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1)
  WHERE usage_start >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND usage_start < TIMESTAMPTZ '2024-04-01 00:00:00+00'
)
SELECT k.series_id, k.provider, to_timestamp(1704067200 + h.range * 3600) AS ts, h.range AS hour,
       CAST(coalesce(sum(CAST(l.cost AS DECIMAL(38,18))), 0) AS DOUBLE) AS cost
FROM (SELECT DISTINCT series_id, provider FROM l) k CROSS JOIN range(0, 2184) h
LEFT JOIN l ON l.series_id = k.series_id AND l.provider = k.provider AND l.hour = h.range
GROUP BY k.series_id, k.provider, h.range
"""

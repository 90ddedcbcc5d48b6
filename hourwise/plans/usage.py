"""Usage samples: cleaning, numeric sanitising, uniform line sampling and usage pricing.

Usage samples are the largest raw table and carry dirt of every kind: null
structs, numbers as padded or exponent text, NaN, repeated deliveries and
out-of-order rows. Every step here is a projection or a keyed aggregation;
per-series numbering goes through day buckets so a hot series is numbered by
many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.draws import uniform
from hourwise.functions.numeric import clip, finite_or_zero, loose_number
from hourwise.operators.ranking import bucketed_row_number, range_bucket
from hourwise.plans.pricing import rates_column
from hourwise.session import checkpoint_root

# Usage fractions scale to a 64 vCPU, 256 GB machine; fractions are kept within [0.05, 1].
CPU_SCALE, MEMORY_SCALE = 64.0, 256.0
USAGE_FLOOR = 0.05
TRACE_CLOCK_START = "2023-01-01 00:00:00"
SAMPLE_SIZE = 500_000
SAMPLE_SEED = 42


def distinct_samples(usage: DataFrame) -> DataFrame:
    """One row per ``sample_id``; repeated deliveries are identical copies."""
    return usage.dropDuplicates(["sample_id"])


def has_nested_usage(usage: DataFrame) -> bool:
    """Whether any row carries the nested ``average_usage`` struct (one small aggregation)."""
    return bool(usage.agg(F.max(F.col("average_usage").isNotNull().cast("int"))).first()[0] or 0)


def usage_fraction(c: Column) -> Column:
    return F.greatest(clip(finite_or_zero(c), 0.0, 1.0), F.lit(USAGE_FLOOR))


def cleaned_usage(usage: DataFrame, nested: bool | None = None) -> DataFrame:
    """``sample_id, series_id, start_time, cpu_usage, memory_usage`` and ``end_time`` where given, one row per sample.

    CPU and memory come from ``average_usage`` when any row has it (a null struct or
    field gives 0), else from the text columns. Values are cleaned, kept within
    [0.05, 1] and scaled to vCPU and GB.
    """
    times = [c for c in ("start_time", "end_time") if c in usage.columns]
    rows = distinct_samples(usage.select("sample_id", "series_id", *times, "average_usage", "cpu_usage", "memory_usage"))
    if nested is None:
        nested = has_nested_usage(rows)
    if nested:
        cpu = F.coalesce(F.col("average_usage.cpus"), F.lit(0.0))
        mem = F.coalesce(F.col("average_usage.memory"), F.lit(0.0))
    else:
        cpu, mem = loose_number("cpu_usage"), loose_number("memory_usage")
    return rows.select("sample_id", "series_id", *times,
                       (usage_fraction(cpu) * F.lit(CPU_SCALE)).alias("cpu_usage"),
                       (usage_fraction(mem) * F.lit(MEMORY_SCALE)).alias("memory_usage"))


def usage_trace_ingest(usage: DataFrame, nested: bool | None = None) -> DataFrame:
    """``sample_id, series_id, start_time, hour_index, ts, cpu_usage, memory_usage`` and ``end_time``, cleaned.

    ``hour_index`` numbers each series' rows by ``start_time`` (ties by ``sample_id``) and ``ts`` puts them on an
    invented hourly clock from 2023-01-01.
    """
    rows = cleaned_usage(usage, nested)
    numbered = bucketed_row_number(rows, ["series_id"], F.date_trunc("day", "start_time"),
                                   ["start_time", "sample_id"], out="hour_index")
    numbered = numbered.withColumn("hour_index", F.col("hour_index") - 1)
    ts = F.timestamp_seconds(F.unix_seconds(F.lit(TRACE_CLOCK_START).cast("timestamp"))
                             + F.col("hour_index") * F.lit(3600))
    return numbered.select("sample_id", "series_id", "start_time", "hour_index", ts.alias("ts"),
                           "cpu_usage", "memory_usage", "end_time")


def hourly_usage(samples: DataFrame) -> DataFrame:
    """``series_id, ts, n_samples, cpu_usage, memory_usage, cpu_peak`` per series and clock hour with a sample.

    Samples without a series or a start time belong to no hour. Means are taken over decimals, so they do not
    depend on the order of rows.
    """
    def mean(name: str) -> Column:
        return (F.sum(F.col(name).cast("decimal(38,18)")).cast("double") / F.count("*")).alias(name)

    return (cleaned_usage(samples).where("series_id IS NOT NULL AND start_time IS NOT NULL")
            .groupBy("series_id", F.date_trunc("hour", "start_time").alias("ts"))
            .agg(F.count("*").alias("n_samples"), mean("cpu_usage"), mean("memory_usage"), F.max("cpu_usage").alias("cpu_peak")))


def nested_mean(c: Column, dtype: T.DataType) -> Column:
    """Recursive mean of means of a nested cell; null, empty, text and NaN leaves count as 0."""
    if isinstance(dtype, T.ArrayType):
        parts = F.transform(c, lambda x: nested_mean(x, dtype.elementType))
        total = F.aggregate(parts, F.lit(0.0), lambda acc, x: acc + x)
        return F.when(c.isNull() | (F.size(c) <= 0), F.lit(0.0)).otherwise(total / F.size(c))
    if isinstance(dtype, T.MapType):
        return nested_mean(F.map_values(c), T.ArrayType(dtype.valueType))
    if isinstance(dtype, T.StructType):
        if not dtype.fields:
            return F.lit(0.0)
        total = None
        for f in dtype.fields:
            part = nested_mean(c[f.name], f.dataType)
            total = part if total is None else total + part
        return F.when(c.isNull(), F.lit(0.0)).otherwise(total / F.lit(float(len(dtype.fields))))
    if isinstance(dtype, T.NumericType):
        return F.coalesce(F.nanvl(c.cast("double"), F.lit(0.0)), F.lit(0.0))
    return F.lit(0.0)


def sanitize_numeric(usage: DataFrame) -> DataFrame:
    rows = distinct_samples(usage)
    schema = {f.name: f.dataType for f in rows.schema.fields}
    return rows.select(
        "sample_id",
        loose_number("cpu_usage").alias("cpu_text_value"),
        loose_number("memory_usage").alias("memory_text_value"),
        finite_or_zero(nested_mean(F.col("cpu_usage_distribution"), schema["cpu_usage_distribution"]))
        .alias("dist_mean"),
        finite_or_zero(nested_mean(F.col("maximum_usage"), schema["maximum_usage"])).alias("max_usage_mean"))


def _candidate_threshold(k: int, n: int, widen: float) -> float:
    expected = k + widen * (6.0 * math.sqrt(k) + 100.0)
    return min(1.0, expected / n)


def trace_sample(usage: DataFrame, k: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """``pos, sample_id, series_id, start_time``: ``min(k, n)`` lines drawn uniformly, in input order.

    Each line (repeated deliveries included) gets a seeded hash draw of its place in the input, so nothing
    is shuffled to tell copies apart, and the ``k`` smallest draws are kept. A threshold on the draw first
    keeps a little over ``k`` candidates. These are checkpointed, and only they are ranked, through range
    buckets rather than in one sorted task. Input order is ``sample_id`` ascending.
    """
    lines = usage.select("sample_id", "series_id", "start_time").withColumn("_line", F.monotonically_increasing_id())
    n = usage.count()
    if n <= k:
        chosen = lines
    else:
        checkpoint_root(usage.sparkSession)
        drawn = lines.withColumn("_u", uniform(seed, "_line"))
        widen = 1.0
        while True:
            tau = _candidate_threshold(k, n, widen)
            cand = drawn.where(F.col("_u") < F.lit(tau)).checkpoint()
            if tau >= 1.0 or cand.count() >= k:
                break
            widen *= 2.0
        ranked = bucketed_row_number(cand, [], F.floor(F.col("_u") / F.lit(tau) * F.lit(1024)).cast("bigint"),
                                     ["_u", "_line"], out="_rank")
        chosen = ranked.where(F.col("_rank") <= k).drop("_rank", "_u")
    numbered = bucketed_row_number(chosen, [], range_bucket(chosen, "sample_id"), ["sample_id", "_line"], out="pos")
    return numbered.select("pos", "sample_id", "series_id", "start_time")


def usage_priced_cost(usage_rows: DataFrame, rates: dict) -> DataFrame:
    """Hourly vCPU-hours, GB-hours and cost per series and provider from cleaned usage rows.

    Usage is summed per series and hour first (provider-independent), then priced with
    each provider's rates, so the aggregation runs once for all providers.
    """
    dur = F.greatest(F.coalesce((F.unix_micros("end_time") - F.unix_micros("start_time")) / F.lit(3.6e9),
                                F.lit(0.0)), F.lit(0.0))
    hourly = (usage_rows.select("series_id", F.date_trunc("hour", "start_time").alias("ts"),
                                (F.col("cpu_usage") * dur).alias("v"), (F.col("memory_usage") * dur).alias("g"))
              .groupBy("series_id", "ts")
              .agg(F.sum(F.col("v").cast("decimal(38,18)")).cast("double").alias("vcpu_hours"),
                   F.sum(F.col("g").cast("decimal(38,18)")).cast("double").alias("gb_hours")))
    return (hourly.select("*", F.explode(rates_column(rates)).alias("r"))
            .select("series_id", F.col("r.provider").alias("provider"), "ts", "vcpu_hours", "gb_hours",
                    (F.col("vcpu_hours") * F.col("r.cpu_per_vcpu_hr") + F.col("gb_hours") * F.col("r.mem_per_gb_hr"))
                    .alias("cost")))


# DuckDB statements over the raw ``usage_samples`` table.
_NUM = "'^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$'"


def _loose_sql(col: str) -> str:
    v = f"CASE WHEN regexp_matches({col}, {_NUM}) THEN TRY_CAST(trim({col}) AS DOUBLE) END"
    return f"(CASE WHEN ({v}) IS NULL OR isnan({v}) OR isinf({v}) THEN 0.0 ELSE ({v}) END)"


def _fraction_sql(v: str) -> str:
    clean = f"(CASE WHEN ({v}) IS NULL OR isnan({v}) OR isinf({v}) THEN 0.0 ELSE ({v}) END)"
    return f"greatest(least(greatest({clean}, 0.0), 1.0), 0.05)"


_USAGE_ROWS_SQL = f"""
WITH d AS (SELECT * FROM usage_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1),
flag AS (SELECT bool_or(average_usage IS NOT NULL) AS nested FROM usage_samples),
v AS (
  SELECT d.sample_id, d.series_id, d.start_time, d.end_time,
         CASE WHEN flag.nested THEN coalesce(d.average_usage.cpus, 0.0) ELSE {_loose_sql('d.cpu_usage')} END AS c,
         CASE WHEN flag.nested THEN coalesce(d.average_usage.memory, 0.0) ELSE {_loose_sql('d.memory_usage')} END AS m
  FROM d, flag
)
SELECT sample_id, series_id, start_time, end_time,
       row_number() OVER (PARTITION BY series_id ORDER BY start_time, sample_id) - 1 AS hour_index,
       to_timestamp(1672531200 + (row_number() OVER (PARTITION BY series_id ORDER BY start_time, sample_id) - 1) * 3600)
         AS ts,
       {_fraction_sql('c')} * 64 AS cpu_usage, {_fraction_sql('m')} * 256 AS memory_usage
FROM v
"""


USAGE_TRACE_INGEST_SQL = (f"SELECT sample_id, series_id, start_time, hour_index, ts, cpu_usage, memory_usage "
                          f"FROM ({_USAGE_ROWS_SQL})")


def _nan0(x: str) -> str:
    return f"coalesce(CASE WHEN isnan({x}) THEN 0.0 ELSE {x} END, 0.0)"


def _finite0(x: str) -> str:
    return f"(CASE WHEN ({x}) IS NULL OR isnan({x}) OR isinf({x}) THEN 0.0 ELSE ({x}) END)"


SANITIZE_NUMERIC_SQL = f"""
WITH d AS (SELECT * FROM usage_samples QUALIFY row_number() OVER (PARTITION BY sample_id) = 1)
SELECT sample_id, {_loose_sql('cpu_usage')} AS cpu_text_value, {_loose_sql('memory_usage')} AS memory_text_value,
       {_finite0(f"CASE WHEN cpu_usage_distribution IS NULL OR len(cpu_usage_distribution) = 0 THEN 0.0 ELSE list_sum(list_transform(cpu_usage_distribution, lambda x: {_nan0('x')})) / len(cpu_usage_distribution) END")}
         AS dist_mean,
       {_finite0(f"CASE WHEN maximum_usage IS NULL THEN 0.0 ELSE ({_nan0('maximum_usage.cpus')} + {_nan0('maximum_usage.memory')}) / 2 END")}
         AS max_usage_mean
FROM d
"""

# With fewer lines than the sample size, the sample is the whole input in sample_id order.
TRACE_SAMPLE_SQL = """
SELECT row_number() OVER (ORDER BY sample_id) AS pos, sample_id, series_id, start_time FROM usage_samples
"""


def _usage_priced_cost_sql() -> str:
    from hourwise.plans.pricing import RATE_CARD_SQL
    return f"""
WITH u AS ({_USAGE_ROWS_SQL}), rc AS ({RATE_CARD_SQL}),
h AS (
  SELECT series_id, to_timestamp(floor(epoch(start_time) / 3600) * 3600) AS ts,
         CAST(sum(CAST(cpu_usage * greatest(coalesce((epoch_us(end_time) - epoch_us(start_time)) / 3.6e9, 0), 0)
                       AS DECIMAL(38,18))) AS DOUBLE) AS vcpu_hours,
         CAST(sum(CAST(memory_usage * greatest(coalesce((epoch_us(end_time) - epoch_us(start_time)) / 3.6e9, 0), 0)
                       AS DECIMAL(38,18))) AS DOUBLE) AS gb_hours
  FROM u GROUP BY ALL
)
SELECT h.series_id, rc.provider, h.ts, vcpu_hours, gb_hours,
       vcpu_hours * rc.cpu_per_vcpu_hr + gb_hours * rc.mem_per_gb_hr AS cost
FROM h, rc
"""


USAGE_PRICED_COST_SQL = _usage_priced_cost_sql()

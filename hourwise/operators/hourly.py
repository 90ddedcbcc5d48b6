"""Latest-version selection and dense hourly roll-ups.

Both are plain aggregations, so Spark combines rows map-side before the
shuffle. A hot series only concentrates work per (series, hour) group, which
the partial aggregation collapses to one row per task before the exchange.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """Keep one row per ``key``: the one with the highest ``version_col``.

    Rows equal in key and version are identical copies, so any of them may win.
    ``max_by`` is a declarative aggregate and runs partially before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.max_by(F.struct(*cols), F.col(version_col)).alias("_row"))
            .select(key, *[F.col("_row")[c].alias(c) for c in cols]))


def dense_hourly_sum(df: DataFrame, keys: Sequence[str], hour_col: str, value_col: str,
                     span_hours: int, out_col: str = "cost") -> DataFrame:
    """Sum ``value_col`` per key and hour on a dense spine of ``span_hours`` hours.

    Every key present in ``df`` gets all hours ``0 .. span_hours - 1``; hours without
    rows sum to 0. The hours with rows are gathered per key, and the others are added as the
    key's rows are laid out. So no task has to hold the spines of many keys at once.
    Sums are taken as DECIMAL(38,18), so they do not depend on row order.
    """
    keys = list(keys)
    value = F.coalesce(F.col(value_col).cast("decimal(38,18)"), F.lit(0).cast("decimal(38,18)"))
    sums = (df.select(*keys, F.col(hour_col).cast("bigint").alias("hour"), value.alias("_v"))
            .groupBy(*keys, "hour").agg(F.sum("_v").cast("double").alias(out_col)))
    found = sums.groupBy(*keys).agg(F.collect_list(F.struct("hour", out_col)).alias("_found"))
    empty = F.array_except(F.sequence(F.lit(0).cast("bigint"), F.lit(span_hours - 1).cast("bigint")), F.col("_found.hour"))
    zeros = F.transform(empty, lambda hour: F.struct(hour.alias("hour"), F.lit(0.0).alias(out_col)))
    return found.select(*keys, F.inline(F.concat("_found", zeros)))

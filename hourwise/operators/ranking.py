"""Row numbering of large groups without sorting a whole group in one task.

``row_number()`` over a window sorts each partition key in a single task, so a
key holding a third of the rows makes one task do a third of the work. Here
rows are first cut into buckets that follow the sort order (a day of a
timestamp, a range of ids); each bucket is numbered on its own and shifted by
the number of rows in the buckets before it. Only the small table of bucket
counts is ordered per key.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bucketed_row_number(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column | str],
                        out: str = "row_no") -> DataFrame:
    """Adds ``out`` = 1-based position of each row within ``keys`` in ``order``.

    ``bucket`` must not decrease along ``order``: every row of a lower bucket comes
    before every row of a higher one.
    """
    keys = list(keys)
    df = df.withColumn("_bkt", bucket)
    counts = df.groupBy(*keys, "_bkt").agg(F.count("*").alias("_cnt"))
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy("_bkt") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bkt", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*keys, "_bkt").orderBy(*order)
    numbered = df.withColumn("_pos", F.row_number().over(inner))
    return (numbered.join(offsets, [*keys, "_bkt"])
            .withColumn(out, (F.col("_off") + F.col("_pos")).cast("bigint"))
            .drop("_bkt", "_off", "_pos"))


def range_bucket(df: DataFrame, col: str, target_buckets: int = 1024) -> Column:
    """A bucket of equal-width ranges of a numeric column, about ``target_buckets`` of them.

    The column's minimum and maximum are read with one small aggregation.
    """
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return F.lit(0).cast("bigint")
    width = max(1, (int(hi) - int(lo) + 1) // target_buckets + 1)
    return F.floor((F.col(col) - F.lit(int(lo))) / F.lit(width)).cast("bigint")

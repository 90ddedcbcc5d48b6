"""Per-series window operators over an ordered key.

All windows are partitioned by the series keys. On the dense hourly series a
partition holds one series' span (a bounded number of rows), whatever the raw
data volume, so a hot series does not make a hot task here.
"""

from __future__ import annotations

import math
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED_PRECEDING = Window.unboundedPreceding
UNBOUNDED_FOLLOWING = Window.unboundedFollowing


def ordered(keys: Sequence[str], order: str):
    return Window.partitionBy(*keys).orderBy(order)


def trailing(keys: Sequence[str], order: str, width: int):
    """The ``width`` rows before the current one, the current row excluded."""
    return ordered(keys, order).rowsBetween(-width, -1)


def whole(keys: Sequence[str]):
    return Window.partitionBy(*keys)


def lag_columns(value: str, keys: Sequence[str], order: str, lags: Iterable[int],
                name: str = "lag_cost_{k}h") -> dict:
    w = ordered(keys, order)
    return {name.format(k=k): F.lag(value, k).over(w) for k in lags}


def rolling_columns(value: str, keys: Sequence[str], order: str, widths: Iterable[int]) -> dict:
    """Mean, sample std (0 for fewer than two values), min and max of the previous rows, as sliding frames.

    Spark re-evaluates a sliding frame over all its rows for every row, so the cost
    grows with the width; :func:`with_rolling_stats` computes the same values in
    constant work per row and is what the feature jobs use.
    """
    out = {}
    for w in widths:
        frame = trailing(keys, order, w)
        out[f"roll_mean_{w}h"] = F.avg(value).over(frame)
        out[f"roll_std_{w}h"] = F.coalesce(F.stddev_samp(value).over(frame), F.lit(0.0))
        out[f"roll_min_{w}h"] = F.min(value).over(frame)
        out[f"roll_max_{w}h"] = F.max(value).over(frame)
    return out


def _merge_moments(a, b):
    """Pairwise merge of (count, mean, M2) moments (Chan, Golub and LeVeque); empty sides are skipped."""
    na, ma, qa = a
    nb, mb, qb = b
    n = na + nb
    d = mb - ma
    safe = F.when(n > 0, n).otherwise(F.lit(1.0))
    mean = F.when(na == 0, mb).when(nb == 0, ma).otherwise(ma + d * nb / safe)
    m2 = F.when(na == 0, qb).when(nb == 0, qa).otherwise(qa + qb + d * d * na * nb / safe)
    return n, mean, m2


def with_rolling_stats(df: DataFrame, value: str, keys: Sequence[str], order: str,
                       widths: Sequence[int]) -> DataFrame:
    """Adds ``roll_{mean,std,min,max}_{w}h`` over the ``w`` previous rows in O(log w) work per row.

    Doubling: level ``k`` holds, for each row, the count, mean and sum of squared
    deviations (and the min and max) of the last ``2^k`` rows, built from level
    ``k - 1`` and its lag by ``2^(k-1)``. A window of ``w`` rows is the merge of the
    blocks of ``w``'s binary decomposition, combined with the stable pairwise update
    formula, so no large sums are subtracted. Min and max use two overlapping blocks.
    Nulls are skipped, as in the equivalent frames (see :func:`rolling_columns`).
    """
    w_ord = ordered(keys, order)
    levels = max(1, max(int(math.floor(math.log2(w))) for w in widths))
    v = F.col(value)
    df = df.withColumns({"_n0": F.when(v.isNull(), 0.0).otherwise(1.0), "_m0": F.coalesce(v, F.lit(0.0)),
                         "_q0": F.lit(0.0), "_lo0": v, "_hi0": v})
    for k in range(1, levels + 1):
        step = 1 << (k - 1)

        def older(c):
            return F.lag(f"_{c}{k - 1}", step).over(w_ord)
        a = (F.coalesce(older("n"), F.lit(0.0)), F.coalesce(older("m"), F.lit(0.0)), F.coalesce(older("q"), F.lit(0.0)))
        b = (F.col(f"_n{k - 1}"), F.col(f"_m{k - 1}"), F.col(f"_q{k - 1}"))
        df = df.withColumns({"_an": a[0], "_am": a[1], "_aq": a[2],
                             f"_lo{k}": F.least(F.col(f"_lo{k - 1}"), older("lo")),
                             f"_hi{k}": F.greatest(F.col(f"_hi{k - 1}"), older("hi"))})
        n, m, q = _merge_moments((F.col("_an"), F.col("_am"), F.col("_aq")), b)
        df = df.withColumns({f"_n{k}": n, f"_m{k}": m, f"_q{k}": q}).drop("_an", "_am", "_aq")
    zero = F.lit(0.0)
    plans = {}
    lagged = {}
    for w in widths:
        blocks, offset = [], 1
        for k in range(levels, -1, -1):
            if w & (1 << k):
                blocks.append((k, offset))
                offset += 1 << k
        plans[w] = blocks
        for i, (k, off) in enumerate(blocks):
            for c in ("n", "m", "q"):
                lagged[f"_b{w}_{i}{c}"] = F.coalesce(F.lag(f"_{c}{k}", off).over(w_ord), zero)
    df = df.withColumns(lagged)
    temp = list(lagged)
    # Merge the blocks one projection at a time, so no expression repeats its inputs.
    for w, blocks in plans.items():
        acc = tuple(F.col(f"_b{w}_0{c}") for c in ("n", "m", "q"))
        for i in range(1, len(blocks)):
            n, m, q = _merge_moments(acc, tuple(F.col(f"_b{w}_{i}{c}") for c in ("n", "m", "q")))
            names = [f"_acc{w}_{i}{c}" for c in ("n", "m", "q")]
            df = df.withColumns(dict(zip(names, (n, m, q))))
            temp += names
            acc = tuple(F.col(x) for x in names)
        plans[w] = acc
    cols = {}
    for w in widths:
        n, m, q = plans[w]
        cols[f"roll_mean_{w}h"] = F.when(n > 0, m)
        cols[f"roll_std_{w}h"] = F.when(n > 1, F.sqrt(F.greatest(q / (n - F.lit(1.0)), zero))).otherwise(zero)
        k = int(math.floor(math.log2(w)))
        far = w - (1 << k) + 1
        cols[f"roll_min_{w}h"] = F.least(F.lag(f"_lo{k}", 1).over(w_ord), F.lag(f"_lo{k}", far).over(w_ord))
        cols[f"roll_max_{w}h"] = F.greatest(F.lag(f"_hi{k}", 1).over(w_ord), F.lag(f"_hi{k}", far).over(w_ord))
    df = df.withColumns(cols)
    return df.drop(*temp, *[f"_{c}{k}" for c in ("n", "m", "q", "lo", "hi") for k in range(levels + 1)])


def _block_size(ratios: Sequence[float], cap: int = 256) -> int:
    """Largest block whose negative powers ``r**-B`` stay far from overflow."""
    size = cap
    for r in ratios:
        a = abs(r)
        if 0.0 < a < 1.0:
            size = min(size, max(1, int(600.0 / -math.log(a))))
    return size


def linear_recurrences(df: DataFrame, keys: Sequence[str], order: str,
                       specs: Sequence[tuple[Column, float, str]]) -> DataFrame:
    """Adds ``y[t] = r * y[t-1] + u[t]`` (with ``y[-1] = 0``) for each ``(u, r, name)`` spec.

    Spark has no recursive window, so this is a blocked prefix scan: rows are cut into
    blocks of B rows. Inside a block ``y = r^j * sum_{k<=j} u_k r^-k`` is a running sum;
    each block's end value is folded over the earlier blocks with ``aggregate`` to give
    the carry into the next block, ``y += r^(j+1) * carry``. Every earlier row counts;
    nothing is truncated. Work per row is one running sum plus a fold over the
    block ends, which number span / B.
    """
    ratios = [float(r) for _, r, _ in specs]
    if any(r == 0.0 for r in ratios):
        raise ValueError("ratio 0 needs no recurrence")
    size = _block_size(ratios)
    w = ordered(keys, order)
    df = (df.withColumn("_t", F.row_number().over(w) - 1)
          .withColumn("_blk", F.floor(F.col("_t") / F.lit(size)))
          .withColumn("_j", F.col("_t") % F.lit(size)))
    in_block = Window.partitionBy(*keys, "_blk").orderBy(order).rowsBetween(UNBOUNDED_PRECEDING, 0)
    locals_ = {}
    for i, (u, r, _) in enumerate(specs):
        scaled = u * F.pow(F.lit(r), -F.col("_j"))
        locals_[f"_loc{i}"] = F.pow(F.lit(r), F.col("_j")) * F.sum(scaled).over(in_block)
    df = df.withColumns(locals_)
    earlier_blocks = Window.partitionBy(*keys).orderBy("_blk").rangeBetween(UNBOUNDED_PRECEDING, -1)
    is_end = F.col("_j") == F.lit(size - 1)
    outs = {}
    for i, (_, r, name) in enumerate(specs):
        ends = F.array_sort(F.collect_list(F.when(is_end, F.struct(F.col("_blk"), F.col(f"_loc{i}").alias("v"))))
                            .over(earlier_blocks))
        big_r = F.lit(r ** size)
        carry = F.aggregate(ends, F.lit(0.0), lambda acc, x: acc * big_r + x["v"])
        outs[name] = F.col(f"_loc{i}") + F.pow(F.lit(r), F.col("_j") + 1) * carry
    df = df.withColumns(outs)
    return df.drop("_t", "_blk", "_j", *locals_.keys())


def ewma_columns_frame(df: DataFrame, value: str, keys: Sequence[str], order: str,
                       spans: Sequence[int], name: str = "ewma_{s}h") -> DataFrame:
    """EWMA of previous values: ``e[1] = c[0]``, ``e[t] = a c[t-1] + (1-a) e[t-1]``, ``a = 2/(s+1)``.

    The current row is excluded and ``e[0]`` is null.
    """
    df = df.withColumn("_first", F.row_number().over(ordered(keys, order)) == 1)
    specs = []
    for s in spans:
        a = 2.0 / (s + 1.0)
        u = F.when(F.col("_first"), F.col(value)).otherwise(F.lit(a) * F.col(value))
        specs.append((u, 1.0 - a, f"_y{s}"))
    df = linear_recurrences(df, keys, order, specs)
    w = ordered(keys, order)
    df = df.withColumns({name.format(s=s): F.lag(f"_y{s}", 1).over(w) for s in spans})
    return df.drop("_first", *[f"_y{s}" for s in spans])


def fill_forward_backward(cols: Iterable[str], keys: Sequence[str], order: str) -> dict:
    """Nulls take the nearest earlier non-null value, then the nearest later one.

    After the forward fill only leading nulls remain, and the nearest later value of
    a leading null is the first non-null value of the partition. That value comes
    from one whole-partition frame, evaluated once per partition, instead of a
    frame running to the partition end, which would be re-evaluated for every row.
    """
    fwd = ordered(keys, order).rowsBetween(UNBOUNDED_PRECEDING, 0)
    everything = ordered(keys, order).rowsBetween(UNBOUNDED_PRECEDING, UNBOUNDED_FOLLOWING)
    return {c: F.coalesce(F.last(c, ignorenulls=True).over(fwd), F.first(c, ignorenulls=True).over(everything))
            for c in cols}

"""Calendar parts, cyclical encodings and the seasonal load factor of an hour.

The session clock must be UTC (see :func:`hourwise.session.prepare_session`).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourwise.functions.numeric import clip, col_

TWO_PI = 2.0 * math.pi

# Diurnal profile in log space: (weight, centre hour, width) of three Gaussian bumps.
DIURNAL_BUMPS = ((0.35, 14.0, 3.5), (0.15, 9.0, 2.0), (-0.25, 4.0, 2.5))
# Weekly profile in log space: weekdays (Monday = 0 .. Friday = 4) and weekend.
WEEKDAY_LOG, WEEKEND_LOG = 0.05, -0.55
# Monthly growth of the load, restarting each January.
MONTHLY_GROWTH = 1.008
# Proxies: CPU is 32 vCPU x load factor within [3.2, 64]; memory 128 GB x lf within [12.8, 256].
CPU_PROXY = (32.0, 3.2, 64.0)
MEMORY_PROXY = (128.0, 12.8, 256.0)


def hour_of_day(ts) -> Column:
    return F.hour(col_(ts))


def day_of_week(ts) -> Column:
    """Monday = 0 .. Sunday = 6."""
    return F.weekday(col_(ts))


def month_of(ts) -> Column:
    return F.month(col_(ts))


def cyclical(value: Column, period: float):
    angle = F.lit(TWO_PI) * value / F.lit(period)
    return F.sin(angle), F.cos(angle)


def diurnal_log(hour: Column) -> Column:
    out = None
    for weight, centre, width in DIURNAL_BUMPS:
        z = (hour.cast("double") - F.lit(centre)) / F.lit(width)
        term = F.lit(weight) * F.exp(F.lit(-0.5) * z * z)
        out = term if out is None else out + term
    return out


def weekly_log(dow: Column) -> Column:
    return F.when(dow <= 4, F.lit(WEEKDAY_LOG)).otherwise(F.lit(WEEKEND_LOG))


def trend_log(month: Column) -> Column:
    return (month.cast("double") - F.lit(1.0)) * F.lit(math.log(MONTHLY_GROWTH))


def load_factor(ts) -> Column:
    ts = col_(ts)
    return F.exp(diurnal_log(hour_of_day(ts)) + weekly_log(day_of_week(ts)) + trend_log(month_of(ts)))


def cpu_proxy(lf: Column) -> Column:
    scale, lo, hi = CPU_PROXY
    return clip(lf * F.lit(scale), lo, hi)


def memory_proxy(lf: Column) -> Column:
    scale, lo, hi = MEMORY_PROXY
    return clip(lf * F.lit(scale), lo, hi)


def calendar_columns(ts="ts", with_parts: bool = True) -> dict:
    """Calendar parts and sine/cosine encodings of ``ts`` as named columns."""
    ts = col_(ts)
    h, d, m = hour_of_day(ts), day_of_week(ts), month_of(ts)
    hs, hc = cyclical(h, 24.0)
    ds, dc = cyclical(d, 7.0)
    ms, mc = cyclical(m, 12.0)
    out = {}
    if with_parts:
        out.update(hour_of_day=h, day_of_week=d, month=m)
    out.update(hour_sin=hs, hour_cos=hc, dow_sin=ds, dow_cos=dc, month_sin=ms, month_cos=mc,
               hour_x_dow=hs * ds)
    return out


def is_weekend(ts) -> Column:
    return day_of_week(ts) >= 5


def hours_between(ts, origin: str) -> Column:
    """Whole hours from the instant ``origin`` (ISO text, UTC) to ``ts``, rounded down."""
    micros = F.unix_micros(col_(ts)) - F.unix_micros(F.lit(origin).cast("timestamp"))
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")


def hour_to_ts(hour, origin: str) -> Column:
    """The instant ``origin + hour`` hours."""
    return F.timestamp_seconds(F.unix_seconds(F.lit(origin).cast("timestamp")) + col_(hour) * F.lit(3600))

"""Column helpers for numbers: cleaning, clamping, rounding and text parsing.

All helpers return Spark Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True for a number that is neither null, NaN nor infinite."""
    c = col_(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_zero(c) -> Column:
    """Null, NaN and +-infinity become 0.0; other values are kept."""
    c = col_(c)
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def clip(c, lo: float, hi: float) -> Column:
    """``min(max(c, lo), hi)``; a null stays null."""
    c = col_(c)
    return F.when(c.isNull(), F.lit(None)).otherwise(F.least(F.greatest(c, F.lit(lo)), F.lit(hi)))


def unit_clip(c, scale: float) -> Column:
    """The decision-state normaliser ``min(max(c / scale, 0), 1)``."""
    return clip(col_(c) / F.lit(scale), 0.0, 1.0)


def round_half_away(c, digits: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(col_(c), digits)


def exact_sum(c) -> Column:
    """A sum that does not depend on row order: add as DECIMAL(38,18), return a double."""
    return F.sum(col_(c).cast("decimal(38,18)")).cast("double")


_JSON_WS = "[ \\t\\n\\r]*"
JSON_INTEGER_PATTERN = f"^{_JSON_WS}-?(0|[1-9][0-9]*){_JSON_WS}$"
DECIMAL_NUMBER_PATTERN = "^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$"


def json_integer(text) -> Column:
    """The value of JSON text that is an integer; ``true`` is 1 and ``false`` 0; else null."""
    t = col_(text)
    trimmed = F.trim(t)
    return (F.when(t.rlike(JSON_INTEGER_PATTERN), trimmed.try_cast("bigint"))
            .when(trimmed == "true", F.lit(1).cast("bigint"))
            .when(trimmed == "false", F.lit(0).cast("bigint")))


def decimal_number(text) -> Column:
    """Text in decimal or exponent form as a double; anything else gives null."""
    t = col_(text)
    return F.when(t.rlike(DECIMAL_NUMBER_PATTERN), F.trim(t).try_cast("double"))


def loose_number(text) -> Column:
    """Number text with surrounding white space; unparsable, null, NaN and infinity give 0."""
    return finite_or_zero(decimal_number(text))

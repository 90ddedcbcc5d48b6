"""Reading JSON objects from text that may be damaged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def whole_object(text: Column, fields: str) -> Column:
    """The named top-level fields of a text that is one complete JSON object; null for any other text.

    A parser alone stops at the end of the first value, so it would take text with something behind the object. The
    object is therefore read inside an outer one, whose last field is found only if nothing stands between.
    """
    outer = F.concat(F.lit('{"object":'), text, F.lit(',"complete":true}'))
    read = F.from_json(outer, f"object struct<{fields}>, complete boolean", _STRICT)
    return F.when(read["complete"], read["object"])

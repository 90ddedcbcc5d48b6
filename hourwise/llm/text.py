"""Expressions and small helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.session import prepare_session, work_dir

#: Characters between words: space and the ASCII controls from tab to carriage return.
GAP = r"[\x20\x09-\x0D]+"
GAP_CHARS = "\x20\x09\x0a\x0b\x0c\x0d"


def _ready(spark: SparkSession) -> None:
    """Ship the package to the workers and keep Arrow batches small, since texts can be long."""
    prepare_session(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def documents(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """One of the text tables of a data folder."""
    _ready(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that no later job computes it again."""
    _ready(df.sparkSession)
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, also where the body uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text; a null text has none. Splitting at one plain character needs no regular expression."""
    spaced = F.coalesce(text, F.lit(""))
    for gap in GAP_CHARS[1:]:
        spaced = F.replace(spaced, F.lit(gap), F.lit(" "))
    return F.array_remove(F.split(spaced, " "), "")


def shingles(word_list: Column, size: int = 5) -> Column:
    """A 64-bit hash of every window of ``size`` words, in text order.

    A shorter text gives one hash of all its words, an empty one gives none.
    """
    def windows(w: Column) -> Column:
        n = F.size(w)
        columns = [F.slice(w, F.lit(i + 1), F.greatest(n - (size - 1), F.lit(0))) for i in range(size)]
        return (F.when(n >= size, F.transform(F.arrays_zip(*columns), lambda g: F.xxhash64(g)))
                .when(n > 0, F.array(F.xxhash64(w)))
                .otherwise(F.array().cast("array<bigint>")))

    return let(word_list, windows)


def row_key(*columns: str) -> Column:
    """A 64-bit key of a row; equal rows share it. Nulls and empty texts give different keys."""
    return F.xxhash64(*[F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")) for c in columns])

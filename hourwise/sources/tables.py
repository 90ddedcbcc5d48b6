"""Readers for the raw tables, always with a declared schema."""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hourwise.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table from ``data_dir`` with its declared schema."""
    return spark.read.schema(schemas.BY_NAME[name]).parquet(table_path(data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but a table that is missing or has a damaged file counts as empty.

    Price catalogs are optional inputs: without them the rate card falls back to
    default rates. A catalog is used whole or not at all.
    """
    try:
        spark.read.option("mergeSchema", "true").parquet(table_path(data_dir, name))  # reads every file's footer
        return read_table(spark, data_dir, name)
    except (PySparkException, Py4JJavaError):
        return spark.createDataFrame([], schemas.BY_NAME[name])


def read_written(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """A table that an earlier run may have written; empty if there is none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)

"""Reading the input tables of one data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import path_exists


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def read_table_or_empty(spark: SparkSession, base: str, name: str, schema: str) -> DataFrame:
    """Table ``name``, or an empty one of ``schema`` where the folder has none yet."""
    if path_exists(spark, table_path(base, name)):
        return read_table(spark, base, name)
    return spark.createDataFrame([], schema)

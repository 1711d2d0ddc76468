"""Intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from trendlens.session import new_run_folder


def saved(df: DataFrame, label: str, **options: int) -> DataFrame:
    """``df`` written once to a fresh shared folder and read back: later steps neither
    repeat the work nor depend on executors that may be lost. ``options`` go to the writer."""
    path = new_run_folder(df.sparkSession, label)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

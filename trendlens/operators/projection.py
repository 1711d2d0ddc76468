"""Selecting column families of wide feature tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column(name: str) -> Column:
    """A top-level column by its exact name, even when the name contains dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_containing(df: DataFrame, text: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """The ``keep`` columns plus every column whose name contains ``text``."""
    names = [*keep, *[c for c in df.columns if text in c and c not in keep]]
    return df.select(*[column(c) for c in names])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]

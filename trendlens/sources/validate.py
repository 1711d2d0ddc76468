"""Required-column checks that run on schemas only, before any row is read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRENDING_REQUIRED = ("channelTitle", "trending_date", "categoryId", "likes", "comment_count",
                     "view_count")
"""Columns of the trending feed every feature job reads."""

CATEGORY_DOC_REQUIRED = ("items.id", "items.snippet.title")
"""Fields of a category document: the id and title of each listed item."""


class MissingColumnsError(ValueError):
    """Raised before reading rows when an input lacks required columns."""


def _has_path(dtype: T.DataType, path: list[str]) -> bool:
    if not path:
        return True
    while isinstance(dtype, T.ArrayType):
        dtype = dtype.elementType
    if not isinstance(dtype, T.StructType):
        return False
    for field in dtype.fields:
        if field.name == path[0]:
            return _has_path(field.dataType, path[1:])
    return False


def column_present(schema: T.StructType, dotted: str) -> bool:
    """True when the (possibly nested, through arrays) column exists with exactly this name."""
    return _has_path(schema, dotted.split("."))


def missing_columns(schema: T.StructType, required: tuple[str, ...]) -> list[str]:
    return [c for c in required if not column_present(schema, c)]


def require_columns(df: DataFrame, required: tuple[str, ...], source: str) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column it lacks."""
    missing = missing_columns(df.schema, required)
    if missing:
        raise MissingColumnsError(f"{source} lacks required columns: {', '.join(missing)}")
    return df


def required_columns_report(spark: SparkSession, schemas: dict[str, T.StructType],
                            required: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per required column: ``source, column, present``. Only schemas are read."""
    rows = [(source, col, column_present(schemas[source], col))
            for source, cols in required.items() for col in cols]
    return spark.createDataFrame(rows, "source string, column string, present boolean")

"""Log and min-max scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions.numeric import log_plus_one


def log_scale_expr(col: Column) -> Column:
    """ln(x + 1) of one column."""
    return log_plus_one(col)


def log_scale(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each column ``c`` by ``log_c = ln(c + 1)``, in place in the column order."""
    targets = set(columns)
    out = []
    for c in df.columns:
        if c in targets:
            out.append(log_plus_one(F.col(c)).alias(f"log_{c}"))
        else:
            out.append(F.col(c))
    return df.select(*out)


def minmax_expr(col: Column, lo: float, hi: float) -> Column:
    """``(x - lo) / (hi - lo)``, or ``x - lo`` for a constant training column; not clipped,
    so values outside the training range fall below 0 or above 1."""
    x = col.cast("double")
    if hi == lo:
        return x - F.lit(lo)
    return (x - F.lit(lo)) / F.lit(hi - lo)


def unscaled_expr(col: Column, lo: float, hi: float) -> Column:
    """The value that :func:`minmax_expr` scaled with the same bounds."""
    return col * F.lit(1.0 if hi == lo else hi - lo) + F.lit(lo)

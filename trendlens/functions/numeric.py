"""Numeric expressions with IEEE semantics where the features need them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")
NAN = float("nan")


def is_finite(col: Column) -> Column:
    """True for a value that is neither null, NaN nor an infinity."""
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(POS_INF))


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as doubles, with IEEE results for a zero denominator:
    +Infinity or -Infinity for a non-zero numerator and NaN for 0/0.

    Spark's ANSI division raises and ``try_divide`` returns null; the imputation rules
    must tell an infinite ratio from an undefined one, so both are spelled out here.
    """
    num = numerator.cast("double")
    den = denominator.cast("double")
    return (F.when(den == 0,
                   F.when(num > 0, F.lit(POS_INF))
                   .when(num < 0, F.lit(NEG_INF))
                   .otherwise(F.lit(NAN)))
            .otherwise(F.try_divide(num, den)))


def log_plus_one(col: Column) -> Column:
    """ln(x + 1)."""
    return F.log1p(col.cast("double"))


def to_decimal_and_back(col: Column, precision: int = 38, scale: int = 18) -> tuple[Column, Column]:
    """Fixed-point storage form of a double (halves rounded away from zero) and the double
    read back from it."""
    stored = col.cast(f"decimal({precision},{scale})")
    return stored, stored.cast("double")


def format_whole(col: Column) -> Column:
    """Whole number with ',' between groups of three digits and no decimal point.

    Exact halves go to the even neighbour, as Python's ``f"{x:,.0f}"`` does.
    """
    return F.format_number(F.bround(col.cast("double"), 0), 0)

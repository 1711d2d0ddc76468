"""Text expressions for one-hot column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def indicator_name(value: Column, column: str = "category") -> Column:
    """One-hot column name of a value: ``<column>_`` plus the value up to its first
    underscore, with every space removed. 'News & Politics' gives category_News&Politics."""
    head = F.substring_index(value, "_", 1)
    return F.concat(F.lit(f"{column}_"), F.replace(head, F.lit(" "), F.lit("")))


def indicator_name_py(value: str, column: str = "category") -> str:
    """The same rule as :func:`indicator_name`, for names built on the driver."""
    return f"{column}_" + value.split("_")[0].replace(" ", "")

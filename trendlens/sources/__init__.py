"""Readers and writers for the raw inputs and published tables."""

from trendlens.sources.tables import read_table
from trendlens.sources.validate import MissingColumnsError, required_columns_report, require_columns
from trendlens.sources.categories import category_dimension
from trendlens.sources.trending import load_trending, parsed_trending_dates, write_loaded_trending

__all__ = [
    "MissingColumnsError", "category_dimension", "load_trending", "parsed_trending_dates",
    "read_table", "require_columns", "required_columns_report", "write_loaded_trending",
]

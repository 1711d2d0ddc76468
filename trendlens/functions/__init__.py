"""Column expressions shared by the jobs; all are built-in Spark SQL functions."""

from trendlens.functions.numeric import (format_whole, ieee_divide, is_finite, log_plus_one,
                                          to_decimal_and_back)
from trendlens.functions.time import (calendar_columns, day_number, parse_utc_timestamp)
from trendlens.functions.text import indicator_name
from trendlens.functions.payload import amount_map_summary

__all__ = [
    "amount_map_summary", "calendar_columns", "day_number", "format_whole", "ieee_divide",
    "indicator_name", "is_finite", "log_plus_one", "parse_utc_timestamp", "to_decimal_and_back",
]

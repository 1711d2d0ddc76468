"""Timestamp parsing and UTC calendar arithmetic that does not depend on the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z"
"""Accepted timestamp text: exactly YYYY-MM-DDTHH:MM:SSZ."""

_ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(text: Column | str) -> Column:
    """UTC instant named by ``YYYY-MM-DDTHH:MM:SSZ`` text with a real date and time.

    Any other text (other layouts, impossible dates, surrounding spaces, null) gives null
    instead of failing the job. The trailing ``Z`` is parsed as an offset, so the session
    time zone plays no part.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(ISO_UTC_PATTERN),
                  F.try_to_timestamp(col, F.lit(_ISO_UTC_FORMAT)))


def day_number(ts: Column | str) -> Column:
    """Whole UTC days since 1970-01-01 (the ``unix_date`` of the UTC day), as an int."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(day_number(ts))


def calendar_parts(ts: Column | str) -> dict[str, Column]:
    """``is_weekday`` (1 for Monday to Friday), ``year`` and ``month`` of the UTC date."""
    d = utc_date(ts)
    return {
        "is_weekday": F.when(F.weekday(d) <= 4, F.lit(1)).otherwise(F.lit(0)).cast("int"),
        "year": F.year(d).cast("int"),
        "month": F.month(d).cast("int"),
    }


def calendar_columns(ts: Column | str) -> list[Column]:
    """The calendar parts as aliased columns."""
    return [col.alias(name) for name, col in calendar_parts(ts).items()]


def minus_days(ts: Column, days: int) -> Column:
    """An instant ``days`` exact 24-hour spans earlier."""
    return ts - F.make_dt_interval(F.lit(days))

"""Display formatters for the dashboard values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_count(c: Column) -> Column:
    """Integer with comma thousands separators: 1234567 -> ``1,234,567``."""
    return F.format_number(c, 0)


def format_dollars(c: Column) -> Column:
    """``$`` and whole dollars, rounded half to even, with comma separators."""
    return F.concat(F.lit("$"), F.format_number(F.bround(c, 0), 0))


def format_percent(c: Column) -> Column:
    """The stored value as its shortest decimal text followed by ``%``; null stays null."""
    return F.concat(c.cast("double").cast("string"), F.lit("%"))


def one_decimal(c: Column) -> Column:
    """Round half to even to one decimal."""
    return F.bround(c, 1)


def sync_date(c: Column) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd``, whatever the session zone."""
    return F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd")


def short_name(c: Column, width: int = 35) -> Column:
    """The first ``width`` characters followed by ``...``, always."""
    return F.concat(F.substring(c, 1, width), F.lit("..."))


def join_indicators(*labels: Column) -> Column:
    """Labels that fired (non-null), joined by `` | ``; empty text when none."""
    return F.concat_ws(" | ", *labels)

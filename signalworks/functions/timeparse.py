"""Parsing of delivered time stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def compact_hour_stamp(col: Column) -> Column:
    """Parse ``yyyyMMddHH`` stamps; null unless ten digits forming a real date and an hour 00-23."""
    return F.when(col.rlike("^[0-9]{10}$"), F.try_to_timestamp(col, F.lit("yyyyMMddHH")))


def hours_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in hours, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def weekday_monday0(col: Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(col)

"""Calendar attributes of a date column (all native expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_attributes(day: Column) -> list[Column]:
    """The nine calendar attributes of the date dimension, in table order after the date.

    Weekdays count from 1 = Sunday to 7 = Saturday; the week number is the ISO week.
    """
    dow = F.dayofweek(day)
    return [
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.weekofyear(day).alias("week_of_year"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def months_between_calendar(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")

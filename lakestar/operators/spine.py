"""Date spines: one row per day of a half-open range, generated in parallel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def day_count(start: dt.date | str, end: dt.date | str) -> int:
    """Number of days in ``[start, end)``; this is also the spine's exact row count."""
    return max(0, (_as_date(end) - _as_date(start)).days)


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Column ``date_day``: every date from ``start`` (included) to ``end`` (excluded)."""
    first = _as_date(start)
    return spark.range(day_count(first, end)).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date_day")
    )

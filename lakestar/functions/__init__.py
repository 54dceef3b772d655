"""Column expressions used across the warehouse."""

from lakestar.functions.casts import (
    parse_as,
    parse_decimal,
    parse_double,
    parse_int,
    parse_leading_date,
    parse_timestamp,
)
from lakestar.functions.dates import calendar_attributes, months_between_calendar
from lakestar.functions.geo import haversine_km
from lakestar.functions.keys import NULL_KEY_MARKER, surrogate_key

__all__ = [
    "NULL_KEY_MARKER",
    "calendar_attributes",
    "haversine_km",
    "months_between_calendar",
    "parse_as",
    "parse_decimal",
    "parse_double",
    "parse_int",
    "parse_leading_date",
    "parse_timestamp",
    "surrogate_key",
]

"""Strict text-to-type parsing for landed feeds.

Feeds land every column as text.  These expressions type them without failing the job on
junk: anything that is not a well-formed value becomes NULL, and callers count those NULLs.
All of them are native Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain integer: optional sign, digits only ('4.5', '1e3', 'five' and ' 7' are rejected).
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# A plain decimal with a dot separator ('58.90', '0', '-1.00'; not '1,50', 'abc' or '1e3').
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A number with a dot and an exponent if need be; not 'NaN', '1.5d', '0x1p3' or '12,5'.
PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Leading calendar date, alone or followed by a space and anything (typically a time).
LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})( .*)?\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Integer value of plain integer text, else NULL (also NULL on int overflow)."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_INTEGER), c.try_cast("int"))


def parse_decimal(c: Column | str, precision: int = 12, scale: int = 2) -> Column:
    """Decimal value of plain dot-separated decimal text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast(f"decimal({precision},{scale})"))


def parse_double(c: Column | str) -> Column:
    """Nearest double to numeric text, else NULL (also NULL beyond the range of a double)."""
    c = _col(c)
    value = c.try_cast("double")
    return F.when(c.rlike(PLAIN_NUMBER) & (F.abs(value) < float("inf")), value)


def parse_timestamp(c: Column | str, fmt: str = TIMESTAMP_FORMAT) -> Column:
    """Timestamp of text in ``fmt`` read in the session zone (UTC); impossible dates give NULL."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def parse_leading_date(c: Column | str) -> Column:
    """Date of text that starts with a valid ``yyyy-MM-dd`` date, alone or before a space."""
    day = F.regexp_extract(_col(c), LEADING_DATE, 1)
    return F.try_to_date(day, DATE_FORMAT)


# Parsers by target type name, as written in table specifications.
PARSERS = {
    "int": parse_int,
    "double": parse_double,
    "decimal(12,2)": parse_decimal,
    "timestamp": parse_timestamp,
}


def parse_as(c: Column | str, type_name: str) -> Column:
    """Parse text column ``c`` into ``type_name`` (one of :data:`PARSERS`)."""
    return PARSERS[type_name](c)

"""Hashed surrogate keys.

A dimension's surrogate key is the lower-case hex MD5 of its natural key columns rendered as
text and joined by '-'.  NULL parts are replaced by a fixed marker first, so a NULL natural
key still gets a stable key.  Because the key only depends on the natural key, it is stable
across full rebuilds and can be recomputed anywhere without a lookup table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text hashed in place of a NULL key part; fixed so keys match existing warehouse tables.
NULL_KEY_MARKER = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex of the columns as text, '-'-joined, with NULL parts replaced by the marker."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_MARKER))
        for c in cols
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))

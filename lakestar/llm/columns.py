"""Room for an operator's own columns beside those of any table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def number_columns(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with columns named c0, c1 and so on, and the new name of each.

    No column of an operator can clash with these, and names with dots or spaces need no
    quotes.  ``toDF(*df.columns)`` gives the old names back.
    """
    names = [f"c{i}" for i in range(len(df.columns))]
    return df.toDF(*names), dict(zip(df.columns, names, strict=True))

"""Choosing one surviving row per key.

Two forms, both safe when one key holds a large share of the rows:

* :func:`first_per_key` -- a ranking window filtered to rank 1.  Catalyst turns the filter into
  a ``WindowGroupLimit`` that already keeps one row per key inside every map task, before the
  shuffle, so a hot key ships one row per task instead of all of its rows.
* :func:`max_row_per_key` -- the greatest row under a lexicographic order of columns, computed
  as ``max(struct(...))`` with partial aggregation on the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row of each key group under ``order_by`` (NULL keys form one group).

    ``order_by`` must be a total order within a key for the survivor to be deterministic.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each key group, with their 1-based unique rank."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(F.col(rank_col) <= n)


def max_row_per_key(df: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """The row of each key that is greatest by ``order`` compared left to right, NULL lowest.

    ``order`` holds columns or expressions; every other column follows in table order as a
    final tie-break, so the survivor is unique.  The aggregate is associative and idempotent:
    re-applying it to its own output or to any split of the input gives the same rows, which
    makes it a safe merge for upserts.
    """
    rest = [c for c in df.columns if c != key]
    ranked = [
        (F.col(o) if isinstance(o, str) else o).alias(f"__o{i}") for i, o in enumerate(order)
    ]
    packed = F.struct(*ranked, *[F.col(c) for c in rest])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("__best"))
        .select(*[F.col(c) if c == key else F.col(f"__best.{c}").alias(c) for c in df.columns])
    )

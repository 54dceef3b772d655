"""Joins and running sums that stay spread over tasks when one key holds much of a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A key is hot if it stands on more than one row in so many; no more keys than this can be.
HOT = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; null keys equal each other.

    ``groups`` has one row for each combination of ``keys`` that occurs, and tells in ``size`` on how
    many of the ``rows`` it stands.  The few hot groups are sent to every task, so their rows stay
    where they are; only the others are shuffled.
    """
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    named = groups.withColumnsRenamed({key: f"_group_{key}" for key in keys})
    same = reduce(Column.__and__, [F.col(key).eqNullSafe(F.col(f"_group_{key}")) for key in keys])
    is_hot = F.col(size) * HOT > F.lit(total)
    hot, others = F.broadcast(named.where(is_hot)), named.where(~is_hot)
    extra = [f"_group_{key}" for key in keys]
    return rows.join(hot, same).drop(*extra).union(
        rows.join(hot.select(*extra), same, "left_anti").join(others, same).drop(*extra)
    )


def add_running_sums(rows: DataFrame, group: str, part: Column, order: list[Column], sums: dict[str, Column]) -> DataFrame:
    """``rows`` with sums over the rows of their group up to and with each.

    ``part`` cuts the order of a group into stretches: rows are ordered by it first, then by
    ``order``.  Each stretch is summed on its own and starts from the totals of those before it, so
    no task sorts a whole group.
    """
    cut = rows.withColumn("_part", part)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    totals = cut.groupBy(group, "_part").agg(*[F.sum(value).alias(f"_{name}") for name, value in sums.items()])
    starts = totals.select(group, "_part", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in sums])
    summed = cut.withColumns({name: F.sum(value).over(within) for name, value in sums.items()}).join(starts, [group, "_part"])
    return summed.withColumns({name: F.col(name) + F.col(f"_{name}") for name in sums}).drop("_part", *[f"_{name}" for name in sums])

"""Lookup joins for star schemas.

A lookup is a left outer equi-join: every input row survives, unmatched rows get NULLs, and a
row repeats once per matching lookup row.  Keys are compared exactly; NULL never matches.

Broadcasting is explicit only for lookups whose size is bounded by parameters (a calendar of
N days is N rows).  Any other lookup is left to the planner: adaptive execution measures the
lookup side after its shuffle and turns the join into a broadcast only when the measured size
is below ``spark.sql.adaptive.autoBroadcastJoinThreshold``; beyond it the sort-merge join
stays, with skewed partitions split by the adaptive skew-join rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def lookup(
    df: DataFrame,
    table: DataFrame,
    left_key: Column | str,
    right_key: str,
    columns: Sequence[tuple[str, str]],
    how: str = "left",
) -> DataFrame:
    """Add ``columns`` (pairs of lookup column, output name) from ``table`` to ``df``.

    The lookup side is projected to the key and requested columns before the join, so only
    those columns are read and shuffled.  Rows whose key is NULL can never match; in a
    sort-merge join they would all hash to one partition, so they carry a salt (a hash of the
    first two other columns) as a second join key that no lookup row has.  Matching rows use
    salt 0 on both sides, which leaves the result unchanged.  The salt is deterministic, so
    filters on ``df`` still reach its scan.
    """
    key_alias = f"__lk_{right_key}"
    salt_alias = f"__lk_salt_{right_key}"
    right = table.select(
        F.col(right_key).alias(key_alias),
        # Derived from the key rather than a literal, so the optimizer keeps it as a join key.
        F.when(F.col(right_key).isNull(), F.lit(-1)).otherwise(F.lit(0)).alias(salt_alias),
        *[F.col(src).alias(dst) for src, dst in columns],
    )
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    others = [c for c in df.columns if c != left_key][:2]
    spread = F.pmod(F.xxhash64(*others), F.lit(100_000)).cast("int") + 1 if others else F.lit(1)
    salted = df.withColumn("__lk_salt", F.when(lk.isNull(), spread).otherwise(F.lit(0)))
    cond = (lk == F.col(key_alias)) & (F.col("__lk_salt") == F.col(salt_alias))
    return salted.join(right, cond, how).drop(key_alias, salt_alias, "__lk_salt")

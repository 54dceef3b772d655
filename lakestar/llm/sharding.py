"""Stable shards by jump consistent hashing.

A row's shard depends on its key and the number of shards alone, so no table of ranges or
rings is kept, and when a shard is added only the rows that it takes over move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.columns import number_columns

#: Parts of a shard that are numbered on their own.
SLOT_PARTS = 1024
#: Columns that take the place of any of the same name.
ADDED = ("shard", "grown_shard", "slot")


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key; all keys jump at once until they pass the last."""
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), dtype=np.int64)
    ahead = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        ahead[moving] = ((shard[moving] + 1) * (float(1 << 31) / chance)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type; null is a key like others."""

    @F.pandas_udf("int")
    def jumped(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump(hashed.to_numpy(), shards))

    return jumped(F.xxhash64(key))


def assign_shards(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``.

    Slots number a shard's rows from 0 without gaps.  They follow a hash of the key, so no task
    orders a whole shard: rows are numbered within parts of it, and each part starts where the
    counts of those before it end.  Rows with one key share a shard and have different slots.
    """
    rows, name = number_columns(df)
    kept = [c for c in df.columns if c not in ADDED]
    by = F.col(name[key])
    part = F.pmod(F.xxhash64(F.lit("slot"), by), F.lit(SLOT_PARTS)).alias("part")
    placed = rows.select("*", shard_of(by, shards).alias("shard"), shard_of(by, shards + 1).alias("grown_shard"), part)
    sizes = rows.select(shard_of(by, shards).alias("shard"), part).groupBy("shard", "part").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy(by)) - 1
    # At most shards x SLOT_PARTS rows, whatever the size of the table.
    numbered = placed.withColumn("within", within).join(F.broadcast(starts), ["shard", "part"])
    slot = (F.col("start") + F.col("within")).alias("slot")
    return numbered.select(*[name[c] for c in kept], "shard", "grown_shard", slot).toDF(*kept, *ADDED)


def write_shards(df: DataFrame, key: str, shards: int, path: str) -> None:
    """Write the rows of ``df`` to one Parquet folder for each shard (``shard=0`` and so on)."""
    df.withColumn("shard", shard_of(F.col(key), shards)).write.partitionBy("shard").parquet(path)

"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

All of them aggregate partially on the map side and merge small fixed-size states, so a hot
group never gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^14 buckets, about 0.8% relative standard error; small sets are held as
# exact hash lists inside the sketch, so counts below a few hundred come out exact.
DEFAULT_HLL_LG_K = 14


def approx_distinct(c: Column | str, lg_k: int = DEFAULT_HLL_LG_K) -> Column:
    """Estimated number of distinct non-NULL values of ``c`` (mergeable HLL sketch)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def heavy_hitters(df: DataFrame, column: str, min_share: float, candidate_share: float) -> DataFrame:
    """Values of ``column`` holding at least ``min_share`` of the rows, with their row counts.

    Candidates come from a frequent-items summary whose size is bounded by
    ``1 / candidate_share`` (``candidate_share <= min_share``), so it may over-report but never
    misses a value above ``min_share``.  The bounded candidate list is then broadcast and the
    candidates are counted exactly in one filtered aggregation; values below ``min_share`` are
    discarded.  NULL is never reported.
    """
    if not 0 < candidate_share <= min_share:
        raise ValueError("candidate_share must lie in (0, min_share]")
    base = df.select(column)
    total = base.agg(F.count(F.lit(1))).scalar()
    summary = base.filter(F.col(column).isNotNull()).freqItems([column], support=candidate_share)
    candidates = summary.select(F.explode(F.col(f"{column}_freqItems")).alias("__candidate"))
    counted = (
        base.join(F.broadcast(candidates), F.col(column) == F.col("__candidate"), "left_semi")
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.filter(F.col("n") >= F.lit(min_share) * total)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Per group: row count and approximate quantiles (``q<i>`` columns) of ``value``.

    Each returned quantile is an input value whose rank is within ``1 / accuracy`` of the
    requested rank (Greenwald-Khanna summaries, merged across tasks).
    """
    pct = F.percentile_approx(value, list(quantiles), accuracy)
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), pct.alias("__q"))
        .select(*keys, "n", *[F.col("__q")[i].alias(f"q{i}") for i in range(len(quantiles))])
    )

"""Measures over a star: aggregate a fact by dimension attributes, combine facts of different
grain (drill-across).

* :func:`aggregate_over` joins a fact to the dimensions it needs (left joins on the surrogate
  key, so facts with unknown keys group under NULL) and aggregates measures by any of the
  attributes brought in.  Additive measures are summed; others (instalments, scores) are
  averaged by the caller's choice of aggregate.
* :func:`drill_across` combines per-fact summaries that share grouping keys.  Each summary is
  aggregated on its own first, so no fact row ever meets another fact's rows; the summaries
  are stacked and merged by a final grouping, in which NULL keys match NULL keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import lookup


@dataclass(frozen=True)
class DimensionJoin:
    """A dimension reached from a fact: fact column, dimension key and attributes to bring."""

    dimension: DataFrame
    fact_key: str
    dimension_key: str
    attributes: tuple[str, ...]


def aggregate_over(
    fact: DataFrame,
    dimensions: Sequence[DimensionJoin],
    group_by: Sequence[str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Aggregate ``measures`` (output name -> aggregate) of ``fact`` by ``group_by``."""
    joined = fact
    for d in dimensions:
        joined = lookup(joined, d.dimension, d.fact_key, d.dimension_key, [(a, a) for a in d.attributes])
    return joined.groupBy(*group_by).agg(*[agg.alias(name) for name, agg in measures.items()])


def drill_across(
    summaries: Sequence[DataFrame], keys: Sequence[str], counts: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries holding one row per ``keys`` each into one row per key combination.

    Every non-key column comes from exactly one summary; a key combination missing from a
    summary leaves its columns NULL, except ``counts``, which read 0.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), summaries)
    values = [c for c in stacked.columns if c not in keys]
    merged = stacked.groupBy(*keys).agg(*[F.max(c).alias(c) for c in values])
    return merged.select(
        *keys,
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in counts else F.col(c)
            for c in values
        ],
    )

"""Declarative data tests.

Each test returns its violations, so an empty result passes.  The failure count of a test is
the number of violation rows.  NULL handling follows the usual warehouse conventions: NULL
passes ``unique``, ``accepted_values`` and ``relationships`` and fails only ``not_null``;
in a composite grain NULL parts group together.

:func:`run_tests` evaluates a whole suite with few passes: all ``not_null`` and
``accepted_values`` tests on one table share one aggregation, and the per-column tests that
need their own grouping (``unique``, ``unique_combination``, ``relationships``) are computed
as small aggregates and unioned, so the suite is a single Spark job.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
UNIQUE_COMBINATION = "unique_combination"


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in more than one row, with ``n`` rows each."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_accepted_values(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Distinct non-NULL values outside ``values`` (exact match), with ``n`` rows each."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationships(
    df: DataFrame, column: str, parent: DataFrame, parent_column: str
) -> DataFrame:
    """Rows whose non-NULL ``column`` equals no ``parent_column`` value of ``parent``."""
    parents = parent.select(F.col(parent_column).alias("__parent_key")).filter(
        F.col("__parent_key").isNotNull()
    )
    return df.filter(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Combinations of ``columns`` (NULLs grouping together) in more than one row."""
    return (
        df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    )


@dataclass(frozen=True)
class DataTest:
    """One declared test on a model's column(s)."""

    model: str
    test_name: str
    columns: tuple[str, ...]
    values: tuple = ()
    to: str | None = None
    field_name: str | None = None

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def _failure_count(test: DataTest, tables: Mapping[str, DataFrame]) -> DataFrame:
    """A one-row frame with ``failures`` for a test that needs its own grouping."""
    df = tables[test.model]
    if test.test_name == UNIQUE:
        bad = check_unique(df, test.columns[0])
    elif test.test_name == UNIQUE_COMBINATION:
        bad = check_unique_combination(df, list(test.columns))
    elif test.test_name == RELATIONSHIPS:
        bad = check_relationships(df.select(test.columns[0]), test.columns[0], tables[test.to], test.field_name)
    else:
        raise ValueError(test.test_name)
    return bad.agg(F.count(F.lit(1)).alias("failures"))


def run_tests(tables: Mapping[str, DataFrame], tests: Sequence[DataTest]) -> DataFrame:
    """One row per test: model, test_name, column_name, failures, status ('pass'/'fail')."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[DataTest]] = {}
    for t in tests:
        if t.test_name in (NOT_NULL, ACCEPTED_VALUES):
            by_model.setdefault(t.model, []).append(t)
        else:
            parts.append(
                _failure_count(t, tables).select(
                    F.lit(t.model).alias("model"),
                    F.lit(t.test_name).alias("test_name"),
                    F.lit(t.column_name).alias("column_name"),
                    F.col("failures"),
                )
            )
    for model, model_tests in by_model.items():
        aggs = []
        for i, t in enumerate(model_tests):
            c = F.col(t.columns[0])
            if t.test_name == NOT_NULL:
                aggs.append(F.count_if(c.isNull()).alias(f"t{i}"))
            else:
                outside = c.isNotNull() & ~c.isin(list(t.values))
                aggs.append(F.count_distinct(F.when(outside, c)).alias(f"t{i}"))
        counts = tables[model].agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(model).alias("model"),
                        F.lit(t.test_name).alias("test_name"),
                        F.lit(t.column_name).alias("column_name"),
                        F.col(f"t{i}").cast("bigint").alias("failures"),
                    )
                    for i, t in enumerate(model_tests)
                ]
            )
        )
        parts.append(counts.select(rows.alias("r")).select("r.*"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.withColumn(
        "status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    )

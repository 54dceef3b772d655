"""Named row rules: drop or warn, with failure counts.

A rule is a name, a boolean predicate and an action.  Only a TRUE predicate passes: a NULL
result fails, so ``zip BETWEEN 0 AND 99999`` drops a NULL zip.  Drop rules filter rows; warn
rules only count.  Counting is done with native aggregates, either as observed metrics on
the filtered frame (batch and stream alike) or as a one-pass report.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

DROP = "drop"
WARN = "warn"


@dataclass(frozen=True)
class Rule:
    """A named predicate over one row and what to do when it is not TRUE."""

    name: str
    predicate: Column
    action: str = DROP

    def passes(self) -> Column:
        """TRUE exactly when the predicate is TRUE (NULL counts as failure)."""
        return F.coalesce(self.predicate, F.lit(False))

    def fails(self) -> Column:
        return ~self.passes()


def drop_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == DROP]


def all_drop_rules_pass(rules: Sequence[Rule]) -> Column:
    """Conjunction of every drop rule's pass condition (TRUE when there are none)."""
    conds = [r.passes() for r in drop_rules(rules)]
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def rule_metrics(rules: Sequence[Rule]) -> list[Column]:
    """Aggregates counting input rows and the failures of each rule."""
    return [F.count(F.lit(1)).alias("input_rows")] + [
        F.count_if(r.fails()).alias(r.name) for r in rules
    ]


def warn_rules(rules: Sequence[Rule]) -> list[Rule]:
    return [r for r in rules if r.action == WARN]


def apply_rules(
    df: DataFrame, rules: Sequence[Rule], metrics_name: str | tuple[Observation, Observation] | None = None
) -> DataFrame:
    """Keep rows passing every drop rule.

    With ``metrics_name`` each run (a batch action or a stream micro-batch) reports, without
    a second pass over the data:

    * under ``metrics_name``: input rows and the failures of every rule, before the filter;
    * under ``<metrics_name>_kept``: kept rows and, for each warn rule, kept rows failing it.

    Two observations in place of the name receive these counts of a batch action directly.
    """
    before, after = (metrics_name, f"{metrics_name}_kept") if isinstance(metrics_name, str) else metrics_name or (None, None)
    if metrics_name:
        df = df.observe(before, *rule_metrics(rules))
    kept = df.filter(all_drop_rules_pass(rules)) if drop_rules(rules) else df
    if metrics_name:
        kept = kept.observe(
            after,
            F.count(F.lit(1)).alias("kept_rows"),
            *[F.count_if(r.fails()).alias(r.name) for r in warn_rules(rules)],
        )
    return kept


def rule_report(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """One row per rule: table, rule, action and the number of input rows failing it.

    All counts come from a single aggregation pass over ``df``.
    """
    counts = df.agg(*[F.count_if(r.fails()).alias(f"r{i}") for i, r in enumerate(rules)])
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(table).alias("silver_table"),
                    F.lit(r.name).alias("rule"),
                    F.lit(r.action).alias("action"),
                    F.col(f"r{i}").alias("failed"),
                )
                for i, r in enumerate(rules)
            ]
        )
    )
    return counts.select(stacked.alias("x")).select("x.*")

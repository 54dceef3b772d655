"""Plan shape of every batch job: no Python evaluation, no Cartesian product, no nested-loop
join, no window or exchange that gathers all rows into one partition."""

from __future__ import annotations

import inspect

import pytest

from lakestar.plans import jobs

# Jobs that write tables as a side effect are planned elsewhere; their reads are covered here.
WRITING = {"gold_rebuild", "check_gold_suite", "snap_dim_customers"}
JOB_NAMES = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in WRITING
)
FORBIDDEN = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "MapInPandas",
)


def single_partition_exchanges_without_partial_aggregate(plan: str) -> list[str]:
    """Exchanges to one partition whose child is not a partial aggregate (one row per task)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = next((x for x in lines[i + 1 :] if x.strip()), "")
            if "partial_" not in child:
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", JOB_NAMES)
def test_plan_has_no_forbidden_operator(spark, tiny_folder, name):
    df = getattr(jobs, name)(spark, tiny_folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"
    assert not single_partition_exchanges_without_partial_aggregate(plan), name


def test_scans_read_only_needed_columns(spark, tiny_folder):
    plan = jobs.monthly_category_revenue(spark, tiny_folder)._jdf.queryExecution().executedPlan().toString()
    item_scans = [line for line in plan.splitlines() if "bronze_order_items.parquet" in line]
    assert item_scans
    for line in item_scans:
        schema = line.split("ReadSchema:", 1)[1]
        assert "shipping_limit_date" not in schema and "landed_file" not in schema
    geo_scans = [line for line in plan.splitlines() if "bronze_geolocation.parquet" in line]
    assert not geo_scans

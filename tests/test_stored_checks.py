"""Data tests kept up from new rows against the same tests over whole tables."""

from __future__ import annotations

from lakestar.operators.checks import (
    ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, UNIQUE_COMBINATION, DataTest, run_tests,
)
from lakestar.operators.stored_checks import StoredChecks
from lakestar.plans import jobs, quality
from lakestar.plans.silver import SILVER_GRAINS, silver_from_folder
from lakestar.session import new_work_dir

TESTS = [
    DataTest("sales", UNIQUE, ("id",)),
    DataTest("sales", NOT_NULL, ("id",)),
    DataTest("sales", UNIQUE_COMBINATION, ("id", "shop")),
    DataTest("sales", ACCEPTED_VALUES, ("shop",), values=("a", "b")),
    DataTest("sales", RELATIONSHIPS, ("shop",), to="shops", field_name="name"),
]


def _failures(results) -> list[tuple]:
    return sorted(tuple(r) for r in results.collect())


def test_additions_equal_tests_of_whole_tables(spark):
    sale, shop = "id int, shop string", "name string"
    steps = [
        {"sales": [(1, "a"), (2, "c"), (None, None), (None, None)], "shops": [("a",)]},
        {"sales": [(1, "b"), (2, "c"), (3, None)], "shops": []},
        {"sales": [], "shops": [("c",), (None,)]},
    ]
    checks = StoredChecks(spark, new_work_dir(spark, "checks"), TESTS, buckets=64)
    assert {r.failures for r in checks.results().collect()} == {0}
    whole = {"sales": [], "shops": []}
    for i, step in enumerate(steps):
        new = {name: spark.createDataFrame(rows, sale if name == "sales" else shop) for name, rows in step.items()}
        assert checks.add(f"step {i}", new)
        assert checks.add(f"step {i}", new) == set()
        for name, rows in step.items():
            whole[name] += rows
        tables = {"sales": spark.createDataFrame(whole["sales"], sale), "shops": spark.createDataFrame(whole["shops"], shop)}
        assert _failures(checks.results()) == _failures(run_tests(tables, TESTS))


def test_other_buckets_are_not_read(spark):
    checks = StoredChecks(spark, new_work_dir(spark, "checks"), TESTS[:1], buckets=8)
    checks.add("all", {"sales": spark.range(1000).selectExpr("int(id) id", "'a' shop")})
    read, plain = [], checks._read
    checks._read = lambda folders: plain([read.append(f) or f for f in folders])
    assert len(checks.add("one", {"sales": spark.createDataFrame([(7, "a")], "id int, shop string")})) == 1
    assert len(set(read)) == 2  # the bucket before and after
    assert checks.results().first().failures == 1


def test_rows_can_be_taken_back(spark):
    rows = "id int, shop string, change int"
    checks = StoredChecks(spark, new_work_dir(spark, "checks"), TESTS)
    checks.add("came", {"sales": spark.createDataFrame([(1, "x", 2), (None, "a", 1)], rows)}, change="change")
    assert [r.failures for r in checks.results().collect()] == [1, 1, 1, 1, 3]
    checks.add("went", {"sales": spark.createDataFrame([(1, "x", -2), (None, "a", -1)], rows)}, change="change")
    assert [r.failures for r in checks.results().collect()] == [0] * 5


def test_silver_rows_tested_as_they_land(spark, odd_folder):
    silver = silver_from_folder(spark, odd_folder)
    whole = run_tests({table: silver.table(table) for table in SILVER_GRAINS}, quality.silver_tests())
    found = _failures(jobs.check_new_silver_rows(spark, odd_folder))
    assert found == _failures(whole) and any(r[-1] == "fail" for r in found)

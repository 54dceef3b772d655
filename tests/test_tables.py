"""Versioned tables and write-once folders never overwrite what is already there."""

from __future__ import annotations

import os
import tempfile

from lakestar.sources.tables import VersionedTable, write_once


def test_versions_grow_and_latest_skips_incomplete(spark):
    root = tempfile.mkdtemp(prefix="lakestar-tables-test-")
    table = VersionedTable(spark, root)
    assert table.latest() is None
    table.commit(spark.createDataFrame([(1,)], "x int"))
    table.commit(spark.createDataFrame([(2,)], "x int"))
    os.makedirs(os.path.join(root, "v=000003"))  # an attempt that never completed
    assert table.versions() == [1, 2]
    assert [r.x for r in table.latest().collect()] == [2]
    table.commit(spark.createDataFrame([(4,)], "x int"))
    assert table.versions() == [1, 2, 4]
    assert [r.x for r in table.read(1).collect()] == [1]


def test_write_once_keeps_the_first_write(spark):
    root = tempfile.mkdtemp(prefix="lakestar-tables-test-")
    target = f"{root}/batch_id=0"
    assert write_once(spark.createDataFrame([(1,)], "x int"), target, f"{root}/_attempts")
    assert not write_once(spark.createDataFrame([(9,)], "x int"), target, f"{root}/_attempts")
    assert [r.x for r in spark.read.parquet(target).collect()] == [1]
    assert [r.x for r in spark.read.parquet(root).collect()] == [1]

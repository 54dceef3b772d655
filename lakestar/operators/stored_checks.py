"""Data tests of growing tables that read new rows only.

Every declared data test can be answered from how often each key occurs: whether it repeats, is
NULL, lies outside a list or has no parent.  :class:`StoredChecks` keeps these counts between runs, in
hash buckets, together with the failures found in each bucket.  A run counts the keys of the new rows,
adds them to the buckets they fall into and tests those buckets again, along with the buckets of child
keys whose parents changed.  All other buckets keep their failures and are not read.

Rows that a table has lost can be taken back by a column of signed changes.

A run ends by storing one new version of the list of buckets.  One that stops before leaves unused
folders and nothing else, and can be repeated; so can one that ended, which then changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.operators.checks import ACCEPTED_VALUES, NOT_NULL, RELATIONSHIPS, UNIQUE, UNIQUE_COMBINATION, DataTest
from lakestar.session import cut_lineage
from lakestar.sources.tables import VersionedTable

COUNTS_SCHEMA = "keys string, bucket int, key array<string>, n bigint"
STATE_SCHEMA = "run string, keys string, bucket int, folder string, failures array<bigint>"
RESULT_SCHEMA = "model string, test_name string, column_name string, failures bigint, status string"

Bucket = tuple[str, int]


def _keys_name(model: str, columns: Iterable[str]) -> str:
    return ".".join([model, *columns])


def _failures(test: DataTest) -> Column:
    """What a key that occurs ``n`` times adds to the failures of ``test`` (but for relationships)."""
    n, value = F.col("n"), F.col("key")[0]
    if test.test_name == NOT_NULL:
        return F.when(value.isNull(), n)
    if test.test_name == UNIQUE:
        return F.when(value.isNotNull() & (n > 1), 1)
    if test.test_name == UNIQUE_COMBINATION:
        return F.when(n > 1, 1)
    if test.test_name == ACCEPTED_VALUES:
        return F.when(value.isNotNull() & ~value.isin([F.lit(v).cast("string") for v in test.values]), 1)
    raise ValueError(test.test_name)


class StoredChecks:
    """Results of ``tests``, kept below ``root`` and brought up to date by each :meth:`add`.

    ``tests`` and ``buckets`` (for each tested column or combination) must stay the same for a
    ``root``.  More buckets let small additions read less, and make more files.
    """

    def __init__(self, spark: SparkSession, root: str, tests: Sequence[DataTest], buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tests = list(tests)
        self.buckets = buckets
        self._state = VersionedTable(spark, f"{self.root}/state")
        self._columns = {_keys_name(t.model, t.columns): (t.model, t.columns) for t in self.tests}
        for t in self.tests:
            if t.test_name == RELATIONSHIPS:
                self._columns[_keys_name(t.to, [t.field_name])] = (t.to, (t.field_name,))

    def _count(self, new_rows: Mapping[str, DataFrame], change: str | None) -> DataFrame:
        """How often each key occurs in ``new_rows``."""
        found = [self.spark.createDataFrame([], "keys string, key array<string>, n bigint")]
        for model, rows in new_rows.items():
            keys = [
                F.struct(F.lit(name).alias("keys"), F.array(*[F.col(c).cast("string") for c in columns]).alias("key"))
                for name, (table, columns) in self._columns.items() if table == model
            ]
            if keys:
                n = F.col(change) if change else F.lit(1)
                found.append(rows.select(F.inline(F.array(*keys)), n.cast("bigint").alias("n")))
        counts = reduce(DataFrame.unionByName, found).groupBy("keys", "key").agg(F.sum("n").alias("n"))
        return counts.select("keys", F.pmod(F.xxhash64("key"), F.lit(self.buckets)).cast("int").alias("bucket"), "key", "n")

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = sorted(folders)
        if not paths:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        return self.spark.read.schema(COUNTS_SCHEMA).parquet(*paths)

    def _test(self, stale: set[Bucket], folders: Mapping[Bucket, str]) -> dict[Bucket, list[int]]:
        """Failures of every test in the ``stale`` buckets."""
        counts = self._read(folders[b] for b in stale).where("n > 0")
        failures = []
        for i, test in enumerate(self.tests):
            name = _keys_name(test.model, test.columns)
            if test.test_name == RELATIONSHIPS:
                tested = {bucket for keys, bucket in stale if keys == name}
                parent = _keys_name(test.to, [test.field_name])
                parents = self._read(folders[parent, b] for b in tested if (parent, b) in folders).where("n > 0")
                children = counts.where((F.col("keys") == name) & F.col("key")[0].isNotNull())
                found = children.join(parents.select("key"), "key", "left_anti").select("keys", "bucket", F.col("n").alias("failures"))
            else:
                found = counts.where(F.col("keys") == name).select("keys", "bucket", _failures(test).alias("failures"))
            failures.append(found.withColumn("test", F.lit(i)))
        out = {bucket: [0] * len(self.tests) for bucket in stale}
        sums = reduce(DataFrame.unionByName, failures).groupBy("keys", "bucket", "test").agg(F.sum("failures").alias("failures"))
        for r in sums.where("failures > 0").collect():
            out[r.keys, r.bucket][r.test] = r.failures
        return out

    def add(self, run: str, new_rows: Mapping[str, DataFrame], change: str | None = None) -> set[Bucket]:
        """Take in the rows that tables gained, by table name; returns the buckets tested again.

        ``run`` names the addition: repeating the last one adds nothing.  ``change`` is a column that
        says how many copies of a row came (or, below zero, went); without it each row counts once.
        """
        stored = self._state.latest()
        state = [] if stored is None else stored.collect()
        if any(r.run == run for r in state):
            return set()
        folders = {(r.keys, r.bucket): r.folder for r in state}
        failures = {(r.keys, r.bucket): r.failures for r in state}

        part = F.concat_ws("-", F.sha2("keys", 256), "bucket")
        added = cut_lineage(self._count(new_rows, change))
        touched = {(r.keys, r.bucket): r.part for r in added.select("keys", "bucket", part.alias("part")).distinct().collect()}
        if not touched:
            return set()
        before = self._read(folders[b] for b in touched if b in folders)
        merged = before.unionByName(added).groupBy("keys", "bucket", "key").agg(F.sum("n").alias("n"))
        target = f"{self.root}/counts/{uuid.uuid4().hex}"
        # Rebalancing keeps a bucket's files few and still shares a large bucket among tasks.
        merged.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(target)
        folders |= {bucket: f"{target}/part={name}" for bucket, name in touched.items()}

        stale = set(touched)
        for test in self.tests:
            if test.test_name == RELATIONSHIPS:
                child, parent = _keys_name(test.model, test.columns), _keys_name(test.to, [test.field_name])
                stale |= {(child, b) for keys, b in touched if keys == parent and (child, b) in folders}
        failures |= self._test(stale, folders)
        rows = [(run, *bucket, folder, failures[bucket]) for bucket, folder in folders.items()]
        self._state.commit(self.spark.createDataFrame(rows, STATE_SCHEMA).coalesce(1))
        return stale

    def results(self) -> DataFrame:
        """One row per test: model, test_name, column_name, failures, status ('pass'/'fail')."""
        stored = self._state.latest()
        found = [] if stored is None else [r.failures for r in stored.select("failures").collect()]
        totals = [sum(counts) for counts in zip(*found)] or [0] * len(self.tests)
        return self.spark.createDataFrame(
            [(t.model, t.test_name, t.column_name, n, "fail" if n else "pass") for t, n in zip(self.tests, totals)], RESULT_SCHEMA
        )

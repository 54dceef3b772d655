"""Late files, failed first batches, junk numbers, stored tables and city merges; all rows are made up."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from lakestar.functions.casts import parse_decimal, parse_double, parse_int
from lakestar.operators.joins import lookup
from lakestar.plans import cities, gold, jobs
from lakestar.streaming.ingest import FeedIngest


def _land(folder, name: str, lines: list[str], days_ago: float) -> None:
    path = folder / name
    path.write_text("\n".join(lines) + "\n")
    then = time.time() - days_ago * 86_400
    os.utime(path, (then, then))


def _ingest(spark, tmp_path) -> FeedIngest:
    return FeedIngest(spark, "orders_dataset", str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "state"))


def test_file_older_than_the_last_one_is_read(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    _land(tmp_path / "landing", "orders_dataset_2.csv", ["order_id", "new"], days_ago=0)
    assert _ingest(spark, tmp_path).run().rows_added == 1
    _land(tmp_path / "landing", "orders_dataset_1.csv", ["order_id", "late"], days_ago=30)
    assert _ingest(spark, tmp_path).run().rows_added == 1
    assert {r.order_id for r in _ingest(spark, tmp_path).table().collect()} == {"new", "late"}


def test_restart_after_a_failed_first_batch(spark, tmp_path, monkeypatch):
    (tmp_path / "landing").mkdir()
    _land(tmp_path / "landing", "orders_dataset_1.csv", ["order_id", "a", "b"], days_ago=1)

    def fail(self, batch, batch_id):
        raise OSError("disk full")

    with monkeypatch.context() as patch:
        patch.setattr(FeedIngest, "_process", fail)
        with pytest.raises(Exception, match="disk full"):
            _ingest(spark, tmp_path).run()
    assert _ingest(spark, tmp_path).run().rows_added == 2
    assert _ingest(spark, tmp_path).table().count() == 2


def test_junk_numbers_are_null(spark):
    junk = ["NaN", "Infinity", "1.5d", "0x1p3", "12\n", "1e999", "", "12,5", None]
    df = spark.createDataFrame([(x,) for x in junk], "x string")
    assert [tuple(r) for r in df.select(parse_int("x"), parse_decimal("x"), parse_double("x")).collect()] == [(None,) * 3] * len(junk)
    good = spark.createDataFrame([("1e30",), ("-2.5",), (".5",)], "x string")
    assert [r[0] for r in good.select(parse_double("x")).collect()] == [1e30, -2.5, 0.5]


def test_mean_coordinates_of_huge_values(spark):
    rows = [("1", 1e30, 2.0), ("1", 0.0, 4.0), ("2", None, 1.0)]
    points = spark.createDataFrame([(*r, "c", "s") for r in rows], "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, geolocation_city string, geolocation_state string")
    found = {r.zip_code_prefix: (r.lat, r.lng) for r in gold.build_int_geolocation(points).collect()}
    assert found == {"1": (5e29, 3.0), "2": (None, 1.0)}


def test_filter_on_the_left_side_passes_through_a_lookup(spark, tmp_path):
    spark.range(10).selectExpr("cast(id as string) order_id", "'p' product_id").write.parquet(str(tmp_path / "items"))
    products = spark.createDataFrame([("p", "x")], "product_id string, name string")
    found = lookup(spark.read.parquet(str(tmp_path / "items")), products, "product_id", "product_id", [("name", "name")])
    plan = found.where("order_id = '3'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_id,3)" in plan


@pytest.mark.parametrize("job", [jobs.silver_customers, jobs.silver_products, jobs.dim_product, jobs.int_geolocation])
def test_jobs_return_stored_tables(spark, tiny_folder, job):
    files = job(spark, tiny_folder).inputFiles()
    assert files and not any(tiny_folder in f for f in files)


def test_city_merges_lead_to_one_name(spark):
    keys = spark.createDataFrame([("SP", "sao paulo", 9), ("SP", "sao paulx", 3), ("SP", "sao pauxx", 1)], "state_key string, city_key string, n long")
    assert {r.merged_key for r in cities._merge_typos(keys).collect()} == {"sao paulo"}
    names = spark.createDataFrame([("北京",), ("東京",), ("São  Paulo",)], "c string")
    assert [r[0] for r in names.select(cities.city_key(F.col("c"))).collect()] == ["北京", "東京", "sao paulo"]

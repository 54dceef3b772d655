"""Table-to-table streams on small hand-made order files (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from lakestar.plans.operations import current_orders, daily_order_counts
from lakestar.plans.silver import to_silver
from lakestar.streaming.tables import current_orders_stream, daily_order_counts_stream, refresh_silver, rule_counts

SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
    "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
    "order_estimated_delivery_date string, "
    "landed_file struct<file_name:string,file_modification_time:timestamp>"
)


def land_orders(spark, folder):
    """Three landing files; order o1 is re-delivered with a later status, o3 arrives late."""
    files = [
        ("orders_dataset_201701_000.csv", dt.datetime(2017, 2, 1), [
            ("o1", "c1", "shipped", "2017-01-05 10:00:00", None, None, None, "2017-01-20 00:00:00"),
            ("o2", "c2", "delivered", "2017-01-06 11:00:00", None, None, "2017-01-10 09:00:00", "2017-01-20 00:00:00"),
            ("o2", "c2", "delivered", "2017-01-06 11:00:00", None, None, "2017-01-10 09:00:00", "2017-01-20 00:00:00"),
            (None, "c9", "delivered", "2017-01-07 11:00:00", None, None, None, None),
        ]),
        ("orders_dataset_201702_000.csv", dt.datetime(2017, 3, 1), [
            ("o1", "c1", "delivered", "2017-01-05 10:00:00", None, None, "2017-01-15 08:00:00", "2017-01-20 00:00:00"),
            ("o4", "c4", "Delivered", "2017-02-02 10:00:00", None, None, None, None),
        ]),
        ("orders_dataset_201703_000.csv", dt.datetime(2017, 4, 1), [
            ("o3", "c3", "invoiced", "2017-01-05 23:59:59", None, None, None, None),
            ("o5", "c5", "created", "2017-02-30 10:00:00", None, None, None, None),
        ]),
    ]
    for i, (name, mtime, rows) in enumerate(files):
        df = spark.createDataFrame(
            [(*r, (name, mtime)) for r in rows], SCHEMA
        )
        path = f"{folder}/part{i}"
        df.coalesce(1).write.parquet(path)
        stamp = mtime.replace(tzinfo=dt.timezone.utc).timestamp()
        for root, _, names in os.walk(path):
            for n in names:
                os.utime(os.path.join(root, n), (stamp, stamp))
    return spark.read.schema(SCHEMA).parquet(f"{folder}/part*")


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_current_orders_stream_is_batch_split_and_rerun_invariant(spark):
    work = tempfile.mkdtemp(prefix="lakestar-stream-test-")
    bronze = land_orders(spark, f"{work}/bronze")
    expected = rows(current_orders(to_silver(bronze, "orders")))
    source = f"{work}/bronze/part*"
    one = current_orders_stream(spark, source, bronze.schema, f"{work}/ckpt_one")
    assert rows(one) == expected
    many = current_orders_stream(spark, source, bronze.schema, f"{work}/ckpt_many", max_files_per_trigger=1)
    assert rows(many) == expected
    again = current_orders_stream(spark, source, bronze.schema, f"{work}/ckpt_many", max_files_per_trigger=1)
    assert rows(again) == expected
    assert {r.order_id: r.order_status for r in one.collect()}["o1"] == "delivered"


def test_current_orders_have_no_column_of_their_batch_folders(spark):
    work = tempfile.mkdtemp(prefix="lakestar-stream-test-")
    bronze = land_orders(spark, f"{work}/landed")
    bronze.where("order_id = 'o1'").write.parquet(f"{work}/bronze/batch_id=1")
    bronze.where("order_id != 'o1'").write.parquet(f"{work}/bronze/batch_id=0")
    current = current_orders_stream(spark, f"{work}/bronze", bronze.schema, f"{work}/ckpt")
    assert current.columns == bronze.columns
    assert rows(current) == rows(current_orders(to_silver(bronze, "orders")))


def test_daily_counts_stream_counts_each_order_once_per_day(spark):
    work = tempfile.mkdtemp(prefix="lakestar-stream-test-")
    bronze = land_orders(spark, f"{work}/bronze")
    got = daily_order_counts_stream(spark, f"{work}/bronze/part*", bronze.schema, f"{work}/ckpt", max_files_per_trigger=1)
    assert rows(got) == rows(daily_order_counts(to_silver(bronze, "orders")))
    assert {r.purchase_date: r.orders for r in got.collect()}[dt.date(2017, 1, 5)] == 2


def test_silver_stream_counts_rules_and_adds_nothing_on_rerun(spark):
    work = tempfile.mkdtemp(prefix="lakestar-stream-test-")
    bronze = land_orders(spark, f"{work}/bronze")
    first = refresh_silver(spark, "orders", f"{work}/bronze/part*", bronze.schema, f"{work}/silver", f"{work}/ckpt")
    assert (first.input_rows, first.rows_added) == (8, 6)
    assert first.failures == {"order_id_not_null": 1, "customer_id_not_null": 0, "order_status_valid": 1}
    second = refresh_silver(spark, "orders", f"{work}/bronze/part*", bronze.schema, f"{work}/silver", f"{work}/ckpt")
    assert (second.input_rows, second.rows_added) == (0, 0)
    assert spark.read.parquet(f"{work}/silver").count() == 6


@pytest.mark.parametrize("stopped_at", ["counts", "rows", "commit"])
def test_rule_counts_are_complete_after_a_stopped_run(spark, monkeypatch, stopped_at):
    """The second of three batches stops before its counts, before its rows, or just after them."""
    from lakestar.sources import tables

    work = tempfile.mkdtemp(prefix="lakestar-stream-test-")
    bronze = land_orders(spark, f"{work}/bronze")
    run = lambda: refresh_silver(spark, "orders", f"{work}/bronze/part*", bronze.schema, f"{work}/silver", f"{work}/ckpt", 1)
    move = tables.rename

    def stop(session, source, target):
        of_counts = "rule_counts" in target
        second = target.endswith("batch_id=1")
        if second and of_counts == (stopped_at == "counts") and stopped_at != "commit":
            raise RuntimeError("stopped by the test")
        moved = move(session, source, target)
        if second and not of_counts:
            raise RuntimeError("stopped by the test")
        return moved

    with monkeypatch.context() as patch:
        patch.setattr(tables, "rename", stop)
        with pytest.raises(Exception, match="stopped by the test"):
            run()
    run()
    counts = {(r.measure, r.rule): r.rows for r in rule_counts(spark, f"{work}/silver_rule_counts").collect()}
    assert counts == {
        ("input", "rows"): 8, ("kept", "rows"): 6,
        ("drop_or_warn", "order_id_not_null"): 1, ("drop_or_warn", "customer_id_not_null"): 0, ("drop_or_warn", "order_status_valid"): 1,
    }
    stored = spark.read.schema(bronze.schema).parquet(f"{work}/silver").select("order_id")
    assert rows(stored) == rows(to_silver(bronze, "orders").select("order_id"))


def test_state_is_dealt_over_no_more_partitions_than_the_cluster_can_use(spark):
    work = tempfile.mkdtemp(prefix="lakestar-stream-test-")
    bronze = land_orders(spark, f"{work}/bronze")
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    useful = max(32, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", str(useful + 40))
    try:
        daily_order_counts_stream(spark, f"{work}/bronze/part*", bronze.schema, f"{work}/daily")
        current_orders_stream(spark, f"{work}/bronze/part*", bronze.schema, f"{work}/current")
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(useful + 40)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    for stream in ("daily", "current"):
        assert len([n for n in os.listdir(f"{work}/{stream}/state/0") if n.isdigit()]) == useful

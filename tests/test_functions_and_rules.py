"""Strict casts, keys, calendar attributes and row rules on hand-written edge rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakestar.functions.casts import parse_decimal, parse_int, parse_leading_date, parse_timestamp
from lakestar.functions.keys import surrogate_key
from lakestar.operators.rules import Rule, apply_rules, rule_report
from lakestar.plans.gold import build_dim_date
from lakestar.plans.silver import to_silver


def test_parsers_turn_junk_into_null(spark):
    df = spark.createDataFrame(
        [("58.90",), ("0.85",), ("1,50",), ("abc",), ("1e3",), (" 7",), ("-1.00",), (None,)], "s string"
    )
    got = df.select(parse_decimal("s").alias("d"), parse_int("s").alias("i")).collect()
    assert [r.d for r in got] == [
        dt_dec("58.90"), dt_dec("0.85"), None, None, None, None, dt_dec("-1.00"), None,
    ]
    assert [r.i for r in got] == [None, None, None, None, None, None, None, None]
    ints = spark.createDataFrame([("4",), ("4.5",), ("five",), ("0",), ("6",)], "s string")
    assert [r[0] for r in ints.select(parse_int("s")).collect()] == [4, None, None, 0, 6]


def dt_dec(s):
    import decimal

    return decimal.Decimal(s)


def test_timestamps_and_leading_dates(spark):
    df = spark.createDataFrame(
        [("2017-02-28 10:00:00",), ("2017-02-30 10:00:00",), ("not a date",), ("2018-03-01",), ("18/03/2018",)],
        "s string",
    )
    got = df.select(parse_timestamp("s").alias("t"), parse_leading_date("s").alias("d")).collect()
    assert got[0].t == dt.datetime(2017, 2, 28, 10, 0, 0)
    assert [r.t for r in got[1:]] == [None, None, None, None]
    assert [r.d for r in got] == [dt.date(2017, 2, 28), None, None, dt.date(2018, 3, 1), None]


def test_surrogate_key_hashes_text_and_null_marker(spark):
    df = spark.createDataFrame([("abc",), (None,)], "k string")
    assert [r[0] for r in df.select(surrogate_key("k")).collect()] == [
        "900150983cd24fb0d6963f7d28e17f72",
        "f14cc5cdce0420f4a5a6b6d9d7b85f39",
    ]


def test_calendar_covers_four_years(spark):
    cal = build_dim_date(spark)
    assert cal.count() == 1461
    day = cal.filter(F.col("date_day") == F.lit(dt.date(2016, 1, 3))).collect()[0]
    assert (day.day_name, day.day_of_week, day.week_of_year, day.is_weekend) == ("Sunday", 1, 53, True)
    assert cal.agg(F.min("date_day"), F.max("date_day")).collect()[0] == Row(
        **{"min(date_day)": dt.date(2016, 1, 1), "max(date_day)": dt.date(2019, 12, 31)}
    )


def _landed():
    return Row(file_name="f.csv", file_modification_time=dt.datetime(2017, 1, 1))


LANDED = "struct<file_name:string,file_modification_time:timestamp>"


def test_price_rule_keeps_only_positive_plain_decimals(spark):
    prices = ["58.90", "0.85", "0", "-1", None, "abc", "1,50", "0.00"]
    df = spark.createDataFrame(
        [("o", "1", "p", "s", None, p, "1.00", _landed()) for p in prices],
        "order_id string, order_item_id string, product_id string, seller_id string, "
        f"shipping_limit_date string, price string, freight_value string, landed_file {LANDED}",
    )
    kept = [str(r.price) for r in to_silver(df, "order_items").collect()]
    assert kept == ["58.90", "0.85"]


def test_zip_rule_keeps_text_and_rejects_out_of_range(spark):
    zips = ["01037", "99999", "100000", None, "abc", "1037"]
    df = spark.createDataFrame(
        [(f"c{i}", "u", z, "city", "SP", _landed()) for i, z in enumerate(zips)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        f"customer_city string, customer_state string, landed_file {LANDED}",
    )
    kept = [r.customer_zip_code_prefix for r in to_silver(df, "customers").collect()]
    assert kept == ["01037", "99999", "1037"]


def test_status_rule_is_exact(spark):
    statuses = ["delivered", "Delivered", "delivered ", None, "entregue"]
    df = spark.createDataFrame(
        [(f"o{i}", "c", s, "2017-01-01 00:00:00", None, None, None, None, _landed()) for i, s in enumerate(statuses)],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        f"order_estimated_delivery_date string, landed_file {LANDED}",
    )
    assert [r.order_status for r in to_silver(df, "orders").collect()] == ["delivered"]


def test_product_rules_drop_non_positive_and_count_missing_category(spark):
    rows = [("p1", "cat", None), ("p2", "cat", "0"), ("p3", None, "10"), ("p4", "cat", "abc"), ("p5", "cat", "-2")]
    df = spark.createDataFrame(
        [(p, c, "1", "1", "1", w, "1", "1", "1", _landed()) for p, c, w in rows],
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g string, "
        "product_length_cm string, product_height_cm string, product_width_cm string, "
        f"landed_file {LANDED}",
    )
    assert sorted(r.product_id for r in to_silver(df, "products").collect()) == ["p1", "p3", "p4"]
    from lakestar.plans.silver import silver_spec, typed

    report = {
        r.rule: (r.action, r.failed)
        for r in rule_report(typed(df, silver_spec("products")), silver_spec("products").rules, "products").collect()
    }
    assert report["weight_valid"] == ("drop", 2)
    assert report["product_category_name_not_null"] == ("warn", 1)


def test_observed_rule_metrics_count_each_failure(spark):
    from pyspark.sql import Observation

    df = spark.createDataFrame([(1, None), (None, None), (3, 4)], "a int, b int")
    rules = [Rule("a_present", F.col("a").isNotNull()), Rule("b_present", F.col("b").isNotNull(), "warn")]
    obs = Observation("rules")
    kept = apply_rules(df.observe(obs, F.count(F.lit(1)).alias("n")), rules)
    assert kept.count() == 2
    assert obs.get["n"] == 3

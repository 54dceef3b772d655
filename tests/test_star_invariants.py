"""Star-schema invariants on small hand-made feeds (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakestar.plans.gold import Star
from lakestar.plans.silver import Silver

LANDED = (("f.csv", dt.datetime(2017, 6, 1)),)
LANDED_TYPE = "landed_file struct<file_name:string,file_modification_time:timestamp>"

FEEDS = {
    "orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string",
        [
            ("o1", "c1", "delivered", "2017-05-01 10:00:00", None, None, None, None),
            ("o2", "c2", "shipped", "2015-05-01 10:00:00", None, None, None, None),
            ("o3", "c3", "Delivered", "2017-05-03 10:00:00", None, None, None, None),
        ],
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string",
        [("c1", "p1", "01000", "a", "SP"), ("c2", "p2", "02000", "b", "RJ"), ("c3", "p3", "03000", "c", "MG")],
    ),
    "order_items": (
        "order_id string, order_item_id string, product_id string, seller_id string, shipping_limit_date string, "
        "price string, freight_value string",
        [
            ("o1", "1", "pr1", "s1", None, "10.00", "1.50"),
            ("o1", "2", "pr2", "s1", None, "20.00", None),
            ("o2", "1", "pr1", "s2", None, "5.25", "0.75"),
            ("o3", "1", "pr2", "s2", None, "7.00", "1.00"),
            ("o9", "1", "pr9", "s9", None, "3.00", "0.10"),
        ],
    ),
    "products": (
        "product_id string, product_category_name string, product_name_lenght string, "
        "product_description_lenght string, product_photos_qty string, product_weight_g string, "
        "product_length_cm string, product_height_cm string, product_width_cm string",
        [("pr1", "cama", "1", "1", "1", "100", "1", "1", "1"), ("pr2", "mesa", "1", "1", "1", "200", "1", "1", "1")],
    ),
    "category_translation": (
        "product_category_name string, product_category_name_english string",
        [("cama", "bed"), ("mesa", "table")],
    ),
    "sellers": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
        [("s1", "01000", "a", "SP"), ("s2", "02000", "b", "RJ")],
    ),
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, "
        "geolocation_city string, geolocation_state string",
        [("01000", "-23.5", "-46.6", "a", "SP")],
    ),
    "order_payments": (
        "order_id string, payment_sequential string, payment_type string, payment_installments string, "
        "payment_value string",
        [("o1", "1", "credit_card", "2", "31.50"), ("o9", "1", "voucher", "1", "3.10")],
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score string, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string",
        [("r1", "o1", "5", None, "ok", "2017-05-10 00:00:00", None), ("r2", "o2", "4", None, None, "not a date", None)],
    ),
}


def star(spark) -> Star:
    frames = {
        name: spark.createDataFrame([(*r, LANDED[0]) for r in rows], f"{schema}, {LANDED_TYPE}")
        for name, (schema, rows) in FEEDS.items()
    }
    return Star(Silver(lambda t: frames[t]), spark=spark)


def test_item_fact_keeps_rows_and_sums_when_lookups_are_unique(spark):
    s = star(spark)
    fact = s.fct_order_items
    items = s.silver.order_items
    assert fact.count() == items.count() == 5
    totals = fact.agg(F.sum("price"), F.sum("freight_value")).collect()[0]
    assert totals == items.agg(F.sum("price"), F.sum("freight_value")).collect()[0]


def test_orphans_keep_null_keys_and_outside_dates_get_no_date_key(spark):
    rows = {(r.order_id, r.order_item_id): r for r in star(spark).fct_order_items.collect()}
    dropped_order = rows[("o3", 1)]
    assert (dropped_order.order_status, dropped_order.sk_customer, dropped_order.sk_date) == (None, None, None)
    missing_order = rows[("o9", 1)]
    assert missing_order.sk_customer is None and missing_order.sk_product is None and missing_order.sk_seller is None
    before_calendar = rows[("o2", 1)]
    assert before_calendar.sk_customer is not None and before_calendar.sk_date is None
    assert rows[("o1", 1)].sk_date == dt.date(2017, 5, 1)


def test_review_and_payment_facts_date_keys(spark):
    s = star(spark)
    reviews = {r.review_id: r for r in s.fct_order_reviews.collect()}
    assert reviews["r1"].sk_date == dt.date(2017, 5, 10) and reviews["r2"].sk_date is None
    payments = {r.order_id: r for r in s.fct_order_payments.collect()}
    assert payments["o1"].sk_date == dt.date(2017, 5, 1) and payments["o9"].sk_customer is None

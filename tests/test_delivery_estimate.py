"""Delivery estimates against the median of all earlier orders, and on changed outcomes."""

from __future__ import annotations

from statistics import median

from pyspark.sql import functions as F

from lakestar.plans.delivery_estimate import delivery_time_prediction
from lakestar.plans.operations import current_orders, delivered_orders
from lakestar.plans.silver import Silver, silver_from_folder
from lakestar.sources.bronze import read_bronze


def test_estimates_are_as_good_as_the_median(spark, small_folder):
    silver = silver_from_folder(spark, small_folder)
    found = delivery_time_prediction(silver).collect()
    orders = delivered_orders(current_orders(silver.orders))
    earlier = orders.where("order_purchase_timestamp < '2018-07-01' and order_delivered_customer_date < '2018-07-01'")
    middle = median(r[0] for r in earlier.select("delivery_days").collect())
    assert len(found) == orders.where("order_purchase_timestamp >= '2018-07-01'").count() > 500
    error = sum(abs(r["delivery_days"] - r["predicted_days"]) for r in found)
    assert error <= 1.05 * sum(abs(r["delivery_days"] - middle) for r in found)


def test_estimates_ignore_how_the_orders_went_on(spark, tiny_folder):
    def silver(late: int) -> Silver:
        def read(table: str):
            rows = read_bronze(spark, tiny_folder, table)
            if table != "orders":
                return rows
            new = F.col("order_purchase_timestamp") >= "2018-07-01"
            given = F.col("order_delivered_customer_date")
            later = F.date_format(F.try_to_timestamp(given) + F.make_dt_interval(F.lit(late)), "yyyy-MM-dd HH:mm:ss")
            return rows.withColumn("order_delivered_customer_date", F.when(new, later).otherwise(given))

        return Silver(read)

    predicted = lambda late: {r["order_id"]: r["predicted_days"] for r in delivery_time_prediction(silver(late)).collect()}
    assert predicted(0) == predicted(40) != {}


def test_without_earlier_orders(spark, tiny_folder):
    found = delivery_time_prediction(silver_from_folder(spark, tiny_folder), since="2010-01-01").collect()
    assert found and {r["predicted_days"] for r in found} == {0.0}

"""Order-level fact: milestones, waiting times, totals and review score of each current order."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import lookup
from lakestar.plans.gold import Star
from lakestar.plans.operations import current_orders

#: Output date of each lifecycle time.
MILESTONES = {
    "purchase_date": "order_purchase_timestamp",
    "approved_date": "order_approved_at",
    "carrier_date": "order_delivered_carrier_date",
    "delivered_date": "order_delivered_customer_date",
    "estimated_date": "order_estimated_delivery_date",
}
WAITS = {
    "approval_days": "order_approved_at",
    "carrier_days": "order_delivered_carrier_date",
    "delivery_days": "order_delivered_customer_date",
}


def build_fct_order_lifecycle(star: Star) -> DataFrame:
    """One row per current order; items, payments and reviews are summed up before they are joined.

    The person is the greatest id among the customer rows of the order; dates outside the
    calendar are NULL.
    """
    s = star.silver
    persons = s.customers.groupBy("customer_id").agg(F.max("customer_unique_id").alias("person"))
    items = s.order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(F.col("price") + F.coalesce("freight_value", F.lit(0))).alias("items_total")
    )
    paid = s.order_payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_total"))
    scores = s.order_reviews.groupBy("order_id").agg(F.avg("review_score").alias("avg_score"))

    fact = lookup(current_orders(s.orders), persons, "customer_id", "customer_id", [("person", "person")])
    fact = lookup(fact, star.dim_customer, "person", "customer_unique_id", [("sk_customer", "sk_customer")])
    fact = lookup(fact, items, "order_id", "order_id", [("items", "items"), ("items_total", "items_total")])
    fact = lookup(fact, paid, "order_id", "order_id", [("paid_total", "paid_total")])
    fact = lookup(fact, scores, "order_id", "order_id", [("avg_score", "avg_score")])

    last = star.calendar_end - dt.timedelta(days=1)

    def day(c: str) -> Column:
        date = F.to_date(c)
        return F.when(date.between(F.lit(star.calendar_start), F.lit(last)), date)

    since = lambda c: (F.unix_timestamp(c) - F.unix_timestamp("order_purchase_timestamp")) / F.lit(86400.0)
    return fact.select(
        "order_id",
        "order_status",
        "sk_customer",
        *[day(c).alias(name) for name, c in MILESTONES.items()],
        *[since(c).alias(name) for name, c in WAITS.items()],
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("items_total", F.lit(0)).cast("decimal(23,2)").alias("items_total"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
        "avg_score",
    )

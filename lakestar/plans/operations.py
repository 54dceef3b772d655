"""Order operations: the current state of each order and the reports built on it.

Orders are re-delivered as they move through their lifecycle.  The current order is the row
from the latest landing file; within one file the greatest status, then delivery time, then
the remaining columns decide.  :func:`current_orders` computes it as a partial
``max(struct)`` aggregation -- associative and idempotent, so the batch result equals the
streaming upsert's table however the files are split into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.casts import parse_leading_date, parse_timestamp
from lakestar.functions.dates import months_between_calendar
from lakestar.operators.dedup import max_row_per_key
from lakestar.operators.joins import lookup
from lakestar.operators.sketches import approx_quantiles
from lakestar.plans.gold import Star
from lakestar.plans.silver import Silver

# Order of precedence among rows of one order, before the remaining columns in table order.
CURRENT_ORDER_PRECEDENCE = (
    "landed_file.file_modification_time",
    "order_status",
    "order_delivered_customer_date",
)

SECONDS_PER_DAY = 86400.0


def current_orders(orders: DataFrame) -> DataFrame:
    """One row per order_id: the row of its latest landing file (see module notes)."""
    return max_row_per_key(orders, "order_id", list(CURRENT_ORDER_PRECEDENCE))


def order_person(customers: DataFrame) -> DataFrame:
    """customer_id -> the greatest customer_unique_id among its customer rows."""
    return customers.groupBy("customer_id").agg(F.max("customer_unique_id").alias("customer_unique_id"))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders delivered to their buyers, with the time from purchase to delivery."""
    return orders.filter(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).withColumn(
        "delivery_micros",
        F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_purchase_timestamp"),
    ).withColumn("delivery_days", F.col("delivery_micros") / F.lit(SECONDS_PER_DAY * 1_000_000))


def delivery_time_by_state(silver: Silver, star: Star) -> DataFrame:
    """Delivered orders, mean and longest delivery time by the buyer's state."""
    delivered = delivered_orders(current_orders(silver.orders))
    with_person = lookup(
        delivered, order_person(silver.customers), "customer_id", "customer_id",
        [("customer_unique_id", "person")],
    )
    with_state = lookup(with_person, star.dim_customer, "person", "customer_unique_id", [("state", "state")])
    # The mean is taken over whole microseconds (exact integer sums), then scaled to days.
    return with_state.groupBy("state").agg(
        F.count(F.lit(1)).alias("orders"),
        (F.avg("delivery_micros") / F.lit(SECONDS_PER_DAY * 1_000_000)).alias("avg_days"),
        F.max("delivery_days").alias("max_days"),
    )


def delivery_days_quantiles(silver: Silver) -> DataFrame:
    """Delivered orders and approximate median and 90th percentile delivery days per month."""
    delivered = delivered_orders(current_orders(silver.orders)).select(
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "delivery_days",
    )
    q = approx_quantiles(delivered, ["year", "month"], "delivery_days", [0.5, 0.9])
    return q.select(
        "year", "month", F.col("n").alias("delivered"), F.col("q0").alias("p50_days"),
        F.col("q1").alias("p90_days"),
    )


def late_delivery_rate_by_month(silver: Silver) -> DataFrame:
    """Share of delivered orders delivered after the estimated day, by purchase month."""
    delivered = delivered_orders(current_orders(silver.orders)).filter(
        F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    return (
        delivered.groupBy(
            F.year("order_purchase_timestamp").alias("year"),
            F.month("order_purchase_timestamp").alias("month"),
        )
        .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(late).alias("late"))
        .withColumn("late_share", F.col("late") / F.col("delivered"))
    )


def review_score_vs_delivery_delay(silver: Silver) -> DataFrame:
    """Mean review score by days delivered after (positive) or before the estimate."""
    orders = current_orders(silver.orders).filter(
        F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        F.col("order_id").alias("__order_id"),
        F.datediff(
            F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
        ).alias("delay_days"),
    )
    reviews = silver.order_reviews.filter(F.col("review_score").isNotNull()).select("order_id", "review_score")
    joined = reviews.join(orders, F.col("order_id") == F.col("__order_id"), "inner")
    return joined.groupBy(F.col("delay_days").cast("int").alias("delay_days")).agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )


def order_status_by_month(silver: Silver) -> DataFrame:
    """Current orders by purchase month and status."""
    return current_orders(silver.orders).groupBy(
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "order_status",
    ).agg(F.count(F.lit(1)).alias("orders"))


def payment_reconciliation(silver: Silver) -> DataFrame:
    """Current orders whose payments differ from their items' price plus freight."""
    items = silver.order_items.groupBy(F.col("order_id").alias("__oi")).agg(
        F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).alias("items_sum")
    )
    paid = silver.order_payments.groupBy(F.col("order_id").alias("__op")).agg(
        F.sum("payment_value").alias("paid_sum")
    )
    orders = current_orders(silver.orders).select("order_id")
    joined = orders.join(items, F.col("order_id") == F.col("__oi"), "left").join(
        paid, F.col("order_id") == F.col("__op"), "left"
    )
    totals = joined.select(
        "order_id",
        F.coalesce(F.col("items_sum"), F.lit(0)).cast("decimal(23,2)").alias("items_total"),
        F.coalesce(F.col("paid_sum"), F.lit(0)).cast("decimal(22,2)").alias("paid_total"),
    )
    return totals.filter(F.col("items_total") != F.col("paid_total")).withColumn(
        "difference", F.col("paid_total") - F.col("items_total")
    )


def review_response_time_by_month(silver: Silver) -> DataFrame:
    """Reviews, answered reviews and mean answer delay in hours by review month."""
    created = parse_leading_date("review_creation_date")
    answered_at = parse_timestamp("review_answer_timestamp")
    reviews = silver.order_reviews.select(created.alias("created"), answered_at.alias("answered_at")).filter(
        F.col("created").isNotNull()
    )
    hours = (F.unix_micros("answered_at") - F.unix_micros(F.col("created").cast("timestamp"))) / F.lit(
        3600.0 * 1_000_000
    )
    return reviews.groupBy(F.year("created").alias("year"), F.month("created").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("answered_at").alias("answered"),
        F.avg(hours).alias("avg_response_hours"),
    )


def _orders_with_person(silver: Silver) -> DataFrame:
    """Current orders with a purchase time and a customer row, with the buyer person."""
    orders = current_orders(silver.orders).filter(F.col("order_purchase_timestamp").isNotNull())
    people = order_person(silver.customers).select(
        F.col("customer_id").alias("__cid"), F.col("customer_unique_id").alias("person")
    )
    return orders.join(people, F.col("customer_id") == F.col("__cid"), "inner").select(
        "order_id", "person", F.col("order_purchase_timestamp").alias("purchased_at")
    )


def _first_purchase(orders: DataFrame) -> DataFrame:
    """Per person the earliest purchase time (partial aggregation; hot persons combine early)."""
    return orders.groupBy(F.col("person").alias("__person")).agg(F.min("purchased_at").alias("first_at"))


def repeat_purchase_share(silver: Silver) -> DataFrame:
    """Orders by purchase month, split into first orders and orders of returning persons."""
    orders = _orders_with_person(silver)
    joined = orders.join(_first_purchase(orders), F.col("person").eqNullSafe(F.col("__person")), "inner")
    return (
        joined.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("purchased_at") == F.col("first_at")).alias("first_orders"),
        )
        .withColumn("repeat_orders", F.col("orders") - F.col("first_orders"))
    )


def customer_cohort_retention(silver: Silver) -> DataFrame:
    """Active persons per first-purchase cohort and months since the cohort month."""
    orders = _orders_with_person(silver)
    first = _first_purchase(orders)
    joined = orders.join(first, F.col("person").eqNullSafe(F.col("__person")), "inner")
    activity = joined.select(
        "person",
        F.year("first_at").alias("cohort_year"),
        F.month("first_at").alias("cohort_month"),
        months_between_calendar(F.col("first_at"), F.col("purchased_at")).alias("months_since"),
    ).distinct()
    active = activity.groupBy("cohort_year", "cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_persons")
    )
    sizes = first.groupBy(
        F.year("first_at").alias("c_year"), F.month("first_at").alias("c_month")
    ).agg(F.count(F.lit(1)).alias("cohort_size"))
    return active.join(
        sizes,
        (F.col("cohort_year") == F.col("c_year")) & (F.col("cohort_month") == F.col("c_month")),
        "inner",
    ).select("cohort_year", "cohort_month", "months_since", "active_persons", "cohort_size")


def bronze_arrival_lag(silver: Silver) -> DataFrame:
    """Bronze rows by feed and whole months between event month and landing month."""
    landed = F.col("landed_file.file_modification_time")
    orders = silver.bronze("orders").select(
        F.lit("orders").alias("feed"),
        months_between_calendar(parse_timestamp("order_purchase_timestamp"), landed).alias("lag_months"),
    )
    reviews = silver.bronze("order_reviews").select(
        F.lit("order_reviews").alias("feed"),
        months_between_calendar(parse_leading_date("review_creation_date"), landed).alias("lag_months"),
    )
    return orders.unionByName(reviews).groupBy("feed", "lag_months").agg(F.count(F.lit(1)).alias("rows"))


def daily_order_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per UTC purchase day (rows without a purchase time are skipped)."""
    return (
        orders.filter(F.col("order_purchase_timestamp").isNotNull())
        .groupBy(F.to_date("order_purchase_timestamp").alias("purchase_date"))
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def seller_delivery_performance(silver: Silver, star: Star) -> DataFrame:
    """Delivered orders, late share and mean delivery days by the seller's state.

    An order counts once for every distinct seller state among its items' sellers; delivery
    figures come from the order's current row (delivered, with purchase, delivery and
    estimated times).
    """
    delivered = delivered_orders(current_orders(silver.orders)).filter(
        F.col("order_estimated_delivery_date").isNotNull()
    ).select(
        F.col("order_id").alias("__order_id"),
        "delivery_days",
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
    )
    sellers = star.dim_seller.select(F.col("sk_seller").alias("__sk_seller"), "seller_state")
    pairs = (
        star.fct_order_items.filter(F.col("order_id").isNotNull())
        .join(sellers, F.col("sk_seller") == F.col("__sk_seller"), "left")
        .select("order_id", "seller_state")
        .distinct()
    )
    joined = pairs.join(delivered, F.col("order_id") == F.col("__order_id"), "inner")
    return (
        joined.groupBy("seller_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("late").alias("late_orders"),
            F.avg("delivery_days").alias("avg_delivery_days"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("orders"))
    )


def seller_scorecard(silver: Silver) -> DataFrame:
    """Sales, cancellations, late handovers to the carrier and reviews by seller and purchase month.

    Items are summed by seller and order first.  Then every order is one row for each of its
    sellers, so orders are counted without a distinct count and a review once for each seller.
    """
    orders = current_orders(silver.orders).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "order_status", F.trunc("order_purchase_timestamp", "month").alias("purchase_month"),
        F.col("order_delivered_carrier_date").alias("handed_over_at"),
    )
    limit = parse_timestamp("shipping_limit_date")
    by_order = (
        silver.order_items.where(F.col("seller_id").isNotNull()).join(orders, "order_id")
        .groupBy("order_id", "seller_id", "purchase_month", "order_status")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
            F.count_if(F.col("handed_over_at").isNotNull() & limit.isNotNull()).alias("handed_over"),
            F.count_if(F.col("handed_over_at") > limit).alias("late_handovers"),
        )
    )
    reviews = silver.order_reviews.groupBy("order_id").agg(
        F.count("review_score").alias("reviews"), F.sum("review_score").alias("score")
    )
    scored = by_order.join(reviews, "order_id", "left")
    return scored.groupBy("seller_id", "purchase_month").agg(
        F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_orders"),
        F.sum("handed_over").alias("handed_over"),
        F.sum("late_handovers").alias("late_handovers"),
        F.coalesce(F.sum("reviews"), F.lit(0)).alias("reviews"),
        (F.sum("score") / F.nullif(F.sum("reviews"), F.lit(0))).alias("avg_score"),
    )

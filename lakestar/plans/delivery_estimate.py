"""Estimate at purchase how many days an order will take, from earlier deliveries.

The estimate is the median of earlier orders on the same route, from the seller's state to the
buyer's.  A route with few orders leans towards the median of all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.operators.joins import lookup
from lakestar.operators.sketches import approx_quantiles
from lakestar.plans.gold import surviving_seller_rows
from lakestar.plans.operations import current_orders, delivered_orders
from lakestar.plans.silver import Silver

#: The median of all orders weighs as much as this many orders of a route.
PRIOR_ORDERS = 100


def _state(c: str) -> Column:
    return F.upper(F.trim(c))


def _with_route(orders: DataFrame, silver: Silver) -> DataFrame:
    """``orders`` with ``buyer_state`` and ``seller_state``, the last by name if there are several."""
    buyers = silver.customers.groupBy("customer_id").agg(F.max(_state("customer_state")).alias("state"))
    sold = lookup(
        silver.order_items.select("order_id", "seller_id"), surviving_seller_rows(silver.sellers),
        "seller_id", "seller_id", [("seller_state", "seller_state")],
    )
    origins = sold.groupBy("order_id").agg(F.max(_state("seller_state")).alias("state"))
    placed = lookup(orders, buyers, "customer_id", "customer_id", [("state", "buyer_state")])
    return lookup(placed, origins, "order_id", "order_id", [("state", "seller_state")])


def delivery_time_prediction(silver: Silver, since: str = "2018-07-01") -> DataFrame:
    """True and predicted delivery days of delivered orders purchased from ``since`` (UTC) on.

    Learned from all orders that were purchased and delivered before.  Unknown states are a
    route of their own; without any earlier order the prediction is 0.
    """
    start = F.lit(since).cast("timestamp")
    orders = _with_route(delivered_orders(current_orders(silver.orders)), silver)
    earlier = orders.where((F.col("order_purchase_timestamp") < start) & (F.col("order_delivered_customer_date") < start))
    overall = F.coalesce(earlier.agg(F.percentile_approx("delivery_days", 0.5)).scalar(), F.lit(0.0))
    routes = approx_quantiles(earlier, ["seller_state", "buyer_state"], "delivery_days", [0.5]).select(
        F.col("seller_state").alias("from_state"), F.col("buyer_state").alias("to_state"), "n", "q0"
    )
    same = F.col("seller_state").eqNullSafe(F.col("from_state")) & F.col("buyer_state").eqNullSafe(F.col("to_state"))
    routed = orders.where(F.col("order_purchase_timestamp") >= start).join(routes, same, "left")
    seen = F.coalesce("n", F.lit(0))
    estimate = (seen * F.coalesce("q0", F.lit(0.0)) + PRIOR_ORDERS * overall) / (seen + PRIOR_ORDERS)
    return routed.select("order_id", "delivery_days", estimate.alias("predicted_days"))

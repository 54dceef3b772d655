"""Places for distribution centres from which orders travel a short way to their buyers.

Orders are first counted by place, which leaves at most one row per zip prefix.  Weighted k-means
over points on the unit sphere gives the first hubs.  As it keeps squared distances small, hubs are
then moved towards the geometric median of their orders, which keeps the distances themselves small.
Only the hubs reach the driver.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.functions.geo import haversine_km
from lakestar.operators.joins import lookup
from lakestar.plans.operations import current_orders, order_person
from lakestar.plans.silver import Silver
from lakestar.session import cut_lineage

#: How often hubs are moved towards the median of their orders.
MEDIAN_STEPS = 10

Hub = tuple[float, float]


def order_places(silver: Silver, dim_customer: DataFrame) -> DataFrame:
    """latitude, longitude and number of current orders of each place with buyers."""
    orders = current_orders(silver.orders).select("order_id", "customer_id")
    people = order_person(silver.customers)
    bought = lookup(orders, people, "customer_id", "customer_id", [("customer_unique_id", "person")])
    placed = lookup(
        bought, dim_customer, "person", "customer_unique_id", [("latitude", "latitude"), ("longitude", "longitude")]
    )
    known = placed.dropna(subset=["latitude", "longitude"])
    return known.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("orders"))


def _on_sphere() -> list[Column]:
    lat, lng = F.radians("latitude"), F.radians("longitude")
    return [F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat)]


def _place(x: float, y: float, z: float) -> Hub:
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def _nearest(hubs: list[Hub]) -> Column:
    """Distance and number of the hub nearest to a place."""
    there = (F.col("latitude"), F.col("longitude"))
    return F.array_min(F.array(*[
        F.struct(haversine_km(*there, F.lit(lat), F.lit(lng)).alias("km"), F.lit(i).alias("hub"))
        for i, (lat, lng) in enumerate(hubs, 1)
    ]))


def _towards_median(places: DataFrame, hubs: list[Hub]) -> list[Hub]:
    """Each hub at the mean of its orders, near ones weighing more (a Weiszfeld step)."""
    weight = F.col("orders") / F.greatest(F.col("near.km"), F.lit(1.0))
    sums = places.withColumn("near", _nearest(hubs)).groupBy("near.hub").agg(*[F.sum(c * weight) for c in _on_sphere()])
    moved = {hub: _place(*point) for hub, *point in sums.collect()}
    return [moved.get(i, hub) for i, hub in enumerate(hubs, 1)]


def choose_hubs(places: DataFrame, count: int) -> list[Hub]:
    """Latitude and longitude of ``count`` hubs, or every place if there are no more than that."""
    few = places.select("latitude", "longitude").limit(count + 1).collect()
    if len(few) <= count:
        return [tuple(place) for place in few]
    points = places.select(array_to_vector(F.array(*_on_sphere())).alias("features"), F.col("orders").cast("double"))
    hubs = [_place(*c) for c in KMeans(k=count, seed=1, weightCol="orders").fit(points).clusterCenters()]
    for _ in range(MEDIAN_STEPS):
        hubs = _towards_median(places, [(float(lat), float(lng)) for lat, lng in hubs])
    return hubs


def distribution_hubs(places: DataFrame, count: int = 10) -> DataFrame:
    """hub, latitude, longitude, orders nearest to it, and their mean distance avg_km.

    ``places`` are distinct (latitude, longitude) with their number of ``orders``.  Without any
    place there is no hub.
    """
    places = cut_lineage(places)
    hubs = choose_hubs(places, count)
    chosen = places.sparkSession.createDataFrame(
        [(i, *hub) for i, hub in enumerate(hubs, 1)], "hub int, latitude double, longitude double"
    )
    if not hubs:
        return chosen.selectExpr("*", "0L as orders", "double(null) as avg_km")
    near = places.select("orders", _nearest(hubs).alias("near"))
    served = near.groupBy("near.hub").agg(
        F.sum("orders").alias("orders"), (F.sum(F.col("orders") * F.col("near.km")) / F.sum("orders")).alias("avg_km")
    )
    return chosen.join(served, "hub", "left").select(
        "hub", "latitude", "longitude", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"), "avg_km"
    )

"""Distribution hubs against plain distances, with few places and with none."""

from __future__ import annotations

import math

import pytest

from lakestar.plans.gold import star_from_folder
from lakestar.plans.hubs import distribution_hubs, order_places

PLACES = "latitude double, longitude double, orders long"


def _km(a, b) -> float:
    (lat1, lng1), (lat2, lng2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_hubs_serve_their_nearest_orders_at_short_distances(spark, small_folder):
    star = star_from_folder(spark, small_folder)
    places = order_places(star.silver, star.dim_customer)
    rows = places.collect()
    hubs = distribution_hubs(places).collect()
    total = sum(n for *_, n in rows)
    assert len(hubs) == 10 and sum(h.orders for h in hubs) == total > 200
    served = {h.hub: [0, 0.0] for h in hubs}
    for *place, n in rows:
        km, hub = min((_km(place, (h.latitude, h.longitude)), h.hub) for h in hubs)
        served[hub][0] += n
        served[hub][1] += n * km
    for h in hubs:
        assert h.orders == served[h.hub][0]
        assert h.avg_km == pytest.approx(served[h.hub][1] / h.orders)
    middle = [sum(r[i] * r.orders for r in rows) / total for i in (0, 1)]
    alone = sum(n * _km(place, middle) for *place, n in rows)
    assert sum(km for _, km in served.values()) <= 0.35 * alone


def test_a_hub_stands_where_most_orders_are(spark):
    # The mean of the first group would lie a third of the way to its far place.
    places = spark.createDataFrame([(0.0, 0.0, 20), (0.0, 3.0, 10), (40.0, 179.9, 5), (40.0, -179.9, 5)], PLACES)
    west, east = sorted(distribution_hubs(places, 2).collect(), key=lambda h: h.latitude)
    assert _km((west.latitude, west.longitude), (0, 0)) < 30 and west.orders == 30
    assert east.orders == 10 and east.avg_km < 20


def test_few_places_and_none(spark):
    places = spark.createDataFrame([(1.0, 2.0, 3), (4.0, 5.0, 6)], PLACES)
    assert {tuple(h)[1:] for h in distribution_hubs(places).collect()} == {(1.0, 2.0, 3, 0.0), (4.0, 5.0, 6, 0.0)}
    assert distribution_hubs(places.limit(0)).collect() == []

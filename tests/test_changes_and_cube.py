"""The change feed of the item fact against facts built afresh, and answers from the sales cube."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakestar.plans import changes, cube, marts
from lakestar.plans.gold import Star, star_from_folder
from lakestar.plans.silver import Silver
from lakestar.sources.bronze import read_bronze
from lakestar.sources.tables import VersionedTable


def _star_before(spark, folder, day: dt.date) -> Star:
    landed = F.col("landed_file.file_modification_time")
    return Star(Silver(lambda t: read_bronze(spark, folder, t).where(landed < F.lit(day).cast("timestamp"))), spark=spark)


def test_changes_add_up_to_the_fact_of_each_month(spark, odd_folder, tmp_path):
    feed = changes.ChangeFeed(spark, str(tmp_path / "feed"))
    revenue = VersionedTable(spark, str(tmp_path / "revenue"))
    every = changes.item_fact_changes(star_from_folder(spark, odd_folder))
    taken: list[dt.date] = []
    for day in (dt.date(2017, 3, 1), dt.date(2018, 1, 1), dt.date(2020, 1, 1)):
        new = feed.publish(every, before=day)
        assert new and min(new) > max(taken, default=dt.date.min) and max(new) < day
        taken += new
        standing: Counter = Counter()
        for row in feed.read().drop("change_month").collect():
            standing[tuple(row)[:-1]] += row["change"]
        fact = _star_before(spark, odd_folder, day).fct_order_items
        assert {k: n for k, n in standing.items() if n} == Counter(tuple(r) for r in fact.collect())
        kept = changes.follow_monthly_revenue(feed, revenue)
        afresh = fact.groupBy(F.trunc("sk_date", "month").alias("month")).agg(F.sum("price").alias("price"))
        assert {r[0]: r[1] for r in kept.collect() if r[1]} == {r["month"]: r["price"] for r in afresh.collect()}
    assert feed.read().where("change < 0").count() > 0  # late rows did replace earlier fact rows
    assert feed.read(after=taken[-2]).select("change_month").distinct().count() == 1
    assert feed.publish(every) == []
    changes.follow_monthly_revenue(feed, revenue)
    assert len(revenue.versions()) == 3


def test_a_feed_without_changes_is_empty(spark, tiny_folder, tmp_path):
    feed = changes.ChangeFeed(spark, str(tmp_path / "feed"))
    assert feed.publish(changes.item_fact_changes(_star_before(spark, tiny_folder, dt.date(1990, 1, 1)))) == []
    assert feed.read().count() == 0
    assert changes.follow_monthly_revenue(feed, VersionedTable(spark, str(tmp_path / "revenue"))).count() == 0


def test_cube_answers_without_the_fact(spark, tiny_folder, tmp_path):
    star = star_from_folder(spark, tiny_folder)
    stored = cube.build_sales_cube(star, str(tmp_path))
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    by_state = marts.revenue_by_customer_state(star).select("state", "items", "orders", "customers", "revenue")
    assert rows(cube.sales_by(stored, "customer_state").select("customer_state", "items", "orders", "buyers", "revenue")) == rows(by_state)
    by_month = cube.sales_by(stored, "purchase_month", customer_state="SP")
    assert by_month.columns == ["purchase_month", *cube.MEASURES]
    people = star.dim_customer.where("state = 'SP'").select("sk_customer")
    expected = star.fct_order_items.join(people, "sk_customer").groupBy(F.trunc("sk_date", "month").alias("month"))
    expected = expected.agg(F.count("*"), F.sum("price"), F.sum("freight_value"), F.count_distinct("order_id"), F.count_distinct("sk_customer"))
    assert rows(by_month) == rows(expected)
    assert cube.sales_by(stored).first()["items"] == star.fct_order_items.count()
    with pytest.raises(ValueError, match="colour"):
        cube.sales_by(stored, "colour")


def test_identifiers_are_counted_in_every_subset_after_one_shuffle(spark):
    """Made-up sales: orders spread over months, states and categories, some without an identifier."""
    pick = lambda seed, n: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))
    text = lambda seed: F.nullif(pick(seed, 3).cast("string"), F.lit("0"))
    sales = spark.range(500).select(
        F.nullif(pick(1, 90).cast("string"), F.lit("7")).alias("order_id"),
        F.date_add(F.lit(dt.date(2017, 1, 1)), pick(2, 3).cast("int")).alias("purchase_month"),
        text(3).alias("customer_state"), text(4).alias("seller_state"), text(5).alias(cube.CATEGORY),
    )
    counted = cube._different(sales, "order_id", "orders")
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(order_id") == 1 and plan.count("Exchange hashpartitioning") == 2
    sold, found = sales.collect(), {tuple(r)[:-1]: r.orders for r in counted.collect()}
    expected: dict[tuple, set] = {}
    for n in range(5):
        for subset in combinations(cube.ATTRIBUTES, n):
            for r in sold:
                group = (",".join(subset), *[r[a] if a in subset else None for a in cube.ATTRIBUTES])
                expected.setdefault(group, set()).update({r.order_id} - {None})
    assert found == {group: len(orders) for group, orders in expected.items() if orders}

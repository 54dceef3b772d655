"""Survivors, lookups, type-2 history, data tests and sketches against brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from lakestar.operators.checks import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RELATIONSHIPS,
    UNIQUE,
    UNIQUE_COMBINATION,
    DataTest,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    check_unique_combination,
    run_tests,
)
from lakestar.operators.dedup import first_per_key, max_row_per_key
from lakestar.operators.joins import lookup
from lakestar.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from lakestar.plans.gold import build_int_geolocation, latest_customer_rows

UTC = dt.timezone.utc


def test_latest_customer_row_is_greatest_id_not_latest_order(spark):
    rows = [("a9", "p", "01000", "x", "SP"), ("b1", "p", "02000", "y", "RJ"), ("b1", "p", "01000", "z", "RJ")]
    df = spark.createDataFrame(rows, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    got = latest_customer_rows(df).collect()
    assert [(r.customer_id, r.customer_zip_code_prefix, r.customer_city) for r in got] == [("b1", "01000", "z")]


def test_first_per_key_with_a_hot_key(spark):
    rows = [("hot", i) for i in range(3000)] + [("cold", 5), (None, 7), (None, 2)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(8)
    got = {r.k: r.v for r in first_per_key(df, ["k"], [F.col("v").desc()]).collect()}
    assert got == {"hot": 2999, "cold": 5, None: 7}


def test_mode_breaks_ties_to_lowest_city(spark):
    cities = ["b", "b", "a", "a", None, None, None]
    df = spark.createDataFrame(
        [("01000", "1.0", "2.0", c, "SP") for c in cities] + [("02000", None, None, None, None)],
        "geolocation_zip_code_prefix string, geolocation_lat string, geolocation_lng string, geolocation_city string, geolocation_state string",
    ).select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_lat").cast("double").alias("geolocation_lat"),
        F.col("geolocation_lng").cast("double").alias("geolocation_lng"),
        "geolocation_city",
        "geolocation_state",
    )
    got = {r.zip_code_prefix: (r.city, r.state, r.lat) for r in build_int_geolocation(df).collect()}
    assert got == {"01000": ("a", "SP", 1.0), "02000": (None, None, None)}


def test_max_row_per_key_is_split_invariant(spark):
    random.seed(7)
    rows = [(f"k{random.randint(0, 20)}", random.choice([None, "x", "y"]), random.randint(0, 5)) for _ in range(400)]
    df = spark.createDataFrame(rows, "k string, a string, b int")
    whole = sorted(tuple(r) for r in max_row_per_key(df, "k", ["b"]).collect())
    half = max_row_per_key(df.limit(200), "k", ["b"]).unionByName(df)
    assert sorted(tuple(r) for r in max_row_per_key(half, "k", ["b"]).collect()) == whole
    expected = {}
    for k, a, b in rows:
        cand = (b, a is not None, a or "")
        if k not in expected or cand > expected[k][0]:
            expected[k] = (cand, (k, a, b))
    assert whole == sorted(v[1] for v in expected.values())


def test_lookup_keeps_unmatched_rows_and_repeats_per_match(spark):
    facts = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    dim = spark.createDataFrame([("a", 1), ("a", 2), (None, 9)], "k string, v int")
    got = Counter(tuple(r) for r in lookup(facts, dim, "k", "k", [("v", "v")]).collect())
    assert got == Counter({("a", 1): 1, ("a", 2): 1, ("b", None): 1, (None, None): 1})


COLS = ("customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
TRACKED = ("customer_city", "customer_state")


def _src(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COLS))


def test_checks_treat_null_as_passing_except_not_null(spark):
    df = spark.createDataFrame([("a", "SP", "k1"), ("a", "sp", None), (None, None, "zz")], "u string, s string, fk string")
    parent = spark.createDataFrame([("k1",)], "pk string")
    assert [tuple(r) for r in check_unique(df, "u").collect()] == [("a", 2)]
    assert check_not_null(df, "u").count() == 1
    assert [tuple(r) for r in check_accepted_values(df, "s", ["SP"]).collect()] == [("sp", 1)]
    assert [r.fk for r in check_relationships(df, "fk", parent, "pk").collect()] == ["zz"]
    combo = spark.createDataFrame([(None, 1), (None, 1), ("x", 1)], "a string, b int")
    assert [tuple(r) for r in check_unique_combination(combo, ["a", "b"]).collect()] == [(None, 1, 2)]
    suite = run_tests(
        {"t": df, "p": parent, "c": combo},
        [
            DataTest("t", UNIQUE, ("u",)),
            DataTest("t", NOT_NULL, ("u",)),
            DataTest("t", ACCEPTED_VALUES, ("s",), values=("SP",)),
            DataTest("t", RELATIONSHIPS, ("fk",), to="p", field_name="pk"),
            DataTest("c", UNIQUE_COMBINATION, ("a", "b")),
        ],
    )
    got = {(r.model, r.test_name, r.column_name): (r.failures, r.status) for r in suite.collect()}
    assert got == {
        ("t", UNIQUE, "u"): (1, "fail"),
        ("t", NOT_NULL, "u"): (1, "fail"),
        ("t", ACCEPTED_VALUES, "s"): (1, "fail"),
        ("t", RELATIONSHIPS, "fk"): (1, "fail"),
        ("c", UNIQUE_COMBINATION, "a,b"): (1, "fail"),
    }


def test_heavy_hitters_match_brute_force_with_a_hot_seller(spark):
    random.seed(3)
    sellers = ["hot"] * 3000 + [f"s{random.randint(0, 300)}" for _ in range(6000)] + ["mid"] * 120 + [None] * 500
    df = spark.createDataFrame([(s,) for s in sellers], "seller_id string").repartition(8)
    got = {r.seller_id: r.n for r in heavy_hitters(df, "seller_id", 0.01, 0.005).collect()}
    exact = Counter(sellers)
    n = len(sellers)
    expected = {k: v for k, v in exact.items() if k is not None and v >= 0.01 * n}
    assert got == expected


def test_approx_distinct_is_exact_for_small_sets(spark):
    df = spark.createDataFrame([(i % 7, f"c{i % 97}") for i in range(5000)], "g int, c string")
    got = {r.g: r.n for r in df.groupBy("g").agg(approx_distinct("c").alias("n")).collect()}
    exact = Counter()
    for g in range(7):
        exact[g] = len({f"c{i % 97}" for i in range(5000) if i % 7 == g})
    assert got == dict(exact)


def test_approx_quantiles_rank_within_one_percent(spark):
    random.seed(5)
    values = [random.random() * 100 for _ in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values], "k string, v double")
    row = approx_quantiles(df, ["k"], "v", [0.5, 0.9]).collect()[0]
    ordered = sorted(values)
    for q, got in ((0.5, row.q0), (0.9, row.q1)):
        rank = ordered.index(got) + 1
        assert abs(rank - int(-(-q * len(values) // 1))) <= 0.01 * len(values)


def test_product_pairs_match_brute_force(spark):
    from lakestar.plans.marts import product_pair_counts

    random.seed(11)
    baskets = {f"o{i}": {f"p{random.randint(0, 12)}" for _ in range(random.randint(1, 5))} for i in range(300)}
    rows = [(o, p) for o, ps in baskets.items() for p in ps] + [("o1", None), (None, "p1")]

    class FakeSilver:
        order_items = spark.createDataFrame(rows, "order_id string, product_id string")

    class FakeStar:
        silver = FakeSilver()

    got = {(r.product_a, r.product_b): r.orders for r in product_pair_counts(FakeStar()).collect()}
    counts = Counter()
    for ps in baskets.values():
        for a, b in combinations(sorted(ps), 2):
            counts[(a, b)] += 1
    assert got == {k: v for k, v in counts.items() if v >= 3}

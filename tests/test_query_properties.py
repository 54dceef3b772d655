"""Queries without expected-result SQL, checked against their stated properties or brute force."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from lakestar.plans import jobs
from lakestar.plans.silver import silver_from_folder
from lakestar.sources.bronze import read_bronze


def test_rule_report_explains_every_dropped_row(spark, small_folder):
    report = jobs.silver_rule_report(spark, small_folder).collect()
    assert len(report) == 12
    by_file = jobs.rule_failures_by_file(spark, small_folder)
    per_rule = {(r.silver_table, r.rule): r.failed for r in report}
    summed = {
        (r.silver_table, r.rule): r.f
        for r in by_file.groupBy("silver_table", "rule").agg(F.sum("failed").alias("f")).collect()
    }
    assert summed == {k: v for k, v in per_rule.items() if v > 0}
    s = silver_from_folder(spark, small_folder)
    from lakestar.operators.rules import all_drop_rules_pass
    from lakestar.plans.silver import silver_spec

    for t in ("customers", "orders", "order_items", "products"):
        dropped = s.typed(t).filter(~all_drop_rules_pass(silver_spec(t).rules)).count()
        assert read_bronze(spark, small_folder, t).count() - s.table(t).count() == dropped


def test_gold_suite_has_55_tests_and_agrees_with_single_checks(spark, small_folder):
    suite = {(r.model, r.test_name, r.column_name): r.failures for r in jobs.check_gold_suite(spark, small_folder).collect()}
    assert len(suite) == 55
    assert suite[("fct_order_reviews", "unique", "review_id")] == jobs.check_unique(spark, small_folder).count()
    assert suite[("fct_order_items", "not_null", "sk_customer")] == jobs.check_not_null(spark, small_folder).count()
    assert suite[("dim_customer", "accepted_values", "state")] == jobs.check_accepted_values(spark, small_folder).count()
    assert suite[("fct_order_items", "relationships", "sk_product")] == jobs.check_relationships(spark, small_folder).count()
    assert suite[("fct_order_items", "unique_combination", "order_id,order_item_id")] == (
        jobs.check_unique_combination(spark, small_folder).count()
    )
    assert suite[("dim_date", "unique", "date_day")] == 0


def test_gold_rebuild_counts_and_repeatability(spark, small_folder):
    first = {r.table_name: r.rows for r in jobs.gold_rebuild(spark, small_folder).collect()}
    second = {r.table_name: r.rows for r in jobs.gold_rebuild(spark, small_folder).collect()}
    assert first == second
    for name, n in first.items():
        assert getattr(jobs, name)(spark, small_folder).count() == n


def test_approx_distinct_buyers_within_bounds(spark, small_folder):
    got = {(r.year, r.month): (r.items, r.approx_customers) for r in jobs.approx_distinct_customers_by_month(spark, small_folder).collect()}
    fact = jobs.fct_order_items(spark, small_folder).filter(F.col("sk_date").isNotNull())
    exact = {
        (r.y, r.m): (r.items, r.c)
        for r in fact.groupBy(F.year("sk_date").alias("y"), F.month("sk_date").alias("m"))
        .agg(F.count(F.lit(1)).alias("items"), F.count_distinct("sk_customer").alias("c"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for k, (items, approx) in got.items():
        e_items, e = exact[k]
        assert items == e_items and approx <= items
        assert approx == e if e < 100 else abs(approx - e) <= 0.05 * e


def test_heavy_hitter_sellers_within_bounds(spark, small_folder):
    got = {r.seller_id: r.approx_items for r in jobs.approx_seller_heavy_hitters(spark, small_folder).collect()}
    items = jobs.silver_order_items(spark, small_folder)
    n = items.count()
    exact = {r.seller_id: r["count"] for r in items.groupBy("seller_id").count().collect() if r.seller_id is not None}
    for s, c in exact.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.005 * n:
            assert s not in got
    for s, a in got.items():
        assert abs(a - exact[s]) <= 0.005 * n


def test_delivery_quantiles_rank_bound(spark, small_folder):
    got = jobs.delivery_days_quantiles(spark, small_folder).collect()
    orders = jobs.orders_current(spark, small_folder).filter(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    )
    days = defaultdict(list)
    for r in orders.collect():
        d = (r.order_delivered_customer_date - r.order_purchase_timestamp).total_seconds() / 86400
        days[(r.order_purchase_timestamp.year, r.order_purchase_timestamp.month)].append(d)
    assert {(r.year, r.month) for r in got} == set(days)
    for r in got:
        values = sorted(days[(r.year, r.month)])
        assert r.delivered == len(values)
        for q, v in ((0.5, r.p50_days), (0.9, r.p90_days)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v, abs_tol=1e-9)]
            assert ranks and min(abs(k - target) for k in ranks) <= math.ceil(0.01 * len(values))


def test_history_has_one_open_version_and_no_overlaps(spark, small_folder):
    for hist in (jobs.snap_dim_customers(spark, small_folder), jobs.snapshot_replay_monthly(spark, small_folder)):
        versions = defaultdict(list)
        for r in hist.collect():
            versions[r.customer_unique_id].append((r.valid_from, r.valid_to))
        for spans in versions.values():
            spans.sort()
            assert sum(1 for _, end in spans if end is None) == 1
            for (a_from, a_to), (b_from, _) in zip(spans, spans[1:]):
                assert a_to is not None and a_to <= b_from


def test_relocations_and_city_at_purchase_match_brute_force(spark, tiny_folder):
    hist = jobs.snapshot_replay_monthly(spark, tiny_folder).collect()
    by_person = defaultdict(list)
    for r in hist:
        by_person[r.customer_unique_id].append(r)
    moves = Counter()
    people = defaultdict(set)
    for p, vs in by_person.items():
        vs.sort(key=lambda v: v.valid_from)
        for a, b in zip(vs, vs[1:]):
            if a.valid_to == b.valid_from:
                moves[(a.customer_state, b.customer_state)] += 1
                people[(a.customer_state, b.customer_state)].add(p)
    got = {(r.from_state, r.to_state): (r.moves, r.persons) for r in jobs.customer_relocations(spark, tiny_folder).collect()}
    assert got == {k: (v, len(people[k])) for k, v in moves.items()}

    at_purchase = {r.order_id: r for r in jobs.orders_with_city_at_purchase(spark, tiny_folder).collect()}
    for r in at_purchase.values():
        t = r.order_purchase_timestamp
        match = [
            v for v in by_person.get(r.customer_unique_id, [])
            if r.customer_unique_id is not None and v.valid_from <= t and (v.valid_to is None or t < v.valid_to)
        ]
        expected = (match[0].customer_city, match[0].customer_state) if match else (None, None)
        assert (r.customer_city, r.customer_state) == expected


def test_duplicate_key_report_counts(spark, small_folder):
    got = {r.silver_table: r for r in jobs.silver_duplicate_keys(spark, small_folder).collect()}
    s = silver_from_folder(spark, small_folder)
    rows = s.orders.collect()
    keys = Counter(r.order_id for r in rows)
    content = Counter(tuple(v for k, v in r.asDict().items() if k != "landed_file") for r in rows)
    r = got["orders"]
    assert (r.rows, r.distinct_keys, r.duplicate_keys) == (len(rows), len(keys), sum(1 for v in keys.values() if v > 1))
    assert r.identical_extra_rows == len(rows) - len(content)
    assert set(got) == {"customers", "orders", "order_items", "order_payments", "order_reviews", "products", "sellers", "category_translation"}


def test_city_names_collapse_case_and_accent_variants(spark, small_folder):
    df = jobs.city_name_normalization(spark, small_folder)
    assert df.filter(F.col("canonical_city").isNull()).count() == 0
    per_key = df.groupBy(F.coalesce(F.upper(F.trim("state")), F.lit("")).alias("s"), "city_key").agg(
        F.count_distinct("canonical_city").alias("n")
    )
    assert per_key.filter(F.col("n") > 1).count() == 0
    total = sum(r.rows for r in df.collect())
    s = silver_from_folder(spark, small_folder)
    expected = sum(
        t.filter(F.col(c).isNotNull()).count()
        for t, c in ((s.customers, "customer_city"), (s.sellers, "seller_city"), (s.geolocation, "geolocation_city"))
    )
    assert total == expected


def test_snapshot_runs_see_only_landed_rows(spark, tiny_folder):
    hist = jobs.snap_dim_customers(spark, tiny_folder)
    first = dt.datetime(2018, 1, 1)
    early_people = {
        r.customer_unique_id
        for r in silver_from_folder(spark, tiny_folder).customers.filter(
            F.col("landed_file.file_modification_time") < F.lit(dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc))
        ).collect()
    }
    assert {r.customer_unique_id for r in hist.collect() if r.valid_from == first} == early_people


def test_measures_by_attributes_equal_the_mart(spark, small_folder):
    from lakestar.plans.gold import star_from_folder
    from lakestar.plans.marts import measures_by

    star = star_from_folder(spark, small_folder)
    generic = measures_by(star, "fct_order_items", ["dim_date.year", "dim_date.month", "dim_seller.seller_state"])
    got = {(r.year, r.month, r.seller_state): (r.rows, r.sum_price, r.sum_freight_value) for r in generic.collect()}
    mart = jobs.revenue_by_seller_state_month(spark, small_folder).collect()
    assert got == {(r.year, r.month, r.seller_state): (r.items, r.revenue, r.freight) for r in mart}
    scores = measures_by(star, "fct_order_reviews", ["dim_customer.state"]).columns
    assert scores == ["state", "rows", "avg_review_score"]


def test_state_moves_by_month_match_brute_force(spark, tiny_folder):
    hist = jobs.snapshot_replay_monthly(spark, tiny_folder).collect()
    by_person = defaultdict(list)
    for r in hist:
        by_person[r.customer_unique_id].append(r)
    moves = Counter()
    persons = defaultdict(set)
    for p, vs in by_person.items():
        vs.sort(key=lambda v: v.valid_from)
        for a, b in zip(vs, vs[1:]):
            if a.valid_to == b.valid_from and a.customer_state != b.customer_state:
                key = (b.valid_from.year, b.valid_from.month)
                moves[key] += 1
                persons[key].add(p)
    got = {(r.year, r.month): (r.moves, r.persons) for r in jobs.customer_state_moves_by_month(spark, tiny_folder).collect()}
    assert got == {k: (v, len(persons[k])) for k, v in moves.items()}

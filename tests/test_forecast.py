"""Demand forecast against the mean of the learned months, and on rows made up for the test."""

from __future__ import annotations

import pytest

from lakestar.plans import jobs
from lakestar.plans.forecast import category_demand_forecast


def test_forecast_beats_the_mean(spark, small_folder):
    sales = jobs.monthly_category_revenue(spark, small_folder).where("year is not null").collect()
    found = jobs.category_demand_forecast(spark, small_folder).collect()
    learned = [r for r in sales if (2016, 9) <= (r.year, r.month) <= (2018, 9)]
    mean = sum(r["items"] for r in learned) / 25
    off = simple = 0
    for month in (10, 11, 12):
        rows = [r for r in found if (r.year, r.month) == (2018, month)]
        assert len(rows) == len({r.english_category_name for r in learned})
        assert all(r.forecast_items >= 0 for r in rows)
        true = sum(r["items"] for r in rows)
        off += abs(sum(r.forecast_items for r in rows) - true)
        simple += abs(mean - true)
    assert off <= 0.6 * simple


def test_straight_growth_goes_on(spark):
    rows = [(2018, m, c, n * m) for m in range(1, 13) for c, n in (("a", 3), (None, 1))]
    sales = spark.createDataFrame(rows, "year int, month int, english_category_name string, items long")
    found = category_demand_forecast(sales, first=(2018, 1), last=(2018, 12), ahead=2)
    values = {(r.year, r.month, r.english_category_name): r.forecast_items for r in found.collect()}
    assert values.keys() == {(2019, m, c) for m in (1, 2) for c in ("a", None)}
    assert sum(v for (_, m, _), v in values.items() if m == 1) == pytest.approx(52)
    assert category_demand_forecast(sales.limit(0)).count() == 0

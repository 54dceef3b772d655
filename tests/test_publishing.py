"""Named tables, single-table rebuilds and the order lifecycle fact."""

from __future__ import annotations

import pytest

from lakestar.plans import jobs


def test_lifecycle_has_one_row_per_current_order(spark, odd_folder):
    fact = jobs.fct_order_lifecycle(spark, odd_folder)
    orders = jobs.orders_current(spark, odd_folder)
    assert fact.count() == orders.count() == fact.select("order_id").distinct().count()
    unpaid = jobs.payment_reconciliation(spark, odd_folder).select("order_id", "items_total", "paid_total")
    assert fact.where("items_total != paid_total").select(unpaid.columns).exceptAll(unpaid).isEmpty()

"""Data tests declared on the gold tables, and single-test reports.

The suite holds 55 tests over the eight gold tables: uniqueness and presence of keys,
calendar attributes and measures, accepted value lists, foreign keys of every fact against
its dimensions, and the composite grains of the item and payment facts.  Orphans and
malformed dates make some of them fail on real data; the suite reports, it does not raise.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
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
from lakestar.operators.stored_checks import StoredChecks
from lakestar.plans.gold import Star
from lakestar.plans.silver import ORDER_STATUSES, SILVER_GRAINS, SILVER_LINKS, Silver

# The 27 Brazilian state codes accepted for customer and seller states.
STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)
# Payment types accepted by the payment fact.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")


def gold_tests() -> list[DataTest]:
    """The declared tests of the gold models."""
    tests: list[DataTest] = []

    def unique_and_present(model: str, *cols: str) -> None:
        for c in cols:
            tests.append(DataTest(model, UNIQUE, (c,)))
            tests.append(DataTest(model, NOT_NULL, (c,)))

    def present(model: str, *cols: str) -> None:
        tests.extend(DataTest(model, NOT_NULL, (c,)) for c in cols)

    def accepted(model: str, col: str, values: tuple) -> None:
        tests.append(DataTest(model, ACCEPTED_VALUES, (col,), values=values))

    def refers(model: str, col: str, to: str, field_name: str) -> None:
        tests.append(DataTest(model, RELATIONSHIPS, (col,), to=to, field_name=field_name))

    unique_and_present("int_geolocation", "zip_code_prefix")
    unique_and_present("dim_customer", "sk_customer", "customer_unique_id")
    accepted("dim_customer", "state", STATES)
    unique_and_present("dim_product", "sk_product", "product_id")
    unique_and_present("dim_seller", "sk_seller", "seller_id")
    accepted("dim_seller", "seller_state", STATES)
    unique_and_present("dim_date", "date_day")
    present("dim_date", "year", "quarter", "month", "day_of_week", "is_weekend")
    accepted("dim_date", "quarter", (1, 2, 3, 4))
    accepted("dim_date", "day_of_week", (1, 2, 3, 4, 5, 6, 7))
    accepted("dim_date", "is_weekend", (True, False))

    present("fct_order_items", "order_id", "order_item_id", "sk_customer", "sk_date", "price")
    accepted("fct_order_items", "order_status", ORDER_STATUSES)
    refers("fct_order_items", "sk_customer", "dim_customer", "sk_customer")
    refers("fct_order_items", "sk_product", "dim_product", "sk_product")
    refers("fct_order_items", "sk_seller", "dim_seller", "sk_seller")
    refers("fct_order_items", "sk_date", "dim_date", "date_day")
    tests.append(DataTest("fct_order_items", UNIQUE_COMBINATION, ("order_id", "order_item_id")))

    present("fct_order_payments", "order_id", "payment_sequential", "sk_customer", "sk_date", "payment_value")
    accepted("fct_order_payments", "payment_type", PAYMENT_TYPES)
    refers("fct_order_payments", "sk_customer", "dim_customer", "sk_customer")
    refers("fct_order_payments", "sk_date", "dim_date", "date_day")
    tests.append(DataTest("fct_order_payments", UNIQUE_COMBINATION, ("order_id", "payment_sequential")))

    unique_and_present("fct_order_reviews", "review_id")
    present("fct_order_reviews", "order_id", "sk_customer", "sk_date", "review_score")
    accepted("fct_order_reviews", "review_score", (1, 2, 3, 4, 5))
    refers("fct_order_reviews", "sk_customer", "dim_customer", "sk_customer")
    refers("fct_order_reviews", "sk_date", "dim_date", "date_day")
    return tests


def gold_suite(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Results of every gold test over ``tables`` (gold table name -> frame)."""
    return run_tests(tables, gold_tests())


def silver_tests() -> list[DataTest]:
    """Keys, listed values and parents of the silver tables."""
    tests = [DataTest(table, UNIQUE_COMBINATION, grain) for table, grain in SILVER_GRAINS.items()]
    tests += [DataTest(table, NOT_NULL, (c,)) for table, grain in SILVER_GRAINS.items() for c in grain]
    tests += [DataTest(child, RELATIONSHIPS, (c,), to=parent, field_name=p) for child, c, parent, p in SILVER_LINKS]
    return tests + [
        DataTest("customers", ACCEPTED_VALUES, ("customer_state",), values=STATES),
        DataTest("sellers", ACCEPTED_VALUES, ("seller_state",), values=STATES),
        DataTest("order_payments", ACCEPTED_VALUES, ("payment_type",), values=PAYMENT_TYPES),
    ]


def check_landed_rows(
    checks: StoredChecks, silver: Silver, run: str, since: dt.datetime | None = None, before: dt.datetime | None = None
) -> None:
    """Add to ``checks``, as ``run``, the silver rows that landed from ``since`` on and ``before`` a time."""
    landed = F.col("landed_file.file_modification_time")
    new = F.lit(True)
    if since is not None:
        new &= landed >= F.lit(since)
    if before is not None:  # rows of unknown time come first
        new &= landed.isNull() | (landed < F.lit(before))
    checks.add(run, {table: silver.table(table).where(new) for table in SILVER_GRAINS})


def duplicate_review_ids(star: Star) -> DataFrame:
    return check_unique(star.fct_order_reviews, "review_id").select("review_id", "n")


def items_missing_customer(star: Star) -> DataFrame:
    return check_not_null(star.fct_order_items, "sk_customer").select(
        "order_id", "order_item_id", "order_status", "price"
    )


def customer_states_outside_list(star: Star) -> DataFrame:
    return check_accepted_values(star.dim_customer, "state", STATES).select("state", "n")


def items_with_unknown_product(star: Star) -> DataFrame:
    return check_relationships(
        star.fct_order_items, "sk_product", star.dim_product, "sk_product"
    ).select("order_id", "order_item_id", "sk_product")


def repeated_item_grain(star: Star) -> DataFrame:
    return check_unique_combination(star.fct_order_items, ["order_id", "order_item_id"]).select(
        "order_id", "order_item_id", F.col("n")
    )

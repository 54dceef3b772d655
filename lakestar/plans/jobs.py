"""Runnable warehouse jobs.

Every job takes a session and the folder holding the bronze tables and returns a DataFrame.
Jobs are lazy where they can be: the silver layer and the star are plans over the bronze
tables, and Catalyst prunes each job down to the columns and rows it needs.  Jobs that keep
state between runs (history, rebuilds) write below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakestar.operators.stored_checks import StoredChecks
from lakestar.plans import changes, cities, cube, forecast, history, hubs, marts, operations, publishing, quality, restatements, silver
from lakestar.plans.delivery_estimate import delivery_time_prediction as predict_delivery_time
from lakestar.plans.gold import GOLD_TABLES, Star, star_from_folder, surviving_seller_rows
from lakestar.plans.lifecycle import build_fct_order_lifecycle
from lakestar.plans.rebuild import rebuild_gold, table_sizes
from lakestar.session import new_work_dir
from lakestar.sources.bronze import bronze_files, bronze_path, read_bronze
from lakestar.sources.tables import VersionedTable
from lakestar.streaming.tables import SilverStream, read_silver, refresh_silver_tables


def _star(spark: SparkSession, folder: str) -> Star:
    return star_from_folder(spark, folder)


def _stored_silver(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the bronze rows of ``table`` into a silver table, record its rule counts, read it."""
    schema = read_bronze(spark, folder, table).schema
    work = new_work_dir(spark, "silver")
    source, name = bronze_files(spark, folder, table)
    stream = SilverStream(
        table, source, schema, f"{work}/{table}", f"{work}/checkpoints/{table}",
        metrics_path=f"{work}/rule_counts", file_glob=name,
    )
    refresh_silver_tables(spark, [stream])
    return read_silver(spark, table, schema, stream.silver_path)


def _stored_gold(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write a gold table as a whole and return the stored copy."""
    return VersionedTable(spark, f"{new_work_dir(spark, 'gold')}/{table}").commit(_star(spark, folder).table(table))


# --------------------------------------------------------------------------- silver tables


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer rows with an id and a zip prefix in 0..99999; text unchanged."""
    return _stored_silver(spark, folder, "customers")


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with typed lifecycle times, an order and customer id and a known status."""
    return _stored_silver(spark, folder, "orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items with typed ids and money and a strictly positive price."""
    return _stored_silver(spark, folder, "order_items")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products with typed sizes, an id and no non-positive size."""
    return _stored_silver(spark, folder, "products")


def silver_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Geolocation points with coordinates typed as doubles; nothing dropped."""
    return _star(spark, folder).silver.geolocation


def silver_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments with typed sequence, instalments and value; nothing dropped."""
    return _star(spark, folder).silver.order_payments


def silver_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews with an integer score and dates as text; nothing dropped."""
    return _star(spark, folder).silver.order_reviews


def silver_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Seller rows unchanged."""
    return _star(spark, folder).silver.sellers


def silver_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Category translation rows unchanged."""
    return _star(spark, folder).silver.category_translation


# --------------------------------------------------------------------------- silver reports


def silver_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per named row rule over the bronze rows."""
    return silver.silver_rule_report(_star(spark, folder).silver)


def rule_failures_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Row-rule failures broken down by landing file."""
    return silver.rule_failures_by_file(_star(spark, folder).silver)


def cast_failure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed values per typed column that the silver casts turn into NULL."""
    return silver.cast_failure_report(_star(spark, folder).silver)


def silver_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated grain keys and exact copies per silver table."""
    return silver.silver_duplicate_keys(_star(spark, folder).silver)


def orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows without a parent row, per link of the order model."""
    return silver.orphan_report(_star(spark, folder).silver)


def untranslated_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Product categories without an English name, with their product rows."""
    return silver.untranslated_categories(_star(spark, folder).silver)


def seller_conflicting_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers whose rows disagree on address, with the city the dimension keeps."""
    s = _star(spark, folder).silver
    return silver.seller_conflicting_rows(s, surviving_seller_rows(s.sellers))


# --------------------------------------------------------------------------- gold tables


def int_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """One row per zip prefix: mean coordinates, most frequent city and state."""
    return _stored_gold(spark, folder, "int_geolocation")


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension."""
    return _star(spark, folder).dim_date


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products with English category and hashed key."""
    return _stored_gold(spark, folder, "dim_product")


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Type-1 person dimension with coordinates."""
    return _stored_gold(spark, folder, "dim_customer")


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Seller dimension: one fixed survivor per seller, with coordinates."""
    return _stored_gold(spark, folder, "dim_seller")


def fct_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Item fact with customer, product, seller and purchase-date keys."""
    return _stored_gold(spark, folder, "fct_order_items")


def fct_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payment fact with customer and purchase-date keys."""
    return _stored_gold(spark, folder, "fct_order_payments")


def fct_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Review fact dated by the review's own date."""
    return _stored_gold(spark, folder, "fct_order_reviews")


def gold_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all gold tables into a fresh folder and report their row counts."""
    written = rebuild_gold(_star(spark, folder), new_work_dir(spark, "gold"))
    return table_sizes(written)


# --------------------------------------------------------------------------- data tests


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Review ids repeated in the review fact."""
    return quality.duplicate_review_ids(_star(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Item fact rows without a customer key."""
    return quality.items_missing_customer(_star(spark, folder))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Customer states outside the 27 accepted codes."""
    return quality.customer_states_outside_list(_star(spark, folder))


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Item fact rows whose product key has no product dimension row."""
    return quality.items_with_unknown_product(_star(spark, folder))


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated (order_id, order_item_id) grains in the item fact."""
    return quality.repeated_item_grain(_star(spark, folder))


def check_gold_suite(spark: SparkSession, folder: str) -> DataFrame:
    """All 55 gold data tests, run over freshly rebuilt gold tables."""
    written = rebuild_gold(_star(spark, folder), new_work_dir(spark, "gold"))
    return quality.gold_suite(written)


def check_new_silver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Tests of keys, values and links of the silver tables, kept up in two runs as rows land."""
    tables, checks = _star(spark, folder).silver, StoredChecks(spark, new_work_dir(spark, "checks"), quality.silver_tests())
    first_run = history.TWO_RUN_TIMES[0]
    quality.check_landed_rows(checks, tables, "first", before=first_run)
    quality.check_landed_rows(checks, tables, "second", since=first_run)
    return checks.results()


# --------------------------------------------------------------------------- marts


def monthly_category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly item revenue and freight by English category."""
    return marts.monthly_category_revenue(_star(spark, folder))


def revenue_by_seller_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Item revenue and freight by seller state and purchase month."""
    return marts.revenue_by_seller_state_month(_star(spark, folder))


def payment_value_by_type_month(spark: SparkSession, folder: str) -> DataFrame:
    """Payment value and count by type and purchase month."""
    return marts.payment_value_by_type_month(_star(spark, folder))


def average_rating_by_state_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score by customer state and review month."""
    return marts.average_rating_by_state_month(_star(spark, folder))


def average_rating_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score per English category of the order's items."""
    return marts.average_rating_by_category(_star(spark, folder))


def drill_across_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Item, payment and review summaries combined by month."""
    return marts.drill_across_monthly(_star(spark, folder))


def revenue_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders, buyers and revenue by customer state."""
    return marts.revenue_by_customer_state(_star(spark, folder))


def weekend_weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Weekend against weekday revenue per year."""
    return marts.weekend_weekday_revenue(_star(spark, folder))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """Per person: orders, spend, payments, first and last purchase."""
    return marts.customer_lifetime_value(_star(spark, folder))


def top_sellers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Ten highest-revenue sellers per purchase month."""
    return marts.top_sellers_by_month(_star(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Five most-sold products per English category."""
    return marts.top_products_per_category(_star(spark, folder))


def freight_ratio_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Freight relative to price by English category."""
    return marts.freight_ratio_by_category(_star(spark, folder))


def installment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Payments by instalment count within each payment type."""
    return marts.installment_distribution(_star(spark, folder))


def monthly_active_sellers(spark: SparkSession, folder: str) -> DataFrame:
    """Active and first-time sellers per month."""
    return marts.monthly_active_sellers(_star(spark, folder))


def seller_customer_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean seller-to-buyer distance by seller and customer state."""
    return marts.seller_customer_distance(_star(spark, folder))


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Items and estimated distinct buyers per purchase month."""
    return marts.approx_distinct_customers_by_month(_star(spark, folder))


def approx_seller_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers with at least 1% of all items."""
    return marts.approx_seller_heavy_hitters(_star(spark, folder))


def product_pair_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Product pairs bought together in at least three orders."""
    return marts.product_pair_counts(_star(spark, folder))


# --------------------------------------------------------------------------- operations


def orders_current(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per order (latest landing file wins)."""
    return operations.current_orders(_star(spark, folder).silver.orders)


def delivery_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery time of delivered orders by customer state."""
    star = _star(spark, folder)
    return operations.delivery_time_by_state(star.silver, star)


def delivery_days_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile delivery days per purchase month."""
    return operations.delivery_days_quantiles(_star(spark, folder).silver)


def late_delivery_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Share of late deliveries by purchase month."""
    return operations.late_delivery_rate_by_month(_star(spark, folder).silver)


def review_score_vs_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Mean review score by delivery delay in days."""
    return operations.review_score_vs_delivery_delay(_star(spark, folder).silver)


def order_status_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Current orders by purchase month and status."""
    return operations.order_status_by_month(_star(spark, folder).silver)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose payments differ from items plus freight."""
    return operations.payment_reconciliation(_star(spark, folder).silver)


def review_response_time_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Review answer rate and delay by review month."""
    return operations.review_response_time_by_month(_star(spark, folder).silver)


def repeat_purchase_share(spark: SparkSession, folder: str) -> DataFrame:
    """First against repeat orders per purchase month."""
    return operations.repeat_purchase_share(_star(spark, folder).silver)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly buyer cohorts and their activity in later months."""
    return operations.customer_cohort_retention(_star(spark, folder).silver)


def bronze_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How many months after their event order and review rows land."""
    return operations.bronze_arrival_lag(_star(spark, folder).silver)


def daily_order_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per purchase day over the whole order table."""
    return operations.daily_order_counts(_star(spark, folder).silver.orders)


# --------------------------------------------------------------------------- history


def snap_dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 person history after the 2018-01-01 and 2019-03-01 snapshot runs."""
    s = _star(spark, folder).silver
    return history.snapshot_history(spark, s, history.TWO_RUN_TIMES, "snap_dim_customers")


def snapshot_replay_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 person history replayed with one snapshot run per month."""
    s = _star(spark, folder).silver
    return history.replay_history(s.customers, history.MONTHLY_RUN_TIMES)


def customer_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between states recorded in the monthly customer history."""
    return history.customer_relocations(snapshot_replay_monthly(spark, folder))


def orders_with_city_at_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the buyer's city and state valid at purchase time."""
    s = _star(spark, folder).silver
    hist = history.replay_history(s.customers, history.MONTHLY_RUN_TIMES)
    return history.orders_with_city_at_purchase(s, hist)


def city_name_normalization(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical city names for every landed city spelling of customers, sellers and points."""
    return cities.city_name_normalization(_star(spark, folder).silver)


def seller_delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, late share and mean delivery days by seller state."""
    star = _star(spark, folder)
    return operations.seller_delivery_performance(star.silver, star)


def customer_state_moves_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between states per month, from the monthly customer history."""
    return history.state_moves_by_month(snapshot_replay_monthly(spark, folder))



# --------------------------------------------------------------------------- named tables


def fct_order_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: milestone dates, waiting times, totals and review score per current order."""
    root = new_work_dir(spark, "gold")
    return VersionedTable(spark, f"{root}/fct_order_lifecycle").commit(build_fct_order_lifecycle(_star(spark, folder)))


def publish_named_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store all layers under schema-qualified names and list every column that a name answers with."""
    star = _star(spark, folder)
    root = new_work_dir(spark, "named")
    shown = {t: t for t in silver.SILVER_TABLES} | {"category_translation": "product_category_name_translation"}
    names = [publishing.publish(spark, "bronze", shown[t], bronze_path(folder, t)) for t in silver.SILVER_TABLES]
    names += [publishing.store_and_publish(star.silver.table(t), "silver", shown[t], root) for t in silver.SILVER_TABLES]
    names.append(publishing.store_and_publish(snap_dim_customers(spark, folder), "snapshots", "snap_dim_customers", root))
    rebuild_gold(star, f"{root}/gold")
    for table in GOLD_TABLES:
        versions = VersionedTable(spark, f"{root}/gold/{table}")
        names.append(publishing.publish(spark, "gold", table, versions.path(versions.latest_version())))
    return publishing.describe_columns(spark, names)


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Items each category will sell in the last quarter of 2018, learned from the months before."""
    return forecast.category_demand_forecast(monthly_category_revenue(spark, folder))


def delivery_time_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """True and predicted delivery days of orders purchased from July 2018 on, learned from earlier ones."""
    return predict_delivery_time(_star(spark, folder).silver)


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of past months after each landing month that changed it."""
    tables = _star(spark, folder).silver
    return restatements.revenue_restatements(tables.orders, tables.order_items)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Item sales by every subset of month, customer state, seller state and category, stored."""
    return cube.build_sales_cube(_star(spark, folder), new_work_dir(spark, "cube"))


def item_fact_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Signed changes of the item fact by landing month, stored, and monthly revenue kept up from them."""
    root = new_work_dir(spark, "item_fact_changes")
    feed = changes.ChangeFeed(spark, root)
    feed.publish(changes.item_fact_changes(_star(spark, folder)))
    changes.follow_monthly_revenue(feed, VersionedTable(spark, f"{root}/monthly_revenue"))
    return feed.read()


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Each seller's sales, cancellations, late handovers and reviews by purchase month."""
    return operations.seller_scorecard(_star(spark, folder).silver)


def distribution_hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Ten places for distribution centres, with the orders nearest to each and their mean distance."""
    star = _star(spark, folder)
    return hubs.distribution_hubs(hubs.order_places(star.silver, star.dim_customer))

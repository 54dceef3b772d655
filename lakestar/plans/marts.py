"""Analytic marts over the star schema.

Every mart aggregates a fact joined to the dimensions it needs.  Facts of different grain are
summarised separately and combined afterwards (drill-across), never joined row to row.
Measures: price, freight and payment value are additive; instalments and review scores are
averaged; distinct counts use exact two-phase aggregation unless the mart is approximate.

Skew notes: all groupings aggregate partially before the shuffle, top-k rankings are limited
per task before the shuffle, and the seller with a tenth of the items is therefore combined
map-side rather than shipped row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.functions.geo import haversine_km
from lakestar.operators.dedup import top_n_per_key
from lakestar.operators.measures import DimensionJoin, aggregate_over, drill_across
from lakestar.operators.sketches import approx_distinct, heavy_hitters
from lakestar.plans.gold import Star


def _with_year_month(fact: DataFrame, star: Star, extra: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows with calendar ``year`` and ``month`` (and ``extra`` attributes) of sk_date."""
    cal = star.dates().select(F.col("date_day").alias("__day"), "year", "month", *extra)
    return fact.join(cal, F.col("sk_date") == F.col("__day"), "left").drop("__day")


def _products(star: Star) -> DataFrame:
    return star.dim_product.select(
        F.col("sk_product").alias("__sk_product"), "product_id", "english_category_name"
    )


def monthly_category_revenue(star: Star) -> DataFrame:
    """Items, revenue and freight by purchase year, month and English category."""
    fact = _with_year_month(star.fct_order_items, star)
    joined = fact.join(_products(star), F.col("sk_product") == F.col("__sk_product"), "left")
    return joined.groupBy("year", "month", "english_category_name").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"),
    )


def freight_ratio_by_category(star: Star) -> DataFrame:
    """Freight relative to price per English category."""
    joined = star.fct_order_items.join(
        _products(star), F.col("sk_product") == F.col("__sk_product"), "left"
    )
    return (
        joined.groupBy("english_category_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum("price").alias("revenue"),
            F.sum("freight_value").alias("freight"),
        )
        .withColumn(
            "freight_ratio",
            F.when(
                F.col("revenue") != 0, F.col("freight").cast("double") / F.col("revenue").cast("double")
            ),
        )
    )


def top_products_per_category(star: Star, n: int = 5) -> DataFrame:
    """The ``n`` most-sold products of each English category (rank 1 = most items)."""
    fact = star.fct_order_items.filter(F.col("sk_product").isNotNull())
    joined = fact.join(_products(star), F.col("sk_product") == F.col("__sk_product"), "inner")
    per_product = joined.groupBy("english_category_name", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")
    )
    ranked = top_n_per_key(
        per_product,
        ["english_category_name"],
        [F.col("items").desc(), F.col("revenue").desc_nulls_last(), F.col("product_id").asc()],
        n,
    )
    return ranked.select("english_category_name", F.col("rank").cast("int"), "product_id", "items", "revenue")


def top_sellers_by_month(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` sellers with the highest item revenue in each purchase month."""
    fact = star.fct_order_items.filter(F.col("sk_date").isNotNull() & F.col("sk_seller").isNotNull())
    fact = _with_year_month(fact, star)
    sellers = star.dim_seller.select(F.col("sk_seller").alias("__sk_seller"), "seller_id")
    joined = fact.join(sellers, F.col("sk_seller") == F.col("__sk_seller"), "inner")
    per_seller = joined.groupBy("year", "month", "seller_id").agg(
        F.sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    ranked = top_n_per_key(
        per_seller,
        ["year", "month"],
        [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()],
        n,
    )
    return ranked.select("year", "month", F.col("rank").cast("int"), "seller_id", "revenue", "items")


def revenue_by_seller_state_month(star: Star) -> DataFrame:
    """Items, revenue and freight by purchase month and seller state."""
    return aggregate_over(
        star.fct_order_items,
        [
            DimensionJoin(star.dates(), "sk_date", "date_day", ("year", "month")),
            DimensionJoin(star.dim_seller, "sk_seller", "sk_seller", ("seller_state",)),
        ],
        ["year", "month", "seller_state"],
        {
            "items": F.count(F.lit(1)),
            "revenue": F.sum("price"),
            "freight": F.sum("freight_value"),
        },
    )


def revenue_by_customer_state(star: Star) -> DataFrame:
    """Items, orders, buyers and revenue by customer state."""
    people = star.dim_customer.select(F.col("sk_customer").alias("__sk_customer"), "state")
    joined = star.fct_order_items.join(people, F.col("sk_customer") == F.col("__sk_customer"), "left")
    return joined.groupBy("state").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("sk_customer").alias("customers"),
        F.sum("price").alias("revenue"),
    )


def weekend_weekday_revenue(star: Star) -> DataFrame:
    """Items, revenue and mean price per year, split by weekend and weekday purchases."""
    fact = _with_year_month(star.fct_order_items, star, ("is_weekend",))
    return fact.groupBy("year", "is_weekend").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        # Exact decimal sum over the count: the mean does not depend on summation order.
        (F.sum("price").cast("double") / F.count("price")).alias("avg_price"),
    )


def payment_value_by_type_month(star: Star) -> DataFrame:
    """Payment count and value by purchase month and payment type; instalments averaged."""
    fact = _with_year_month(star.fct_order_payments, star)
    return fact.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").alias("payment_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def installment_distribution(star: Star) -> DataFrame:
    """Payments per instalment count within each payment type, with the share of the type."""
    per_count = star.fct_order_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("payment_value")
    )
    # Shares need the type total: a window over the (small) aggregated rows, not the facts.
    from pyspark.sql import Window

    per_type = Window.partitionBy("payment_type")
    return per_count.withColumn(
        "share_of_type", F.col("payments") / F.sum("payments").over(per_type)
    )


def average_rating_by_state_month(star: Star) -> DataFrame:
    """Review count and mean score by review month and customer state."""
    fact = _with_year_month(star.fct_order_reviews, star)
    people = star.dim_customer.select(F.col("sk_customer").alias("__sk_customer"), "state")
    joined = fact.join(people, F.col("sk_customer") == F.col("__sk_customer"), "left")
    return joined.groupBy("year", "month", "state").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_score").alias("scored"),
        F.avg("review_score").alias("avg_score"),
    )


def average_rating_by_category(star: Star) -> DataFrame:
    """Mean review score per English category of the reviewed order's items."""
    pairs = (
        star.fct_order_items.join(_products(star), F.col("sk_product") == F.col("__sk_product"), "left")
        .select(F.col("order_id").alias("__order_id"), "english_category_name")
        .distinct()
    )
    joined = star.fct_order_reviews.join(pairs, F.col("order_id") == F.col("__order_id"), "inner")
    return joined.groupBy("english_category_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )


def drill_across_monthly(star: Star) -> DataFrame:
    """Item, payment and review summaries per month, combined without multiplying rows.

    Each fact is aggregated on its own to one row per month; the three small summaries are
    stacked and merged by a final grouping (NULL months group together), so no fact row
    meets another fact's rows.
    """
    items = _with_year_month(star.fct_order_items, star).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("item_revenue")
    )
    payments = _with_year_month(star.fct_order_payments, star).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_value").alias("payment_value")
    )
    reviews = _with_year_month(star.fct_order_reviews, star).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")
    )
    return drill_across([items, payments, reviews], ["year", "month"], counts=["items", "payments", "reviews"])


def customer_lifetime_value(star: Star) -> DataFrame:
    """Per person: orders, item spend, payments, first and last purchase day."""
    items = (
        star.fct_order_items.filter(F.col("sk_customer").isNotNull())
        .groupBy(F.col("sk_customer").alias("__sk_i"))
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.sum(
                F.coalesce(F.col("price"), F.lit(0)) + F.coalesce(F.col("freight_value"), F.lit(0))
            ).alias("item_spend"),
            F.min("sk_date").alias("first_purchase"),
            F.max("sk_date").alias("last_purchase"),
        )
    )
    paid = (
        star.fct_order_payments.filter(F.col("sk_customer").isNotNull())
        .groupBy(F.col("sk_customer").alias("__sk_p"))
        .agg(F.sum("payment_value").alias("paid"))
    )
    people = star.dim_customer.select("sk_customer", "customer_unique_id")
    joined = people.join(items, F.col("sk_customer") == F.col("__sk_i"), "left").join(
        paid, F.col("sk_customer") == F.col("__sk_p"), "left"
    )
    return joined.select(
        "customer_unique_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("item_spend"), F.lit(0)).cast("decimal(23,2)").alias("item_spend"),
        F.coalesce(F.col("paid"), F.lit(0)).cast("decimal(22,2)").alias("paid"),
        "first_purchase",
        "last_purchase",
    )


def monthly_active_sellers(star: Star) -> DataFrame:
    """Sellers with sales per month and how many of them sold for the first time."""
    from pyspark.sql import Window

    fact = star.fct_order_items.filter(F.col("sk_seller").isNotNull() & F.col("sk_date").isNotNull())
    # One row per seller and month first: a hot seller shrinks to one row per month.
    seller_months = fact.select(
        "sk_seller", F.year("sk_date").alias("year"), F.month("sk_date").alias("month")
    ).distinct()
    first = F.min(F.col("year") * 100 + F.col("month")).over(Window.partitionBy("sk_seller"))
    marked = seller_months.withColumn("__first", first)
    return marked.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_sellers"),
        F.count_if(F.col("year") * 100 + F.col("month") == F.col("__first")).alias("new_sellers"),
    )


def seller_customer_distance(star: Star) -> DataFrame:
    """Mean great-circle distance from seller to buyer by seller and customer state."""
    people = star.dim_customer.select(
        F.col("sk_customer").alias("__sk_customer"),
        F.col("state").alias("customer_state"),
        F.col("latitude").alias("c_lat"),
        F.col("longitude").alias("c_lng"),
    ).filter(F.col("c_lat").isNotNull() & F.col("c_lng").isNotNull())
    sellers = star.dim_seller.select(
        F.col("sk_seller").alias("__sk_seller"),
        "seller_state",
        F.col("latitude").alias("s_lat"),
        F.col("longitude").alias("s_lng"),
    ).filter(F.col("s_lat").isNotNull() & F.col("s_lng").isNotNull())
    joined = star.fct_order_items.join(
        people, F.col("sk_customer") == F.col("__sk_customer"), "inner"
    ).join(sellers, F.col("sk_seller") == F.col("__sk_seller"), "inner")
    dist = haversine_km(F.col("s_lat"), F.col("s_lng"), F.col("c_lat"), F.col("c_lng"))
    return joined.groupBy("seller_state", "customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.avg(dist).alias("avg_km")
    )


def approx_distinct_customers_by_month(star: Star) -> DataFrame:
    """Items and estimated distinct buyers per purchase month (mergeable HLL sketches)."""
    fact = _with_year_month(star.fct_order_items.filter(F.col("sk_date").isNotNull()), star)
    return (
        fact.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("items"), approx_distinct("sk_customer").alias("approx"))
        .select("year", "month", "items", F.least("approx", "items").alias("approx_customers"))
    )


def approx_seller_heavy_hitters(star: Star, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all silver items, with their item counts."""
    items = star.silver.order_items.select("seller_id")
    return heavy_hitters(items, "seller_id", min_share, min_share / 2).select(
        "seller_id", F.col("n").alias("approx_items")
    )


def product_pair_counts(star: Star, min_orders: int = 3) -> DataFrame:
    """Pairs of different products sharing at least ``min_orders`` baskets (orders).

    Only products present in at least ``min_orders`` baskets can be part of such a pair, so
    baskets are first pruned to those products (an exact, support-based filter).  Pairs are
    then generated per basket by a self-join on the order; the join is distributed by
    adaptive execution, which splits an oversized basket across tasks on both sides.
    """
    baskets = (
        star.silver.order_items.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
        .select("order_id", "product_id")
        .distinct()
    )
    frequent = (
        baskets.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("support"))
        .filter(F.col("support") >= min_orders)
        .select("product_id")
    )
    kept = baskets.join(frequent, "product_id", "left_semi")
    a = kept.select(F.col("order_id").alias("a_order"), F.col("product_id").alias("product_a"))
    b = kept.select(F.col("order_id").alias("b_order"), F.col("product_id").alias("product_b"))
    pairs = a.join(
        b, (F.col("a_order") == F.col("b_order")) & (F.col("product_a") < F.col("product_b")), "inner"
    )
    return (
        pairs.groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders"))
        .filter(F.col("orders") >= min_orders)
    )


# How each fact reaches its dimensions: dimension -> (fact column, dimension key).
FACT_DIMENSIONS = {
    "fct_order_items": {
        "dim_customer": ("sk_customer", "sk_customer"),
        "dim_product": ("sk_product", "sk_product"),
        "dim_seller": ("sk_seller", "sk_seller"),
        "dim_date": ("sk_date", "date_day"),
    },
    "fct_order_payments": {
        "dim_customer": ("sk_customer", "sk_customer"),
        "dim_date": ("sk_date", "date_day"),
    },
    "fct_order_reviews": {
        "dim_customer": ("sk_customer", "sk_customer"),
        "dim_date": ("sk_date", "date_day"),
    },
}
# Measures of each fact: additive ones are summed, the others only averaged.
ADDITIVE_MEASURES = {
    "fct_order_items": ("price", "freight_value"),
    "fct_order_payments": ("payment_value",),
    "fct_order_reviews": (),
}
AVERAGED_MEASURES = {
    "fct_order_items": (),
    "fct_order_payments": ("payment_installments",),
    "fct_order_reviews": ("review_score",),
}


def measures_by(star: Star, fact: str, attributes: list[str]) -> DataFrame:
    """A fact's measures grouped by dimension attributes given as ``"dimension.attribute"``.

    Output: the attributes, ``rows`` (fact rows), ``sum_<m>`` for additive measures and
    ``avg_<m>`` for the others (instalment counts and scores are never summed).  Each
    dimension is joined once, on its surrogate key, keeping fact rows with unknown keys under
    NULL attributes.
    """
    wanted: dict[str, list[str]] = {}
    for a in attributes:
        dim, attr = a.split(".", 1)
        if dim not in FACT_DIMENSIONS[fact]:
            raise ValueError(f"{fact} has no dimension {dim}")
        wanted.setdefault(dim, []).append(attr)
    joins = []
    for dim, attrs in wanted.items():
        fact_key, dim_key = FACT_DIMENSIONS[fact][dim]
        table = star.dates() if dim == "dim_date" else star.table(dim)
        joins.append(DimensionJoin(table, fact_key, dim_key, tuple(attrs)))
    aggs = {"rows": F.count(F.lit(1))}
    aggs.update({f"sum_{m}": F.sum(m) for m in ADDITIVE_MEASURES[fact]})
    aggs.update({f"avg_{m}": F.avg(m) for m in AVERAGED_MEASURES[fact]})
    group = [a.split(".", 1)[1] for a in attributes]
    return aggregate_over(star.table(fact), joins, group, aggs)

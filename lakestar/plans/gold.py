"""Gold layer: the order star schema built from silver.

Tables (dependency order): ``int_geolocation``, ``dim_date``, ``dim_product``,
``dim_customer``, ``dim_seller``, then the facts ``fct_order_items``, ``fct_order_payments``
and ``fct_order_reviews``.

Plan notes:

* Geolocation is collapsed to one row per zip prefix before any join; mean and mode both
  aggregate partially on the map side, so the hot zip prefix is combined per task.
* Dimension survivors use a rank-1 window that Catalyst limits on both sides of the shuffle.
* Facts are left-join chains.  Only the calendar, whose row count is fixed by its bounds, is
  broadcast explicitly; the others are chosen at run time by adaptive execution from the
  measured size of the shuffled lookup side.
* The order-to-person bridge (orders joined to their customer rows and then to the person's
  surrogate key) is built once and shared by the three facts.
* Keys are looked up, never re-hashed in a fact, so orphans keep NULL keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.casts import parse_leading_date
from lakestar.functions.dates import calendar_attributes
from lakestar.functions.keys import surrogate_key
from lakestar.operators.dedup import first_per_key
from lakestar.operators.joins import lookup
from lakestar.operators.spine import date_spine
from lakestar.plans.silver import Silver, silver_from_folder

# Calendar bounds: every day of 2016 through 2019 (end exclusive), 1,461 days.
CALENDAR_START = dt.date(2016, 1, 1)
CALENDAR_END = dt.date(2020, 1, 1)

GOLD_TABLES = (
    "int_geolocation",
    "dim_date",
    "dim_product",
    "dim_customer",
    "dim_seller",
    "fct_order_items",
    "fct_order_payments",
    "fct_order_reviews",
)


# ---------------------------------------------------------------------------------------
# Table builders: pure functions of their inputs
# ---------------------------------------------------------------------------------------


def exact_mean(c: str):
    """Mean of a double column that does not depend on the order in which tasks add up.

    The sum is a decimal one; if a value or the sum is too large for it, the plain mean is used.
    """
    exact = F.col(c).try_cast("decimal(38,18)")
    total = F.when(F.count(exact) == F.count(c), F.try_sum(exact)).cast("double")
    return F.coalesce(total / F.nullif(F.count(c), F.lit(0)), F.avg(c))


def build_int_geolocation(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix text: mean coordinates and the most frequent city and state.

    NULL coordinates are ignored by the means; ties of the mode go to the lowest value in
    code-point order; a NULL zip prefix forms its own group.  Means are summed exactly (as
    decimals) and only then turned into doubles, so they do not depend on the order in which
    tasks combine partial sums and a rebuild over unchanged input gives identical values.
    """
    return geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix")).agg(
        exact_mean("geolocation_lat").alias("lat"),
        exact_mean("geolocation_lng").alias("lng"),
        F.mode("geolocation_city", deterministic=True).alias("city"),
        F.mode("geolocation_state", deterministic=True).alias("state"),
    )


def build_dim_date(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    """Calendar from ``start`` to ``end`` (excluded) with its nine attributes."""
    spine = date_spine(spark, start, end)
    return spine.select("date_day", *calendar_attributes(F.col("date_day")))


def build_dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products with every exactly matching English category name and a hashed key."""
    translated = lookup(
        products,
        translation,
        "product_category_name",
        "product_category_name",
        [("product_category_name_english", "english_category_name")],
    )
    return translated.select(
        surrogate_key("product_id").alias("sk_product"),
        "product_id",
        F.col("product_category_name").alias("category_name"),
        "english_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    )


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """One row per person: greatest customer_id, then first zip, city, state (NULLs last)."""
    return latest_customer_rows_by(customers, ["customer_unique_id"])


def latest_customer_rows_by(customers: DataFrame, keys: list[str]) -> DataFrame:
    """One customer row per ``keys`` group, in the person survivor order."""
    return first_per_key(
        customers,
        keys,
        [
            F.col("customer_id").desc_nulls_last(),
            F.col("customer_zip_code_prefix").asc_nulls_last(),
            F.col("customer_city").asc_nulls_last(),
            F.col("customer_state").asc_nulls_last(),
        ],
    )


def build_dim_customer(customers: DataFrame, int_geolocation: DataFrame) -> DataFrame:
    """Type-1 person dimension with coordinates of the person's zip prefix."""
    located = lookup(
        latest_customer_rows(customers),
        int_geolocation,
        "customer_zip_code_prefix",
        "zip_code_prefix",
        [("lat", "latitude"), ("lng", "longitude")],
    )
    return located.select(
        surrogate_key("customer_unique_id").alias("sk_customer"),
        "customer_unique_id",
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        "latitude",
        "longitude",
    )


def surviving_seller_rows(sellers: DataFrame) -> DataFrame:
    """One row per seller: first by zip, city, state ascending with NULLs last."""
    return first_per_key(
        sellers,
        ["seller_id"],
        [
            F.col("seller_zip_code_prefix").asc_nulls_last(),
            F.col("seller_city").asc_nulls_last(),
            F.col("seller_state").asc_nulls_last(),
        ],
    )


def build_dim_seller(sellers: DataFrame, int_geolocation: DataFrame) -> DataFrame:
    """Seller dimension with coordinates and a hashed key."""
    located = lookup(
        surviving_seller_rows(sellers),
        int_geolocation,
        "seller_zip_code_prefix",
        "zip_code_prefix",
        [("lat", "latitude"), ("lng", "longitude")],
    )
    return located.select(
        surrogate_key("seller_id").alias("sk_seller"),
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        "latitude",
        "longitude",
    )


def build_order_bridge(orders: DataFrame, customers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per order row and matching customer row: status, purchase time and person key.

    Left joins throughout: an order without a customer row keeps NULL person and key; an
    order whose customer_id has several rows repeats once per row.
    """
    with_person = lookup(
        orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
        customers,
        "customer_id",
        "customer_id",
        [("customer_unique_id", "customer_unique_id")],
    )
    return lookup(
        with_person,
        dim_customer,
        "customer_unique_id",
        "customer_unique_id",
        [("sk_customer", "sk_customer")],
    ).select("order_id", "order_status", "order_purchase_timestamp", "sk_customer")


def _date_key(df: DataFrame, day_expr, dim_date: DataFrame) -> DataFrame:
    """Adds ``sk_date``: the calendar day matching ``day_expr``, NULL outside the calendar."""
    cal = F.broadcast(dim_date.select(F.col("date_day").alias("sk_date")))
    return df.join(cal, day_expr == F.col("sk_date"), "left")


def build_fct_order_items(
    items: DataFrame,
    bridge: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    """Item fact: one row per item and match of its order, product and seller lookups."""
    fact = lookup(
        items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
        bridge,
        "order_id",
        "order_id",
        [("order_status", "order_status"), ("order_purchase_timestamp", "purchased_at"), ("sk_customer", "sk_customer")],
    )
    fact = lookup(fact, dim_product, "product_id", "product_id", [("sk_product", "sk_product")])
    fact = lookup(fact, dim_seller, "seller_id", "seller_id", [("sk_seller", "sk_seller")])
    fact = _date_key(fact, F.to_date("purchased_at"), dim_date)
    return fact.select(
        "order_id",
        "order_item_id",
        "order_status",
        "sk_customer",
        "sk_product",
        "sk_seller",
        "sk_date",
        "price",
        "freight_value",
    )


def build_fct_order_payments(
    payments: DataFrame, bridge: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Payment fact dated by the order's purchase day."""
    fact = lookup(
        payments,
        bridge,
        "order_id",
        "order_id",
        [("order_purchase_timestamp", "purchased_at"), ("sk_customer", "sk_customer")],
    )
    fact = _date_key(fact, F.to_date("purchased_at"), dim_date)
    return fact.select(
        "order_id",
        "payment_sequential",
        "payment_type",
        "sk_customer",
        "sk_date",
        "payment_value",
        "payment_installments",
    )


def build_fct_order_reviews(
    reviews: DataFrame, bridge: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Review fact dated by the review's own creation date (also kept as text)."""
    fact = lookup(
        reviews.select(
            "review_id", "order_id", "review_score", "review_comment_message", "review_creation_date"
        ),
        bridge,
        "order_id",
        "order_id",
        [("sk_customer", "sk_customer")],
    )
    fact = _date_key(fact, parse_leading_date("review_creation_date"), dim_date)
    return fact.select(
        "review_id",
        "order_id",
        "sk_customer",
        "sk_date",
        "review_score",
        "review_comment_message",
        "review_creation_date",
    )


# ---------------------------------------------------------------------------------------
# The star as a whole
# ---------------------------------------------------------------------------------------


class Star:
    """Lazily built gold tables over a silver layer; each table's frame is built once.

    Reusing one frame object for a table lets Spark reuse its exchanges when a query reads
    the table twice (for example a dimension joined by two facts in one plan).
    """

    def __init__(
        self,
        silver: Silver,
        calendar_start: dt.date = CALENDAR_START,
        calendar_end: dt.date = CALENDAR_END,
        spark: SparkSession | None = None,
    ):
        self.silver = silver
        self.calendar_start = calendar_start
        self.calendar_end = calendar_end
        self._spark = spark
        self._cache: dict[str, DataFrame] = {}
        self._overrides: dict[str, DataFrame] = {}

    @property
    def spark(self) -> SparkSession:
        return self._spark or self.silver.customers.sparkSession

    def use(self, name: str, df: DataFrame) -> None:
        """Serve ``name`` from ``df`` (for example a materialised copy) from now on."""
        self._overrides[name] = df
        self._cache.pop(name, None)

    def _get(self, name: str, build) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @property
    def int_geolocation(self) -> DataFrame:
        return self._get("int_geolocation", lambda: build_int_geolocation(self.silver.geolocation))

    @property
    def dim_date(self) -> DataFrame:
        return self._get(
            "dim_date", lambda: build_dim_date(self.spark, self.calendar_start, self.calendar_end)
        )

    @property
    def dim_product(self) -> DataFrame:
        return self._get(
            "dim_product",
            lambda: build_dim_product(self.silver.products, self.silver.category_translation),
        )

    @property
    def dim_customer(self) -> DataFrame:
        return self._get(
            "dim_customer", lambda: build_dim_customer(self.silver.customers, self.int_geolocation)
        )

    @property
    def dim_seller(self) -> DataFrame:
        return self._get(
            "dim_seller", lambda: build_dim_seller(self.silver.sellers, self.int_geolocation)
        )

    @property
    def order_bridge(self) -> DataFrame:
        return self._get(
            "order_bridge",
            lambda: build_order_bridge(self.silver.orders, self.silver.customers, self.dim_customer),
        )

    @property
    def fct_order_items(self) -> DataFrame:
        return self._get(
            "fct_order_items",
            lambda: build_fct_order_items(
                self.silver.order_items,
                self.order_bridge,
                self.dim_product,
                self.dim_seller,
                self.dim_date,
            ),
        )

    @property
    def fct_order_payments(self) -> DataFrame:
        return self._get(
            "fct_order_payments",
            lambda: build_fct_order_payments(
                self.silver.order_payments, self.order_bridge, self.dim_date
            ),
        )

    @property
    def fct_order_reviews(self) -> DataFrame:
        return self._get(
            "fct_order_reviews",
            lambda: build_fct_order_reviews(
                self.silver.order_reviews, self.order_bridge, self.dim_date
            ),
        )

    def dates(self) -> DataFrame:
        """The calendar, broadcast: its size is fixed by its bounds."""
        return F.broadcast(self.dim_date)


def star_from_folder(spark: SparkSession, bronze_folder: str) -> Star:
    """The star schema derived lazily from the bronze tables in ``bronze_folder``."""
    return Star(silver_from_folder(spark, bronze_folder), spark=spark)

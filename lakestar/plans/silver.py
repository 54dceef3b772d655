"""Silver layer: typed, rule-checked copies of the bronze feeds.

Each silver table is a pure ``DataFrame -> DataFrame`` function of its bronze table, valid on
a batch frame and on a streaming frame alike.  Text columns are typed in place with strict
parsers (junk becomes NULL), then the table's row rules run: drop rules filter, the warn rule
only counts.  Nothing is deduplicated; re-delivered and repeated rows stay.  ``landed_file``
passes through as lineage.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import SparkContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakestar.functions.casts import parse_as, parse_int
from lakestar.operators.rules import WARN, Rule, apply_rules, rule_report
from lakestar.session import ensure_utc
from lakestar.sources.bronze import BronzeReader, bronze_reader

# The eight order statuses the order feed may carry, matched exactly (case and spaces count).
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)


def _null_or_positive(c: str) -> F.Column:
    return F.col(c).isNull() | (F.col(c) > 0)


@dataclass(frozen=True)
class SilverSpec:
    """How one feed becomes a silver table: column types and row rules."""

    feed: str
    casts: dict[str, str] = field(default_factory=dict)
    rules: tuple[Rule, ...] = ()


def _spec_builders() -> dict[str, Callable[[], SilverSpec]]:
    return {
        "customers": lambda: SilverSpec(
            "customers",
            rules=(
                Rule("customer_id_is_not_null", F.col("customer_id").isNotNull()),
                Rule(
                    "zip_code_valid",
                    parse_int(F.col("customer_zip_code_prefix")).between(0, 99999),
                ),
            ),
        ),
        "orders": lambda: SilverSpec(
            "orders",
            casts={
                "order_purchase_timestamp": "timestamp",
                "order_approved_at": "timestamp",
                "order_delivered_carrier_date": "timestamp",
                "order_delivered_customer_date": "timestamp",
                "order_estimated_delivery_date": "timestamp",
            },
            rules=(
                Rule("order_id_not_null", F.col("order_id").isNotNull()),
                Rule("customer_id_not_null", F.col("customer_id").isNotNull()),
                Rule("order_status_valid", F.col("order_status").isin(*ORDER_STATUSES)),
            ),
        ),
        "order_items": lambda: SilverSpec(
            "order_items",
            casts={"order_item_id": "int", "price": "decimal(12,2)", "freight_value": "decimal(12,2)"},
            rules=(
                Rule("price_is_valid", F.col("price").isNotNull() & (F.col("price") > 0)),
            ),
        ),
        "products": lambda: SilverSpec(
            "products",
            casts={
                "product_name_lenght": "int",
                "product_description_lenght": "int",
                "product_photos_qty": "int",
                "product_weight_g": "double",
                "product_length_cm": "double",
                "product_height_cm": "double",
                "product_width_cm": "double",
            },
            rules=(
                Rule("product_id_not_null", F.col("product_id").isNotNull()),
                Rule("weight_valid", _null_or_positive("product_weight_g")),
                Rule("length_valid", _null_or_positive("product_length_cm")),
                Rule("height_valid", _null_or_positive("product_height_cm")),
                Rule("width_valid", _null_or_positive("product_width_cm")),
                Rule(
                    "product_category_name_not_null",
                    F.col("product_category_name").isNotNull(),
                    WARN,
                ),
            ),
        ),
        "geolocation": lambda: SilverSpec(
            "geolocation", casts={"geolocation_lat": "double", "geolocation_lng": "double"}
        ),
        "order_payments": lambda: SilverSpec(
            "order_payments",
            casts={
                "payment_sequential": "int",
                "payment_installments": "int",
                "payment_value": "decimal(12,2)",
            },
        ),
        "order_reviews": lambda: SilverSpec("order_reviews", casts={"review_score": "int"}),
        "sellers": lambda: SilverSpec("sellers"),
        "category_translation": lambda: SilverSpec("category_translation"),
    }


_SPEC_CACHE: dict[tuple[int, str], SilverSpec] = {}


def silver_spec(table: str) -> SilverSpec:
    """Spec of one silver table, built once per Spark context (rules hold session columns)."""
    key = (id(SparkContext.getOrCreate()), table)
    if key not in _SPEC_CACHE:
        _SPEC_CACHE[key] = _spec_builders()[table]()
    return _SPEC_CACHE[key]


def silver_specs() -> dict[str, SilverSpec]:
    """Specs of all silver tables."""
    return {t: silver_spec(t) for t in SILVER_TABLES}


# Tables in the order they are reported.
SILVER_TABLES: tuple[str, ...] = (
    "customers",
    "geolocation",
    "orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "products",
    "sellers",
    "category_translation",
)


def typed(bronze: DataFrame, spec: SilverSpec) -> DataFrame:
    """Bronze rows with the spec's columns parsed in place (no rule applied)."""
    if not spec.casts:
        return bronze
    return bronze.withColumns({c: parse_as(F.col(c), t) for c, t in spec.casts.items()})


def to_silver(
    bronze: DataFrame, table: str, metrics_name: str | tuple[Observation, Observation] | None = None
) -> DataFrame:
    """The silver rows of ``table`` from its bronze rows; :func:`apply_rules` tells what is counted."""
    spec = silver_spec(table)
    return apply_rules(typed(bronze, spec), spec.rules, metrics_name)


class Silver:
    """Silver tables, each frame built once.

    By default they are derived lazily from a bronze source.  With ``stored=True`` the
    reader already returns written silver tables (for example those kept by the silver
    streams) and they are served as they are.
    """

    def __init__(self, bronze: BronzeReader, stored: bool = False):
        self._bronze = bronze
        self._stored = stored
        self._cache: dict[str, DataFrame] = {}

    def bronze(self, table: str) -> DataFrame:
        if self._stored:
            raise ValueError("a stored silver layer has no bronze source")
        return self._bronze(table)

    def table(self, table: str) -> DataFrame:
        if table not in self._cache:
            source = self._bronze(table)
            self._cache[table] = source if self._stored else to_silver(source, table)
        return self._cache[table]

    def typed(self, table: str) -> DataFrame:
        """Bronze rows of ``table`` after casts and before rules."""
        return typed(self._bronze(table), silver_spec(table))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SILVER_TABLES:
            return self.table(name)
        raise AttributeError(name)


def silver_from_folder(spark: SparkSession, bronze_folder: str) -> Silver:
    ensure_utc(spark)
    return Silver(bronze_reader(spark, bronze_folder))


# ---------------------------------------------------------------------------------------
# Reports over the silver layer
# ---------------------------------------------------------------------------------------

RULE_TABLES = ("customers", "orders", "order_items", "products")


def silver_rule_report(silver: Silver) -> DataFrame:
    """Per rule of the four ruled tables: rows failing it after the table's casts."""
    parts = [
        rule_report(silver.typed(t), silver_spec(t).rules, t) for t in RULE_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rule_failures_by_file(silver: Silver) -> DataFrame:
    """Rule failures per landing file, with the file's row count, for files with failures."""
    parts = []
    for t in RULE_TABLES:
        spec = silver_spec(t)
        per_file = silver.typed(t).groupBy(F.col("landed_file.file_name").alias("file_name")).agg(
            F.count(F.lit(1)).alias("file_rows"),
            *[F.count_if(r.fails()).alias(f"r{i}") for i, r in enumerate(spec.rules)],
        )
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("silver_table"),
                        F.lit(r.name).alias("rule"),
                        F.col("file_name"),
                        F.col(f"r{i}").alias("failed"),
                        F.col("file_rows"),
                    )
                    for i, r in enumerate(spec.rules)
                ]
            )
        )
        parts.append(per_file.select(rows.alias("x")).select("x.*").filter(F.col("failed") > 0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Cast columns reported by the cast failure report, per table, in table order.
CAST_REPORT_TABLES = ("orders", "order_items", "products", "geolocation", "order_payments", "order_reviews")


def cast_failure_report(silver: Silver) -> DataFrame:
    """Per cast column: non-NULL landed values and how many of them the cast turned to NULL."""
    parts = []
    for t in CAST_REPORT_TABLES:
        spec = silver_spec(t)
        bronze = silver.bronze(t)
        aggs = []
        for i, (c, type_name) in enumerate(spec.casts.items()):
            text = F.col(c)
            aggs.append(F.count(text).alias(f"n{i}"))
            aggs.append(F.count_if(text.isNotNull() & parse_as(text, type_name).isNull()).alias(f"f{i}"))
        counts = bronze.agg(*aggs)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(t).alias("silver_table"),
                        F.lit(c).alias("column_name"),
                        F.lit(type_name).alias("target_type"),
                        F.col(f"n{i}").alias("non_null_text"),
                        F.col(f"f{i}").alias("failed_casts"),
                    )
                    for i, (c, type_name) in enumerate(spec.casts.items())
                ]
            )
        )
        parts.append(counts.select(rows.alias("x")).select("x.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Declared grain of each silver table.
SILVER_GRAINS: dict[str, tuple[str, ...]] = {
    "customers": ("customer_id",),
    "orders": ("order_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "order_reviews": ("review_id",),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}

#: Links of the order model: child table and column, parent table and column.
SILVER_LINKS = (
    ("order_items", "order_id", "orders", "order_id"),
    ("order_payments", "order_id", "orders", "order_id"),
    ("order_reviews", "order_id", "orders", "order_id"),
    ("orders", "customer_id", "customers", "customer_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
)


def silver_duplicate_keys(silver: Silver) -> DataFrame:
    """Per silver table: rows, distinct grain keys, repeated keys and exact extra copies.

    Two grouped passes per table: by grain key (NULL is one key value) and by all columns
    except lineage.  Both aggregate partially before the shuffle.
    """
    parts = []
    for t, grain in SILVER_GRAINS.items():
        df = silver.table(t)
        per_key = df.groupBy(*grain).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum("n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        )
        content = [c for c in df.columns if c != "landed_file"]
        distinct_rows = df.groupBy(*content).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum(F.col("n") - 1).alias("identical_extra_rows")
        )
        both = per_key.unionByName(distinct_rows, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("rows", "distinct_keys", "duplicate_keys", "identical_extra_rows")]
        )
        parts.append(
            both.select(
                F.lit(t).alias("silver_table"),
                F.lit(",".join(grain)).alias("grain"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.col("distinct_keys"), F.lit(0)).cast("bigint").alias("distinct_keys"),
                F.coalesce(F.col("duplicate_keys"), F.lit(0)).cast("bigint").alias("duplicate_keys"),
                F.coalesce(F.col("identical_extra_rows"), F.lit(0)).cast("bigint").alias(
                    "identical_extra_rows"
                ),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_report(silver: Silver) -> DataFrame:
    """Per parent-child link: child rows with a non-NULL key and how many have no parent."""
    parts = []
    for child, ccol, parent, pcol in SILVER_LINKS:
        keys = silver.table(child).select(F.col(ccol).alias("k")).filter(F.col("k").isNotNull())
        parent_keys = silver.table(parent).select(F.col(pcol).alias("pk")).distinct()
        matched = keys.join(parent_keys, F.col("k") == F.col("pk"), "left").agg(
            F.count(F.lit(1)).alias("child_rows"),
            F.count_if(F.col("pk").isNull()).alias("orphan_rows"),
        )
        parts.append(
            matched.select(
                F.lit(child).alias("child_table"),
                F.lit(ccol).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "child_rows",
                "orphan_rows",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def untranslated_categories(silver: Silver) -> DataFrame:
    """Non-NULL product categories with no exact translation, with their product rows."""
    names = silver.category_translation.select("product_category_name").filter(
        F.col("product_category_name").isNotNull()
    )
    return (
        silver.products.filter(F.col("product_category_name").isNotNull())
        .join(names, "product_category_name", "left_anti")
        .groupBy(F.col("product_category_name").alias("category_name"))
        .agg(F.count(F.lit(1)).alias("products"))
    )


def seller_conflicting_rows(silver: Silver, kept: DataFrame) -> DataFrame:
    """Sellers whose rows disagree on address, with the city the seller dimension keeps."""
    sellers = silver.sellers.filter(F.col("seller_id").isNotNull())
    triple = F.struct("seller_zip_code_prefix", "seller_city", "seller_state")
    per_triple = sellers.groupBy("seller_id", triple.alias("t")).agg(F.count(F.lit(1)).alias("n"))
    conflicts = (
        per_triple.groupBy("seller_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .filter(F.col("variants") > 1)
    )
    return conflicts.join(
        kept.select("seller_id", F.col("seller_city").alias("kept_city")), "seller_id", "left"
    ).select("seller_id", "variants", F.col("rows").cast("bigint").alias("rows"), "kept_city")

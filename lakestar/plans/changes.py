"""Changes of the item fact by landing month, as signed rows that sums can follow.

Rows of the feeds only ever arrive; but the fact joins them, so a late customer or order row
replaces fact rows that stood without it.  Instead of building the fact for every month and
comparing neighbours, each fact row gets the months between which it stands: it begins with the
last of its parts to land, and one that lacks a part ends when the first match of that part lands.
A begin is a change of +1, an end one of -1.  So the whole feed costs one build of the fact,
however many months it covers.

A reader adds up ``change`` (times any measure) over the months it has not seen yet, as
:func:`follow_monthly_revenue` does, and never reads the fact.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakestar.functions.keys import surrogate_key
from lakestar.operators.joins import lookup
from lakestar.plans.gold import Star
from lakestar.sources.tables import VersionedTable, list_children, rename

MONTH = "change_month"
FACT_SCHEMA = (
    "order_id string, order_item_id int, order_status string, sk_customer string, sk_product string, "
    "sk_seller string, sk_date date, price decimal(12,2), freight_value decimal(12,2)"
)
FEED_SCHEMA = f"{MONTH} date, {FACT_SCHEMA}, change bigint"


def with_span(df: DataFrame) -> DataFrame:
    """``df`` with ``since``, the month in which a row landed, and an open ``until``."""
    landed = F.trunc("landed_file.file_modification_time", "month")
    return df.withColumns({"since": landed, "until": F.lit(None).cast("date")}).where(F.col("since").isNotNull())


def lookup_over_time(
    df: DataFrame, table: DataFrame, key: str, columns: list[str], starts: DataFrame | None = None
) -> DataFrame:
    """A left join of rows that stand from ``since`` until before ``until`` (NULL: still standing).

    Each result row stands while both of its sides do.  A row of ``df`` stands without a match
    until the first row of its ``key`` in ``table``; from then on the key must always have one.
    ``starts`` has the same keys and first months as ``table`` where it costs less to read.
    """
    first = (table if starts is None else starts).where(F.col(key).isNotNull()).groupBy(key).agg(F.min("since").alias("until"))
    rows = table.select(key, *columns, "since", "until").unionByName(first, allowMissingColumns=True)
    spans = [("since", "_since"), ("until", "_until")]
    joined = lookup(df, rows, key, key, [*[(c, c) for c in columns], *spans])
    both = {"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}
    return joined.withColumns(both).drop("_since", "_until").where(F.col("until").isNull() | (F.col("since") < F.col("until")))


def item_fact_changes(star: Star) -> DataFrame:
    """Fact rows whose number of copies changed in a landing month, and by how many."""
    silver = star.silver
    orders = with_span(silver.orders).select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "since", "until")
    customers = with_span(silver.customers)
    # The customer row that names a person also brings the person into the dimension.
    person = F.when(F.col("customer_unique_id").isNotNull(), surrogate_key("customer_unique_id"))
    bridge = lookup_over_time(orders, customers, "customer_id", ["customer_unique_id"]).withColumn("sk_customer", person)
    translation = with_span(silver.category_translation).select("product_category_name", "since", "until")
    products = with_span(silver.products).select("product_id", "product_category_name", "since", "until")
    products = lookup_over_time(products, translation, "product_category_name", []).withColumn("sk_product", surrogate_key("product_id"))
    sellers = with_span(silver.sellers).where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.min("since").alias("since"))
    sellers = sellers.withColumns({"until": F.lit(None).cast("date"), "sk_seller": surrogate_key("seller_id")})

    items = with_span(silver.order_items).select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value", "since", "until"
    )
    fact = lookup_over_time(items, bridge, "order_id", ["order_status", "order_purchase_timestamp", "sk_customer"], starts=orders)
    fact = lookup_over_time(fact, products, "product_id", ["sk_product"])
    fact = lookup_over_time(fact, sellers, "seller_id", ["sk_seller"])
    calendar = star.dates().select(F.col("date_day").alias("sk_date"))
    fact = fact.join(calendar, F.to_date("order_purchase_timestamp") == F.col("sk_date"), "left")

    columns = StructType.fromDDL(FACT_SCHEMA).names
    steps = F.array(
        F.struct(F.col("since").alias(MONTH), F.lit(1).alias("step")), F.struct(F.col("until").alias(MONTH), F.lit(-1).alias("step"))
    )
    return (
        fact.select(*columns, F.inline(steps)).where(F.col(MONTH).isNotNull())
        .groupBy(MONTH, *columns).agg(F.sum("step").alias("change")).where(F.col("change") != 0)
    )


class ChangeFeed:
    """Published changes below ``root``, one folder a month that is never written again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def months(self) -> list[dt.date]:
        """The months published so far that hold a change, oldest first."""
        names = list_children(self.spark, f"{self.root}/changes")
        return sorted(dt.date.fromisoformat(n.split("=")[1]) for n in names if n.startswith(f"{MONTH}="))

    def publish(self, changes: DataFrame, before: dt.date | None = None) -> list[dt.date]:
        """Add the months after the last published one and ``before`` a day; returns them.

        A month can only be published once it is over, so pass the first day of the present one
        as ``before`` while files still land.
        """
        known = self.months()
        if known:
            changes = changes.where(F.col(MONTH) > F.lit(known[-1]))
        if before:
            changes = changes.where(F.col(MONTH) < F.lit(before))
        attempt = f"{self.root}/_attempts/{uuid.uuid4().hex}"
        # Ranges keep a month's files few and still share a large month among tasks.
        changes.repartitionByRange(MONTH, "order_id").write.partitionBy(MONTH).parquet(attempt)
        # Oldest first: a reader never sees a month before those that led to it.
        for name in sorted(n for n in list_children(self.spark, attempt) if n.startswith(f"{MONTH}=")):
            if not rename(self.spark, f"{attempt}/{name}", f"{self.root}/changes/{name}"):
                raise RuntimeError(f"could not move {attempt}/{name} into the feed")
        return [m for m in self.months() if m not in known]

    def read(self, after: dt.date | None = None) -> DataFrame:
        """All changes, or those of the months ``after`` one; other months are not read."""
        schema = StructType.fromDDL(FEED_SCHEMA)
        if not self.months():
            return self.spark.createDataFrame([], schema)
        feed = self.spark.read.schema(schema).parquet(f"{self.root}/changes").select(schema.names)
        return feed if after is None else feed.where(F.col(MONTH) > F.lit(after))


def follow_monthly_revenue(feed: ChangeFeed, table: VersionedTable) -> DataFrame:
    """Bring a stored table of revenue by purchase month up to the feed's last month.

    Only months it has not taken yet are read, so a call without news changes nothing.  Columns:
    purchase_month, revenue, and through_month, the last month taken.
    """
    stored, months = table.latest(), feed.months()
    taken = None if stored is None else stored.agg(F.max("through_month")).first()[0]
    if stored is not None and (not months or months[-1] == taken):
        return stored
    value = (F.col("change") * F.col("price")).cast("decimal(22,2)")
    parts = feed.read(after=taken).select(F.trunc("sk_date", "month").alias("purchase_month"), value.alias("revenue"))
    if stored is not None:
        parts = parts.union(stored.select("purchase_month", "revenue"))
    revenue = parts.groupBy("purchase_month").agg(F.sum("revenue").cast("decimal(22,2)").alias("revenue"))
    return table.commit(revenue.withColumn("through_month", F.lit(months[-1] if months else None).cast("date")))

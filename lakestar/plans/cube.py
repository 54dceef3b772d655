"""Item sales summarised by every combination of attributes, to answer breakdowns without the fact.

The stored table has one row per combination and group.  Sums could be added up from finer
groups, but orders and buyers could not: they are counted once in each group.  So every question is
answered by the rows of exactly the attributes it names.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.operators.joins import lookup
from lakestar.plans.gold import Star
from lakestar.sources.tables import VersionedTable

CATEGORY = "english_category_name"
ATTRIBUTES = ("purchase_month", "customer_state", "seller_state", CATEGORY)
MEASURES = ("items", "revenue", "freight", "orders", "buyers")
# Six sort orders, given by places in ATTRIBUTES: each subset is the start of one of them, and is listed
# with it by its length.
SORT_ORDERS = (
    ((0, 1, 2, 3), (0, 1, 2, 3, 4)),
    ((1, 2, 3), (1, 2, 3)),
    ((2, 0, 3), (1, 2, 3)),
    ((3, 0, 1), (1, 2, 3)),
    ((1, 3), (2,)),
    ((2, 3), (2,)),
)


def _sums(sales: DataFrame, subsets: list[tuple[str, ...]]) -> DataFrame:
    """Sums of ``sales`` by each of the subsets; attributes outside a subset are NULL."""
    named = F.concat_ws(",", *[F.when(F.grouping(a) == 0, F.lit(a)) for a in ATTRIBUTES])
    return sales.groupingSets([[F.col(a) for a in s] for s in subsets], *[F.col(a) for a in ATTRIBUTES]).agg(
        named.alias("attributes"),
        F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight").cast("decimal(22,2)").alias("freight"),
    )


def _different(sales: DataFrame, identifier: str, measure: str) -> DataFrame:
    """How many values of ``identifier`` each group has, for all subsets, as column ``measure``.

    Rows are shuffled once, by identifier.  There the first row that an identifier has in a group is
    marked, for each subset, and the marks are added up: identifiers aren't shuffled for every subset.
    """
    rows = sales.where(F.col(identifier).isNotNull()).select(identifier, *ATTRIBUTES).repartition(identifier)
    groups = []
    for places, lengths in SORT_ORDERS:
        names = [ATTRIBUTES[p] for p in places]
        for n in lengths:
            subset = [a for a in ATTRIBUTES if a in names[:n]]
            mark = f"first_{len(groups)}"
            in_group = Window.partitionBy(identifier, *names[:n]).orderBy(*(names[n:] or [identifier]))
            rows = rows.withColumn(mark, F.row_number().over(in_group) == 1)
            group = F.struct(
                F.lit(",".join(subset)).alias("attributes"),
                *[F.when(F.lit(a in subset), F.col(a)).alias(a) for a in ATTRIBUTES],
            )
            groups.append(F.when(F.col(mark), group))
    marked = rows.select(F.explode(F.array_compact(F.array(*groups))).alias("marked")).select("marked.*")
    return marked.groupBy("attributes", *ATTRIBUTES).agg(F.count(F.lit(1)).alias(measure))


def build_sales_cube(star: Star, root: str) -> DataFrame:
    """Store item sales by all 16 subsets of :data:`ATTRIBUTES` below ``root``; returns the table.

    The fact is read once, into sums by order, buyer, product and states.  An item counts once, but
    once for each row of its product in the dimension where the category is asked for.
    """
    sold = lookup(star.fct_order_items, star.dim_customer, "sk_customer", "sk_customer", [("state", "customer_state")])
    sold = lookup(sold, star.dim_seller, "sk_seller", "sk_seller", [("seller_state", "seller_state")])
    keys = ["order_id", "sk_customer", "sk_product", "purchase_month", "customer_state", "seller_state"]
    by_order = sold.withColumn("purchase_month", F.trunc("sk_date", "month")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight")
    )
    by_order = VersionedTable(star.spark, f"{root}/sales_by_order").commit(by_order)

    categories = lookup(by_order, star.dim_product, "sk_product", "sk_product", [(CATEGORY, CATEGORY)])
    categories = VersionedTable(star.spark, f"{root}/sales_by_category").commit(categories)

    others = [s for n in range(len(ATTRIBUTES)) for s in combinations(ATTRIBUTES[:-1], n)]
    parts = _sums(by_order.withColumn(CATEGORY, F.lit(None).cast("string")), others)
    for more in (
        _sums(categories, [(*s, CATEGORY) for s in others]),
        _different(categories, "order_id", "orders"),
        _different(categories, "sk_customer", "buyers"),
    ):
        parts = parts.unionByName(more, allowMissingColumns=True)
    cube = parts.groupBy("attributes", *ATTRIBUTES).agg(
        F.sum("items").alias("items"),
        F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
        F.sum("freight").cast("decimal(22,2)").alias("freight"),
        F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
        F.coalesce(F.sum("buyers"), F.lit(0)).alias("buyers"),
    )
    # Rows of one subset lie together, so an answer skips the others' row groups.
    ordered = cube.select("attributes", *ATTRIBUTES, *MEASURES).repartitionByRange("attributes", *ATTRIBUTES)
    return VersionedTable(star.spark, f"{root}/sales_cube").commit(ordered.sortWithinPartitions("attributes"))


def sales_by(cube: DataFrame, *attributes: str, **only: object) -> DataFrame:
    """Sales by ``attributes``, from the stored cube alone; ``only`` fixes the value of others.

    ``sales_by(cube, "purchase_month", customer_state="SP")`` gives the months of one state, with
    orders and buyers counted exactly.  None as a value means the group without one.
    """
    unknown = {*attributes, *only} - {*ATTRIBUTES}
    if unknown:
        raise ValueError(f"no attribute of the cube: {', '.join(sorted(unknown))}")
    subset = ",".join(a for a in ATTRIBUTES if a in attributes or a in only)
    rows = cube.where(F.col("attributes") == subset)
    for attribute, value in only.items():
        rows = rows.where(F.col(attribute).eqNullSafe(F.lit(value)))
    return rows.select(*attributes, *MEASURES)

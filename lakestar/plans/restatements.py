"""How the revenue of past months changed as late and re-delivered files landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakestar.operators.dedup import max_row_per_key
from lakestar.plans.operations import CURRENT_ORDER_PRECEDENCE


def revenue_restatements(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Revenue of each purchase month after every landing month that changed it.

    An order has one version for each month in which rows of it landed, current until the
    next.  An item adds its price to the version's purchase month once both have landed, and
    leaves it when the next version takes over.  So each file's rows count once, instead of
    all known rows again for every month.
    """
    landed = F.trunc("landed_file.file_modification_time", "month")
    # Columns left out rank behind the purchase time, so they cannot change it.
    versions = max_row_per_key(
        orders.select(
            F.struct("order_id", landed.alias("since")).alias("version"),
            "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "landed_file",
        ),
        "version",
        list(CURRENT_ORDER_PRECEDENCE),
    )
    next_version = F.lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    spans = (
        versions.select("version.*", F.trunc("order_purchase_timestamp", "month").alias("purchase_month"))
        .where(F.col("since").isNotNull())
        .withColumn("until", next_version)
        .where(F.col("purchase_month").isNotNull())
    )
    items = (
        order_items.groupBy("order_id", landed.alias("landed")).agg(F.sum("price").alias("price"))
        .where(F.col("landed").isNotNull())
    )
    counted = spans.join(items, "order_id").where(F.col("until").isNull() | (F.col("landed") < F.col("until")))
    steps = F.array(
        F.struct(F.greatest("since", "landed").alias("known_month"), F.col("price").alias("change")),
        F.struct(F.col("until").alias("known_month"), (-F.col("price")).alias("change")),
    )
    changes = (
        counted.select("purchase_month", F.inline(steps))
        .where(F.col("known_month").isNotNull())
        .groupBy("purchase_month", "known_month").agg(F.sum("change").alias("change"))
        .where(F.col("change") != 0)
    )
    so_far = Window.partitionBy("purchase_month").orderBy("known_month")
    return changes.select(
        "purchase_month",
        "known_month",
        F.sum("change").over(so_far).cast("decimal(22,2)").alias("revenue"),
        F.col("change").cast("decimal(23,2)").alias("change"),
    )

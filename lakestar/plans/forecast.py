"""Demand forecast: items that each category will sell in the months after the learned ones.

All sales together follow a straight line through the last year; a category keeps the share of
them that it had in the last half year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREND_MONTHS = 12
SHARE_MONTHS = 6


def category_demand_forecast(
    sales: DataFrame, first: tuple[int, int] = (2016, 9), last: tuple[int, int] = (2018, 9), ahead: int = 3
) -> DataFrame:
    """Forecast beside true sales for ``ahead`` months after ``last``, both (year, month).

    ``sales`` has year, month, english_category_name and items; a month without sales counts
    as 0 and a NULL category is one.  Only categories sold in the learned months are forecast.
    """
    start, end = (12 * year + month - 1 for year, month in (first, last))
    dated = sales.where(F.col("year").isNotNull()).select(
        (F.col("year") * 12 + F.col("month") - 1).cast("bigint").alias("at"), F.col("english_category_name").alias("category"), "items"
    )
    learned = dated.where(F.col("at").between(start, end))
    months = sales.sparkSession.range(end - TREND_MONTHS + 1, end + 1).withColumnRenamed("id", "at")
    totals = months.join(learned.groupBy("at").agg(F.sum("items").alias("n")), "at", "left").select("at", F.coalesce("n", F.lit(0)).alias("n"))
    line = totals.agg(
        F.regr_slope("n", "at").alias("slope"),
        F.regr_intercept("n", "at").alias("base"),
        F.sum(F.when(F.col("at") > end - SHARE_MONTHS, F.col("n")).otherwise(0)).alias("recent"),
    )
    coming = F.explode(F.sequence(F.lit(end + 1).cast("bigint"), F.lit(end + ahead).cast("bigint"))).alias("at")
    growth = line.select(coming, "slope", "base", "recent").select(
        "at", (F.greatest(F.col("slope") * F.col("at") + F.col("base"), F.lit(0.0)) / F.nullif("recent", F.lit(0))).alias("factor")
    )
    recent = F.sum(F.when(F.col("at") > end - SHARE_MONTHS, F.col("items")).otherwise(0))
    sold = learned.groupBy("category").agg(recent.alias("recent")).select("category", "recent", coming)
    true = dated.where(F.col("at") > end).select(F.col("at").alias("_at"), F.col("category").alias("_category"), "items")
    same = (F.col("at") == F.col("_at")) & F.col("category").eqNullSafe(F.col("_category"))
    return sold.join(growth, "at").join(true, same, "left").select(
        F.floor(F.col("at") / 12).cast("int").alias("year"),
        (F.col("at") % 12 + 1).cast("int").alias("month"),
        F.col("category").alias("english_category_name"),
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce(F.col("recent") * F.col("factor"), F.lit(0.0)).alias("forecast_items"),
    )

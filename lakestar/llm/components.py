"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestar.session import cut_lineage


def _hang_on_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour ``dst`` of each ``src``, and ``src`` itself, to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least")).withColumn("_least", F.least("src", "_least"))
    joined = links.join(least, "src")
    return joined.select(
        F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("_least").alias("dst")),
                          F.struct("src", F.col("_least").alias("dst")))).alias("link")
    ).select("link.*").where(F.col("src") != F.col("dst")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that a link (src, dst) names; component is its smallest id.

    Each round hangs larger neighbours, then smaller ones, on the smallest neighbour; rounds
    grow with the logarithm of the ids in a component, and the links never outnumber those
    given.  A round's links are stored in the shared checkpoint folder.  Null ids link nothing.
    """
    links = links.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    ).distinct()
    links = cut_lineage(links)
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).union(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
            )
        seen = state
        both = links.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.min("dst").alias("_least")).select("src", F.least("src", "_least").alias("_least"))
        larger = both.join(least, "src").where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
        links = cut_lineage(_hang_on_smallest(larger.distinct()))

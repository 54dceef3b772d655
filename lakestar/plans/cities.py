"""City-name normalisation across the customer, seller and geolocation feeds.

City names arrive in many spellings: case, accents, stray spaces and one-letter typos.  This
job maps every landed (state, city) spelling to a canonical name:

1. ``city_key``: lower case, accents removed, punctuation turned into spaces, runs of spaces
   collapsed and trimmed (all native string functions);
2. within a state, keys of two letters or more that are one edit apart are merged into the most
   frequent of them, and so on from there until a key has no more frequent neighbour.  Candidate pairs are found by the deletion-neighbourhood method:
   every key emits itself and each one-letter deletion, and keys sharing an emitted string in
   the same state are candidates, confirmed with ``levenshtein <= 1``.  Each key only meets
   keys that share one of its deletions, never all keys of its state;
3. ``canonical_city`` is the most frequent original spelling among the rows whose key maps
   to the same merged key (ties to the lowest text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.plans.silver import Silver
from lakestar.session import cut_lineage

# Accented letters (lower case) and the plain letters they normalise to, position by position.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñý"
PLAIN = "aaaaaaeeeeiiiiooooouuuucny"


def city_key(c: Column) -> Column:
    """Comparable form of a city name: lower case, no accents, single spaces, trimmed."""
    lowered = F.translate(F.lower(c), ACCENTED, PLAIN)
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}]+", " ")
    return F.trim(F.regexp_replace(spaced, r"\s+", " "))


def city_rows(silver: Silver) -> DataFrame:
    """(source, state, city) spellings with their row counts across the three feeds."""
    parts = [
        silver.customers.select(F.lit("customers").alias("source"), F.col("customer_state").alias("state"), F.col("customer_city").alias("city")),
        silver.sellers.select(F.lit("sellers").alias("source"), F.col("seller_state").alias("state"), F.col("seller_city").alias("city")),
        silver.geolocation.select(F.lit("geolocation").alias("source"), F.col("geolocation_state").alias("state"), F.col("geolocation_city").alias("city")),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).filter(F.col("city").isNotNull())
    return rows.groupBy("source", "state", "city").agg(F.count(F.lit(1)).alias("rows"))


def _merge_typos(keys: DataFrame) -> DataFrame:
    """Map each (state_key, city_key) to the most frequent key within one edit of it."""
    # The key itself and every string obtained by deleting one of its letters.
    one_deletions = F.expr(
        "transform(sequence(1, length(city_key)), i -> concat(substring(city_key, 1, i - 1), substring(city_key, i + 1)))"
    )
    variants = keys.filter(F.length("city_key") > 1).select(
        "state_key",
        "city_key",
        "n",
        F.explode(F.array_union(F.array("city_key"), one_deletions)).alias("variant"),
    )
    a = variants.select("state_key", "variant", F.col("city_key").alias("key_a"))
    b = variants.select(
        F.col("state_key").alias("s_b"), F.col("variant").alias("v_b"), F.col("city_key").alias("key_b"), F.col("n").alias("n_b")
    )
    pairs = (
        a.join(b, (F.col("state_key") == F.col("s_b")) & (F.col("variant") == F.col("v_b")), "inner")
        .filter((F.col("key_a") != F.col("key_b")) & (F.levenshtein("key_a", "key_b") <= 1))
        .select("state_key", "key_a", "key_b", "n_b")
        .distinct()
    )
    own = keys.select("state_key", F.col("city_key").alias("key_a"), F.col("city_key").alias("key_b"), F.col("n").alias("n_b"))
    best = (
        own.unionByName(pairs)
        .groupBy("state_key", "key_a")
        .agg(F.min(F.struct((-F.col("n_b")).alias("neg"), F.col("key_b").alias("key"))).alias("b"))
    )
    return _follow(best.select("state_key", F.col("key_a").alias("city_key"), F.col("b.key").alias("merged_key")))


def _follow(merged: DataFrame) -> DataFrame:
    """Replace each merged key by the one it is merged into itself, until none is.

    A merge leads to a more frequent key, or to a lower text among equals, so there are no
    circles; every round doubles the steps taken.
    """
    while True:
        merged = cut_lineage(merged)
        onward = merged.select("state_key", F.col("city_key").alias("merged_key"), F.col("merged_key").alias("_next"))
        stepped = merged.join(onward, ["state_key", "merged_key"])
        if stepped.where(F.col("_next") != F.col("merged_key")).isEmpty():
            return merged
        merged = stepped.select("state_key", "city_key", F.col("_next").alias("merged_key"))


def city_name_normalization(silver: Silver) -> DataFrame:
    """Each landed city spelling per source and state with its key and canonical name."""
    rows = city_rows(silver).withColumn("state_key", F.coalesce(F.upper(F.trim("state")), F.lit(""))).withColumn(
        "city_key", city_key(F.col("city"))
    )
    keys = rows.groupBy("state_key", "city_key").agg(F.sum("rows").alias("n"))
    merged = _merge_typos(keys)
    mapped = rows.join(merged, ["state_key", "city_key"], "left").withColumn(
        "merged_key", F.coalesce("merged_key", "city_key")
    )
    spelling = mapped.groupBy("state_key", "merged_key", "city").agg(F.sum("rows").alias("n"))
    by_count = Window.partitionBy("state_key", "merged_key").orderBy(F.col("n").desc(), F.col("city").asc())
    canonical = (
        spelling.withColumn("r", F.row_number().over(by_count))
        .filter(F.col("r") == 1)
        .select("state_key", "merged_key", F.col("city").alias("canonical_city"))
    )
    return mapped.join(canonical, ["state_key", "merged_key"], "left").select(
        "source", "state", "city", F.col("rows").cast("bigint").alias("rows"), "city_key", "canonical_city"
    )

"""Exact nearest neighbours of binary codes by multi-index hashing.

A code of 64 bits is cut into segments and listed under the value of each.  A search looks up
its own segments, then those that differ in one bit, in two, and so on.  After the values at
distance ``r`` every code within ``segments * (r + 1) - 1`` bits has been met, because a code
further off in each segment is further off in all.  A query is done when its k-th best match
lies within that bound; only the others go into the next round.  Queries far from everything,
for which a round would look up more values than there are codes, are compared with all codes.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil, comb, log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.session import cut_lineage

BITS = 64
#: Values looked up for one query in one round; beyond them reading all codes costs less.
MOST_LOOKUPS = 10_000


def sign_codes(df: DataFrame, key: str, vector: str) -> DataFrame:
    """(key, code): bit i is set if component i is positive; null vectors have no code.

    Null and not-a-number components count as not positive.  A code has room for 64 components;
    a longer vector ends the job with an error, as its code would be that of other vectors too.
    """
    bit = lambda x, i: F.when((x > 0) & ~F.isnan(x), F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))
    code = F.aggregate(F.transform(vector, bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))
    too_long = F.raise_error(F.concat(F.lit(f"a code holds {BITS} components, not "), F.size(vector).cast("string"))).cast("long")
    checked = F.when(F.size(vector) > BITS, too_long).otherwise(code)
    return df.where(F.col(vector).isNotNull()).select(F.col(key).alias("key"), checked.alias("code"))


def _segments(code: Column, widths: list[int]) -> list[Column]:
    starts = [sum(widths[:i]) for i in range(len(widths))]
    return [F.shiftrightunsigned(code, start).bitwiseAND(F.lit((1 << width) - 1)) for start, width in zip(starts, widths, strict=True)]


def _values_off(segment: int, value: Column, width: int, radius: int) -> Column:
    """All (segment, value) that differ from a segment's value in exactly ``radius`` bits."""
    flips = [sum(1 << bit for bit in bits) for bits in combinations(range(width), radius)]
    every = F.expr(f"array({', '.join(f'{flip}L' for flip in flips)})") if flips else F.array().cast("array<bigint>")
    return F.transform(every, lambda flip: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(flip).alias("value")))


def _scan(open_queries: DataFrame, classes: DataFrame, wanted: int) -> DataFrame:
    """The classes that hold the ``wanted`` nearest keys of each query, found by reading all codes."""
    distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))
    pairs = open_queries.crossJoin(classes).where(distance <= F.col("limit"))
    order = Window.partitionBy("query").orderBy("distance", "smallest")
    near = pairs.select("query", "code", distance.alias("distance"), F.col("keys")[0].alias("smallest"))
    return near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted).select("query", "code", "distance")


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = 10) -> DataFrame:
    """(query, rank, neighbour, distance): the ``k`` nearest of all ``codes`` for every query.

    Both tables have (key, code).  Ties go to the smaller key; a query finds itself if it is
    among the codes.  With fewer than ``k`` codes all are returned.  Keys with one code are a
    class that keeps its ``k`` smallest keys, as no answer can hold more of them.
    """
    by_key = Window.partitionBy("code").orderBy("key")
    listed = codes.where("key is not null and code is not null")
    ranked = listed.withColumn("_rank", F.row_number().over(by_key)).where(F.col("_rank") <= k)
    classes = cut_lineage(ranked.groupBy("code").agg(F.sort_array(F.collect_list("key")).alias("keys")))
    total, held = classes.agg(F.count("*"), F.coalesce(F.sum(F.size("keys")), F.lit(0))).first()
    wanted = min(k, held)
    count = ceil(BITS / log2(max(total, 2)))
    widths = [BITS * (i + 1) // count - BITS * i // count for i in range(count)]
    index = cut_lineage(classes.select("code", F.posexplode(F.array(*_segments(F.col("code"), widths))).alias("segment", "value")))

    # What each open query has found so far, and the distance that a better match must beat.
    asked = queries.where("key is not null and code is not null").select(F.col("key").alias("query"), F.col("code").alias("asked"))
    open_queries = cut_lineage(asked.select("query", "asked", F.lit(BITS).alias("limit")))
    best = None
    answers: list[DataFrame] = []
    radius = 0
    while wanted and not open_queries.isEmpty():
        scan = sum(comb(width, radius) for width in widths) > min(total, MOST_LOOKUPS)
        if scan:
            met = _scan(open_queries, classes, wanted)
        else:
            looked = F.flatten(F.array(*[
                _values_off(i, value, widths[i], radius) for i, value in enumerate(_segments(F.col("asked"), widths))
            ]))
            asks = open_queries.select("query", "asked", "limit", F.explode(looked).alias("at")).select("query", "asked", "limit", "at.*")
            distance = F.bit_count(F.col("asked").bitwiseXOR(F.col("code")))
            met = asks.join(index, ["segment", "value"]).where(distance <= F.col("limit")).select("query", "code", distance.alias("distance"))
        every = met if best is None else met.union(best)
        each = every.distinct().join(classes, "code").select("query", "code", "distance", F.explode("keys").alias("neighbour"))
        order = Window.partitionBy("query").orderBy("distance", "neighbour")
        top = cut_lineage(each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted))
        reach = BITS if scan else count * (radius + 1) - 1
        state = top.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("worst"))
        state = open_queries.join(state, "query", "left").withColumn("done", (F.col("n") == wanted) & (F.col("worst") <= reach))
        state = cut_lineage(state.select("query", "asked", F.when(F.col("n") == wanted, F.col("worst")).otherwise(BITS).alias("limit"), F.coalesce("done", F.lit(False)).alias("done")))
        answers.append(top.join(state.where("done"), "query", "left_semi").select("query", "rank", "neighbour", "distance"))
        open_queries = state.where("not done").drop("done")
        best = top.join(open_queries, "query", "left_semi").select("query", "code", "distance").distinct()
        radius += 1
    if not answers:
        return asked.where("false").select("query", F.lit(0).alias("rank"), F.col("query").alias("neighbour"), F.lit(0).alias("distance"))
    result = answers[0]
    for more in answers[1:]:
        result = result.union(more)
    return result

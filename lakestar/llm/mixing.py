"""Mix the documents of several sources by weight.

Sources get shares of all words by their weights, but no more than a few times what they hold;
what they cannot take goes to the others.  A source gives all its documents so many times in
whole, and part of them once more.

A hash deals a source's documents into blocks and puts the blocks in random order.  What is still
lacking after the whole passes is drawn block by block; one that is too long is passed over.  The
last few words come from the smallest block passed over, which is dealt into smaller blocks and
drawn from in the same way, twice.

The blocks drawn go to output shards down a tree: each node splits its blocks at random between
two halves of its shards.  How many blocks of every source go left is then a multivariate
hypergeometric draw, and all quotas stay exact.  A shard holds different blocks than the others
and shuffles its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.columns import number_columns
from lakestar.llm.hot_joins import join_groups
from lakestar.session import cut_lineage

#: Blocks of each source, and of a block that is drawn in part.
BLOCKS = 256
#: How often a block that is too long is dealt into smaller ones.
DEPTH = 3
#: Blocks that one task splits between two halves of shards.
NODE_BLOCKS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.length(F.regexp_replace(F.regexp_replace(text, WORD, "x"), r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3) -> DataFrame:
    """(source, source_size, target): shares of the total size by weight.

    Weights repeat along the sources in the order of their code points, null last.  A source
    takes ``most`` times its size at the utmost and the excess is shared by weight again.

    With sources in the order of size by weight, those that reach their limit come first; all
    others take their weight times one common level.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_number") % len(weights) + 1)
    held = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("_number", (F.row_number().over(order) - 1).cast("int"))
        .select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * F.lit(float(most))).alias("_limit"))
    )
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    weight_left = F.sum("_weight").over(every) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = held.withColumn("_level", left / weight_left)
    free = F.col("_limit") > F.col("_level") * F.col("_weight")
    common = F.max(F.when(free, F.col("_level"))).over(every)
    target = F.when(free, common * F.col("_weight")).otherwise(F.col("_limit"))
    return levels.select("source", "source_size", target.alias("target"))


def _block(level: int) -> Column:
    """The block of a document among those of its source (0), or of the block above."""
    return F.pmod(F.shiftright("chance", 8 * level), F.lit(BLOCKS)).cast("int")


def _draw_blocks(docs: DataFrame, lacking: DataFrame, level: int, seed: int) -> DataFrame:
    """``lacking`` (source, left) with the blocks drawn, the one to draw from in part, and what is left then."""
    sums = docs.groupBy("source", _block(level).alias("block")).agg(F.sum("size").alias("size"))
    order = F.xxhash64(F.lit(seed), F.lit(level), "source", "block")
    listed = sums.groupBy("source").agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "block", "size"))).alias("blocks"))
    nothing = F.struct(F.col("left").alias("left"), F.array().cast("array<int>").alias("drawn"))
    take = lambda state, b: F.when(
        b["size"] <= state["left"],
        F.struct((state["left"] - b["size"]).alias("left"), F.array_append(state["drawn"], b["block"]).alias("drawn")),
    ).otherwise(state)
    named = listed.withColumnRenamed("source", "_source")
    drawn = lacking.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn("state", F.aggregate("blocks", nothing, take))
    passed_over = F.filter("blocks", lambda b: ~F.array_contains("state.drawn", b["block"]))
    smallest = F.array_min(F.transform(passed_over, lambda b: F.struct(b["size"], b["block"])))
    drawn = drawn.select("source", "state.left", "state.drawn", smallest.alias("open"))
    if level + 1 == DEPTH:  # one more if the target is nearer with it than without
        nearer = F.coalesce(F.col("open.size") < 2 * F.col("left"), F.lit(False))
        drawn = drawn.withColumn("drawn", F.when(nearer, F.array_append("drawn", F.col("open.block"))).otherwise(F.col("drawn")))
    return drawn.select("source", "left", "drawn", F.col("open.block").alias("open"))


def deal_blocks(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """``blocks`` (source, block, copy) with an output ``shard`` of 2 ** ``levels``.

    A node with very many blocks is split in parts, each in two halves, so no task orders them all.
    """
    parts = blocks.count() // NODE_BLOCKS + 1
    same = ["source", "block", "copy"]
    dealt = blocks.withColumns({"shard": F.lit(0), "_part": F.pmod(F.xxhash64(F.lit(seed), *same), F.lit(parts))})
    for level in range(levels):
        chance = F.xxhash64(F.lit(seed), F.lit(level), *same)
        node = Window.partitionBy("shard", "_part")
        rank = F.row_number().over(node.orderBy(chance, *same))
        right = (rank * 2 > F.count("*").over(node)).cast("int")
        dealt = dealt.withColumn("_right", right).withColumn("shard", F.col("shard") * 2 + F.col("_right")).drop("_right")
    return dealt.drop("_part")


def _draw(docs: DataFrame, weights: tuple[float, ...], most: float, levels: int, seed: int) -> DataFrame:
    """One row per source of ``docs`` (source, chance, size): its target, and the blocks it gives to each shard.

    ``whole`` passes take all blocks; one more takes ``drawn0``, of block ``open0`` only ``drawn1``, and
    so on.  ``shards`` maps pass and block to a shard; ``documents`` counts those of the source.
    """
    sums = cut_lineage(docs.groupBy("source", _block(0).alias("block")).agg(F.sum("size").alias("size"), F.count("*").alias("documents")))
    passes = F.when(F.col("source_size") > 0, F.least(F.floor(F.col("target") / F.col("source_size")), F.lit(int(most)))).otherwise(0)
    targets = source_targets(sums, weights, most).withColumn("whole", passes.cast("int"))
    counts = sums.groupBy(F.col("source").alias("_source")).agg(F.sum("documents").alias("documents"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    plan = cut_lineage(targets.join(counts, same).drop("_source"))
    # Sources at their limit lack nothing, and not even texts without words are drawn again.
    left = F.when(F.col("whole") < most, F.floor(F.col("target") - F.col("whole") * F.col("source_size"))).otherwise(-1)
    lacking, rest = plan.select("source", left.alias("left")), docs
    for level in range(DEPTH):
        found = cut_lineage(_draw_blocks(rest, lacking, level, seed))
        named = found.select(F.col("source").alias("_source"), F.col("drawn").alias(f"drawn{level}"), F.col("open").alias(f"open{level}"))
        plan = plan.join(named, same, "left").drop("_source")
        lacking = found.where("left > 0 and open is not null").select("source", "left")
        if level + 1 < DEPTH:
            opened = plan.where(F.col(f"open{level}").isNotNull()).select("source", "documents", F.col(f"open{level}").alias("open"))
            rest = cut_lineage(join_groups(rest, opened, ["source"], "documents").where(_block(level) == F.col("open")).select(docs.columns))
    plan = cut_lineage(plan)
    extra = F.array_union("drawn0", F.when(F.col("open0").isNotNull(), F.array("open0")).otherwise(F.array().cast("array<int>")))
    blocks = F.sequence(F.lit(0), F.lit(BLOCKS - 1))
    last = F.when(F.col("whole") < most, F.transform(extra, lambda b: F.struct((F.col("whole") + 1).alias("copy"), b.alias("block"))))
    before = F.when(F.col("whole") > 0, F.flatten(F.transform(F.sequence(F.lit(1), F.col("whole")), lambda c: F.transform(blocks, lambda b: F.struct(c.alias("copy"), b.alias("block"))))))
    none = F.array().cast("array<struct<copy:int,block:int>>")
    given = plan.select("source", F.explode(F.concat(F.coalesce(before, none), F.coalesce(last, none))).alias("at")).select("source", "at.*")
    entry = F.struct((F.col("copy") * BLOCKS + F.col("block")).alias("at"), "shard")
    shards = deal_blocks(cut_lineage(given), levels, seed).groupBy(F.col("source").alias("_source")).agg(F.map_from_entries(F.collect_list(entry)).alias("shards"))
    return cut_lineage(plan.join(shards, same, "left").drop("_source"))


def _shards_of_copies(most: float) -> Column:
    """For each time that a document is taken, the shard that its block went to."""
    in_last = F.array_contains(f"drawn{DEPTH - 1}", _block(DEPTH - 1))
    for level in reversed(range(DEPTH - 1)):
        in_last = F.array_contains(f"drawn{level}", _block(level)) | ((F.col(f"open{level}") == _block(level)) & in_last)
    copies = F.col("whole") + (F.coalesce(in_last, F.lit(False)) & (F.col("whole") < most)).cast("int")
    shard = lambda copy: F.struct(copy.alias("copy"), F.element_at("shards", copy * BLOCKS + _block(0)).alias("shard"))
    return F.when(copies > 0, F.transform(F.sequence(F.lit(1), copies), shard))


def _chance(key: str, text: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key, text)


def mix_sources(
    df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3, levels: int = 4, seed: int = 17,
) -> DataFrame:
    """The plan of the mix: a row for each document, and for each time it is taken.

    Columns: ``key``, ``source``, ``size`` in words, ``source_size``, ``target`` of the source, ``copy``
    (from 1; null if the document is left out), its output ``shard`` of 2 ** ``levels`` and
    ``place``, by which a shard's rows are sorted to shuffle them.  A run with the same seed
    gives the same mix.  Null sources are a source, null texts have size 0.  Rows that repeat both
    key and text are taken together.
    """
    chance = _chance(key, text, seed).alias("chance")
    docs = cut_lineage(df.select(F.col(key).alias("key"), F.col(source).alias("source"), chance, count_words(F.col(text)).alias("size")))
    plan = _draw(docs.drop("key"), weights, most, levels, seed)
    drawn = join_groups(docs, plan, ["source"], "documents").withColumn("taken", F.explode_outer(_shards_of_copies(most)))
    place = F.xxhash64("chance", "taken.copy").alias("place")
    return drawn.select(F.col("key").alias(key), "source", "size", "source_size", "target", "taken.copy", "taken.shard", place)


def mixed_rows(
    df: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
    weights: tuple[float, ...] = (5, 2, 1), most: float = 3, levels: int = 4, seed: int = 17, shard_tasks: int = 16,
) -> DataFrame:
    """The rows of ``df``, each as often as the mix takes it, with all columns and no others.

    Rows come by output shard, shuffled within each; ``shard_tasks`` tasks share a shard.
    """
    rows, name = number_columns(df)
    rows = rows.withColumns({"source": F.col(name[source]), "chance": _chance(name[key], name[text], seed)})
    docs = cut_lineage(rows.select("source", "chance", count_words(F.col(name[text])).alias("size")))
    plan = _draw(docs, weights, most, levels, seed)
    drawn = join_groups(rows, plan, ["source"], "documents").withColumn("taken", F.explode(_shards_of_copies(most)))
    placed = drawn.select(*name.values(), "taken.shard", F.xxhash64("chance", "taken.copy").alias("place"))
    dealt = placed.repartition("shard", F.pmod("place", F.lit(shard_tasks))).sortWithinPartitions("shard", "place")
    return dealt.select(*name.values()).toDF(*df.columns)

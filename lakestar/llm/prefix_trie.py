"""The prefixes that conversations share, as a tree with figures for every node.

A node stands for a sequence of turns that at least one conversation starts with.  Turns are
laid out in blocks of eight columns and a ROLLUP over them counts all prefixes of a block at once.
A longer conversation goes on in further blocks, grouped also by the node that the block before
ended in, so one ROLLUP serves all blocks.

Figures of a whole subtree need no walk through the tree.  A node belongs to the smallest
conversation that has it; the nodes of a conversation are then the end of its own path.  A
subtree holds, for each conversation that passes its top, all nodes of that conversation, save
that of the top's owner only those from the top on count.  So a second ROLLUP adds up totals of
conversations.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.hot_joins import add_running_sums, join_groups
from lakestar.session import cut_lineage

#: Turns of a block, one column each.
BLOCK = 8
TURNS = [f"t{i}" for i in range(1, BLOCK + 1)]
#: Turns or nodes of a conversation that are summed on their own.
STRETCH = 1024


def _marks(position: Column, turn: Column) -> list[Column]:
    """Two hashes of a turn at its place; a prefix is known by the XOR of those of its turns."""
    return [F.xxhash64(position.cast("long"), turn["id"]), F.xxhash64(turn["id"], position.cast("long"), F.lit(1))]


def _blocks(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for every eight turns of a conversation, and one for a conversation without turns.

    ``before1`` and ``before2`` name the node before the block, ``end1`` and ``end2`` the one at its end.
    """
    said = F.concat_ws(":", F.octet_length(F.coalesce("role", F.lit(""))), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    id_ = F.unhex(F.substring(F.sha2(said.cast("binary"), 256), 1, 32))
    turn = F.struct(id_.alias("id"), F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("bytes"))
    rows = turns.where("conv_id is not null").select("conv_id", F.col("turn").alias("at"), turn.alias("turn"))
    stretch = F.coalesce(F.floor(F.col("at") / STRETCH), F.lit(-(1 << 62)))
    order = [F.col("at").asc_nulls_first(), F.col("turn")]
    placed = add_running_sums(cut_lineage(rows), "conv_id", stretch, order, {"position": F.lit(1)})
    column = (F.col("position") - 1) % BLOCK
    first, second = _marks(F.col("position"), F.col("turn"))
    blocks = placed.groupBy("conv_id", F.floor((F.col("position") - 1) / BLOCK).alias("block")).agg(
        *[F.max(F.when(column == i, F.col("turn"))).alias(name) for i, name in enumerate(TURNS)],
        F.bit_xor(first).alias("marks1"), F.bit_xor(second).alias("marks2"), F.count("*").alias("turns"),
    )
    empty = conversations.where("conv_id is not null").select("conv_id").distinct().join(rows.select("conv_id").distinct(), "conv_id", "left_anti")
    blocks = blocks.unionByName(empty.select("*", *[F.lit(0).cast("long").alias(c) for c in ("block", "marks1", "marks2", "turns")]), allowMissingColumns=True)
    path = Window.partitionBy("conv_id").orderBy("block")
    before = [F.coalesce(F.bit_xor(f"marks{i}").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"before{i}") for i in (1, 2)]
    last = (F.lead("block").over(path).isNull()).alias("last")
    return blocks.select("*", *before, last).withColumns({f"end{i}": F.col(f"before{i}").bitwiseXOR(F.col(f"marks{i}")) for i in (1, 2)})


def _roll_up(blocks: DataFrame, sums: str) -> DataFrame:
    """A row for every node: ``conv_id`` (its smallest), ``depth``, its last turn, its marks and ``sums``."""
    columns = ", ".join(TURNS)
    rolled = blocks.sparkSession.sql(
        f"""SELECT block, before1, before2, {columns}, {BLOCK} - bit_count(grouping_id()) AS level, min(conv_id) AS conv_id, {sums}
            FROM {{blocks}} GROUP BY block, before1, before2, ROLLUP ({columns})""",
        blocks=blocks,
    )
    level = F.col("level")
    last = F.get(F.array(*TURNS), (level - 1).cast("int"))
    # Shorter conversations leave columns empty, and later blocks repeat the node they start from.
    nodes = rolled.withColumn("last", F.when(level > 0, last)).where("last is not null or (level = 0 and block = 0)")
    depth = F.col("block") * BLOCK + level
    for i in (1, 2):
        within = [F.when(level >= at, _marks(F.col("block") * BLOCK + at, F.col(name))[i - 1]).otherwise(0) for at, name in enumerate(TURNS, 1)]
        nodes = nodes.withColumn(f"mark{i}", reduce(Column.bitwiseXOR, within, F.col(f"before{i}")))
    return nodes.withColumn("depth", depth.cast("long")).drop("block", "before1", "before2", "level", *TURNS)


def _end_digests(blocks: DataFrame) -> DataFrame:
    """(depth, mark1, mark2, ends_sha256): the ids of the conversations that end in a node, in order.

    Ids are joined in short ranges first; a task then reads the ranges of a node one after another.
    """
    ends = blocks.where("last").select(
        (F.col("block") * BLOCK + F.col("turns")).alias("depth"), F.col("end1").alias("mark1"), F.col("end2").alias("mark2"),
        "conv_id", F.shiftright("conv_id", 10).alias("range"),
    )
    node = ["depth", "mark1", "mark2"]
    ranges = ends.groupBy(*node, "range").agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, sha256()
        for batch in batches:
            done = []
            for *key, ids in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                if key == now:
                    running.update(b",")
                else:
                    if now:
                        done.append((*now, running.hexdigest()))
                    now, running = key, sha256()
                running.update(ids.encode())
            yield made(done)
        if now:
            yield made([(*now, running.hexdigest())])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, kinds, strict=True)], [*node, "ends_sha256"])

    sorted_ranges = ranges.repartition(*node).sortWithinPartitions(*node, "range").select(*node, "ids")
    return sorted_ranges.mapInArrow(digest, "depth long, mark1 long, mark2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every different beginning of the conversations in ``turns``, the empty one included.

    ``turns`` has conv_id (a whole number), turn, role and text.  Turns follow ``turn``, null first, and
    a digest of role and text where it repeats; a null role or text counts as empty, and rows
    without a conv_id are left out.  ``conversations`` (conv_id) may name some that have no turns.

    A node is known by ``conv_id``, the smallest conversation that starts with it, and ``depth``.
    ``parent_conv_id`` names its parent, ``n_convs`` its conversations, ``n_children`` and ``n_leaves`` the
    nodes right below it and those without children in its subtree.  ``saved_tokens`` is what
    storing every node's last text once saves in the subtree, in bytes.  ``ends_sha256`` is the
    digest of the comma-joined ids of the conversations that end in it.
    """
    blocks = cut_lineage(_blocks(turns, turns if conversations is None else conversations))
    nodes = cut_lineage(_roll_up(blocks, "count(*) AS n_convs"))
    own = _marks(F.col("depth"), F.col("last"))
    above = [F.when(F.col("depth") > 0, F.col(f"mark{i}").bitwiseXOR(own[i - 1])).alias(f"above{i}") for i in (1, 2)]
    below = nodes.where("depth > 0").select((F.col("depth") - 1).alias("depth"), *above)
    children = below.groupBy("depth", F.col("above1").alias("mark1"), F.col("above2").alias("mark2")).agg(F.count("*").alias("n_children"))
    node = ["depth", "mark1", "mark2"]
    saved = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * F.col("last.bytes")).otherwise(0)
    leaf = F.col("n_children").isNull().cast("long")
    nodes = nodes.select("*", *above).join(children, node, "left").withColumns({"saved": saved, "leaf": leaf})

    # From the end of a conversation's path towards its start.
    upwards = add_running_sums(
        cut_lineage(nodes), "conv_id", -F.floor(F.col("depth") / STRETCH), [F.col("depth").desc()],
        {"saved_from": F.col("saved"), "leaves_from": F.col("leaf")},
    )
    upwards = cut_lineage(upwards)
    totals = upwards.groupBy("conv_id").agg(
        F.max("saved_from").alias("saved_all"), F.max("leaves_from").alias("leaves_all"), F.min("depth").alias("start"),
    )
    valued = blocks.join(totals.select("conv_id", "saved_all", "leaves_all"), "conv_id", "left")
    passing = _roll_up(valued, "sum(coalesce(saved_all, 0)) AS saved_passing, sum(coalesce(leaves_all, 0)) AS leaves_passing")
    summed = cut_lineage(
        upwards.join(passing.select("conv_id", "depth", "saved_passing", "leaves_passing"), ["conv_id", "depth"])
        .join(totals, "conv_id").join(_end_digests(blocks), node, "left")
        .select(
            "conv_id", "depth", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
            (F.col("leaves_passing") - F.col("leaves_all") + F.col("leaves_from")).alias("n_leaves"),
            (F.col("saved_passing") - F.col("saved_all") + F.col("saved_from")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
            "above1", "above2", ((F.col("depth") > 0) & (F.col("depth") == F.col("start"))).alias("starts"),
        )
    )
    # Only the first node of a conversation hangs on a node of another one.
    parents = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("mark1").alias("above1"), F.col("mark2").alias("above2"),
        F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("below"),
    )
    first = join_groups(summed.where("starts"), parents, ["depth", "above1", "above2"], "below").drop("below")
    others = summed.where("not starts").withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return first.unionByName(others).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256",
    )

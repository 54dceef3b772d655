"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of 64 bits are indexed by the values of their bytes at given positions.  Two
fingerprints that differ in at most ``d`` bits share at least ``8 - d`` of their eight
positional bytes.  The positions form two halves of four, so one half holds at least half of
the shared bytes: each fingerprint is listed once for every choice of so many positions of a
half, and such pairs meet in one of these lists.  A list of a single byte would hold 1/256 of
all fingerprints.  Pairs that meet are kept if their shared bytes reach the minimum, and
verified bit by bit.
"""

from __future__ import annotations

import re
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakestar.llm.batches import TextFunction, add_text_columns
from lakestar.llm.columns import number_columns
from lakestar.llm.components import connected_components
from lakestar.session import cut_lineage

WORDS = re.compile(rb"[^\x20\x09-\x0D]+")
LOWER = bytes(range(256)).lower()
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's word shingles."""
    words = WORDS.findall((text or "").encode().translate(LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(df: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``df`` with ``simhash`` (a signed long) of each whole text; 0 for null and for no words."""

    def start() -> TextFunction:
        return lambda texts: {"simhash": [fingerprint(t, shingle_words) for t in texts]}

    return add_text_columns(df, text, "simhash long", start)


def _posting_lists(code: Column, max_distance: int) -> Column:
    """One (list number, bytes) struct for each choice of positions the code is listed under."""
    size = -(-(8 - max_distance) // 2)
    choices = [c for half in ((0, 1, 2, 3), (4, 5, 6, 7)) for c in combinations(half, size)]
    masks = [sum(0xFF << 8 * i for i in choice) for choice in choices]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.struct(F.lit(i).alias("list"), code.bitwiseAND(F.lit(m)).alias("bytes")) for i, m in enumerate(signed)])


def close_fingerprints(codes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of different ``simhash`` values at most ``max_distance`` (0 to 7) bits apart."""
    listed = codes.select("simhash", F.explode(_posting_lists(F.col("simhash"), max_distance)).alias("at"))
    left = listed.select("at.list", "at.bytes", F.col("simhash").alias("a"))
    right = listed.select("at.list", "at.bytes", F.col("simhash").alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    shared = sum((differ.bitwiseAND(F.lit(0xFF << 8 * i if i < 7 else -(1 << 56))) == 0).cast("int") for i in range(8))
    met = left.join(right, ["list", "bytes"]).where(
        (F.col("a") < F.col("b")) & (shared >= 8 - max_distance) & (F.bit_count(differ) <= max_distance)
    )
    return met.select("a", "b").distinct()


def simhash_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3,
) -> DataFrame:
    """One row per document: ``key``, ``simhash`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest key that links reach.  Documents with one fingerprint are
    a class and take part in the search once, so a group of copies costs as much as one text.
    """
    printed = cut_lineage(add_fingerprints(df.select(key, text), text, shingle_words).select(key, "simhash"))
    classes = cut_lineage(printed.groupBy("simhash").agg(F.min(key).alias("component_id")))
    pairs = close_fingerprints(classes.select("simhash"), max_distance)
    first = classes.select(F.col("simhash").alias("a"), F.col("component_id").alias("src"))
    second = classes.select(F.col("simhash").alias("b"), F.col("component_id").alias("dst"))
    found = connected_components(pairs.join(first, "a").join(second, "b").select("src", "dst"))
    named = (
        classes.join(found, classes["component_id"] == found["id"], "left")
        .select("simhash", F.coalesce("component", "component_id").alias("component_id"))
    )
    return printed.join(named, "simhash").select(key, "simhash", "component_id")


def drop_near_copies(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3, max_distance: int = 3,
) -> DataFrame:
    """One row of ``df`` for each group of near copies, with all columns.

    It is the row with the smallest key; rows without a key come last.  Groups are made of rows,
    not of keys, so a key that stands on several texts can stay once in each group.
    """
    rows, name = number_columns(df)
    # Two hashes of 64 bits tell rows apart, since keys may repeat or be missing.
    marks = [F.xxhash64(name[key], name[text]).alias("mark"), F.xxhash64(F.lit("row"), name[text], name[key]).alias("mark2")]
    printed = add_fingerprints(rows.select(name[key], name[text], *marks), name[text], shingle_words)
    rank = F.struct(F.col(name[key]).isNull().alias("no_key"), F.col(name[key]).alias("key"), "mark", "mark2")
    classes = cut_lineage(printed.groupBy("simhash").agg(F.min(rank).alias("first")))
    pairs = close_fingerprints(classes.select("simhash"), max_distance)
    found = connected_components(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    first = (
        classes.join(found, classes["simhash"] == found["id"], "left")
        .groupBy(F.coalesce("component", "simhash")).agg(F.min("first").alias("first"))
        .select("first.mark", "first.mark2")
    )
    repeats = Window.partitionBy("mark", "mark2").orderBy("mark")
    kept = rows.select("*", *marks).join(first, ["mark", "mark2"], "left_semi").withColumn("repeat", F.row_number().over(repeats))
    return kept.where("repeat = 1").select(rows.columns).toDF(*df.columns)

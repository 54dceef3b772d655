"""Exact copies of texts, found against an index of all texts seen before.

The index holds the SHA-256 digest of every different text of the past, in pieces of some ten
thousand digests.  A piece is a minimal perfect hash: a few bit arrays that give each of its
digests a slot of its own, with no slot left over.  A slot holds the full digest, the key of the
row that stays and the number of copies.  Any digest leads to some slot, so only one whose 32
bytes equal those in the slot is a repeat; all others are new texts and form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakestar.llm.hot_joins import join_groups
from lakestar.session import cut_lineage

#: Digests of a piece, on average.
PIECE = 50_000


class PerfectHash:
    """Bit arrays that give n different digests the slots 0 to n - 1.

    Digests that fall on a bit of their own in the first array are placed; the others go on to
    the next, smaller one.  A digest's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels

    @staticmethod
    def _places(words: np.ndarray, level: int, bits: int) -> np.ndarray:
        mixed = np.full(len(words), (level + 1) * 0x9E3779B97F4A7C15 % (1 << 64), dtype=np.uint64)
        for word in words.T:
            mixed = (mixed ^ word) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
        return (mixed % np.uint64(bits)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """``digests`` are different rows of four 64-bit words."""
        levels, left = [], digests
        while len(left):
            places = cls._places(left, len(levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            levels.append(alone)
            left = left[~alone[places]]
        return cls(levels)

    def pack(self) -> dict[str, list]:
        return {"bits": [np.packbits(level).tobytes() for level in self.levels], "sizes": [len(level) for level in self.levels]}

    @classmethod
    def unpack(cls, bits: list[bytes], sizes: list[int]) -> PerfectHash:
        return cls([np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n).astype(bool) for b, n in zip(bits, sizes, strict=True)])

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot each digest leads to; -1 for those that lead to none."""
        out = np.full(len(digests), -1)
        left, first = np.arange(len(digests)), 0
        for number, level in enumerate(self.levels):
            places = self._places(digests[left], number, len(level))
            placed = level[places]
            rank = np.cumsum(level) - 1
            out[left[placed]] = first + rank[places[placed]]
            left, first = left[~placed], first + int(level.sum())
        return out


def _words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), dtype="<u8").reshape(-1, 4)


def text_digests(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, digest): the SHA-256 digest of each whole text as 32 bytes; null counts as empty."""
    return df.select(F.col(key).alias("key"), F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)).alias("digest"))


def group_copies(digests: DataFrame) -> DataFrame:
    """(digest, keep, copies) for each different digest; the row with the largest key stays."""
    return digests.groupBy("digest").agg(F.max("key").alias("keep"), F.count("*").alias("copies"))


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def _piece(pieces: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(pieces)).cast("int").alias("piece")


def build_index(groups: DataFrame, pieces: int | None = None) -> DataFrame:
    """The index of groups from ``group_copies``, one row for each piece, to be stored as a table."""
    groups = cut_lineage(groups)
    pieces = pieces or -(-groups.count() // PIECE) or 1
    schema = StructType.fromDDL(f"piece int, pieces int, bits array<binary>, sizes array<int>, digests array<binary>, keeps array<{_type(groups, 'keep')}>, copies array<bigint>")
    types = to_arrow_schema(schema)

    def build(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        words = _words(table["digest"])
        found = PerfectHash.build(words)
        by_slot = table.take(np.argsort(found.slots(words)))
        row = {
            "piece": table["piece"][0].as_py(), "pieces": pieces,
            **found.pack(),
            "digests": by_slot["digest"].to_pylist(), "keeps": by_slot["keep"].to_pylist(), "copies": by_slot["copies"].to_pylist(),
        }
        return pa.Table.from_pylist([row], schema=types)

    return groups.select("*", _piece(pieces)).groupBy("piece").applyInArrow(build, schema)


def indexed_groups(index: DataFrame) -> DataFrame:
    """The groups that an index holds."""
    slots = index.select(F.explode(F.arrays_zip("digests", "keeps", "copies")).alias("slot"))
    return slots.select(F.col("slot.digests").alias("digest"), F.col("slot.keeps").alias("keep"), F.col("slot.copies").alias("copies"))


def merge_copies(index: DataFrame, arrivals: DataFrame) -> DataFrame:
    """All groups of an index and of later rows: (digest, keep, copies, known).

    ``known`` tells whether the index held the text.  Of a text that arrives again the row with the
    largest key stays, whether old or new.  ``build_index`` turns the result into the next index.
    """
    index, arrivals = cut_lineage(index), cut_lineage(arrivals)
    pieces = index.agg(F.coalesce(F.max("pieces"), F.lit(1))).first()[0]
    needed = -(-arrivals.count() // PIECE)
    if needed > pieces:  # more new texts than old ones
        index, pieces = cut_lineage(build_index(indexed_groups(index), needed)), needed
    schema = StructType.fromDDL(f"digest binary, keep {_type(arrivals, 'keep')}, copies bigint, known boolean")
    types = to_arrow_schema(schema)

    def merge(old: pa.Table, new: pa.Table) -> pa.Table:
        held = old.to_pylist()[0] if old.num_rows else {"bits": [], "sizes": [], "digests": [], "keeps": [], "copies": []}
        slots = PerfectHash.unpack(held["bits"], held["sizes"]).slots(_words(new["digest"]))
        digests, keeps, copies = held["digests"], held["keeps"], held["copies"]
        rows = []
        for row, slot in zip(new.select(["digest", "keep", "copies"]).to_pylist(), slots.tolist(), strict=True):
            if slot < 0 or digests[slot] != row["digest"]:
                rows.append({**row, "known": False})
                continue
            copies[slot] += row["copies"]
            keeps[slot] = max((k for k in (keeps[slot], row["keep"]) if k is not None), default=None)
        rows += [{"digest": d, "keep": k, "copies": c, "known": True} for d, k, c in zip(digests, keeps, copies, strict=True)]
        return pa.Table.from_pylist(rows, schema=types)

    parts = arrivals.select("*", _piece(pieces)).groupBy("piece")
    return index.groupBy("piece").cogroup(parts).applyInArrow(merge, schema)


def label_copies(digests: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows (key, digest) with ``keep``, ``copies`` (rows of the same text) and ``kept``.

    Rows that repeat the key that stays all stay, since nothing tells them apart; so do rows
    without a key if no copy has one.
    """
    return join_groups(digests, groups, ["digest"], "copies").withColumn("kept", F.col("key").eqNullSafe(F.col("keep")))

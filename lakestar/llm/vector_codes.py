"""Vectors as short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are turned into whole numbers first, so codebooks, codes and errors are exact and do not
depend on the order in which tasks add them up.

The nearest entry is found with a tree of split points (GNAT).  A node keeps, for each of its
split points and each of its children, the range of distances between them.  A child is left out
if a query's distance to some split point shows that all its entries lie farther off than the best
one so far.  Distances are rounded so that this never leaves out an equal one; whether an entry is
nearest is then decided by its squared distance as a whole number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lakestar.session import cut_lineage

#: A component of 1.0 becomes this number.
SCALE = 4096
#: Components must be smaller than this, or squared distances would not fit a long.
LARGEST = 1 << 16
#: Relative error that square roots and sums of distances stay below.
SLACK = 1e-12


def _lengths(squares: np.ndarray, up: bool) -> np.ndarray:
    """Square roots rounded up or down."""
    return np.sqrt(np.asarray(squares, dtype=np.float64)) * (1 + SLACK if up else 1 - SLACK)


class SplitTree:
    """A geometric near-neighbour access tree over a few whole-number entries."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None, splits: int = 4):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        points = entries[numbers]
        squares = ((points[:, None] - points[None]) ** 2).sum(2)
        chosen = [0]
        while len(chosen) < min(splits, len(numbers)):  # each split point far from those before it
            apart = squares[chosen].min(0)
            apart[chosen] = -1
            chosen.append(int(apart.argmax()))
        self.numbers, self.points = numbers[chosen], points[chosen]
        others = np.setdiff1d(np.arange(len(numbers)), chosen)
        owner = squares[chosen][:, others].argmin(0)
        self.children, low, high = [], [], []
        for child in range(len(chosen)):
            members = others[owner == child]
            if len(members):
                to_splits = squares[chosen][:, members]
                low.append(_lengths(to_splits.min(1), up=False))
                high.append(_lengths(to_splits.max(1), up=True))
                self.children.append(SplitTree(entries, numbers[members], splits))
        self.low, self.high = low, high

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest entry to each query; ties go to the lower number."""
        best = np.full(len(queries), np.iinfo(np.int64).max)
        number = np.full(len(queries), -1)
        self._search(queries, np.arange(len(queries)), best, number)
        return number, best

    def _search(self, queries: np.ndarray, at: np.ndarray, best: np.ndarray, number: np.ndarray) -> None:
        squares = [((queries[at] - point) ** 2).sum(1) for point in self.points]
        for entry, square in zip(self.numbers, squares, strict=True):
            nearer = (square < best[at]) | ((square == best[at]) & (entry < number[at]))
            best[at[nearer]], number[at[nearer]] = square[nearer], entry
        for child, low, high in zip(self.children, self.low, self.high, strict=True):
            reach = _lengths(best[at], up=True)
            possible = np.ones(len(at), dtype=bool)
            for split, square in enumerate(squares):
                possible &= _lengths(square, up=False) <= (high[split] + reach) * (1 + SLACK)
                possible &= (_lengths(square, up=True) + reach) * (1 + SLACK) >= low[split]
            if possible.any():
                child._search(queries, at[possible], best, number)


def usable_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows whose vector is not null and holds finite numbers below ``LARGEST`` in size.

    Vectors must have the length of the one with the smallest key; others are left out too.
    """
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = cut_lineage(df.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.coalesce(good, F.lit(False))))
    first = rows.orderBy(F.col(key).asc_nulls_last(), vector).select(F.size(vector)).first()
    return rows.where(F.size(vector) == first[0]) if first else rows


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """(vector, part, component) of an array of vectors; components are rounded down."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), -1)
    if numbers.shape[1] % parts:
        raise ValueError(f"vectors of {numbers.shape[1]} components can't be cut into {parts} equal parts")
    return numbers.reshape(len(numbers), parts, -1)


def _round_of_means(vectors: DataFrame, books: np.ndarray, vector: str) -> np.ndarray:
    """``books`` with each entry moved to the mean of the parts nearest to it, rounded down."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in books]
        sums = np.zeros((parts, entries, width + 1), dtype=np.int64)  # the last place counts
        for batch in batches:
            numbers = _whole_numbers(batch.column(0), parts)
            for part, tree in enumerate(trees):
                chosen, _ = tree.nearest(numbers[:, part])
                for entry in np.unique(chosen):
                    members = numbers[chosen == entry, part]
                    sums[part, entry] += [*members.sum(0), len(members)]
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["place", "total"])

    totals = vectors.select(vector).mapInArrow(add_up, "place long, total long")
    # A row for each number of the codebooks, however many vectors there are.
    rows = totals.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), dtype=object)
    for row in rows:
        sums[row["place"]] = int(row["total"])
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, -1] > 0
    moved = books.copy()
    moved[used] = (sums[used][:, :-1] // sums[used][:, -1:]).astype(np.int64)
    return moved


def fit_codebooks(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6,
) -> np.ndarray:
    """Codebooks (part, entry, component) of ``usable_vectors``.

    They start as the parts of the vectors with the smallest keys (fewer if there are fewer
    vectors) and are moved to the means of their parts ``rounds`` times.
    """
    first = vectors.orderBy(F.col(key).asc_nulls_last(), vector).select(vector).limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), dtype=np.int64)
    books = _whole_numbers(pa.array([r[0] for r in first]), parts).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        books = _round_of_means(vectors, books, vector)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, vector: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (two hex digits a part) and ``error``, the squared distance to what it stands for.

    Columns of these names are replaced.
    """
    new = StructType.fromDDL("code string, error long")
    fields = [f for f in vectors.schema.fields if f.name.lower() not in new.names]
    kept = [f.name for f in fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [SplitTree(book) for book in books if len(book)]
        for batch in batches:
            numbers = _whole_numbers(batch.column(vector), len(books))
            found = [tree.nearest(numbers[:, part]) for part, tree in enumerate(trees)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            errors = np.sum([square for _, square in found], axis=0)
            arrays = [pa.array([c.tobytes().hex() for c in codes]), pa.array(errors, type=to_arrow_type(new["error"].dataType))]
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), *arrays], names=[*kept, *new.names])

    return vectors.mapInArrow(encode, StructType([*fields, *new.fields]))


def decode_vectors(codes: list[str], books: np.ndarray) -> np.ndarray:
    """The vectors that codes stand for."""
    chosen = np.array([list(bytes.fromhex(code)) for code in codes], dtype=np.int64).reshape(-1, len(books))
    return np.concatenate([book[chosen[:, part]] for part, book in enumerate(books)], axis=1) / SCALE

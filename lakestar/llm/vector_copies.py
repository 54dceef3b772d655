"""Near copies among vectors by spherical caps.

Filters are directions on the sphere, and a vector belongs to every filter whose direction it
is closer to than a threshold.  Vectors with a small angle share filters far more often than
others.  The directions form a product code: after a random rotation a vector is cut in two,
each half has a random code of its own, and every pair of code words is a direction.  So a
vector's filters are decoded from two short lists of scores rather than by comparing it with
all directions.  Vectors that meet in a filter are compared, first by the signs of random
projections, then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestar.llm.components import connected_components
from lakestar.session import cut_lineage

#: Filters of a vector on average and at least, and vectors of a filter.
FILTERS_PER_VECTOR = 32
FEWEST_FILTERS = 20
VECTORS_PER_FILTER = 4


class ProductCode:
    """The filters for vectors of one length."""

    def __init__(self, dimensions: int, words: int, per_vector: int = FILTERS_PER_VECTOR, seed: int = 23):
        rng = np.random.default_rng((seed, dimensions))
        self.rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
        self.half = dimensions // 2
        self.codes = [self._unit(rng, words, self.half), self._unit(rng, words, dimensions - self.half)]
        self.planes = rng.standard_normal((dimensions, 64))
        self.words = words
        # The threshold that gives so many filters to the median of random vectors.
        sample = self._unit(rng, 15, dimensions)
        scores = [(a[:, None] + b).ravel() for a, b in zip(*self._scores(sample), strict=True)]
        rank = max(words * words - per_vector, 0)
        self.threshold = float(np.median([np.partition(s, rank)[rank] for s in scores]))

    @staticmethod
    def _unit(rng: np.random.Generator, n: int, dimensions: int) -> np.ndarray:
        x = rng.standard_normal((n, max(dimensions, 1)))
        return x[:, :dimensions] / np.linalg.norm(x, axis=1, keepdims=True)

    def _scores(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = unit @ self.rotation
        return turned[:, : self.half] @ self.codes[0].T, turned[:, self.half :] @ self.codes[1].T

    def decode(self, unit: np.ndarray) -> list[np.ndarray]:
        """All filters of each unit vector.

        Where the threshold leaves fewer than ``FEWEST_FILTERS``, it is lowered for the vector:
        its near copies have few filters too, and would else be missed.
        """
        fewest = min(FEWEST_FILTERS, self.words**2)
        out = []
        for first, second in zip(*self._scores(unit), strict=True):
            least, i = self.threshold, ()
            while len(i) < fewest:
                a = np.flatnonzero(first >= least - second.max())
                b = np.flatnonzero(second >= least - first.max())
                i, j = np.nonzero(first[a][:, None] + second[b] >= least)
                least -= 0.02
            out.append(a[i] * self.words + b[j])
        return out

    def signs(self, unit: np.ndarray) -> np.ndarray:
        """64 signs of random projections as a long."""
        return np.packbits(unit @ self.planes > 0, axis=1, bitorder="little").view("<i8").ravel()


@cache
def product_code(dimensions: int, words: int) -> ProductCode:
    return ProductCode(dimensions, words)


def _usable(vector: Column) -> Column:
    """Neither null nor empty nor zero, and all its components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.coalesce(F.forall(vector, finite), F.lit(False)) & F.exists(vector, lambda x: x != 0)


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two vectors without nulls, in double precision."""
    total = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, v: s + v)
    return total(a, b) / F.sqrt(total(a, a)) / F.sqrt(total(b, b))


def _filters(vectors: DataFrame, words: int) -> DataFrame:
    """(length, filter, id, signs) for each vector and each filter that it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            given = [np.array(v, dtype=np.float64) for v in batch.column("vector").to_pylist()]
            for length in sorted({len(v) for v in given}):
                at = [i for i, v in enumerate(given) if len(v) == length]
                unit = np.stack([given[i] / np.abs(given[i]).max() for i in at])
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                found = product_code(length, words).decode(unit)
                sizes = [len(f) for f in found]
                columns = (np.full(sum(sizes), length), np.concatenate(found), np.repeat(ids[at], sizes), np.repeat(product_code(length, words).signs(unit), sizes))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "filter", "id", "signs"])

    return vectors.select("id", "vector").mapInArrow(run, "length long, filter long, id long, signs long")


def vector_groups(df: DataFrame, key: str = "vec_id", vector: str = "embedding", least: float = 0.9, differing_signs: int = 26) -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    Vectors are linked if their cosine is ``least`` or more; the filters are made for 0.8 and
    above and find nearly all such pairs.  ``component_id`` is the smallest key that links
    reach; it is the key of the rows that are ``kept``.  Null and zero vectors, those with null
    or infinite components and vectors of different lengths are linked with nothing.  Equal
    vectors take part once and count as often as they occur.

    ``differing_signs`` of 64 are allowed before the exact comparison: at a cosine of 0.9 about
    9 differ, and more than 26 in one pair of many millions.
    """
    given = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = given.where(_usable(F.col("vector")))
    classes = cut_lineage(usable.groupBy("vector").agg(F.min("key").alias("id"), F.count("*").alias("members")))
    words = max(2, int(np.sqrt(classes.count() * FILTERS_PER_VECTOR / VECTORS_PER_FILTER)))
    listed = _filters(classes, words)
    left, right = listed.withColumnsRenamed({"id": "a", "signs": "sa"}), listed.withColumnsRenamed({"id": "b", "signs": "sb"})
    close = (F.col("a") < F.col("b")) & (F.bit_count(F.col("sa").bitwiseXOR(F.col("sb"))) <= differing_signs)
    met = left.join(right, ["length", "filter"]).where(close).select("a", "b").distinct()
    side = lambda name: classes.select(F.col("id").alias(name), F.col("vector").alias(f"v{name}"), F.col("members").alias(f"n{name}"))
    links = cut_lineage(
        met.join(side("a"), "a").join(side("b"), "b").where(cosine(F.col("va"), F.col("vb")) >= least).select("a", "b", "na", "nb")
    )
    others = links.select(F.col("a").alias("id"), F.col("nb").alias("n")).union(links.select("b", "na")).groupBy("id").agg(F.sum("n").alias("others"))
    found = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    summed = cut_lineage(
        classes.join(others, "id", "left").join(found, "id", "left")
        .select("vector", (F.coalesce("others", F.lit(0)) + F.col("members") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    linked = usable.join(summed, "vector").select("key", "n_links", "component_id")
    alone = given.where(~_usable(F.col("vector"))).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    return linked.union(alone).select(F.col("key").alias(key), "n_links", "component_id", (F.col("key") == F.col("component_id")).alias("kept"))

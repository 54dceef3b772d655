"""The item fact kept current from new rows alone.

:class:`ItemFact` stores the fact by ``bucket``, a hash of ``order_id``, beside what a merge
needs to follow a load of new rows without reading the history of all feeds:

* ``items``, ``orders`` and ``customers``: the columns that fact rows are made of, each appended to by
  every load and read by bucket;
* ``orders_of_customer``, ``orders_of_product``, ``orders_of_seller``: an inverted index from the keys
  that fact rows look up to the orders that use them;
* the dimensions as each load left them.

A merge stores the refreshed dimensions first.  Products and sellers whose number of dimension
rows differs from that of the load before are what can change older fact rows, since the fact
takes only keys from there.  Orders with such a product or seller or with a new customer row are
found in the index; together with the orders of new rows they are rebuilt, and only the buckets
that hold them are written.  Files of other buckets stay as they are.

Every step of a load is written once under its number, so a merge that was stopped is finished
by running it again.  Replaced buckets are moved aside to ``_superseded``, never deleted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.plans.gold import Star, build_fct_order_items, build_order_bridge
from lakestar.plans.silver import Silver
from lakestar.session import cut_lineage
from lakestar.sources.tables import list_children, path_exists, rename, write_once

BUCKET = "bucket"
#: Tasks that may write rows of one bucket, so that one seller's many orders don't wait for one task.
SPREAD = 8
DIMENSIONS = {"dim_customer": "customer_unique_id", "dim_product": "product_id", "dim_seller": "seller_id"}


def _changed_keys(before: DataFrame | None, now: DataFrame, key: str) -> DataFrame:
    """Keys that have another number of rows in a dimension than before."""
    counted = now.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("now"))
    if before is None:
        return counted.select(key)
    earlier = before.groupBy(key).agg(F.count(F.lit(1)).alias("before"))
    return counted.join(earlier, key, "left").where(~F.col("now").eqNullSafe(F.col("before"))).select(key)


class ItemFact:
    """The item fact below ``root``, in ``buckets`` parts by order."""

    def __init__(self, spark: SparkSession, root: str, buckets: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets

    def table(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/fact").drop(BUCKET)

    def _bucket(self, key: str) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, keys: DataFrame, key: str) -> list[int]:
        """At most as many numbers as there are buckets."""
        return [r[0] for r in keys.select(self._bucket(key)).distinct().collect()]

    def _append(self, name: str, rows: DataFrame, key: str, load: int) -> None:
        spread = F.pmod(F.xxhash64(*rows.columns), F.lit(SPREAD))
        bucketed = rows.withColumn(BUCKET, self._bucket(key)).repartition(BUCKET, spread)
        write_once(bucketed, f"{self.root}/{name}/load={load}", f"{self.root}/{name}/_attempts", partition_by=[BUCKET])

    def _stored(self, name: str, buckets: list[int]) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}").where(F.col(BUCKET).isin(buckets)).drop(BUCKET, "load")

    def _orders_of(self, name: str, keys: DataFrame, key: str) -> DataFrame:
        """Ids of the orders that use any of ``keys``; reads only the index buckets that hold them."""
        keys = cut_lineage(keys.where(F.col(key).isNotNull()).distinct())
        return self._stored(name, self._buckets_of(keys, key)).join(keys, key, "left_semi").select("order_id")

    def _refresh_dimension(self, name: str, star: Star, load: int) -> tuple[DataFrame | None, DataFrame]:
        """The dimension before this load, if there was one, and as this load leaves it."""
        folder = f"{self.root}/{name}"
        earlier = [int(n[5:]) for n in list_children(self.spark, folder) if n.startswith("load=") and int(n[5:]) < load]
        write_once(star.table(name), f"{folder}/load={load}", f"{folder}/_attempts")
        read = lambda number: self.spark.read.parquet(f"{folder}/load={number}")
        return (read(max(earlier)) if earlier else None), read(load)

    def merge(self, load: int, new: Silver, star: Star) -> DataFrame:
        """Bring the fact up to date with the ``new`` silver rows of one load; returns it.

        Loads are numbered upwards.  ``star`` is built over all silver rows, new ones included;
        only its dimensions are read.
        """
        staged = f"{self.root}/fact/_staged/load={load}"
        if not path_exists(self.spark, f"{staged}/_SUCCESS"):
            self._stage(load, new, star, staged)
        for name in list_children(self.spark, staged):
            if not name.startswith(f"{BUCKET}="):
                continue
            current, aside = f"{self.root}/fact/{name}", f"{self.root}/fact/_superseded/load={load}/{name}"
            if path_exists(self.spark, current) and not rename(self.spark, current, aside):
                raise RuntimeError(f"could not move {current} aside")
            if not rename(self.spark, f"{staged}/{name}", current):
                raise RuntimeError(f"could not move {staged}/{name} into the fact")
        return self.table()

    def _stage(self, load: int, new: Silver, star: Star, staged: str) -> None:
        dims = {name: self._refresh_dimension(name, star, load) for name in DIMENSIONS}
        items = new.order_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
        orders = new.orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
        customers = new.customers.select("customer_id", "customer_unique_id")
        self._append("items", items, "order_id", load)
        self._append("orders", orders, "order_id", load)
        self._append("customers", customers, "customer_id", load)
        self._append("orders_of_customer", orders.select("customer_id", "order_id").distinct(), "customer_id", load)
        self._append("orders_of_product", items.select("product_id", "order_id").distinct(), "product_id", load)
        self._append("orders_of_seller", items.select("seller_id", "order_id").distinct(), "seller_id", load)

        changed = {name: _changed_keys(*dims[name], key) for name, key in DIMENSIONS.items()}
        found = [
            items.select("order_id"),
            orders.select("order_id"),
            self._orders_of("orders_of_customer", customers.select("customer_id"), "customer_id"),
            self._orders_of("orders_of_product", changed["dim_product"], "product_id"),
            self._orders_of("orders_of_seller", changed["dim_seller"], "seller_id"),
        ]
        affected = cut_lineage(reduce(DataFrame.union, found).distinct().select(F.col("order_id").alias("_affected")))
        touched = self._buckets_of(affected, "_affected")
        of_affected = lambda df, how: df.join(affected, F.col("order_id").eqNullSafe(F.col("_affected")), how)

        orders = of_affected(self._stored("orders", touched), "left_semi")
        customers = self._stored("customers", self._buckets_of(orders, "customer_id"))
        fact = build_fct_order_items(
            of_affected(self._stored("items", touched), "left_semi"),
            build_order_bridge(orders, customers, dims["dim_customer"][1]),
            dims["dim_product"][1], dims["dim_seller"][1], star.dim_date,
        )
        if any(n.startswith(f"{BUCKET}=") for n in list_children(self.spark, f"{self.root}/fact")):
            kept = self.spark.read.parquet(f"{self.root}/fact").where(F.col(BUCKET).isin(touched)).drop(BUCKET)
            fact = of_affected(kept, "left_anti").unionByName(fact)
        fact = fact.withColumn(BUCKET, self._bucket("order_id"))
        fact.repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(staged)

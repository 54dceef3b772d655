"""The item fact merged load by load against one built afresh."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from lakestar.plans.gold import Star
from lakestar.plans.incremental import ItemFact
from lakestar.plans.silver import Silver
from lakestar.sources.bronze import read_bronze


def _loads(spark, folder, *conditions):
    """Silver rows of each load, and of all loads up to it."""
    read = lambda condition: Silver(lambda t: read_bronze(spark, folder, t).where(condition))
    landed = F.col("landed_file.file_modification_time").cast("string")
    bounds = ["", *conditions, "9"]
    for number, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False), 1):
        yield number, read((landed >= start) & (landed < end)), Star(read(landed < end), spark=spark)


def _files(path: Path) -> dict[str, set[str]]:
    return {p.name: {f.name for f in p.glob("*.parquet")} for p in path.glob("bucket=*")}


def test_merges_follow_new_rows(spark, odd_folder, tmp_path):
    fact = ItemFact(spark, str(tmp_path), buckets=4)
    for number, new, star in _loads(spark, odd_folder, "2017-06", "2018-03"):
        merged = Counter(tuple(r) for r in fact.merge(number, new, star).collect())
        assert merged == Counter(tuple(r) for r in star.fct_order_items.collect())


def test_untouched_buckets_keep_their_files_and_a_stopped_merge_goes_on(spark, tiny_folder, tmp_path, monkeypatch):
    """The second load is one new row of one seller without a row so far."""
    whole = Silver(lambda t: read_bronze(spark, tiny_folder, t))
    seller = whole.order_items.join(whole.orders, "order_id", "left_semi").groupBy("seller_id").count().orderBy("count", "seller_id").first().seller_id
    without = Silver(lambda t: read_bronze(spark, tiny_folder, t).where(F.col("seller_id") != seller if t == "sellers" else F.lit(True)))
    late = Silver(lambda t: read_bronze(spark, tiny_folder, t).where(F.col("seller_id") == seller if t == "sellers" else F.lit(False)))
    fact = ItemFact(spark, str(tmp_path), buckets=50)
    assert fact.merge(1, without, Star(without, spark=spark)).where("sk_seller is null").count() > 0
    before = _files(tmp_path / "fact")

    from lakestar.plans import incremental

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(incremental, "rename", stop)
        try:
            fact.merge(2, late, Star(whole, spark=spark))
        except KeyboardInterrupt:
            pass
    merged = Counter(tuple(r) for r in fact.merge(2, late, Star(whole, spark=spark)).collect())
    assert merged == Counter(tuple(r) for r in Star(whole, spark=spark).fct_order_items.collect())
    after = _files(tmp_path / "fact")
    changed = {name for name in after if after[name] != before[name]}
    orders = whole.order_items.where(F.col("seller_id") == seller).select("order_id").distinct().count()
    assert after.keys() == before.keys() and 0 < len(changed) <= orders < len(before)

"""Operators on vectors, conversations, sources and shards against plain versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakestar.llm import chat, components, hamming_search, mixing, sharding, vector_copies


def test_components_of_random_links_and_long_chains(spark):
    dice = random.Random(1)
    links = [(dice.randrange(300), dice.randrange(300)) for _ in range(140)] + [(i, i + 1) for i in range(1000, 1200)] + [(5, 5), (None, 3)]
    group: dict[int, int] = {}
    real = [(a, b) for a, b in links if a is not None and a != b]
    for a, b in real:
        group.setdefault(a, a), group.setdefault(b, b)
    for _ in range(300):
        for a, b in real:
            group[a] = group[b] = min(group[a], group[b])
    found = components.connected_components(spark.createDataFrame(links, "src long, dst long"))
    assert {tuple(r) for r in found.collect()} == set(group.items())
    assert found.count() == len(group)


def _vectors(n: int, dimensions: int) -> list[tuple[int, list | None]]:
    rng = np.random.default_rng(4)
    rows = [v.tolist() for v in rng.standard_normal((n, dimensions))]
    for at in range(0, n, 10):  # groups of near copies
        for other in range(1, 4):
            rows[at + other] = (np.array(rows[at]) + rng.standard_normal(dimensions) * 0.25).tolist()
    rows += [rows[0], (np.array(rows[0]) * 3).tolist(), None, [], [0.0] * dimensions, [math.nan] * dimensions, [math.inf] * dimensions, [None] * dimensions, [1.0]]
    return list(enumerate(rows))


def test_vector_links_equal_all_pairs(spark):
    rows = _vectors(400, 16)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)}
    cosine = lambda a, b: a @ b / np.sqrt(a @ a) / np.sqrt(b @ b)
    links = {i: {j for j in good if j != i and cosine(good[i], good[j]) >= 0.9} for i in good}
    found = {r["vec_id"]: r for r in vector_copies.vector_groups(df).collect()}
    assert len(found) == len(rows)
    wanted, got = sum(map(len, links.values())), sum(r["n_links"] for r in found.values())
    assert 0.99 * wanted <= got <= wanted and wanted > 400
    assert all(found[i]["n_links"] <= len(links.get(i, ())) for i, _ in rows)
    assert all(r["kept"] == (i == r["component_id"]) for i, r in found.items())
    assert found[400]["component_id"] == found[401]["component_id"] == 0
    assert vector_copies.vector_groups(df.limit(0)).count() == 0


def test_nearest_codes_equal_a_full_search(spark):
    dice = random.Random(2)
    codes = [dice.getrandbits(64) for _ in range(300)]
    codes += [codes[dice.randrange(40)] ^ sum(1 << b for b in dice.sample(range(64), dice.randint(0, 9))) for _ in range(300)]
    codes += [codes[0]] * 30
    signed = [(i, c - (1 << 64) if c >> 63 else c) for i, c in enumerate(codes)]
    table = spark.createDataFrame([*signed, (None, 1), (9999, None)], "key long, code long")
    found: dict[int, list] = {}
    for r in hamming_search.nearest_codes(table.where("key % 25 = 0"), table, k=7).collect():
        found.setdefault(r["query"], []).append((r["rank"], r["distance"], r["neighbour"]))
    for query in range(0, len(codes), 25):
        best = sorted(((codes[query] ^ c).bit_count(), i) for i, c in enumerate(codes))[:7]
        assert sorted(found[query]) == [(rank, *pair) for rank, pair in enumerate(best, 1)]
    few = table.where("key < 3")
    assert hamming_search.nearest_codes(few, few, k=7).count() == 9
    assert hamming_search.nearest_codes(few, few.limit(0)).count() == 0


def test_far_queries_equal_a_full_search(spark, monkeypatch):
    """Codes of two dense groups, and queries between them that few lookups can answer."""
    dice = random.Random(5)
    near = lambda centre: centre ^ sum(1 << b for b in dice.sample(range(63), 3))
    codes = [near(0) for _ in range(200)] + [near((1 << 63) - 1) for _ in range(200)]
    asked = [dice.getrandbits(63) for _ in range(6)]
    table = spark.createDataFrame(list(enumerate(codes)), "key long, code long")
    queries = spark.createDataFrame(list(enumerate(asked)), "key long, code long")
    for most in (hamming_search.MOST_LOOKUPS, 0):
        monkeypatch.setattr(hamming_search, "MOST_LOOKUPS", most)
        found = {(r["query"], r["rank"]): (r["distance"], r["neighbour"]) for r in hamming_search.nearest_codes(queries, table, k=5).collect()}
        assert found == {
            (query, rank): best for query, code in enumerate(asked)
            for rank, best in enumerate(sorted(((code ^ c).bit_count(), i) for i, c in enumerate(codes))[:5], 1)
        }


def test_vectors_too_long_for_a_code_are_refused(spark):
    df = spark.createDataFrame([(1, [1.0] * 64), (2, None)], "id long, vector array<double>")
    assert [tuple(r) for r in hamming_search.sign_codes(df, "id", "vector").collect()] == [(1, -1)]
    with pytest.raises(Exception, match="64 components, not 65"):
        hamming_search.sign_codes(df.selectExpr("id", "array_append(vector, 1D) vector"), "id", "vector").collect()


def test_conversations_can_be_read_back(spark):
    """Made-up turns that hold the template's own marks, backslashes and nothing at all."""
    dice = random.Random(6)
    parts = ["<|turn|>", "<|text|>", "<|end|>", "<|", "<", "|", "\\", "\\\\", "\n", "ok", "é", "</s>[INST]", "$1", "\\E"]
    talks = {i: [(t, dice.choice(["user", "assistant", "system", "a<|text|>b", None]), "".join(dice.choices(parts, k=dice.randint(0, 9))) or None) for t in range(dice.randint(1, 6))] for i in range(80)}
    rows = [(i, *turn, "x") for i, turns in talks.items() for turn in turns]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string").repartition(5))
    read = made.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    for row in read.collect():
        turns = [(role or "", text or "") for _, role, text in talks[row["conv_id"]]]
        assert [tuple(t) for t in row["turns"]] == turns
        assert row["learned"] == "".join(text for role, text in turns if role == "assistant")


@pytest.mark.parametrize(("roles", "valid"), [("su a u", False), ("s u a u", True), ("u a", True), ("a u", False), ("u u", False), ("s s u", False)])
def test_turn_order(spark, roles, valid):
    names = {"s": "system", "u": "user", "a": "assistant"}
    rows = [(1, i, names.get(r, r), "x") for i, r in enumerate(roles.split())]
    assert chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()["valid_order"] is valid


def _shares(sizes: dict, weights: dict, most: float) -> dict:
    """Share out by weight and hand the excess on until nobody is above the limit."""
    target, left, open_sources = {}, sum(sizes.values()), dict(weights)
    while open_sources:
        level = left / sum(open_sources.values())
        over = [s for s, w in open_sources.items() if level * w >= most * sizes[s]]
        if not over:
            return target | {s: level * w for s, w in open_sources.items()}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
            del open_sources[s]
    return target


def test_mix_meets_its_targets(spark):
    dice = random.Random(8)
    rows = []
    for source, n in {"a": 400, "b": 30, "c": 900, "d": 5, None: 60, "z": 1}.items():
        rows += [(len(rows) + i, source, " ".join(["w"] * dice.choice([1, 5, 40, 300])), "x") for i in range(n)]
    rows += [(10_000, "a", None, "x"), (10_001, "empty", "", "x")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, size string").repartition(3)
    sizes: dict = {}
    for _, source, text, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    names = sorted((s for s in sizes if s is not None)) + [None]
    wanted = _shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}, 3)
    plan = mixing.mix_sources(df).join(df.select("doc_id", "source"), "doc_id").collect()
    taken = {s: sum(r["size"] for r in plan if r["source"] == s and r["copy"]) for s in sizes}
    for row in plan:
        assert row["target"] == pytest.approx(wanted[row["source"]])
        assert row["copy"] is None or (1 <= row["copy"] <= 3 and 0 <= row["shard"] < 16)
    assert all(abs(taken[s] - wanted[s]) <= 0.02 * wanted[s] + 20 for s in sizes)
    again = mixing.mix_sources(df.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixing.mix_sources(df).collect()))
    assert mixing.mixed_rows(df).columns == df.columns
    assert mixing.mix_sources(df.limit(0)).count() == 0


def test_mix_passes_over_a_document_that_does_not_fit(spark):
    """A document of twice the target comes early in the draw, before most of the short ones."""
    early = spark.range(5000, 9000).where("pmod(xxhash64(17, id), 256) = 20").first()[0]
    rows = [(i, "a", "w " * 100) for i in range(2000)] + [(early, "a", "w " * 300_000)]
    rows += [(10_000 + i, "b", "w " * 1000) for i in range(250)]
    plan = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 4)).collect()
    taken = {s: sum(r["size"] for r in plan if r["source"] == s and r["copy"]) for s in "ab"}
    assert taken == {"a": 150_000, "b": 600_000}


def test_mixed_rows_follow_the_draw_and_lie_apart(spark):
    """Rows without a key, repeated rows and rows taken up to three times."""
    rows = [(None if i % 7 == 0 else i, "ab"[i % 10 == 0], "w " * (i % 30)) for i in range(3000)] + [(5000, "b", "twice w")] * 2
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(4)
    plan = mixing.mix_sources(df, weights=(1, 9), levels=2).where("copy is not null")
    mixed = mixing.mixed_rows(df, weights=(1, 9), levels=2, shard_tasks=1)
    times = {(r[0], r[1]): r["n"] for r in plan.groupBy("doc_id", "source").agg(F.count("*").alias("n")).collect()}
    found = {(r[0], r[1]): r["n"] for r in mixed.groupBy("doc_id", "source").agg(F.count("*").alias("n")).collect()}
    assert found == times and max(n for (key, _), n in times.items() if key not in (None, 5000)) == 3
    order = [r["doc_id"] for r in mixed.collect() if r["doc_id"]]
    assert sum(a == b for a, b in zip(order, order[1:], strict=False)) < 10
    by_shard = {r["shard"]: r["n"] for r in plan.groupBy("shard").agg(F.sum("size").alias("n")).collect()}
    assert len(by_shard) == 4 and max(by_shard.values()) < 1.2 * min(by_shard.values())


def test_each_source_splits_evenly_among_shards(spark):
    blocks = spark.range(4096).selectExpr("cast(id % 4 as string) source", "cast(id as int) block", "1 copy")
    dealt = mixing.deal_blocks(blocks, levels=3, seed=1)
    assert [r["count"] for r in dealt.groupBy("shard").count().collect()] == [512] * 8
    assert all(80 < r["count"] < 180 for r in dealt.groupBy("shard", "source").count().collect())


def test_jumps_only_to_the_new_shard():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 20_000)
    before = sharding.jump(keys, 1)
    assert not before.any()
    for shards in range(2, 12):
        now = sharding.jump(keys, shards)
        moved = now != before
        assert (now[moved] == shards - 1).all()
        assert moved.mean() == pytest.approx(1 / shards, rel=0.1)
        before = now


def test_slots_have_no_gaps(spark):
    df = spark.range(3000).selectExpr("case when id < 2990 then id end as key", "'x' as slot")
    placed = sharding.assign_shards(df, "key", 5).groupBy("shard").agg(F.collect_list("slot").alias("slots")).collect()
    assert sum(len(r["slots"]) for r in placed) == 3000
    assert all(sorted(r["slots"]) == list(range(len(r["slots"]))) for r in placed)
    assert sharding.assign_shards(df.limit(0), "key", 5).count() == 0


def test_shards_leave_other_columns_alone(spark):
    """Column names that an operator might use itself, one with a dot, and repeated keys."""
    df = spark.createDataFrame([(i % 40, i, -i, "x", i) for i in range(90)], ["a.key", "_part", "_start", "shard", "count"])
    placed = sharding.assign_shards(df, "a.key", 3)
    assert placed.columns == ["a.key", "_part", "_start", "count", "shard", "grown_shard", "slot"]
    rows = [tuple(r) for r in placed.collect()]
    assert sorted(r[:4] for r in rows) == sorted((i % 40, i, -i, i) for i in range(90))
    keys = np.array([r[0] for r in df.selectExpr("xxhash64(`a.key`)").collect()])
    expected = dict(zip((i % 40 for i in range(90)), zip(sharding.jump(keys, 3), sharding.jump(keys, 4), strict=True), strict=True))
    assert all(r[4:6] == expected[r[0]] for r in rows)


def test_written_shards_keep_all_rows(spark, tmp_path):
    df = spark.range(200).withColumnRenamed("id", "key")
    sharding.write_shards(df, "key", 3, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 200

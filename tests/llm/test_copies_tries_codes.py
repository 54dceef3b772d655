"""Exact copies, the prefixes of conversations and vector codes against plain versions."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from lakestar.llm import exact_copies, hot_joins, prefix_trie, vector_codes


def test_perfect_hash_gives_every_digest_its_own_slot():
    words = np.random.default_rng(3).integers(0, 1 << 63, (5000, 4)).astype(np.uint64)
    words[:100, :3] = 7  # digests that differ in one word only
    for n in (0, 1, 2, 4000):
        found = exact_copies.PerfectHash.build(words[:n])
        found = exact_copies.PerfectHash.unpack(**found.pack())
        assert sorted(found.slots(words[:n])) == list(range(n))
        assert found.slots(words[4000:]).max(initial=-1) < n


def test_copies_are_found_over_several_loads(spark, monkeypatch):
    """Small pieces, so that the second load, which is larger than the first, outgrows the index."""
    monkeypatch.setattr(exact_copies, "PIECE", 10)
    dice = random.Random(5)
    texts = [None, "", " ", "a", "A", "a ", "é", "é", "x" * 300_000] + [str(i) for i in range(200)]
    rows = [(dice.choice([i, i, i, None]), dice.choice(texts)) for i in range(600)] + [(7, "a"), (7, "a")]
    digest = lambda text: sha256((text or "").encode()).digest()
    loads = [rows[:20], rows[20:550], [], rows[550:]]
    index = exact_copies.build_index(exact_copies.group_copies(exact_copies.text_digests(spark.createDataFrame([], "doc_id long, text string"))))
    seen: dict[bytes, list] = defaultdict(list)
    for load in loads:
        digests = exact_copies.text_digests(spark.createDataFrame([(*row, 1) for row in load], "doc_id long, text string, digest int"))
        groups = exact_copies.merge_copies(index, exact_copies.group_copies(digests)).cache()
        known = set(seen)
        for key, text in load:
            seen[digest(text)].append(key)
        largest = {d: max((k for k in keys if k is not None), default=None) for d, keys in seen.items()}
        assert {bytes(r["digest"]): (r["keep"], r["copies"], r["known"]) for r in groups.collect()} == {
            d: (largest[d], len(keys), d in known) for d, keys in seen.items()
        }
        labelled = exact_copies.label_copies(digests, groups).collect()
        assert len(labelled) == len(load)
        assert all(r["kept"] == (r["key"] == largest[bytes(r["digest"])]) for r in labelled)
        index = exact_copies.build_index(groups)


def test_groups_reach_rows_of_hot_and_rare_keys(spark):
    rows = spark.range(5000).selectExpr("id", "case when id % 3 = 0 then null when id % 3 = 1 then 'hot' else cast(id as string) end as k")
    groups = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("id").alias("least"))
    joined = hot_joins.join_groups(rows, groups, ["k"], "n").collect()
    assert len(joined) == 5000
    assert all(r["least"] == {None: 0, "hot": 1}.get(r["k"], r["id"]) for r in joined)


def _trie(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for talk, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(talk)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = Counter(), Counter()
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + ((len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if len(talks[c]) == len(path))
    return {
        (min(m), len(path), min(members[path[:-1]]) if path else None, len(m), len(children[path]), leaves[path], saved[path], sha256(ends(path).encode()).hexdigest())
        for path, m in members.items()
    }


def test_every_prefix_of_conversations_is_a_node(spark, monkeypatch):
    """Made-up turns; many share long beginnings, some conversations are equal, repeat turns or say nothing."""
    monkeypatch.setattr(prefix_trie, "STRETCH", 5)
    dice = random.Random(11)
    say = lambda: (dice.choice(["user", "assistant", None]), dice.choice(["a", "b", "é", "", None, "user"]))
    stems = [[say() for _ in range(n)] for n in (0, 1, 7, 8, 9, 16, 30)]
    talks = {i * 700 - 3000: dice.choice(stems) + [say() for _ in range(dice.choice([0, 0, 1, 9]))] for i in range(120)}
    rows = [(c, None if t == 0 else t * 3, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "nobody", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(4)
    every = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    found = prefix_trie.prefix_trie(turns, every).collect()
    plain = {c: [(role or "", text or "") for role, text in said] for c, said in talks.items()}
    assert {tuple(r) for r in found} == _trie(plain) and len(found) == len(_trie(plain))
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_split_tree_finds_the_first_of_the_nearest():
    rng = np.random.default_rng(9)
    for entries in (1, 3, 16, 60):
        book = rng.integers(-6, 6, (entries, 3))
        queries = rng.integers(-9, 9, (2000, 3))
        squares = ((queries[:, None] - book[None]) ** 2).sum(2)
        number, square = vector_codes.SplitTree(book).nearest(queries)
        assert (number == squares.argmin(1)).all() and (square == squares.min(1)).all()


def test_codes_and_errors_equal_a_plain_version(spark):
    rng = np.random.default_rng(2)
    good = [(i, rng.standard_normal(8).astype(np.float32).tolist()) for i in range(300)]
    good += [(300, good[5][1]), (301, good[5][1]), (301, good[5][1])]
    odd = [None, [], [math.nan] * 8, [math.inf] * 8, [None] * 8, [1e30] * 8, [1.0] * 4]
    rows = [(i, v, "x", 1) for i, v in [*good, *((400 + i, v) for i, v in enumerate(odd))]]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, other int").repartition(5)
    usable = vector_codes.usable_vectors(df)
    books = vector_codes.fit_codebooks(usable, parts=4, entries=6, rounds=3)

    numbers = np.floor(np.array([v for _, v in good], dtype=np.float64) * 4096).astype(np.int64).reshape(-1, 4, 2)
    wanted = numbers[:6].transpose(1, 0, 2).copy()
    squares = lambda: ((numbers[:, :, None] - wanted[None]) ** 2).sum(3)
    for _ in range(3):
        chosen = squares().argmin(2)
        for part in range(4):
            for entry in set(chosen[:, part]):
                members = numbers[chosen[:, part] == entry, part]
                wanted[part, entry] = members.sum(0) // len(members)
    assert (books == wanted).all()
    found = vector_codes.encode_vectors(usable, books)
    assert found.columns == ["vec_id", "embedding", "other", "code", "error"]
    codes = ["".join(f"{c:02x}" for c in row) for row in squares().argmin(2)]
    errors = squares().min(2).sum(1).tolist()
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in found.collect()) == sorted((i, c, e) for (i, _), c, e in zip(good, codes, errors, strict=True))
    apart = (vector_codes.decode_vectors(codes, books) * 4096 - numbers.reshape(-1, 8)) ** 2
    assert apart.sum(1).astype(int).tolist() == errors
    none = vector_codes.usable_vectors(df.limit(0))
    assert vector_codes.encode_vectors(none, vector_codes.fit_codebooks(none)).count() == 0

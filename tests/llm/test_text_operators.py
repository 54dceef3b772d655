"""Operators on texts against plain versions of what they compute."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakestar.llm import bpe, language_id, licenses, personal_data, simhash

SCHEMA = "doc_id long, text string, lang string, source string, score string, lang_pred string"
ODD_TEXTS = [None, "", " \n\t", "123 !?", "a", "é", "中文字", "x" * 50_000, "ab " * 20_000, "same text here", "same text here"]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, very long and repeated texts, with columns named like the results."""
    rows = [(i, text, None, None, "mine", "mine") for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_language_of_held_out_documents(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    held_out = F.col("doc_id") % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.identify_language(docs.where(held_out), model)
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right[0] > 0.97
    assert 0 <= right[1] <= right[2] <= 1


def test_language_gradients_match_differences():
    import numpy as np

    model = language_id.ByteLanguageModel(["a", "b"], hidden=3)
    data, labels = np.frombuffer(b"abcdefgh", dtype=np.uint8).reshape(2, 4), np.array([0, 1])
    weights = [*model.forward.weights(), *model.backward.weights(), model.out, model.out_bias]
    loss = lambda: -np.mean([np.log(model.probabilities(data)[i, :, k]) for i, k in enumerate(labels)])
    for weight, gradient in zip(weights, model._gradients(data, labels), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, step = weight[at], 1e-2
        weight[at] = before + step
        up = loss()
        weight[at] = before - step
        down = loss()
        weight[at] = before
        assert gradient[at] == pytest.approx((up - down) / (2 * step), rel=0.05, abs=1e-4)


def test_language_of_odd_texts(odd, nothing):
    rows = odd.withColumn("lang", F.lit("en"))
    model = language_id.fit_language_model(rows)
    found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.identify_language(odd, model).collect()}
    assert [found[i] for i in range(4)] == [("und", 0.0)] * 4
    assert all(found[i][0] == "en" for i in range(4, len(ODD_TEXTS)))
    assert language_id.fit_language_model(nothing) is None
    assert language_id.identify_language(odd, None).where("lang_pred = 'und'").count() == len(ODD_TEXTS)
    assert language_id.identify_language(nothing, model).count() == 0


@pytest.mark.parametrize("chunk_bytes", [8, 64, 1024])
def test_encoding_equals_that_of_the_whole_text(chunk_bytes):
    """Small chunks make joins fall everywhere, also into special tokens and between spaces."""
    vocabulary = bpe.read_vocabulary(bpe.default_vocabulary())
    whole = Tokenizer.from_str(vocabulary)
    coder = bpe.ChunkEncoder(vocabulary, chunk_bytes)
    dice = random.Random(7)
    parts = ["a", "b ", " c", " ", "  ", "\n", "'s", "'re", "é", "中", "1", "!", "<|endoftext|>", "<|endo", "\t", "x y", "😀", "the word ", "слово ", "中文", "，", "。", "か", "\u3000", "\u2003", "\xa0", " ж", "_", " ½"]
    texts = ["".join(dice.choices(parts, k=dice.randint(0, 200))) for _ in range(300)] + [t or "" for t in ODD_TEXTS]
    for text, ids in zip(texts, coder.encode([t.encode() for t in texts]), strict=True):
        expected = whole.encode(text, add_special_tokens=False).ids
        assert ids == expected
        assert coder.decode(ids) == text == whole.decode(expected, skip_special_tokens=False)


def test_long_stretches_without_a_word():
    """Millions of spaces, line breaks or digits in a row, and texts that reuse chunks in other scripts."""
    vocabulary = bpe.read_vocabulary(bpe.default_vocabulary())
    whole, coder, dice = Tokenizer.from_str(vocabulary), bpe.ChunkEncoder(vocabulary), random.Random(2)
    mixed = "".join(dice.choices(" \n\t\u3000\x1c", weights=[90, 90, 90, 90, 1], k=600_000))
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 2_000_000, f"x{mixed}y", "0" * 1_000_000]
    texts += ["".join(dice.choices(letters, k=60_000)) for letters in ("абвгдежз   ,", "αβγδεζη   .", "中文字我们的人。，")]
    for text, ids in zip(texts, coder.encode([t.encode() for t in texts]), strict=True):
        assert ids == whole.encode(text, add_special_tokens=False).ids
    reused = [middle is not None for chunk, (_, middle, _) in coder.known.items() if chunk.decode().strip()[:1] > "\x7f"]
    assert sum(reused) > 0.9 * len(reused) > 100


def test_encode_odd_texts(odd, nothing):
    found = {r["doc_id"]: r["token_ids"] for r in bpe.encode_texts(odd).collect()}
    assert found[0] == found[1] == [] and found[9] == found[10] != []
    assert bpe.encode_texts(nothing).count() == 0


def _linked(codes: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest key reachable from each key, by comparing all pairs again and again."""
    group = {k: k for k in codes}
    while True:
        new = {k: min(group[o] for o in codes if (codes[k] ^ codes[o]).bit_count() <= distance) for k in codes}
        if new == group:
            return group
        group = new


def test_simhash_groups_equal_all_pairs(spark):
    """Made-up codes around a few centres, up to seven bits apart, and chains between them."""
    dice = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    bases = [dice.choices(words, k=120) for _ in range(12)]
    texts = []
    for _ in range(150):
        text = list(dice.choice(bases))
        for _ in range(dice.randint(0, 4)):
            text[dice.randrange(len(text))] = dice.choice(words)
        texts.append(" ".join(text))
    texts += [None, "", "one", "One two", "one TWO", "one two three"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    codes = {i: simhash.fingerprint(t) % (1 << 64) for i, t in enumerate(texts)}
    expected = _linked(codes, 3)
    assert len(set(expected.values())) < len(set(codes.values()))
    found = {r["doc_id"]: (r["simhash"] % (1 << 64), r["component_id"]) for r in simhash.simhash_groups(df).collect()}
    assert found == {i: (codes[i], expected[i]) for i in codes}
    kept = simhash.drop_near_copies(df).select("doc_id").collect()
    assert sorted(r[0] for r in kept) == sorted(set(expected.values()))


@pytest.mark.parametrize("distance", [0, 1, 2, 4, 6])
def test_close_fingerprints_for_other_distances(spark, distance):
    dice = random.Random(distance)
    codes = {dice.getrandbits(64) for _ in range(20)}
    codes |= {c ^ sum(1 << b for b in dice.sample(range(64), dice.randint(0, 8))) for c in list(codes) for _ in range(5)}
    signed = sorted(c - (1 << 64) if c >> 63 else c for c in codes)
    found = simhash.close_fingerprints(spark.createDataFrame([(c,) for c in signed], "simhash long"), distance).collect()
    near = lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= distance
    assert {tuple(r) for r in found} == {(a, b) for a in signed for b in signed if a < b and near(a, b)}


def test_fingerprint_uses_sparks_hash(spark):
    """A text of one shingle has the hash of that shingle as its fingerprint."""
    hashed = spark.sql("select xxhash64('one two three')").first()[0]
    assert simhash.fingerprint("One  two\nTHREE") == hashed


def test_simhash_of_odd_texts(odd, nothing):
    found = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(odd).collect()}
    assert len(found) == len(ODD_TEXTS) and found[0] == found[1] == found[2] == 0 and found[10] == 9
    assert simhash.simhash_groups(nothing).count() == 0


def test_near_copies_under_repeated_and_missing_keys(spark):
    dice = random.Random(4)
    a, b, c, d = (" ".join(dice.choices([f"w{i}" for i in range(400)], k=120)) for _ in range(4))
    rows = [(3, b), (7, a), (7, b), (8, c.upper()), (8, c), (None, d), (None, d), (None, d.upper()), (None, a)]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((str(r["doc_id"]), r["text"].lower()) for r in kept) == sorted([("3", b), ("7", a), ("8", c), ("None", d)])


def test_license_phrases_equal_a_word_by_word_search():
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    dice = random.Random(5)
    parts = ["MIT", "license", "License,", "gnu", "General Public", "apache", "CC", "by", "cc-by", "ü", "the", "\n", "İ", "mitlicense"]
    scanner = licenses.NoticeScanner()
    for _ in range(400):
        text = " ".join(dice.choices(parts, k=dice.randint(0, 60)))
        words = words_of(text)
        expected = sorted(
            (i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
            if words[i : i + phrase.count(" ") + 1] == phrase.split()
        )
        n_words, matches = scanner.scan(text)
        assert n_words == len(words)
        assert sorted((m.first, m.label) for m in matches if m.exact_phrase) == expected


def test_misspelt_notices():
    scan = licenses.NoticeScanner().scan
    labels = lambda text: {(m.label, m.errors) for m in scan(text)[1] if not m.exact_phrase}
    assert labels("Under the GNU Genral Public Licence v3") == {("gpl", 2)}
    assert labels("Licensed under CC BY-NC 4.0.") == {("cc-by-nc", 0)}
    assert labels("Licensed under the MIT Licence") == labels("distributed under the MIT Licence.") == {("mit", 1)}
    assert labels("pay for the IT license and omit license fees") == set()
    assert labels("you must submit licenses to the general public") == set()
    assert scan(None) == scan("") == (0, [])


def test_each_license_has_its_own_label():
    scan = licenses.NoticeScanner().scan
    labels = lambda text: {m.label for m in scan(text)[1] if not m.exact_phrase}
    long = "This work is under a Creative Commons Attribution{} 4.0 International License."
    variants = {
        "cc-by": ["", ""], "cc-by-sa": ["-ShareAlike", "-SA"], "cc-by-nd": ["-NoDerivatives", "-ND"],
        "cc-by-nc": ["-NonCommercial", "-NC"], "cc-by-nc-sa": ["-NonCommercial-ShareAlike", "-NC-SA"],
        "cc-by-nc-nd": ["-NonCommercial-NoDerivatives", "-NC-ND"],
    }
    for label, (words, letters) in variants.items():
        assert labels(long.format(words)) == {label}
        assert labels(long.format(words.replace("Non", "Non-").replace("mm", "m"))) == {label}
        for text in (f"Published as CC BY{letters} 4.0", f"Licensed under CC BY{letters}.", f"Licenced under CC BY{letters}, 2019"):
            assert labels(text) == ({label} if letters else set())
            assert "cc-by" in {m.label for m in scan(text)[1]}
    assert labels("Creative Commons Attribution-NonCommercial-NoDerivs 3.0") == {"cc-by-nc-nd"}
    assert labels("under the ISC License") == {"isc"} and labels("a disc license, this license") == set()
    assert labels("CC0 1.0 Universal") == labels("Creative Commons Zero") == {"cc0"}
    assert labels("the Eclipse Public Licence v2.0") == {"epl"}
    assert labels("GNU Free Documentation License") == {"gfdl"}


def test_notices_equal_a_plain_search():
    """Whole texts of random words and misspelt notices, each notice looked for at every place."""
    dice = random.Random(4)
    scanner = licenses.NoticeScanner(phrases={}, notices=licenses.NOTICES)
    for _ in range(150):
        parts = []
        for _ in range(dice.randint(1, 5)):
            notice = list(dice.choice(licenses.NOTICES)[0])
            for _ in range(dice.randint(0, 3)):
                notice[dice.randrange(len(notice))] = dice.choice("abcdefgh")
            parts += ["".join(notice), *dice.choices(["one", "the", "license", "under", "public", "cc"], k=dice.randint(3, 9))]
        text = " ".join(parts)
        found = {m.label for m in scanner.scan(text)[1]}
        plain = {label for _, label, _, pattern in scanner.notices if pattern.search(f" {text} ")}
        assert found <= plain and bool(found) == bool(plain)


PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[ -]", "", m)) <= 19 and personal_data.passes_luhn(d)),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= sum(map(str.isdigit, m)) <= 15),
]


def test_pattern_spans_equal_plain_searches():
    """Invented addresses and numbers, glued together in every way."""
    dice = random.Random(9)
    parts = ["@", "a", "a.b", "1", "22", "+1", " ", "(", "-", ".", "1.2.3.4", "300.1.1.1", "x@y.z", "4111111111111111", "é", "\n", "+", "b@"]
    for _ in range(5000):
        text = "".join(dice.choices(parts, k=dice.randint(0, 40)))
        expected = [(k, m.start(), m.end()) for k, (_, p, ok) in enumerate(PLAIN) for m in re.finditer(p, text) if ok(m[0])]
        assert personal_data.pattern_spans(text) == expected


def test_field_adds_what_patterns_miss():
    """Invented numbers side by side, and figures that are no personal data."""
    field = personal_data.train_field()
    texts = ["x +1 (826) 555-4081 190.137.223.204 y", "x 7536784127813050 4845168114407329 y", "version 3.2 of 2019-04-01, token 0a9f8b7c6d5e4f3a2b1c"]
    found = personal_data.add_field_spans(field, texts, [personal_data.pattern_spans(t) for t in texts])
    kinds = [[(personal_data.KINDS[k], t[a:b]) for k, a, b in spans] for t, spans in zip(texts, found, strict=True)]
    assert kinds == [[("ip", "190.137.223.204"), ("phone", "+1 (826) 555-4081")], [("card", "7536784127813050"), ("card", "4845168114407329")], []]


def test_viterbi_equals_trying_all_labels():
    from itertools import product

    field = personal_data.train_field()
    words = ["call", "+1", "(555)", "010-7713"]
    score = field.scores(words)
    value = lambda path: sum(score[i, k] for i, k in enumerate(path)) + sum(field.step[a, b] for a, b in zip(path, path[1:], strict=False))
    best = max(product(range(field.n_labels), repeat=len(words)), key=value)
    assert field.decode([words, words]) == [list(best)] * 2


def test_mask_personal_data(spark, odd, nothing):
    """Made-up addresses."""
    df = spark.createDataFrame([(1, "mail a@b.org, call +1 (555) 010-7713!"), (2, None), (3, "")], "masked_text int, text string")
    assert [r["text"] for r in personal_data.mask_personal_data(df).orderBy("masked_text").collect()] == ["mail <EMAIL>, call <PHONE>!", None, ""]
    assert personal_data.find_personal_data(odd).where(F.size("personal_data") > 0).count() == 0
    assert personal_data.find_personal_data(nothing).count() == 0


def test_numbers_with_any_count_of_zeros():
    """Made-up addresses; Python refuses to read more than some thousand digits as a number."""
    texts = ["0" * 5000 + ".1.1.1", "0" * 5000 + "255.0.0.00", "0" * 5000 + "256.0.0.0", "9" * 5000 + ".1.1.1", "1.2.3.256", "1.2.3.255"]
    assert [len(personal_data.pattern_spans(t)) for t in texts] == [1, 1, 0, 0, 0, 1]

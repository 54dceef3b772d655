"""The corpus pipeline and jobs over odd tables."""

from __future__ import annotations

import corpus_pipeline
from lakestar.llm import jobs


def test_pipeline_stages_pass_documents_on(spark, odd_folder, tmp_path):
    docs = spark.read.parquet(f"{odd_folder}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        made = stage(spark, docs, odd_folder)
        made.write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        counts.append(docs.count())
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0
    assert counts[4] == counts[5]


def test_jobs_return_a_row_for_every_document(spark, odd_folder):
    n = spark.read.parquet(f"{odd_folder}/documents.parquet").count()
    every = (jobs.predict_languages, jobs.encode_documents, jobs.group_near_copies, jobs.mix_documents, jobs.scan_license_notices, jobs.find_personal_data, jobs.shard_documents)
    for job in every:
        assert job(spark, odd_folder).select("doc_id").count() == n, job.__name__


def test_documents_without_any_language_label_stay(spark):
    texts = [(1, "some words"), (2, "слова"), (3, "12 34 _"), (4, None), (5, ""), (6, "7 é")]
    docs = spark.createDataFrame([(*row, None) for row in texts], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in kept) == [(1, None), (2, None), (6, None)]


def test_pipeline_stages_keep_odd_rows_and_other_columns(spark):
    """Made-up rows without ids, repeated rows, and columns named like those of the operators."""
    english = "the quick brown fox jumps over the lazy dog near the river bank " * 3
    german = "der schnelle braune fuchs springt ueber den faulen hund am fluss " * 3
    texts = [(1, english, "en", "web")] * 2 + [(None, german, "de", None)] * 2
    texts += [(2, None, None, None), (3, "", None, "web"), (4, english + "x", "en", "web"), (5, german + "mail jo@example.org", None, "books")]
    others = {"score": 0.5, "Lang_Pred": "a", "copies": 7, "copy": 8, "size": 9, "simhash": 10, "component_id": 11, "c0": 12, "an odd.name": "b"}
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(
        f"`{name}` {'string' if isinstance(value, str) else 'double' if isinstance(value, float) else 'int'}" for name, value in others.items()
    )
    docs = spark.createDataFrame([(*row, len(row[1] or ""), *others.values()) for row in texts], schema)
    made = {name: stage(spark, docs, "") for name, stage in corpus_pipeline.STAGES}
    rows = {name: frame.collect() for name, frame in made.items()}
    for name in ("language", "near copies", "personal data", "mix"):
        assert made[name].columns == docs.columns
        assert {tuple(row)[5:] for row in rows[name]} == {tuple(others.values())}, name
    ids = {name: sorted(str(row["doc_id"]) for row in found) for name, found in rows.items()}
    assert ids["language"] == ["1", "1", "4", "5", "None", "None"]
    assert ids["near copies"] == ["1", "2", "4", "5"]
    assert len(rows["personal data"]) == len(rows["tokens"]) == len(texts)
    assert {row["text"][-7:] for row in rows["personal data"] if row["doc_id"] == 5} == {"<EMAIL>"}
    assert "None" in ids["mix"]
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_pipeline_stages_take_very_long_texts(spark):
    """Made-up texts with millions of spaces, or thousands of zeros before an address."""
    texts = ["word" + " " * 2_000_000 + "end", "address " + "0" * 5000 + ".1.1.1", "\n" * 2_000_000 + "last"]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "").cache()
        assert docs.count() == 3
    assert corpus_pipeline.encode_tokens(spark, docs, "").where("size(token_ids) > 0").count() == 3

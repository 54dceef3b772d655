"""Corpus jobs: each applies one operator to a folder of corpus tables and sums up its result.

Every job takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet`` and ``conversations.parquet``.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import (
    bpe, exact_copies, hamming_search, language_id, licenses, mixing, personal_data, prefix_trie, sharding, simhash, vector_codes, vector_copies,
)
from lakestar.llm.hot_joins import join_groups
from lakestar.session import cut_lineage


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every text, by a network that never saw a quarter of the documents.

    ``held_out`` marks that quarter, picked by a checksum of the document id.
    """
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit_language_model(docs.where(~held_out))
    found = language_id.identify_language(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score", "agreement")


def _token_digests(coder: bpe.ChunkEncoder, documents: list[list[int]]) -> dict:
    digits = [b"%d" % i for i in range(len(coder.bytes_of))].__getitem__
    return {
        "n_tokens": [len(ids) for ids in documents],
        "ids_sha256": [sha256(b",".join(map(digits, ids))).hexdigest() for ids in documents],
        "decoded_sha256": [sha256(coder.decode(ids).encode()).hexdigest() for ids in documents],
    }


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every text's token ids, and the digest of the text they decode to."""
    docs = _documents(spark, folder).select("doc_id", "text")
    added = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return bpe.encode_and_decode(docs, _token_digests, added).drop("text")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint (16 hex digits) and group of near copies of every document."""
    groups = simhash.simhash_groups(_documents(spark, folder))
    digits = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def scan_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every text: counts, first and last place, labels, score.

    ``score`` is the similarity of the best match, 0 without one.
    """
    found = licenses.scan_licenses(_documents(spark, folder).select("doc_id", "text")).drop("text")
    matches = F.col("license_matches")
    exact = F.filter(matches, lambda m: m["exact_phrase"])
    labels = lambda some: F.array_join(F.array_sort(F.array_distinct(F.transform(some, lambda m: m["label"]))), ",")
    starts = F.transform(exact, lambda m: m["first"].cast("long"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(exact).alias("base_labels"),
        labels(matches).alias("labels"),
        F.coalesce(F.array_max(F.transform(matches, lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
    )


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every text: counts by kind, digest of the pattern's spans, and all spans."""
    found = personal_data.find_personal_data(_documents(spark, folder).select("doc_id", "text")).drop("text")
    spans = F.col("personal_data")
    by_pattern = F.filter(spans, lambda s: s["by_pattern"])
    written = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(by_pattern, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in personal_data.KINDS],
        F.sha2(written(by_pattern), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document for eight shards, and its shard if there were nine."""
    text = F.coalesce("text", F.lit(""))
    docs = _documents(spark, folder).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    placed = sharding.assign_shards(docs, "doc_id", shards=8)
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 5, 2, 1 takes."""
    plan = mixing.mix_sources(_documents(spark, folder))
    words = F.sum(F.when(F.col("copy").isNotNull(), F.col("size")).otherwise(0))
    return plan.groupBy("doc_id").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        words.alias("taken"),
    )


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links at a cosine of 0.9 or more, and the groups they form, of all embeddings."""
    return vector_copies.vector_groups(spark.read.parquet(f"{folder}/embeddings.parquet"))


def search_nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest sign codes of all embeddings for each whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    codes = hamming_search.sign_codes(vectors, "vec_id", "embedding")
    return hamming_search.nearest_codes(codes.where(F.col("key") % 50 == 0), codes, k=10)


def find_exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and which document of it stays.

    Half of the documents, picked by a checksum of their ids, are indexed first; the others
    arrive later and are looked up in the index, as new crawls are against all earlier ones.
    """
    digests = cut_lineage(exact_copies.text_digests(_documents(spark, folder)))
    earlier = F.crc32(F.col("key").cast("string")) % 2 == 0
    index = exact_copies.build_index(exact_copies.group_copies(digests.where(earlier)))
    groups = exact_copies.merge_copies(index, exact_copies.group_copies(digests.where(~earlier)))
    return exact_copies.label_copies(digests, cut_lineage(groups)).select(
        F.col("key").alias("doc_id"), F.col("keep").alias("keep_id"), F.col("copies").alias("group_size"), "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def compress_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Product codes of all embeddings, their errors, and the errors summed by label."""
    vectors = vector_codes.usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    books = vector_codes.fit_codebooks(vectors, "vec_id", "embedding")
    coded = cut_lineage(vector_codes.encode_vectors(vectors, books, "embedding").select("vec_id", "label", "code", "error"))
    total = F.sum(F.col("error").cast("decimal(38,0)")).cast("long").alias("label_error")
    by_label = cut_lineage(coded.groupBy("label").agg(F.count("*").alias("rows"), total))
    digest = sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    return join_groups(coded, by_label, ["label"], "rows").select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))

"""Prepare a corpus of documents for training, stage by stage.

Each stage is stored as Parquet and read again by the next one, so a failure costs one stage
at most and every stage plans with the size of what it is given.  Run it with
``corpus_pipeline.run(spark, folder)``, where ``folder`` holds ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestar.llm import bpe, language_id, mixing, personal_data, simhash
from lakestar.llm.columns import number_columns
from lakestar.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter; the others get their predicted language where they name none.

    If no document names its language there is nothing to learn from, and none is predicted.
    """
    rows, name = number_columns(docs)
    model = language_id.fit_language_model(docs)
    if model is None:
        return rows.where(F.col(name["text"]).rlike(r"\p{L}")).toDF(*docs.columns)
    found = language_id.identify_language(rows, model, name["text"])
    known = found.where(F.col("lang_pred") != language_id.UNDETERMINED)
    return known.withColumn(name["lang"], F.coalesce(name["lang"], "lang_pred")).select(rows.columns).toDF(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return simhash.drop_near_copies(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of personal data in its place, as in <EMAIL>, and count characters anew."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their shares of the words."""
    return mixing.mixed_rows(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with its id and source."""
    return bpe.encode_texts(docs.select("doc_id", "source", "text")).select("doc_id", "source", "token_ids")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("personal data", mask_personal_data),
    ("mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` below ``sf_dir``; each is stored in the checkpoint folder."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs

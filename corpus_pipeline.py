"""Prepares a folder's documents for training: poor documents go, one of each group of
near-duplicates stays, personal data is masked, sources are mixed by weight, and the result is
encoded. Each stage's rows are written to the shared checkpoint folder and read by the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from treadwatt.llm import bpe, mixing, near_text, pii, quality
from treadwatt.session import fresh_folder


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps documents that are more likely good than not, by their text and their source."""
    model = quality.fit_classifier(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return quality.score_quality(docs, model, "source", "lang").filter("quality_score >= 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group."""
    return near_text.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind and counts the characters anew."""
    return pii.redact(pii.find_personal_data(docs)).selectExpr(
        *["cast(length(text) as bigint) as n_chars" if c == "n_chars" else f"`{c}`" for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats and leaves out documents until each source has its share of the words."""
    return mixing.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to."""
    return bpe.encode(docs, bpe.default_vocabulary())


STAGES = [
    ("quality", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

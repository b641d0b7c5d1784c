"""Each operator applied to the tables of one folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferroflow.llm import importance, jaccard, language, mixture, nearcopies, nearest, personal, quality, repeats, tokens


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those whose language is stated."""
    docs = documents(spark, folder)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    filters = language.learn_filters(docs.where(~held_out))
    return language.identify(docs, filters, "text", "doc_id", held_out.alias("held_out"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = tokens.with_tokens(documents(spark, folder).select("doc_id", "text"), vocabulary)
    return coded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all documents takes from each, with sources weighed 5, 2, 1 in turn."""
    docs = documents(spark, folder).select("doc_id", "source", mixture.word_count("text").alias("size"))
    mixed = mixture.with_copies(docs)
    return mixed.select("kept_row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest.search(vectors, vectors.where("vec_id % 50 = 0"))


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies, and whether it is the one to keep."""
    return nearcopies.group_copies(documents(spark, folder))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier document already has, and a digest of the others."""
    left = repeats.remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of what the exact rules find, all spans, and their number."""
    found = personal.find_personal(documents(spark, folder))
    sure = F.filter("spans", lambda s: s["sure"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["sure"] & (s["kind"] == kind))).cast("long").alias(f"n_{personal.KINDS[kind]}")
    return found.select("doc_id", *map(count, range(4)), F.sha2(personal.written(sure), 256).alias("base_sha256"), personal.written(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How well a model of trusted text predicts every document, and whether it passes for good text."""
    return quality.judge(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def resample_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight against the benchmark texts, and the rank of those drawn by it."""
    return importance.resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component of texts that share most of their four-word shingles."""
    return jaccard.join_similar(documents(spark, folder))

"""Stages that turn raw documents into training tokens; each takes (spark, docs, folder) and returns a DataFrame.

docs has the columns of documents. A stage judges the texts as its predecessor left them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferroflow.llm import mixture, nearcopies, personal, quality, tokens
from ferroflow.llm.storage import numbered


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model passes. Null and empty texts go; every row is judged by itself, whatever its doc_id."""
    return quality.good_rows(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, also where doc_id is null or repeated. Texts without words all stay."""
    rows = numbered(docs, "row to keep")
    kept = nearcopies.group_copies(rows, "row to keep").where("kept").select(F.col("doc_id").alias("row to keep"))
    return rows.join(kept, "row to keep", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind; n_chars is that of the new text."""
    return personal.mask_personal(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    copies = mixture.with_copies(docs, size=mixture.word_count("text")).where("copies > 0")
    return copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("kept_row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's key, source and token ids, and whether they decode to its text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = tokens.with_tokens(docs.select("doc_id", "source", "text"), vocabulary)
    return coded.select("doc_id", "source", "tokens", (F.coalesce("text", F.lit("")) == F.col("decoded")).alias("same_text"))

"""From raw documents to training tokens: quality, near copies, personal data, source mix, tokens.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is stored and read again as the docs of
the next stage. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferroflow.llm import stages
from ferroflow.llm.storage import stored

STAGES = [
    ("keep good text", stages.keep_good_text),
    ("keep one of each near copy", stages.keep_one_near_copy),
    ("mask personal data", stages.mask_personal_data),
    ("mix sources", stages.mix_sources),
    ("encode", stages.encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder, each stored before the next one reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs

"""The folder that all executors share, for results that must outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stored results hold whole texts and are read few times, so small files count for more than quick ones.
CODEC = "zstd"


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``, or what setCheckpointDir was given).

    Where neither is set, it is a folder in the warehouse, which all executors share too.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ferroflow-scratch").rstrip("/")


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, written once to the shared folder and read from there, so that nothing is computed twice."""
    spark = rows.sparkSession
    path = f"{shared_folder(spark)}/stored-{uuid.uuid4().hex}"
    rows.write.option("compression", CODEC).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """The same rows, stored, with a column that numbers them, so that each row can be found again whatever it holds."""
    return stored(rows.withColumn(name, F.monotonically_increasing_id()))

"""Session settings the jobs are designed for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion by measured size).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    # Tables are stored by workbook block. A task that holds few blocks writes them side by side instead of
    # sorting all its rows by block first, which spills once they outgrow its memory.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs expect to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


@contextmanager
def joins_where_rows_are(spark: SparkSession) -> Iterator[None]:
    """Inside, rows dealt out by only some of a join's keys are joined where they are, not shuffled again by all keys.

    Only for jobs that deal rows out evenly: by default Spark shuffles again to be safe from uneven keys.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def local_session(cores: int = 8, app: str = "ferroflow", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the web UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = (
        builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark

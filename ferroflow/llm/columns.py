"""Reading text columns of Arrow batches, and running Python over them."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PACKAGE_FOLDER = str(Path(__file__).resolve().parents[2])
Batches = Iterator[pa.RecordBatch]


def byte_rows(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text of a string column, without copying them; a null is an empty text."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
        yield content[start:end]


def partitions(spark: SparkSession) -> int:
    """The number of partitions that the session shuffles into."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(rows: DataFrame, run: Callable[[Batches], Batches], schema: str | T.StructType) -> DataFrame:
    """``rows.mapInArrow``, run by workers that look for this package where the driver found it.

    Workers on machines without that folder need the package from ``--py-files``.
    """
    environment = rows.sparkSession.sparkContext.environment
    folders = environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_FOLDER not in folders:
        environment["PYTHONPATH"] = os.pathsep.join([PACKAGE_FOLDER, *filter(None, folders)])
    return rows.mapInArrow(run, schema)

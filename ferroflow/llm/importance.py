"""Drawing documents that resemble a target text, by importance weights over hashed word runs.

Runs of one to three words are hashed into buckets. A bucket gains weight where the target has it more often
than the corpus, so a document's weight is the sum of its buckets' gains, read from one array. Adding a Gumbel
value per document and keeping the highest scores draws documents in proportion to their weights, without
replacement.

The cutoff is found without sorting all scores: a quantile sketch gives a bracket around it, exact counts
outside the bracket prove that the cutoff lies inside or widen it, and only the bracket is sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.llm.columns import byte_rows, map_batches, partitions
from ferroflow.llm.storage import stored

BUCKETS = 10_000
#: Documents with fewer words are never drawn, and this part of the others is.
LEAST_WORDS, PERCENT = 20, 5
#: Words are digits, letters a to z and everything outside ASCII, in UTF-8 and lower case.
WORD, GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
#: Texts are read in pieces of about this many bytes, so that memory does not grow with their length.
PIECE = 1 << 20
#: Half the width of the first bracket around the cutoff, as a part of all scores.
MARGIN = 0.002


def run_buckets(data: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """For each piece of a text, its number of words and the buckets of all runs of one to three words that end in it."""
    data, last_one, last_two, start = data.lower(), [], [], 0
    while start < len(data):
        gap = GAP.search(data, min(start + PIECE, len(data)))
        end = gap.start() if gap else len(data)
        words = WORD.findall(data, start, end)
        start = end
        if words:
            # A checksum goes on from that of the run before, so every run costs one step for its last word.
            after = [b" " + word for word in words]
            one = list(map(crc32, words))
            two = list(map(crc32, after[1 - len(last_one) :], last_one + one))
            three = list(map(crc32, after[2 - len(last_one) - len(last_two) :], last_two + two))
            last_one, last_two = one[-1:], two[-1:]
            yield len(words), np.array(one + two + three, np.uint32) % np.uint32(BUCKETS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs all texts of one column have in each bucket. A null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for data in byte_rows(batch.column(0)):
                for _, found in run_buckets(data.tobytes()):
                    total += np.bincount(found, minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    found = map_batches(texts, run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(BUCKETS, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What each bucket adds to a weight: 1000 times the log ratio of its smoothed shares, rounded down."""
    more, less = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * more / ((s + 1.0) * less) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs) and weight for rows (doc_id, text)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gains = shared.value
        for batch in batches:
            rows = np.zeros((3, len(batch)), np.int64)
            for k, data in enumerate(byte_rows(batch.column(1))):
                for words, found in run_buckets(data.tobytes()):
                    rows[:, k] += words, len(found), gains[found].sum()
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], ["doc_id", "n_words", "n_features", "weight"])

    return map_batches(docs, run, "doc_id long, n_words long, n_features long, weight long")


def gumbel(key: Column, seed: int) -> Column:
    """1000 times a Gumbel value, rounded down, that depends only on the seed and the key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with their rank from 1. Ranges of the order are sorted apart, and ranks go on from range to range."""
    spark = rows.sparkSession
    ranges = stored(rows.repartitionByRange(partitions(spark), *order).withColumn("range", F.spark_partition_id()))
    sizes = sorted(ranges.groupBy("range").count().collect())
    before = accumulate((size for _, size in sizes[:-1]), initial=0)
    # One row for each range, of which there are as many as the session shuffles into.
    offsets = spark.createDataFrame([(part, n) for (part, _), n in zip(sizes, before, strict=False)], "range int, before long")
    from_range = F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.withColumn("rank", from_range).join(F.broadcast(offsets), "range").withColumn("rank", F.col("rank") + F.col("before")).drop("range", "before")


def cutoff(scored: DataFrame, wanted: int, total: int) -> tuple[int, int]:
    """The score and key of the last of the ``wanted`` highest scores; ties go to smaller keys. scored: doc_id, score."""
    margin = MARGIN
    while True:
        low, high = -math.inf, math.inf
        if margin < 1:
            at = 1 - wanted / total
            low, high = scored.approxQuantile("score", [max(0.0, at - margin), min(1.0, at + margin)], margin / 4)
        above, inside = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            bracket = ranked(scored.where(F.col("score").between(low, high)), F.desc("score"), F.asc("doc_id"))
            return bracket.where(F.col("rank") == wanted - above).select("score", "doc_id").first()
        margin *= 4


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, seed: int = 42) -> DataFrame:
    """doc_id, n_features, weight, score and rank for each document; rank is null for those not drawn.

    Of the documents with at least 20 words, ``percent`` in a hundred are drawn: those that score highest against the
    texts of ``target`` (which has the same text column), equal scores by smaller key. A null or empty text has weight 0
    and is never drawn, nor is a row without a key, whose score is null. Rows that repeat a key are weighed one by one,
    and where such rows tie at the cutoff they are drawn together. An empty target or corpus counts as no runs at all.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    gains = bucket_gains(bucket_counts(rows.select("text")), bucket_counts(target.select(text)))
    scored = stored(weigh(rows, gains).withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)))
    able = scored.where((F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull())
    total = able.count()
    wanted = percent * total // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    score, last = cutoff(able.select("doc_id", "score"), wanted, total)
    chosen = (F.col("score") > score) | ((F.col("score") == score) & (F.col("doc_id") <= last))
    chosen = F.coalesce(chosen & (F.col("n_words") >= LEAST_WORDS), F.lit(False))
    drawn = ranked(scored.where(chosen).select(*columns), F.desc("score"), F.asc("doc_id"))
    return drawn.union(scored.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank")))

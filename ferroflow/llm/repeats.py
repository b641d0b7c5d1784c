"""Passages that an earlier document already has, found by joining hashes of word windows.

Of every window of words, the four consecutive words with the smallest hash are its *anchor*. Equal windows have
equal anchors, so only about every fifth place is indexed and yet no repeat is missed. Windows whose anchor
stands in two different texts are hashed and joined; a window that an earlier document has is a repeat, and all
its words go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferroflow.llm.columns import byte_rows, map_batches
from ferroflow.llm.storage import stored
from ferroflow.llm.words import run_hashes, word_bounds, word_hashes

WINDOW, ANCHOR = 13, 4
BLOCK = 1 << 16


def window_anchors(words: np.ndarray) -> np.ndarray:
    """For each window of a text, the hash of its anchor."""
    runs, places = run_hashes(words, ANCHOR), WINDOW - ANCHOR + 1
    if len(words) < WINDOW:
        return np.zeros(0, np.uint64)
    least = runs[: len(runs) - places + 1].copy()
    for k in range(1, places):
        np.minimum(least, runs[k : len(runs) - places + 1 + k], out=least)
    return least


def lists(column: pa.Array) -> Iterator[np.ndarray]:
    """The numbers of each list of a column, as hashes; none for null."""
    for numbers in column:
        yield np.zeros(0, np.uint64) if not numbers.is_valid else numbers.values.to_numpy().view(np.uint64)


def numbered(keys: list, found: list[np.ndarray], names: list[str]) -> pa.RecordBatch:
    """A row for each hash of each key."""
    again = np.repeat(np.arange(len(found)), [len(x) for x in found])
    values = np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(values), pa.array(keys, pa.int64()).take(pa.array(again))], names)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_words, n_removed and kept_text for each document.

    A word goes if it lies in a window of 13 words whose sequence also starts in a document with a smaller
    key; windows are judged on the texts as given. Kept words are joined by one space. A null text has no
    words. Rows without a key keep all words and are no reference; rows that repeat a key do not count as
    earlier than each other.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    digest = F.xxhash64("text")
    firsts = texts.where("id is not null").groupBy(digest.alias("digest")).agg(F.min("id").alias("first"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(word_hashes(data, *word_bounds(data)))) for data in byte_rows(batch.column(1))]
            yield numbered(batch.column(0), found, ["anchor", "digest"])

    anchors = map_batches(texts.where("id is not null").select(digest.alias("digest"), "text"), index, "anchor long, digest long")
    shared = anchors.groupBy("anchor").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a != b").select("anchor")
    routes = anchors.join(shared, "anchor").groupBy("digest").agg(F.collect_set("anchor").alias("anchors"))
    routes = stored(routes.join(firsts, "digest").select(F.col("first").alias("id"), "digest", "anchors"))

    def windows_at(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for data, known in zip(byte_rows(batch.column(1)), lists(batch.column(2)), strict=True):
                words = word_hashes(data, *word_bounds(data))
                found.append(np.unique(run_hashes(words, WINDOW)[np.isin(window_anchors(words), known)]))
            yield numbered(batch.column(0), found, ["window", "id"])

    held = texts.join(routes, "id").where(digest == F.col("digest")).select("id", "text", "anchors")
    windows = map_batches(held, windows_at, "window long, id long")
    earliest = windows.groupBy("window").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a < b").select("window", "a")
    repeated = windows.join(earliest, "window").where("id > a").groupBy("id").agg(F.collect_set("window").alias("windows"))
    copies = texts.select("id", digest.alias("digest")).join(firsts, "digest").where("id > first").select("id", F.col("digest").alias("copied")).distinct()

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, kept = [], [], []
            for data, known, copied in zip(byte_rows(batch.column(1)), lists(batch.column(2)), batch.column(3).to_pylist(), strict=True):
                words = data.tobytes().split()
                keep = words
                if copied and len(words) >= WINDOW:
                    keep = []
                elif len(known):
                    starts = np.isin(run_hashes(word_hashes(data, *word_bounds(data)), WINDOW), known)
                    covered = np.zeros(len(words) + 1, np.int64)
                    covered[: len(starts)] += starts
                    covered[WINDOW : WINDOW + len(starts)] -= starts
                    keep = [words[k] for k in np.flatnonzero(np.cumsum(covered[:-1]) == 0).tolist()]
                counts.append(len(words))
                gone.append(len(words) - len(keep))
                kept.append(b" ".join(keep).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    marks = repeated.join(copies.groupBy("id").agg(F.collect_set("copied").alias("copied")), "id", "full")
    marked = texts.join(marks, "id", "left").select("id", "text", "windows", F.coalesce(F.array_contains("copied", digest), F.lit(False)).alias("copied"))
    return map_batches(marked, remove, "doc_id long, n_words long, n_removed long, kept_text string")

"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an edit moves only the cuts near it
and the other chunks keep their digests. Cutting is *normalised*: a cut is harder to find before a chunk
reaches its usual length and easier afterwards, which keeps lengths close together. A fingerprint is the
set of chunk digests with their lengths. How much of one document another one holds is the length of the
chunks they share over the length of all chunks of the first.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferroflow.llm.columns import map_batches
from ferroflow.llm.words import mix

GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)
#: Chunk lengths in bytes: no cut before LEAST, a hard cut before USUAL, an easy one up to MOST.
LEAST, USUAL, MOST = 16, 64, 256
HARD, EASY = np.uint32(0xFE000000), np.uint32(0xF8000000)
BLOCK = 1 << 18


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte: the sum of the values of the last 32 bytes, each doubled per step."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] += hashes[:-step] << np.uint32(step)
    return hashes


def chunks(data: bytes) -> dict[int, int]:
    """Digest and length of each distinct chunk. An empty text has none."""
    found: dict[int, int] = {}
    hard, easy = [], []
    for at in range(0, len(data), BLOCK):
        before = min(at, 31)
        hashes = gear_hashes(np.frombuffer(data, np.uint8)[at - before : at + BLOCK])[before:]
        low = np.flatnonzero((hashes & EASY) == 0)
        easy += (low + at + 1).tolist()
        hard += (low[(hashes[low] & HARD) == 0] + at + 1).tolist()
    hard.append(len(data))
    easy.append(len(data))
    start, size = 0, len(data)
    while start < size:
        end = hard[min(bisect_left(hard, start + LEAST), len(hard) - 1)]
        if end > start + USUAL:
            end = min(easy[min(bisect_left(easy, start + USUAL), len(easy) - 1)], start + MOST)
        found[xxhash.xxh3_64_intdigest(data[start:end])] = end - start
        start = end
    return found


def share(of: dict[int, int], held_in: dict[int, int]) -> float:
    """The part of one document's chunks, by length, that another holds; 1 if the first is empty like the other."""
    total = sum(of.values())
    if not total:
        return float(not held_in)
    return sum(of[d] for d in of.keys() & held_in.keys()) / total


def written(found: dict[int, int]) -> str:
    """A fingerprint as text: 48 bits of each digest in order, with the chunk's length."""
    return ",".join([f"{digest >> 16:012x}:{length}" for digest, length in sorted(found.items())])


def with_fingerprints(rows: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Fingerprint texts and measure how much of each one other texts of the same row hold.

    rows: any columns. text: the column with whole texts. others: for each further text column, the name
    of the column that gets the part (0 to 1) of ``text`` found there. Adds a column ``<column>_fingerprint``
    for every text column. A null text counts as empty; equal texts have equal fingerprints.
    """
    columns = [text, *others]
    added = [T.StructField(f"{c}_fingerprint", T.StringType()) for c in columns]
    added += [T.StructField(c, T.DoubleType()) for c in others.values()]
    kept = rows.select(*[F.col(f"`{c}`") for c in rows.columns if c not in {f.name for f in added}])
    schema = T.StructType([*kept.schema.fields, *added])
    at = [kept.columns.index(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once = lru_cache(maxsize=4)(chunks)  # a text often returns in the next row
        for batch in batches:
            marks: list[list[str]] = [[] for _ in columns]
            shares: list[list[float]] = [[] for _ in others]
            for texts in zip(*[batch.column(k).to_pylist() for k in at], strict=True):
                found = [once((x or "").encode()) for x in texts]
                for mark, x in zip(marks, found, strict=True):
                    mark.append(written(x))
                for likeness, x in zip(shares, found[1:], strict=True):
                    likeness.append(share(found[0], x))
            arrays = [pa.array(x, pa.string()) for x in marks] + [pa.array(x, pa.float64()) for x in shares]
            yield pa.RecordBatch.from_arrays([*batch.columns, *arrays], schema.names)

    return map_batches(kept, run, schema)

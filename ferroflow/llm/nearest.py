"""Nearest vectors by cosine with an inverted multi-index.

Each vector is cut into halves, and each half is given its nearest centroid. A pair of centroids is a cell.
A query visits cells in order of the summed distance of both halves, taken from a heap, until they hold the
share of all vectors that the wanted recall takes; this share is measured on the sample that the centroids are
fitted on, so clustered vectors need few visits. Cells lie in blocks of bounded size (a crowded cell is spread over
several). Queries of neighbouring cells are searched together: a block goes only to the groups of queries that
visit it, and there its vectors are ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.llm.columns import map_batches
from ferroflow.llm.storage import stored

BLOCK = 4096
QUERIES_AT_ONCE = 2048
#: Sampled vectors whose nearest neighbours tell how much must be visited.
PROBES = 256


@dataclass
class Layout:
    """For each cell, its first block and over how many blocks it is spread."""

    block: np.ndarray
    spread: np.ndarray

    def places(self, ids: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """The block of each row; rows of a crowded cell are dealt out by their key."""
        return self.block[cells] + np.abs(ids) % self.spread[cells]


def arranged(counts: np.ndarray, size: int) -> Layout:
    """Neighbouring cells share blocks of about ``size`` rows; larger cells get several blocks."""
    spread = np.maximum(1, -(-counts // size))
    block = np.zeros(len(counts), np.int64)
    at = held = 0
    for cell, count in enumerate(counts.tolist()):
        if held and held + count > size:
            at, held = at + 1, 0
        block[cell] = at
        held += count
        if spread[cell] > 1:
            at, held = at + int(spread[cell]), 0
    return Layout(block, spread)


@dataclass
class MultiIndex:
    """The centroids of both halves, how many vectors each cell holds, and where they lie."""

    centroids: list[np.ndarray]
    counts: np.ndarray | None = None
    layout: Layout | None = None

    @property
    def size(self) -> int:
        return len(self.centroids[0]) * len(self.centroids[1])

    def distances(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Squared distance of each unit vector's halves to their centroids, without the part common to all."""
        halves = np.split(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), [self.centroids[0].shape[1]], axis=1)
        return [(c**2).sum(1) - 2 * half @ c.T for half, c in zip(halves, self.centroids, strict=True)]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.distances(vectors)
        return first.argmin(1) * len(self.centroids[1]) + second.argmin(1)

    def visited(self, first: np.ndarray, second: np.ndarray, least: float) -> set[int]:
        """Blocks of the nearest cells that together hold ``least`` vectors, for one query's distances."""
        rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
        a, b, width = first[rows].tolist(), second[columns].tolist(), len(second)
        heap, reached, blocks = [(a[0] + b[0], 0, 0)], 0, set()
        while heap and reached < least:
            _, i, j = heapq.heappop(heap)
            cell = rows[i] * width + columns[j]
            if count := int(self.counts[cell]):
                reached += count
                blocks.update(range(int(self.layout.block[cell]), int(self.layout.block[cell] + self.layout.spread[cell])))
            if j + 1 < width:
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return blocks


def usable(vector: str | Column) -> Column:
    """Vectors that have a direction: not null or zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def fit(sample: np.ndarray, centroids: int, rounds: int = 12) -> MultiIndex:
    """k-means over each half of the sampled unit vectors, from evenly spaced starts."""
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    found = []
    for half in np.split(sample, [sample.shape[1] // 2], axis=1):
        distinct = np.unique(half, axis=0)
        centres = distinct[np.linspace(0, len(distinct) - 1, min(centroids, len(distinct))).astype(int)]
        for _ in range(rounds):
            owner = ((centres**2).sum(1) - 2 * half @ centres.T).argmin(1)
            sums = np.zeros_like(centres)
            np.add.at(sums, owner, half)
            counts = np.bincount(owner, minlength=len(centres))[:, None]
            centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
        found.append(centres)
    return MultiIndex(found)


def share_for(index: MultiIndex, sample: np.ndarray, nearest: int, recall: float) -> float:
    """The share of all vectors that cells must hold for this part of the nearest neighbours to be among them.

    Measured within the sample. Neighbours there are farther away than among all vectors, so this errs on the safe side.
    """
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    owners = [d.argmin(1) for d in index.distances(sample)]
    needed = []
    for k in range(0, len(sample), max(1, len(sample) // PROBES)):
        cosines = sample @ sample[k]
        cosines[k] = -np.inf
        best = np.argsort(-cosines, kind="stable")[: min(nearest, len(sample) - 1)]
        first, second = index.distances(sample[k : k + 1])
        costs = first[0][owners[0]] + second[0][owners[1]]
        needed += [float((costs <= costs[j]).mean()) for j in best]
    return float(np.quantile(needed, recall)) if needed else 1.0


def search(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", nearest: int = 5,
    recall: float = 0.95, share: float | None = None, centroids: int | None = None, sample: int = 16384,
) -> DataFrame:
    """The ``nearest`` vectors by cosine of each query: query_id, rank, vec_id, score.

    vectors, queries: a whole-number key and an array of numbers; other columns are ignored. A query is not
    compared with rows of its own key; a key repeated among the queries is searched once. Null and zero
    vectors, those with null or non-finite components, and those of another length than most take no part.
    Ties go to the smaller key. recall: the part of the true nearest vectors to find. share: the part of all vectors
    that a query's cells must hold, in place of the measured one; 1 is exact. centroids: for each half; by default
    they grow with the vectors, from 64 to 512. sample: vectors, chosen by a hash of their key, that the centroids
    are fitted on. All vectors are indexed.
    """
    spark, result = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    chosen = lambda rows: rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v")).where(usable("v") & F.col("id").isNotNull())
    lengths = chosen(vectors).groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    if not lengths:
        return spark.createDataFrame([], result)
    width, total = lengths[0].d, lengths[0]["count"]
    rows, asked = (chosen(x).where(F.size("v") == width) for x in (vectors, queries))
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1.0, sample / total) * (1 << 30))
    fitted = rows.where(part).select("v").limit(2 * sample).toArrow()["v"].to_pylist() or [r.v for r in rows.limit(sample).collect()]
    fitted = np.array(fitted)
    index = fit(fitted, centroids or min(512, max(64, 1 << (total // 64).bit_length() // 2)))
    least = total * (share_for(index, fitted, nearest, recall) if share is None else share)
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                cells = shared.value.cells(matrix(batch.column(1)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], ["id", "v", "cell"])

    def held(placed: DataFrame) -> np.ndarray:
        counts = np.zeros(index.size, np.int64)
        for row in placed.groupBy("cell").count().collect():  # a row for each cell at most
            counts[row.cell] = row["count"]
        return counts

    placed, wanted = (map_batches(x, place, "id long, v array<double>, cell long") for x in (rows, stored(asked.dropDuplicates(["id"]))))
    counts = held(placed)
    ready = spark.sparkContext.broadcast((MultiIndex(index.centroids, counts, arranged(counts, BLOCK)), arranged(held(wanted), QUERIES_AT_ONCE)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                spots = ready.value[0].layout.places(batch.column(0).to_numpy(), batch.column(2).to_numpy())
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(spots)], ["id", "v", "block"])

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, groups = ready.value
        for batch in batches:
            if len(batch):
                parts = groups.places(batch.column(0).to_numpy(), batch.column(2).to_numpy())
                blocks = [sorted(index.visited(a, b, least)) for a, b in zip(*index.distances(matrix(batch.column(1))), strict=True)]
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(parts), pa.array(blocks, pa.list_(pa.int64()))], ["id", "v", "part", "blocks"])

    visits = stored(map_batches(wanted, ask, "id long, v array<double>, part long, blocks array<long>"))
    visits = visits.select("id", "v", "part", F.explode("blocks").alias("block"))
    routes = visits.select(F.col("part").alias("to"), F.col("block").alias("visited")).distinct()
    dealt = map_batches(placed, deal, "id long, v array<double>, block long")
    blocks = dealt.join(routes, F.col("block") == F.col("visited")).select("id", "v", F.col("to").alias("part"), F.col("visited").alias("block"))

    def rank(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(wanted):
            ids, these = candidates["id"].to_numpy(), np.stack(candidates["v"])
            norms = np.sqrt((these * these).sum(1))
            for query, v in zip(wanted["id"], wanted["v"], strict=True):
                scores = (these * v).sum(1) / (norms * np.sqrt((v * v).sum()))
                scores[ids == query] = -np.inf
                if len(scores) > nearest:
                    best = np.flatnonzero(scores >= np.partition(scores, -nearest)[-nearest])
                else:
                    best = np.arange(len(scores))
                best = best[np.lexsort((ids[best], -scores[best]))][:nearest]
                found += [(query, ids[k], scores[k]) for k in best if scores[k] > -np.inf]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    scored = blocks.groupBy("part", "block").cogroup(visits.groupBy("part", "block")).applyInPandas(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

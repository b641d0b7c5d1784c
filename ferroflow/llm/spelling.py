"""Grouping spelling variants: words that differ by one inserted, deleted or replaced character.

Two words are one edit apart exactly if the start they share and the end they share together reach the longer
length minus one. Words are laid out as padded matrices of code points, once from the start and once from the end,
and all words of a block are compared at once.

An edit leaves two thirds of a word as they were: its start, its end, or both outer thirds. So words meet in
blocks by those three parts, and a block that many words share is compared tile by tile over many tasks.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferroflow.llm.columns import Batches, map_batches, partitions
from ferroflow.llm.storage import stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Shorter and rarer words are left out, and a form must be this many times as frequent as its variant.
LEAST_LENGTH, LEAST_COUNT, TIMES = 5, 3, 2
#: Words that meet in one tile, and distinct words that a task holds while counting.
TILE, HELD = 1024, 1 << 19
#: Characters compared at once, which bounds memory for long words.
AT_ONCE = 1 << 25


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """word and n over all texts: runs of Latin letters, A to Z in lower case. A null text has none."""

    def run(batches: Batches) -> Batches:
        counts: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
            counts.clear()
            return rows

        for batch in batches:
            for content in batch.column(0):
                counts.update(WORD.findall((content.as_py() or "").encode().lower().decode()))
                if len(counts) > HELD:
                    yield flush()
        yield flush()

    return map_batches(docs.select(text), run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_length(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many characters each word of one matrix shares from the left with each of the other, which is padded otherwise."""
    step = max(1, AT_ONCE // other.size)
    return np.concatenate([(one[k : k + step, None, :] != other[None, :, :]).argmax(axis=2) for k in range(0, len(one), step)])


def matrix(words: list[str], width: int, padding: int) -> np.ndarray:
    """The code points of each word in a row, padded on the right to one more than the width."""
    text = "".join([word.ljust(width + 1, chr(padding)) for word in words])
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), width + 1)


def near_in_block(words: list[str], length: int, kept: int, kind: int, tiles: np.ndarray | None) -> np.ndarray:
    """Which words of a block are one edit apart, if the longer one has ``length`` characters.

    kept: the characters that the first two kinds of blocks share. A pair that meets in blocks of several kinds counts
    in the first. tiles: if given, only words of different tiles are compared.
    """
    sizes = np.array([len(word) for word in words])
    turned = [word[::-1] for word in words]
    start = shared_length(matrix(words, length, 0), matrix(words, length, 1))
    end = shared_length(matrix(turned, length, 0), matrix(turned, length, 1))
    near = (start + end >= length - 1) & (np.maximum(sizes[:, None], sizes[None, :]) == length)
    near &= (start >= kept) if kind == 1 else (start < kept) & ((end >= kept) == (kind == 2))
    np.fill_diagonal(near, False)
    return near if tiles is None else near & (tiles[:, None] != tiles[None, :])


def blocks(words: DataFrame) -> DataFrame:
    """block, length, kept, kind, tile, across, word and n: every place where a word meets others, for (word, n)."""
    size = F.length("word")
    lengths = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    outer = F.ceil(F.col("length") / 3).cast("int")
    parts = lengths.withColumn("outer", outer).withColumn("kept", F.col("length") - F.col("outer"))
    start, end = (lambda n: F.left("word", n)), (lambda n: F.right("word", n))
    shared = F.array(start(F.col("kept")), end(F.col("kept")), F.concat(start(F.col("outer")), F.lit(" "), end(F.col("outer"))))
    placed = parts.select("word", "n", "length", "kept", F.posexplode(shared).alias("kind", "part"))
    placed = placed.select(F.concat_ws(" ", "length", "kind", "part").alias("block"), "length", "kept", (F.col("kind") + 1).alias("kind"), "word", "n")
    crowded = placed.groupBy("block").agg(F.count("*").alias("size")).where(F.col("size") > TILE)
    tiled = placed.join(crowded.select("block", F.ceil(2 * F.col("size") / TILE).cast("int").alias("tiles")), "block", "left")
    tile = F.when(F.col("tiles").isNull(), 0).otherwise(F.pmod(F.hash("word"), F.col("tiles")))
    others = F.sequence(F.lit(0), F.coalesce("tiles", F.lit(1)) - 1)
    tiled = tiled.withColumn("tile", tile).withColumn("other", F.explode(others))
    name = F.concat_ws(" ", "block", F.least("tile", "other"), F.greatest("tile", "other"))
    return tiled.select(name.alias("block"), "length", "kept", "kind", "tile", (F.col("tile") != F.col("other")).alias("across"), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, and the most frequent near word with its count (near, near_n), for rows (word, n); words without one are left out."""

    def found(block: pa.Table) -> tuple[list, ...]:
        order = np.lexsort((np.arange(len(block)), -block["n"].to_numpy()))
        names, counts = block["word"].to_pylist(), block["n"].to_numpy()[order]
        names = [names[k] for k in order.tolist()]
        first = {c: block[c][0].as_py() for c in ("length", "kept", "kind")}
        # Tiles of one crowded block meet in pairs; words of one tile meet where it is paired with itself.
        across = bool(pc.any(block["across"]).as_py())
        near = near_in_block(names, **first, tiles=block["tile"].to_numpy()[order] if across else None)
        held = np.flatnonzero(near.any(axis=1))
        best = near[held].argmax(axis=1)
        return [names[k] for k in held.tolist()], near[held].sum(axis=1).tolist(), [names[k] for k in best.tolist()], counts[best].tolist()

    def run(batches: Batches) -> Batches:
        waiting: list[pa.RecordBatch] = []

        def compare(final: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            names = rows["block"]
            edges = [0, *(np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy()) + 1).tolist(), len(rows)]
            waiting[:] = [] if final else rows.slice(edges[-2]).to_batches()
            whole = zip(edges[: -1 if final else -2], edges[1:], strict=False)
            results = [found(rows.slice(a, b - a)) for a, b in whole if b - a > 1]
            columns = [[x for result in results for x in result[k]] for k in range(4)]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int64()) * 2, strict=True)], ["word", "n_near", "near", "near_n"])

        for batch in batches:
            if len(batch):
                waiting.append(batch)
                yield from compare(False)
        if waiting:
            yield from compare(True)

    met = blocks(words).repartition(partitions(words.sparkSession), "block").sortWithinPartitions("block", "word")
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = map_batches(met, run, "word string, n_near long, near string, near_n long").groupBy("word").agg(F.sum("n_near").alias("n_near"), most.alias("most"))
    return near.select("word", "n_near", "most.near", (-F.col("most.less")).alias("near_n"))


def follow(forms: DataFrame) -> DataFrame:
    """word and root for rows (word, form): the last form that forms lead to. Each round follows twice as many steps."""
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """word, form, root, n, n_near and form_n for each word of at least 5 letters that occurs 3 times or more.

    n_near counts the words one edit away. The most frequent of them is the word's form if it is at least twice as
    frequent as the word, equal counts by code-point order; form_n is its count. root is where forms lead in the end, the
    word itself if it has none. Null and empty texts, and empty tables, have no words.
    """
    long_enough = F.length("word") >= LEAST_LENGTH
    words = stored(count_words(docs, text).where(long_enough & (F.col("n") >= LEAST_COUNT)))
    near = words.join(near_words(words), "word", "left")
    form = F.when(F.col("near_n") >= TIMES * F.col("n"), F.struct(F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    formed = stored(near.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), form.alias("to")).select("word", "n", "n_near", "to.*"))
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Documents whose sets of four-word shingles overlap, joined by the size of the sets.

*Small sets* list all subsets that a partner could share with them in full: sets that are similar enough have their
common part in both lists. Such subsets multiply quickly, so sets for which they would outnumber the shingles that
the other way reads count as *large*.

*Large sets* are entered in inverted lists. Of two similar sets, each has one of the common shingles among its rarest
few, so only those are entered. Rarity comes from counters of fixed size; they order shingles, and a wrong count costs
time, never a link. Texts that are near each other by bit sketches in a list are then compared on full sets.

What counts is which documents hang together. Neighbours in a list are compared first; afterwards only texts that are
not joined yet meet again, in families that crowded lists cannot multiply.
"""

from __future__ import annotations

from itertools import combinations, groupby
from math import comb
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ferroflow.llm.columns import Batches, byte_rows, map_batches, partitions
from ferroflow.llm.graph import components
from ferroflow.llm.nearcopies import MAYBE, likenesses, meetings, minwise, node_pairs
from ferroflow.llm.storage import stored
from ferroflow.llm.words import LOWER, mix, run_hashes, word_bounds, word_hashes

#: Words in a shingle, and the least overlap of linked sets in percent of their union.
SHINGLE, SIMILAR = 4, 85
#: Counters of shingles, and how many shingles a task gathers before it counts them.
COUNTERS, GATHER = 1 << 18, 1 << 21
#: Shingles whose columns are multiplied at once when full sets are compared.
AT_ONCE = 4096


def shingles(data: np.ndarray) -> np.ndarray:
    """Distinct hashes of a text's four-word runs, A to Z in lower case; of all its words if there are fewer."""
    starts, ends = word_bounds(data)
    words = word_hashes(LOWER[data], starts, ends)
    return np.unique(run_hashes(words, min(SHINGLE, max(1, len(words)))))


def spare(size: int) -> int:
    """How many of its shingles a set can have for itself and still be similar to another."""
    return (100 - SIMILAR) * size // 100


def subsets(size: int) -> int:
    """How many subsets a small set of this size lists."""
    return sum(comb(size, k) for k in range(spare(size) + 1))


def largest_small() -> int:
    """The largest size for which listing subsets is cheaper than entering inverted lists and reading the set again."""
    size = 1
    while subsets(size + 1) <= spare(size + 1) + 1 + size + 1:
        size += 1
    return size


SMALL = largest_small()
#: The smallest set that can be similar to a large one.
ENTERED = -(-SIMILAR * (SMALL + 1) // 100)


def count_shingles(texts: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall on each counter."""

    def run(batches: Batches) -> Batches:
        total, waiting, size = np.zeros(COUNTERS, np.int64), [], 0
        for batch in batches:
            for data in byte_rows(batch.column(0)):
                waiting.append(shingles(data) % np.uint64(COUNTERS))
                size += len(waiting[-1])
                if size >= GATHER:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=COUNTERS)
                    waiting, size = [], 0
        total += np.bincount(np.concatenate([np.zeros(0, np.uint64), *waiting]).astype(np.int64), minlength=COUNTERS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["counter", "n"])

    found = map_batches(texts, run, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[found["counter"].to_numpy()] = found["n"].to_numpy()
    return counts


def listed_subsets(found: np.ndarray) -> tuple[list[int], list[int]]:
    """The keys of a small set's subsets and their sizes; equal subsets have equal keys in every set."""
    values = mix(found + np.uint64(SHINGLE))
    keys, sizes = [], []
    for k in range(spare(len(found)) + 1):
        for without in combinations(values.tolist(), k):
            keys.append((int(values.sum()) - sum(without)) % (1 << 64))
            sizes.append(len(found) - k)
    return np.array(keys, np.uint64).view(np.int64).tolist(), sizes


def signatures(docs: DataFrame, counts: np.ndarray) -> DataFrame:
    """For rows (id, text): id, n (set size), same_1 and same_2 (digest of the set), its subsets if it is small (keys, sizes),
    the shingles it enters in lists if a large set could be similar (rare), and a sketch as bytes and as numbers (bits)."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    kinds = {"id": pa.int64(), "n": pa.int64(), "same_1": pa.int64(), "same_2": pa.int64(), "keys": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "rare": pa.list_(pa.int64()), "sketch": pa.binary(), "bits": pa.list_(pa.int64())}

    def row(key: int, data: np.ndarray) -> tuple:
        found = shingles(data)
        same = [int(np.bitwise_xor.reduce(mix(found + np.uint64(k))).view(np.int64)) if len(found) else 0 for k in (1, 2)]
        keys, sizes = listed_subsets(found) if 0 < len(found) <= SMALL else ([], [])
        if len(found) < ENTERED:
            return key, len(found), *same, keys, sizes, [], b"", []
        order = np.argsort(shared.value[(found % np.uint64(COUNTERS)).astype(np.int64)], kind="stable")
        rare = found[order[: spare(len(found)) + 1]].view(np.int64)
        sketch = np.packbits((minwise(found) >> np.uint32(7)) & np.uint32(1))
        return key, len(found), *same, keys, sizes, rare, sketch.tobytes(), sketch.view(np.int64)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            rows = [row(*x) for x in zip(batch.column(0).to_pylist(), byte_rows(batch.column(1)), strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, kinds.values(), strict=True)], list(kinds))

    schema = "id long, n long, same_1 long, same_2 long, keys array<long>, sizes array<long>, rare array<long>, sketch binary, bits array<long>"
    return map_batches(docs, run, schema)


def subset_links(signed: DataFrame) -> DataFrame:
    """Links (a, b) of similar small sets. Of all sets with a common subset, the smallest is similar to each that any other is similar to."""
    listed = signed.select("id", "n", F.explode(F.arrays_zip("keys", "sizes")).alias("subset")).select("id", "n", "subset.*")
    smallest = F.min(F.struct("n", "id")).over(Window.partitionBy("keys", "sizes"))
    pairs = listed.withColumn("smallest", smallest).where(F.col("id") != F.col("smallest.id"))
    union = F.col("n") + F.col("smallest.n") - F.col("sizes")
    return pairs.where(100 * F.col("sizes") >= SIMILAR * union).select(F.col("smallest.id").alias("a"), F.col("id").alias("b")).distinct()


def inverted_lists(signed: DataFrame) -> DataFrame:
    """node (a shingle), id, size (of its list) and before (the set in front, by size) for every list of two or more."""
    entered = signed.select(F.explode("rare").alias("node"), "id", "n")
    together = Window.partitionBy("node")
    before = F.lag("id").over(together.orderBy("n", "id"))
    return entered.select("node", "id", before.alias("before"), F.count("*").over(together).alias("size")).where("size > 1")


def likely(one: Column, other: Column) -> Column:
    """Whether two sketches, as arrays of numbers, may belong to similar sets."""
    differ = F.aggregate(F.zip_with(one, other, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda total, n: total + n)
    return 1 - 2 * differ / 256 >= MAYBE


def forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of links that join all that a symmetric matrix of links joins, without a circle."""
    free, one, other = np.ones(len(linked), bool), [], []
    for root in np.flatnonzero(linked.any(axis=1)).tolist():
        edge = np.array([root])[free[root : root + 1]]
        free[root] = False
        while len(edge):
            reached = np.flatnonzero(linked[edge].any(axis=0) & free)
            one.append(edge[linked[np.ix_(edge, reached)].argmax(axis=0)])
            other.append(reached)
            free[reached], edge = False, reached
    return (np.concatenate(one), np.concatenate(other)) if one else (np.zeros(0, np.int64),) * 2


def open_pairs(groups: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Which texts of a place are to be compared: those of different groups, and of different parts if there are two."""
    apart = groups[:, None] != groups[None, :]
    return apart if parts.min() == parts.max() else apart & (parts[:, None] != parts[None, :])


def likely_links(ids: np.ndarray, sketches: np.ndarray, groups: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join all texts of a list that may be similar and are not joined yet."""
    one, other = forest((likenesses(sketches) >= MAYBE) & open_pairs(groups, parts))
    return ids[one], ids[other]


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets have in common. Each shingle's list of sets is a column; columns are multiplied in blocks."""
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[codes] > 1
    owner, codes = owner[common], np.unique(codes[common], return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    total = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, AT_ONCE):
        a, b = np.searchsorted(codes, [first, first + AT_ONCE])
        columns = np.zeros((len(sets), AT_ONCE), np.float32)
        columns[owner[a:b], codes[a:b] - first] = 1
        total += (columns @ columns.T).astype(np.int64)
    return total


def compared(places: DataFrame) -> DataFrame:
    """Links (a, b) that join the similar texts of each place; places: node, id, group, part, text."""

    def run(batches: Batches) -> Batches:
        rows = ((*row, shingles(data)) for batch in batches for *row, data in zip(*(batch.column(k).to_pylist() for k in range(4)), byte_rows(batch.column(4)), strict=True))
        for _, place in groupby(rows, itemgetter(0)):
            _, ids, groups, parts, sets = zip(*place, strict=True)
            common, sizes = overlaps(list(sets)), np.array([len(x) for x in sets])
            similar = (common > 0) & (100 * common >= SIMILAR * (sizes[:, None] + sizes[None, :] - common))
            one, other = forest(similar & open_pairs(np.array(groups), np.array(parts)))
            yield pa.RecordBatch.from_arrays([pa.array(np.array(ids, np.int64)[x]) for x in (one, other)], ["a", "b"])

    together = places.select("node", "id", "group", "part", "text").repartition(partitions(places.sparkSession), "node").sortWithinPartitions("node")
    return map_batches(together, run, "a long, b long")


def grouped(ids: DataFrame, links: DataFrame) -> DataFrame:
    """id and group for every id: the smallest that links reach."""
    return ids.join(components(links).toDF("id", "found"), "id", "left").select("id", F.coalesce("found", "id").alias("group"))


def list_links(signed: DataFrame, texts: DataFrame, links: DataFrame) -> DataFrame:
    """Links (a, b) that join all similar sets of which one at least is large; links: those known before."""
    lists, sketches = stored(inverted_lists(signed)), signed.where("size(bits) > 0").select("id", "sketch", "bits")
    pairs = lists.where("before is not null").select(F.col("before").alias("a"), F.col("id").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("id").alias(end), F.col("bits").alias(f"bits_{end}")), end)
    pairs = pairs.where(likely(F.col("bits_a"), F.col("bits_b"))).select(F.xxhash64("a", "b").alias("node"), F.explode(F.array("a", "b")).alias("id"))
    alone = pairs.select("node", "id", F.col("id").alias("group"), F.lit(0).alias("part"))
    first = stored(compared(alone.join(texts, "id")).union(links))

    groups = stored(grouped(signed.select("id"), first))
    several = lambda rows, by: rows.groupBy(by).agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select(by)
    mixed = several(lists.join(groups, "id"), "node")
    met = meetings(stored(lists.join(mixed, "node", "left_semi").select("node", "id", "size")), groups)
    near = stored(node_pairs(met.join(groups, "id").join(sketches, "id").select("node", "sketch", "id", "group", "part"), likely_links))
    families = grouped(signed.select("id"), first.union(near)).withColumnRenamed("group", "node")
    families = stored(families.join(groups, "id"))
    families = families.join(several(families, "node"), "node", "left_semi").select("node", "id", F.count("*").over(Window.partitionBy("node")).alias("size"))
    places = meetings(stored(families), groups).join(groups, "id").join(texts, "id")
    return first.union(compared(places))


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id for each document.

    Two documents are linked if their sets of four-word shingles overlap by 85 % of their union or more; component_id is
    the smallest key that links reach. A text of fewer than four words has one shingle, its whole sequence. A text that
    is null or has no words is linked with nothing. A row without a key has no component. Rows that repeat a key count
    as one document if their texts are equal; different texts under one key are each compared.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signatures(rows, count_shingles(rows.select("text"))))
    sets = stored(signed.where("n > 0 and id is not null").groupBy("same_1", "same_2").agg(F.min("id").alias("id")))
    firsts = stored(signed.join(sets, ["same_1", "same_2", "id"], "left_semi").dropDuplicates(["id", "same_1"]))
    links = list_links(firsts, rows, stored(subset_links(firsts)))
    groups = sets.join(components(links).toDF("id", "found"), "id", "left").select("same_1", "same_2", F.coalesce("found", "id").alias("group"))
    joined = signed.select("id", "n", "same_1", "same_2").join(groups, ["same_1", "same_2"], "left")
    component = F.when(F.col("id").isNotNull(), F.when(F.col("n") > 0, F.col("group")).otherwise(F.col("id")))
    return joined.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"))

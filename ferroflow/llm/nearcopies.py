"""Near copies by a chosen-path similarity join over sets of five-word shingles.

Every text gets minwise tokens: for many hash functions, the smallest hash of its shingles. Two texts agree
on a token as often as their sets overlap. Each of several independent trees sends a text down the branches
named by one or two chosen tokens. Crowded nodes branch again by further tokens. All texts that meet in a last
node are compared by bit sketches, part against part over many tasks where it stays crowded. Pairs that may be
similar enough are confirmed on full sets.

Equal sets are joined beforehand. What counts is which texts hang together, so pairs are confirmed in two
passes: first a few of the likeliest for each text, then every other likely pair whose texts the confirmed links
do not join yet. So a group of thousands of near copies costs a few links per text, and no likely pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferroflow.llm.columns import byte_rows, map_batches, partitions
from ferroflow.llm.graph import components
from ferroflow.llm.storage import stored
from ferroflow.llm.words import LOWER, mix, run_hashes, word_bounds, word_hashes

SHINGLE, SIMILAR = 5, 75
#: Minwise tokens a text has, how many of them also serve to choose branches, and the independent trees.
TOKENS, BRANCHING, TREES = 256, 64, 12
#: Texts that one task compares with each other at a time; a node with more of them is crowded.
LEAF = 1024
#: Sketches tell similarity to about 0.04. Pairs above SURE are taken to be links when choosing what to confirm.
MAYBE, SURE = 0.6, 0.87
FACTORS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def shingles(data: np.ndarray) -> np.ndarray:
    """Distinct hashes of a text's five-word runs, A to Z in lower case; of all its words if there are fewer."""
    starts, ends = word_bounds(data)
    words = word_hashes(LOWER[data], starts, ends)
    return np.unique(run_hashes(words, min(SHINGLE, max(1, len(words)))))


def minwise(found: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each hash function."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    best = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 1024):
        np.minimum(best, np.multiply.outer(FACTORS, low[k : k + 1024]).min(axis=1), out=best)
    return best


def signatures(docs: DataFrame) -> DataFrame:
    """id, n (set size), same_1 and same_2 (digest of the set), tokens, sketch (one bit of every token) for rows (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for data in byte_rows(batch.column(1)):
                found = shingles(data)
                tokens = minwise(found)
                digest = [int(np.bitwise_xor.reduce(mix(found + np.uint64(k)))) if len(found) else 0 for k in (1, 2)]
                rows.append((len(found), *digest, tokens[:BRANCHING].view(np.int32), np.packbits((tokens >> np.uint32(7)) & np.uint32(1)).tobytes()))
            n, first, second, tokens, sketch = zip(*rows, strict=True) if rows else [()] * 5
            signed = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (first, second)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *signed, pa.array(tokens, pa.list_(pa.int32())), pa.array(sketch, pa.binary())], ["id", "n", "same_1", "same_2", "tokens", "sketch"])

    return map_batches(docs, run, "id long, n long, same_1 long, same_2 long, tokens array<int>, sketch binary")


def branches(node: Column) -> Column:
    """Where a text goes from a node: one chosen token, and every third time a second one, so 4/3 on average."""
    pick = lambda k: F.pmod(F.xxhash64(node, F.lit(k)), F.lit(BRANCHING)).cast("int")
    child = lambda c: F.xxhash64(node, c, F.get("tokens", c))
    return F.when(F.pmod(F.xxhash64(node, F.lit("two")), F.lit(3)) == 0, F.array_distinct(F.array(child(pick(1)), child(pick(2))))).otherwise(F.array(child(pick(1))))


def leaves(signed: DataFrame) -> DataFrame:
    """node, id and size for every last node that at least two texts reach.

    Crowded nodes branch until they are small. One that keeps at least half of the node above it is made of
    texts much alike, which more branching would not part, so it stays as it is.
    """
    tokens = signed.select("id", "tokens")
    roots = F.flatten(F.array(*[branches(F.lit(-tree)) for tree in range(1, TREES + 1)]))
    at = tokens.select("id", F.explode(roots).alias("node"), F.lit(None).cast("long").alias("above"))
    found = []
    while True:
        sizes = at.groupBy("node").agg(F.count("*").alias("size"), F.max("above").alias("was")).where("size > 1")
        here = stored(at.join(sizes, "node").select("node", "id", "size", "was"))
        last = (F.col("size") <= LEAF) | F.coalesce(2 * F.col("size") >= F.col("was"), F.lit(False))
        found.append(here.where(last).select("node", "id", "size"))
        crowded = here.where(~last)
        if crowded.isEmpty():
            return reduce(DataFrame.union, found)
        at = crowded.join(tokens, "id").select("id", F.explode(branches(F.col("node"))).alias("node"), F.col("size").alias("above"))


def dealt(nodes: DataFrame) -> DataFrame:
    """The nodes (node, id) with crowded ones dealt into parts that are nodes of their own."""
    part = F.pmod(F.xxhash64("node", "id"), F.ceil(2 * F.col("size") / LEAF))
    return nodes.select(F.when(F.col("size") <= LEAF, F.col("node")).otherwise(F.xxhash64("node", part)).alias("node"), "id")


def meetings(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """node, id and part, so that any two texts of a node that are in different groups meet; groups: id, group.

    A crowded node is dealt into parts, and every two parts meet in a node of their own. A large group has
    parts for itself, which do not meet each other: its texts are joined already.
    """
    crowded = stored(nodes.where(F.col("size") > LEAF).join(groups, "id").select("node", "id", "group"))
    sizes = crowded.groupBy("node", "group").agg(F.count("*").alias("n")).withColumn("large", F.col("n") > LEAF // 2)
    sizes = sizes.withColumn("own", F.when(F.col("large"), F.col("group")).otherwise(0))
    totals = sizes.groupBy("node", "large", "own").agg(F.ceil(2 * F.sum("n") / LEAF).alias("parts"))
    placed = crowded.join(sizes.select("node", "group", "large", "own"), ["node", "group"]).join(totals, ["node", "large", "own"])
    name = lambda k: F.xxhash64("large", "own", k)
    placed = placed.select("node", "id", name(F.pmod(F.xxhash64("node", "id"), F.col("parts"))).alias("part"))
    parts = totals.select("node", "large", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("k")).select("node", "large", "own", name(F.col("k")).alias("part"))
    one, other = parts.alias("one"), parts.alias("other")
    joined = F.col("one.large") & F.col("other.large") & (F.col("one.own") == F.col("other.own"))
    pairs = one.join(other, (F.col("one.node") == F.col("other.node")) & (F.col("one.part") <= F.col("other.part")) & ~joined)
    both = F.array_distinct(F.array("one.part", "other.part"))
    pairs = pairs.select(F.col("one.node").alias("node"), F.xxhash64("one.node", "one.part", "other.part").alias("meeting"), F.explode(both).alias("part"))
    met = placed.join(pairs, ["node", "part"]).select(F.col("meeting").alias("node"), "id", "part")
    return nodes.where(F.col("size") <= LEAF).select("node", "id", F.lit(0).cast("long").alias("part")).union(met)


def likenesses(sketches: np.ndarray) -> np.ndarray:
    """Estimated similarity of all texts of a node with each other, from sketches in rows of bytes; 0 with themselves."""
    bits = sketches.view(np.uint64)
    differ = np.zeros((len(bits), len(bits)), np.uint16)
    for word in bits.T:
        differ += np.bitwise_count(word[:, None] ^ word[None, :])
    likeness = 1 - 2 * differ.astype(np.float32) / TOKENS
    np.fill_diagonal(likeness, 0)
    return likeness


def likely_pairs(ids: np.ndarray, sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one node to confirm first.

    Texts that are surely similar are joined by a tree from the smallest id. Every other likely pair between
    different trees counts, up to each text's three likeliest.
    """
    order = np.argsort(ids, kind="stable")
    ids, likeness = ids[order], likenesses(sketches[order])
    if likeness.max() < MAYBE:
        return ids[:0], ids[:0]
    pairs, tree = [], np.full(len(ids), -1)
    sure = likeness >= SURE
    for root in range(len(ids)):
        if tree[root] < 0:
            tree[root], edge = root, np.array([root])
            while len(edge):
                reached = np.flatnonzero(sure[edge].any(axis=0) & (tree < 0))
                pairs += zip(ids[edge[sure[np.ix_(edge, reached)].argmax(axis=0)]].tolist(), ids[reached].tolist(), strict=True)
                tree[reached], edge = root, reached
    likeness[tree[:, None] == tree[None, :]] = 0
    for k in np.flatnonzero(likeness.max(axis=1) >= MAYBE):
        best = np.argsort(-likeness[k], kind="stable")[:3]
        pairs += [(min(a, b), max(a, b)) for a, b in ((int(ids[k]), int(ids[j])) for j in best if likeness[k, j] >= MAYBE)]
    one, other = np.unique(np.array(pairs, np.int64).reshape(-1, 2), axis=0).T
    return one, other


def open_texts(ids: np.ndarray, sketches: np.ndarray, groups: np.ndarray, parts: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where to compare which texts on full sets: all that are in a likely pair of different groups.

    If there are two parts, only pairs between them count. Few pairs meet each in a place of their own, the same
    from every node; where pairs outnumber texts, all texts meet in one place, so rows do not grow with the pairs.
    """
    if groups.min() == groups.max():
        return ids[:0], ids[:0]
    apart = groups[:, None] != groups[None, :]
    if parts.min() != parts.max():
        apart &= parts[:, None] != parts[None, :]
    one, other = np.nonzero(np.triu((likenesses(sketches) >= MAYBE) & apart))
    texts = np.unique(np.r_[one, other])
    if len(one) > len(texts):
        return nodes[texts], ids[texts]
    low, high = (f(ids[one], ids[other]).view(np.uint64) for f in (np.minimum, np.maximum))
    return np.tile(mix(mix(low) + high).view(np.int64), 2), np.r_[ids[one], ids[other]]


def node_pairs(rows: DataFrame, choose: Callable[..., tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Distinct pairs (a, b) of numbers that ``choose`` finds in each node; rows: node, sketch, and whole numbers that it takes."""
    names = [c for c in rows.columns if c not in ("node", "sketch")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []

        def compare(final: bool) -> Iterator[pa.RecordBatch]:
            nodes, sketches, *others = (np.concatenate(x) for x in zip(*held, strict=True))
            edges = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1], True]).tolist()
            held[:] = [] if final else [[x[edges[-2] :] for x in (nodes, sketches, *others)]]
            found = [choose(others[0][a:b], sketches[a:b], *(x[a:b] for x in others[1:])) for a, b in zip(edges[: -1 if final else -2], edges[1:], strict=False) if b - a > 1]
            for a, b in found:
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            if len(batch):
                sketches = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1)
                held.append([batch.column(0).to_numpy(), sketches, *(batch.column(k).to_numpy() for k in range(2, 2 + len(names)))])
                yield from compare(False)
        if held:
            yield from compare(True)

    together = rows.select("node", "sketch", *names).repartition(partitions(rows.sparkSession), "node").sortWithinPartitions("node")
    return map_batches(together, run, "a long, b long").distinct()


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough; texts: id, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(maxsize=64)(lambda text: shingles(np.frombuffer(text, np.uint8)))
        for batch in batches:
            keep = []
            for one, other in zip(*[(x.tobytes() for x in byte_rows(batch.column(k))) for k in (2, 3)], strict=True):
                one, other = sets(one), sets(other)
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= SIMILAR * (len(one) + len(other) - common) and common > 0)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    first = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = first.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return map_batches(both.select("a", "b", "text_a", "text_b"), run, "a long, b long")


def joining_pairs(ids: np.ndarray, groups: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs whose full shingle sets are similar enough, but for those that groups and earlier pairs join already."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes, groups, found = np.array([len(x) for x in sets]), groups.copy(), []
    starts = np.cumsum(sizes) - sizes
    for k in range(len(ids)):
        has = np.zeros(codes.max() + 1, np.int64)
        has[codes[starts[k] : starts[k] + sizes[k]]] = 1
        common = np.add.reduceat(has[codes], starts)
        for j in np.flatnonzero((100 * common >= SIMILAR * (sizes[k] + sizes - common)) & (groups != groups[k])):
            if groups[j] != groups[k]:
                found.append((int(ids[k]), int(ids[j])))
                groups[groups == groups[j]] = groups[k]
    return found


def compared(places: DataFrame) -> DataFrame:
    """Pairs (a, b) that join the similar texts of each place; places: node, id, group, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((*row, shingles(data)) for batch in batches for *row, data in zip(*(batch.column(k).to_pylist() for k in range(3)), byte_rows(batch.column(3)), strict=True))
        for _, place in groupby(rows, itemgetter(0)):
            _, ids, groups, sets = zip(*[row for row in place if len(row[3])] or [(0, 0, 0, np.zeros(0))], strict=True)
            found = joining_pairs(np.array(ids), np.array(groups), list(sets)) if len(ids) > 1 else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*found, strict=True)], ["a", "b"])

    together = places.select("node", "id", "group", "text").repartition(partitions(places.sparkSession), "node").sortWithinPartitions("node")
    return map_batches(together, run, "a long, b long")


def similar_pairs(signed: DataFrame, texts: DataFrame) -> DataFrame:
    """Confirmed pairs (a, b) that join all similar texts: those of the first pass, and what they leave open."""
    nodes, sketches = stored(leaves(signed)), signed.select("id", "sketch")
    first = stored(node_pairs(dealt(nodes).join(sketches, "id"), likely_pairs))
    links = stored(confirmed(first, texts))
    joined = components(links).select(F.col("key").alias("id"), "component_id")
    grouped = stored(sketches.join(joined, "id", "left").select("id", "sketch", F.coalesce("component_id", "id").alias("group")))
    groups = grouped.select("id", "group").distinct()
    met = meetings(nodes, groups).join(grouped, "id").select("node", "sketch", "id", "group", "part", F.col("node").alias("place"))
    places = stored(node_pairs(met, open_texts).toDF("node", "id"))
    return links.union(compared(places.join(groups, "id").join(texts, "id")))


def group_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each document.

    Two texts are linked if their sets of five-word shingles overlap by 75 % of their union or more; a group is
    all that links reach, named by its smallest key, whose document is kept. A text of fewer than five words
    has one shingle, its whole sequence. A text that is null or has no words is linked with nothing and kept.
    A row without a key is a group of its own without a name. Rows that repeat a key count as one document
    if their texts are equal; different texts under one key are each compared.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signatures(rows))
    sets = stored(signed.where("n > 0 and id is not null").groupBy("same_1", "same_2").agg(F.min("id").alias("id")))
    firsts = signed.join(sets, ["same_1", "same_2", "id"], "left_semi").dropDuplicates(["id", "same_1"])
    links = components(similar_pairs(firsts, rows))
    groups = sets.join(links, F.col("id") == F.col("key"), "left").select("same_1", "same_2", F.coalesce("component_id", "id").alias("component_id"))
    joined = signed.select("id", "n", "same_1", "same_2").join(groups, ["same_1", "same_2"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    component = F.when(F.col("id").isNotNull(), component)
    return joined.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))

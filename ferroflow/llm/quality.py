"""Text quality by how well a model of trusted text predicts a document.

The model is an interpolated n-gram model over bytes with modified Kneser-Ney smoothing. Its counts are Spark tables
that grow with the trusted text and are never gathered. Texts are dealt into blocks; each block asks once for every
n-gram that occurs in it. Spark joins the n-grams asked for with their counts, the totals of their contexts and the next
shorter n-grams, and sends each block the costs of its own. A document is good if its bits per byte lie between two
quantiles of trusted documents of its language and about its length.
A quarter of the trusted documents is not counted: a model predicts texts that it learned from better than new ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ferroflow.llm.columns import Batches, byte_rows, map_batches
from ferroflow.llm.storage import stored

#: Bytes in the longest n-grams.
ORDER = 5
#: About how many bytes of text a block holds, how many are counted at a time, and how many n-grams a worker gathers.
BLOCK, GATHER, MOST_GRAMS = 1 << 26, 1 << 20, 1 << 22
#: Quantiles of trusted documents that bound good ones, and how many uncounted ones a group needs for its own.
LOWEST, HIGHEST, LEAST_GROUP = 0.002, 0.998, 50
#: The class of the longest texts.
LONGEST = 14


def uncounted(key: str) -> Column:
    """Whether a trusted document only serves to set bounds."""
    return F.crc32(F.col(key).cast("string")) % 4 == 0


def codes(data: np.ndarray) -> Iterator[np.ndarray]:
    """Each byte with those before it, in one number, piece by piece; line ends stand before the first."""
    before = ORDER - 1
    for start in range(0, len(data), GATHER):
        piece = data[max(0, start - before) : start + GATHER]
        missing = max(0, before - start)
        padded = np.concatenate([np.full(missing, 10, np.int64), piece.astype(np.int64)])
        found = padded[: len(padded) - before].copy()
        for k in range(1, ORDER):
            found <<= 8
            found |= padded[k : len(padded) - before + k]
        yield found


def tail(size: int) -> Column:
    """The last bytes of an n-gram."""
    return F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1).cast("long"))


def by_block(first: DataFrame, texts: DataFrame, blocks: int) -> DataFrame:
    """Both tables, block after block, the rows of ``first`` before the texts of their block."""
    both = first.withColumn("late", F.lit(False)).unionByName(texts.withColumn("late", F.lit(True)), allowMissingColumns=True)
    return both.repartitionById(blocks, F.col("block")).sortWithinPartitions("block", "late")


def runs(batches: Batches) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """The rows of ``by_block`` in runs of one block and one table."""
    for batch in batches:
        if not len(batch):
            continue
        place = batch["block"].to_numpy() * 2 + batch["late"].to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1).tolist(), len(place)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            yield int(place[start]) // 2, bool(place[start] % 2), batch.slice(start, end - start)


def count_grams(trusted: DataFrame, texts: DataFrame, blocks: int) -> DataFrame:
    """block, gram and n: the n-grams of each block's texts, and how often its trusted texts hold them.

    trusted: block, key. texts: block, key, text. An n-gram may have several rows in a block.
    """

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        grams, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        return grams, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)

    def run(batches: Batches) -> Batches:
        current, keys = None, set()
        waiting: dict[bool, list[np.ndarray]] = {False: [], True: []}
        parts: list[tuple[np.ndarray, np.ndarray]] = []

        def squeeze() -> None:
            for known, pieces in waiting.items():
                if pieces:
                    grams, counts = np.unique(np.concatenate(pieces), return_counts=True)
                    parts.append((grams, counts * known))
                    pieces.clear()

        def flush() -> Batches:
            squeeze()
            if parts:
                grams, counts = merged(parts)
                parts.clear()
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), current, np.int32)), pa.array(grams), pa.array(counts)], ["block", "gram", "n"])

        for block, late, rows in runs(batches):
            if block != current:
                yield from flush()
                current, keys = block, set()
            if not late:
                keys.update(rows["key"].to_pylist())
                continue
            for key, data in zip(rows["key"].to_pylist(), byte_rows(rows["text"]), strict=True):
                for grams in codes(data):
                    waiting[key in keys].append(grams)
                    if sum(map(len, waiting[False])) + sum(map(len, waiting[True])) >= GATHER:
                        squeeze()
                        if sum(len(g) for g, _ in parts) >= MOST_GRAMS:
                            parts[:] = [merged(parts)]
                            if len(parts[0][0]) >= MOST_GRAMS // 2:
                                yield from flush()
        yield from flush()

    return map_batches(by_block(trusted, texts.select("block", "key", "text"), blocks), run, "block int, gram long, n long")


def discounts(counts: DataFrame) -> list[float]:
    """What is taken from n-grams seen once, twice, and more often."""
    few = counts.agg(*[F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, x) for x in few)
    scale = n1 / (n1 + 2 * n2)
    return [min(k, max(0.1, k - (k + 1) * scale * b / a)) for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]


def price(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """gram and p, the probability of its last byte after the others, for each distinct n-gram asked for.

    asked: gram. counts: gram, n, the n-grams of trusted text. Shorter n-grams count the different bytes before them.
    """
    levels = [stored(counts)]
    for size in range(ORDER - 1, 0, -1):
        levels.insert(0, stored(levels[0].groupBy(tail(size).alias("gram")).agg(F.count("*").alias("n"))))
    shorter = None
    for size, level in enumerate(levels, 1):
        once, twice, often = discounts(level)
        taken = F.when(F.col("n") == 1, once).when(F.col("n") == 2, twice).otherwise(often)
        context = F.shiftright("gram", 8).alias("context")
        totals = level.groupBy(context).agg(F.sum("n").alias("total"), F.sum(taken).alias("freed"))
        rows = asked.select(tail(size).alias("gram")).distinct().join(level, "gram", "left")
        rows = rows.select("gram", context, tail(size - 1).alias("rest"), (F.col("n") - taken).alias("own")).join(totals, "context", "left")
        rows = rows.withColumn("lower", F.lit(1 / 256)) if shorter is None else rows.join(shorter, "rest")
        p = F.coalesce(F.col("own") / F.col("total"), F.lit(0.0)) + F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0)) * F.col("lower")
        priced = rows.select("gram", p.alias("p"))
        shorter = priced.select(F.col("gram").alias("rest"), F.col("p").alias("lower"))
    return priced


def add_bits(costs: DataFrame, texts: DataFrame, blocks: int, whole: bool) -> DataFrame:
    """row, text (if ``whole``), n_bytes, and bits: the mean cost of a byte, null for an empty or null text.

    costs: block, gram, bits. texts: block, text, row.
    """
    rows = by_block(costs, texts.select("block", "text", "row"), blocks)

    def run(batches: Batches) -> Batches:
        current, waiting, grams, bits = None, [], np.zeros(0, np.int64), np.zeros(0)
        for block, late, part in runs(batches):
            if block != current:
                current, waiting = block, []
            if not late:
                waiting.append((part["gram"].to_numpy(), part["bits"].to_numpy()))
                continue
            if waiting:
                grams, bits = (np.concatenate(column) for column in zip(*waiting, strict=True))
                order = np.argsort(grams)
                grams, bits, waiting = grams[order], bits[order], []
            sizes, means = [], []
            for data in byte_rows(part["text"]):
                total = sum(float(bits[np.searchsorted(grams, piece)].sum(dtype=np.float64)) for piece in codes(data))
                sizes.append(len(data))
                means.append(total / len(data) if len(data) else None)
            kept = ["row", "text"] if whole else ["row"]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], pa.array(sizes, pa.int64()), pa.array(means, pa.float64())], [*kept, "n_bytes", "bits"])

    kind = rows.schema["row"].dataType.simpleString()
    return map_batches(rows, run, f"row {kind}, {'text string, ' if whole else ''}n_bytes long, bits double")


def score(docs: DataFrame, trusted: DataFrame, key: str, text: str, *keep: str, whole: bool = False) -> DataFrame:
    """row (a struct of the columns ``keep``), text (if ``whole``), n_bytes and bits of every row of docs.

    trusted: the keys of trusted documents, in one column. Rows without a key are scored, never trusted.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    blocks = size // BLOCK + docs.sparkSession.sparkContext.defaultParallelism
    name = F.col(f"`{key}`").cast("string")
    dealt = lambda value: F.pmod(F.xxhash64(value), F.lit(blocks)).cast("int").alias("block")
    texts = docs.select(dealt(F.coalesce(name, F.col(f"`{text}`"))), name.alias("key"), F.col(f"`{text}`").alias("text"), F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"))
    sure = trusted.toDF("key").select(F.col("key").cast("string")).where(~uncounted("key"))
    asked = stored(count_grams(sure.select(dealt(F.col("key")), "key"), texts, blocks))
    priced = price(asked, asked.where("n > 0").groupBy("gram").agg(F.sum("n").alias("n")))
    costs = asked.select("block", "gram").join(priced, "gram").select("block", "gram", (-F.log2("p")).cast("float").alias("bits"))
    return add_bits(costs, texts, blocks, whole)


def grade(size: str) -> Column:
    """The length class of a text by its bytes: the power of two below, up to 2**14."""
    return F.least(F.length(F.bin(F.greatest(F.col(size), F.lit(1)))) - 1, F.lit(LONGEST))


def learn_bounds(known: DataFrame) -> dict[tuple[str | None, int], tuple[float, float]]:
    """The least and most bits per byte of good texts for each language and length class, from trusted ones (key, lang, grade, bits).

    A class with few texts has the bounds of the next shorter class of its language that has enough, or else of its
    language over all lengths, however few there are: shorter texts vary more. The fewer there are, the wider the
    bounds. The language None stands for texts of no or an unknown language; its bounds are those of all languages.
    """
    new = F.when(uncounted("key"), F.col("bits"))
    low, high, any_high = F.percentile_approx("bits", LOWEST, 10000), F.percentile_approx(new, HIGHEST, 10000), F.percentile_approx("bits", HIGHEST, 10000)
    # One row for each language and length class at most.
    rows = known.cube("lang", "grade").agg(low.alias("low"), F.coalesce(high, any_high).alias("high"), F.count(new).alias("n"), F.grouping_id().alias("over")).collect()

    def widened(row: Row) -> tuple[float, float]:
        slack = 0.25 * (row.high - row.low) + 1 / max(1, row.n)
        return row.low - slack, row.high + slack

    # grouping_id: 0 a language and class, 1 a language, 2 a class, 3 all texts.
    own, tongues, wide, every = ({(row.lang, row.grade): row for row in rows if row.over == k} for k in range(4))
    if not own:
        return {}
    found = {}
    for lang in {None, *(lang for lang, _ in tongues)}:
        last = tongues[lang, None] if lang else every[None, None]
        for k in range(LONGEST + 1):
            row = own.get((lang, k)) if lang else wide.get((None, k))
            last = row if row and row.n >= LEAST_GROUP else last
            found[lang, k] = widened(last)
    return found


def with_bounds(scored: DataFrame, trusted: DataFrame, key: str, language: str) -> DataFrame:
    """Scored rows with low and high, the bounds of bits for each, and good: whether its text lies between them."""
    rows = scored.withColumn("grade", grade("n_bytes"))
    known = rows.where("bits is not null").select(F.col(f"row.`{key}`").alias("key"), F.col(f"row.`{language}`").alias("lang"), "grade", "bits")
    bounds = learn_bounds(known.join(trusted.toDF("key"), "key", "left_semi"))
    languages = sorted({lang for lang, _ in bounds if lang})
    limits = scored.sparkSession.createDataFrame([(lang or "", step, *ends) for (lang, step), ends in bounds.items()], "known string, grade int, low double, high double")
    lang = F.col(f"row.`{language}`")
    # One row for each language and length class, so the bounds can go to every worker.
    found = rows.withColumn("known", F.when(lang.isin(languages), lang).otherwise("") if languages else F.lit("")).join(F.broadcast(limits), ["known", "grade"], "left")
    return found.withColumn("good", F.col("bits").isNotNull() & F.coalesce(F.col("bits").between(F.col("low"), F.col("high")), F.lit(True)))


def trusted_keys(labels: DataFrame) -> DataFrame:
    """The documents of quality 1 that are not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """doc_id, perplexity (per byte), lowest, highest (the bounds for this document) and good for each document.

    labels: doc_id, quality and toxic; documents of quality 1 that are not toxic are trusted. Without trusted documents
    every text is good. A null or empty text is never good. Rows that repeat a key are judged one by one.
    """
    trusted = trusted_keys(labels)
    judged = with_bounds(stored(score(docs, trusted, key, text, key, language)), trusted, key, language)
    return judged.select(F.col(f"row.`{key}`").alias("doc_id"), F.pow(2.0, "bits").alias("perplexity"), F.pow(2.0, "low").alias("lowest"), F.pow(2.0, "high").alias("highest"), "good")


def good_rows(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """The rows of docs, all columns unchanged, whose text is good by the rules of ``judge``.

    Rows carry all their columns while they are scored, so nothing is joined back by key.
    """
    trusted = trusted_keys(labels)
    others = [c for c in docs.columns if c != text]
    judged = with_bounds(stored(score(docs, trusted, key, text, *others, whole=True)), trusted, key, language)
    return judged.where("good").select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in docs.columns])

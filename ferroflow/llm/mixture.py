"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected the same number of times. Walking through a source in a fixed
order, the expected copies are added up from one random offset for each source, and a document is taken once for each whole
number that the sum passes. So a source's total is met to within one document, and documents in order of
size make the words taken come near the target too. Sums are whole numbers of 2**-20 copies: exact, and the
same in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNIT = 1 << 20
BLOCKS = 256


def word_count(text: str | Column) -> Column:
    """Words of a text, separated by space, tab, line feed, vertical tab, form feed or carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sources: DataFrame, weights: Sequence[int] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add ``target`` to a table of (source, source_size).

    Sources in code-point order, null last, have the weights in turn and share the sum of all sizes by them.
    A target stops at ``most`` times its source's size and the others share the rest by weight. With the
    sources in order of size over weight, the capped ones come first, so one pass of running sums finds the
    common level of the others.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(order) - 1) % len(weights) + 1)
    weighed = sources.withColumn("weight", turn.cast("long"))
    fill = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    everything, before = Window.partitionBy(), fill.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    levels = weighed.withColumn("level", F.when(most * F.col("source_size") >= level * F.col("weight"), level))
    common = F.first("level", ignorenulls=True).over(fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least(F.lit(float(most)) * F.col("source_size"), F.coalesce(common, F.lit(0.0)) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def with_copies(docs: DataFrame, source: str = "source", size: str | Column = "size", key: str = "doc_id", weights: Sequence[int] = (5, 2, 1), most: int = 3, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    docs: any columns. Returns kept_row (a struct of all of them), size, source_size, target and copies.
    seed: together with the source's name it gives the source's random offset, so reruns agree. A source without any words has target 0 and is not taken. Rows that
    repeat a key are documents of their own. A source's documents are numbered in blocks by size and key, so
    that a source of any share is spread over many tasks.
    """
    size = F.col(size) if isinstance(size, str) else size
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(kept.alias("kept_row"), F.col(source).alias("source"), size.alias("size"), F.col(key).alias("key"))
    grade = F.floor(4 * F.log2(F.greatest("size", F.lit(1)))).cast("int")
    rows = rows.withColumns({"grade": grade, "block": F.pmod(F.xxhash64("key"), F.lit(BLOCKS)).cast("int")})
    blocks = rows.groupBy("source", "grade", "block").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    goals = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    earlier = Window.partitionBy("source").orderBy("grade", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    starts = starts.alias("s").join(goals.alias("g"), F.col("s.source").eqNullSafe(F.col("g.source")))
    starts = starts.select("s.source", "grade", "block", "before", "source_size", "target").alias("s")
    same = F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.grade") == F.col("s.grade")) & (F.col("r.block") == F.col("s.block"))
    placed = rows.alias("r").join(starts, same).select("r.*", "before", "source_size", "target")
    place = F.col("before") + F.row_number().over(Window.partitionBy("source", "grade", "block").orderBy("size", "key"))
    each = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(UNIT))
    passed = [F.shiftright(each * n + offset, 20) for n in (place, place - 1)]
    return placed.select("kept_row", "size", "source_size", "target", (passed[0] - passed[1]).cast("int").alias("copies"))

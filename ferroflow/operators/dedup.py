"""Reduce at-least-once deliveries and re-entered logs to one row per key.

Copies of a sheet row reduce to the earliest delivered one with a ``row_number`` window that Spark
limits per partition before the shuffle; logs reduce with ``max`` over structs. No group is ever
collected into a list, so a hot key never has to fit in one task's memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferroflow.operators.marks import key_marks, with_mark

SHEET_KEY = ("workbook_id", "row_no")


def first_copies(
    df: DataFrame,
    keys: Sequence[str] = SHEET_KEY,
    time_col: str = "loaded_at",
    keep_time: bool = False,
) -> DataFrame:
    """The earliest delivered copy of each key; later copies, whatever they hold, are ignored.

    A ``row_number() == 1`` window, which Spark plans with a per-partition group limit before the
    shuffle. Rows delivered at the same time are copies of each other, so any of them will do.
    Apply label filters after this, on the copy that counts.
    """
    order = Window.partitionBy(*keys).orderBy(F.col(time_col).asc())
    out = df.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") == 1).drop("_copy")
    return out if keep_time else out.drop(time_col)


def first_copies_in_place(
    df: DataFrame, group: Column, keys: Sequence[str] = SHEET_KEY, time_col: str = "loaded_at"
) -> DataFrame:
    """:func:`first_copies` for wide rows of which few are repeated: only keys are shuffled, and rows that may have copies.

    ``df`` is read three times, so it should come from files. Rows that may have copies are dealt out by ``group``,
    a column computed from the keys; all others stay in the tasks that read them.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    rows = with_mark(df, key_marks(repeated, keys), keys, "_repeated")
    single = rows.where(~F.col("_repeated")).drop("_repeated", time_col)
    others = rows.where("_repeated").drop("_repeated").withColumn("_group", group).repartition("_group")
    return single.unionByName(first_copies(others, ["_group", *keys], time_col).drop("_group"))


def collapse_copies(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    first_col: str = "first_loaded_at",
    count_col: str = "copies",
) -> DataFrame:
    """One row per key: the earliest copy, its delivery time and the number of delivered copies."""
    group = Window.partitionBy(*keys)
    counted = df.withColumn(count_col, F.count(F.lit(1)).over(group))
    return first_copies(counted, keys, time_col, keep_time=True).withColumnRenamed(time_col, first_col)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Keep, per key, the row that is greatest under ``order`` (compared left to right).

    Implemented as ``max`` over a struct, a partial aggregate that needs no sort and holds one row
    per key and task. NULL keys group together. ``extra`` adds aggregate columns per key.
    """
    cols = [c for c in df.columns if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(f"`{c}`") for c in cols])
    aggs = [F.max(ordered).alias("_best")]
    for name, agg in (extra or {}).items():
        aggs.append(agg.alias(name))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col("_best").getField(c).alias(c) for c in cols], *(extra or {}).keys())

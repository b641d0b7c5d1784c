"""Joins and unions that combine forecast tiers, shares and lookups."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def merge_by_priority(
    tiers: Sequence[DataFrame], keys: Sequence[str], arrange: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Per key, every row of the first tier that holds the key; rows of later tiers are dropped.

    Repeated rows inside a tier all stay, and rows with a NULL key part match nothing, so they are
    always kept. One pass: the tiers are unioned with their rank and a single window per key keeps
    the best rank, so each tier's lineage is computed once and shuffled once. A key's group holds
    only the rows of one key (for forecasts, one workbook, country and year). ``arrange`` may deal the rows out to
    tasks by some of the keys; they then stay there.
    """
    if not tiers:
        raise ValueError("no tiers to merge")
    ranked = [t.withColumn("_tier", F.lit(i)) for i, t in enumerate(tiers)]
    union = ranked[0]
    for t in ranked[1:]:
        union = union.unionByName(t)
    union = arrange(union) if arrange else union
    has_null = F.lit(False)
    for k in keys:
        has_null = has_null | F.col(k).isNull()
    best = F.min("_tier").over(Window.partitionBy(*keys))
    return union.withColumn("_best", best).where(has_null | (F.col("_tier") == F.col("_best"))).drop("_tier", "_best")


def lookup_table(spark: SparkSession, groups: dict, key: str, label: str) -> DataFrame:
    """A small dimension built from literal lists: one row per member with its group label."""
    rows = [(member, group) for group, members in groups.items() for member in members]
    return spark.createDataFrame(rows, f"`{key}` string, `{label}` string")


def map_to_group(df: DataFrame, lookup: DataFrame, key: str, label: str, default: str) -> DataFrame:
    """Attach a group label by exact key match, ``default`` when the key is not listed.

    The lookup is a fixed literal list, so broadcasting it is safe at any data size.
    """
    joined = df.join(F.broadcast(lookup.withColumnRenamed(label, "_label")), key, "left")
    return joined.withColumn(label, F.coalesce(F.col("_label"), F.lit(default))).drop("_label")


def join_with_default(df: DataFrame, other: DataFrame, keys: Sequence[str], defaults: dict, group: Column | None = None) -> DataFrame:
    """Left equi-join that fills the joined columns with ``defaults`` where nothing matched (``group``: see :func:`join_within`)."""
    joined = join_within(df, other, keys, group, "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def by_workbook(df: DataFrame) -> DataFrame:
    """Deal rows out by ranges of workbooks. Groups and windows within workbooks then need no further shuffle, nor does storing by block."""
    return df.repartitionByRange("workbook_id")


def join_within(left: DataFrame, right: DataFrame, keys: Sequence[str], group: Column | None, how: str) -> DataFrame:
    """Equi-join on ``keys``; with ``group``, a column computed from them, both sides are dealt out by that alone.

    The joined rows of a group then lie together, as they are stored.
    """
    if group is None:
        return left.join(right, list(keys), how)
    left, right = (df.withColumn("_group", group).repartition("_group") for df in (left, right))
    return left.join(right, ["_group", *keys], how).drop("_group")


def ordered(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ascending presentation order with NULLs last; use only on final, small outputs."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])

"""Connected components of links between keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferroflow.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """key, component_id (the smallest key reachable) for every key in links (a, b); links without both ends are passed over.

    Each round hangs the larger neighbours of a key on its smallest neighbour, then the smaller ones too.
    Links turn into stars around the smallest key in few rounds. Every round is stored, so a lost executor
    costs no earlier round.
    """
    def hang(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.union(edges.select("b", "a")) if larger else edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = both.join(least, "a")
        hung = moved.where("b > a").select("b", "least") if larger else moved.select("b", "least").union(least)
        return hung.toDF("a", "b").where("a != b").distinct()

    edges, before = stored(links.select("a", "b").where("a != b").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, edges = state, stored(hang(hang(edges, True), False))
    return edges.select(F.col("a").alias("key"), F.col("b").alias("component_id")).union(edges.select("b", "b").distinct())

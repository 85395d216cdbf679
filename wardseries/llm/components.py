"""Connected components of a link table, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardseries.llm.storage import settle


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node around it (one star operation)."""
    smallest = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    linked = edges.join(smallest, "u")
    moved = linked.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    if not larger_only:
        moved = linked.select(F.col("v").alias("u"), F.col("low").alias("v")).union(
            smallest.select("u", F.col("low").alias("v")))
    return moved.where("u != v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each linked node can reach.

    ``links`` has bigint columns ``u`` and ``v``; direction, repeats and self
    links don't matter. Returns ``node`` and ``component``, a row for each node
    with a link to another one; no links give an empty table. Alternating star
    operations shrink every component to a star around its smallest node in a
    few passes; each is a grouped minimum and a join, so a hub with very many
    links is pre-aggregated and its join can be split.
    """
    edges = settle(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .where("u != v").distinct(), "links")
    digest = (F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = edges.agg(*digest).first()
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = settle(_towards_smallest(_towards_smallest(both, True), False), "links")
        after = edges.agg(*digest).first()
        if after == before:
            break
        before = after
    hubs = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(hubs)

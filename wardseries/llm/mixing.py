"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, served in proportion
to its target: a document's virtual finish time is the words its source has sent
up to and including it, divided by the source's target. All copies, sorted by
finish time, are taken until the budget is spent, so any leading part of the mix
is balanced too. Running totals are built from sums over small buckets, so
neither a source that holds most of the corpus nor the global order ever lies in
one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.llm.storage import read_table, settle

BUCKET_ROWS = 2_000
WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give the sources, sorted by code point with null last, the listed weights in turn."""
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.element_at(listed, (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, budget_share: float, most_copies: float) -> DataFrame:
    """Share ``budget_share`` of all words among sources by weight, none above ``most_copies`` times its size.

    What a full source can't take goes to the others by weight. Sources fill up in
    order of limit / weight, so one pass of running sums finds those that do. The
    windows see one row a source.
    """
    by_filling = Window.orderBy("_ratio", F.asc_nulls_last("source"))
    earlier, onwards = by_filling.rowsBetween(Window.unboundedPreceding, -1), by_filling.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    level = (F.col("_budget") - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (sources.withColumn("_limit", F.col("source_size") * F.lit(float(most_copies)))
            .withColumn("_ratio", F.col("_limit") / F.col("weight"))
            .withColumn("_budget", F.sum("source_size").over(everywhere) * F.lit(float(budget_share)))
            .withColumn("_level", level)
            .withColumn("_full", F.col("_ratio") <= F.col("_level"))
            .withColumn("_common", F.min(F.when(~F.col("_full"), F.struct("_ratio", "_level"))).over(everywhere)["_level"])
            .withColumn("target", F.when(F.col("_full"), F.col("_limit")).otherwise(F.col("_common") * F.col("weight")))
            .drop("_limit", "_ratio", "_budget", "_level", "_full", "_common"))


def _sent_before(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``sent``: the running total of ``size`` within ``groups`` up to each row, ``bucket`` by ``bucket``."""
    sums = rows.groupBy(*groups, "bucket").agg(F.sum("size").alias("_sum"))
    earlier = Window.partitionBy(*groups).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0))).drop("_sum")
    inside = Window.partitionBy(*groups, "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(sums, [*groups, "bucket"])
            .withColumn("sent", F.col("_before") + F.sum("size").over(inside)).drop("_before"))


def fair_mix(documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget_share: float = 1.5,
             most_copies: int = 2, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``documents`` needs ``doc_id`` (unique), ``text`` and ``source``; a null source is
    a source of its own. Returns ``doc_id``, ``size`` (words; null text 0), ``source_size``,
    ``target``, ``taken`` (``copies * size``), ``source`` and ``copies`` (0 to ``most_copies``). The order within a source depends on ``seed`` and doc_id
    alone, so reruns agree. Documents without words have size 0 and are taken once.
    """
    sizes = settle(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                                    .cast("bigint").alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    sources = source_targets(repeating_weights(sources, weights), budget_share, most_copies)
    sources = settle(sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))), "sources")
    spent, rows = sources.agg(F.sum("target"), F.sum("source_rows")).first()

    place = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40))
    queued = (sizes.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
              .drop("_source").withColumn("place", place)
              .withColumn("bucket", F.floor(F.col("place") * F.ceil(F.col("source_rows") / BUCKET_ROWS) / (1 << 40))))
    queued = _sent_before(queued, ["source_no"], ["place", "doc_id"])
    slices = math.ceil((rows or 0) * most_copies / BUCKET_ROWS) or 1
    copies = (queued.where("size > 0").select(
        "doc_id", "size", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))).alias("copy"), "sent", "source_size", "target")
        .withColumn("finish", (F.col("sent") + F.col("copy") * F.col("source_size")) / F.col("target"))
        # Copies far beyond their source's target are spread by logarithm, which keeps buckets even and few.
        .withColumn("bucket", F.floor(F.when(F.col("finish") <= 1, F.col("finish")).otherwise(1 + F.log("finish")) * slices)))
    taken = (_sent_before(copies.select("doc_id", "size", "copy", "finish", "bucket", F.lit(0).alias("all")), ["all"],
                          ["finish", "doc_id", "copy"])
             .where(F.col("sent") - F.col("size") / 2 <= F.lit(spent)).groupBy("doc_id").agg(F.count("*").alias("copies")))
    once = F.when(F.col("size") > 0, 0).otherwise(1)
    return (queued.join(taken, "doc_id", "left").withColumn("copies", F.coalesce("copies", once).cast("int"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` mixed to 150 percent of their words, sources weighing 3, 1, 2 in turn."""
    return fair_mix(read_table(spark, folder, "documents"))

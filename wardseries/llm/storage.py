"""Tables read by the jobs, intermediate tables, and splitting of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.session import fresh_location


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settle(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    The copy lies on storage that all executors share, so later stages prune its
    columns and survive the loss of any executor.
    """
    place = fresh_location(df.sparkSession, label)
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)


def meeting_blocks(members: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """Split groups so that every two members of a group meet in exactly one block.

    A group of up to ``size`` members is one block. A larger one is cut into
    chunks, and each pair of chunks is a block, so no task holds more than about
    two chunks however large the group is. Adds ``block_a``, ``block_b`` and
    ``chunk``; two members of the same chunk count as met only in the block
    where ``block_a = block_b``.
    """
    chunks = members.groupBy(group).agg(F.ceil(F.count("*") / size).cast("int").alias("_chunks"))
    return (members.join(chunks, group)
            .withColumn("chunk", F.pmod(F.xxhash64(F.lit("chunk"), F.col(member)), F.col("_chunks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)))
            .withColumn("block_a", F.least("chunk", "_other"))
            .withColumn("block_b", F.greatest("chunk", "_other"))
            .drop("_other", "_chunks"))


def facing_blocks(left: DataFrame, right: DataFrame, keys: list[str], member: str, size: int) -> DataFrame:
    """Bring every row of ``left`` together with every row of ``right`` that has the same ``keys``, once.

    Both sides of a large group are cut into chunks of about ``size`` rows, and each
    pair of chunks is a block (``keys``, ``block_a``, ``block_b``) of the result,
    which holds the rows of both sides, told apart by ``is_left``. Groups that only
    one side has are left out.
    """
    def chunks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    grid = chunks(left, "_a").join(chunks(right, "_b"), keys)

    def dealt(rows: DataFrame, own: str, other: str, own_block: str, other_block: str, is_left: bool) -> DataFrame:
        return (rows.join(grid, keys)
                .withColumn(own_block, F.pmod(F.xxhash64(F.lit(own), F.col(member)), F.col(own)).cast("int"))
                .withColumn(other_block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                .withColumn("is_left", F.lit(is_left)).drop("_a", "_b"))

    return dealt(left, "_a", "_b", "block_a", "block_b", True).unionByName(
        dealt(right, "_b", "_a", "block_b", "block_a", False))

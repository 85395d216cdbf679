"""Session-derived locations for intermediate data.

Intermediate tables and checkpoints go under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage), never a machine-local temporary
folder. Each run takes a fresh sub-folder, so nothing earlier is overwritten.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK = 100_000
#: Into up to so many partitions Spark writes rows as they are read (spark.shuffle.sort.bypassMergeThreshold).
UNHELD_PARTITIONS = 200
#: How many rows a task may hold while it shuffles them into more partitions; of readings about half a gigabyte.
ROWS_HELD = 5_000_000


def tasks_for(*tables: DataFrame) -> int:
    """Into how many partitions to shuffle the rows of ``tables``, so that a task's share doesn't grow with them.

    Spark merges shuffled partitions by their compressed bytes, and readings compress so
    well that a task would get many millions. It keeps a number that is asked for. The
    rows of stored tables are counted from their metadata.
    """
    rows = sum(df.count() for df in tables)
    return max(tables[0].sparkSession.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def ready_to_shuffle(stored: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The rows of the table ``stored``, which are to be shuffled into ``tasks`` partitions.

    With more than ``UNHELD_PARTITIONS`` a task holds all rows that it reads before it writes
    any. Readings compress so well that one task may read tens of millions. Such a
    table is first shuffled by ``keys`` into fewer partitions, for which no rows are held.
    Compute a column between the two shuffles, or Spark leaves out the first.
    """
    if tasks <= UNHELD_PARTITIONS:
        return stored
    most = stored.groupBy(F.spark_partition_id().alias("_task")).count().agg(F.max("count")).first()[0] or 0
    return stored.repartition(UNHELD_PARTITIONS, *keys) if most > ROWS_HELD else stored


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint folder for this run's intermediate data."""
    return f"{checkpoint_root(spark)}/wardseries/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and continue from the written copy.

    For plans that read one intermediate result twice, such as numbering rows
    and counting them per chunk, or testing entities and then exporting their
    rows. Without it Spark recomputes the whole lineage (every source grid and
    the merge) for each read, because pruned branches never share an exchange.
    Each reader takes only the columns it needs, and a lost executor's work is
    read again instead of recomputed. Copies stay until the checkpoint folder is
    cleared, so that results that are read later stay valid.
    """
    place = fresh_location(df.sparkSession, "rows")
    df.write.parquet(place)
    return df.sparkSession.read.schema(df.schema).parquet(place)

"""Writers for series tables.

Series are range-partitioned on (entity, time) and sorted within files, so
Parquet row-group statistics let a reader fetch one entity by a pushed-down
filter without a directory per entity, and a long entity spans several files
instead of one. The write mode is explicit; the default refuses to append to an
existing table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardseries.operators.entities import sample_entities
from wardseries.specs import RosterSpec


WRITE_MODES = ("errorifexists", "append", "ignore")
#: About how many rows one task sorts and writes, for tables whose number of files is given.
ROWS_PER_FILE = 500_000


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "zstd",
                partition_by: tuple[str, ...] = ()) -> None:
    """Write any DataFrame as Parquet.

    ``mode`` is one of errorifexists (the default), append or ignore; writers
    never remove existing files, so overwrite is refused.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"write mode must be one of {WRITE_MODES}")
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def clustered(df: DataFrame, entity: str, time: str, files: int | None = None) -> DataFrame:
    """Range-partition by (entity, time), into ``files`` partitions if given, and sort each on the same keys."""
    keys = (entity, time) if files is None else (files, entity, time)
    return df.repartitionByRange(*keys).sortWithinPartitions(entity, time)


def write_series(df: DataFrame, path: str, entity: str = "PatientID", time: str = "DateTime",
                 mode: str = "errorifexists", compression: str = "zstd", files: int | None = None) -> None:
    """Write a series table clustered by entity and time, as about ``files`` files if given.

    A result with no rows is still written, with its full column set.
    """
    write_table(clustered(df, entity, time, files), path, mode, compression)


def write_with_sample(df: DataFrame, path: str, sample_path: str, roster: DataFrame, stride: int,
                      entity: str = "PatientID", time: str = "DateTime", mode: str = "errorifexists",
                      roster_spec: RosterSpec = RosterSpec(), clustered_rows: bool = False) -> DataFrame:
    """Write a result and its every-``stride``-th-entity sample from the same computed rows.

    The sample is cut from the table just written, so the result is computed
    once and the sample has the table's order. ``clustered_rows`` says that ``df`` comes
    clustered by entity and time. Returns the written table as read back.
    """
    write_table(df if clustered_rows else clustered(df, entity, time), path, mode)
    written = df.sparkSession.read.parquet(path)
    write_table(sample_entities(written, roster, stride, entity, roster_spec), sample_path, mode)
    return written

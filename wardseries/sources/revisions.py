"""Series tables that update jobs add to: the rows an entity got last are its current ones.

Such a table is ordinary Parquet, partitioned by ``Revision``. An update appends the
complete rows of the entities it recomputed and leaves all other files alone, so its
cost follows the entities that changed. After the rows it writes one row for each of
these entities without a time, which says that the entity's rows of this revision are
complete. Readers look up each entity's last such row. An update that stops before
these rows are written therefore changes nothing that readers see, and can be run again.
An entity that an update lists without rows is no longer in the table.

One job at a time may write to a table.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.operators.entities import beside_series
from wardseries.session import materialize
from wardseries.sources.sinks import ROWS_PER_FILE, write_series, write_table

REVISION = "Revision"


def last_revision(spark: SparkSession, path: str) -> int:
    """The number of the table's last revision, finished or not; 0 where there is no table yet."""
    try:
        table = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return table.agg(F.max(REVISION)).first()[0] or 1


def add_revision(rows: DataFrame, path: str, entities: DataFrame, entity: str, time: str, clustered_rows: bool = False) -> None:
    """Make ``rows`` the complete rows of every entity in ``entities``; creates the table if it is missing.

    ``rows`` holds no other entities and no missing times. Both may be empty; a table
    created without rows has its columns all the same. ``entities`` is read after
    ``rows`` is written, so it must not depend on what the table holds at that time.
    ``clustered_rows`` says that ``rows`` come clustered by entity and time. They are then
    written as they come, while others are shuffled in full width.
    """
    spark = rows.sparkSession
    folder = f"{path}/{REVISION}={last_revision(spark, path) + 1}"
    if clustered_rows:
        write_table(rows, folder)
    else:
        # Clustering reads its input twice, and grids compress so well that only a count of rows bounds what a task sorts.
        rows = materialize(rows)
        write_series(rows, folder, entity, time, files=math.ceil(rows.count() / ROWS_PER_FILE) or 1)
    listed = entities.select(F.col(entities.columns[0]).alias(entity)).distinct()
    complete = listed.select(*[F.col(entity) if f.name == entity else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in rows.schema.fields])
    write_table(complete, folder, mode="append")


def read_current(spark: SparkSession, path: str, entity: str, time: str) -> DataFrame:
    """The current rows of all entities. What marks a complete revision is found by a filter pushed into the scan."""
    table = spark.read.parquet(path)
    last = table.where(F.col(time).isNull()).groupBy(entity).agg(F.max(REVISION).alias(REVISION))
    return table.where(F.col(time).isNotNull()).join(beside_series(last), on=[entity, REVISION], how="left_semi").drop(REVISION)

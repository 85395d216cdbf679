"""Readers: roster, long observation tables, wide series and keyed lookups."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.functions.columns import nan_to_null
from wardseries.sources import schemas


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, schema: dict[str, str],
               optional: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet table and conform it to a declared schema.

    Only the declared columns are read. Every declared column must exist unless
    it is listed in ``optional`` (then it reads as NULL); a stored type that
    differs from the declared one is cast. Raises ``ValueError`` naming the
    missing columns.
    """
    stored = spark.read.parquet(path)
    stored_types = {f.name: f.dataType for f in stored.schema.fields}
    missing = [c for c in schema if c not in stored_types and c not in optional]
    if missing:
        raise ValueError(f"{path}: missing required column(s) {missing}")
    cols = []
    for name, sql_type in schema.items():
        if name not in stored_types:
            cols.append(F.lit(None).cast(sql_type).alias(name))
        elif stored_types[name].simpleString() == sql_type:
            cols.append(F.col(name))
        else:
            cols.append(F.col(name).cast(sql_type).alias(name))
    return stored.select(*cols)


def read_roster(spark: SparkSession, root: str, name: str = "generaldata") -> DataFrame:
    """The patient roster, with its declared columns; repeated exports stay as stored."""
    return read_table(spark, table_path(root, name), schemas.ROSTER, optional=("Sex", "BirthYear"))


def read_outcomes(spark: SparkSession, root: str, name: str = "outcomes") -> DataFrame:
    """Pneumonia diagnoses, one row per assessed patient."""
    return read_table(spark, table_path(root, name), schemas.OUTCOMES).dropDuplicates(["PatientID"])


def read_observations(spark: SparkSession, root: str, name: str,
                      columns: tuple[str, ...] | None = None) -> DataFrame:
    """A long observation table (monvals, dervals, labres or observrec).

    ``columns`` limits the read to those declared columns; the scan then reads
    only them.
    """
    schema = schemas.OBSERVATION_TABLES[name]
    if columns is not None:
        schema = {c: schema[c] for c in columns}
    return read_table(spark, table_path(root, name), schema)


def read_catalogue(spark: SparkSession, root: str, name: str = "variablerefs") -> DataFrame:
    """The variable catalogue: bounds, names and units per variable."""
    return read_table(spark, table_path(root, name), schemas.VARIABLEREFS)


def long_rows(df: DataFrame, source: str, time: str, nan_as_null: bool = True) -> DataFrame:
    """One observation table in the common long layout, NaN values as NULL unless asked otherwise."""
    return df.select(
        F.lit(source).alias("Source"),
        F.col("PatientID"),
        F.col(time).alias("Time"),
        F.col("VariableID"),
        (nan_to_null(F.col("Value")) if nan_as_null else F.col("Value")).alias("Value"),
        F.col("Entertime"),
        F.col("Status"),
    )


def read_long(spark: SparkSession, root: str, tables: tuple[str, ...] = tuple(schemas.OBSERVATION_TABLES),
              columns: tuple[str, ...] | None = None, nan_as_null: bool = True) -> DataFrame:
    """All rows of the observation tables as one long table.

    Columns: Source (table name), PatientID, Time (the table's measured time),
    VariableID, Value (NaN as NULL), Entertime, Status. Repeated rows are kept.
    ``columns`` projects the result early so each scan reads only what is used.
    """
    parts = []
    for name in tables:
        time = schemas.TIME_COLUMNS[name]
        raw = read_observations(spark, root, name,
                                tuple(c for c in schemas.OBSERVATION_TABLES[name] if c != "StringValue"))
        part = long_rows(raw, name, time, nan_as_null)
        if columns is not None:
            part = part.select(*columns)
        parts.append(part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_series(spark: SparkSession, path: str, keys: tuple[str, ...] = ("PatientID", "DateTime")) -> DataFrame:
    """A wide series table written by an earlier stage; NaN cells read as NULL."""
    df = spark.read.parquet(path)
    return df.select(*[
        F.col(c) if c in keys or dict(df.dtypes)[c] not in ("double", "float") else nan_to_null(F.col(c)).alias(c)
        for c in df.columns
    ])


def entity_slice(df: DataFrame, entity: str, value) -> DataFrame:
    """Rows of one entity; the equality reaches the Parquet scan as a pushed filter."""
    return df.where(F.col(entity) == F.lit(value))

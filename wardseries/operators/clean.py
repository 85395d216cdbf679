"""Cleaning long observations: missing values, variable selection, duplicates, column sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardseries.functions.columns import is_valid


def drop_missing(df: DataFrame, value: str = "Value") -> DataFrame:
    """Remove observations with no value: NULL and NaN both mean missing."""
    return df.where(is_valid(value))


def typed_ids(df: DataFrame, variable: str, ids) -> list:
    """Configured variable IDs converted to the type of the variable column.

    IDs may be configured as numbers or text; the filter literal then matches the
    stored column without a cast on the column, so the predicate still reaches
    the Parquet scan.
    """
    dtype = df.schema[variable].dataType
    if isinstance(dtype, T.StringType):
        return [str(i) for i in ids]
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return [int(i) for i in ids]
    return list(ids)


def keep_variables(df: DataFrame, ids, variable: str = "VariableID") -> DataFrame:
    """Keep rows whose variable is one of ``ids``."""
    return df.where(F.col(variable).isin(typed_ids(df, variable, ids)))


def conform_columns(df: DataFrame, columns) -> DataFrame:
    """Add every absent column of ``columns`` as an all-NULL double column."""
    present = set(df.columns)
    return df.select("*", *[F.lit(None).cast("double").alias(c) for c in columns if c not in present])


def normalise_keys(df: DataFrame, time: str, to: str = "DateTime") -> DataFrame:
    """Give a source's time column the common name used when sources are aligned."""
    return df if time == to else df.withColumnRenamed(time, to)


def collapse_duplicates(df: DataFrame, keys, value: str = "Value") -> DataFrame:
    """Average the valid values sharing ``keys``; ``Readings`` counts them, repeats included."""
    return (df.where(is_valid(value))
              .groupBy(*keys)
              .agg(F.avg(value).alias(value), F.count(F.lit(1)).alias("Readings")))

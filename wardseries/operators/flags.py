"""Flags: threshold crossings near a row, row filters on key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardseries.functions.columns import exceeds
from wardseries.operators.sequence import halo_window, row_index
from wardseries.session import tasks_for


def shift(df: DataFrame, column: str, k: int, entity: str, time: str, chunk_seconds: int,
          name: str | None = None) -> DataFrame:
    """The value of ``column`` ``k`` rows later (k > 0) or earlier (k < 0) within the entity.

    NULL past either end of the entity's series.
    """
    name = name or f"{column}_shift_{k}"
    indexed = row_index(df, entity, time, chunk_seconds)
    # lead(k) is the value k rows ahead; lag for negative k.
    fn = (lambda w: F.lead(column, k).over(w)) if k > 0 else (lambda w: F.lag(column, -k).over(w))
    return halo_window(indexed, entity, "_idx", abs(k), {name: fn}).drop("_idx")


def flag_nearby(df: DataFrame, signal: str, threshold: float, before: int, after: int, flag: str,
                entity: str, time: str, chunk_seconds: int, index: str | None = None) -> DataFrame:
    """Add ``flag``: true when ``signal > threshold`` on the row or within ``before`` rows
    before or ``after`` rows after it, counting rows of the same entity in time order.

    Rows are counted, not time steps, so the frame reaches across gaps. A
    missing signal compares false, so the flag is never NULL. With ``index``
    set, the 0-based row position within the entity is kept under that name. ``df`` is
    read more than once and should be stored.
    """
    tasks = tasks_for(df)
    indexed = row_index(df.withColumn("_ex", exceeds(signal, threshold)), entity, time, chunk_seconds, tasks=tasks)
    frame = {flag: lambda w: F.max("_ex").over(w.rowsBetween(-before, after))}
    out = halo_window(indexed, entity, "_idx", max(before, after, 1), frame, tasks=tasks).drop("_ex")
    return out.withColumnRenamed("_idx", index) if index else out.drop("_idx")


def flagged_rows(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean ``flag`` is true."""
    return df.where(F.col(flag))


def keep_any_present(df: DataFrame, columns) -> DataFrame:
    """Drop rows where every one of ``columns`` is missing (NULL or NaN)."""
    return df.na.drop(how="all", subset=list(columns))

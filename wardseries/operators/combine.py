"""Aligning several regular grids and fusing redundant channels into concepts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardseries.functions.columns import chunk_index, present_count, row_mean
from wardseries.operators.grid import clustered_grid, joint_spans, with_borders
from wardseries.specs import ConceptSpec, GridSpec


def align(grids: list[tuple[DataFrame, str]], entity: str = "PatientID", time: str = "DateTime",
          regular: GridSpec | None = None) -> DataFrame:
    """Full outer alignment of grids on (entity, time), written as a union and one aggregate.

    ``grids`` pairs each grid with the name of its time column. The output has
    one row per key present in at least one grid; a grid's columns are NULL
    where it has no row. Each grid must have unique keys and value columns that
    no other grid has; overlapping names raise ``ValueError``.
    Union plus one group-by shuffles each input once, where chained full joins
    would shuffle the growing intermediate again at every step.

    If each grid has every bucket of ``regular`` between an entity's first and last,
    pass it: rows without values are then generated again instead of being shuffled,
    and the result comes clustered by entity and time.
    """
    value_columns: list[str] = []
    parts = []
    for df, t in grids:
        cols = [c for c in df.columns if c not in (entity, t)]
        overlap = set(cols) & set(value_columns)
        if overlap:
            raise ValueError(f"variable columns appear in more than one source: {sorted(overlap)}")
        value_columns.extend(cols)
        parts.append(df.withColumnRenamed(t, time) if t != time else df)
    if regular:
        spans = reduce(DataFrame.unionByName, [p.groupBy(entity).agg(F.min(time).alias("_first"), F.max(time).alias("_last")) for p in parts])
        parts = [p.where(F.coalesce(*[c for c in p.columns if c not in (entity, time)]).isNotNull()) for p in parts]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    if regular:
        cells = union.withColumn("_chunk", chunk_index(time, regular.chunk_seconds))
        rows = with_borders(cells, joint_spans(spans, entity, regular), entity, time, regular)
        return clustered_grid(rows, entity, time, regular, combine=True).select(entity, time, *value_columns)
    # Each key occurs at most once per grid, so max() just picks the one present cell.
    return (union.groupBy(entity, time)
                 .agg(*[F.max(c).alias(c) for c in value_columns])
                 .select(entity, time, *value_columns))


def add_concepts(df: DataFrame, concepts: tuple[ConceptSpec, ...]) -> DataFrame:
    """Append each concept as the mean of its present channel columns; channels are kept."""
    return df.select("*", *[row_mean(*c.channels).alias(c.name) for c in concepts])


def concept_channel_counts(df: DataFrame, concepts: tuple[ConceptSpec, ...]) -> list:
    """Per concept, a column counting how many of its channels are present on the row."""
    return [present_count(*c.channels).alias(f"{c.name}Channels") for c in concepts]

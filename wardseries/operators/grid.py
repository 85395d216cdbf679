"""Long observations to a dense regular grid: bucket means, pivot and densify.

The plan, for one source or several that are merged, is: filter, semi-join the
roster, one shuffle of the kept rows by (entity, chunk of time), a two-level mean
inside that partitioning (first per exact time, then per bucket, pivoted into one
column per variable), and the buckets without readings, which are generated between
the others, so that only readings are shuffled. Each table is read once. No step
gathers an entity into one task, and the number of tasks follows the number of rows, so
that a task needs no more memory for a larger table.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardseries.functions.columns import add_seconds, bucket_start, chunk_index, epoch, floor_to
from wardseries.operators.clean import drop_missing, keep_variables, typed_ids
from wardseries.operators.entities import restrict_to_roster
from wardseries.session import ROWS_PER_TASK, materialize, ready_to_shuffle, tasks_for
from wardseries.specs import GridSpec, RosterSpec, SourceSpec


def _step_interval(seconds: int):
    return F.expr(f"make_dt_interval(0, 0, 0, {int(seconds)})")


def pivot_wide(df: DataFrame, spec: SourceSpec, tasks: int) -> DataFrame:
    """One row per entity and exact time; each variable column is the mean at that instant."""
    return (df.repartition(tasks, spec.entity, spec.time).groupBy(spec.entity, spec.time)
              .pivot(spec.variable, typed_ids(df, spec.variable, spec.variables)).agg(F.avg(spec.value)))


def bucket_means(df: DataFrame, spec: SourceSpec, grid: GridSpec, tasks: int) -> DataFrame:
    """Per entity and bucket, the mean over distinct exact times of the per-time mean.

    Values repeated at one instant are averaged first, so every instant in a
    bucket weighs one. Both aggregation levels group by keys that contain
    (entity, bucket), so one explicit shuffle on those keys into ``tasks`` partitions
    serves both; the bucket spreads a long series over many partitions.
    The output time column (named ``spec.time``) holds the bucket start.
    """
    bucket = "_bucket"
    per_time = (df.select(spec.entity, spec.time, spec.variable, spec.value,
                          bucket_start(spec.time, grid.step_seconds).alias(bucket))
                  .repartition(tasks, F.col(spec.entity), F.col(bucket))
                  .groupBy(spec.entity, bucket, spec.time, spec.variable)
                  .agg(F.avg(spec.value).alias("_m")))
    return (per_time.groupBy(spec.entity, bucket)
                    .pivot(spec.variable, typed_ids(df, spec.variable, spec.variables)).agg(F.avg("_m"))
                    .withColumnRenamed(bucket, spec.time))


def entity_spans(df: DataFrame, entity: str, time: str, grid: GridSpec) -> DataFrame:
    """First and last bucket per entity, from the kept rows.

    A map-side combined aggregate: each task sends one row per entity, so the
    shuffle is tiny however many readings an entity has.
    """
    return df.groupBy(entity).agg(floor_to(F.min(time), grid.step_seconds).alias("_first"),
                                  floor_to(F.max(time), grid.step_seconds).alias("_last"))


def span_chunks(spans: DataFrame, entity: str, grid: GridSpec) -> DataFrame:
    """Each span from ``_first`` to ``_last`` cut at the borders of clock-aligned chunks of ``grid.chunk_steps`` buckets.

    Columns: ``_entity``, ``_part``, the chunk's index, and ``_from`` and ``_to``, the
    first and last bucket of the span in it.
    """
    chunks = spans.select(F.col(entity).alias("_entity"), "_first", "_last", F.explode(F.sequence(
        chunk_index("_first", grid.chunk_seconds), chunk_index("_last", grid.chunk_seconds))).alias("_part"))
    start = add_seconds(epoch(), F.col("_part") * F.lit(grid.chunk_seconds))
    return chunks.select("_entity", "_part", F.greatest("_first", start).alias("_from"),
                         F.least("_last", add_seconds(start, grid.chunk_seconds - grid.step_seconds)).alias("_to"))


def with_borders(means: DataFrame, spans: DataFrame, entity: str, time: str, grid: GridSpec, tasks: int | None = None) -> DataFrame:
    """Rows of ``means`` and, for each stretch of ``spans`` in a chunk, one row at its first bucket and one after its last.

    ``means`` has one row per entity, ``_chunk`` and bucket, all inside the spans. If it is
    partitioned by entity and chunk into ``tasks`` partitions, the result is as well.
    ``_kind`` orders rows of one bucket: 0 for an end, 1 for a start and 2 for means.
    """
    ends = F.array(F.struct(F.col("_from").alias(time), F.lit(1).alias("_kind")),
                   F.struct(add_seconds("_to", F.lit(grid.step_seconds)).alias(time), F.lit(0).alias("_kind")))
    borders = (span_chunks(spans, entity, grid).select(F.col("_entity").alias(entity), F.col("_part").alias("_chunk"), F.explode(ends).alias("_end"))
               .select(entity, "_chunk", "_end.*"))
    if tasks:
        borders = borders.repartition(tasks, entity, "_chunk")
    # In this order: Spark would rename columns below a union's first input, and shuffle readings twice where both inputs use them.
    return borders.unionByName(means.withColumn("_kind", F.lit(2)), allowMissingColumns=True)


def fill_gaps(rows: DataFrame, entity: str, time: str, grid: GridSpec) -> DataFrame:
    """The dense grid of ``with_borders`` rows: the missing buckets are added, with no values.

    The buckets up to the next row are generated beside each row and only within its
    chunk, so one long or stray-timestamp span never becomes one huge array or one huge
    task. Partitions and the order by entity and time within them stay.
    """
    step = _step_interval(grid.step_seconds)
    until = F.lead(time).over(Window.partitionBy(entity, "_chunk").orderBy(time, "_kind")) - step
    values = [c for c in rows.columns if c not in (entity, "_chunk", time, "_kind")]
    # Of several rows at one bucket only the last, which has the means if there are any, comes before a later bucket.
    return (rows.withColumn("_until", until).where((F.col("_kind") > 0) & (F.col("_until") >= F.col(time)))
                .select("*", F.explode(F.sequence(time, "_until", step)).alias("_at"))
                .select(entity, F.col("_at").alias(time), *[F.when(F.col("_at") == F.col(time), F.col(f"`{c}`")).alias(c) for c in values]))


def kept_observations(observations: DataFrame, roster: DataFrame | None, spec: SourceSpec,
                      roster_spec: RosterSpec = RosterSpec()) -> DataFrame:
    """Rows that feed a grid: entity and time present, valid value, listed variable, roster entity."""
    kept = keep_variables(drop_missing(observations, spec.value), spec.variables, spec.variable)
    kept = kept.where(F.col(spec.entity).isNotNull() & F.col(spec.time).isNotNull())
    if roster is not None:
        kept = restrict_to_roster(kept, roster, spec.entity, roster_spec)
    return kept


def feeding_rows(tables: list[tuple[DataFrame, tuple[SourceSpec, ...]]], roster: DataFrame | None, grid: GridSpec,
                 entity: str, roster_spec: RosterSpec, tasks: int) -> DataFrame:
    """The kept rows of several sources in one layout, shuffled once by entity and chunk into ``tasks`` partitions.

    ``tables`` pairs each observation table with the sources that take variables from
    it. Columns: ``entity``, ``_bucket``, ``_time``, ``_variable``, ``_value``,
    ``_source``, the source's number, and ``_chunk``, the bucket's chunk.
    """
    rows, number = None, 0
    for observations, specs in tables:
        spec = replace(specs[0], variables=tuple(v for s in specs for v in s.variables))
        source = F.lit(number + len(specs) - 1)
        for i, s in reversed(list(enumerate(specs[:-1], number))):
            source = F.when(F.col(s.variable).isin(typed_ids(observations, s.variable, s.variables)), i).otherwise(source)
        stored = ready_to_shuffle(observations, tasks, spec.entity, spec.time)
        part = kept_observations(stored, roster, spec, roster_spec).select(
            F.col(spec.entity).alias(entity), bucket_start(spec.time, grid.step_seconds).alias("_bucket"), F.col(spec.time).alias("_time"),
            F.col(spec.variable).alias("_variable"), F.col(spec.value).alias("_value"), source.alias("_source"))
        rows = part if rows is None else rows.unionByName(part)
        number += len(specs)
    rows = rows.withColumn("_chunk", chunk_index("_bucket", grid.chunk_seconds))
    # The later join would add this filter for itself and keep the shuffle from being used twice.
    return (rows.where(F.col("_bucket").isNotNull() & F.col("_chunk").isNotNull())
            .repartition(tasks, F.col(entity), F.col("_chunk")))


def joint_spans(spans: DataFrame, entity: str, grid: GridSpec) -> DataFrame:
    """The stretches that an entity's grids cover together, as ``_first`` and ``_last`` buckets that don't overlap.

    ``spans`` has a row with these columns for each grid of an entity.
    """
    gathered = spans.groupBy(entity).agg(F.sort_array(F.collect_list(F.struct("_first", "_last"))).alias("_spans"))
    covered = F.transform("_spans", lambda span, i: F.struct(
        F.greatest(span["_first"], add_seconds(F.array_max(F.slice("_spans", F.lit(1), i)["_last"]), F.lit(grid.step_seconds)))
        .alias("_first"), span["_last"].alias("_last")))
    return (gathered.select(entity, F.explode(covered).alias("_span")).select(entity, "_span._first", "_span._last")
            .where("_first <= _last"))


def source_spans(rows: DataFrame, entity: str) -> DataFrame:
    """First and last bucket per entity and source of ``feeding_rows``.

    The test for missing cells drops nothing. It makes this step read the same columns
    as the means, so that Spark shuffles the rows once for both.
    """
    cells = F.count("_time") + F.count("_variable") + F.count("_value") + F.count("_chunk")
    return (rows.groupBy(entity, "_source").agg(F.min("_bucket").alias("_first"), F.max("_bucket").alias("_last"), cells.alias("_cells"))
            .where("_cells > 0"))


def regularise_together(tables: list[tuple[DataFrame, tuple[SourceSpec, ...]]], roster: DataFrame | None, grid: GridSpec,
                        entity: str = "PatientID", time: str = "DateTime", roster_spec: RosterSpec = RosterSpec(),
                        cluster: bool = False) -> DataFrame:
    """The regular grids of several sources, aligned: one row per entity and bucket that at least one grid has.

    Equal to regularising each source by itself and aligning the grids. Columns:
    ``entity``, ``time`` (bucket start), then the sources' variables in order; a variable
    may belong to one source only. With ``cluster``, rows come clustered by entity and time
    (see ``clustered_grid``), ready to be written.
    """
    ids = [v for _, specs in tables for s in specs for v in s.variables]
    repeated = sorted({str(v) for v in ids if ids.count(v) > 1})
    if repeated:
        raise ValueError(f"variable columns appear in more than one source: {repeated}")
    tasks = tasks_for(*[observations for observations, _ in tables])
    rows = feeding_rows(tables, roster, grid, entity, roster_spec, tasks)
    per_time = rows.groupBy(entity, "_chunk", "_bucket", "_source", "_time", "_variable").agg(F.avg("_value").alias("_m"))
    means = (per_time.groupBy(entity, "_chunk", F.col("_bucket").alias(time))
                     .pivot("_variable", typed_ids(rows, "_variable", ids)).agg(F.avg("_m")))
    rows = with_borders(means, joint_spans(source_spans(rows, entity), entity, grid), entity, time, grid, tasks)
    dense = clustered_grid(rows, entity, time, grid) if cluster else fill_gaps(rows, entity, time, grid)
    return dense.select(entity, time, *map(str, ids))


def clustered_grid(rows: DataFrame, entity: str, time: str, grid: GridSpec, combine: bool = False) -> DataFrame:
    """The dense grid of ``with_borders`` rows, range-partitioned by entity and time and in this order within partitions.

    Only ``rows`` are shuffled, not the buckets between them, of which a grid has many
    more. Range partitioning reads its input twice, so ``rows`` are written first. With
    ``combine``, rows of one bucket from several grids, each with other columns, become one.
    A few rows come as one partition, so that a small update is written as one file.
    """
    rows = materialize(rows)
    keys = [entity, "_chunk", time, "_kind"]
    ranged = rows.repartitionByRange(tasks_for(rows), entity, "_chunk")
    if combine:
        ranged = ranged.groupBy(*keys).agg(*[F.max(f"`{c}`").alias(c) for c in rows.columns if c not in keys])
    dense = fill_gaps(ranged, entity, time, grid)
    return dense.coalesce(1) if rows.count() <= ROWS_PER_TASK else dense


def regularise(observations: DataFrame, roster: DataFrame | None, spec: SourceSpec,
               grid: GridSpec = GridSpec(), roster_spec: RosterSpec = RosterSpec(), cluster: bool = False) -> DataFrame:
    """Long observations to one row per entity per bucket, one mean column per variable.

    Keeps rows with a valid value, a listed variable and (when a roster is given)
    a roster entity; the grid runs densely per entity from its first to its last
    bucket with a kept row, and gaps stay missing. Entities with no kept row produce
    no rows. Columns: entity, time (bucket start), then the variables in configured order.
    """
    return regularise_together([(observations, (spec,))], roster, grid, spec.entity, spec.time, roster_spec, cluster)

"""Jobs that bring a written table up to date instead of rebuilding it.

* ``run_all_stages`` writes every stage table in dependency order, each stage
  reading the previous stage's written tables.
* ``resume_regularise`` finishes a grid run that stopped midway.
* ``upsert_late_readings`` folds readings that arrived after a cut time into a
  written grid, recomputing only the patients they touch.
* ``append_new_admissions`` adds merged rows for patients new to the roster.
* ``withdraw_patients`` writes the stage tables anew without certain patients.

Grids that are kept up to date append the rows of changed patients as a new
revision (``sources.revisions``); files with other patients' rows stay as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.functions.columns import seconds_between
from wardseries.operators.entities import beside_series, distinct_roster, sample_entities
from wardseries.operators.grid import entity_spans, kept_observations, regularise
from wardseries.plans import pipelines
from wardseries.session import fresh_location, materialize
from wardseries.sources.revisions import add_revision, last_revision, read_current
from wardseries.sources.sinks import write_series, write_table, write_with_sample
from wardseries.sources.tables import read_observations, read_roster, read_series
from wardseries.specs import GridSpec, SourceSpec

STAGE_TABLES = ("monvals_pivot", "derv_pivot", "labres_pivot", "observ_pivot", presets.MERGED_TABLE,
                presets.SAMPLE_TABLE, presets.COHORT_TABLE)


def regularise_stage(spark: SparkSession, root: str, target: str, mode: str = "errorifexists") -> None:
    """Write the four source grids to ``target/<output table>``."""
    roster = read_roster(spark, root)
    for spec in presets.SOURCES:
        write_table(pipelines.regularise_source(spark, root, spec, presets.GRID, roster, cluster=True), os.path.join(target, spec.output), mode)


def merge_stage(spark: SparkSession, root: str, target: str, mode: str = "errorifexists") -> None:
    """Read the written grids, write the merged table and its every-20th-patient sample."""
    grids = [(read_series(spark, os.path.join(target, s.output), ("PatientID", s.time)), s.time)
             for s in presets.SOURCES]
    merged = pipelines.merge_grids(grids, presets.CONCEPTS, regular=presets.GRID)
    write_with_sample(merged, os.path.join(target, presets.MERGED_TABLE), os.path.join(target, presets.SAMPLE_TABLE),
                      read_roster(spark, root), presets.SAMPLE_STRIDE, mode=mode, clustered_rows=True)


def cohort_stage(spark: SparkSession, root: str, target: str, mode: str = "errorifexists") -> None:
    """Read the written merged table and write the cohort table."""
    merged = read_series(spark, os.path.join(target, presets.MERGED_TABLE))
    out = pipelines.ventilation_cohort(spark, root, merged)
    write_series(out, os.path.join(target, presets.COHORT_TABLE), "PatientID", "DateTime", mode)


def table_counts(spark: SparkSession, target: str, tables=STAGE_TABLES) -> DataFrame:
    """Row count of each written stage table (from Parquet metadata where possible)."""
    parts = [spark.read.parquet(os.path.join(target, t)).select(F.lit(t).alias("TableName"),
                                                                 F.count(F.lit(1)).alias("RowCount"))
             for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_all_stages(spark: SparkSession, root: str, target: str | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Run every stage from raw tables to cohort, writing each table; returns the row counts.

    ``target`` defaults to a fresh folder under the session's checkpoint folder.
    The default mode refuses to write over an existing table, so a rerun never
    silently appends. Each stage reads the tables the previous stage wrote.
    """
    target = target or fresh_location(spark, "stages")
    regularise_stage(spark, root, target, mode)
    merge_stage(spark, root, target, mode)
    cohort_stage(spark, root, target, mode)
    return table_counts(spark, target)


def expected_spans(spark: SparkSession, root: str, spec: SourceSpec, grid: GridSpec) -> DataFrame:
    """Per patient: first and last bucket and grid row count a full run would write."""
    obs = read_observations(spark, root, spec.name, (spec.entity, spec.time, spec.variable, spec.value))
    spans = entity_spans(kept_observations(obs, read_roster(spark, root), spec), spec.entity, spec.time, grid)
    return spans.select(spec.entity, "_first", "_last",
                        (seconds_between("_first", "_last") / grid.step_seconds + 1).cast("long").alias("_rows"))


def resume_regularise(spark: SparkSession, root: str, target: str, spec: SourceSpec = presets.MONITOR,
                      grid: GridSpec = presets.GRID) -> DataFrame:
    """Finish a grid run that stopped midway; returns the target's final rows.

    A patient is complete when the target holds exactly its expected number of
    distinct grid keys, from its first to its last bucket, with no key twice. Missing
    and partly written patients get their full rows; patients that only the target
    has are taken out. A run on a complete target writes nothing. The target may be
    missing altogether.
    """
    entity, time = spec.entity, spec.time
    expected = expected_spans(spark, root, spec, grid)
    obs = read_observations(spark, root, spec.name, (entity, time, spec.variable, spec.value))
    if not last_revision(spark, target):
        nobody = expected.select(entity).limit(0)
        add_revision(regularise(obs, nobody.withColumnRenamed(entity, "PatientID"), spec, grid, cluster=True), target, nobody, entity, time, clustered_rows=True)
    have = read_current(spark, target, entity, time).groupBy(entity).agg(
        F.count(F.lit(1)).alias("_n"), F.countDistinct(time).alias("_keys"), F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    complete = ((F.col("_n") == F.col("_rows")) & (F.col("_keys") == F.col("_rows"))
                & (F.col("_lo") == F.col("_first")) & (F.col("_hi") == F.col("_last")))
    due = (expected.join(have, on=entity, how="full").where(~F.coalesce(complete, F.lit(False)))
           .select(F.col(entity).alias("PatientID")).checkpoint())
    if not due.isEmpty():
        rows = regularise(obs, due.join(read_roster(spark, root), "PatientID", "left_semi"), spec, grid, cluster=True)
        add_revision(rows, target, due, entity, time, clustered_rows=True)
    return read_current(spark, target, entity, time)


def upsert_late_readings(spark: SparkSession, root: str, target: str, cut: str,
                         spec: SourceSpec = presets.MONITOR, grid: GridSpec = presets.GRID) -> DataFrame:
    """Fold readings entered after ``cut`` into a grid built from those entered up to it.

    Patients with a late kept reading are recomputed from all their readings and
    replaced as a whole (late rows can lengthen the grid or change means). Rows of
    other patients are neither read nor written. Returns the final rows.
    """
    entity, time = spec.entity, spec.time
    obs = read_observations(spark, root, spec.name, (entity, time, "Entertime", spec.variable, spec.value))
    roster = read_roster(spark, root)
    late = kept_observations(obs.where(F.col("Entertime") > F.lit(cut).cast("timestamp_ntz")), roster, spec)
    affected = late.select(F.col(entity).alias("PatientID")).distinct().checkpoint()
    if not affected.isEmpty():
        add_revision(regularise(obs.drop("Entertime"), affected, spec, grid, cluster=True), target, affected, entity, time, clustered_rows=True)
    return read_current(spark, target, entity, time)


def append_new_admissions(spark: SparkSession, root: str, target: str, sample_target: str,
                          stride: int = presets.SAMPLE_STRIDE) -> DataFrame:
    """Append merged rows of roster patients not yet in the merged table; update the sample too.

    Only the new patients' observations are regularised and merged; rows of
    patients already present are never rewritten. The sample gets every sampled
    patient of the merged table that it lacks, so a run that stopped between the
    two writes is made good by the next one. Returns the final rows.
    """
    keys = ("PatientID", "DateTime")
    roster = read_roster(spark, root)
    present = read_current(spark, target, *keys).select("PatientID").distinct()
    new = distinct_roster(roster).join(present, on="PatientID", how="left_anti").checkpoint()
    if not new.isEmpty():
        add_revision(pipelines.merge_sources(spark, root, presets.GRID, roster=new), target, new.select("PatientID"), *keys)
    sampled = beside_series(materialize(read_current(spark, sample_target, *keys).select("PatientID").distinct()))
    due = sample_entities(read_current(spark, target, *keys), roster, stride).join(sampled, on="PatientID", how="left_anti")
    entities = due.select("PatientID").distinct().checkpoint()
    if not entities.isEmpty():
        add_revision(due, sample_target, entities, *keys)
    return read_current(spark, target, *keys)


def without_patients(rows: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """``rows`` of all other patients, left in their partitions and order while ``withdrawn`` is small enough to broadcast."""
    return rows.join(beside_series(withdrawn), on="PatientID", how="left_anti")


def withdraw_patients(spark: SparkSession, tables: str, target: str, patients: DataFrame) -> DataFrame:
    """Write the seven stage tables under ``tables`` to ``target`` without any row of ``patients``.

    ``patients`` has a ``PatientID`` column; repeats and patients without rows are
    allowed. All other rows stay as they were, and an emptied table keeps its columns.
    Returns ``TableName``, ``RemovedRows`` and ``RemainingRows``. The old tables are only
    read: delete them once the new ones are in use. Until then a run that stopped can be
    repeated with another ``target``, and a run on the new tables removes nothing.
    """
    # Stored, so that Spark knows how few they are and shuffles no rows of the tables, which are clustered already.
    withdrawn = materialize(patients.select("PatientID").distinct())
    for table in STAGE_TABLES:
        write_table(without_patients(spark.read.parquet(os.path.join(tables, table)), withdrawn), os.path.join(target, table))
    before = table_counts(spark, tables).withColumnRenamed("RowCount", "_before")
    return (before.join(table_counts(spark, target), "TableName")
            .select("TableName", (F.col("_before") - F.col("RowCount")).alias("RemovedRows"), F.col("RowCount").alias("RemainingRows")))

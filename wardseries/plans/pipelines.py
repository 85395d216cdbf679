"""The main stages: regularise each source, merge, sample, flag and export a cohort.

Each function takes a SparkSession and the folder holding the input tables
(``<root>/<name>.parquet``) and returns a DataFrame. The flags and the cohort read
merged rows more than once, so they write these when called; the rest is lazy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.operators.combine import add_concepts, align
from wardseries.operators.entities import (admitted_after, keep_entities_with, restrict_to_roster, sample_entities,
                                          sampled_roster)
from wardseries.operators.flags import flag_nearby, keep_any_present
from wardseries.operators.grid import regularise, regularise_together
from wardseries.session import materialize
from wardseries.sources.tables import read_observations, read_roster
from wardseries.specs import CohortSpec, ConceptSpec, GridSpec, RosterSpec, SourceSpec


def archived_rows(spark: SparkSession, root: str, spec: SourceSpec, entered_by: str | None = None) -> DataFrame:
    """The rows of a source's table, or only those archived up to ``entered_by``."""
    columns = (spec.entity, spec.time, spec.variable, spec.value)
    if entered_by is None:
        return read_observations(spark, root, spec.name, columns)
    return (read_observations(spark, root, spec.name, (*columns, "Entertime"))
            .where(F.col("Entertime") <= F.lit(entered_by).cast("timestamp_ntz")))


def regularise_source(spark: SparkSession, root: str, spec: SourceSpec, grid: GridSpec = presets.GRID,
                      roster: DataFrame | None = None, cluster: bool = False) -> DataFrame:
    """One source on the regular grid, restricted to the roster; with ``cluster``, in the order of a series table."""
    roster = read_roster(spark, root) if roster is None else roster
    return regularise(archived_rows(spark, root, spec), roster, spec, grid, presets.ROSTER, cluster)


def regularise_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Monitor readings: one row per patient per minute, a mean column per listed monitor variable."""
    return regularise_source(spark, root, presets.MONITOR)


def regularise_derived(spark: SparkSession, root: str) -> DataFrame:
    """Derived values: one row per patient per minute with the device end-tidal CO2 mean."""
    return regularise_source(spark, root, presets.DERIVED)


def regularise_lab(spark: SparkSession, root: str) -> DataFrame:
    """Laboratory results: one row per patient per minute of sample time, white cell count mean."""
    return regularise_source(spark, root, presets.LAB)


def regularise_observation(spark: SparkSession, root: str) -> DataFrame:
    """Nursing observations: one row per patient per minute with the mean nursing score."""
    return regularise_source(spark, root, presets.OBSERVED)


def merge_grids(grids: list[tuple[DataFrame, str]], concepts: tuple[ConceptSpec, ...],
                entity: str = "PatientID", time: str = "DateTime", regular: GridSpec | None = None) -> DataFrame:
    """Align grids on (entity, time) and add the fused concepts; see ``align`` for ``regular``."""
    return add_concepts(align(grids, entity, time, regular), concepts)


def source_grids(spark: SparkSession, root: str, grid: GridSpec = presets.GRID) -> list[tuple[DataFrame, str]]:
    """The regularised grid of each source, paired with its time column name."""
    roster = read_roster(spark, root)
    return [(regularise_source(spark, root, s, grid, roster), s.time) for s in presets.SOURCES]


def merge_sources(spark: SparkSession, root: str, grid: GridSpec = presets.GRID,
                  roster: DataFrame | None = None, entered_by: str | None = None) -> DataFrame:
    """The four per-minute grids aligned per patient and minute, plus SpO2, etCO2 and Temp.

    ``roster`` restricts the patients (default: the stored roster), and
    ``entered_by`` the readings to those archived by then (default: all). The sources
    are regularised together, which gives the same rows as aligning their grids.
    """
    tables = [(archived_rows(spark, root, s, entered_by), (s,)) for s in presets.SOURCES]
    roster = read_roster(spark, root) if roster is None else roster
    return add_concepts(regularise_together(tables, roster, grid, "PatientID", grid.time, presets.ROSTER), presets.CONCEPTS)


def merged_sample(spark: SparkSession, root: str, merged: DataFrame | None = None,
                  stride: int = presets.SAMPLE_STRIDE) -> DataFrame:
    """All merged rows of every ``stride``-th roster patient by stored position.

    Without a merged table, the sampled patients are chosen first and only
    their readings are regularised and merged: each patient's merged rows
    depend on that patient's readings alone, so this is the same result for a
    ``stride``-th of the work.
    """
    roster = read_roster(spark, root)
    if merged is None:
        return merge_sources(spark, root, roster=sampled_roster(roster, stride, presets.ROSTER))
    return sample_entities(merged, roster, stride, "PatientID", presets.ROSTER)


def with_flags(merged: DataFrame, spec: CohortSpec, entity: str, time: str, grid: GridSpec) -> DataFrame:
    """Add the cohort flag to every row of a merged series."""
    return flag_nearby(merged, spec.signal, spec.threshold, spec.before, spec.after, spec.flag,
                       entity, time, grid.chunk_seconds)


def ventilation_flags(spark: SparkSession, root: str, merged: DataFrame | None = None) -> DataFrame:
    """Every merged row with etCO2 and the flag for etCO2 > 1 within three rows, all roster patients."""
    spec = presets.COHORT
    if merged is None:
        # Flagging reads its input twice; write the three columns once rather than merge twice.
        merged = materialize(merge_sources(spark, root).select("PatientID", "DateTime", spec.signal))
    return (with_flags(merged.select("PatientID", "DateTime", spec.signal), spec, "PatientID", "DateTime",
                       presets.GRID)
            .select("PatientID", "DateTime", spec.signal, spec.flag))


def cohort(merged: DataFrame, roster: DataFrame, spec: CohortSpec, entity: str, time: str,
           grid: GridSpec, roster_spec: RosterSpec) -> DataFrame:
    """Cohort export: flag, then row filter, then whole-entity test, in that order.

    Entities admitted strictly after the cutoff are flagged on all their merged
    rows; rows with every key column missing are dropped; the entities that keep
    at least one flagged row are exported with all their remaining rows.
    """
    eligible = admitted_after(roster, spec.cutoff, roster_spec)
    needed = [c for c in dict.fromkeys([entity, time, spec.signal, *spec.key_columns, *spec.export_columns])
              if c != spec.flag]
    # Flagging and the whole-entity test each read their input twice, so both
    # inputs are written once instead of recomputing the merge four times.
    rows = materialize(restrict_to_roster(merged.select(*needed), eligible, entity, roster_spec))
    flagged = with_flags(rows, spec, entity, time, grid)
    kept = materialize(keep_any_present(flagged, spec.key_columns))
    return keep_entities_with(kept, spec.flag, entity).select(*spec.export_columns)


def ventilation_cohort(spark: SparkSession, root: str, merged: DataFrame | None = None) -> DataFrame:
    """Key measurements of patients admitted after 2008 with evidence of mechanical ventilation.

    Without a merged table, only patients admitted after the cutoff are
    regularised and merged; the others could never enter the cohort.
    """
    roster = read_roster(spark, root)
    if merged is None:
        merged = merge_sources(spark, root, roster=admitted_after(roster, presets.COHORT.cutoff, presets.ROSTER))
    return cohort(merged, roster, presets.COHORT, "PatientID", "DateTime", presets.GRID, presets.ROSTER)

"""Analyses of the merged per-minute table, the source grids and the ventilation flags.

Whole-entity questions are answered with map-side combined aggregates and
semi/anti joins against small per-entity tables; row-order questions use the
chunked row numbering of ``operators.sequence``. None of them gathers an
entity's series into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.functions.columns import present_count, seconds_between
from wardseries.operators.entities import distinct_roster
from wardseries.operators.flags import flag_nearby, flagged_rows
from wardseries.operators.grid import bucket_means, entity_spans, kept_observations
from wardseries.operators.sequence import halo_window, row_index
from wardseries.plans import pipelines
from wardseries.plans.readings import busiest_patient
from wardseries.session import materialize, ready_to_shuffle, tasks_for
from wardseries.sources.tables import read_long, read_observations, read_roster
from wardseries.specs import GridSpec, SourceSpec

SOURCE_NAMES = {"monvals": presets.MONITOR, "dervals": presets.DERIVED, "labres": presets.LAB,
                "observrec": presets.OBSERVED}


def _kept(spark: SparkSession, root: str, spec: SourceSpec, roster: DataFrame, tasks: int = 1) -> DataFrame:
    obs = read_observations(spark, root, spec.name, (spec.entity, spec.time, spec.variable, spec.value))
    return kept_observations(ready_to_shuffle(obs, tasks, spec.entity, spec.time), roster, spec)


def merged_value_columns() -> list[str]:
    """The 35 value columns of the merged table: 32 variables then the three concepts."""
    cols = [c for s in presets.SOURCES for c in s.columns]
    return cols + [c.name for c in presets.CONCEPTS]


def hourly_grid_merged(spark: SparkSession, root: str) -> DataFrame:
    """The merged table on a one-hour grid: each source densified hourly, aligned, with concepts."""
    return pipelines.merge_sources(spark, root, presets.HOURLY_GRID)


def cohort_hourly_export(spark: SparkSession, root: str) -> DataFrame:
    """The ventilation cohort built on the hourly merged table."""
    merged = hourly_grid_merged(spark, root)
    return pipelines.cohort(merged, read_roster(spark, root), presets.COHORT, "PatientID", "DateTime",
                            presets.HOURLY_GRID, presets.ROSTER)


def flagged_series(spark: SparkSession, root: str, extra: tuple[str, ...] = (), index: str | None = None,
                   grid: GridSpec = presets.GRID) -> DataFrame:
    """Every merged row with the ventilation flag and the ``extra`` columns, all roster patients.

    Flagging reads its input twice, so the few columns needed are written once.
    """
    spec = presets.COHORT
    cols = list(dict.fromkeys(["PatientID", "DateTime", spec.signal, *extra]))
    merged = materialize(pipelines.merge_sources(spark, root, grid).select(*cols))
    return flag_nearby(merged, spec.signal, spec.threshold, spec.before, spec.after, spec.flag,
                       "PatientID", "DateTime", grid.chunk_seconds, index)


def ventilation_episodes(spark: SparkSession, root: str, grid: GridSpec = presets.GRID) -> DataFrame:
    """Maximal runs of consecutive flagged merged rows per patient: start, end and row count.

    Row position minus position among flagged rows is constant along a run, so
    runs become groups of one aggregate.
    """
    flagged = flagged_rows(flagged_series(spark, root, index="_pos", grid=grid), presets.COHORT.flag)
    ranked = row_index(flagged.select("PatientID", "DateTime", "_pos"), "PatientID", "DateTime", grid.chunk_seconds,
                       index="_rank")
    return (ranked.groupBy("PatientID", (F.col("_pos") - F.col("_rank")).alias("_run"))
                  .agg(F.min("DateTime").alias("EpisodeStart"), F.max("DateTime").alias("EpisodeEnd"),
                       F.count(F.lit(1)).alias("Rows"))
                  .select("PatientID", "EpisodeStart", "EpisodeEnd", "Rows"))


def merged_hourly_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Ventilation episodes on the hourly merged grid, for studies at coarser resolution."""
    return ventilation_episodes(spark, root, presets.HOURLY_GRID)


def first_ventilation(spark: SparkSession, root: str) -> DataFrame:
    """Time from admission to the first flagged merged row, per patient with an admission time."""
    flag = presets.COHORT.flag
    first = flagged_series(spark, root).where(F.col(flag)).groupBy("PatientID").agg(F.min("DateTime").alias("FirstFlagged"))
    admitted = (distinct_roster(read_roster(spark, root)).where(F.col("AdmissionTime").isNotNull())
                .select("PatientID", "AdmissionTime"))
    return first.join(admitted, on="PatientID").select(
        "PatientID", "AdmissionTime", "FirstFlagged",
        (seconds_between("AdmissionTime", "FirstFlagged") / 3600).alias("HoursFromAdmission"))


def patients_ever_ventilated(spark: SparkSession, root: str) -> DataFrame:
    """Per patient with a flagged merged row: merged rows, flagged rows and flagged share."""
    flag = presets.COHORT.flag
    per = flagged_series(spark, root).groupBy("PatientID").agg(F.count(F.lit(1)).alias("Rows"),
                                                       F.count_if(F.col(flag)).alias("FlaggedRows"))
    return per.where(F.col("FlaggedRows") > 0).select(
        "PatientID", "Rows", "FlaggedRows", (F.col("FlaggedRows") / F.col("Rows")).alias("FlaggedShare"))


def cohort_patient_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per cohort patient: rows, flagged rows, span and mean key measurements."""
    flag = presets.COHORT.flag
    return (pipelines.ventilation_cohort(spark, root)
            .groupBy("PatientID")
            .agg(F.count(F.lit(1)).alias("Rows"), F.count_if(F.col(flag)).alias("FlaggedRows"),
                 F.min("DateTime").alias("FirstTime"), F.max("DateTime").alias("LastTime"),
                 F.avg("2010").alias("MeanFiO2"), F.avg("3200").alias("MeanPEEP"),
                 F.avg("Temp").alias("MeanTemp"), F.max("20000700").alias("MaxLeukocytes")))


def _eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per roster patient: the cohort conditions, from one pass over the flagged merged rows.

    The flag of a patient's row does not depend on other patients, so the
    cohort test (a flagged row with a key measurement, admitted after the
    cutoff) can be read off the flags of all patients.
    """
    spec = presets.COHORT
    flags = flagged_series(spark, root, extra=spec.key_columns)
    any_key = present_count(*spec.key_columns) > 0
    per = flags.groupBy("PatientID").agg(
        F.max(F.col(spec.flag)).alias("_ever"),
        F.max(F.col(spec.flag) & any_key).alias("_kept_flag"))
    roster = distinct_roster(read_roster(spark, root)).select("PatientID", "AdmissionTime")
    after = F.coalesce(F.col("AdmissionTime") > F.lit(spec.cutoff).cast("timestamp_ntz"), F.lit(False))
    joined = roster.join(per, on="PatientID", how="left")
    return joined.select(
        "PatientID", "AdmissionTime",
        after.alias("AdmittedAfterCutoff"),
        F.col("_ever").isNotNull().alias("HasMergedRows"),
        F.coalesce(F.col("_ever"), F.lit(False)).alias("EverFlagged"),
        (after & F.coalesce(F.col("_kept_flag"), F.lit(False))).alias("InCohort"))


def cohort_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per roster patient: admitted after cutoff, has merged rows, ever flagged, in cohort."""
    return _eligibility(spark, root).drop("AdmissionTime")


def cohort_by_admission_year(spark: SparkSession, root: str) -> DataFrame:
    """Patients, eligible, with-data and cohort patients per admission year (NULL year kept)."""
    return (_eligibility(spark, root)
            .groupBy(F.year("AdmissionTime").alias("AdmissionYear"))
            .agg(F.count(F.lit(1)).alias("Patients"), F.count_if("AdmittedAfterCutoff").alias("Eligible"),
                 F.count_if("HasMergedRows").alias("WithData"), F.count_if("InCohort").alias("InCohort")))


def spo2_channel_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Per patient, agreement of the two saturation channels in minutes where both were recorded.

    Only minutes holding data can have both channels, so the bucket means are
    used directly, without the dense grid.
    """
    spec = presets.MONITOR
    tasks = tasks_for(read_observations(spark, root, spec.name))
    means = bucket_means(_kept(spark, root, spec, read_roster(spark, root), tasks), spec, presets.GRID, tasks)
    diff = F.abs(F.col("4000") - F.col("8280"))
    return (means.where(F.col("4000").isNotNull() & F.col("8280").isNotNull())
                 .groupBy("PatientID")
                 .agg(F.count(F.lit(1)).alias("BothMinutes"), F.avg(diff).alias("MeanAbsDiff"),
                      F.max(diff).alias("MaxAbsDiff")))


def merged_variable_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per patient and merged value column: rows, rows with the value present, and the share."""
    cols = merged_value_columns()
    per = (pipelines.merge_sources(spark, root)
           .groupBy("PatientID")
           .agg(F.count(F.lit(1)).alias("Rows"), *[F.count(F.col(c)).alias(c) for c in cols]))
    long = per.unpivot(["PatientID", "Rows"], cols, "Name", "PresentRows")
    return long.select("PatientID", "Name", "Rows", "PresentRows",
                       (F.col("PresentRows") / F.col("Rows")).alias("PresentShare"))


def merged_key_provenance(spark: SparkSession, root: str) -> DataFrame:
    """Per patient: merged rows, rows of each source grid, and merged minutes from one source only."""
    grids = pipelines.source_grids(spark, root)
    tags = ["MonRows", "DervRows", "LabRows", "ObservRows"]
    keys = None
    for (grid, time), tag in zip(grids, tags):
        part = grid.select("PatientID", F.col(time).alias("DateTime"), F.lit(tag).alias("_src"))
        keys = part if keys is None else keys.unionByName(part)
    tasks = tasks_for(*[read_observations(spark, root, s.name) for s in presets.SOURCES])
    per_key = keys.repartition(tasks, "PatientID", "DateTime").groupBy("PatientID", "DateTime").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("_src") == t).alias(t) for t in tags])
    return (per_key.groupBy("PatientID")
                   .agg(F.count(F.lit(1)).alias("MergedRows"), *[F.sum(t).alias(t) for t in tags],
                        F.count_if(F.col("_n") == 1).alias("SingleSourceRows"))
                   .select("PatientID", "MergedRows", *tags, "SingleSourceRows"))


def daily_patient_means(spark: SparkSession, root: str) -> DataFrame:
    """Per patient and calendar day: merged rows and mean SpO2, etCO2, Temp, FiO2 and PEEP."""
    return (pipelines.merge_sources(spark, root)
            .groupBy("PatientID", F.col("DateTime").cast("date").alias("Day"))
            .agg(F.count(F.lit(1)).alias("Rows"), F.avg("SpO2").alias("SpO2"), F.avg("etCO2").alias("etCO2"),
                 F.avg("Temp").alias("Temp"), F.avg("2010").alias("FiO2"), F.avg("3200").alias("PEEP")))


def export_merged_long(spark: SparkSession, root: str) -> DataFrame:
    """The merged table as long (patient, minute, name, value) rows holding only present cells."""
    merged = pipelines.merge_sources(spark, root)
    long = merged.unpivot(["PatientID", "DateTime"], merged_value_columns(), "Name", "Value")
    return long.where(F.col("Value").isNotNull())


def roster_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Roster patients with no kept reading in any source, with their raw row count."""
    roster = read_roster(spark, root)
    with_data = None
    for spec in presets.SOURCES:
        ids = _kept(spark, root, spec, roster).select("PatientID").distinct()
        with_data = ids if with_data is None else with_data.unionByName(ids)
    raw = read_long(spark, root, columns=("PatientID",)).groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("RawRows"))
    return (distinct_roster(roster).select("PatientID", "AdmissionTime")
            .join(with_data, on="PatientID", how="left_anti")
            .join(raw, on="PatientID", how="left")
            .select("PatientID", "AdmissionTime", F.coalesce("RawRows", F.lit(0)).alias("RawRows")))


def merged_patient_lookup(spark: SparkSession, root: str, patient: int | None = None) -> DataFrame:
    """One patient's merged per-minute series; by default the patient with the most monitor rows.

    A literal patient filter is pushed through the aggregates, joins and union
    into every source scan.
    """
    target = F.lit(patient) if patient is not None else busiest_patient(spark, root)
    return pipelines.merge_sources(spark, root).where(F.col("PatientID") == target)


def _grid_parts(spark: SparkSession, root: str, grid: GridSpec = presets.GRID):
    roster = read_roster(spark, root)
    for name, spec in SOURCE_NAMES.items():
        kept = _kept(spark, root, spec, roster)
        yield name, spec, kept


def grid_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Per source grid and patient: span, grid rows, rows with data and the longest empty stretch.

    Rows with data are the buckets holding a kept reading; the empty stretch
    before one of them is its distance to the previous such bucket, found with
    a one-row lag over the chunked row numbering.
    """
    grid = presets.GRID
    out = None
    for name, spec, kept in _grid_parts(spark, root, grid):
        buckets = bucket_means(kept, spec, grid, tasks_for(read_observations(spark, root, spec.name))).select("PatientID", F.col(spec.time).alias("_t"))
        indexed = row_index(buckets, "PatientID", "_t", grid.chunk_seconds)
        lagged = halo_window(indexed, "PatientID", "_idx", 1, {"_prev": lambda w: F.lag("_t").over(w)})
        gap = F.coalesce(seconds_between("_prev", "_t") / grid.step_seconds - 1, F.lit(0.0))
        per = lagged.groupBy("PatientID").agg(
            F.min("_t").alias("FirstMinute"), F.max("_t").alias("LastMinute"),
            F.count(F.lit(1)).alias("DataRows"), F.max(gap).cast("long").alias("LongestGapMinutes"))
        part = per.select(
            F.lit(name).alias("Source"), "PatientID", "FirstMinute", "LastMinute",
            (seconds_between("FirstMinute", "LastMinute") / grid.step_seconds + 1).cast("long").alias("GridRows"),
            "DataRows", "LongestGapMinutes")
        out = part if out is None else out.unionByName(part)
    return out


def grid_size_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per source: patients with grid rows, total grid rows and the largest patient grid.

    Computed from per-patient spans only, before any grid row exists, so it can
    size a run (partitions, skew) ahead of it.
    """
    grid = presets.GRID
    out = None
    for name, spec, kept in _grid_parts(spark, root, grid):
        spans = entity_spans(kept, "PatientID", spec.time, grid)
        rows = (seconds_between("_first", "_last") / grid.step_seconds + 1).cast("long")
        sized = spans.select("PatientID", rows.alias("_rows"))
        largest = F.max(F.struct(F.col("_rows"), (-F.col("PatientID")).alias("_neg")))
        part = sized.agg(F.count(F.lit(1)).alias("Patients"), F.sum("_rows").alias("GridRows"),
                         largest.alias("_max"))
        part = part.select(F.lit(name).alias("Source"), "Patients",
                           F.coalesce("GridRows", F.lit(0)).cast("long").alias("GridRows"),
                           (-F.col("_max._neg")).alias("LargestPatient"), F.col("_max._rows").alias("LargestRows"))
        out = part if out is None else out.unionByName(part)
    return out


def stay_span(spark: SparkSession, root: str) -> DataFrame:
    """Per roster patient with a usable reading: admission time and the span of usable readings."""
    roster = read_roster(spark, root)
    times = None
    for spec in presets.SOURCES:
        part = _kept(spark, root, spec, roster).select("PatientID", F.col(spec.time).alias("_t"))
        times = part if times is None else times.unionByName(part)
    span = times.groupBy("PatientID").agg(F.min("_t").alias("FirstReading"), F.max("_t").alias("LastReading"))
    return (span.join(distinct_roster(roster).select("PatientID", "AdmissionTime"), on="PatientID")
                .select("PatientID", "AdmissionTime", "FirstReading", "LastReading",
                        (seconds_between("FirstReading", "LastReading") / 3600).alias("SpanHours")))


def daily_census(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day: patients with merged rows, merged rows, flagged rows and flagged patients.

    Aggregated first per (day, patient) and then per day, so the distinct
    patient counts need no row duplication.
    """
    flag = presets.COHORT.flag
    per = (flagged_series(spark, root)
           .groupBy(F.col("DateTime").cast("date").alias("Day"), "PatientID")
           .agg(F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(flag)).alias("_flagged")))
    return per.groupBy("Day").agg(
        F.count(F.lit(1)).alias("Patients"), F.sum("_rows").alias("Rows"),
        F.sum("_flagged").alias("VentilatedRows"), F.count_if(F.col("_flagged") > 0).alias("VentilatedPatients"))


def concept_channel_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per merged row: each concept and how many of its channels were present."""
    merged = pipelines.merge_sources(spark, root)
    spo2, etco2, temp = presets.CONCEPTS
    return merged.select(
        "PatientID", "DateTime",
        "SpO2", present_count(*spo2.channels).alias("SpO2Channels"),
        "etCO2", present_count(*etco2.channels).alias("EtCO2Channels"),
        "Temp", present_count(*temp.channels).alias("TempChannels"))

"""Outputs for studies: last known values, surveillance, incidence, release comparison and ordered export.

All build on the merged table, the ventilation flags or the cohort. Questions
about a patient's days run on one row per patient and day; nothing else gathers
a patient's series into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.functions.columns import add_seconds, chunk_index, seconds_between
from wardseries.operators.entities import admitted_after, distinct_roster
from wardseries.operators.flags import flagged_rows
from wardseries.operators.grid import kept_observations
from wardseries.operators.sequence import carry_forward
from wardseries.plans import pipelines
from wardseries.plans.analysis import flagged_series
from wardseries.session import fresh_location, materialize, tasks_for
from wardseries.sources.tables import read_observations, read_outcomes, read_roster

# Patients whose positions fall in one block are numbered together.
BLOCK_POSITIONS = 10_000
FILE_ROWS = 500_000


def cohort_last_known(spark: SparkSession, root: str) -> DataFrame:
    """The cohort with each key measurement's last known value and its age in minutes."""
    ages = {"2010": "FiO2Age", "3200": "PEEPAge", "20000700": "LeukocytesAge", "Temp": "TempAge"}
    rows = carry_forward(materialize(pipelines.ventilation_cohort(spark, root)), "PatientID", "DateTime",
                         {c: f"_{c}" for c in ages}, presets.GRID.chunk_seconds)
    return rows.select("PatientID", "DateTime", presets.COHORT.flag, *[F.col(f"_{c}.value").alias(c) for c in ages],
                       *[(seconds_between(f"_{c}.at", "DateTime") / 60).cast("bigint").alias(age) for c, age in ages.items()])


def pneumonia_incidence(spark: SparkSession, root: str, hours: int = 48) -> DataFrame:
    """Ventilator days, pneumonia cases and their rate per 1,000 ventilator days, by calendar year.

    A case is diagnosed at least ``hours`` after the patient's first flagged row.
    """
    days = materialize(flagged_rows(flagged_series(spark, root), presets.COHORT.flag)
                       .groupBy("PatientID", F.col("DateTime").cast("date").alias("Day")).agg(F.min("DateTime").alias("_first")))
    first = days.groupBy("PatientID").agg(F.min("_first").alias("_first"))
    cases = (read_outcomes(spark, root).where("Pneumonia").join(first, "PatientID")
             .where(F.col("DiagnosisTime") >= add_seconds("_first", hours * 3600)))
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    counted = (days.select(F.year("Day").alias("Year"), one.alias("VentilatorDays"), none.alias("Cases"))
               .unionByName(cases.select(F.year("DiagnosisTime").alias("Year"), none.alias("VentilatorDays"), one.alias("Cases"))))
    return (counted.groupBy("Year").agg(F.sum("VentilatorDays").alias("VentilatorDays"), F.sum("Cases").alias("Cases"))
            .withColumn("CasesPer1000Days", F.try_divide(F.col("Cases") * F.lit(1000.0), F.col("VentilatorDays"))))


def ventilator_day_surveillance(spark: SparkSession, root: str, days_apart: int = 14) -> DataFrame:
    """Lowest FiO2 and PEEP per ventilator day, and the onsets of lasting deterioration.

    An onset day follows two days on which a measure did not rise, and exceeds the
    first of them by 20 (FiO2) or 3 (PEEP) on itself and the next day. Onsets of a
    patient are at least ``days_apart`` days apart.
    """
    fio2 = F.when(F.col("2010").between(21, 100), F.col("2010"))
    peep = F.when(F.col("3200") >= 0, F.greatest(F.col("3200"), F.lit(5.0)))
    days = flagged_rows(flagged_series(spark, root, extra=("2010", "3200"))
                        .groupBy("PatientID", F.col("DateTime").cast("date").alias("Day"))
                        .agg(F.max(presets.COHORT.flag).alias("_ventilated"), F.min(fio2).alias("MinFiO2"),
                             F.min(peep).alias("MinPEEP")), "_ventilated")
    by_day = Window.partitionBy("PatientID").orderBy("Day")

    def worsens(measure: str, least: float) -> Column:
        stable = F.lag(measure, 2).over(by_day)
        before, own, after = (F.round(c - stable, 6) for c in (
            F.lag(measure).over(by_day), F.col(measure), F.lead(measure).over(by_day)))
        return F.coalesce((before <= 0) & (own >= least) & (after >= least), F.lit(False))

    in_a_row = ((F.lag("Day", 2).over(by_day) == F.date_sub("Day", 2)) & (F.lead("Day").over(by_day) == F.date_add("Day", 1)))
    judged = days.withColumn("_worse", F.coalesce(in_a_row, F.lit(False)) & (worsens("MinFiO2", 20) | worsens("MinPEEP", 3)))
    patients = judged.groupBy("PatientID").agg(
        F.collect_list(F.struct("Day", "MinFiO2", "MinPEEP")).alias("_days"),
        F.sort_array(F.collect_list(F.when(F.col("_worse"), F.col("Day")))).alias("_worse"))
    onsets = F.aggregate("_worse", F.array().cast("array<date>"), lambda found, day: F.when(
        (F.size(found) == 0) | (F.datediff(day, F.try_element_at(found, F.lit(-1))) >= days_apart),
        F.array_append(found, day)).otherwise(found))
    return (patients.select("PatientID", onsets.alias("_onsets"), F.explode("_days").alias("_day"))
            .select("PatientID", "_day.*", F.array_contains("_onsets", F.col("_day.Day")).alias("EventOnset")))


def _differs(a: Column, b: Column, kind: str) -> Column:
    """Whether two cells differ; NULL equals NULL, and doubles may differ by a billionth."""
    unequal = ~a.eqNullSafe(b)
    if kind != "double":
        return unequal
    return unequal & F.coalesce(F.abs(a - b) > F.greatest(F.abs(a), F.abs(b)) * 1e-9, F.lit(True))


def patients_with_later_readings(spark: SparkSession, root: str, roster: DataFrame, entered_by: str) -> DataFrame:
    """Patients of ``roster`` with a reading that feeds a grid and was not archived by ``entered_by``."""
    later = F.col("Entertime").isNull() | (F.col("Entertime") > F.lit(entered_by).cast("timestamp_ntz"))
    parts = []
    for spec in presets.SOURCES:
        readings = read_observations(spark, root, spec.name, (spec.entity, spec.time, "Entertime", spec.variable, spec.value))
        parts.append(kept_observations(readings.where(later), roster, spec, presets.ROSTER).select(F.col(spec.entity).alias("PatientID")))
    return reduce(DataFrame.unionByName, parts).distinct()


def cohort_release_diff(spark: SparkSession, root: str, entered_by: str = "2012-04-01 00:00:00") -> DataFrame:
    """Patients whose cohort rows differ between the readings archived by ``entered_by`` and all readings.

    A patient's cohort rows depend on that patient's readings alone, so both releases are
    built only for patients with readings that the earlier one lacks.
    """
    eligible = admitted_after(read_roster(spark, root), presets.COHORT.cutoff, presets.ROSTER)
    touched = materialize(patients_with_later_readings(spark, root, eligible, entered_by))
    earlier = pipelines.merge_sources(spark, root, roster=touched, entered_by=entered_by)
    keys = ["PatientID", "DateTime"]
    new = pipelines.ventilation_cohort(spark, root, pipelines.merge_sources(spark, root, roster=touched))
    cells = [(c, kind) for c, kind in new.dtypes if c not in keys]
    old, new = (release.select(*keys, F.struct(*[c for c, _ in cells]).alias(name)) for release, name in (
        (pipelines.ventilation_cohort(spark, root, earlier), "_old"), (new, "_new")))
    changed = F.lit(False)
    for c, kind in cells:
        changed = changed | _differs(F.col("_old")[c], F.col("_new")[c], kind)
    in_old, in_new = F.col("_old").isNotNull(), F.col("_new").isNotNull()
    # Sorted for the join by tasks whose share doesn't grow with the releases.
    tasks = tasks_for(old, new)
    return (old.repartition(tasks, *keys).join(new.repartition(tasks, *keys), keys, "full_outer").groupBy("PatientID")
            .agg(F.count_if(~in_old).alias("AddedRows"), F.count_if(~in_new).alias("RemovedRows"),
                 F.count_if(in_old & in_new & changed).alias("ChangedRows"),
                 F.max(in_old).alias("_was_in"), F.max(in_new).alias("_is_in"))
            .where("AddedRows + RemovedRows + ChangedRows > 0")
            .select("PatientID", F.when(~F.col("_was_in"), "entered").when(~F.col("_is_in"), "left").otherwise("changed")
                    .alias("Change"), "AddedRows", "RemovedRows", "ChangedRows"))


def _before(keys: list[str], order: list[str]) -> Column:
    """Rows (``_n``) of all earlier entries within ``keys``."""
    window = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("_n").over(window), F.lit(0))


def merged_roster_order(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Write the merged table in roster order, each patient's rows by time, and read it back.

    ``RowNumber`` counts from 1. Files in order of name, and rows in order within
    them, give the export's order. ``path`` must not exist yet; by default it is a
    new folder under the checkpoint folder. Row numbers are built from counts per
    block of positions, patient and day, so no task sees more than one block's
    patients or one patient's day.
    """
    merged = materialize(pipelines.merge_sources(spark, root))
    tasks = tasks_for(merged)
    merged = merged.withColumn("_chunk", chunk_index("DateTime", presets.GRID.chunk_seconds))
    positions = distinct_roster(read_roster(spark, root)).select(
        "PatientID", "Position", F.floor(F.col("Position") / BLOCK_POSITIONS).alias("_block"))
    counts = materialize(merged.groupBy("PatientID", "_chunk").agg(F.count("*").alias("_n")))
    patients = counts.groupBy("PatientID").agg(F.sum("_n").alias("_n")).join(positions, "PatientID")
    blocks = patients.groupBy("_block").agg(F.sum("_n").alias("_n")).select("_block", _before([], ["_block"]).alias("_block_start"))
    patients = (patients.withColumn("_start", _before(["_block"], ["Position", "PatientID"])).join(blocks, "_block")
                .select("PatientID", (F.col("_block_start") + F.col("_start")).alias("_start")))
    starts = (counts.withColumn("_day_start", _before(["PatientID"], ["_chunk"])).join(patients, "PatientID")
              .select("PatientID", "_chunk", (F.col("_start") + F.col("_day_start")).alias("_start")))
    place = F.row_number().over(Window.partitionBy("PatientID", "_chunk").orderBy("DateTime"))
    numbered = (merged.repartition(tasks, "PatientID", "_chunk").join(starts, ["PatientID", "_chunk"]).withColumn("RowNumber", F.col("_start") + place)
                .select("RowNumber", *[c for c in merged.columns if c != "_chunk"]))
    path = path or fresh_location(spark, "roster-order")
    files = merged.count() // FILE_ROWS + 1
    (numbered.repartitionById(files, F.floor((F.col("RowNumber") - 1) / FILE_ROWS).cast("int"))
     .sortWithinPartitions("RowNumber").write.parquet(path))
    return spark.read.schema(numbered.schema).parquet(path)

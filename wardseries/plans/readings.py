"""Jobs over the monitor readings and other raw sources without a dense grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.functions.columns import bucket_start
from wardseries.operators.clean import collapse_duplicates, drop_missing, keep_variables
from wardseries.operators.entities import restrict_to_roster
from wardseries.operators.grid import bucket_means, pivot_wide
from wardseries.session import ready_to_shuffle, tasks_for
from wardseries.sources import schemas
from wardseries.sources.tables import read_catalogue, read_long, read_observations, read_roster
from wardseries.specs import GridSpec

MONITOR_COLUMNS = ("PatientID", "Datetime", "Entertime", "VariableID", "Value", "Status")


def busiest_patient(spark: SparkSession, root: str) -> Column:
    """The patient with the most monitor rows (ties to the smaller ID), as a scalar subquery."""
    counts = read_observations(spark, root, "monvals", ("PatientID",)).groupBy("PatientID").count()
    return counts.orderBy(F.col("count").desc(), "PatientID").limit(1).select("PatientID").scalar()


def patient_monitor_readings(spark: SparkSession, root: str, patient: int | None = None) -> DataFrame:
    """Every raw monitor reading of one patient, unchanged (NaN kept); by default the busiest patient.

    With a literal ``patient`` the equality is pushed into the Parquet scan, and
    files clustered by patient skip every row group of other patients.
    """
    monvals = read_observations(spark, root, "monvals", MONITOR_COLUMNS)
    target = F.lit(patient) if patient is not None else busiest_patient(spark, root)
    return monvals.where(F.col("PatientID") == target)


def kept_monitor_rows(spark: SparkSession, root: str, columns=MONITOR_COLUMNS, tasks: int = 1) -> DataFrame:
    """Monitor rows with a valid value, a listed variable and a roster patient, to be shuffled into ``tasks`` partitions if given."""
    spec = presets.MONITOR
    stored = ready_to_shuffle(read_observations(spark, root, "monvals", columns), tasks, "PatientID", "Datetime")
    rows = keep_variables(drop_missing(stored), spec.variables)
    return restrict_to_roster(rows, read_roster(spark, root))


def clean_monitor_readings(spark: SparkSession, root: str) -> DataFrame:
    """Usable monitor readings: valid value, listed variable, roster patient; repeats kept."""
    return kept_monitor_rows(spark, root)


def collapse_duplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    """Mean of the valid monitor values sharing patient, exact time and variable, with their count."""
    monvals = read_observations(spark, root, "monvals", ("PatientID", "Datetime", "VariableID", "Value"))
    return collapse_duplicates(monvals, ("PatientID", "Datetime", "VariableID"))


def pivot_exact_times(spark: SparkSession, root: str) -> DataFrame:
    """Wide monitor table on exact measurement times, one mean column per listed variable."""
    kept = kept_monitor_rows(spark, root, ("PatientID", "Datetime", "VariableID", "Value"))
    spec = presets.MONITOR
    return pivot_wide(kept, spec, tasks_for(read_observations(spark, root, spec.name))).select("PatientID", "Datetime", *spec.columns)


def hourly_means_sparse(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the listed monitor variables, only for hours holding data."""
    spec = presets.MONITOR
    tasks = tasks_for(read_observations(spark, root, spec.name))
    kept = kept_monitor_rows(spark, root, ("PatientID", "Datetime", "VariableID", "Value"), tasks)
    means = bucket_means(kept, spec, GridSpec(step_seconds=3600), tasks)
    return means.select("PatientID", F.col("Datetime").alias("Hour"), *spec.columns)


def minute_means_long(spark: SparkSession, root: str) -> DataFrame:
    """Per source, patient, variable and minute: mean over exact times of per-time means.

    Every variable takes part. One shuffle by (patient, minute) serves both
    aggregation levels.
    """
    long = read_long(spark, root, tables=tuple(schemas.OBSERVATION_TABLES),
                     columns=("Source", "PatientID", "Time", "VariableID", "Value"))
    tasks = tasks_for(long)
    kept = restrict_to_roster(ready_to_shuffle(long, tasks, "PatientID", "Time").where(F.col("Value").isNotNull()), read_roster(spark, root))
    per_time = (kept.withColumn("Minute", bucket_start("Time", 60))
                    .repartition(tasks, "PatientID", "Minute")
                    .groupBy("Source", "PatientID", "VariableID", "Minute", "Time")
                    .agg(F.avg("Value").alias("_m"), F.count(F.lit(1)).alias("_n")))
    return (per_time.groupBy("Source", "PatientID", "VariableID", "Minute")
                    .agg(F.avg("_m").alias("Value"), F.sum("_n").alias("Readings")))


def redundant_channels(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of variables with readings in the same minutes of a patient: how close they are and how they correlate.

    Minute means outside the catalogue's plausible bounds are left out. A minute's
    readings are gathered first, at most one per variable, and whole days of a patient
    stay together, so that most pairs are summed up before they are shuffled.
    """
    bounds = read_catalogue(spark, root).select("VariableID", "LowerBound", "UpperBound")
    means = minute_means_long(spark, root).withColumn("Value", F.round("Value", 6)).join(bounds, "VariableID", "left")
    plausible = F.coalesce(F.col("Value") >= F.col("LowerBound"), F.lit(True)) & F.coalesce(F.col("Value") <= F.col("UpperBound"), F.lit(True))
    minutes = (means.where(plausible).groupBy("PatientID", "Minute")
               .agg(F.sort_array(F.collect_list(F.struct("VariableID", "Source", "Value"))).alias("_all")).where(F.size("_all") > 1)
               .repartition("PatientID", F.col("Minute").cast("date")))
    pairs = (minutes.select("PatientID", "_all", F.posexplode("_all").alias("_at", "a"))
             .select("PatientID", "a", F.explode(F.slice("_all", F.col("_at") + 2, F.size("_all"))).alias("b")))
    a, b = F.col("a.Value"), F.col("b.Value")
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (pairs.groupBy(F.col("a.Source").alias("SourceA"), F.col("a.VariableID").alias("VariableA"),
                          F.col("b.Source").alias("SourceB"), F.col("b.VariableID").alias("VariableB"))
            .agg(F.count("*").alias("Minutes"), F.countDistinct("PatientID").alias("Patients"), F.avg(F.abs(a - b)).alias("MeanAbsDiff"),
                 F.when(varied, F.round(correlation, 6)).alias("Correlation")))

"""Data-quality reports over the raw observation tables.

All reports start from the long view of the four observation tables (one row
per stored row, repeats kept, ``Source`` the table name and ``Time`` its
measured time). They are single aggregations with map-side combining, so a hot
patient, variable or group of copies is reduced inside each task before any
shuffle. Catalogue joins broadcast the fixed-size variable catalogue; roster
joins are planned by Spark from the roster's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.functions.columns import is_valid, seconds_between
from wardseries.operators.entities import distinct_roster
from wardseries.sources.sinks import write_table
from wardseries.sources.tables import read_catalogue, read_long, read_roster

LONG_COLUMNS = ("Source", "PatientID", "Time", "VariableID", "Value", "Entertime", "Status")


def _valid_count(c: str = "Value"):
    return F.count_if(is_valid(c))


def long_observations(spark: SparkSession, root: str) -> DataFrame:
    """The four observation tables as one long table, NaN values as NULL."""
    return read_long(spark, root)


def readings_per_patient_variable(spark: SparkSession, root: str) -> DataFrame:
    """Per source, patient and variable: rows, valid rows, value range and time span."""
    return (read_long(spark, root, columns=("Source", "PatientID", "VariableID", "Time", "Value"))
            .groupBy("Source", "PatientID", "VariableID")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.count("Value").alias("ValidRows"),
                 F.avg("Value").alias("MeanValue"),
                 F.min("Value").alias("MinValue"),
                 F.max("Value").alias("MaxValue"),
                 F.min("Time").alias("FirstTime"),
                 F.max("Time").alias("LastTime")))


def variable_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per source and variable: missing values, distinct patients and value distribution."""
    raw = read_long(spark, root, columns=("Source", "PatientID", "VariableID", "Value"), nan_as_null=False)
    valid = F.when(is_valid("Value"), F.col("Value"))
    return (raw.groupBy("Source", "VariableID")
               .agg(F.count(F.lit(1)).alias("Rows"),
                    F.count_if(F.col("Value").isNull()).alias("NullValues"),
                    F.count_if(F.isnan("Value")).alias("NaNValues"),
                    F.countDistinct("PatientID").alias("Patients"),
                    F.min(valid).alias("MinValue"),
                    F.max(valid).alias("MaxValue"),
                    F.avg(valid).alias("MeanValue"),
                    F.stddev_samp(valid).alias("StddevValue")))


def duplicate_readings_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys (source, patient, time, variable) stored more than once, with distinct valid values."""
    return (read_long(spark, root, columns=("Source", "PatientID", "Time", "VariableID", "Value", "Entertime"))
            .groupBy("Source", "PatientID", "Time", "VariableID")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.countDistinct("Value").alias("DistinctValues"),
                 F.max("Entertime").alias("LastEntered"))
            .where(F.col("Rows") >= 2))


def orphan_observations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of patients missing from the roster, per source and patient."""
    roster = read_roster(spark, root).select("PatientID")
    return (read_long(spark, root, columns=("Source", "PatientID", "Time"))
            .join(roster, on="PatientID", how="left_anti")
            .groupBy("Source", "PatientID")
            .agg(F.count(F.lit(1)).alias("Rows"), F.min("Time").alias("FirstTime"),
                 F.max("Time").alias("LastTime")))


def out_of_range_values(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued variable with valid values: how many fall below or above its bounds."""
    bounds = read_catalogue(spark, root).select("VariableID", "LowerBound", "UpperBound")
    v = F.col("Value")
    return (read_long(spark, root, columns=("Source", "VariableID", "Value"))
            .where(v.isNotNull())
            .join(bounds, on="VariableID")
            .groupBy("Source", "VariableID", "LowerBound", "UpperBound")
            .agg(F.count(F.lit(1)).alias("ValidRows"),
                 F.count_if(v < F.col("LowerBound")).alias("BelowLower"),
                 F.count_if(F.col("UpperBound").isNotNull() & (v > F.col("UpperBound"))).alias("AboveUpper"))
            .select("Source", "VariableID", "LowerBound", "UpperBound", "ValidRows", "BelowLower", "AboveUpper"))


def uncatalogued_variables(spark: SparkSession, root: str) -> DataFrame:
    """Variables present in the observation tables but absent from the catalogue."""
    catalogue = read_catalogue(spark, root).select("VariableID")
    return (read_long(spark, root, columns=("Source", "PatientID", "VariableID"))
            .join(catalogue, on="VariableID", how="left_anti")
            .groupBy("Source", "VariableID")
            .agg(F.count(F.lit(1)).alias("Rows"), F.countDistinct("PatientID").alias("Patients")))


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive delay per source and variable: late (over an hour), negative and largest lag."""
    lag = seconds_between("Time", "Entertime")
    return (read_long(spark, root, columns=("Source", "VariableID", "Time", "Entertime"))
            .select("Source", "VariableID", lag.alias("Lag"))
            .groupBy("Source", "VariableID")
            .agg(F.count(F.lit(1)).alias("Rows"),
                 F.count_if(F.col("Lag") > 3600).alias("LateRows"),
                 F.count_if(F.col("Lag") < 0).alias("NegativeLag"),
                 F.max("Lag").alias("MaxLagSeconds")))


def readings_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Rows, valid rows and patients per source and entry status code."""
    return (read_long(spark, root, columns=("Source", "Status", "PatientID", "Value"))
            .groupBy("Source", "Status")
            .agg(F.count(F.lit(1)).alias("Rows"), F.count("Value").alias("ValidRows"),
                 F.countDistinct("PatientID").alias("Patients")))


def readings_before_admission(spark: SparkSession, root: str) -> DataFrame:
    """Rows measured before the patient's admission, per source and patient."""
    admitted = (distinct_roster(read_roster(spark, root))
                .where(F.col("AdmissionTime").isNotNull())
                .select("PatientID", "AdmissionTime"))
    return (read_long(spark, root, columns=("Source", "PatientID", "Time"))
            .join(admitted, on="PatientID")
            .where(F.col("Time") < F.col("AdmissionTime"))
            .groupBy("Source", "PatientID", "AdmissionTime")
            .agg(F.count(F.lit(1)).alias("EarlyRows"), F.min("Time").alias("Earliest"))
            .select("Source", "PatientID", "AdmissionTime", "EarlyRows", "Earliest"))


def source_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Rows, valid rows and patients per source and calendar month of measurement."""
    month = F.trunc(F.col("Time").cast("date"), "month")
    return (read_long(spark, root, columns=("Source", "PatientID", "Time", "Value"))
            .groupBy("Source", month.alias("Month"))
            .agg(F.count(F.lit(1)).alias("Rows"), F.count("Value").alias("ValidRows"),
                 F.countDistinct("PatientID").alias("Patients")))


def labelled_observations(spark: SparkSession, root: str) -> DataFrame:
    """Long rows with the catalogue's variable name and unit (NULL when uncatalogued)."""
    labels = read_catalogue(spark, root).select("VariableID", "VariableName", "Unit")
    return read_long(spark, root).join(labels, on="VariableID", how="left").select(
        *LONG_COLUMNS, "VariableName", "Unit")


REASONS = ("missing_value", "unknown_patient", "unknown_variable", "wrong_source", "out_of_range",
           "entered_early")


def with_reasons(long: DataFrame, roster: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Long rows with ``Reason``: the first failed check, or NULL for a clean row.

    Checks in order: missing_value, unknown_patient, unknown_variable,
    wrong_source, out_of_range, entered_early.
    """
    known = roster.select("PatientID").distinct().withColumn("_known", F.lit(True))
    cat = catalogue.select("VariableID", F.col("Source").alias("_cat_source"), "LowerBound", "UpperBound",
                           F.lit(True).alias("_catalogued"))
    v = F.col("Value")
    reason = (F.when(v.isNull(), F.lit("missing_value"))
               .when(F.col("_known").isNull(), F.lit("unknown_patient"))
               .when(F.col("_catalogued").isNull(), F.lit("unknown_variable"))
               .when(F.col("_cat_source") != F.col("Source"), F.lit("wrong_source"))
               .when((v < F.col("LowerBound")) | (F.col("UpperBound").isNotNull() & (v > F.col("UpperBound"))),
                     F.lit("out_of_range"))
               .when(F.col("Entertime") < F.col("Time"), F.lit("entered_early")))
    return (long.join(known, on="PatientID", how="left")
                .join(cat, on="VariableID", how="left")
                .select(*LONG_COLUMNS, reason.alias("Reason")))


def validate_observations(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined long rows with the reason each failed validation."""
    checked = with_reasons(read_long(spark, root), read_roster(spark, root), read_catalogue(spark, root))
    return checked.where(F.col("Reason").isNotNull())


def write_validated(spark: SparkSession, root: str, clean_path: str, quarantine_path: str,
                    mode: str = "errorifexists") -> None:
    """Write clean rows and quarantined rows (with their reason) to two tables.

    Both tables are cut from the same checked rows by whether a reason applies,
    so clean plus quarantined rows always equal the input rows.
    """
    checked = with_reasons(read_long(spark, root), read_roster(spark, root), read_catalogue(spark, root))
    write_table(checked.where(F.col("Reason").isNull()).drop("Reason"), clean_path, mode)
    write_table(checked.where(F.col("Reason").isNotNull()), quarantine_path, mode)


def latest_reading_per_key(spark: SparkSession, root: str) -> DataFrame:
    """One reading per (source, patient, time, variable): the last entered version.

    Ties on entry time go to the greater value (NULL lowest), then the greater
    status. ``max`` over a struct compares field by field with NULL lowest, and
    combines map-side, so a key stored many times is reduced before the shuffle.
    """
    best = F.max(F.struct("Entertime", "Value", "Status")).alias("_best")
    return (read_long(spark, root)
            .groupBy("Source", "PatientID", "Time", "VariableID")
            .agg(best)
            .select("Source", "PatientID", "Time", "VariableID", "_best.Value", "_best.Entertime",
                    "_best.Status"))


def dedupe_exact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per observation table: input rows, distinct rows and removed exact repeats.

    Rows are compared on every stored column; NaN equals NaN and NULL equals NULL,
    as in Spark's grouping.
    """
    parts = []
    for name in ("monvals", "dervals", "labres", "observrec"):
        df = spark.read.parquet(f"{root}/{name}.parquet")
        parts.append(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
                       .agg(F.sum("_copies").alias("InputRows"), F.count(F.lit(1)).alias("DistinctRows"))
                       .select(F.lit(name).alias("Source"), "InputRows", "DistinctRows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("Source", F.coalesce("InputRows", F.lit(0)).alias("InputRows"), "DistinctRows",
                      (F.coalesce("InputRows", F.lit(0)) - F.col("DistinctRows")).alias("RemovedRows"))


def write_deduplicated(spark: SparkSession, root: str, target: str, mode: str = "errorifexists") -> None:
    """Write each observation table without exact repeats, all columns kept, to ``target/<name>.parquet``."""
    for name in ("monvals", "dervals", "labres", "observrec"):
        write_table(spark.read.parquet(f"{root}/{name}.parquet").dropDuplicates(), f"{target}/{name}.parquet", mode)


def hot_patients_topk(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` patients with the most monitor rows (ties to the smaller ID) and their share."""
    monvals = spark.read.parquet(f"{root}/monvals.parquet").select("PatientID")
    counts = monvals.groupBy("PatientID").agg(F.count(F.lit(1)).alias("Rows"))
    total = monvals.select(F.count(F.lit(1))).scalar()
    top = counts.orderBy(F.col("Rows").desc(), F.col("PatientID")).limit(k)
    return top.select("PatientID", "Rows", (F.col("Rows") / total).alias("Share"),
                      F.row_number().over(Window.orderBy(F.col("Rows").desc(), F.col("PatientID")))
                       .cast("int").alias("Rank"))

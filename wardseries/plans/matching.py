"""Case-control studies of ventilator-associated pneumonia.

Each case is compared with patients of the same sex who were ventilated as long
without pneumonia, preferably of the same age and from the same time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.functions.columns import add_seconds, seconds_between
from wardseries.operators.entities import distinct_roster
from wardseries.plans.analysis import flagged_series
from wardseries.plans.stats import exact_medians
from wardseries.session import materialize
from wardseries.sources.tables import read_outcomes, read_roster

DAY = 86_400
MEASURES = {"2010": "FiO2", "3200": "PEEP", "20000700": "Leukocytes", "Temp": "Temp"}


def ventilated_patients(flagged: DataFrame, roster: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per ventilated patient of known sex, birth year and outcome, with first and last flagged time."""
    stays = flagged.where(presets.COHORT.flag).groupBy("PatientID").agg(F.min("DateTime").alias("Start"), F.max("DateTime").alias("End"))
    return (stays.join(distinct_roster(roster).select("PatientID", "Sex", "BirthYear"), "PatientID")
            .join(outcomes, "PatientID").where("Sex is not null and BirthYear is not null"))


def match_controls(patients: DataFrame, hours: int = 48, controls: int = 4) -> DataFrame:
    """The best ``controls`` for each case among ``patients`` (see ``ventilated_patients``), best first.

    A case is diagnosed at least ``hours`` after ventilation began. A control was
    ventilated for the same delay and had no pneumonia by then, so a case is never its
    own control. Nearest birth year comes first, then nearest start, then smallest
    PatientID; a patient may serve several cases.

    Counts per sex, birth year and whole day of stay show beforehand which birth years
    can hold one of a case's best controls, and only patients of those years are
    compared with it. Among many patients that is mostly the case's own year.
    """
    cases = (patients.where(F.col("Pneumonia") & (F.col("DiagnosisTime") >= add_seconds("Start", hours * 3600)))
             .select(F.col("PatientID").alias("CaseID"), "Sex", "BirthYear", F.col("Start").alias("_case_start"),
                     (F.col("DiagnosisTime") - F.col("Start")).alias("_delay"),
                     F.floor(seconds_between("Start", "DiagnosisTime") / DAY).alias("_delay_days")))
    free_until = F.when(F.col("Pneumonia"), F.least("End", "DiagnosisTime")).otherwise(F.col("End"))
    candidates = (patients.where(~F.col("Pneumonia") | (F.col("DiagnosisTime") > F.col("Start")))
                  .select(F.col("PatientID").alias("ControlID"), "Sex", F.col("BirthYear").alias("_year"), "Start", "End",
                          F.when(F.col("Pneumonia"), F.col("DiagnosisTime")).alias("_diagnosed"),
                          F.floor(seconds_between("Start", free_until) / DAY).alias("_free_days")))

    # A stay with more free days than the delay has is a control for certain; one with as many may be.
    kinds = ["Sex", "BirthYear", "_delay_days"]
    stock = candidates.groupBy("Sex", "_year", "_free_days").agg(F.count("*").alias("_n"))
    nearer = Window.partitionBy(*kinds).orderBy("_distance").rangeBetween(Window.unboundedPreceding, -1)
    certain = F.sum(F.when(F.col("_free_days") > F.col("_delay_days"), F.col("_n")).otherwise(0)).over(nearer)
    years = (cases.select(*kinds).distinct().join(stock, "Sex").where("_free_days >= _delay_days")
             .withColumn("_distance", F.abs(F.col("BirthYear") - F.col("_year")))
             .withColumn("_certain", F.coalesce(certain, F.lit(0))).where(F.col("_certain") < controls)
             .select(*kinds, "_year").distinct())

    reference = F.col("Start") + F.col("_delay")
    best = Window.partitionBy("CaseID").orderBy(
        F.abs(F.col("BirthYear") - F.col("_year")), F.abs(seconds_between("_case_start", "Start")), "ControlID")
    return (cases.join(years, kinds).join(candidates, ["Sex", "_year"])
            .where((F.col("End") >= reference) & (F.col("_diagnosed").isNull() | (F.col("_diagnosed") > reference)))
            .withColumn("Rank", F.row_number().over(best)).where(F.col("Rank") <= controls)
            .select("CaseID", "Rank", "ControlID", reference.alias("ReferenceTime")))


def pneumonia_case_controls(spark: SparkSession, root: str) -> DataFrame:
    """Four matched controls for each case of ventilator-associated pneumonia, with the time that matches its diagnosis."""
    return match_controls(materialize(ventilated_patients(flagged_series(spark, root), read_roster(spark, root), read_outcomes(spark, root))))


def pneumonia_onset_course(spark: SparkSession, root: str) -> DataFrame:
    """Key measurements by day around a diagnosis, cases against their controls.

    Each case and each of its controls gives one series, reduced to daily medians; a
    row of the result holds the medians over all series, so long stays don't weigh more.
    """
    rows = materialize(flagged_series(spark, root, extra=tuple(MEASURES)))
    outcomes = read_outcomes(spark, root)
    matches = materialize(match_controls(materialize(ventilated_patients(rows, read_roster(spark, root), outcomes))))
    cases = matches.select("CaseID").distinct().join(outcomes, F.col("CaseID") == F.col("PatientID"))
    series = cases.select(F.lit("case").alias("Role"), "CaseID", F.lit(0).alias("Rank"), "PatientID", F.col("DiagnosisTime").alias("_anchor"))
    series = series.unionByName(matches.select(F.lit("control").alias("Role"), "CaseID", "Rank", F.col("ControlID").alias("PatientID"),
                                               F.col("ReferenceTime").alias("_anchor")))
    day = F.floor(seconds_between("_anchor", "DateTime") / DAY).cast("int")
    daily = materialize(rows.join(series, "PatientID").groupBy("Role", "CaseID", "Rank", day.alias("Day"))
                        .agg(*[F.median(column).alias(name) for column, name in MEASURES.items()]))
    cells = daily.unpivot(["Role", "Day"], list(MEASURES.values()), "_measure", "_value").where("_value is not null")
    medians = (exact_medians(cells, ["Role", "Day", "_measure"], "_value").groupBy("Role", "Day")
               .agg(*[F.max(F.when(F.col("_measure") == name, F.col("Median"))).alias(name) for name in MEASURES.values()]))
    return (daily.groupBy("Role", "Day").agg(F.count("*").alias("Series")).join(medians, ["Role", "Day"], "left")
            .select("Role", "Day", "Series", *MEASURES.values()))

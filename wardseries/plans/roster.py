"""Roster jobs: clean roster, cutoff eligibility and admission order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.operators.entities import admitted_after, distinct_roster
from wardseries.operators.sequence import row_index
from wardseries.sources.tables import read_roster


def roster_dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per patient; repeated exports are identical, so any copy gives the values."""
    return distinct_roster(read_roster(spark, root)).select(
        "PatientID", "AdmissionTime", "Sex", "BirthYear", "Position")


def eligible_patients(spark: SparkSession, root: str, cutoff: str = presets.COHORT.cutoff) -> DataFrame:
    """Patients admitted strictly after the cutoff (NULL admission times are out)."""
    return admitted_after(distinct_roster(read_roster(spark, root)), cutoff).select("PatientID", "AdmissionTime")


def admission_rank(spark: SparkSession, root: str) -> DataFrame:
    """Patients numbered 1, 2, ... in order of admission, ties by PatientID.

    Numbering runs per week of admission with weekly offsets, so the ranking
    never pulls the whole roster into a single partition.
    """
    admitted = (distinct_roster(read_roster(spark, root))
                .where(F.col("AdmissionTime").isNotNull())
                .select("PatientID", "AdmissionTime"))
    ranked = row_index(admitted, None, "AdmissionTime", 7 * 86400, index="_idx", tiebreak=("PatientID",))
    return ranked.select("PatientID", "AdmissionTime", (F.col("_idx") + 1).alias("Rank"))

"""Comparison of rules for mechanical ventilation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.functions.columns import nan_to_null
from wardseries.operators.entities import admitted_after
from wardseries.operators.flags import keep_any_present
from wardseries.operators.sequence import halo_window, row_index
from wardseries.plans.pipelines import merge_sources
from wardseries.session import materialize, tasks_for
from wardseries.sources.tables import read_roster


def ventilation_rule_study(spark: SparkSession, root: str, thresholds: tuple[float, ...] = (1, 5, 10, 20),
                           reaches: tuple[int, ...] = (0, 3, 10, 60)) -> DataFrame:
    """How the cohort changes if the signal must exceed another threshold, or may lie more or fewer rows away.

    One row for each threshold and reach: the cohort's patients, rows and flagged rows, and
    the patients it adds to and drops from the present cohort. The greatest signal within
    each reach answers all thresholds, so the merged table is flagged once for all rules.
    """
    rule = presets.COHORT
    eligible = admitted_after(read_roster(spark, root), rule.cutoff, presets.ROSTER)
    merged = materialize(merge_sources(spark, root, roster=eligible).select("PatientID", "DateTime", rule.signal, *(
        c for c in rule.key_columns if c != rule.signal)))
    frames = {f"_{r}": (r, r) for r in reaches} | {"_present": (rule.before, rule.after)}
    peaks = {name: lambda w, b=before, a=after: F.max(nan_to_null(rule.signal)).over(w.rowsBetween(-b, a))
             for name, (before, after) in frames.items()}
    tasks = tasks_for(merged)
    rows = keep_any_present(halo_window(
        row_index(merged, "PatientID", "DateTime", presets.GRID.chunk_seconds, tasks=tasks), "PatientID", "_idx",
        max(1, rule.before, rule.after, *reaches), peaks, tasks=tasks), rule.key_columns)

    rules = [(float(t), r, f"_flagged_{i}_{r}") for i, t in enumerate(thresholds) for r in reaches]
    patients = rows.groupBy("PatientID").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_present") > rule.threshold).alias("_now"),
        *[F.count_if(F.col(f"_{r}") > t).alias(name) for t, r, name in rules])
    now = F.col("_now") > 0
    counts = patients.agg(*[F.struct(
        F.count_if(F.col(name) > 0).alias("Patients"), F.coalesce(F.sum(F.when(F.col(name) > 0, F.col("_rows"))), F.lit(0)).alias("Rows"),
        F.coalesce(F.sum(name), F.lit(0)).alias("FlaggedRows"), F.count_if((F.col(name) > 0) & ~now).alias("AddedPatients"),
        F.count_if((F.col(name) == 0) & now).alias("DroppedPatients")).alias(name) for _, _, name in rules])
    return counts.select(F.explode(F.array(*[F.struct(F.lit(t).alias("Threshold"), F.lit(r).alias("Reach"), F.col(name).alias("_of"))
                                             for t, r, name in rules])).alias("_rule")).select("_rule.Threshold", "_rule.Reach", "_rule._of.*")

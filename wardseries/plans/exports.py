"""Tables that leave the library: results of jobs written to a folder of the caller's choice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardseries.plans import analysis, quality, roster
from wardseries.sources.sinks import write_series

# Job and the columns its table is clustered by, so that a patient's rows are found without reading the rest.
EXPORTS = {
    "cohort_hourly_export": (analysis.cohort_hourly_export, "PatientID", "DateTime"),
    "export_merged_long": (analysis.export_merged_long, "PatientID", "DateTime"),
    "latest_reading_per_key": (quality.latest_reading_per_key, "PatientID", "Time"),
    "roster_dedup": (roster.roster_dedup, "PatientID", "AdmissionTime"),
}


def write_export(spark: SparkSession, root: str, name: str, path: str) -> DataFrame:
    """Run the job ``name`` and write its result to ``path``, which must not exist yet; returns the written table."""
    job, entity, time = EXPORTS[name]
    write_series(job(spark, root), path, entity, time)
    return spark.read.parquet(path)

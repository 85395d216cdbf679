"""Stage, analysis, reading, roster and event jobs against their reference SQL.

The dirty tables hold NULLs, repeated rows and repeated keys; the smallest
generated scale carries the long-stay patient and every source.
"""

import os

import pyarrow.parquet as pq
import pytest
from wardseries.plans import analysis, events, matching, pipelines, readings, roster, stats, studies

JOBS = {
    "regularise_monitor": pipelines.regularise_monitor,
    "regularise_derived": pipelines.regularise_derived,
    "regularise_lab": pipelines.regularise_lab,
    "regularise_observation": pipelines.regularise_observation,
    "merge_sources": pipelines.merge_sources,
    "merged_sample": pipelines.merged_sample,
    "ventilation_flags": pipelines.ventilation_flags,
    "ventilation_cohort": pipelines.ventilation_cohort,
    "hourly_grid_merged": analysis.hourly_grid_merged,
    "cohort_hourly_export": analysis.cohort_hourly_export,
    "ventilation_episodes": analysis.ventilation_episodes,
    "merged_hourly_episodes": analysis.merged_hourly_episodes,
    "merged_roster_order": studies.merged_roster_order,
    "cohort_last_known": studies.cohort_last_known,
    "cohort_release_diff": studies.cohort_release_diff,
    "pneumonia_incidence": studies.pneumonia_incidence,
    "pneumonia_case_controls": matching.pneumonia_case_controls,
    "pneumonia_onset_course": matching.pneumonia_onset_course,
    "ventilator_day_surveillance": studies.ventilator_day_surveillance,
    "first_ventilation": analysis.first_ventilation,
    "patients_ever_ventilated": analysis.patients_ever_ventilated,
    "cohort_patient_summary": analysis.cohort_patient_summary,
    "cohort_eligibility": analysis.cohort_eligibility,
    "cohort_by_admission_year": analysis.cohort_by_admission_year,
    "spo2_channel_agreement": analysis.spo2_channel_agreement,
    "merged_variable_coverage": analysis.merged_variable_coverage,
    "merged_key_provenance": analysis.merged_key_provenance,
    "daily_patient_means": analysis.daily_patient_means,
    "export_merged_long": analysis.export_merged_long,
    "roster_without_data": analysis.roster_without_data,
    "merged_patient_lookup": analysis.merged_patient_lookup,
    "grid_gap_report": analysis.grid_gap_report,
    "grid_size_plan": analysis.grid_size_plan,
    "stay_span": analysis.stay_span,
    "daily_census": analysis.daily_census,
    "concept_channel_counts": analysis.concept_channel_counts,
    "roster_dedup": roster.roster_dedup,
    "eligible_patients": roster.eligible_patients,
    "admission_rank": roster.admission_rank,
    "patient_monitor_readings": readings.patient_monitor_readings,
    "clean_monitor_readings": readings.clean_monitor_readings,
    "collapse_duplicate_readings": readings.collapse_duplicate_readings,
    "pivot_exact_times": readings.pivot_exact_times,
    "minute_means_long": readings.minute_means_long,
    "hourly_means_sparse": readings.hourly_means_sparse,
    "redundant_channels": readings.redundant_channels,
    "events_hourly_grid": events.events_hourly_grid,
    "events_merge_hourly": events.events_merge_hourly,
    "events_merged_sample": events.events_merged_sample,
    "events_cohort": events.events_cohort,
    "arrival_lag_stats": stats.arrival_lag_stats,
}


def test_ordered_export_is_stored_in_order(spark, data_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(studies, "FILE_ROWS", 20_000)
    path = os.path.join(scratch_dir, "export")
    rows = studies.merged_roster_order(spark, os.path.join(data_dir, "sf0.001"), path).count()
    files = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    stored = [n for f in files for n in pq.read_table(os.path.join(path, f), columns=["RowNumber"])["RowNumber"].to_pylist()]
    assert len(files) > 1 and stored == list(range(1, rows + 1))

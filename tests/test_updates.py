"""Update jobs in ordinary situations: nothing to write, repeated and interrupted runs. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests import golden
from wardseries import presets
from wardseries.operators import entities
from wardseries.operators.entities import sample_entities
from wardseries.operators.grid import regularise
from wardseries.plans import incremental, pipelines
from wardseries.plans.stats import trim_outliers
from wardseries.sources import revisions
from wardseries.sources.revisions import add_revision, last_revision, read_current
from wardseries.sources.sinks import write_series
from wardseries.sources.tables import read_roster, table_path
from wardseries.streaming import jobs

KEYS = ("PatientID", "DateTime")


def rows(spark, ids, value=0.0):
    return spark.createDataFrame([(i, value) for i in ids], "PatientID bigint, Value double").withColumn(
        "DateTime", F.lit("2010-01-01").cast("timestamp_ntz"))


def content(df):
    return sorted(map(tuple, df.select(sorted(df.columns)).collect()), key=repr)


@pytest.fixture()
def case(spark, scratch_dir):
    return golden.write_tables(spark, f"{scratch_dir}/tables")


def test_last_revision_of_each_patient_counts(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    assert last_revision(spark, target) == 0
    add_revision(rows(spark, []), target, rows(spark, []), *KEYS)
    assert read_current(spark, target, *KEYS).columns == ["PatientID", "Value", "DateTime"]
    assert read_current(spark, target, *KEYS).count() == 0
    add_revision(rows(spark, [1, 2, 3]), target, rows(spark, [1, 2, 3]), *KEYS)
    add_revision(rows(spark, [2, 4], 5.0), target, rows(spark, [2, 3, 4]), *KEYS)
    add_revision(rows(spark, []), target, rows(spark, []), *KEYS)
    found = {r.PatientID: r.Value for r in read_current(spark, target, *KEYS).collect()}
    assert found == {1: 0.0, 2: 5.0, 4: 5.0}


@pytest.mark.parametrize("sent", [entities.SENT_ENTITIES, 0])
def test_current_rows_are_found_without_sorting_them(spark, scratch_dir, monkeypatch, sent):
    """Else one task would sort all rows of many patients once Spark no longer broadcasts what says which are current."""
    monkeypatch.setattr(entities, "SENT_ENTITIES", sent)
    target = f"{scratch_dir}/table"
    add_revision(rows(spark, [1, 2, 3]), target, rows(spark, [1, 2, 3]), *KEYS)
    add_revision(rows(spark, [2], 5.0), target, rows(spark, [2, 3]), *KEYS)
    current = read_current(spark, target, *KEYS)
    assert {r.PatientID: r.Value for r in current.collect()} == {1: 0.0, 2: 5.0}
    assert "SortMergeJoin" not in current._jdf.queryExecution().executedPlan().toString()


def test_late_readings_are_folded_in_without_sorting_the_grid(spark, scratch_dir, case):
    target, cut = f"{scratch_dir}/grid", "2010-03-01 10:03:00"
    early = spark.read.parquet(table_path(case, "monvals")).where(F.col("Entertime") <= F.lit(cut).cast("timestamp_ntz"))
    roster = read_roster(spark, case)
    add_revision(regularise(early, roster, presets.MONITOR), target, roster.select("PatientID"), "PatientID", "Datetime")
    found = incremental.upsert_late_readings(spark, case, target, cut)
    assert content(found) == content(pipelines.regularise_monitor(spark, case)) != content(early)
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def no_wide_shuffle(monkeypatch):
    """Refuses to shuffle and sort the rows of a finished grid, of which a task would hold very many."""
    def refuse(*args, **options):
        raise AssertionError("the grid's rows are shuffled again")

    monkeypatch.setattr(revisions, "write_series", refuse)


def test_late_readings_are_written_without_shuffling_the_grid(spark, scratch_dir, case, no_wide_shuffle):
    target, cut = f"{scratch_dir}/grid", "2010-03-01 10:03:00"
    early = spark.read.parquet(table_path(case, "monvals")).where(F.col("Entertime") <= F.lit(cut).cast("timestamp_ntz"))
    patients = read_roster(spark, case).select("PatientID")
    grid = regularise(early, patients, presets.MONITOR, cluster=True)
    add_revision(grid, target, patients, "PatientID", "Datetime", clustered_rows=True)
    found = incremental.upsert_late_readings(spark, case, target, cut)
    assert content(found) == content(pipelines.regularise_monitor(spark, case)) != content(grid)
    # One file for a small update's rows and one for the patients that they complete.
    assert len([f for f in found.inputFiles() if "Revision=2" in f]) == 2


def test_streamed_readings_are_written_without_shuffling_the_grid(spark, scratch_dir, case, no_wide_shuffle):
    target, folder = f"{scratch_dir}/grid", f"{scratch_dir}/feed"
    spark.read.parquet(table_path(case, "monvals")).repartition(2).write.parquet(table_path(folder, "monvals"))
    jobs.regularise_stream(spark, folder, read_roster(spark, case), target, f"{scratch_dir}/progress", files_per_batch=1).awaitTermination()
    assert content(read_current(spark, target, "PatientID", "Datetime")) == content(pipelines.regularise_monitor(spark, case)) != []


def test_a_batch_of_all_sources_is_read_once(spark, case):
    """Rows of a batch come from a finished plan, which runs again wherever the batch is used."""
    at = dt.datetime(2010, 3, 1, 10)
    batch = spark.createDataFrame([
        ("monvals", 7, at, 2010, 40.0), ("monvals", 7, at, 2010, 40.0), ("labres", 9, at, 20000700, 11.0), ("monvals", 99, at, 2010, 40.0),
        # Listed for another source, without a value, without a time, and without a patient.
        ("monvals", 8, at, 20000700, 11.0), ("monvals", 8, at, 2010, None), ("monvals", 8, at, 2010, float("nan")),
        ("monvals", 8, None, 2010, 40.0), ("monvals", None, at, 2010, 40.0), (None, 8, at, 2010, 40.0), ("monvals", 8, at, None, 40.0),
    ], "Source string, PatientID bigint, Time timestamp_ntz, VariableID bigint, Value double")
    found = jobs.touched_patients(batch, read_roster(spark, case), presets.SOURCES)
    assert content(found) == [(7,), (9,)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("Scan ExistingRDD") == 1


def test_interrupted_revision_is_not_seen(spark, scratch_dir):
    target = f"{scratch_dir}/table"
    add_revision(rows(spark, [1]), target, rows(spark, [1]), *KEYS)
    # An update that stopped after its rows and before it said that they are complete.
    write_series(rows(spark, [1, 2], 7.0), f"{target}/Revision=2")
    assert content(read_current(spark, target, *KEYS)) == content(rows(spark, [1]))
    add_revision(rows(spark, [1, 2], 9.0), target, rows(spark, [1, 2]), *KEYS)
    assert content(read_current(spark, target, *KEYS)) == content(rows(spark, [1, 2], 9.0))


def test_resume_from_nothing_and_again(spark, scratch_dir, case):
    target = f"{scratch_dir}/grid"
    full = content(pipelines.regularise_monitor(spark, case))
    assert content(incremental.resume_regularise(spark, case, target)) == full
    revisions = last_revision(spark, target)
    assert content(incremental.resume_regularise(spark, case, target)) == full
    assert last_revision(spark, target) == revisions
    # Part of one patient is missing, and a patient outside the roster has rows.
    grid = pipelines.regularise_monitor(spark, case)
    damaged = grid.where("PatientID = 7 and Datetime < '2010-03-01 10:02:00'").unionByName(
        grid.where("PatientID = 8").withColumn("PatientID", F.lit(99).cast("bigint")))
    add_revision(damaged, target, damaged.select("PatientID"), "PatientID", "Datetime")
    assert content(incremental.resume_regularise(spark, case, target)) == full


def test_new_admissions_start_from_an_empty_sample(spark, scratch_dir, case):
    target, sample = f"{scratch_dir}/merged", f"{scratch_dir}/sample"
    earlier = read_roster(spark, case).where("Position = 1")
    merged = pipelines.merge_sources(spark, case, roster=earlier)
    add_revision(merged, target, earlier.select("PatientID"), *KEYS)
    add_revision(merged.limit(0), sample, earlier.select("PatientID").limit(0), *KEYS)
    full = pipelines.merge_sources(spark, case)
    for _ in range(2):
        assert content(incremental.append_new_admissions(spark, case, target, sample, stride=3)) == content(full)
        assert content(read_current(spark, sample, *KEYS)) == content(sample_entities(full, read_roster(spark, case), 3))


def test_withdrawn_patients_leave_every_table(spark, scratch_dir, case):
    old, new, again = (f"{scratch_dir}/{name}" for name in ("old", "new", "again"))
    incremental.run_all_stages(spark, case, old)
    withdrawn = spark.createDataFrame([(7,), (7,), (1234,)], "PatientID bigint")
    report = {r.TableName: (r.RemovedRows, r.RemainingRows) for r in incremental.withdraw_patients(spark, old, new, withdrawn).collect()}
    assert set(report) == set(incremental.STAGE_TABLES) and report[presets.COHORT_TABLE] == (4, 0)
    for table in incremental.STAGE_TABLES:
        before, after = spark.read.parquet(f"{old}/{table}"), spark.read.parquet(f"{new}/{table}")
        assert after.schema == before.schema and content(after) == content(before.where("PatientID != 7"))
        assert report[table] == (before.count() - after.count(), after.count())
    second = incremental.withdraw_patients(spark, new, again, withdrawn).collect()
    assert {r.TableName: (r.RemovedRows, r.RemainingRows) for r in second} == {t: (0, n) for t, (_, n) in report.items()}


def test_withdrawal_shuffles_no_rows_of_the_tables(spark, scratch_dir):
    write_series(rows(spark, range(100)), f"{scratch_dir}/table")
    write_series(rows(spark, [3]), f"{scratch_dir}/withdrawn")
    kept = incremental.without_patients(spark.read.parquet(f"{scratch_dir}/table"), spark.read.parquet(f"{scratch_dir}/withdrawn"))
    assert kept.count() == 99 and "Exchange" not in kept._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")


def test_cohort_stream_follows_late_readings_and_restarts(spark, scratch_dir, case):
    feed, target, checkpoint = (f"{scratch_dir}/{name}" for name in ("feed", "target", "checkpoint"))
    roster = read_roster(spark, case)
    names = ("monvals", "dervals", "labres", "observrec")

    def arrive(condition, *tables):
        for name in tables or names:
            spark.read.parquet(table_path(case, name)).where(condition).write.mode("append").parquet(table_path(feed, name))

    def run(files):
        jobs.cohort_stream(spark, feed, roster, target, checkpoint, files_per_batch=files).awaitTermination()
        return content(read_current(spark, target, *KEYS))

    arrive("false")
    assert run(1) == []
    arrive("PatientID % 2 = 1 and hour(Entertime) = 10")
    partial = run(1)
    assert partial
    arrive("not (PatientID % 2 = 1 and hour(Entertime) = 10)")
    complete = content(pipelines.ventilation_cohort(spark, case))
    assert run(100) == complete != partial
    assert run(1) == complete
    # Later readings of the same minute pull patient 7's end-tidal CO2 below the threshold.
    late = dt.datetime(2010, 3, 1, 10, 4, 30)
    schema = spark.read.parquet(table_path(case, "monvals")).schema
    spark.createDataFrame([(7, late, late, 2200, -900.0, 0)], schema).write.mode("append").parquet(table_path(feed, "monvals"))
    assert run(1) == []


def test_hand_derived_cohort(spark, case):
    def at(clock):
        return golden.t(clock)

    # Patient 7 is flagged up to three rows from 10:04; 10:00 is a row further away. Minutes without key
    # measurements are left out. Patient 9 keeps no flagged row, 8 stays at the threshold, 3 was admitted at the cutoff.
    assert sorted(map(tuple, pipelines.ventilation_cohort(spark, case).collect())) == [
        (7, at("10:00"), 55.0, None, False, None, None),
        (7, at("10:01"), None, None, True, None, 37.5),
        (7, at("10:04"), None, 5.0, True, None, None),
        (7, at("12:00"), None, None, True, 11.0, None),
    ]


def test_existing_target_is_refused(spark, scratch_dir, case):
    incremental.run_all_stages(spark, case, f"{scratch_dir}/stages")
    with pytest.raises(Exception, match="already exists"):
        incremental.run_all_stages(spark, case, f"{scratch_dir}/stages")


def test_equal_values_are_never_trimmed(spark):
    values = spark.createDataFrame([("a", 0.1)] * 3 + [("b", 2.0)], "Name string, Value double")
    found = {r.Name: (r.Kept, r.Rounds, r.Mean, r.Stddev) for r in trim_outliers(values, ["Name"]).collect()}
    assert found == {"a": (3, 0, 0.1, 0.0), "b": (1, 0, 2.0, None)}

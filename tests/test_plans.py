"""Plans of the merge: every table is read once and its rows are shuffled once. Rows are made up."""

import re

import pytest
from pyspark.sql import functions as F

from tests import golden
from wardseries import session
from wardseries.operators import entities
from wardseries.operators.combine import align
from wardseries.operators.grid import regularise, regularise_together
from wardseries.plans import analysis, pipelines, readings, studies
from wardseries.presets import GRID, LAB, MONITOR
from wardseries.session import tasks_for
from wardseries.sources.tables import read_observations, read_roster, table_path


@pytest.fixture()
def case(spark, scratch_dir):
    return golden.write_tables(spark, f"{scratch_dir}/tables")


def final_plan(df):
    """The plan as it ran, which shows what adaptive execution could use again."""
    df._jdf.queryExecution().executedPlan().executeCollect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.fixture()
def large_roster(spark):
    """Lets Spark take every table for too large to be broadcast by itself."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    yield
    spark.conf.set(threshold, before)


@pytest.mark.parametrize("sent", [entities.SENT_ENTITIES, 0])
@pytest.mark.parametrize("job", [
    analysis.merged_key_provenance,
    analysis.merged_variable_coverage,
    analysis.export_merged_long,
    pipelines.regularise_monitor,
    readings.hourly_means_sparse,
])
def test_the_roster_is_joined_without_sorting_a_patients_readings(spark, case, large_roster, monkeypatch, job, sent):
    """One long stay can hold a tenth of all readings. More patients than are sent to all tasks give the same rows."""
    expected = sorted(job(spark, case).collect(), key=str)
    monkeypatch.setattr(entities, "SENT_ENTITIES", sent)
    found = job(spark, case)
    assert sorted(found.collect(), key=str) == expected != []
    assert not re.search(r"SortMergeJoin \[PatientID#\d+L?\]", final_plan(found))


@pytest.mark.parametrize("job", [
    analysis.merged_variable_coverage,
    analysis.export_merged_long,
    readings.hourly_means_sparse,
    readings.minute_means_long,
    analysis.spo2_channel_agreement,
])
def test_tasks_that_read_many_rows_do_not_hold_them(spark, case, monkeypatch, job):
    """With many partitions Spark holds what a task shuffles, so rows of files that pack many go through fewer first."""
    expected = sorted(job(spark, case).collect(), key=str)
    monkeypatch.setattr(session, "UNHELD_PARTITIONS", 2)
    monkeypatch.setattr(session, "ROWS_HELD", 0)
    found = job(spark, case)
    assert sorted(found.collect(), key=str) == expected != []
    plan = final_plan(found)
    assert re.search(r"hashpartitioning\(PatientID#\d+L?, \w*[tT]ime#\d+, 2\), REPARTITION_BY_NUM", plan)
    assert plan.count("monvals.parquet") == 1


def test_one_crowded_file_among_small_ones_counts(spark, monkeypatch):
    """A task that reads very many rows holds them, however few the others read."""
    monkeypatch.setattr(session, "ROWS_HELD", 50)
    small, crowded = spark.range(0, 70, 1, 7), spark.range(70, 170, 1, 1)
    assert session.ready_to_shuffle(small.union(crowded), 201, "id").rdd.getNumPartitions() == session.UNHELD_PARTITIONS
    assert session.ready_to_shuffle(small, 201, "id").rdd.getNumPartitions() == 7


def test_releases_are_compared_by_as_many_tasks_as_their_rows_need(spark, case, large_roster, monkeypatch):
    monkeypatch.setattr(studies, "tasks_for", lambda *tables: 23)
    found = studies.cohort_release_diff(spark, case, "2010-03-01 10:05:30")
    assert [tuple(r) for r in found.collect()] == [(7, "changed", 1, 0, 0)]
    plan = final_plan(found)
    assert len(re.findall(r"hashpartitioning\(PatientID#\d+L?, DateTime#\d+, 23\), REPARTITION_BY_NUM", plan)) == 2
    assert not re.search(r"SortMergeJoin \[PatientID#\d+L?\]", plan)


def test_releases_are_built_only_for_patients_with_later_readings(spark, case, monkeypatch):
    merge, merged = pipelines.merge_sources, []

    def noted(*args, **options):
        merged.append(merge(*args, **options))
        return merged[-1]

    monkeypatch.setattr(pipelines, "merge_sources", noted)
    assert studies.cohort_release_diff(spark, case, "2010-03-01 10:05:30").count() == 1
    assert [{r.PatientID for r in rows.select("PatientID").distinct().collect()} for rows in merged] == [{7}, {7}]


def test_readings_without_an_entry_time_are_only_in_the_newer_release(spark, case, scratch_dir):
    """The result is also right where no patient has later readings, and where rows are repeated."""
    assert studies.cohort_release_diff(spark, case, "2010-03-02 00:00:00").collect() == []
    for name in ("generaldata", "monvals", "dervals", "labres", "observrec"):
        table = spark.read.parquet(table_path(case, name))
        if name == "labres":
            table = table.union(table).withColumn("Entertime", F.lit(None).cast("timestamp_ntz"))
        table.write.parquet(table_path(f"{scratch_dir}/undated", name))
    found = studies.cohort_release_diff(spark, f"{scratch_dir}/undated", "2010-03-02 00:00:00")
    assert [tuple(r) for r in found.collect()] == [(7, "changed", 1, 0, 0)]


def test_merge_reads_each_table_once(spark, case):
    plan = final_plan(pipelines.merge_sources(spark, case))
    assert "ReusedExchange" in plan or "ReusedQueryStage" in plan
    assert [plan.count(f"{name}.parquet") for name in ("monvals", "dervals", "labres", "observrec")] == [1, 1, 1, 1]


def test_one_source_is_read_once(spark, case):
    assert final_plan(pipelines.regularise_monitor(spark, case)).count("monvals.parquet") == 1


def test_grid_is_built_by_as_many_tasks_as_its_rows_need(spark, case):
    """Small shuffles are not merged into one task, whose memory would grow with the table."""
    assert tasks_for(spark.range(50_000_001)) == 501
    assert pipelines.regularise_monitor(spark, case).rdd.getNumPartitions() == tasks_for(read_observations(spark, case, "monvals"))


def test_only_readings_are_shuffled_for_a_clustered_grid(spark, case):
    """Stage tables hold the same grid, in order, though the minutes between readings are added after the last shuffle."""
    grid, clustered = (pipelines.regularise_source(spark, case, MONITOR, cluster=c) for c in (False, True))
    assert sorted(grid.collect(), key=str) == sorted(clustered.collect(), key=str) and grid.count() > 0
    plan = clustered._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange range") == 1 and 0 < plan.index("Generate explode") < plan.index("Exchange range")
    for part in clustered.rdd.glom().collect():
        assert part == sorted(part, key=lambda r: (r.PatientID, r.Datetime))


def test_regular_grids_align_as_others(spark, data_dir):
    grids = pipelines.source_grids(spark, f"{data_dir}/sf0.001")
    plain, regular = align(grids), align(grids, regular=GRID)
    assert plain.columns == regular.columns and plain.exceptAll(regular).isEmpty() and regular.exceptAll(plain).isEmpty()


def test_regularised_together_equals_aligned_grids(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    roster = read_roster(spark, root)
    tables = [(read_observations(spark, root, s.name, (s.entity, s.time, s.variable, s.value)), s) for s in (MONITOR, LAB)]
    apart = align([(regularise(df, roster, s), s.time) for df, s in tables])
    together = regularise_together([(df, (s,)) for df, s in tables], roster, GRID)
    assert together.exceptAll(apart).isEmpty() and apart.exceptAll(together).isEmpty()


def test_a_variable_of_two_sources_is_refused(spark, case):
    df = read_observations(spark, case, "monvals")
    with pytest.raises(ValueError, match="more than one source"):
        regularise_together([(df, (MONITOR,)), (df, (MONITOR,))], None, GRID)

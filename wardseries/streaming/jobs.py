"""Streaming versions of the grid, flag, cohort and arrival-lag jobs.

Observations arrive as Parquet files in a folder for each table,
``<folder>/<table>.parquet/``. Such a folder is a stream of new rows and, at the
same time, a table of all rows so far. A reading may arrive days after it was
measured and still change earlier minutes, so the patient jobs keep no state of
their own. Each micro-batch

1. finds the patients with a kept row in the batch, and
2. recomputes them from all their rows and adds these to the output table as its
   next revision (``sources.revisions``).

A batch that is replayed after a restart does the same again, so no row is lost or
counted twice, and files without rows need no care. The arrival-lag job is an
ordinary streaming aggregation whose changed counts are added in the same way.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardseries import presets
from wardseries.functions.columns import bucket_start, seconds_between
from wardseries.operators.clean import typed_ids
from wardseries.operators.entities import admitted_after
from wardseries.operators.grid import kept_observations
from wardseries.plans import pipelines
from wardseries.session import materialize
from wardseries.sources import schemas
from wardseries.sources.revisions import add_revision, last_revision, read_current
from wardseries.sources.tables import long_rows, table_path
from wardseries.specs import SourceSpec


def read_stream(spark: SparkSession, folder: str, name: str, files_per_batch: int) -> DataFrame:
    """Stream the files of observation table ``name`` arriving under ``folder``."""
    schema = ", ".join(f"`{c}` {t}" for c, t in schemas.OBSERVATION_TABLES[name].items())
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(table_path(folder, name))


def long_stream(spark: SparkSession, folder: str, names: tuple[str, ...] = tuple(schemas.OBSERVATION_TABLES),
                files_per_batch: int = 8) -> DataFrame:
    """The observation streams of several tables as one stream of long rows."""
    parts = [long_rows(read_stream(spark, folder, name, files_per_batch), name, schemas.TIME_COLUMNS[name]) for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _start(stream: DataFrame, process: Callable, checkpoint: str, available_now: bool, output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def touched_patients(batch: DataFrame, roster: DataFrame, specs: tuple[SourceSpec, ...]) -> DataFrame:
    """Roster patients with a kept row in a batch of long rows.

    Spark pushes no filter into a batch and reads its files again for each use, so one
    filter serves all sources.
    """
    spec = replace(specs[0], variables=tuple(v for s in specs for v in s.variables))
    listed = reduce(or_, [(F.col("Source") == s.name) & F.col(s.variable).isin(typed_ids(batch, s.variable, s.variables)) for s in specs])
    rows = batch.where(listed).select(spec.entity, F.col("Time").alias(spec.time), spec.variable, spec.value)
    return kept_observations(rows, roster, spec).select(F.col(spec.entity).alias("PatientID")).distinct()


def patient_stream(spark: SparkSession, folder: str, roster: DataFrame, target: str, checkpoint: str, specs: tuple[SourceSpec, ...],
                   recompute: Callable[[DataFrame], DataFrame], time: str = "DateTime", available_now: bool = True,
                   files_per_batch: int = 8, clustered_rows: bool = False) -> StreamingQuery:
    """Keep the table at ``target`` equal to ``recompute`` over all patients while their rows arrive.

    ``recompute`` takes a roster of some patients and returns all their rows. A
    patient for whom it returns none leaves the table. ``target`` is created with its
    columns before the first batch. ``clustered_rows`` says that the rows come clustered by
    patient and time, so that they need not be shuffled again.
    """
    if not last_revision(spark, target):
        nobody = roster.limit(0)
        add_revision(recompute(nobody), target, nobody.select("PatientID"), "PatientID", time, clustered_rows)

    def process(batch: DataFrame, batch_id: int) -> None:
        due = materialize(roster.join(touched_patients(batch, roster, specs), on="PatientID", how="left_semi"))
        if not due.isEmpty():
            add_revision(recompute(due), target, due.select("PatientID"), "PatientID", time, clustered_rows)

    return _start(long_stream(spark, folder, tuple(s.name for s in specs), files_per_batch), process, checkpoint, available_now)


def regularise_stream(spark: SparkSession, folder: str, roster: DataFrame, target: str, checkpoint: str,
                      spec: SourceSpec = presets.MONITOR, **options) -> StreamingQuery:
    """Keep the grid of one source current; at the end it equals the grid over the whole table."""
    return patient_stream(spark, folder, roster, target, checkpoint, (spec,),
                          lambda due: pipelines.regularise_source(spark, folder, spec, roster=due, cluster=True), spec.time,
                          clustered_rows=True, **options)


def ventilation_flag_stream(spark: SparkSession, folder: str, roster: DataFrame, target: str, checkpoint: str,
                            **options) -> StreamingQuery:
    """Keep per-minute ventilation flags current from the four observation tables.

    A late reading can change its patient's merged rows and the flags up to three
    rows either side, so patients are recomputed whole.
    """
    def flags(due: DataFrame) -> DataFrame:
        merged = pipelines.merge_sources(spark, folder, roster=due).select("PatientID", "DateTime", presets.COHORT.signal)
        return pipelines.ventilation_flags(spark, folder, materialize(merged))

    return patient_stream(spark, folder, roster, target, checkpoint, presets.SOURCES, flags, **options)


def cohort_stream(spark: SparkSession, folder: str, roster: DataFrame, target: str, checkpoint: str, **options) -> StreamingQuery:
    """Keep the ventilation cohort current from the four observation tables.

    Patients enter with all their rows once one of them is flagged, and leave again if
    later readings take their last flag away.
    """
    rule = presets.COHORT

    def rows(due: DataFrame) -> DataFrame:
        merged = pipelines.merge_sources(spark, folder, roster=due)
        return pipelines.cohort(merged, due, rule, "PatientID", "DateTime", presets.GRID, presets.ROSTER)

    return patient_stream(spark, folder, admitted_after(roster, rule.cutoff, presets.ROSTER), target, checkpoint, presets.SOURCES,
                          rows, **options)


def arrival_lag_stream(spark: SparkSession, folder: str, target: str, checkpoint: str, available_now: bool = True,
                       files_per_batch: int = 8) -> StreamingQuery:
    """Running rows, late rows (over an hour) and largest lag per source and arrival hour.

    A streaming aggregation in update mode: Spark keeps one state row per source
    and hour (no watermark, so no row is ever dropped as late) and each micro-batch
    adds the counts it changed. Read the result with ``arrival_lags``.
    """
    lag = seconds_between("Time", "Entertime")
    counts = (long_stream(spark, folder, files_per_batch=files_per_batch)
              .select("Source", bucket_start("Entertime", 3600).alias("ArrivalHour"), lag.alias("_lag"))
              .groupBy("Source", "ArrivalHour")
              .agg(F.count(F.lit(1)).alias("Rows"), F.count_if(F.col("_lag") > 3600).alias("LateRows"),
                   F.max("_lag").alias("MaxLagSeconds"))
              .withColumn("Group", F.concat_ws("|", "Source", F.col("ArrivalHour").cast("string"))))
    if not last_revision(spark, target):
        nothing = spark.createDataFrame([], counts.schema)
        add_revision(nothing, target, nothing.select("Group"), "Group", "ArrivalHour")

    def process(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch)
        add_revision(changed, target, changed.select("Group"), "Group", "ArrivalHour")

    return _start(counts, process, checkpoint, available_now, "update")


def arrival_lags(spark: SparkSession, target: str) -> DataFrame:
    """The counts that ``arrival_lag_stream`` keeps at ``target``."""
    return read_current(spark, target, "Group", "ArrivalHour").drop("Group")

"""Row-order operators against plain entity windows, on small invented series.

The series are made up for the tests: several entities with gaps longer than a
chunk, single-row entities, readings on chunk edges and missing signals.
"""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wardseries.operators.flags import flag_nearby, shift
from wardseries.operators.sequence import carry_forward, halo_window, row_index
from wardseries.session import tasks_for

START = dt.datetime(2010, 3, 28, 0, 0)


def _series(spark, seed=7):
    rng = random.Random(seed)
    rows = []
    for entity in range(6):
        minute = 0
        for _ in range(rng.choice([1, 2, 40, 150])):
            minute += rng.choice([1, 1, 1, 2, 59, 60, 61, 400])
            value = None if rng.random() < 0.1 else rng.choice([0.0, 0.5, 1.0, 1.5, 2.0])
            rows.append((entity, START + dt.timedelta(minutes=minute), value))
    return spark.createDataFrame(rows, "e long, t timestamp_ntz, x double")


def _plain(df):
    return Window.partitionBy("e").orderBy("t")


def test_carry_forward_looks_back_over_chunks(spark):
    df = _series(spark).withColumn("x", F.when(F.col("x") > 1, F.col("x")))
    got = carry_forward(df, "e", "t", {"x": "known"}, chunk_seconds=3600).select("e", "t", "known.at", "known.value")
    past = _plain(df).rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("e", "t", F.last(F.when(F.col("x").isNotNull(), F.col("t")), ignorenulls=True).over(past).alias("at"),
                     F.last("x", ignorenulls=True).over(past).alias("value"))
    assert got.count() == want.count() == df.count()
    assert got.exceptAll(want).isEmpty() and not got.where("value is null").isEmpty()


def test_row_index_matches_row_number(spark):
    df = _series(spark)
    got = row_index(df, "e", "t", chunk_seconds=3600, index="i")
    want = df.withColumn("i", F.row_number().over(_plain(df)) - 1)
    assert sorted(got.select("e", "t", "i").collect()) == sorted(want.select("e", "t", "i").collect())


def test_row_index_whole_table_with_tiebreak(spark):
    df = _series(spark).withColumn("t", F.date_trunc("hour", "t"))
    got = row_index(df, None, "t", chunk_seconds=7200, index="i", tiebreak=("e", "x"))
    want = df.withColumn("i", F.row_number().over(Window.orderBy("t", "e", "x")) - 1)
    assert sorted(r.i for r in got.collect()) == list(range(df.count()))
    key = ["e", "t", "x", "i"]
    assert sorted(got.select(*key).collect(), key=str) == sorted(want.select(*key).collect(), key=str)


@pytest.mark.parametrize("reach,block", [(1, 4), (3, 8), (3, 4096)])
def test_halo_window_matches_full_window(spark, reach, block):
    df = row_index(_series(spark), "e", "t", 3600, index="i")
    cols = {"m": lambda w: F.max("x").over(w.rowsBetween(-reach, reach)),
            "s": lambda w: F.sum("x").over(w.rowsBetween(-reach, 0))}
    got = halo_window(df, "e", "i", reach, cols, block_rows=block)
    w = Window.partitionBy("e").orderBy("i")
    want = df.select("*", *[fn(w).alias(n) for n, fn in cols.items()])
    assert sorted(got.select("e", "i", "m", "s").collect()) == sorted(want.select("e", "i", "m", "s").collect())


def test_halo_reach_must_fit_block(spark):
    with pytest.raises(ValueError):
        halo_window(_series(spark), "e", "i", 5, {}, block_rows=5)


def test_flag_nearby_matches_brute_force(spark):
    df = _series(spark)
    got = flag_nearby(df, "x", 1.0, 3, 3, "f", "e", "t", 3600)
    exceeds = F.coalesce(F.col("x") > 1.0, F.lit(False))
    want = df.withColumn("f", F.max(exceeds).over(_plain(df).rowsBetween(-3, 3)))
    assert sorted(got.select("e", "t", "f").collect()) == sorted(want.select("e", "t", "f").collect())
    assert got.where(F.col("f").isNull()).count() == 0


@pytest.mark.parametrize("k", [-2, 1])
def test_shift_matches_lead_and_lag(spark, k):
    df = _series(spark)
    got = shift(df, "x", k, "e", "t", 3600, name="y")
    fn = F.lead("x", k) if k > 0 else F.lag("x", -k)
    want = df.withColumn("y", fn.over(_plain(df)))
    assert sorted(got.select("e", "t", "y").collect(), key=str) == sorted(want.select("e", "t", "y").collect(), key=str)


def test_chunk_index_ignores_session_time_zone(spark):
    from wardseries.functions.columns import chunk_index

    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        row = spark.sql("select timestamp_ntz'2010-03-28 02:30:00' a, timestamp_ntz'2010-03-28 01:59:00' b") \
                   .select(chunk_index("a", 60).alias("a"), chunk_index("b", 60).alias("b")).first()
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert row.a - row.b == 31


def test_flags_take_as_many_tasks_as_rows_need(spark):
    """Spark would merge these small shuffles into one task, whose memory would grow with the table."""
    df = _series(spark)
    assert flag_nearby(df, "x", 1.0, 3, 3, "f", "e", "t", 3600).rdd.getNumPartitions() == tasks_for(df) > 1

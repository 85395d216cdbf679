"""Distribution statistics over the long observation rows.

Exact percentiles are found by counting: values are first reduced to distinct
values with their multiplicity, cumulated over coarse value chunks, and only
the chunk holding each wanted rank is opened. Chunks are log-scaled, so a
group has a few thousand chunks at most whatever its value range, and no
group's values are ever sorted in one task. Approximate statistics use Spark's mergeable sketches.
Trimming is iterative: each pass is one scan and one aggregate, and only the
per-variable state (a few numbers per variable) is carried between passes.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.functions.columns import seconds_between
from wardseries.sources.tables import read_long


def log_chunk(value: str, per_octave: int = 64):
    """An order-preserving chunk number: ``per_octave`` chunks per doubling of ``|value|``.

    v <= w implies chunk(v) <= chunk(w); negative values mirror positive ones
    below zero. Any double falls in one of about 2 * 1024 * ``per_octave`` chunks.
    """
    octaves = F.floor(F.log2(F.lit(1.0) + F.abs(F.col(value).cast("double"))) * F.lit(per_octave)).cast("long")
    return F.when(F.col(value) >= 0, octaves).otherwise(F.lit(-1).cast("long") - octaves)


def nearest_rank_percentiles(df: DataFrame, group: list[str], value: str, percents: tuple[int, ...],
                             per_octave: int = 64) -> DataFrame:
    """Per group, for each whole percent p, the smallest value L with at least p% of rows <= L.

    Output: the group columns, ``Rows``, ``P<p>`` per percent and ``Max``.
    Ranks are located in log-scaled value chunks (``per_octave`` per doubling);
    only the chunk holding a wanted rank is opened, one task per chunk.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    chunked = counts.withColumn("_chunk", log_chunk(value, per_octave))
    per_chunk = chunked.groupBy(*group, "_chunk").agg(F.sum("_c").alias("_cc"), F.max(value).alias("_max"))
    upto = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    cum = per_chunk.select(*group, "_chunk", "_cc", "_max", F.sum("_cc").over(upto).alias("_through"),
                           F.sum("_cc").over(whole).alias("_n"))
    # Rank of the p-th percentile: ceil(p * n / 100), in integer arithmetic.
    ranks = F.array(*[F.struct(F.lit(p).alias("p"),
                               F.floor((F.col("_n") * p + 99) / 100).cast("long").alias("r")) for p in percents])
    targets = (cum.select(*group, "_chunk", "_n", (F.col("_through") - F.col("_cc")).alias("_before"),
                          "_through", F.explode(ranks).alias("_pr"))
                  .where((F.col("_before") < F.col("_pr.r")) & (F.col("_pr.r") <= F.col("_through")))
                  .select(*group, "_chunk", "_before", F.col("_pr.p").alias("_p"), F.col("_pr.r").alias("_r")))
    inside = Window.partitionBy(*group, "_chunk", "_p").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    picked = (chunked.join(targets, on=[*group, "_chunk"])
                     .withColumn("_at", F.col("_before") + F.sum("_c").over(inside))
                     .where(F.col("_at") >= F.col("_r"))
                     .groupBy(*group, "_p").agg(F.min(value).alias("_v")))
    wide = picked.groupBy(*group).agg(*[F.max(F.when(F.col("_p") == p, F.col("_v"))).alias(f"P{p}")
                                        for p in percents])
    totals = cum.groupBy(*group).agg(F.max("_n").alias("Rows"), F.max("_max").alias("Max"))
    return totals.join(wide, on=group).select(*group, "Rows", *[f"P{p}" for p in percents], "Max")


def exact_medians(df: DataFrame, group: list[str], value: str) -> DataFrame:
    """Per group, ``Median``: the middle value, or the mean of the middle two of an even number.

    The lower middle is the 50th percentile, and the upper one that of the negated
    values. ``df`` is read several times, so pass a written table.
    """
    lower = nearest_rank_percentiles(df, group, value, (50,)).select(*group, F.col("P50").alias("_lower"))
    upper = nearest_rank_percentiles(df.withColumn(value, -F.col(value)), group, value, (50,)).select(*group, (-F.col("P50")).alias("_upper"))
    return lower.join(upper, group).select(*group, ((F.col("_lower") + F.col("_upper")) / 2).alias("Median"))


def arrival_lag_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source: rows and the exact nearest-rank median, 95th, 99th percentile and maximum archive lag."""
    lags = read_long(spark, root, columns=("Source", "Time", "Entertime")).select(
        "Source", seconds_between("Time", "Entertime").alias("Lag"))
    stats = nearest_rank_percentiles(lags, ["Source"], "Lag", (50, 95, 99))
    return stats.select("Source", "Rows", "P50", "P95", "P99", F.col("Max").alias("MaxLag"))


def variable_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of each variable's valid values.

    ``percentile_approx`` returns stored values whose rank is within n/accuracy
    of the exact rank; its sketches merge map-side, so a hot variable costs no
    more shuffle than a rare one.
    """
    q = F.percentile_approx("Value", [0.01, 0.5, 0.99], accuracy)
    return (read_long(spark, root, columns=("Source", "VariableID", "Value"))
            .where(F.col("Value").isNotNull())
            .groupBy("Source", "VariableID")
            .agg(F.count(F.lit(1)).alias("Rows"), q.alias("_q"))
            .select("Source", "VariableID", "Rows", F.col("_q")[0].alias("Q01"), F.col("_q")[1].alias("Q50"),
                    F.col("_q")[2].alias("Q99")))


def distinct_patients_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct patients per source and variable (HyperLogLog++), exact row counts."""
    return (read_long(spark, root, columns=("Source", "VariableID", "PatientID"))
            .groupBy("Source", "VariableID")
            .agg(F.count(F.lit(1)).alias("Rows"), F.approx_count_distinct("PatientID", rsd).alias("Patients")))


def _mean(v: Column) -> Column:
    """The mean; of equal values exactly that value, which rounding in a sum can miss."""
    return F.when(F.min(v) == F.max(v), F.min(v)).otherwise(F.avg(v))


def _deviation(v: Column) -> Column:
    return F.when((F.min(v) == F.max(v)) & (F.count(v) > 1), F.lit(0.0)).otherwise(F.stddev_samp(v))


def trim_outliers(values: DataFrame, key: list[str], value: str = "Value", k: float = 4.0) -> DataFrame:
    """Per key, repeatedly drop values beyond ``k`` sample standard deviations of the mean until stable.

    Each pass keeps the values within ``k`` standard deviations of every earlier
    pass's mean, recomputes count, mean and deviation, and stops a key when
    nothing was removed or fewer than two values remain. The passes (held as an
    array per key) are all the state; it is checkpointed after each pass, so
    lineage stays short and a lost executor only repeats one pass. Returns
    Mean, Stddev, Lower, Upper, Kept and Rounds per key.
    """
    spark = values.sparkSession
    v = F.col(value)
    stats = values.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), _mean(v).alias("m"),
                                     _deviation(v).alias("s"))
    state = stats.select(*key, "n", "m", "s", F.array().cast("array<struct<m:double,s:double>>").alias("passes"),
                         F.lit(0).alias("rounds"), (F.col("n") < 2).alias("done")).checkpoint()
    values = values.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while state.where(~F.col("done")).limit(1).count() > 0:
            active = state.where(~F.col("done"))
            # The current pass removes |v - m| > k*s from what earlier passes kept.
            bounds = active.select(*key, F.array_append("passes", F.struct("m", "s")).alias("_passes"))
            kept = (values.join(F.broadcast(bounds), on=key)
                          .where(F.forall("_passes", lambda p: F.abs(v - p["m"]) <= F.lit(k) * p["s"])))
            after = kept.groupBy(*key).agg(F.count(F.lit(1)).alias("n2"), _mean(v).alias("m2"),
                                           _deviation(v).alias("s2"))
            stepped = (active.join(after, on=key, how="left")
                             .select(*key, "n", "m", "s", "passes", "rounds", "n2", "m2", "s2"))
            removed = F.coalesce(F.col("n2"), F.lit(0)) < F.col("n")
            advanced = stepped.select(
                *key,
                F.when(removed, F.coalesce("n2", F.lit(0))).otherwise(F.col("n")).cast("long").alias("n"),
                F.when(removed, F.col("m2")).otherwise(F.col("m")).alias("m"),
                F.when(removed, F.col("s2")).otherwise(F.col("s")).alias("s"),
                F.when(removed, F.array_append("passes", F.struct("m", "s"))).otherwise(F.col("passes"))
                 .alias("passes"),
                (F.col("rounds") + removed.cast("int")).alias("rounds"),
                (~removed | (F.coalesce("n2", F.lit(0)) < 2)).alias("done"))
            state = state.where(F.col("done")).unionByName(advanced).checkpoint()
    finally:
        values.unpersist()
    sd = F.when(F.col("n") >= 2, F.col("s"))
    return state.select(*key, F.col("m").alias("Mean"), sd.alias("Stddev"),
                        (F.col("m") - F.lit(k) * sd).alias("Lower"), (F.col("m") + F.lit(k) * sd).alias("Upper"),
                        F.col("n").alias("Kept"), F.col("rounds").cast("int").alias("Rounds"))


def plausible_range_trimming(spark: SparkSession, root: str) -> DataFrame:
    """Per source and variable, the robust mean and bounds after iterative 4-sigma trimming."""
    values = read_long(spark, root, columns=("Source", "VariableID", "Value")).where(F.col("Value").isNotNull())
    return trim_outliers(values, ["Source", "VariableID"])

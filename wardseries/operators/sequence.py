"""Row-order operators over long per-entity series, without gathering an entity.

A window partitioned by entity alone puts a whole entity into one task; one
entity holding a large share of the rows then bounds the whole job. These
operators cut each series into time chunks, work inside (entity, chunk)
partitions, and carry what crosses a chunk boundary through small per-chunk
summaries:

* ``row_index`` numbers rows within their entity (a two-level prefix count);
* ``carry_forward`` finds each row's last known values, however old;
* ``halo_window`` evaluates a fixed ``rowsBetween(-k, k)`` frame exactly, by
  copying the ``k`` rows at each block edge into the neighbouring block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardseries.functions.columns import chunk_index
from wardseries.session import tasks_for


def row_index(df: DataFrame, entity: str | None, time: str, chunk_seconds: int,
              index: str = "_idx", tiebreak: tuple[str, ...] = (), tasks: int | None = None) -> DataFrame:
    """Add ``index``: the 0-based position of each row within its entity, ordered by ``time``.

    ``time`` (then ``tiebreak``) must order rows uniquely within an entity. With
    ``entity`` None the whole table is numbered. Rows are numbered inside
    (entity, chunk) partitions; per-chunk row counts (one row per entity and
    chunk) give each chunk its offset through a running sum over chunks. The rows are
    shuffled into ``tasks`` partitions; without it, Spark chooses (see ``tasks_for``).
    """
    keys = [entity] if entity else []
    chunk = "_rchunk"
    chunked = df.withColumn(chunk, chunk_index(time, chunk_seconds))
    local = ((chunked.repartition(tasks, *keys, chunk) if tasks else chunked)
             .withColumn("_local", F.row_number().over(Window.partitionBy(*keys, chunk).orderBy(time, *tiebreak)) - 1))
    # The counts read the input again; callers with a costly one write it first.
    counts = chunked.groupBy(*keys, chunk).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, chunk, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (local.join(offsets, on=[*keys, chunk])
                 .withColumn(index, (F.col("_offset") + F.col("_local")).cast("long"))
                 .drop("_offset", "_local", chunk))


def carry_forward(df: DataFrame, entity: str, time: str, columns: dict[str, str], chunk_seconds: int) -> DataFrame:
    """Add, for each of ``columns`` (value column: new name), a struct of its last known value.

    The struct holds ``at`` and ``value`` of the row itself or the latest earlier
    row of the entity with a value; it is NULL before the first. Rows look back
    within their (entity, chunk) partition; each chunk's last values, one row a
    chunk, bring in what is older. ``df`` is read twice.
    """
    rows = df.withColumn("_cchunk", chunk_index(time, chunk_seconds))
    known = {new: F.when(F.col(c).isNotNull(), F.struct(F.col(time).alias("at"), F.col(c).alias("value")))
             for c, new in columns.items()}
    last = rows.groupBy(entity, "_cchunk").agg(*[F.max(k).alias(new) for new, k in known.items()])
    chunks = Window.partitionBy(entity).orderBy("_cchunk").rowsBetween(Window.unboundedPreceding, -1)
    older = last.select(entity, "_cchunk", *[F.last(new, ignorenulls=True).over(chunks).alias(f"_older_{new}") for new in known])
    within = Window.partitionBy(entity, "_cchunk").orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.repartition(tasks_for(df), entity, "_cchunk").join(older, on=[entity, "_cchunk"])
                .withColumns({new: F.coalesce(F.last(k, ignorenulls=True).over(within), F.col(f"_older_{new}"))
                              for new, k in known.items()})
                .drop("_cchunk", *[f"_older_{new}" for new in known]))


def halo_window(df: DataFrame, entity: str, index: str, reach: int,
                columns: dict[str, Callable[[Window], Column]], block_rows: int = 4096,
                tasks: int | None = None) -> DataFrame:
    """Evaluate window columns whose frames reach at most ``reach`` rows either way.

    ``df`` needs a dense 0-based ``index`` per entity (see ``row_index``).
    Rows are grouped into blocks of ``block_rows`` consecutive indexes; the first
    and last ``reach`` rows of each block are also copied into the neighbouring
    block as context, so every frame is complete inside one (entity, block)
    partition. ``columns`` maps output names to functions that take the ordered
    window and return a window expression, such as
    ``lambda w: F.max("x").over(w.rowsBetween(-3, 3))``. ``tasks`` is as in ``row_index``.
    """
    if reach >= block_rows:
        raise ValueError("reach must be smaller than block_rows")
    block = F.floor(F.col(index) / F.lit(block_rows)).cast("long")
    pos = F.col(index) % F.lit(block_rows)
    targets = F.array_compact(F.array(
        F.struct(block.alias("_blk"), F.lit(False).alias("_halo")),
        F.when(pos < reach, F.struct((block - 1).alias("_blk"), F.lit(True).alias("_halo"))),
        F.when(pos >= block_rows - reach, F.struct((block + 1).alias("_blk"), F.lit(True).alias("_halo"))),
    ))
    spread = (df.withColumn("_halo_target", F.explode(targets))
                .select("*", "_halo_target._blk", "_halo_target._halo").drop("_halo_target"))
    if tasks:
        spread = spread.repartition(tasks, entity, "_blk")
    w = Window.partitionBy(entity, "_blk").orderBy(index)
    out = spread.select("*", *[fn(w).alias(name) for name, fn in columns.items()])
    return out.where(~F.col("_halo")).drop("_blk", "_halo")

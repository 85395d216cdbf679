"""Nearest neighbours by multiprobe p-stable hashing and exact reranking.

A table hashes a vector by a few random projections cut into equal steps. Near
vectors mostly fall into the same bucket or one beside it, so a query looks into
several buckets of each table, likeliest first. Every vector found is compared
with the query by its exact distance.

The step decides how much is compared. It is the smallest one with which a few pilot
vectors find enough of their true neighbours, so that clustered vectors meet little
more than their cluster, and vectors without structure as many as they need.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardseries.llm.storage import facing_blocks, read_table, settle
from wardseries.llm.vectors import packed, unpacked, usable_rows, vector_sample

SAMPLE = 1_000
#: Vectors whose true neighbours, found by comparing them with all rows, set the step.
PILOTS = 64
BLOCK_ROWS = 5_000


class StableHashes:
    """``tables`` hash tables of ``functions`` projections each, cut into steps of ``step``."""

    def __init__(self, width: int, step: float, tables: int, functions: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.axes = rng.standard_normal((tables, width, functions)) / step
        self.shifts = rng.uniform(0, 1, (tables, functions))
        self.moves = np.array(list(itertools.product((0, -1, 1), repeat=functions)))

    def buckets(self, values: np.ndarray, table: int, probes: int) -> np.ndarray:
        """The ``probes`` likeliest buckets of each vector as rows of keys; the first is its own.

        A neighbour lies a step away the more likely, the nearer the vector is to that
        border; moves are ranked by the squared distances to the borders they cross.
        """
        places = values @ self.axes[table] + self.shifts[table]
        own = np.floor(places)
        below = places - own
        costs = (below ** 2) @ (self.moves == -1).T + ((1 - below) ** 2) @ (self.moves == 1).T
        likeliest = np.argsort(costs, axis=1, kind="stable")[:, :probes]
        bucket = (own.astype(np.int64)[:, None] + self.moves[likeliest]) % (1 << 15)
        return bucket @ (np.int64(1) << 15 * np.arange(bucket.shape[2], dtype=np.int64))


def _hashed(hashes: StableHashes, probes: int):
    tables, width = hashes.axes.shape[:2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = usable_rows(batch.column(1), width)
            ids, vectors = batch.column(0).take(pa.array(rows)), packed(values)
            for table in range(tables):
                buckets = hashes.buckets(values, table, probes)
                for probe in range(buckets.shape[1]):
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array(np.full(len(rows), table, np.int32)), pa.array(buckets[:, probe], pa.int64()), vectors],
                        ["vec_id", "table", "bucket", "vector"])
    return run


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray,
                     count: int) -> list[tuple[int, int, float]]:
    """(query, row, Euclidean distance) of each query's nearest rows, ties to the smaller id, itself left out."""
    rough = (queries ** 2).sum(1)[:, None] + (rows ** 2).sum(1) - 2 * queries @ rows.T
    rough[query_ids[:, None] == ids] = np.inf
    error = 1e-9 * ((queries ** 2).sum(1) + (rows ** 2).sum(1).max())
    found = []
    for i, query in enumerate(query_ids.tolist()):
        own = rough[i]
        bound = np.partition(own, count - 1)[count - 1] if len(own) > count else np.inf
        near = np.flatnonzero((own <= bound + error[i]) & np.isfinite(own))
        exact = np.sqrt(((rows[near] - queries[i]) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:count]
        found += zip(itertools.repeat(query), ids[near[best]].tolist(), exact[best].tolist())
    return found


def pilot_neighbours(vectors: DataFrame, pilots: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Which pilot, and the vector, of each of the pilots' ``count`` nearest other vectors among all rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0), np.empty((0, pilots.shape[1])))] * len(pilots)
        for batch in batches:
            _, values = usable_rows(batch.column(0), pilots.shape[1])
            for i, (distances, nearest) in enumerate(best):
                own = np.sqrt(((values - pilots[i]) ** 2).sum(1))
                distances, nearest = np.concatenate([distances, own[own > 0]]), np.concatenate([nearest, values[own > 0]])
                order = np.argsort(distances, kind="stable")[:count]
                best[i] = distances[order], nearest[order]
        for i, (distances, nearest) in enumerate(best):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(distances), i)), pa.array(distances), packed(nearest)],
                                             ["pilot", "distance", "vector"])

    place = F.row_number().over(Window.partitionBy("pilot").orderBy("distance", "vector"))
    found = (vectors.select("embedding").mapInArrow(run, "pilot bigint, distance double, vector binary")
             .withColumn("place", place).where(F.col("place") <= count).select("pilot", "vector").toArrow())
    return found["pilot"].to_numpy(), unpacked(found["vector"]) if len(found) else np.empty((0, pilots.shape[1]))


def fitting_hashes(pilots: np.ndarray, of: np.ndarray, neighbours: np.ndarray, tables: int, functions: int, probes: int,
                   recall: float) -> StableHashes:
    """Hash tables with the smallest step that leads the pilots to at least ``recall`` of their neighbours."""
    near = np.linalg.norm(neighbours - pilots[of], axis=1)
    step = float(np.median(near)) / 2 if len(near) else 1.0
    while True:
        hashes = StableHashes(pilots.shape[1], step, tables, functions)
        met = np.zeros(len(of), bool)
        for table in range(tables):
            met |= (hashes.buckets(pilots, table, probes)[of] == hashes.buckets(neighbours, table, 1)).any(1)
        if met.sum() >= recall * len(met):
            return hashes
        step *= 1.25


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 10, tables: int = 4, functions: int = 4,
                       probes: int = 20, recall: float = 0.97) -> DataFrame:
    """The nearest other vectors of each query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Needs ``vec_id`` (bigint, unique) and ``embedding``; ``is_query`` picks the queries.
    ``score`` is the Euclidean distance, ties go to the smaller vec_id. The tables
    are set so that pilot vectors find a share of ``recall`` of their neighbours. Queries whose
    buckets hold fewer than ``count`` vectors are compared with all rows instead, so
    each gets ``count`` neighbours if there are so many. Vectors that are null, zero,
    of another length or not finite take no part.
    """
    schema = "vec_id bigint, table int, bucket bigint, vector binary"
    sample = vector_sample(vectors, SAMPLE)
    vectors = vectors.select("vec_id", "embedding")
    pilots = sample[:PILOTS]
    hashes = fitting_hashes(pilots, *pilot_neighbours(vectors, pilots, count), tables, functions, probes, recall)
    index = settle(vectors.mapInArrow(_hashed(hashes, 1), schema), "index")
    queries = settle(vectors.where(is_query).mapInArrow(_hashed(hashes, probes), schema), "probes")

    def run(table: pa.Table) -> pa.Table:
        ids, is_left, values = table["vec_id"].to_numpy(), table["is_left"].to_numpy(), unpacked(table["vector"])
        found = nearest_in_block(ids[is_left], values[is_left], ids[~is_left], values[~is_left], count)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    def compared(left: DataFrame, right: DataFrame) -> DataFrame:
        found = (facing_blocks(left, right, ["table", "bucket"], "vec_id", BLOCK_ROWS)
                 .groupBy("table", "bucket", "block_a", "block_b")
                 .applyInArrow(run, "query_id bigint, vec_id bigint, score double"))
        place = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                .withColumn("rank", place).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score"))

    near = settle(compared(queries, index), "neighbours")
    complete = near.where(F.col("rank") == count).select("query_id")
    first = F.col("table") == 0
    everywhere = F.lit(0).cast("bigint")
    left = (queries.where(first).dropDuplicates(["vec_id"]).join(complete, F.col("vec_id") == F.col("query_id"), "left_anti")
            .withColumn("bucket", everywhere))
    if left.isEmpty():
        return near
    rest = compared(left, index.where(first).withColumn("bucket", everywhere))
    return near.join(complete, "query_id", "left_semi").unionByName(rest)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest ``embeddings`` of every vector whose vec_id is divisible by 100."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)

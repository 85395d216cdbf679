"""Near-duplicate embeddings by spherical k-means cells and blocked cosine products.

Each vector has one home cell and is a guest in every other cell whose border is
near enough for a partner to lie beyond it, so all partners of a vector are in
its home cell and no link is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries.llm.components import connected_components
from wardseries.llm.storage import facing_blocks, read_table, settle
from wardseries.llm.vectors import packed, unpacked, usable_rows, vector_samples

SAMPLE = 20_000
CELL_ROWS = 20_000
MOST_CELLS = 1_024
BLOCK_ROWS = 2_000


def spherical_k_means(units: np.ndarray, cells: int, passes: int = 10) -> np.ndarray:
    """Unit centres of ``cells`` clusters of unit vectors; an emptied cluster keeps its centre."""
    centres = units[np.linspace(0, len(units) - 1, cells).astype(int)].copy()
    for _ in range(passes):
        nearest = (units @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        lengths = np.linalg.norm(sums, axis=1)
        centres[lengths > 0] = sums[lengths > 0] / lengths[lengths > 0, None]
    return centres


def _to_cells(centres: dict[int, np.ndarray], least: float):
    reach = math.sqrt(2 - 2 * least) + 1e-9
    apart = {width: np.linalg.norm(own[:, None] - own[None], axis=2) for width, own in centres.items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in pc.unique(pc.drop_null(pc.list_value_length(batch.column(2)))).to_pylist():
                rows, values = usable_rows(batch.column(2), width)
                units = values / np.linalg.norm(values, axis=1)[:, None]
                # A length that the sample lacks is rare; its vectors share one cell.
                near = units @ centres.get(width, np.zeros((1, width))).T
                home = near.argmax(1)
                vector, cell = np.nonzero(near[np.arange(len(rows)), home][:, None] - near <= reach * apart.get(width, np.zeros((1, 1)))[home])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows[vector])), batch.column(1).take(pa.array(rows[vector])),
                     pa.array(np.full(len(cell), width, np.int32)), pa.array(cell, pa.int32()), pa.array(cell == home[vector]),
                     packed(units).take(pa.array(vector))], ["vec_id", "label", "width", "cell", "at_home", "unit"])
    return run


def link_block(left_ids: np.ndarray, left: np.ndarray, right_ids: np.ndarray, right: np.ndarray,
               least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two sets of unit vectors: all ids, how often each left one is linked, and a local root.

    The roots join exactly what the block's links join. Right rows count 0.
    """
    linked = left @ right.T >= least
    linked &= left_ids[:, None] != right_ids
    counts = linked.sum(1)
    a, b = np.flatnonzero(counts), np.flatnonzero(linked.any(0))
    linked, none = linked[np.ix_(a, b)], np.iinfo(np.int64).max
    left_roots, right_roots = left_ids[a], right_ids[b]
    while linked.size:
        new_left = np.minimum(left_roots, np.where(linked, right_roots, none).min(1))
        new_right = np.minimum(right_roots, np.where(linked, new_left[:, None], none).min(0))
        if (new_left == left_roots).all() and (new_right == right_roots).all():
            break
        left_roots, right_roots = new_left, new_right
    return (np.concatenate([left_ids[a], right_ids[b]]), np.concatenate([counts[a], np.zeros(len(b), np.int64)]),
            np.concatenate([left_roots, right_roots]))


def near_vector_groups(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is ``least`` or more, and keep one of each group.

    Needs ``vec_id`` (bigint, unique), ``embedding`` and ``label``. Returns for every
    row ``vec_id``, ``n_links``, ``component_id`` (smallest vec_id reachable by
    links) and ``kept`` (it is that one). Rows without a label and vectors that are
    null, zero or not finite link with nothing and are kept; only vectors of one length are compared.
    Centres are fitted on up to ``SAMPLE`` vectors; a cell aims at ``CELL_ROWS`` rows.
    """
    labelled = vectors.where("label is not null and size(embedding) > 0").select("vec_id", "label", "embedding")
    samples = {width: sample for width, sample in vector_samples(labelled, SAMPLE).items() if len(sample)}
    rows_each = labelled.count() / max(1, sum(map(len, samples.values())))
    centres = {width: spherical_k_means(sample / np.linalg.norm(sample, axis=1)[:, None],
                                        min(MOST_CELLS, len(sample), int(len(sample) * rows_each) // CELL_ROWS + 1))
               for width, sample in samples.items()}
    placed = settle(labelled.mapInArrow(
        _to_cells(centres, least), "vec_id bigint, label int, width int, cell int, at_home boolean, unit binary"), "cells")

    def run(table: pa.Table) -> pa.Table:
        ids, is_left = table["vec_id"].to_numpy(), table["is_left"].to_numpy()
        units = unpacked(table["unit"])
        found = link_block(ids[is_left], units[is_left], ids[~is_left], units[~is_left], least)
        return pa.table({"vec_id": found[0], "n_links": found[1], "root": found[2]})

    blocks = facing_blocks(placed.where("at_home").drop("at_home"), placed.drop("at_home"), ["label", "width", "cell"], "vec_id", BLOCK_ROWS)
    links = settle(blocks.groupBy("label", "width", "cell", "block_a", "block_b")
                   .applyInArrow(run, "vec_id bigint, n_links bigint, root bigint"), "vector-links")
    groups = connected_components(links.select(F.col("vec_id").alias("u"), F.col("root").alias("v")))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    return (vectors.select("vec_id").join(counts, "vec_id", "left")
            .join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"),
                    (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept")))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``embeddings``."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))

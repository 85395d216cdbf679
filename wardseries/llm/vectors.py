"""Embedding columns as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_rows(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values (double precision) of the vectors that can be compared.

    Null vectors, zero vectors, vectors of another length than ``width`` and those
    with a null or non-finite component are left out.
    """
    fits = np.asarray(pc.fill_null(pc.list_value_length(column), -1)) == width
    values = column.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    sound = np.isfinite(values).all(1) & (values != 0).any(1)
    return np.flatnonzero(fits)[sound], values[sound]


def vector_samples(vectors: DataFrame, size: int) -> dict[int, np.ndarray]:
    """Up to ``size`` vectors, chosen by a hash of vec_id: a matrix for each of their lengths, the most common first."""
    rows = (vectors.where("embedding is not null and size(embedding) > 0")
            .orderBy(F.xxhash64(F.lit("sample"), "vec_id"), "vec_id").limit(size).select("embedding").toArrow())
    column = rows["embedding"].combine_chunks()
    lengths, counts = np.unique(np.asarray(pc.list_value_length(column)), return_counts=True)
    return {width: usable_rows(column, width)[1] for width in lengths[np.argsort(-counts, kind="stable")].tolist()}


def vector_sample(vectors: DataFrame, size: int) -> np.ndarray:
    """Up to ``size`` vectors of the most common length; without usable vectors the matrix has no rows."""
    return next(iter(vector_samples(vectors, size).values()), np.empty((0, 1)))


def packed(values: np.ndarray) -> pa.Array:
    """Each row of a matrix as the bytes of its doubles."""
    return pa.array([row.tobytes() for row in np.ascontiguousarray(values, np.float64)], pa.binary())


def unpacked(column: pa.ChunkedArray) -> np.ndarray:
    """The matrix of vectors of one length; there must be at least one."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)

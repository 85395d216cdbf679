"""Column expressions built from Spark's own functions (JVM-side, codegen-friendly)."""

from wardseries.functions.columns import (
    bucket_start,
    chunk_index,
    exceeds,
    is_valid,
    nan_to_null,
    present_count,
    row_mean,
    seconds_between,
)

__all__ = [
    "bucket_start", "chunk_index", "exceeds", "is_valid", "nan_to_null", "present_count", "row_mean",
    "seconds_between",
]

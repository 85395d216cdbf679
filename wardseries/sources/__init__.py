"""Table readers and writers with declared schemas."""

from wardseries.sources.tables import (
    entity_slice,
    read_long,
    read_observations,
    read_roster,
    read_series,
    read_table,
)
from wardseries.sources.sinks import write_series, write_table, write_with_sample

__all__ = [
    "entity_slice", "read_long", "read_observations", "read_roster", "read_series", "read_table",
    "write_series", "write_table", "write_with_sample",
]

"""Frozen configuration objects that parameterise every job.

Column names, variable lists, bucket width, concepts, threshold, frame, cutoff
and sample stride are all data here, so the same operators serve the
intensive-care tables and any other (entity, time, variable, value) table.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _unique(values):
    """Drop repeated entries, keeping the first occurrence and the order."""
    seen, out = set(), []
    for v in values:
        if v not in seen:
            seen.add(v)
            out.append(v)
    return tuple(out)


@dataclass(frozen=True)
class SourceSpec:
    """One long observation table and the variables taken from it.

    ``variables`` are the configured variable identifiers in output order; each
    becomes a column named ``str(id)``. Repeated identifiers are ignored.
    """

    name: str
    time: str
    variables: tuple
    entity: str = "PatientID"
    variable: str = "VariableID"
    value: str = "Value"
    output: str = ""

    def __post_init__(self):
        object.__setattr__(self, "variables", _unique(self.variables))

    @property
    def columns(self) -> list[str]:
        """Output value column names, in configured order."""
        return [str(v) for v in self.variables]


@dataclass(frozen=True)
class ConceptSpec:
    """A named signal defined as the mean of the present channel columns."""

    name: str
    channels: tuple[str, ...]


@dataclass(frozen=True)
class GridSpec:
    """The regular time grid: bucket width and the chunking used to spread long series.

    ``chunk_steps`` bounds how many grid buckets are generated from one array and
    how many rows one window partition holds, so one very long series is split
    over many tasks instead of landing in one.
    """

    step_seconds: int = 60
    chunk_steps: int = 1440
    time: str = "DateTime"

    @property
    def duration(self) -> str:
        return f"{self.step_seconds} seconds"

    @property
    def chunk_seconds(self) -> int:
        return self.step_seconds * self.chunk_steps


@dataclass(frozen=True)
class RosterSpec:
    """The entity roster: key, admission time and stored position."""

    name: str = "generaldata"
    entity: str = "PatientID"
    admitted: str = "AdmissionTime"
    position: str = "Position"


@dataclass(frozen=True)
class CohortSpec:
    """Rule for flagging rows near a signal above a threshold and exporting a cohort."""

    signal: str = "etCO2"
    threshold: float = 1.0
    before: int = 3
    after: int = 3
    flag: str = "MechanicalVentilation"
    cutoff: str = "2008-01-01 00:00:00"
    key_columns: tuple[str, ...] = ("2010", "3200", "20000700", "Temp")
    export_columns: tuple[str, ...] = field(
        default=("PatientID", "DateTime", "2010", "3200", "MechanicalVentilation", "20000700", "Temp")
    )

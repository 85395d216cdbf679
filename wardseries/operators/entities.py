"""Entity-level operators: roster restriction, cutoff, sampling, whole-entity tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardseries.session import materialize
from wardseries.specs import RosterSpec

#: Tables of up to so many entities are sent to the tasks that hold the series.
SENT_ENTITIES = 1_000_000


def beside_series(entities: DataFrame) -> DataFrame:
    """``entities``, a few short rows per entity, as the right side of a join with series that gathers no series.

    Left to itself, Spark may sort all rows of an entity in one task for the join. Up to
    ``SENT_ENTITIES`` rows are broadcast instead; more are hashed, and the series' rows pass
    them unsorted. ``entities`` is counted first, so it should be stored or cheap.
    """
    return F.broadcast(entities) if entities.count() <= SENT_ENTITIES else entities.hint("shuffle_hash")


def restrict_to_roster(df: DataFrame, roster: DataFrame, entity: str = "PatientID",
                       spec: RosterSpec = RosterSpec()) -> DataFrame:
    """Keep rows whose entity is on the roster (an equi semi-join).

    A semi-join never multiplies rows, so repeated roster rows are harmless. The rows
    of an entity are never sorted in one task (see ``beside_series``).
    """
    keys = beside_series(roster.select(F.col(spec.entity).alias(entity)))
    return df.join(keys, on=entity, how="left_semi")


def distinct_roster(roster: DataFrame, spec: RosterSpec = RosterSpec()) -> DataFrame:
    """One row per roster entity. Repeated exports are exact copies, so any copy serves."""
    return roster.dropDuplicates([spec.entity])


def admitted_after(roster: DataFrame, cutoff: str, spec: RosterSpec = RosterSpec()) -> DataFrame:
    """Roster rows admitted strictly after ``cutoff``; a NULL admission time is out."""
    return roster.where(F.col(spec.admitted) > F.lit(cutoff).cast("timestamp_ntz"))


def sampled_roster(roster: DataFrame, stride: int, spec: RosterSpec = RosterSpec()) -> DataFrame:
    """Roster rows at positions stride, 2*stride, ...; the choice depends on the position only."""
    return roster.where((F.col(spec.position) > 0) & (F.col(spec.position) % stride == 0))


def sample_entities(df: DataFrame, roster: DataFrame, stride: int, entity: str = "PatientID",
                    spec: RosterSpec = RosterSpec()) -> DataFrame:
    """All rows of every ``stride``-th roster entity by stored position (stride, 2*stride, ...).

    The choice depends on the position only; entities without rows keep their
    position but add nothing.
    """
    return restrict_to_roster(df, sampled_roster(roster, stride, spec), entity, spec)


def keep_entities_with(df: DataFrame, flag: str, entity: str = "PatientID") -> DataFrame:
    """Keep every row of the entities that have at least one row with ``flag`` true.

    Written as a semi-join against the flagged entities, which are stored first, so no
    entity's rows are sorted in one task. ``df`` is read twice.
    """
    flagged = beside_series(materialize(df.where(F.col(flag)).select(entity).distinct()))
    return df.join(flagged, on=entity, how="left_semi")

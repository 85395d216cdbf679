"""wardseries: turn irregular per-entity measurements into analysis-ready time series.

Every job is a composition of DataFrame transformations that Spark plans and
runs: cleaning long (entity, time, variable, value) observations, bucketing and
pivoting them onto a dense regular grid per entity, aligning several sources,
fusing redundant channels into named concepts, flagging rows near a threshold
crossing and exporting cohorts and repeatable entity samples.
"""

from wardseries.specs import CohortSpec, ConceptSpec, GridSpec, RosterSpec, SourceSpec

__all__ = ["CohortSpec", "ConceptSpec", "GridSpec", "RosterSpec", "SourceSpec"]

"""The same jobs bound to a generic user event log.

``events`` (user_id, ts, event_type, value) plays the observations, with event
types as variables; ``customer`` is the roster (position c_custkey + 1) and a
customer's first order date plays the admission time. The grid is hourly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardseries import presets
from wardseries.operators.combine import add_concepts
from wardseries.operators.entities import admitted_after, sampled_roster
from wardseries.operators.grid import regularise, regularise_together
from wardseries.plans.pipelines import cohort
from wardseries.sources import schemas
from wardseries.sources.tables import read_table, table_path


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "events"), schemas.EVENTS, optional=("props",))


def customer_roster(spark: SparkSession, root: str) -> DataFrame:
    """Customers as a roster: key, position (c_custkey + 1) and first order date as admission."""
    customers = read_table(spark, table_path(root, "customer"), schemas.CUSTOMER)
    orders = read_table(spark, table_path(root, "orders"), schemas.ORDERS)
    first = orders.groupBy("o_custkey").agg(F.min("o_orderdate").alias("admission"))
    spec = presets.EVENT_ROSTER
    return (customers.join(first, customers.c_custkey == first.o_custkey, "left")
                     .select(F.col("c_custkey").alias(spec.entity), "admission",
                             (F.col("c_custkey") + 1).alias(spec.position)))


def events_hourly_grid(spark: SparkSession, root: str) -> DataFrame:
    """Per user, the hourly mean of each event type on a gap-free hourly grid (no roster filter)."""
    return regularise(read_events(spark, root), None, presets.EVENT_ALL, presets.EVENT_GRID)


def events_merge_hourly(spark: SparkSession, root: str, roster: DataFrame | None = None) -> DataFrame:
    """Four hourly event-type grids per customer, aligned, with the activity concept.

    ``roster`` restricts the customers (default: every customer).
    """
    roster = customer_roster(spark, root) if roster is None else roster
    grids = regularise_together([(read_events(spark, root), presets.EVENT_SOURCES)], roster, presets.EVENT_GRID, "user_id", "ts",
                                presets.EVENT_ROSTER)
    return add_concepts(grids, presets.EVENT_CONCEPTS)


def events_merged_sample(spark: SparkSession, root: str) -> DataFrame:
    """All merged hourly rows of every fifth customer by roster position.

    The customers are chosen before their events are regularised, since each
    customer's merged rows depend on their own events only.
    """
    chosen = sampled_roster(customer_roster(spark, root), presets.EVENT_SAMPLE_STRIDE, presets.EVENT_ROSTER)
    return events_merge_hourly(spark, root, chosen)


def events_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Customers first ordering after 1995-03-01 with high activity: key rows flagged near activity > 100.

    Only customers past the cutoff are regularised and merged.
    """
    roster = customer_roster(spark, root)
    eligible = admitted_after(roster, presets.EVENT_COHORT.cutoff, presets.EVENT_ROSTER)
    return cohort(events_merge_hourly(spark, root, eligible), roster, presets.EVENT_COHORT,
                  "user_id", "ts", presets.EVENT_GRID, presets.EVENT_ROSTER)

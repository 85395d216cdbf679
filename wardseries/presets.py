"""Ready-made configurations.

``icu`` binds the intensive-care tables: bedside monitor values, derived values,
laboratory results and nursing observations, keyed by PatientID. ``events`` binds
a generic user event log to the same jobs, on an hourly grid.
"""

from __future__ import annotations

from wardseries.specs import CohortSpec, ConceptSpec, GridSpec, RosterSpec, SourceSpec

# Monitor variable IDs kept by the monitor grid, in output column order.
MONITOR_VARIABLES = (
    4000, 8280, 2010, 2600, 2610, 3845, 2410, 2400, 3110, 3200, 3000, 320, 300, 310, 5685,
    341, 2200, 8290, 2510, 2520, 2530, 2900, 2910, 3501, 3730, 410, 7100, 400, 7120,
)
# End-tidal CO2 computed by a device, from the derived values.
DERIVED_VARIABLES = (30010009,)
# White cell count (leukocytes), from the laboratory results.
LAB_VARIABLES = (20000700,)
# The 0-4 nursing score taken from the observation records.
OBSERVED_VARIABLES = (15001552,)

MONITOR = SourceSpec("monvals", "Datetime", MONITOR_VARIABLES, output="monvals_pivot")
DERIVED = SourceSpec("dervals", "Datetime", DERIVED_VARIABLES, output="derv_pivot")
LAB = SourceSpec("labres", "SampleTime", LAB_VARIABLES, output="labres_pivot")
OBSERVED = SourceSpec("observrec", "DateTime", OBSERVED_VARIABLES, output="observ_pivot")
SOURCES = (MONITOR, DERIVED, LAB, OBSERVED)

# Fused signals: oxygen saturation, end-tidal CO2 and temperature channels.
CONCEPTS = (
    ConceptSpec("SpO2", ("4000", "8280")),
    ConceptSpec("etCO2", ("2200", "8290", "30010009")),
    ConceptSpec("Temp", ("410", "7100", "400", "7120")),
)

ROSTER = RosterSpec()
GRID = GridSpec()
HOURLY_GRID = GridSpec(step_seconds=3600, chunk_steps=24 * 7)
COHORT = CohortSpec()
SAMPLE_STRIDE = 20

MERGED_TABLE = "merged_pivot"
SAMPLE_TABLE = "merged_pivot_five_percent"
COHORT_TABLE = "ventilated_cohort"


# The event log: one source per group of event types.
EVENT_MONITOR = SourceSpec("events", "ts", ("click", "view", "refund"), entity="user_id",
                           variable="event_type", value="value", output="events_monitor_grid")
EVENT_DERIVED = SourceSpec("events", "ts", ("purchase",), entity="user_id",
                           variable="event_type", value="value", output="events_derived_grid")
EVENT_LAB = SourceSpec("events", "ts", ("signup",), entity="user_id",
                       variable="event_type", value="value", output="events_lab_grid")
EVENT_OBSERVED = SourceSpec("events", "ts", ("error",), entity="user_id",
                            variable="event_type", value="value", output="events_observed_grid")
EVENT_SOURCES = (EVENT_MONITOR, EVENT_DERIVED, EVENT_LAB, EVENT_OBSERVED)
EVENT_ALL = SourceSpec("events", "ts", ("click", "view", "purchase", "signup", "error"),
                       entity="user_id", variable="event_type", value="value")
EVENT_CONCEPTS = (ConceptSpec("activity", ("click", "view", "purchase")),)
EVENT_GRID = GridSpec(step_seconds=3600, chunk_steps=24 * 7, time="ts")
EVENT_ROSTER = RosterSpec(name="customer", entity="c_custkey", admitted="admission", position="position")
EVENT_COHORT = CohortSpec(
    signal="activity", threshold=100.0, flag="flag", cutoff="1995-03-01 00:00:00",
    key_columns=("signup", "error"),
    export_columns=("user_id", "ts", "click", "view", "flag", "signup", "error", "activity"),
)
EVENT_SAMPLE_STRIDE = 5

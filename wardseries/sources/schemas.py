"""Declared schemas of the input tables.

Each schema maps a column name to its Spark SQL type. Readers check the stored
files against these before any data is read, so a missing or renamed column is
reported at planning time rather than surfacing as a column of NULLs.
"""

from __future__ import annotations

ROSTER = {
    "PatientID": "bigint",
    "AdmissionTime": "timestamp_ntz",
    "Sex": "string",
    "BirthYear": "int",
    "Position": "bigint",
}

OUTCOMES = {
    "PatientID": "bigint",
    "DiagnosisTime": "timestamp_ntz",
    "Pneumonia": "boolean",
}


def observation_schema(time: str, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Schema of a long observation table whose measured time is ``time``."""
    schema = {
        "PatientID": "bigint",
        time: "timestamp_ntz",
        "Entertime": "timestamp_ntz",
        "VariableID": "bigint",
        "Value": "double",
        "Status": "int",
    }
    schema.update(extra or {})
    return schema


MONVALS = observation_schema("Datetime")
DERVALS = observation_schema("Datetime")
LABRES = observation_schema("SampleTime")
OBSERVREC = observation_schema("DateTime", {"StringValue": "string"})

OBSERVATION_TABLES = {
    "monvals": MONVALS,
    "dervals": DERVALS,
    "labres": LABRES,
    "observrec": OBSERVREC,
}
# Measured-time column of each observation table.
TIME_COLUMNS = {"monvals": "Datetime", "dervals": "Datetime", "labres": "SampleTime", "observrec": "DateTime"}

VARIABLEREFS = {
    "VariableID": "bigint",
    "Source": "string",
    "VariableName": "string",
    "Unit": "string",
    "LowerBound": "double",
    "UpperBound": "double",
}

EVENTS = {
    "event_id": "bigint",
    "ts": "timestamp_ntz",
    "user_id": "bigint",
    "event_type": "string",
    "value": "double",
    "props": "string",
}
CUSTOMER = {"c_custkey": "bigint"}
ORDERS = {"o_orderkey": "bigint", "o_custkey": "bigint", "o_orderdate": "timestamp_ntz"}

LONG = {
    "Source": "string",
    "PatientID": "bigint",
    "Time": "timestamp_ntz",
    "VariableID": "bigint",
    "Value": "double",
    "Entertime": "timestamp_ntz",
    "Status": "int",
}

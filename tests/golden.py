"""A small hand-built intensive-care case with invented patients and readings.

Every row is made up for the tests. The rows exercise missing values, repeated
instants, bucket edges, gaps, concepts spanning sources, the admission cutoff,
unlisted variables and patients outside the roster.
"""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import SparkSession

from wardseries.sources import schemas

DAY = dt.date(2010, 3, 1)


def t(clock: str, day: dt.date = DAY) -> dt.datetime:
    h, m, *s = (int(x) for x in clock.split(":"))
    return dt.datetime(day.year, day.month, day.day, h, m, s[0] if s else 0)


ROSTER = [
    # PatientID, AdmissionTime, Sex, BirthYear, Position
    (7, t("09:00"), "M", 1950, 1),
    (3, dt.datetime(2008, 1, 1), "F", 1960, 2),
    (9, t("09:00"), "F", 1970, 3),
    (5, t("09:00"), "M", 1980, 4),
    (4, None, None, None, 5),
    (8, t("09:00"), "F", 1955, 6),
]

NAN = math.nan
MONVALS = [
    (7, "10:00:10", 2010, 30.0), (7, "10:00:10", 2010, 50.0), (7, "10:00:40", 2010, 70.0),
    (7, "10:00:20", 4000, 96.0), (7, "10:00:20", 8280, 98.0),
    (7, "10:01:00", 410, 37.0), (7, "10:01:30", 400, 38.0),
    (7, "10:04:05", 3200, 5.0), (7, "10:04:59", 2200, 30.0),
    (7, "10:09:00", 2010, None), (7, "10:09:00", 3200, NAN),
    (7, "10:10:00", 9999, 1.0),
    (3, "10:00:00", 2200, 30.0), (4, "10:00:00", 2200, 30.0), (99, "10:00:00", 2200, 30.0),
    (3, "10:00:00", 2010, 40.0), (4, "10:00:00", 2010, 40.0), (99, "10:00:00", 2010, 40.0),
    (9, "10:00:00", 2200, 30.0), (9, "10:04:00", 2010, 40.0),
    (8, "10:00:00", 2200, 1.0), (8, "10:00:00", 2010, 21.0),
]
DERVALS = [(7, "10:04:00", 30010009, 40.0)]
LABRES = [(7, "12:00:30", 20000700, 11.0)]
OBSERVREC = [(7, "10:02:00", 15001552, 2.0)]


def observation_rows(rows):
    """Full observation rows: entry one minute after measurement, status 0."""
    out = []
    for pid, clock, var, val in rows:
        when = t(clock)
        out.append((pid, when, when + dt.timedelta(minutes=1), var, val, 0))
    return out


def write_tables(spark: SparkSession, root: str, roster=ROSTER, monvals=MONVALS, dervals=DERVALS,
                 labres=LABRES, observrec=OBSERVREC, variable_type: str = "bigint") -> str:
    """Write the case as Parquet tables under ``root`` and return ``root``."""
    def ddl(schema):
        return ", ".join(f"`{k}` {variable_type if k == 'VariableID' else v}" for k, v in schema.items())

    spark.createDataFrame(roster, ddl(schemas.ROSTER)).write.parquet(os.path.join(root, "generaldata.parquet"))
    for name, rows in (("monvals", monvals), ("dervals", dervals), ("labres", labres), ("observrec", observrec)):
        schema = dict(schemas.OBSERVATION_TABLES[name])
        full = observation_rows(rows)
        if variable_type == "string":
            full = [(p, a, b, str(v), x, s) for p, a, b, v, x, s in full]
        if "StringValue" in schema:
            full = [r + (None,) for r in full]
        spark.createDataFrame(full, ddl(schema)).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root

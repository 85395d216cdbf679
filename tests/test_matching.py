"""Matching of cases with controls, against all pairs compared one by one."""

import datetime as dt
import random

import pytest

from wardseries.plans.matching import match_controls

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("years", [1, 4, 60])
def test_best_controls_among_many_patients(spark, years):
    rng = random.Random(years)
    patients = []  # made up, with many ties in birth year and start
    for number in range(300):
        start = dt.datetime(2010, 1, 1) + rng.randrange(40) * 12 * HOUR
        ill = rng.random() < 0.3
        diagnosed = start + rng.randrange(-10, 300) * HOUR if ill and rng.random() < 0.95 else None
        patients.append((number, start, start + rng.randrange(0, 400) * HOUR, rng.choice("FFM"), 1950 + rng.randrange(years), ill, diagnosed))
    schema = "PatientID bigint, Start timestamp_ntz, End timestamp_ntz, Sex string, BirthYear int, Pneumonia boolean, DiagnosisTime timestamp_ntz"
    expected = []
    for case, start, _, sex, born, ill, diagnosed in patients:
        if not ill or not diagnosed or diagnosed < start + 48 * HOUR:
            continue
        delay = diagnosed - start
        fit = sorted((abs(p[4] - born), abs(p[1] - start), p[0], p[1] + delay) for p in patients if p[0] != case and p[3] == sex
                     and p[2] >= p[1] + delay and (not p[5] or p[6] and p[6] > p[1] + delay))
        expected += [(case, rank, p[2], p[3]) for rank, p in enumerate(fit[:4], 1)]
    rows = spark.createDataFrame(patients, schema)
    assert sorted(map(tuple, match_controls(rows).collect())) == expected and len(expected) > 100
    assert match_controls(rows.limit(0)).collect() == []

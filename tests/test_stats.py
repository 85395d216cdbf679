"""Statistics jobs against brute-force computations on the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from tests.oracle import run_sql
from wardseries.plans import stats

LONG_VALUES = """
SELECT 'monvals' AS Source, VariableID, Value, PatientID FROM monvals
UNION ALL SELECT 'dervals', VariableID, Value, PatientID FROM dervals
UNION ALL SELECT 'labres', VariableID, Value, PatientID FROM labres
UNION ALL SELECT 'observrec', VariableID, Value, PatientID FROM observrec
"""


def _long(root):
    return run_sql(root, LONG_VALUES)


def _trim_brute(values: np.ndarray, k: float = 4.0):
    rounds = 0
    v = values
    while True:
        if len(v) < 2:
            break
        m, s = v.mean(), v.std(ddof=1)
        keep = np.abs(v - m) <= k * s
        if keep.all():
            break
        v = v[keep]
        rounds += 1
    m = v.mean() if len(v) else None
    s = v.std(ddof=1) if len(v) >= 2 else None
    return m, s, len(v), rounds


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_trimming_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = stats.plausible_range_trimming(spark, root).toPandas().set_index(["Source", "VariableID"])
    long = _long(root)
    long = long[long.Value.notna() & ~np.isnan(long.Value.astype(float))]
    expected = {key: _trim_brute(g.Value.to_numpy(dtype=float)) for key, g in long.groupby(["Source", "VariableID"])}
    assert set(got.index) == set(expected)
    for key, (m, s, kept, rounds) in expected.items():
        row = got.loc[key]
        assert row.Kept == kept and row.Rounds == rounds, key
        assert math.isclose(row.Mean, m, rel_tol=1e-9, abs_tol=1e-9)
        if s is None:
            assert pd.isna(row.Stddev) and pd.isna(row.Lower) and pd.isna(row.Upper)
        else:
            assert math.isclose(row.Stddev, s, rel_tol=1e-9, abs_tol=1e-9)
            assert math.isclose(row.Lower, m - 4 * s, rel_tol=1e-9, abs_tol=1e-9)


def test_trimming_removes_planted_outlier(spark):
    # Invented values: twenty readings near 10 and one far outlier.
    rows = [("x", 1, 10.0 + (i % 5) * 0.1) for i in range(20)] + [("x", 1, 1000.0), ("y", 2, 5.0)]
    df = spark.createDataFrame(rows, "Source string, VariableID bigint, Value double")
    out = {r.Source: r for r in stats.trim_outliers(df, ["Source", "VariableID"]).collect()}
    assert out["x"].Kept == 20 and out["x"].Rounds == 1
    assert out["y"].Kept == 1 and out["y"].Stddev is None and out["y"].Rounds == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_within_allowed_rank_error(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = stats.variable_quantiles_approx(spark, root).toPandas()
    long = _long(root)
    long = long[long.Value.notna() & ~np.isnan(long.Value.astype(float))]
    groups = {key: np.sort(g.Value.to_numpy(dtype=float)) for key, g in long.groupby(["Source", "VariableID"])}
    assert len(got) == len(groups)
    for row in got.itertuples():
        vals = groups[(row.Source, row.VariableID)]
        n = len(vals)
        assert row.Rows == n
        for p, q in ((0.01, row.Q01), (0.5, row.Q50), (0.99, row.Q99)):
            exact = math.ceil(p * n)
            lo = np.searchsorted(vals, q, side="left") + 1
            hi = np.searchsorted(vals, q, side="right")
            assert q in vals
            assert lo <= exact + 0.01 * n and hi >= exact - 0.01 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_patients_within_five_percent(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    got = stats.distinct_patients_approx(spark, root).toPandas().set_index(["Source", "VariableID"])
    long = _long(root)
    exact = long.groupby(["Source", "VariableID"]).agg(Rows=("PatientID", "size"), Patients=("PatientID", "nunique"))
    assert set(got.index) == set(exact.index)
    for key, row in exact.iterrows():
        assert got.loc[key].Rows == row.Rows
        assert abs(got.loc[key].Patients - row.Patients) <= 0.05 * row.Patients

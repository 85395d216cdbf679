"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables.

Small results are compared in memory with a float tolerance. Results too large
for one process (dense minute grids over multi-year stays) are written to
Parquet by Spark and compared inside DuckDB as multisets, with doubles rounded,
so the whole result is checked without collecting it.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import numpy as np
import pandas as pd


def connect(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, f)}')")
    return con


def run_sql(root: str, sql: str) -> pd.DataFrame:
    return connect(root).execute(sql).fetch_df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).astype("datetime64[ns]")
        elif s.dtype == object and s.dropna().map(lambda v: hasattr(v, "year")).all() and s.notna().any():
            out[c] = pd.to_datetime(s).astype("datetime64[ns]")
        elif pd.api.types.is_bool_dtype(s) or (s.dtype == object and s.dropna().map(
                lambda v: isinstance(v, (bool, np.bool_))).all() and s.notna().any()):
            out[c] = s.astype(object).map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v))
                                          else bool(v))
        elif pd.api.types.is_numeric_dtype(s):
            out[c] = s.astype("float64")
        else:
            out[c] = s.astype(object).where(s.notna(), None)
    return out


def _sort(df: pd.DataFrame, float_digits: int) -> pd.DataFrame:
    keyed = df.copy()
    sort_cols = []
    for c in df.columns:
        k = f"__k_{c}"
        if pd.api.types.is_float_dtype(df[c]):
            keyed[k] = df[c].round(float_digits).fillna(-np.inf)
        elif pd.api.types.is_datetime64_any_dtype(df[c]):
            keyed[k] = df[c].fillna(pd.Timestamp.min)
        else:
            keyed[k] = df[c].map(lambda v: "\x00" if v is None else str(v))
        sort_cols.append(k)
    keyed = keyed.sort_values(sort_cols, kind="mergesort").reset_index(drop=True)
    return keyed[list(df.columns)]


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                        float_digits: int = 6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = _sort(_normalise(actual), float_digits)
    e = _sort(_normalise(expected), float_digits)
    for c in a.columns:
        x, y = a[c], e[c]
        if pd.api.types.is_float_dtype(x) and pd.api.types.is_float_dtype(y):
            xn, yn = x.isna().to_numpy(), y.isna().to_numpy()
            assert (xn == yn).all(), f"column {c}: NULL positions differ"
            ok = np.isclose(x.to_numpy()[~xn], y.to_numpy()[~yn], rtol=rel, atol=1e-9)
            assert ok.all(), f"column {c}: {int((~ok).sum())} values differ"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (p, q) in enumerate(zip(xs, ys)) if p != q]
            assert not bad, f"column {c}: {len(bad)} values differ, first at {bad[0]}: {xs[bad[0]]} != {ys[bad[0]]}"


IN_MEMORY_ROWS = 2_000_000


def _normalised_select(con: duckdb.DuckDBPyConnection, relation: str, float_digits: int) -> str:
    cols = []
    for name, kind, *_ in con.execute(f"DESCRIBE {relation}").fetchall():
        q = '"' + name.replace('"', '""') + '"'
        kind = kind.upper()
        if kind in ("DOUBLE", "FLOAT", "REAL") or kind.startswith("DECIMAL"):
            cols.append(f"round(CAST({q} AS DOUBLE), {float_digits}) AS {q}")
        elif kind in ("TINYINT", "SMALLINT", "INTEGER", "BIGINT", "HUGEINT", "UTINYINT", "USMALLINT",
                      "UINTEGER", "UBIGINT"):
            cols.append(f"CAST({q} AS DOUBLE) AS {q}")
        elif kind.startswith("TIMESTAMP") or kind == "DATE":
            cols.append(f"CAST({q} AS TIMESTAMP) AS {q}")
        else:
            cols.append(q)
    return f"SELECT {', '.join(cols)} FROM {relation}"


def check(spark_df, root: str, sql: str, float_digits: int = 6, **kw) -> None:
    scratch = tempfile.mkdtemp(prefix="wardseries-check-")
    actual_path = os.path.join(scratch, "actual")
    spark_df.write.parquet(actual_path)
    con = connect(root)
    con.execute(f"SET temp_directory = '{os.path.join(scratch, 'spill')}'")
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{actual_path}/*.parquet')")
    con.execute(f"CREATE VIEW expected AS {sql}")
    actual_cols = [r[0] for r in con.execute("DESCRIBE actual").fetchall()]
    expected_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    assert actual_cols == expected_cols, (actual_cols, expected_cols)
    n_actual = con.execute("SELECT count(*) FROM actual").fetchone()[0]
    if n_actual <= IN_MEMORY_ROWS:
        assert_frames_match(con.execute("SELECT * FROM actual").fetch_df(),
                            con.execute("SELECT * FROM expected").fetch_df(), float_digits=float_digits, **kw)
        return
    n_expected = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    assert n_actual == n_expected, f"row count {n_actual} != {n_expected}"
    a = _normalised_select(con, "actual", float_digits)
    e = _normalised_select(con, "expected", float_digits)
    extra = con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {e})").fetchone()[0]
    missing = con.execute(f"SELECT count(*) FROM ({e} EXCEPT ALL {a})").fetchone()[0]
    assert extra == 0 and missing == 0, f"{extra} rows only in the result, {missing} only in the SQL"

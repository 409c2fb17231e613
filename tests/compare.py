"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["stored_bars", "bar_feed", "deliveries", "instruments", "regime_models", "cross_specs", "corporate_actions"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return v
    if isinstance(v, pd.Timestamp) and v.tz is not None:
        return v.tz_convert(None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        return v
    return v


def frames_match(got: pd.DataFrame, want: pd.DataFrame, keys: list[str],
                 rel: float = 1e-7, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``keys`` (empty when equal)."""
    problems = []
    got = got.copy()
    want = want.copy()
    for df in (got, want):
        for k in keys:
            if pd.api.types.is_datetime64_any_dtype(df[k]) or df[k].dtype == object:
                df[k] = df[k].astype(str)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} != {len(want)}")
    if got.duplicated(keys).any():
        problems.append("duplicate keys in result")
    merged = got.merge(want, on=keys, how="outer", suffixes=("_got", "_want"), indicator=True)
    missing = merged[merged["_merge"] != "both"]
    if len(missing):
        problems.append(f"{len(missing)} keys only on one side, e.g. {missing[keys].head(3).values.tolist()}")
    both = merged[merged["_merge"] == "both"]
    for col in [c for c in want.columns if c not in keys]:
        if col not in got.columns:
            problems.append(f"missing column {col}")
            continue
        a = [_norm(v) for v in both[f"{col}_got"].tolist()]
        b = [_norm(v) for v in both[f"{col}_want"].tolist()]
        bad = 0
        example = None
        for x, y in zip(a, b):
            if x is None or y is None:
                ok = x is None and y is None
            elif isinstance(x, (float, np.floating)) or isinstance(y, (float, np.floating)):
                ok = math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol)
            elif isinstance(x, (datetime.date, pd.Timestamp)) or isinstance(y, (datetime.date, pd.Timestamp)):
                ok = pd.Timestamp(x) == pd.Timestamp(y)
            else:
                ok = x == y or str(x) == str(y)
            if not ok:
                bad += 1
                example = example or (x, y)
        if bad:
            problems.append(f"{col}: {bad} differing values, e.g. {example}")
    return problems


def spark_pdf(df) -> pd.DataFrame:
    return df.toPandas()

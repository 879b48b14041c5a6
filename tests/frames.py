"""Helpers to compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime
import json
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["sensor_readings", "telemetry_lines", "drivers", "driver_counters", "incident_log",
          "score_log", "ocr_responses", "plate_images"]
JSON_COLUMNS = {"value", "profile", "incidents", "incident_types", "forecast"}


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, col):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (np.floating,)):
        return _norm_value(float(v), col)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC") if v.tzinfo is not None else v.tz_localize("UTC")
        return int(ts.value // 1000)
    if col in JSON_COLUMNS and isinstance(v, str):
        return json.dumps(_round_json(json.loads(v)), sort_keys=True)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def _round_json(x):
    if isinstance(x, float):
        return float(f"{x:.9g}")
    if isinstance(x, list):
        return [_round_json(i) for i in x]
    if isinstance(x, dict):
        return {k: _round_json(v) for k, v in x.items()}
    return x


def normalise(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(None if (not isinstance(v, (list, np.ndarray, dict, str))
                                                and pd.isna(v)) else v, c)
                          for v, c in zip(rec, columns)))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                            for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    cols = list(expected.columns)
    assert sorted(actual.columns) == sorted(cols), (list(actual.columns), cols)
    a, e = normalise(actual, cols), normalise(expected, cols)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    bad = []
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=1e-9):
                    bad.append((ra, re_))
                    break
            elif x != y:
                bad.append((ra, re_))
                break
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"

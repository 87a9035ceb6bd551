"""Order-insensitive comparison of small result tables."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if out[c].dtype == object and out[c].map(lambda v: isinstance(v, datetime.date)).any():
            out[c] = pd.to_datetime(out[c])
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = out[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
    return out


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, rel: float = 1e-9) -> None:
    left, right = normalize(left), normalize(right[list(left.columns)])
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    key = list(left.columns)

    def sort(df):
        tmp = df.copy()
        for c in key:
            if tmp[c].dtype == object:
                tmp[c] = tmp[c].astype(str)
        order = tmp.sort_values(key, kind="stable", na_position="first").index
        return df.loc[order].reset_index(drop=True)
    a, b = sort(left), sort(right)
    for c in key:
        for i, (x, y) in enumerate(zip(a[c], b[c])):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or pd.isna(x) or pd.isna(y):
                    assert (x is None or pd.isna(x)) and (y is None or pd.isna(y)), (c, i, x, y)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-12), (c, i, x, y)
            elif pd.isna(x) if not isinstance(x, (list, dict)) else False:
                assert pd.isna(y), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)

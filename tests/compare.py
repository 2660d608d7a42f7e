"""Order-free comparison of two result tables with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == v.minute == v.second == 0 and v.microsecond == 0 else v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, round(v, 6) if isinstance(v, float) else v if v is not None else 0) for v in row)


def _key_str(row):
    return tuple("" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    a = sorted(rows_of(actual, columns), key=_key_str)
    e = sorted(rows_of(expected, columns), key=_key_str)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, f"{c}: {x!r} vs {y!r} in {ra} / {re_}"
                if x is not None:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"{c}: {x} vs {y} in {ra}"
            else:
                assert x == y, f"{c}: {x!r} vs {y!r} in {ra} / {re_}"

"""Order-free comparison of a Spark result with an expected pandas frame."""

import math

import pandas as pd


def _norm(v, places):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), places)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (int,)) and not isinstance(v, bool):
        return float(v)
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), places) + 0.0
    except ImportError:
        pass
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns, places=6):
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, places=6):
    assert list(actual.columns) == [c for c in actual.columns if c in expected.columns], \
        f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"
    missing = [c for c in actual.columns if c not in expected.columns]
    assert not missing, f"expected lacks {missing}"
    a, e = rows_of(actual, actual.columns, places), rows_of(expected, actual.columns, places)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"

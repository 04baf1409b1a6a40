"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import pandas as pd


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    return v


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    """Rows as sorted tuples with floats rounded, so summation order does not matter."""
    out = [tuple(_norm(v) for v in row) for row in df[cols].itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same_rows(left: pd.DataFrame, right: pd.DataFrame, cols: list[str]) -> None:
    a, b = rows_of(left, cols), rows_of(right, cols)
    assert len(a) == len(b), (len(a), len(b))
    missing = [r for r in a if r not in set(b)]
    assert not missing, missing[:5]

"""Order-insensitive comparison of result rows (floats rounded, dates and timestamps as text)."""

from __future__ import annotations

import datetime
import math

import pandas as pd


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT:
        return (0, "")
    if isinstance(v, bool):
        return (1, float(v))
    if isinstance(v, (int, float)):
        return (1, round(float(v), 6))
    if isinstance(v, pd.Timestamp):
        return (2, str(v.to_pydatetime()))
    if isinstance(v, datetime.datetime):
        return (2, str(v))
    if isinstance(v, datetime.date):
        return (2, str(v) + " 00:00:00")
    return (3, str(v))


def rows(pdf: pd.DataFrame) -> list:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return sorted((tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def ordered_rows(pdf: pd.DataFrame) -> list:
    pdf = pdf.astype(object).where(pd.notnull(pdf), None)
    return [tuple(norm(v) for v in r) for r in pdf.itertuples(index=False)]


def assert_same(spark_pdf: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False) -> None:
    assert list(spark_pdf.columns) == list(expected.columns)
    pick = ordered_rows if ordered else rows
    got, want = pick(spark_pdf), pick(expected)
    assert len(got) == len(want)
    diffs = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diffs, diffs[:3]

"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison helper.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the TEST_DATA_DIR environment
variable; it has no default.
"""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="panelcraft-test-")
    s = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", work)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small():
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_dir(), "odd")


def _null(v) -> bool:
    return v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def _plain(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        s = df[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            df[c] = s.map(lambda v: None if _null(v) else (tuple(v) if isinstance(v, (list, np.ndarray)) else v))
    return df


def _key(v):
    if _null(v):
        return (0, "")
    if isinstance(v, (bool, np.bool_)):
        return (1, float(bool(v)))
    if isinstance(v, (int, float, np.integer, np.floating)):
        return (1, float(v))
    return (2, str(v))


def _same(a, b, rel: float) -> bool:
    if _null(a) or _null(b):
        return _null(a) and _null(b)
    if isinstance(a, (bool, np.bool_)) or isinstance(b, (bool, np.bool_)):
        return bool(a) == bool(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, (int, np.integer)) and isinstance(b, (int, np.integer)):
        return int(a) == int(b)
    return a == b


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns in order and the same rows as a multiset, floats within ``rel``."""
    assert list(got.columns) == list(expected.columns)
    got, expected = _plain(got), _plain(expected)
    ra = sorted((tuple(r) for r in got.itertuples(index=False, name=None)), key=lambda r: tuple(map(_key, r)))
    rb = sorted((tuple(r) for r in expected.itertuples(index=False, name=None)), key=lambda r: tuple(map(_key, r)))
    assert len(ra) == len(rb), f"{len(ra)} rows, expected {len(rb)}"
    for x, y in zip(ra, rb):
        assert all(_same(a, b, rel) for a, b in zip(x, y)), f"row {x} != {y}"

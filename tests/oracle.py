"""Helpers that compare a Spark query with its DuckDB reference SQL."""

from __future__ import annotations

import importlib
import math
import os
import pkgutil
from pathlib import Path

import duckdb

import mantlegrid.plans
import mantlegrid.streaming
SQL_DIR = Path(mantlegrid.plans.__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def find_query(name: str):
    """The library function of that name among the plan and streaming modules."""
    for pkg in (mantlegrid.plans, mantlegrid.streaming):
        for info in pkgutil.iter_modules(pkg.__path__):
            module = importlib.import_module(f"{pkg.__name__}.{info.name}")
            fn = getattr(module, name, None)
            if callable(fn):
                return fn
    raise KeyError(name)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v + 0.0
    if hasattr(v, "replace") and hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(spark_rows: list[tuple], duck_rows: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-9):
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, rb)
            else:
                assert x == y, (ra, rb)

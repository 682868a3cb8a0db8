"""Row comparison between Spark results and reference rows, with a float tolerance."""

from __future__ import annotations

import math

from pyspark.sql import Row


def plain(value):
    """Spark rows and DuckDB values as plain nested tuples and lists."""
    if isinstance(value, Row):
        return tuple(plain(v) for v in value)
    if isinstance(value, dict):
        return tuple(plain(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return [plain(v) for v in value]
    if hasattr(value, "tolist"):
        return plain(value.tolist())
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return value
    return value


def _sort_key(value):
    if isinstance(value, float):
        return ("f", round(value, 5))
    if isinstance(value, (list, tuple)):
        return ("l", tuple(_sort_key(v) for v in value))
    if value is None:
        return ("0",)
    return (type(value).__name__, value)


def close(a, b, rel: float = 1e-7, abs_tol: float = 1e-7) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if isinstance(a, float) or isinstance(b, float):
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        return a == b
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual, expected, rel: float = 1e-7) -> None:
    """Equal multisets of rows, floats compared with a relative tolerance."""
    got = sorted((plain(r) for r in actual), key=_sort_key)
    want = sorted((plain(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert close(list(g), list(w), rel), f"row differs:\n got  {g}\n want {w}"

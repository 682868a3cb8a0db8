"""Column functions over token, id, score and probability arrays.

All are built from Spark's higher-order array functions, so they run inside whole-stage
code generation on the executors with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncate_tokens(tokens: Column | str, n: int = 1000) -> Column:
    """The first ``n`` elements (a count of tokens, not characters)."""
    return F.slice(_col(tokens), 1, n)


def pad_ids(ids: Column | str, n: int = 500, pad: int = 0) -> Column:
    """Exactly ``n`` ids: the last ``n``, or left-padded with ``pad``."""
    padded = F.concat(F.array_repeat(F.lit(pad), n), _col(ids))
    return F.slice(padded, -n, n)


def share_equal(ids: Column | str, value: Column | int) -> Column:
    """Share of elements equal to ``value``; 0.0 for an empty array."""
    value = F.lit(value) if isinstance(value, int) else value
    arr = _col(ids)
    return F.coalesce(F.try_divide(F.size(F.filter(arr, lambda x: x == value)), F.size(arr)), F.lit(0.0))


def threshold(score: Column | str, t: float = 0.5) -> Column:
    """1 when score is strictly above ``t``, else 0."""
    return (_col(score) > F.lit(t)).cast("int")


def top_class(probabilities: Column | str) -> tuple[Column, Column]:
    """(zero-based arg-max, max) of a probability array; the lowest index wins ties."""
    p = _col(probabilities)
    best = F.array_max(p)
    return (F.array_position(p, best) - 1).cast("int"), best


def one_hot(cls: Column | str, k: int = 10, dtype: str = "float") -> Column:
    """``k`` values: 1 at ``cls`` (zero-based), 0 elsewhere."""
    c = _col(cls)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda i: F.when(i == c, 1.0).otherwise(0.0).cast(dtype))


def clip(x: Column | str, lo: float, hi: float) -> Column:
    return F.least(F.greatest(_col(x), F.lit(lo)), F.lit(hi))


def binary_log_loss(label: Column | str, p: Column | str, eps: float = 1e-7) -> Column:
    """Per-row binary cross-entropy with the probability clipped to [eps, 1 - eps]."""
    q = clip(p, eps, 1 - eps)
    y = _col(label).cast("double")
    return -(y * F.ln(q) + (1 - y) * F.ln(1 - q))

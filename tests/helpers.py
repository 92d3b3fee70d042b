"""Comparison helpers for query results."""

from __future__ import annotations

import math


def norm(v):
    """A hashable, rounded form of a value for multiset comparison."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v + 0.0, 6)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist())
    return v


def as_multiset(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)

"""Column expressions built from rule tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, evaluated in order."""
    (condition, value), *rest = cases
    expr = F.when(condition, value)
    for condition, value in rest:
        expr = expr.when(condition, value)
    return expr.otherwise(otherwise)


def first_match(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies the predicate, or null if none does."""
    return F.get(F.filter(items, predicate), 0)


def nested_literal(value: Any, schema: str) -> Column:
    """Encode nested lists and dicts as one JSON literal, which is much faster to build than a literal per value."""
    return F.from_json(F.lit(json.dumps(value)), schema)

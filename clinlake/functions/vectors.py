"""Vector operations on numeric array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def norm(vector: Column) -> Column:
    return F.sqrt(dot(vector, vector))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Compute the cosine similarity of two vectors. Return 0 if either is zero or null."""
    return F.coalesce(F.try_divide(dot(a, b), norm(a) * norm(b)), F.lit(0.0))


def euclidean_distance(a: Column, b: Column) -> Column:
    squared_diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def collect_vector(position: Column | str, value: Column | str) -> Column:
    """Aggregate vector components, one per row, into an array ordered by ``position``."""
    components = F.collect_list(
        F.named_struct(F.lit("position"), position, F.lit("value"), value)
    )
    return F.sort_array(components)["value"]

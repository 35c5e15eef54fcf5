"""Exact edit-distance self-join that avoids comparing all pairs of strings.

Candidates are generated with the Pass-Join filter (Li, Deng, Wang and Feng, VLDB 2012). If a string is split into
``max_distance + 1`` segments, any string within that distance must contain one of them unchanged, at nearly the same
position. The shorter string of a pair is therefore *indexed* by its segments, the longer one *probes* with the few
substrings that could match, and only strings in the same bucket are compared.

A frequent segment, such as a given name, produces an oversized bucket. A pair is still within the distance after its
shared segment is removed, so oversized buckets are split by applying the same filter to the remainders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.operators.skew import lookup, union_all
from clinlake.storage import materialize, materialize_steps


def pairs_within_distance(
    texts: DataFrame, block_key: str, column: str, max_distance: int
) -> DataFrame:
    """Return all pairs of different strings that share a blocking key and are within ``max_distance`` edits.

    Output rows are ``(block_key, a, b, distance)`` with a < b. ``texts`` must be distinct and non-null on
    ``block_key`` and ``column``, and cheap to scan several times.
    """
    return materialize_steps(
        texts.sparkSession, lambda: _find_pairs(texts, block_key, column, max_distance)
    )


def _find_pairs(
    texts: DataFrame, block_key: str, column: str, max_distance: int
) -> DataFrame:
    max_bucket_size = settings.MAX_NAMES_PER_BUCKET.get(texts.sparkSession)
    base = texts.select(
        block_key, F.col(column).alias("text"), F.col(column).alias("rest")
    )
    # ``size`` is the length of the indexed remainder. Each string probes sizes up to ``max_distance`` below its own.
    length = F.length("text")
    indexed = base.withColumn("size", length)
    probes = base.withColumn(
        "size",
        F.explode(F.sequence(F.greatest(length - max_distance, F.lit(0)), length)),
    )
    indexed, probes = (
        df.withColumn("bucket", F.xxhash64(block_key, "size"))
        for df in (indexed, probes)
    )

    candidates = []
    while True:
        indexed, probes = _explode_segments(
            indexed, max_distance, shift=False
        ), _explode_segments(probes, max_distance, shift=True)
        splittable = indexed.filter(F.col("size") > max_distance)
        oversized = (
            splittable.groupBy("bucket")
            .count()
            .filter(F.col("count") > max_bucket_size)
            .select("bucket")
        )
        if oversized.isEmpty():
            candidates.append(_join_candidates(indexed, probes, block_key))
            break
        oversized = materialize(oversized)
        candidates.append(
            _join_candidates(
                *(
                    lookup(df, oversized, ["bucket"], "anti")
                    for df in (indexed, probes)
                ),
                block_key,
            )
        )
        indexed, probes = (
            materialize(lookup(df, oversized, ["bucket"], "semi").distinct())
            for df in (indexed, probes)
        )

    scored_pairs = union_all(candidates).withColumn(
        "distance", F.levenshtein("a", "b", max_distance)
    )
    return scored_pairs.filter(F.col("distance") > 0).distinct()


def _explode_segments(df: DataFrame, max_distance: int, shift: bool) -> DataFrame:
    """Emit one row per candidate segment, removing the segment from ``rest`` and hashing it into ``bucket``."""
    num_segments = max_distance + 1
    segment_offsets = [
        F.struct(F.lit(segment).alias("segment"), F.lit(offset).alias("offset"))
        for segment in range(num_segments)
        for offset in (range(-segment, segment + 1) if shift else [0])
    ]
    remainder, size, segment, offset = map(F.col, ("rest", "size", "segment", "offset"))

    def segment_boundary(index: Column) -> Column:
        return F.floor(size * index / num_segments).cast("int")

    start = segment_boundary(segment) + offset
    end = segment_boundary(segment + 1) + offset
    # Edits before the segment account for its offset; edits after it must cover the remaining length difference.
    within_edit_budget = (
        F.abs(F.length(remainder) - size - offset) <= max_distance - segment
    )
    return (
        df.select("*", F.inline(F.array(*segment_offsets)))
        .filter(within_edit_budget & (start >= 0) & (end <= F.length(remainder)))
        .withColumns(
            {
                "bucket": F.xxhash64(
                    "bucket", segment, remainder.substr(start + 1, end - start)
                ),
                "rest": F.concat(
                    F.left(remainder, start), F.substr(remainder, end + 1)
                ),
                "size": size - (end - start),
            }
        )
        .drop("segment", "offset")
    )


def _join_candidates(
    indexed: DataFrame, probes: DataFrame, block_key: str
) -> DataFrame:
    indexed_texts = indexed.select(block_key, "bucket", F.col("text").alias("other"))
    pairs = probes.join(indexed_texts, [block_key, "bucket"])
    is_ordered = (F.length("other") < F.length("text")) | (
        F.col("other") < F.col("text")
    )
    return pairs.filter(is_ordered).select(
        block_key,
        F.least("text", "other").alias("a"),
        F.greatest("text", "other").alias("b"),
    )

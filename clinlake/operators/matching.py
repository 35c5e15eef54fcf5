"""Similarity joins that find the nearest labels for each distinct text.

Labels are a DataFrame ``(label, text)``. ``label`` may have any sortable type and may occur in multiple rows. Ties are
broken by the lowest label. Scores are cosine similarities rounded to six decimal places.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from clinlake import settings
from clinlake.functions.text import trigrams
from clinlake.operators.clustering import fit_kmeans
from clinlake.operators.encoders import Encoder, distinct_texts
from clinlake.operators.kernels import (
    angles_between,
    nearest_sets,
    nearest_vectors,
    to_lists,
)
from clinlake.operators.skew import repartition_across_cores
from clinlake.storage import materialize


class Matcher(Protocol):
    def best(self, df: DataFrame, column: str) -> DataFrame:
        """Return one ``(column, label, score)`` row per distinct non-null text, with score 0 if no label matches."""


class VectorMatcher:
    """Exact nearest-neighbour search over text embeddings.

    Up to ``settings.MAX_MATRIX_ROWS`` labels are broadcast, and each batch of texts is scored with one matrix product.
    Above that limit, texts and labels are split into tiles of that size, and each task multiplies one pair of tiles.
    """

    def __init__(self, labels: DataFrame, encoder: Encoder):
        self._encoder = encoder
        self._labels = encoder.encode(labels, "text").select("label", "embedding")
        self._shared = _broadcast_if_small(self._labels)
        if self._shared is None:
            self._labels = _assign_single_cell(self._labels)

    def best(self, df: DataFrame, column: str) -> DataFrame:
        return _select_best_match(self.nearest(df, column, 1), column)

    def nearest(self, df: DataFrame, column: str, k: int) -> DataFrame:
        """Return one row per distinct non-null text, with up to ``k`` distinct labels in ``matches``, best first."""
        queries = self._encoder.encode(distinct_texts(df, column), column)
        if self._shared is not None:
            match_udf = _build_match_udf(nearest_vectors, self._shared, self._labels, k)
            return queries.select(column, match_udf("embedding").alias("matches"))
        return _match_all_blocks(
            nearest_vectors,
            queries.withColumnRenamed(column, "query"),
            self._labels,
            k,
            column,
        )


class ClusteredMatcher:
    """Approximate nearest-neighbour search over text embeddings, for label sets too large for brute force.

    Labels are clustered into cells. A cell's centroid and angular radius give an upper bound on its labels' scores for
    any query. Each query searches its nearest cell first, then probes the cells whose bound exceeds that match's score
    plus ``tolerance``, or exceeds ``min_score`` if the match does not. Every query with a label above ``min_score``
    therefore gets a match within ``tolerance`` of its best, regardless of other queries. Only cell metadata is broadcast.
    """

    # Shuffling a query to a cell costs on the order of a thousand label comparisons, so smaller cells give no speedup.
    CELL_LABELS = 4_000
    MIN_CELLS, MAX_CELLS = 16, 4_096

    def __init__(
        self,
        labels: DataFrame,
        encoder: Encoder,
        min_score: float,
        tolerance: float = 0.009,
    ):
        self._encoder = encoder
        self._min_score = min_score
        self._tolerance = tolerance
        encoded = materialize(
            encoder.encode(labels, "text").select("label", "embedding")
        )
        encoded = encoded.filter(F.isnotnull("embedding"))
        num_labels = encoded.count()
        num_cells = min(
            max(num_labels // self.CELL_LABELS, self.MIN_CELLS),
            math.isqrt(num_labels),
            self.MAX_CELLS,
        )
        if num_cells > 1:
            centroids = np.array(
                fit_kmeans(
                    encoded, num_cells, iterations=5, start="random"
                ).clusterCenters()
            )
            centroids /= np.maximum(
                np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12
            )
        else:
            centroids = np.array([row.embedding for row in encoded.take(1)])
        self._centres = labels.sparkSession.sparkContext.broadcast(centroids)
        self._labels = materialize(self._with_nearest_cell(encoded))
        self._radii = np.zeros(len(centroids))
        for cell, radius in self._labels.groupBy("cell").agg(F.max("angle")).collect():
            self._radii[cell] = radius

    def best(self, df: DataFrame, column: str) -> DataFrame:
        texts = self._encoder.encode(distinct_texts(df, column), column).toDF(
            "query", "embedding"
        )
        texts = materialize(self._with_nearest_cell(texts))
        queries = texts.filter(F.isnotnull("embedding") & F.lit(len(self._radii) > 0))
        initial_matches = materialize(
            _merge_top_k(
                _match_within_cells(nearest_vectors, queries, self._labels, 1), 1
            )
        )
        score = F.get("matches", 0)["score"]
        threshold = F.when(score > self._min_score, score + self._tolerance).otherwise(
            self._min_score
        )
        probes = queries.join(initial_matches, "query", "left").withColumn(
            "cell", F.explode(self._promising_cells(threshold))
        )
        matches = _merge_top_k(
            initial_matches.union(
                _match_within_cells(nearest_vectors, probes, self._labels, 1)
            ),
            1,
        )
        return _select_best_match(
            texts.select("query")
            .join(matches, "query", "left")
            .toDF(column, "matches"),
            column,
        )

    def _with_nearest_cell(self, points: DataFrame) -> DataFrame:
        """Add the ``cell`` with the nearest centroid, and the ``angle`` to that centroid."""
        centroids = self._centres
        if not len(centroids.value):
            return points.withColumns({"cell": F.lit(0), "angle": F.lit(0.0)})

        @F.arrow_udf("struct<cell:int,angle:double>")
        def find_nearest_cell(vectors: pa.Array) -> pa.Array:
            angles = angles_between(vectors, centroids.value)
            cells = angles.argmin(axis=1).astype(np.int32)
            return pa.StructArray.from_arrays(
                [cells, angles.min(axis=1)], ["cell", "angle"]
            )

        return points.select("*", F.inline(F.array(find_nearest_cell("embedding"))))

    def _promising_cells(self, threshold: Column) -> Column:
        """Return the cells whose score upper bound exceeds ``threshold``, excluding the query's assigned cell."""
        centroids, radii = self._centres, self._radii

        @F.arrow_udf("array<int>")
        def find_candidate_cells(
            vectors: pa.Array, assigned_cells: pa.Array, thresholds: pa.Array
        ) -> pa.Array:
            upper_bounds = np.cos(
                np.maximum(angles_between(vectors, centroids.value) - radii, 0)
            )
            is_candidate = upper_bounds > thresholds.to_numpy()[:, None]
            is_candidate[np.arange(len(assigned_cells)), assigned_cells.to_numpy()] = (
                False
            )
            return to_lists(
                pa.array(np.nonzero(is_candidate)[1], pa.int32()),
                is_candidate.sum(axis=1),
            )

        return find_candidate_cells("embedding", "cell", threshold)


class TrigramMatcher:
    """Exact nearest-neighbour search by cosine similarity of character trigram sets.

    Up to ``settings.MAX_MATRIX_ROWS`` labels are broadcast as an inverted index. Above that limit, texts and labels
    are split into tiles of that size, and each task queries one label tile's index with one tile of texts.
    """

    def __init__(self, labels: DataFrame):
        self._labels = labels.select("label", trigrams("text").alias("embedding"))
        self._shared = _broadcast_if_small(self._labels)
        if self._shared is None:
            self._labels = _assign_single_cell(self._labels)

    def best(self, df: DataFrame, column: str) -> DataFrame:
        texts = repartition_across_cores(distinct_texts(df, column), column)
        if self._shared is None:
            queries = texts.select(
                F.col(column).alias("query"), trigrams(column).alias("embedding")
            )
            return _select_best_match(
                _match_all_blocks(nearest_sets, queries, self._labels, 1, column),
                column,
            )
        match_udf = _build_match_udf(nearest_sets, self._shared, self._labels, 1)
        return _select_best_match(
            texts.withColumn("matches", match_udf(trigrams(column))), column
        )


def _broadcast_if_small(labels: DataFrame) -> Broadcast | None:
    max_rows = settings.MAX_MATRIX_ROWS.get(labels.sparkSession)
    table = labels.limit(max_rows + 1).toArrow()
    return (
        None
        if table.num_rows > max_rows
        else labels.sparkSession.sparkContext.broadcast(table)
    )


def _matches_type(labels: DataFrame) -> ArrayType:
    return ArrayType(
        StructType()
        .add("label", labels.schema["label"].dataType)
        .add("score", "double")
    )


def _build_match_udf(
    kernel: Callable, broadcast_labels: Broadcast, labels: DataFrame, k: int
) -> Callable[..., Column]:
    @F.arrow_udf(_matches_type(labels))
    def find_nearest_labels(queries: pa.Array) -> pa.Array:
        return kernel(queries, broadcast_labels.value, k)

    return find_nearest_labels


def _assign_single_cell(points: DataFrame) -> DataFrame:
    return materialize(points.withColumn("cell", F.lit(0)))


def _match_all_blocks(
    kernel: Callable, queries: DataFrame, labels: DataFrame, k: int, column: str
) -> DataFrame:
    return _merge_top_k(
        _match_within_cells(kernel, _assign_single_cell(queries), labels, k), k
    ).toDF(column, "matches")


def _match_within_cells(
    kernel: Callable, queries: DataFrame, labels: DataFrame, k: int
) -> DataFrame:
    """Match ``(query, embedding, cell)`` to ``(label, embedding, cell)``, returning matches per query and tile."""
    max_rows = settings.MAX_MATRIX_ROWS.get(queries.sparkSession)

    def count_tiles(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / max_rows).cast("int").alias(f"{side}_tiles")
        )

    # Safe to broadcast: one row per cell, so at most ``ClusteredMatcher.MAX_CELLS`` rows.
    tile_counts = F.broadcast(
        materialize(
            count_tiles(queries, "query").join(count_tiles(labels, "label"), "cell")
        )
    )

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        return (
            df.join(tile_counts, "cell")
            .withColumn(f"{side}_tile", F.pmod(F.hash(side), f"{side}_tiles"))
            .withColumn(
                f"{other_side}_tile",
                F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)),
            )
            .select("cell", "query_tile", "label_tile", side, "embedding")
            .groupBy("cell", "query_tile", "label_tile")
        )

    def match_tile(query_tile: pa.Table, label_tile: pa.Table) -> pa.Table:
        matches = kernel(query_tile["embedding"].combine_chunks(), label_tile, k)
        return pa.table({"query": query_tile["query"], "matches": matches})

    schema = StructType(
        [queries.schema["query"], StructField("matches", _matches_type(labels))]
    )
    tile_matches = (
        group_by_tile(queries, "query", "label")
        .cogroup(group_by_tile(labels, "label", "query"))
        .applyInArrow(match_tile, schema)
    )
    return tile_matches.filter(F.size("matches") > 0)


def _merge_top_k(partial_matches: DataFrame, k: int) -> DataFrame:
    sortable_matches = F.transform(
        F.flatten(F.collect_list("matches")),
        lambda match: F.struct(-match["score"], match.alias("match")),
    )
    return partial_matches.groupBy("query").agg(
        F.slice(F.sort_array(sortable_matches)["match"], 1, k).alias("matches")
    )


def _select_best_match(matches: DataFrame, column: str) -> DataFrame:
    return matches.select(column, F.inline_outer("matches")).withColumn(
        "score", F.coalesce("score", F.lit(0.0))
    )

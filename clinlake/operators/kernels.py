"""Vectorized kernels applied to each Arrow batch for text encoding and similarity search."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scores are rounded before they are compared, so that ties don't depend on floating-point noise.
SCORE_DECIMALS = 6

# Number of scores computed per batch, sized to fit in the CPU cache.
_SCORES_PER_BATCH = 200_000


def to_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Stack vectors into a matrix, with zero rows for nulls. ``width`` is used only if all vectors are null."""
    is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    width = len(values) // is_valid.sum() if is_valid.any() else width
    matrix = np.zeros((len(vectors), width))
    matrix[is_valid] = values.reshape(is_valid.sum(), width)
    return matrix


def unit_vectors(matrix: np.ndarray) -> pa.Array:
    """L2-normalize each row, returning null for all-zero rows."""
    norms = np.linalg.norm(matrix, axis=1)
    is_nonzero = norms > 0
    values = (matrix[is_nonzero] / norms[is_nonzero, None]).ravel()
    return to_lists(
        pa.array(values, pa.float64()),
        is_nonzero * matrix.shape[1],
        mask=pa.array(~is_nonzero),
    )


def angles_between(vectors: pa.Array, centres: np.ndarray) -> np.ndarray:
    """Return the angle in radians between each unit vector and each centre."""
    return np.arccos((to_matrix(vectors, centres.shape[1]) @ centres.T).clip(-1, 1))


def to_lists(
    values: pa.Array, sizes: np.ndarray, mask: pa.Array | None = None
) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values, mask=mask
    )


def lookup_terms(
    term_lists: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of every in-vocabulary term occurrence."""
    term_ids = (
        pc.index_in(pc.list_flatten(term_lists), value_set=vocabulary)
        .fill_null(-1)
        .to_numpy()
    )
    row_indices = np.repeat(np.arange(len(term_lists)), _list_lengths(term_lists))
    return row_indices[term_ids >= 0], term_ids[term_ids >= 0]


def sum_word_vectors(
    word_lists: pa.Array, vocabulary: pa.Array, vectors: np.ndarray
) -> np.ndarray:
    row_indices, term_ids = lookup_terms(word_lists, vocabulary)
    sums = np.zeros((len(word_lists), vectors.shape[1]))
    for dimension in range(vectors.shape[1]):
        sums[:, dimension] = np.bincount(
            row_indices, vectors[term_ids, dimension], minlength=len(word_lists)
        )
    return sums


def nearest_vectors(queries: pa.Array, candidates: pa.Table, k: int) -> pa.Array:
    """Return the top ``k`` of ``candidates(label, embedding)`` per query, by cosine similarity of unit vectors."""
    labels, vectors = _sort_by_label(candidates, "embedding")
    query_matrix = to_matrix(queries)
    label_matrix = to_matrix(vectors, query_matrix.shape[1]).T[: query_matrix.shape[1]]
    return _top_k_labels(
        lambda start, stop: query_matrix[start:stop] @ label_matrix,
        len(queries),
        labels,
        k,
    )


def nearest_sets(queries: pa.Array, candidates: pa.Table, k: int) -> pa.Array:
    """Return the top ``k`` of ``candidates(label, embedding)`` per query, by cosine similarity of term sets."""
    labels, term_sets = _sort_by_label(candidates, "embedding")
    vocabulary = pc.unique(pc.list_flatten(term_sets))
    label_indices, label_term_ids = lookup_terms(term_sets, vocabulary)
    postings = np.split(
        label_indices[np.argsort(label_term_ids, kind="stable")],
        np.cumsum(np.bincount(label_term_ids)),
    )
    query_indices, query_term_ids = lookup_terms(queries, vocabulary)
    offsets = np.searchsorted(query_indices, np.arange(len(queries) + 1))
    query_sizes = np.maximum(_list_lengths(queries), 1.0)
    label_sizes = np.maximum(_list_lengths(term_sets), 1.0)

    def score_batch(start: int, stop: int) -> np.ndarray:
        overlap_counts = np.zeros((stop - start, len(labels)))
        for row in range(start, stop):
            if hits := [
                postings[term_id]
                for term_id in query_term_ids[offsets[row] : offsets[row + 1]].tolist()
            ]:
                overlap_counts[row - start] = np.bincount(
                    np.concatenate(hits), minlength=len(labels)
                )
        return overlap_counts / np.sqrt(np.outer(query_sizes[start:stop], label_sizes))

    return _top_k_labels(score_batch, len(queries), labels, k)


def _top_k_labels(
    score_fn: Callable[[int, int], np.ndarray],
    num_queries: int,
    labels: pa.Array,
    k: int,
) -> pa.Array:
    """Return the top ``k`` distinct labels per query as ``(label, score)`` lists, in descending score order.

    ``labels`` must be sorted, so that ties resolve to the lowest label.
    """
    label_ids = _run_ids(labels) if k > 1 else np.arange(len(labels))
    k = min(k, len(np.unique(label_ids)))
    top_indices = np.zeros((num_queries, k), dtype=np.int64)
    top_scores = np.zeros((num_queries, k))
    batch_size = max(16, _SCORES_PER_BATCH // max(len(labels), 1))
    for start in range(0, num_queries if k else 0, batch_size):
        stop = min(start + batch_size, num_queries)
        scores = score_fn(start, stop).round(SCORE_DECIMALS)
        for rank in range(k):
            top_indices[start:stop, rank] = max_indices = scores.argmax(axis=1)
            top_scores[start:stop, rank] = scores[np.arange(stop - start), max_indices]
            if rank + 1 < k:
                scores[label_ids == label_ids[max_indices, None]] = -np.inf
    matches = pa.StructArray.from_arrays(
        [labels.take(top_indices.ravel()), top_scores.ravel() + 0.0], ["label", "score"]
    )
    return to_lists(matches, np.full(num_queries, k))


def _sort_by_label(candidates: pa.Table, column: str) -> tuple[pa.Array, pa.Array]:
    label_fields = candidates.select(["label"]).flatten()
    order = pc.sort_indices(
        label_fields, [(name, "ascending") for name in label_fields.column_names]
    )
    return (
        candidates["label"].take(order).combine_chunks(),
        candidates[column].take(order).combine_chunks(),
    )


def _run_ids(labels: pa.Array) -> np.ndarray:
    values = labels.to_pylist()
    return np.cumsum(
        [value != previous for previous, value in zip([None, *values], values)]
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()

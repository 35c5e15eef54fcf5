"""Set similarity join between two collections within a single task, using signature trees.

Each leaf stores one set's token bitmap. Each internal node stores the OR of its children's bitmaps and the range of
their set sizes. The two trees are traversed together, and a node pair is pruned as soon as the upper bound on its
overlap is too small for the smallest sets in its subtrees to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from clinlake.llm.arrays import offsets_to_row_indices

MAX_BITMAP_BITS = 1 << 16
# Number of 64-bit bitmap words compared per batch.
_STEP_WORDS = 1 << 18


@dataclass(frozen=True)
class _Level:
    """One level of a signature tree. Node i has children 2i and 2i + 1 on the level below.

    ``hidden`` is the maximum number of tokens that any set in the subtree loses to bit collisions. ``first`` and
    ``last`` are the minimum and maximum set index in the subtree.
    """

    bitmaps: np.ndarray
    hidden: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def __len__(self) -> int:
        return len(self.first)

    def parents(self) -> _Level:
        left_children = np.arange(0, len(self), 2)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, left_children),
            np.maximum.reduceat(self.hidden, left_children),
            np.minimum.reduceat(self.smallest, left_children),
            np.maximum.reduceat(self.largest, left_children),
            np.minimum.reduceat(self.first, left_children),
            np.maximum.reduceat(self.last, left_children),
        )


def find_similar_pairs(
    tokens: np.ndarray,
    bounds: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: Fraction,
    max_bits: int = MAX_BITMAP_BITS,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all pairs ``a < b`` (a in ``left``, b in ``right``) with Jaccard similarity >= ``threshold``.

    Set i is ``tokens[bounds[i]:bounds[i + 1]]`` and must be sorted, distinct and non-empty. The result is exact.
    """
    if not len(left) or not len(right):
        return
    sizes = np.diff(bounds)
    bitmaps, collisions = _build_signatures(tokens, bounds, max_bits)
    height = (max(len(left), len(right)) - 1).bit_length()

    def build_tree(set_ids: np.ndarray) -> list[_Level]:
        """Build a tree bottom-up, sorting leaves by size bucket and smallest token to keep parent bitmaps sparse."""
        set_ids = set_ids[
            np.lexsort((tokens[bounds[set_ids]], np.floor(2 * np.log2(sizes[set_ids]))))
        ]
        levels = [
            _Level(
                bitmaps[set_ids],
                collisions[set_ids],
                sizes[set_ids],
                sizes[set_ids],
                set_ids,
                set_ids,
            )
        ]
        for _ in range(height):
            levels.append(levels[-1].parents())
        return levels

    for a, b in _iter_candidate_pairs(build_tree(left), build_tree(right), threshold):
        # The overlap bound is exact for leaves unless bits collide, so verify only when collisions are possible.
        if bitmaps.shape[1] * 64 >= max_bits:
            sets = np.split(tokens, bounds[1:-1])
            overlaps = np.array(
                [
                    len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    for i, j in zip(a, b)
                ]
            )
            is_similar = _meets_jaccard_threshold(
                overlaps, sizes[a] + sizes[b], threshold
            )
            a, b = a[is_similar], b[is_similar]
        yield a, b


def _build_signatures(
    tokens: np.ndarray, bounds: np.ndarray, max_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's bitmap and number of tokens lost to bit collisions. Tokens unique to one set need no bit."""
    _, inverse, frequencies = np.unique(tokens, return_inverse=True, return_counts=True)
    dense_ids = np.cumsum(frequencies > 1)
    is_shared = (frequencies > 1)[inverse]
    width = min(int(dense_ids[-1]) // 64 + 1, max_bits // 64)
    set_ids = offsets_to_row_indices(bounds)[is_shared]
    bits = dense_ids[inverse[is_shared]] % (64 * width)
    bitmaps = np.zeros((len(bounds) - 1, width), np.uint64)
    np.bitwise_or.at(
        bitmaps.ravel(),
        set_ids * width + bits // 64,
        np.uint64(1) << (bits % 64).astype(np.uint64),
    )
    return bitmaps, np.bincount(set_ids, minlength=len(bitmaps)) - _ones(bitmaps)


def _iter_candidate_pairs(
    left: list[_Level], right: list[_Level], threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse both trees depth-first in bounded batches, yielding the set indices of unpruned leaf pairs."""
    batch_size = max(_STEP_WORDS // left[0].bitmaps.shape[1], 1)
    stack = [(len(left) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        height, a, b = stack.pop()
        left_level = left[height]
        right_level = right[height]
        min_size_sum = left_level.smallest[a] + right_level.smallest[b]
        is_candidate = (
            left_level.first[a] < right_level.last[b]
        ) & _meets_jaccard_threshold(
            np.minimum(left_level.largest[a], right_level.largest[b]),
            min_size_sum,
            threshold,
        )
        a, b, min_size_sum = (
            a[is_candidate],
            b[is_candidate],
            min_size_sum[is_candidate],
        )
        max_overlap = _ones(
            left_level.bitmaps[a] & right_level.bitmaps[b]
        ) + np.minimum(left_level.hidden[a], right_level.hidden[b])
        is_candidate = _meets_jaccard_threshold(max_overlap, min_size_sum, threshold)
        a, b = a[is_candidate], b[is_candidate]
        if height:
            a, b = (2 * a[:, None] + [0, 0, 1, 1]).ravel(), (
                2 * b[:, None] + [0, 1, 0, 1]
            ).ravel()
            in_bounds = (a < len(left[height - 1])) & (b < len(right[height - 1]))
            a, b = a[in_bounds], b[in_bounds]
            stack += [
                (height - 1, a[i : i + batch_size], b[i : i + batch_size])
                for i in range(0, len(a), batch_size)
            ]
        elif len(a):
            yield left_level.first[a], right_level.first[b]


def _meets_jaccard_threshold(
    overlap: np.ndarray, size_sum: np.ndarray, threshold: Fraction
) -> np.ndarray:
    return overlap * threshold.denominator >= threshold.numerator * (size_sum - overlap)


def _ones(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)

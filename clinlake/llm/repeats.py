"""Remove repeated passages with a sparse suffix array.

1. Compute the *minimiser* of each window of ``min_words`` words: the start position of its word block with the
   lowest hash. Identical windows select the same relative position, and adjacent windows usually share a minimiser,
   so about one suffix in twenty is retained.
2. Sort the retained suffixes globally by their block hashes. A suffix shares its longest common prefix (LCP) with one
   of its two neighbours, so comparing them finds the candidate duplicates and bounds how far right a match can extend.
3. Extend the candidates left and right to the windows that selected them. Keep the first occurrence of each window
   and remove the words of the others.

Both stages tolerate skew: range partitioning spreads even a very common suffix over many tasks, and the last step is
an aggregation, so a passage shared by a third of all documents does not overload any task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import from_lists, offsets_to_row_indices, ranges, run_starts
from clinlake.llm.batches import (
    select_texts_with_id,
    map_slices,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from clinlake.llm.words import (
    WHITESPACE_RULE,
    SPAN_TYPE,
    ngram_hashes,
    split_words,
    remove_spans,
)
from clinlake.storage import materialize, materialize_steps

# Number of blocks in a suffix's sort key: ``head`` is the first block's hash, ``tail`` packs truncated hashes of the rest.
# A collision between truncated hashes causes an unnecessary extension, never an incorrect removal.
_BLOCKS = 6
_TAIL_BITS = 12


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove from ``text`` every passage of at least ``min_words`` words that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document. Words are split on ASCII
    whitespace and compared ignoring ASCII case. Adds ``n_words`` (before removal), ``n_removed`` and ``removed``, the
    spans removed from the original text.

    Every row is returned. Texts without duplicate passages, including null and empty ones, are unchanged, and a fully
    duplicated text keeps only its leading and trailing whitespace. Rows with a null id are excluded from matching and
    are unchanged. Duplicate rows count as one document: they get the same result and do not match each other.
    Different texts with the same id are not deduplicated against each other either, as neither is earlier.
    """
    if min_words < _BLOCKS:
        raise ValueError(f"min_words must be at least {_BLOCKS}")
    texts = select_texts_with_id(documents)

    def find_matches() -> DataFrame:
        seeds = materialize(
            _matching_neighbours(
                materialize(_sparse_suffixes(texts, min_words)), min_words
            )
        )
        return seeds.join(
            _find_first_occurrences(texts, seeds, min_words), "doc_id", "left"
        )

    matches_col = unique_column_name(documents, "matches")
    matches = materialize_steps(documents.sparkSession, find_matches).select(
        F.struct("*").alias(matches_col)
    )
    joined = documents.join(
        matches.hint("shuffle_hash"),
        documents["doc_id"] == matches[matches_col]["doc_id"],
        "left",
    )
    return _remove_matched_spans(joined, matches_col, min_words).drop(matches_col)


def deduplicate_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping the input columns and dropping documents that lose all their words."""
    document_struct = F.struct("*").withField("text", F.lit(""))
    deduplicated = remove_repeated_passages(
        documents.select("doc_id", "text", document_struct.alias("document")), min_words
    )
    retained = deduplicated.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
    )
    return retained.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def _sparse_suffixes(texts: DataFrame, min_words: int) -> DataFrame:
    """Return one row per minimiser: its sort key, ``position``, and the ``first`` and ``last`` window selecting it."""
    block_size = min_words // _BLOCKS

    def extract_suffixes(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], WHITESPACE_RULE)
        block_hashes = ngram_hashes(words.hashes, block_size)
        remaining = words.remaining()
        window_starts = np.flatnonzero(remaining >= min_words)
        minimisers = _sliding_argmin(block_hashes, min_words - block_size + 1)[
            window_starts
        ]
        runs = np.flatnonzero(run_starts(minimisers))
        positions = minimisers[runs]
        first_windows = window_starts[runs]
        window_counts = np.diff(runs, append=len(window_starts))
        tail = np.zeros(len(positions), np.uint64)
        for depth in range(1, _BLOCKS):
            bits = block_hashes.take(positions + depth * block_size, mode="clip") >> (
                64 - _TAIL_BITS
            )
            tail = tail << _TAIL_BITS | np.where(
                remaining[positions] >= (depth + 1) * block_size, bits, 0
            )
        row_indices = np.searchsorted(words.bounds, positions, "right") - 1
        row_offsets = words.bounds[row_indices]
        return {
            "head": block_hashes[positions].view(np.int64),
            "tail": tail.view(np.int64),
            "doc_id": batch["doc_id"].take(row_indices),
            "position": positions - row_offsets,
            "first": first_windows - row_offsets,
            "last": first_windows + window_counts - 1 - row_offsets,
        }

    return map_slices(
        texts,
        extract_suffixes,
        "head long, tail long, doc_id long, position int, first int, last int",
    )


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` values, comparing the upper 32 bits only."""
    keys = values >> 32 << 32 | np.arange(len(values), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys, np.roll(keys, -step))
        covered = covered + step
    return (keys & 0xFFFFFFFF).astype(np.int64)


def _matching_neighbours(suffixes: DataFrame, min_words: int) -> DataFrame:
    """Return each document's candidate windows: those ending within the prefix their suffix shares with a neighbour.

    ``windows`` is a flattened list of (start, length) pairs, one per run of consecutive candidate windows.
    """
    block_size = min_words // _BLOCKS

    def compare_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, tail, position, first, last = (
                batch[name].to_numpy()
                for name in ("head", "tail", "position", "first", "last")
            )
            tail_xor = tail[1:] ^ tail[:-1]
            equal_blocks = 1 + sum(
                tail_xor >> (_TAIL_BITS * depth) == 0 for depth in range(_BLOCKS - 1)
            )
            # Neighbours across batch boundaries are unavailable, so conservatively assume that they match.
            lcp = np.concatenate(
                [[_BLOCKS], np.where(head[1:] == head[:-1], equal_blocks, 0), [_BLOCKS]]
            )
            max_lcp = np.maximum(lcp[:-1], lcp[1:])
            right_end = position + np.where(
                max_lcp == _BLOCKS, min_words, (max_lcp + 1) * block_size - 1
            )
            count = (np.minimum(last, right_end - min_words) - first + 1).astype(
                np.int32
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "first": first, "count": count}
            ).filter(count > 0)

    sort_keys = ["head", "tail", "doc_id", "position"]
    suffix_array = suffixes.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    seeds = suffix_array.mapInArrow(
        compare_neighbours, "doc_id long, first int, count int"
    )
    return seeds.groupBy("doc_id").agg(
        F.flatten(F.collect_set(F.array("first", "count"))).alias("windows")
    )


def _find_first_occurrences(
    texts: DataFrame, seeds: DataFrame, min_words: int
) -> DataFrame:
    """Return each document's ``originals``: hashes of its candidate windows that do not occur under a smaller id."""

    def hash_windows(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], WHITESPACE_RULE)
        row_indices, starts = _window_starts(batch["windows"], words.counts - min_words)
        positions = words.bounds[row_indices] + starts
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        window_hashes = ngram_hashes(words.hashes, min_words)[positions].view(np.int64)
        # Add a second hash, since 64 bits alone would collide among the windows of a large corpus.
        check_hashes = (
            ngram_hashes(words.hashes.byteswap(), min_words)[positions] >> 33
        ).astype(np.int32)
        order = np.lexsort((doc_ids, window_hashes))
        first_indices = order[run_starts(window_hashes[order], check_hashes[order])]
        return {
            "window": window_hashes[first_indices],
            "check": check_hashes[first_indices],
            "doc_id": doc_ids[first_indices],
        }

    candidates = texts.join(seeds.hint("shuffle_hash"), "doc_id").select(
        "text", "doc_id", "windows"
    )
    return (
        map_slices(candidates, hash_windows, "window long, check int, doc_id long")
        .groupBy("window", "check")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("window").alias("originals"))
    )


def _window_starts(
    windows: pa.Array, max_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of each window that fits within its text, sorted and deduplicated."""
    values, bounds = from_lists(windows)
    row_indices = offsets_to_row_indices(bounds // 2)
    first_windows = values[0::2]
    counts = values[1::2]
    packed_keys = np.sort(
        np.repeat(row_indices, counts) << 32 | ranges(first_windows, counts)
    )
    row_indices = packed_keys >> 32
    starts = packed_keys & 0xFFFFFFFF
    is_valid = run_starts(packed_keys) & (starts <= max_starts[row_indices])
    return row_indices[is_valid], starts[is_valid]


def _duplicate_window_starts(
    starts: np.ndarray, windows: np.ndarray, originals: np.ndarray
) -> np.ndarray:
    """Return a text's window starts, excluding the first occurrence of each hash in ``originals``."""
    if not len(originals):
        return starts
    return np.delete(starts, np.intersect1d(windows, originals, return_indices=True)[1])


def _remove_matched_spans(
    documents: DataFrame, matches_col: str, min_words: int
) -> DataFrame:
    cleaned_col = unique_column_name(documents, "shortened")

    def remove_duplicates(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], WHITESPACE_RULE)
        row_indices, starts = _window_starts(batch["windows"], words.counts - min_words)
        window_hashes = ngram_hashes(words.hashes, min_words)[
            words.bounds[row_indices] + starts
        ].view(np.int64)
        (originals, bounds), row_splits = from_lists(
            batch["originals"]
        ), np.searchsorted(row_indices, np.arange(1, len(batch)))
        duplicate_starts = map(
            _duplicate_window_starts,
            np.split(starts, row_splits),
            np.split(window_hashes, row_splits),
            np.split(originals, bounds[1:-1]),
        )
        spans = [
            words.spans(row, row_starts, row_starts + min_words)
            for row, row_starts in enumerate(duplicate_starts)
        ]
        return {
            cleaned_col: [
                remove_spans(text.as_py(), row_spans) if row_spans else None
                for text, row_spans in zip(batch["text"], spans)
            ],
            "n_words": words.counts,
            "n_removed": [
                sum(span["words"] for span in row_spans) for row_spans in spans
            ],
            "removed": spans,
        }

    schema = f"{cleaned_col} string, n_words long, n_removed long, removed array<{SPAN_TYPE}>"
    matches = F.col(matches_col)
    result = with_computed_columns(
        documents,
        remove_duplicates,
        schema,
        text=sanitize_text(),
        windows=matches["windows"],
        originals=matches["originals"],
    )
    return result.withColumn("text", F.coalesce(cleaned_col, "text")).drop(cleaned_col)

"""Score text quality with an additive model over surface features, whose lookup tables can be inspected and plotted."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinlake.llm.additive import AdditiveModel, fit_additive
from clinlake.llm.arrays import (
    count_distinct,
    from_binary,
    from_lists,
    offsets_to_row_indices,
    row_sums,
    to_lists,
)
from clinlake.llm.batches import map_slices, sanitize_text, with_computed_columns
from clinlake.llm.training import labelled_sample
from clinlake.llm.words import WHITESPACE_RULE, Words, ngram_hashes, split_words

# Character features: the fraction of a text's bytes in each class.
_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "line_breaks": "\n",
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
# Repetition features: the fraction of a text's word n-grams of each size that duplicate an earlier one.
_REPEAT_NGRAM_SIZES = {"repeated_words": 1, "repeated_pairs": 2, "repeated_phrases": 5}

FEATURES = (
    *_CHARACTER_CLASSES,
    *_REPEAT_NGRAM_SIZES,
    "doubled_words",
    "one_letter_words",
    "word_length",
    "length",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 50_000,
    n_rounds: int = 100,
    n_pairs: int = 6,
) -> AdditiveModel:
    """Fit on ``labels`` (``doc_id`` and ``label_col``, where positive means good), sampling at most ``max_rows``.

    ``FEATURES`` are computed from the full texts on the executors, and only the feature vectors are collected to the
    driver. Null labels are ignored. With no labels, every text scores 0.5.
    """

    def extract_features(batch: pa.RecordBatch) -> dict:
        features = to_lists(
            text_features(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * len(FEATURES),
        )
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": features,
        }

    sample_df = labelled_sample(documents, labels, label_col, max_rows)
    features_df = map_slices(
        sample_df, extract_features, "doc_id long, label int, features array<double>"
    )
    table = features_df.orderBy("doc_id").limit(max_rows).toArrow()
    features = from_lists(table["features"])[0].reshape(-1, len(FEATURES))
    return fit_additive(features, table["label"].to_numpy() > 0, n_rounds, n_pairs)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability that a text is good.

    Runs in a single scan with no shuffle. Rows are scored independently, including duplicates. Null or empty text is
    scored as an all-zero feature vector.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        return {"quality_score": model.probabilities(text_features(batch["text"]))}

    return with_computed_columns(
        documents, score_batch, "quality_score double", text=sanitize_text()
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. No feature depends on a language's vocabulary."""
    data, offsets = from_binary(texts, np.uint8)
    histogram = np.bincount(
        offsets_to_row_indices(offsets) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    n_bytes = np.maximum(np.diff(offsets), 1)
    words = split_words(texts, WHITESPACE_RULE)
    lengths = words.ends - words.starts
    remaining = words.remaining()

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return row_sums(values, words.bounds) / np.maximum(words.counts, 1)

    return np.column_stack(
        [
            *(
                histogram[:, list(chars.encode())].sum(axis=1) / n_bytes
                for chars in _CHARACTER_CLASSES.values()
            ),
            *(
                _repeated_ngram_ratio(words, np.flatnonzero(remaining >= n), n)
                for n in _REPEAT_NGRAM_SIZES.values()
            ),
            average_over_words(
                (words.hashes == np.roll(words.hashes, -1)) & (remaining > 1)
            ),
            average_over_words(lengths == 1),
            np.log1p(average_over_words(lengths)),
            np.log1p(words.counts),
        ]
    )


def _repeated_ngram_ratio(words: Words, starts: np.ndarray, n: int) -> np.ndarray:
    offsets = np.searchsorted(starts, words.bounds)
    n_distinct = np.diff(
        count_distinct(ngram_hashes(words.hashes, n)[starts], offsets)[2]
    )
    return (np.diff(offsets) - n_distinct) / np.maximum(np.diff(offsets), 1)

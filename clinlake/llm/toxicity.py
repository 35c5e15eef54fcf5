"""Score text toxicity with ordinal regression on term features: words and their fixed-length prefixes (stems)."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import (
    count_distinct,
    from_lists,
    offsets_to_row_indices,
    lookup_sorted,
    to_lists,
)
from clinlake.llm.batches import map_slices, sanitize_text, with_computed_columns
from clinlake.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from clinlake.llm.training import labelled_sample
from clinlake.llm.words import PUNCTUATION_RULE, split_words
from clinlake.storage import materialize, short_lived_scratch

# Stem lengths in bytes. Stems let the model generalise from a toxic word to its inflections and compounds.
STEM_BYTES = (4, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Weight i of ``regression`` corresponds to the term with hash ``vocabulary[i]``."""

    vocabulary: np.ndarray
    regression: OrdinalModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    grade: str = "toxic",
    max_rows: int = 30_000,
    significance: float = 1e-4,
    sparsity: float = 0.3,
    iterations: int = 300,
) -> ToxicityModel:
    """Fit a severity model on ``labels`` (``doc_id`` and an integer ``grade``: 0 is non-toxic, higher is more severe).

    Any number of grades is supported; binary labels give a single threshold. Training uses a sample of at most
    ``max_rows`` labelled documents. Spark counts their terms and selects every term positively associated with toxic
    documents at the given ``significance`` level, so benign padding can't mask a toxic term.
    The feature matrix is sparse: each sampled text has one entry per selected term that it contains. Duplicate texts
    with the same label count once, and null labels are ignored. With no labels, the model scores every text as non-toxic.
    """
    with short_lived_scratch(documents.sparkSession):
        labelled = labelled_sample(documents, labels, grade, max_rows)
        sample = materialize(
            labelled.groupBy("text", "label").agg(F.min("doc_id").alias("doc_id"))
        )
        vocabulary = _select_significant_terms(sample, significance)
        table = (
            _encode_sample(sample, vocabulary)
            .orderBy("doc_id")
            .limit(max_rows)
            .toArrow()
        )
    (columns, bounds), (values, _) = from_lists(table["columns"]), from_lists(
        table["values"]
    )
    features = SparseRows(columns.astype(np.int64), values, bounds, len(vocabulary))
    regression = fit_ordinal(features, table["label"].to_numpy(), sparsity, iterations)
    is_nonzero = regression.weights != 0
    return ToxicityModel(
        vocabulary[is_nonzero],
        replace(regression, weights=regression.weights[is_nonzero]),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, max_severity: float = 0.5
) -> DataFrame:
    """Add the expected ``severity``, the most likely ``grade`` and a ``toxic`` flag (``severity >= max_severity``).

    Runs in one scan with no shuffle. Rows are scored independently, including duplicates. A text with no vocabulary
    terms, such as an empty or null one, is scored from the model thresholds alone. Ties resolve to the lower grade.
    """

    def score_batch(batch: pa.RecordBatch) -> dict:
        probabilities = model.regression.probabilities(
            _extract_features(batch["text"], model.vocabulary)
        )
        severity = probabilities @ model.regression.grades
        grade = model.regression.grades[probabilities.argmax(axis=1)]
        return {"severity": severity, "grade": grade, "toxic": severity >= max_severity}

    return with_computed_columns(
        documents,
        score_batch,
        "severity double, grade int, toxic boolean",
        text=sanitize_text(),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_severity: float = 0.5
) -> DataFrame:
    """Return the documents with expected severity below ``max_severity``, with their columns unchanged."""
    scored = score_toxicity(
        documents.select("text", F.struct("*").alias("document")), model, max_severity
    )
    return scored.filter(~F.col("toxic")).select("document.*")


def _select_significant_terms(sample: DataFrame, significance: float) -> np.ndarray:
    """Return the sorted hashes of terms whose toxic rate significantly exceeds the base rate, by the Chernoff bound."""
    base_rate = sample.agg(F.avg((F.col("label") > 0).cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.zeros(0, np.int64)

    def count_documents_per_term(batch: pa.RecordBatch) -> dict:
        terms, _, bounds = _term_counts(batch["text"])
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        toxic_counts = np.bincount(
            inverse[batch["label"].to_numpy()[offsets_to_row_indices(bounds)] > 0],
            minlength=len(unique_terms),
        )
        return {
            "term": unique_terms,
            "documents": np.bincount(inverse),
            "harmful": toxic_counts,
        }

    toxic_rate = F.sum("harmful") / F.sum("documents")
    kl_divergence = toxic_rate * F.log(toxic_rate / base_rate) + F.coalesce(
        (1 - toxic_rate) * F.log((1 - toxic_rate) / (1 - base_rate)), F.lit(0.0)
    )
    significant_terms = (
        map_slices(
            sample, count_documents_per_term, "term long, documents long, harmful long"
        )
        .groupBy("term")
        .agg(
            F.when(toxic_rate > base_rate, F.sum("documents") * kl_divergence).alias(
                "evidence"
            )
        )
        .filter(F.col("evidence") >= -math.log(significance))
    )
    return np.sort(significant_terms.select("term").toArrow()["term"].to_numpy())


def _encode_sample(sample: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    def encode_batch(batch: pa.RecordBatch) -> dict:
        features = _extract_features(batch["text"], vocabulary)
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "columns": to_lists(features.columns.astype(np.int32), features.bounds),
            "values": to_lists(features.values.astype(np.float32), features.bounds),
        }

    return map_slices(
        sample,
        encode_batch,
        "doc_id long, label int, columns array<int>, values array<float>",
    )


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> SparseRows:
    """Return ``1 + log(count)`` per vocabulary term, not length-normalised so that long texts don't dilute toxic terms."""
    terms, counts, bounds = _term_counts(texts)
    columns = lookup_sorted(vocabulary, terms)
    known_indices = np.flatnonzero(columns >= 0)
    return SparseRows(
        columns[known_indices],
        1 + np.log(counts[known_indices]),
        np.searchsorted(known_indices, bounds),
        len(vocabulary),
    )


def _term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts), PUNCTUATION_RULE)
    terms = np.column_stack([words.hashes, *map(words.stems, STEM_BYTES)])
    return count_distinct(terms.view(np.int64).ravel(), words.bounds * terms.shape[1])

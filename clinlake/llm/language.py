"""Identify the language of texts by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import counts_to_offsets, count_distinct, row_sums
from clinlake.llm.batches import iter_slices, sanitize_text, with_computed_columns

UNDETERMINED = "und"

# Size limit for the matrix that is collected and broadcast: 128 languages with the default number of buckets.
MAX_MODEL_CELLS = 1 << 23

_CHUNK_CHARACTERS = 1 << 18
# Sentinel bucket that stores a language's document count alongside its n-gram counts.
_DOC_COUNT_BUCKET = -1


@dataclass(frozen=True)
class CharacterNgrams:
    """Hash character n-grams (1 to ``longest``) of lowercased, space-padded text into ``2 ** bits`` buckets."""

    longest: int = 3
    bits: int = 16

    def counts(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded-size CSR matrices (buckets, counts, row offsets) that sum to the texts' n-gram counts."""
        separator = " " + "\0" * self.longest
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts.cast(pa.string())), separator, ""
        )
        offsets = counts_to_offsets(pc.utf8_length(padded).to_numpy())
        code_points = np.frombuffer(
            "".join([*padded.to_pylist(), separator]).encode("utf-32-le"), np.uint32
        )
        for start in range(0, offsets[-1], _CHUNK_CHARACTERS):
            size = min(_CHUNK_CHARACTERS, offsets[-1] - start)
            buckets = np.empty((size, self.longest), np.uint32)
            hashes = np.zeros(size, np.uint32)
            within_text = np.ones(size, bool)
            for n in range(self.longest):
                last_chars = code_points[start + n : start + n + size]
                hashes = (hashes ^ (hashes >> 15) ^ last_chars) * np.uint32(0x9E3779B1)
                within_text &= last_chars != 0
                buckets[:, n] = np.where(
                    within_text, hashes >> (32 - self.bits), 1 << self.bits
                )
            bucket_ids, counts, row_offsets = count_distinct(
                buckets.ravel(), (offsets - start).clip(0, size) * self.longest
            )
            valid_idx = np.flatnonzero(bucket_ids < 1 << self.bits)
            yield bucket_ids[valid_idx].astype(np.int64), counts[
                valid_idx
            ], np.searchsorted(valid_idx, row_offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters. ``log_likelihoods`` has one row per language and one column per bucket of ``grams``."""

    grams: CharacterNgrams
    languages: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


def fit_language_model(
    documents: DataFrame,
    label_col: str = "lang",
    grams: CharacterNgrams = CharacterNgrams(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Fit the model on the n-gram counts of documents with a non-null ``label_col``. Rows are not deduplicated.

    Counts are pre-aggregated per task, so shuffle size doesn't grow with the amount of text. Raises ``ValueError``
    if there are more languages than ``MAX_MODEL_CELLS`` allows; lower ``grams.bits`` to fit more.
    """
    labelled_df = documents.filter(F.isnotnull(label_col)).select(
        sanitize_text(), F.col(label_col).cast("string").alias("language")
    )
    max_languages = MAX_MODEL_CELLS >> grams.bits
    languages = sorted(
        row.language
        for row in labelled_df.select("language")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need fewer than {grams.bits} bits of buckets"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(1 << grams.bits, np.int64))
        doc_counts = Counter()
        for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
            lang_ids = pc.index_in(
                chunk["language"], pa.array(languages, chunk["language"].type)
            ).to_pylist()
            doc_counts.update(lang_ids)
            for buckets, counts, offsets in grams.counts(chunk["text"]):
                for doc_idx in np.flatnonzero(np.diff(offsets)):
                    doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
                    ngram_counts[lang_ids[doc_idx]][buckets[doc_slice]] += counts[
                        doc_slice
                    ]
        for lang_id, totals in ngram_counts.items():
            nonzero = np.flatnonzero(totals)
            columns = [
                np.full(len(nonzero) + 1, lang_id),
                np.append(nonzero, _DOC_COUNT_BUCKET),
                np.append(totals[nonzero], doc_counts[lang_id]),
            ]
            yield pa.record_batch(columns, ["row", "bucket", "n"])

    partial_counts_df = labelled_df.mapInArrow(
        count_ngrams, "row long, bucket long, n long"
    )
    cells = (
        partial_counts_df.groupBy("row", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    matrix = np.zeros((len(languages), (1 << grams.bits) + 1))
    matrix[cells["row"].to_numpy(), cells["bucket"].to_numpy()] = cells["n"].to_numpy()
    counts = matrix[:, :_DOC_COUNT_BUCKET]
    priors = matrix[:, _DOC_COUNT_BUCKET] / max(matrix[:, _DOC_COUNT_BUCKET].sum(), 1)
    likelihoods = (counts + smoothing) / (counts + smoothing).sum(axis=1, keepdims=True)
    # Ignore n-grams unseen in training; otherwise smoothing would favour the language with the least text.
    log_likelihoods = np.where(counts.any(axis=0), np.log(likelihoods), 0).astype(
        np.float32
    )
    return LanguageModel(grams, languages, np.log(priors), log_likelihoods)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language as ``lang_pred`` and its posterior probability as ``lang_score``.

    Runs in a single scan with no shuffle. Returns ``und`` with score 0 if the text is null or has no letters, or if
    the model has no languages. Ties go to the language that sorts first. Duplicate rows get the same score.
    """
    log_likelihoods_bc = documents.sparkSession.sparkContext.broadcast(
        model.log_likelihoods
    )
    grams = model.grams
    log_priors = model.log_priors
    languages = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(batch: pa.RecordBatch) -> dict:
        lang_ids = np.full(len(batch), len(log_priors))
        scores = np.zeros(len(batch))
        if len(log_priors):
            log_joint = np.repeat(log_priors[:, None], len(batch), axis=1)
            for buckets, counts, offsets in grams.counts(batch["text"]):
                log_joint += [
                    row_sums(row[buckets] * counts, offsets)
                    for row in log_likelihoods_bc.value
                ]
            has_letters = [
                any(map(str.isalpha, text)) for text in batch["text"].to_pylist()
            ]
            lang_ids[has_letters] = log_joint.argmax(axis=0)[has_letters]
            scores[has_letters] = (
                1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)[has_letters]
            )
        return {"lang_pred": languages.take(lang_ids), "lang_score": scores}

    return with_computed_columns(
        documents,
        predict_batch,
        "lang_pred string, lang_score double",
        text=sanitize_text(),
    )

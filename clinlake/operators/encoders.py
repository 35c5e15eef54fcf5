"""Text encoders that produce unit-length embeddings whose cosine measures semantic similarity."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.functions.text import words
from clinlake.functions.vectors import collect_vector
from clinlake.operators.kernels import (
    lookup_terms,
    sum_word_vectors,
    to_matrix,
    unit_vectors,
)
from clinlake.operators.skew import lookup, repartition_across_cores


class Encoder(Protocol):
    def encode(self, df: DataFrame, column: str) -> DataFrame:
        """Add an ``embedding`` column with the text's unit vector, or null if the text can't be encoded."""


def distinct_texts(df: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct non-null values, so encoding and matching run once per value rather than per row."""
    return df.select(column).filter(F.isnotnull(column)).distinct()


class WordVectorEncoder:
    """Encodes text as the normalized sum of its in-vocabulary word vectors, from a ``(word, embedding)`` table.

    A vocabulary of at most ``settings.MAX_MATRIX_ROWS`` rows is broadcast; a larger one is joined on ``word``.
    """

    def __init__(self, word_vectors: DataFrame):
        self._word_vectors = word_vectors.select("word", "embedding")

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        return self.encode_with_counts(df, column).drop("word_count", "known_count")

    def encode_with_counts(self, df: DataFrame, column: str) -> DataFrame:
        """Add ``word_count``, ``known_count`` (in-vocabulary words) and ``embedding`` columns."""
        counted = df.withColumn("word_count", F.size(words(column)))
        return (
            self._by_join(counted, column)
            if self._vocabulary is None
            else self._by_broadcast(counted, column)
        )

    @functools.cached_property
    def _vocabulary(self) -> Broadcast | None:
        spark = self._word_vectors.sparkSession
        max_rows = settings.MAX_MATRIX_ROWS.get(spark)
        table = self._word_vectors.limit(max_rows + 1).toArrow()
        if table.num_rows > max_rows:
            return None
        terms, vectors = (column.combine_chunks() for column in table.columns)
        return spark.sparkContext.broadcast((terms, to_matrix(vectors)))

    def _by_broadcast(self, df: DataFrame, column: str) -> DataFrame:
        vocabulary = self._vocabulary

        @F.arrow_udf("int")
        def count_known_words(word_lists: pa.Array) -> pa.Array:
            row_indices, _ = lookup_terms(word_lists, vocabulary.value[0])
            return pa.array(
                np.bincount(row_indices, minlength=len(word_lists)), pa.int32()
            )

        @F.arrow_udf("array<double>")
        def embed(word_lists: pa.Array) -> pa.Array:
            return unit_vectors(sum_word_vectors(word_lists, *vocabulary.value))

        return df.withColumns(
            {
                "known_count": count_known_words(words(column)),
                "embedding": embed(words(column)),
            }
        )

    def _by_join(self, df: DataFrame, column: str) -> DataFrame:
        # Use a hash of the text as the join key to avoid shuffling long texts once per word.
        keyed = df.withColumn("_text", F.sha2(column, 256))
        texts = keyed.select("_text", column).distinct()
        tokens = texts.select("_text", F.explode(words(column)).alias("word"))
        vector_sums = (
            lookup(tokens, self._word_vectors, ["word"], "inner")
            .select("_text", F.posexplode("embedding").alias("position", "value"))
            .groupBy("_text", "position")
            .agg(F.sum("value").alias("value"), F.count("*").cast("int").alias("known"))
            .groupBy("_text")
            .agg(
                F.max("known").alias("_known"),
                collect_vector("position", "value").alias("_sum"),
                F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("_length"),
            )
        )
        unit_vector = F.when(
            F.col("_length") > 0,
            F.transform("_sum", lambda value: value / F.col("_length")),
        )
        return keyed.join(vector_sums, "_text", "left").select(
            *df.columns,
            F.coalesce("_known", F.lit(0)).alias("known_count"),
            unit_vector.alias("embedding"),
        )


class ModelEncoder:
    """Encodes text with a pretrained sentence embedding model, loaded once per task.

    ``load_model`` takes no arguments and returns a function that maps a list of texts to a matrix with one row per
    text. ``sources.models`` provides loaders for ONNX exports and sentence-transformers.
    """

    def __init__(self, load_model: Callable[[], Callable[[list[str]], np.ndarray]]):
        self._load_model = load_model

    def encode(self, df: DataFrame, column: str) -> DataFrame:
        load_model = self._load_model

        @F.arrow_udf("array<double>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = load_model()
            for texts in batches:
                vectors = np.array(
                    model(texts.fill_null("").to_pylist()), dtype=np.float64
                )
                vectors[texts.is_null().to_numpy(zero_copy_only=False)] = 0
                yield unit_vectors(vectors)

        return repartition_across_cores(df, column).withColumn(
            "embedding", embed(column)
        )

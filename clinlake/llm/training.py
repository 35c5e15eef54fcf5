"""Choosing the rows that a classifier learns from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.llm.batches import select_texts_with_id


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``folds``. Any other tool can reproduce it."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_sample(
    documents: DataFrame, labels: DataFrame, column: str, max_rows: int
) -> DataFrame:
    """``text``, ``doc_id`` and ``label`` of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Null labels are ignored, and a document with several takes the highest. The sample of labels is bounded, so it is
    broadcast and the documents aren't shuffled.
    """
    given = labels.select(
        F.col("doc_id").cast("long"), F.col(column).cast("int").alias("label")
    ).dropna()
    chosen = (
        given.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    return (
        select_texts_with_id(documents)
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "doc_id", "label")
    )

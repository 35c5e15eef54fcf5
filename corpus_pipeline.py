"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except
the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.decontamination import decontaminate
from clinlake.llm.jaccard import drop_near_duplicates
from clinlake.llm.packing import pack_mixture
from clinlake.llm.queries import read_table, with_checksums
from clinlake.llm.repeats import deduplicate_passages
from clinlake.llm.toxicity import drop_toxic, fit_toxicity_model
from clinlake.storage import materialize, materialize_steps


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop the documents it classifies as toxic."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence, and drop documents left empty as a result."""
    return _recompute_char_counts(deduplicate_passages(docs))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the remaining ones."""
    return _recompute_char_counts(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the sequence segments with their token ids."""
    return with_checksums(pack_mixture(docs))


STAGES = [
    ("toxicity", reject_toxic),
    ("jaccard_join", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A document with null or empty text passes every filter and is packed as a single end-of-document token.
    """

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_steps(spark, run_stages)


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )

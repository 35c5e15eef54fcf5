"""Queries that run each operator with its default settings on the full tables in a folder.

The folder holds ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``pages``, each as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.decontamination import find_contamination
from clinlake.llm.extraction import extract_main_text, fit_token_weights
from clinlake.llm.jaccard import jaccard_join
from clinlake.llm.language import fit_language_model, identify_language
from clinlake.llm.neighbours import build_index, search_index
from clinlake.llm.packing import pack_mixture
from clinlake.llm.quality import fit_quality_model, score_quality
from clinlake.llm.repeats import remove_repeated_passages
from clinlake.llm.toxicity import fit_toxicity_model, score_toxicity
from clinlake.llm.training import fold

MIN_QUALITY = 0.3


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def toxicity_grades(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's expected severity, most likely grade and toxicity flag."""
    documents = read_table(spark, input_dir, "documents")
    model = fit_toxicity_model(documents, read_table(spark, input_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id", "severity", "grade", "toxic"
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_table(spark, input_dir, "documents"))


def nearest_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours for each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, input_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0)
    )


def packed_pieces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum of its token ids."""
    return with_checksums(pack_mixture(read_table(spark, input_dir, "documents"))).drop(
        "token_ids"
    )


def with_checksums(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("token_ids").alias("ids_crc32")
    metadata_cols = ["doc_tokens", "sequence_id", "offset", "source"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *metadata_cols, "token_ids"
    )


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one of five folds from training."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = fold(5) == 0
    model = fit_quality_model(
        documents, read_table(spark, input_dir, "labels").filter(~is_held_out)
    )
    score = F.col("quality_score")
    predicted = (score >= MIN_QUALITY).cast("int")
    return score_quality(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, a count and digest of the matched items, and a contamination flag."""
    contamination_df = find_contamination(
        read_table(spark, input_dir, "documents"),
        read_table(spark, input_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, digest, "contaminated"
    )


def texts_without_repeats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate passages of 50 or more words across the corpus, keeping the first occurrence."""
    deduplicated_df = remove_repeated_passages(
        read_table(spark, input_dir, "documents")
    )
    return deduplicated_df.select("doc_id", "n_words", "n_removed", "removed", "text")


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of every web page, using weights learned from pages with explicit article markup."""
    pages = read_table(spark, input_dir, "pages")
    extracted_df = extract_main_text(pages, fit_token_weights(pages))
    return extracted_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one of four folds from training."""
    documents = read_table(spark, input_dir, "documents")
    is_held_out = fold(4) == 2
    predictions_df = identify_language(
        documents, fit_language_model(documents.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )

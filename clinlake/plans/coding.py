"""Diagnosis coding jobs, based on free text or on clinician-entered codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.codes import extract_code_category
from clinlake.operators import coding
from clinlake.operators.classifier import training_label, with_split
from clinlake.operators.coding import DiagnosisCoder
from clinlake.operators.encoders import ModelEncoder, WordVectorEncoder, distinct_texts
from clinlake.operators.records import RECORD_KEY, deduplicate_records
from clinlake.operators.skew import union_all
from clinlake.plans.defaults import default_coder, default_encoder
from clinlake.sources.code_lists import scan_code_lists
from clinlake.sources.files import filter_by_folder
from clinlake.sources.inputs import InputTables
from clinlake.sources.models import create_onnx_model_loader


def load_code_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the hospitals' diagnosis code files, detecting the code and description columns from each header."""
    return scan_code_lists(
        filter_by_folder(InputTables(spark, input_dir)["lake_files"], "codes")
    ).drop("line_no")


def code_diagnoses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each evaluation the code whose description is most semantically similar to its free text, or UNKNOWN."""
    inputs = InputTables(spark, input_dir)
    evaluations = inputs["patient_evaluation"]
    coded = default_coder(inputs).code_rows(
        deduplicate_records(evaluations, "info_diagnosis"),
        "info_diagnosis",
        evaluations,
    )
    return coded.select(*RECORD_KEY, "diagnosis_code", "score")


def code_diagnoses_lexical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Code every distinct diagnosis text by lexical similarity, which tolerates typos and needs no model."""
    inputs = InputTables(spark, input_dir)
    coder = DiagnosisCoder.by_spelling(inputs["code_list"])
    return coder.code_texts(inputs["patient_evaluation"], "info_diagnosis").drop(
        "line_no"
    )


def code_diagnoses_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Code every distinct diagnosis text by approximate nearest neighbour search, scoring only a subset of codes."""
    inputs = InputTables(spark, input_dir)
    coder = DiagnosisCoder.by_approximate_meaning(
        inputs["code_list"], default_encoder(inputs)
    )
    coded = coder.code_texts(inputs["patient_evaluation"], "info_diagnosis")
    return coded.withColumn("score", F.when(F.isnotnull("line_no"), F.col("score")))


def embed_diagnosis_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Encode every distinct diagnosis text as a unit vector, and count its in-vocabulary words."""
    inputs = InputTables(spark, input_dir)
    texts = distinct_texts(inputs["patient_evaluation"], "info_diagnosis")
    return WordVectorEncoder(inputs["word_vectors"]).encode_with_counts(
        texts, "info_diagnosis"
    )


def encode_with_sentence_model(
    spark: SparkSession, input_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Encode all table names, column names, code descriptions and diagnoses with an ONNX sentence model.

    Each distinct text is encoded once, and ``kinds`` lists where it occurs. Without ``model_dir``, the model
    configured on the session is used, falling back to the ``word_vectors`` input.
    """
    inputs = InputTables(spark, input_dir)
    source_columns = {
        "table_name": ("catalog_columns", "table_name"),
        "column_name": ("catalog_columns", "column_name"),
        "description": ("code_list", "libelle"),
        "diagnosis": ("patient_evaluation", "info_diagnosis"),
    }
    texts = union_all(
        [
            distinct_texts(inputs[table], column)
            .toDF("text")
            .withColumn("kind", F.lit(kind))
            for kind, (table, column) in source_columns.items()
        ]
    )
    by_text = texts.groupBy("text").agg(
        F.sort_array(F.collect_list("kind")).alias("kinds")
    )
    encoder = (
        ModelEncoder(create_onnx_model_loader(spark, model_dir))
        if model_dir
        else default_encoder(inputs)
    )
    return encoder.encode(by_text, "text")


def uncoded_diagnosis_queue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a manual review queue of texts coded as UNKNOWN, with their frequency and the three nearest codes."""
    inputs = InputTables(spark, input_dir)
    encoder = default_encoder(inputs)
    return coding.uncoded_queue(
        deduplicate_records(inputs["patient_evaluation"], "info_diagnosis"),
        inputs["code_list"],
        encoder,
    )


def cluster_uncoded_diagnoses(
    spark: SparkSession, input_dir: str, clusters: int = 20
) -> DataFrame:
    """Cluster texts coded as UNKNOWN by semantic similarity, so that coders can review similar ones together."""
    inputs = InputTables(spark, input_dir)
    encoder = default_encoder(inputs)
    return coding.cluster_uncoded(
        inputs["patient_evaluation"], inputs["code_list"], encoder, clusters
    )


def coding_threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure coverage and agreement of automatic coding against the clinicians' codes, at thresholds of 50 to 95%."""
    inputs = InputTables(spark, input_dir)
    evaluations = deduplicate_records(
        inputs["patient_evaluation"], "info_diagnosis", "icd_code"
    )
    return coding.threshold_sweep(
        evaluations, default_coder(inputs).matcher, range(50, 100, 5)
    )


def learn_diagnosis_coder(
    spark: SparkSession, input_dir: str, test_from: str = "2025-01-01"
) -> DataFrame:
    """Train on clinician-coded evaluations and classify every diagnosis text, holding out dates from ``test_from``."""
    diagnosed = InputTables(spark, input_dir)["patient_evaluation"].filter(
        F.isnotnull("info_diagnosis")
    )
    split = with_split(
        diagnosed.withColumn("label", extract_code_category("icd_code")),
        held_out=F.col("date") >= test_from,
    )
    predictions = coding.predict_categories(
        deduplicate_records(split, "info_diagnosis", "split", "label"), training_label()
    )
    return predictions.select(*RECORD_KEY, "split", "label", "predicted", "confidence")


def assign_code_chapter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each clinician-entered code to the chapter whose range contains it."""
    inputs = InputTables(spark, input_dir)
    with_chapters = coding.with_chapter(
        deduplicate_records(_clinician_coded_evaluations(inputs), "icd_code"),
        "icd_code",
        inputs["code_list"],
    )
    return with_chapters.select(*RECORD_KEY, "category", "chapter", "title")


def normalize_diagnosis_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize clinician-entered codes and validate them against the code list."""
    inputs = InputTables(spark, input_dir)
    coded = _clinician_coded_evaluations(inputs)
    validated = coding.validate_codes(
        deduplicate_records(coded, "icd_code"),
        "icd_code",
        inputs["code_list"],
        codes_in=coded,
    )
    return validated.select(*RECORD_KEY, "code", "status", "description")


def _clinician_coded_evaluations(inputs: InputTables) -> DataFrame:
    return inputs["patient_evaluation"].filter(F.isnotnull("icd_code"))

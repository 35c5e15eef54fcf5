"""Patient-level jobs for downstream applications: summaries, documents and search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import patients
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, write_json


def patient_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build one row per patient with activity counts and latest values, avoiding the pivot's join fan-out."""
    return patients.summarize_patients(
        *InputTables(spark, input_dir).clinical().values()
    )


def patient_documents(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    page_size: int = 500,
) -> DataFrame:
    """Export each patient and their evaluations as paginated JSON documents for a document store."""
    inputs = InputTables(spark, input_dir)
    documents = patients.patient_documents(
        inputs["clinic_patient"], inputs["patient_evaluation"], page_size
    )
    return write_json(documents, Lake(spark, lake_dir).published("patient_documents"))


def search_patients_page(
    spark: SparkSession,
    input_dir: str,
    text: str = "ana",
    born_from: str = "1970-01-01",
    page: int = 2,
    page_size: int = 20,
) -> DataFrame:
    """Search patients across hospitals by name and birth date, and return one page in a deterministic order."""
    return patients.get_search_page(
        InputTables(spark, input_dir)["clinic_patient"],
        text,
        born_from,
        page,
        page_size,
    )

"""Incremental streaming jobs: each processes the files added to the input directory since its last run, then stops.

To run a stream continuously, build it from ``clinlake.streaming`` and call ``start()``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.plans.defaults import default_coder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake
from clinlake.streaming import evaluations, patients, workbooks


def stream_ingest_evaluations(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new evaluations exactly once, quarantining those without a patient or date."""
    input_stream = InputTables(spark, input_dir).stream("patient_evaluation")
    return evaluations.ingest(input_stream, Lake(spark, lake_dir)).catch_up()


def stream_code_diagnoses(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Code free-text diagnoses as evaluations arrive."""
    inputs = InputTables(spark, input_dir)
    input_stream = inputs.stream("patient_evaluation")
    return evaluations.code_diagnoses(
        input_stream, default_coder(inputs), Lake(spark, lake_dir)
    ).catch_up()


def stream_latest_points(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Update each patient's latest weight readings for the line chart as evaluations arrive."""
    input_stream = InputTables(spark, input_dir).stream("patient_evaluation")
    return evaluations.latest_points(input_stream, Lake(spark, lake_dir)).catch_up()


def stream_monthly_activity(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly consultation and admission counts, including late-arriving records."""
    inputs = InputTables(spark, input_dir)
    input_streams = inputs.stream("patient_evaluation"), inputs.stream("inpatient_stay")
    return evaluations.monthly_activity(
        *input_streams, Lake(spark, lake_dir)
    ).catch_up()


def stream_patient_upserts(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply incoming change records to the current patient table."""
    inputs = InputTables(spark, input_dir)
    change_stream = inputs.stream("patient_changes")
    return patients.apply_changes(
        change_stream, inputs["clinic_patient"], Lake(spark, lake_dir)
    ).catch_up()


def stream_duplicate_patients(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Flag duplicate registrations across hospitals as patient records arrive."""
    return patients.flag_duplicates(
        InputTables(spark, input_dir).stream("clinic_patient"), Lake(spark, lake_dir)
    ).catch_up()


def stream_workbook_arrivals(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest new hospital spreadsheets, processing each file once."""
    return workbooks.ingest(
        InputTables(spark, input_dir).stream("lake_files"), Lake(spark, lake_dir)
    ).catch_up()

"""Data cleaning, quality check and profiling jobs for the raw clinical tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import profiling, quality
from clinlake.operators.records import deduplicate_records
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, write_table


def clean_raw_evaluations(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write deduplicated evaluations with invalid measurements set to null, and quarantine unusable rows."""
    lake = Lake(spark, lake_dir)
    cleaned, quarantined = quality.clean_evaluations(
        InputTables(spark, input_dir)["patient_evaluation"]
    )
    write_table(quarantined, lake.quarantine("patient_evaluation"))
    return write_table(cleaned, lake.processed("evaluations"))


def normalize_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Normalize mixed-format delivery dates to ISO 8601, flagging values that can't be parsed."""
    return quality.normalize_dates(
        InputTables(spark, input_dir)["perinatal_record"], "delivery_date"
    )


def check_consistency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Check the clinical tables for duplicate rows, null keys, orphan records, and invalid dates and numbers."""
    return quality.check_consistency(InputTables(spark, input_dir).clinical())


def profile_columns_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the null count and approximate distinct count of each raw column per hospital."""
    return profiling.profile_columns(InputTables(spark, input_dir).clinical())


def measurement_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate quantiles of each measurement per hospital to detect unit and data entry errors."""
    measurements = quality.measurements()
    evaluations = InputTables(spark, input_dir)["patient_evaluation"]
    deduplicated = deduplicate_records(
        evaluations, *(expr.alias(name) for name, expr in measurements.items())
    )
    return profiling.estimate_quantiles(deduplicated, list(measurements))

"""Monthly reporting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake import storage
from clinlake.operators import activity, pivot, profiling
from clinlake.operators.schema import to_ddl
from clinlake.plans.defaults import default_coder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, write_csv, write_table
from clinlake.vocabulary import PIVOT_FIELDS

ACTIVITY_REPORT = "monthly_activity"
_ACTIVITY_FIELDS = ["date", "admission_date", "ward_name"]


def monthly_activity_report(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count consultations and hospitalisations per month and ward from the stored pivot, and publish them as CSV.

    If the pivot's ``_SUCCESS`` marker is missing, the fields the report needs are built and written first.
    """
    lake = Lake(spark, lake_dir)
    if storage.exists(spark, f"{lake.pivot()}/_SUCCESS"):
        return publish_activity(read_pivot(lake), lake)
    parts = pivot.build_pivot_parts(InputTables(spark, input_dir).clinical())
    pivot_df = pivot.build_pivot(parts, coder=None, rekey=False).select(
        _ACTIVITY_FIELDS
    )
    return publish_activity(write_table(pivot_df, lake.pivot("activity_fields")), lake)


def read_pivot(lake: Lake) -> DataFrame:
    return lake.spark.read.schema(to_ddl(PIVOT_FIELDS)).parquet(lake.pivot())


def publish_activity(stored_pivot: DataFrame, lake: Lake) -> DataFrame:
    report = write_table(
        activity.monthly_activity(stored_pivot), lake.processed(ACTIVITY_REPORT)
    )
    write_csv(report, lake.published(ACTIVITY_REPORT))
    return report


def monthly_activity_by_event(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count distinct consultations and admissions per hospital, month and ward, avoiding the pivot's join fan-out."""
    inputs = InputTables(spark, input_dir)
    return activity.activity_by_event(
        inputs["patient_evaluation"], inputs["inpatient_stay"]
    )


def monthly_morbidity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report diagnoses per month, disease chapter and age band, from automatically coded free text."""
    inputs = InputTables(spark, input_dir)
    tables = (
        inputs[table] for table in ("patient_evaluation", "clinic_patient", "code_list")
    )
    return activity.monthly_morbidity(*tables, default_coder(inputs))


def monthly_maternity_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report deliveries, birth weights and HIV test results per hospital and month."""
    return activity.monthly_maternity(InputTables(spark, input_dir)["perinatal_record"])


def monthly_bed_days(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute monthly bed days and peak occupancy per ward, splitting stays across the months they span."""
    return activity.monthly_bed_days(InputTables(spark, input_dir)["inpatient_stay"])


def distinct_patients_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate distinct patients seen per month, per year and overall, by hospital and across all hospitals."""
    return profiling.estimate_distinct_patients(
        InputTables(spark, input_dir)["patient_evaluation"]
    )

"""Jobs that apply incremental extracts to stored tables. Reruns against the same lake are idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import incremental, versions
from clinlake.operators.pivot import build_pivot_parts
from clinlake.plans.defaults import default_coder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, write_table


def upsert_patient_changes(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Merge the extracted inserts, updates and deletes into the stored patient table."""
    inputs = InputTables(spark, input_dir)
    patients = incremental.patient_table(
        Lake(spark, lake_dir).processed("patients"), inputs["clinic_patient"]
    )
    patients.upsert(incremental.unapplied_changes(inputs["patient_changes"], patients))
    return versions.filter_active_patients(patients.read())


def patient_history(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 patient history: every version of each record, with its validity period."""
    inputs = InputTables(spark, input_dir)
    snapshot = versions.snapshot_to_versions(inputs["clinic_patient"])
    history = versions.build_version_history(
        snapshot.union(versions.changes_to_versions(inputs["patient_changes"]))
    )
    return write_table(history, Lake(spark, lake_dir).processed("patient_history"))


def incremental_pivot_refresh(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Apply patient changes to the stored pivot, recomputing rows only for the affected patients.

    This pivot retains the ``<source>:<id>`` keys so that a patient's rows can be matched and replaced.
    """
    inputs = InputTables(spark, input_dir)
    lake = Lake(spark, lake_dir)
    tables = inputs.clinical()
    coder = default_coder(inputs)

    def build_parts(patients_df: DataFrame) -> list[DataFrame]:
        return build_pivot_parts(tables | {"clinic_patient": patients_df})

    patients = incremental.patient_table(
        lake.processed("patients"), inputs["clinic_patient"]
    )
    pivot = incremental.pivot_table(spark, lake.pivot("current_patients"))
    incremental.refresh_pivot(pivot, patients, build_parts, coder)
    patients.upsert(incremental.unapplied_changes(inputs["patient_changes"], patients))
    incremental.refresh_pivot(pivot, patients, build_parts, coder)
    return pivot.read()


def incremental_activity_refresh(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    cutoff: str = "2025-12-01",
) -> DataFrame:
    """Merge rows created since ``cutoff`` into the monthly activity table, updating months with late-arriving data."""
    inputs = InputTables(spark, input_dir)
    event_dfs = inputs["patient_evaluation"], inputs["inpatient_stay"]
    table = incremental.activity_table(
        spark, Lake(spark, lake_dir).processed("activity_by_month")
    )
    incremental.initialize_activity(table, *event_dfs, cutoff)
    incremental.refresh_activity(table, *event_dfs, cutoff)
    return table.read()

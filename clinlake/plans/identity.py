"""Patient deduplication and record linkage jobs, within and across hospitals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.identifiers import record_key
from clinlake.operators import identity, linkage
from clinlake.operators.records import RECORD_KEY
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, write_table


def dedup_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate patients across hospitals by name and birth date, keeping the record with the lowest key."""
    key = record_key(*RECORD_KEY).alias("patient_key")
    return identity.dedup_patients(
        _read_patients(spark, input_dir).select(
            key, *RECORD_KEY, *identity.IDENTITY_KEY
        )
    )


def duplicate_patient_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the (name, birth date) pairs shared by more than one patient row."""
    return identity.find_duplicate_groups(_read_patients(spark, input_dir))


def assign_patient_uuids(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Assign a deterministic UUID to every patient in any clinical table, and write the source ID to UUID mapping."""
    patients, *records = InputTables(spark, input_dir).clinical().values()
    return write_table(
        identity.assign_uuids(patients, records),
        Lake(spark, lake_dir).processed("patient_uuids"),
    )


def relink_evaluations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Relink the evaluations of duplicate patients to the surviving patient record to preserve their history."""
    return identity.relink_records(
        InputTables(spark, input_dir)["patient_evaluation"],
        _read_patients(spark, input_dir),
    )


def fuzzy_patient_matches(
    spark: SparkSession, input_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find likely duplicates with the same birth date and names that differ by up to ``max_distance`` edits."""
    return identity.find_fuzzy_matches(_read_patients(spark, input_dir), max_distance)


def master_patient_index(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the master patient index by transitively linking records on ID card number, or on name and birth date."""
    index = identity.master_patient_index(_read_patients(spark, input_dir))
    return write_table(index, Lake(spark, lake_dir).processed("master_patient_index"))


def golden_patient_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each person's records into a golden record, taking the latest non-empty value of each field."""
    return identity.build_golden_records(_read_patients(spark, input_dir))


def learn_patient_matcher(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a record linkage model on records with ID card numbers, and predict matches for all records.

    Every fifth birth year is held out of training for evaluation.
    """
    return linkage.predict_matches(
        _read_patients(spark, input_dir), held_out=F.year("birth_date") % 5 == 0
    )


def _read_patients(spark: SparkSession, input_dir: str) -> DataFrame:
    return InputTables(spark, input_dir)["clinic_patient"]

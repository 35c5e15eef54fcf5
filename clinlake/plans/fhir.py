"""Jobs that write one table per FHIR resource type to the processed zone, partitioned by source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import fhir
from clinlake.plans.defaults import default_coder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, read_by_source, write_by_source


def fhir_patients(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Convert patient records to Patient resources."""
    patients = InputTables(spark, input_dir)["clinic_patient"]
    return _write_resources(
        fhir.patient_resources(patients), "Patient", lake_dir, count_in=patients
    )


def fhir_encounters(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Union evaluations, appointments and inpatient stays into one table of Encounter resources."""
    evaluations, *others = _read_visit_tables(InputTables(spark, input_dir))
    return _write_resources(
        fhir.encounter_resources(evaluations, *others),
        "Encounter",
        lake_dir,
        count_in=evaluations,
    )


def fhir_locations(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Derive the Location resources referenced by encounters, since no source has a ward table."""
    locations = fhir.location_resources(
        *_read_visit_tables(InputTables(spark, input_dir))
    )
    return _write_resources(locations, "Location", lake_dir, small_sources=True)


def fhir_observations(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Unpivot the measurement columns into one coded Observation per value."""
    inputs = InputTables(spark, input_dir)
    evaluations = inputs["patient_evaluation"]
    observations = fhir.observation_resources(evaluations, inputs["perinatal_record"])
    return _write_resources(observations, "Observation", lake_dir, count_in=evaluations)


def fhir_conditions(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build Condition resources, using the clinician's code if valid and falling back to automatic coding."""
    inputs = InputTables(spark, input_dir)
    evaluations = inputs["patient_evaluation"]
    conditions = fhir.condition_resources(
        evaluations, inputs["code_list"], default_coder(inputs)
    )
    return _write_resources(conditions, "Condition", lake_dir, count_in=evaluations)


def _read_visit_tables(inputs: InputTables) -> list[DataFrame]:
    return [
        inputs[table]
        for table in ("patient_evaluation", "clinic_appointment", "inpatient_stay")
    ]


def _write_resources(
    resources: DataFrame, resource_type: str, lake_dir: str | None, **sizing_options
) -> DataFrame:
    path = Lake(resources.sparkSession, lake_dir).processed(f"fhir/{resource_type}")
    write_by_source(resources, path, **sizing_options)
    return read_by_source(resources.sparkSession, path, resources.schema)

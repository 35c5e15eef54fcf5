"""Map raw clinical tables to flattened FHIR resource tables. Records without a patient id are dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake import vocabulary
from clinlake.functions.dates import parse_raw_date
from clinlake.functions.identifiers import record_key
from clinlake.functions.text import standardize_spelling, trim_to_null
from clinlake.functions.values import lenient_cast
from clinlake.operators.coding import DiagnosisCoder, validate_codes
from clinlake.operators.records import (
    PATIENT_KEY,
    RECORD_KEY,
    evaluation_time,
    deduplicate_records,
    ward_name,
)
from clinlake.operators.skew import union_all

_EVALUATION_MEASURES = ("weight", "height", "bmi", "hb")
_PERINATAL_MEASURES = (
    "birth_weight",
    "birth_height",
    "gravida_number",
    "abortions",
    "stillbirths",
    "hiv",
)


def patient_resources(patients: DataFrame) -> DataFrame:
    return deduplicate_records(
        patients, "name", "birth_date", "gender", "ident_no"
    ).select(
        record_key(*RECORD_KEY).alias("resource_id"),
        "source_name",
        F.struct(trim_to_null("name").alias("given")).alias("name"),
        F.col("birth_date").cast("string"),
        standardize_spelling("gender", vocabulary.GENDER_SPELLINGS, "unknown").alias(
            "gender"
        ),
        F.col("ident_no").alias("identifier"),
    )


def encounter_resources(
    evaluations: DataFrame, appointments: DataFrame, stays: DataFrame
) -> DataFrame:
    """Build Encounter resources. Only stays have a ``period_end``, which is null if discharge precedes admission."""

    def build_encounters(
        df: DataFrame, kind: str, start: Column, end: Column
    ) -> DataFrame:
        period = (
            start.cast("timestamp_ntz").alias("period_start"),
            end.cast("timestamp_ntz").alias("period_end"),
        )
        return _deduplicate_patient_rows(df, *period, "department_id").select(
            record_key("source_name", F.lit(kind), "id").alias("resource_id"),
            "source_name",
            F.lit(kind).alias("kind"),
            _subject_reference(),
            "period_start",
            "period_end",
            ward_name().alias("location"),
        )

    admitted_at = F.col("admission_date")
    discharged_at = F.col("discharge_date")
    return union_all(
        [
            build_encounters(evaluations, "evaluation", evaluation_time(), F.lit(None)),
            build_encounters(
                appointments, "appointment", F.col("appointment_date"), F.lit(None)
            ),
            build_encounters(
                stays,
                "stay",
                admitted_at,
                F.when(discharged_at < admitted_at, None).otherwise(discharged_at),
            ),
        ]
    )


def location_resources(
    evaluations: DataFrame, appointments: DataFrame, stays: DataFrame
) -> DataFrame:
    """Build one Location resource per ward with encounters, including its encounter count and first and last use."""
    encounters = encounter_resources(evaluations, appointments, stays).filter(
        F.isnotnull("location")
    )
    wards = encounters.groupBy("source_name", F.col("location").alias("name")).agg(
        F.count("*").alias("encounter_count"),
        F.min("period_start").alias("first_used"),
        F.max("period_start").alias("last_used"),
    )
    return wards.select(record_key("source_name", "name").alias("resource_id"), "*")


def observation_resources(evaluations: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build one coded Observation resource per measurement, without range checks or unit conversion."""
    observations = _build_observations(
        evaluations, _EVALUATION_MEASURES, evaluation_time()
    )
    return observations.union(
        _build_observations(
            deliveries, _PERINATAL_MEASURES, parse_raw_date("delivery_date")
        )
    )


def condition_resources(
    evaluations: DataFrame, code_list: DataFrame, coder: DiagnosisCoder
) -> DataFrame:
    """Build Condition resources. Use the clinician's code if it is in ``code_list``; otherwise auto-code the text."""
    records = _deduplicate_patient_rows(
        evaluations, evaluation_time().alias("recorded"), "info_diagnosis", "icd_code"
    )
    is_listed = F.col("status") == "listed"
    validated = validate_codes(records, "icd_code", code_list, codes_in=evaluations)
    diagnoses = validated.filter(is_listed | F.isnotnull("info_diagnosis"))
    auto_coding_method = F.when(
        F.col("diagnosis_code") == vocabulary.UNKNOWN_CODE, "none"
    ).otherwise("similarity")
    return coder.code_rows(
        diagnoses.drop("description"), "info_diagnosis", texts_in=evaluations
    ).select(
        record_key(*RECORD_KEY).alias("resource_id"),
        "source_name",
        _subject_reference(),
        "recorded",
        F.when(is_listed, F.col("code"))
        .otherwise(F.col("diagnosis_code"))
        .alias("code"),
        F.when(is_listed, "clinician").otherwise(auto_coding_method).alias("coded_by"),
        F.col("info_diagnosis").alias("text"),
    )


def _deduplicate_patient_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    return deduplicate_records(
        df.filter(F.isnotnull("patient_id")), "patient_id", *columns
    )


def _subject_reference() -> Column:
    return F.concat(F.lit("Patient/"), record_key(*PATIENT_KEY)).alias("subject")


def _build_observations(
    df: DataFrame, measures: tuple[str, ...], effective_time: Column
) -> DataFrame:
    dtypes = dict(df.dtypes)

    def to_observation(measure: str) -> Column:
        is_text = measure in vocabulary.TEST_RESULT_CODES
        quantity = (
            F.lit(None)
            if is_text
            else lenient_cast(F.col(measure), dtypes[measure], "double")
        )
        return F.struct(
            F.lit(measure).alias("measure"),
            F.lit(vocabulary.OBSERVATION_CODES[measure]).alias("code"),
            quantity.cast("double").alias("value_quantity"),
            (F.col(measure) if is_text else F.lit(None))
            .cast("string")
            .alias("value_text"),
        )

    return (
        _deduplicate_patient_rows(
            df, effective_time.cast("timestamp_ntz").alias("effective"), *measures
        )
        .select(
            *RECORD_KEY,
            _subject_reference(),
            "effective",
            F.inline(F.array(*map(to_observation, measures))),
        )
        .filter(F.isnotnull("value_quantity") | F.isnotnull("value_text"))
        .select(
            *RECORD_KEY,
            "measure",
            "subject",
            "code",
            "effective",
            "value_quantity",
            "value_text",
        )
        .withColumnRenamed("id", "record_id")
    )

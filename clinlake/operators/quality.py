"""Cleaning and data quality checks for the raw clinical tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_raw_date
from clinlake.functions.text import trim_to_null
from clinlake.functions.values import is_finite, parse_number
from clinlake.operators.records import (
    PATIENT_KEY,
    RECORD_KEY,
    evaluation_time,
    deduplicate_records,
    ward_name,
)
from clinlake.operators.skew import lookup, union_all

# The event date column of each table whose events must not precede the patient's birth.
_EVENT_DATES = {
    "patient_evaluation": "date",
    "clinic_appointment": "appointment_date",
    "inpatient_stay": "admission_date",
}


def rejection_reason(event_time: Column) -> Column:
    """Return an evaluation's rejection reason, ``no_patient`` or ``no_date``, or null if it is valid."""
    return F.when(F.isnull("patient_id"), "no_patient").when(
        event_time.isNull(), "no_date"
    )


def measurements() -> dict[str, Column]:
    """Return an evaluation's measurement columns as doubles."""
    return {
        name: F.col(name).cast("double") for name in ("weight", "height", "bmi")
    } | {"hb": parse_number("hb")}


def clean_evaluations(evaluations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate evaluations and split them into cleaned rows and unmodified rejected rows with a ``reason``.

    Missing dates, wards and diagnoses are filled. Invalid measurements are set to null; measurements are never imputed.
    """
    reason = rejection_reason(evaluation_time())
    cleaned = deduplicate_records(
        evaluations.filter(reason.isNull()),
        "patient_id",
        evaluation_time().alias("date"),
        F.coalesce(ward_name(), F.lit("unknown")).alias("ward_name"),
        F.coalesce(trim_to_null("info_diagnosis"), F.lit("unknown")).alias("diagnosis"),
        *(
            F.when(is_finite(value) & (value > 0), value).alias(name)
            for name, value in measurements().items()
        ),
    )
    return cleaned, evaluations.filter(reason.isNotNull()).distinct().withColumn(
        "reason", reason
    )


def normalize_dates(records: DataFrame, column: str) -> DataFrame:
    """Parse each record's raw date into ``iso_date``, with a ``status`` of ``ok``, ``missing`` or ``invalid``."""
    parsed = deduplicate_records(records, column).withColumn(
        "iso_date", parse_raw_date(column).cast("string")
    )
    status = (
        F.when(F.isnotnull("iso_date"), "ok")
        .when(trim_to_null(column).isNull(), "missing")
        .otherwise("invalid")
    )
    return parsed.select(*RECORD_KEY, "iso_date", status.alias("status"))


def check_consistency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``violations`` and the distinct rows ``checked`` per source, table and failed check."""
    birth_dates = (
        deduplicate_records(tables["clinic_patient"], "birth_date")
        .toDF(*PATIENT_KEY, "born")
        .withColumn("registered", F.lit(True))
    )
    results = [_check_table(name, df, birth_dates) for name, df in tables.items()]
    return union_all(results).filter(F.col("violations") > 0)


def _row_checks(table_name: str) -> dict[str, Column]:
    checks = {
        "patient_evaluation": {
            "bad_number": F.isnotnull("hb") & parse_number("hb").isNull()
        },
        "inpatient_stay": {
            "negative_stay": F.col("discharge_date") < F.col("admission_date")
        },
    }
    return checks.get(table_name, {})


def _check_table(table_name: str, df: DataFrame, birth_dates: DataFrame) -> DataFrame:
    check_inputs = _row_checks(table_name)
    checks = {name: F.col(name) for name in check_inputs}
    if "patient_id" in df.columns:
        check_inputs["patient_id"] = F.col("patient_id")
        checks |= {
            "null_patient": F.isnull("patient_id"),
            "orphan": F.isnotnull("patient_id") & F.isnull("registered"),
        }
    if table_name in _EVENT_DATES:
        check_inputs["day"] = F.to_date(_EVENT_DATES[table_name])
        checks["before_birth"] = F.col("day") < F.col("born")

    records = df.groupBy(
        *RECORD_KEY, *(expr.alias(name) for name, expr in check_inputs.items())
    ).count()
    if "patient_id" in df.columns:
        records = lookup(records, birth_dates, PATIENT_KEY, count_in=df)
    totals = records.groupBy("source_name").agg(
        F.count("*").alias("checked"),
        F.sum(F.col("count") - 1).alias("repeated_row"),
        *(
            F.count_if(is_violation).alias(name)
            for name, is_violation in checks.items()
        ),
    )
    violations = totals.unpivot(
        ["source_name", "checked"],
        ["repeated_row", *checks],
        "check_name",
        "violations",
    )
    return violations.select(
        "source_name",
        F.lit(table_name).alias("table_name"),
        "check_name",
        "violations",
        "checked",
    )

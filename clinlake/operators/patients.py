"""Patient-level views: summaries, nested documents and search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake.functions.values import parse_number
from clinlake.operators.ordering import GroupWindow, transform_ordered_groups
from clinlake.operators.records import (
    PATIENT_KEY,
    RECORD_KEY,
    deduplicate_records,
    ward_name,
)
from clinlake.operators.skew import lookup


def summarize_patients(
    patients: DataFrame,
    evaluations: DataFrame,
    appointments: DataFrame,
    stays: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Return one row per patient record with its activity counts and latest values.

    Each table is aggregated to one row per patient before joining, which avoids fan-out and hot join keys.
    """

    def aggregate_by_patient(
        df: DataFrame, prefix: str, *aggregates: Column
    ) -> DataFrame:
        grouped = df.filter(F.isnotnull("patient_id")).groupBy(PATIENT_KEY)
        return grouped.agg(
            F.count("*").alias(f"{prefix}_count"), *aggregates
        ).withColumnRenamed("patient_id", "id")

    def latest_non_null(column: str, date_column: str) -> Column:
        return F.max_by(
            column, F.when(F.isnotnull(column), F.struct(date_column, "id"))
        ).alias(column)

    findings = {
        "weight": F.col("weight").cast("double"),
        "hb": parse_number("hb"),
        "diagnosis": F.col("info_diagnosis"),
    }
    table_summaries = [
        aggregate_by_patient(
            deduplicate_records(
                evaluations,
                "patient_id",
                "date",
                *(value.alias(name) for name, value in findings.items()),
            ),
            "evaluation",
            F.max("date").alias("last_date"),
            *(latest_non_null(name, "date") for name in findings),
        ),
        aggregate_by_patient(
            deduplicate_records(appointments, "patient_id"), "appointment"
        ),
        aggregate_by_patient(
            deduplicate_records(
                stays, "patient_id", "admission_date", ward_name().alias("ward_name")
            ),
            "stay",
            latest_non_null("ward_name", "admission_date"),
        ),
        aggregate_by_patient(
            deduplicate_records(deliveries, "patient_id"), "perinatal"
        ),
    ]
    summary = deduplicate_records(patients, "name")
    for table_summary in table_summaries:
        summary = summary.join(table_summary, RECORD_KEY, "left")
    count_columns = [name for name in summary.columns if name.endswith("_count")]
    return summary.fillna(0, count_columns).select(
        *RECORD_KEY, "name", *count_columns, "last_date", *findings, "ward_name"
    )


def patient_documents(
    patients: DataFrame, evaluations: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each patient's evaluations in chronological order. Patients with none get one empty page."""

    def paginate(df: DataFrame, window: GroupWindow) -> DataFrame:
        entry = F.struct(
            "position",
            F.struct("id", "date", F.col("info_diagnosis").alias("diagnosis")).alias(
                "entry"
            ),
        )
        page_no, page_count = (
            F.ceil(F.col(name) / page_size).cast("int")
            for name in ("position", "group_size")
        )
        pages = window.number(df).groupBy(
            *PATIENT_KEY, page_no.alias("page_no"), page_count.alias("page_count")
        )
        return pages.agg(
            F.sort_array(F.collect_list(entry))["entry"].alias("evaluations")
        )

    patient_evaluations = evaluations.filter(F.isnotnull("patient_id"))
    history = deduplicate_records(
        patient_evaluations, "patient_id", "date", "info_diagnosis"
    )
    pages = transform_ordered_groups(
        history, PATIENT_KEY, ["date", "id"], paginate, count_in=patient_evaluations
    )
    demographics = deduplicate_records(
        patients, "name", "birth_date"
    ).withColumnRenamed("id", "patient_id")
    unevaluated_patients = demographics.join(
        patient_evaluations.select(PATIENT_KEY).distinct(), PATIENT_KEY, "anti"
    )
    empty_pages = unevaluated_patients.withColumns(
        {"page_no": F.lit(1), "page_count": F.lit(1), "evaluations": F.array()}
    )
    documents = lookup(
        pages, demographics, PATIENT_KEY, "inner", count_in=patient_evaluations
    ).unionByName(empty_pages)
    return documents.select(
        *PATIENT_KEY, "page_no", "page_count", "name", "birth_date", "evaluations"
    )


def get_search_page(
    patients: DataFrame, text: str, min_birth_date: str, page: int, size: int
) -> DataFrame:
    """Return one page of patients whose name contains ``text``, with ``position`` and ``total_matches`` columns.

    Each task keeps only its top ``page * size`` matches, which avoids a global sort.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size count from 1")
    predicate = F.lower("name").contains(F.lower(F.lit(text))) & (
        F.col("birth_date") >= min_birth_date
    )
    matches = deduplicate_records(patients.filter(predicate), "name", "birth_date")
    offset = (page - 1) * size
    with_sort_key = matches.select(F.lower("name").alias("sort_name"), "*")
    page_rows = (
        with_sort_key.orderBy("sort_name", *RECORD_KEY).offset(offset).limit(size)
    )
    numbered = page_rows.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    ).select(F.posexplode("rows"))
    return numbered.select(
        (F.col("pos").cast("bigint") + offset + 1).alias("position"),
        *(F.col("col")[name].alias(name) for name in matches.columns),
        matches.agg(F.count("*")).scalar().alias("total_matches"),
    )

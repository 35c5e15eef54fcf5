"""Streaming jobs for incoming evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.dates import month_start
from clinlake.operators.activity import WARD_MONTH_KEY, activity_by_event
from clinlake.operators.charts import LINE_POINTS, latest_weights, weight_readings
from clinlake.operators.coding import DiagnosisCoder
from clinlake.operators.quality import rejection_reason
from clinlake.operators.records import PATIENT_KEY, RECORD_KEY
from clinlake.operators.skew import union_all
from clinlake.sources.lake import Lake
from clinlake.sources.upserts import UpsertTable
from clinlake.streaming.jobs import (
    StreamJob,
    append_batches,
    append_to_parquet,
    upsert_into,
)
from clinlake.streaming.repeats import deduplicate_stream, deduplicate_within_batches

_CODED_DIAGNOSIS_SCHEMA = (
    "source_name string, id bigint, diagnosis_code string, score double"
)
_POINT_SCHEMA = "source_name string, patient_id bigint, point_index int, id bigint, date timestamp_ntz, value double"


def ingest(evaluations: DataFrame, lake: Lake) -> StreamJob:
    """Deduplicate evaluations and write them unmodified to the raw zone, or to quarantine with a ``reason``.

    The job's result counts the stored rows by source, outcome and month.
    """
    reason = rejection_reason(F.col("date"))
    tables = {
        lake.raw("streamed_evaluations"): evaluations.filter(reason.isNull()),
        lake.quarantine("streamed_evaluations"): evaluations.filter(
            reason.isNotNull()
        ).withColumn("reason", reason),
    }

    def summarize() -> DataFrame:
        ingested_df = union_all(
            [
                lake.spark.read.schema(df.schema).parquet(path)
                for path, df in tables.items()
            ]
        )
        outcome = F.coalesce("reason", F.lit("stored")).alias("outcome")
        return ingested_df.groupBy(
            "source_name", outcome, month_start("date").alias("month")
        ).agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
        )

    return StreamJob(
        lake.spark,
        [
            append_to_parquet(deduplicate_stream(df), path)
            for path, df in tables.items()
        ],
        summarize,
    )


def code_diagnoses(
    evaluations: DataFrame, coder: DiagnosisCoder, lake: Lake
) -> StreamJob:
    """Append one coded row per evaluation with a diagnosis. Each distinct text is coded once per micro-batch."""
    path = lake.processed("streamed_diagnoses")
    diagnoses = evaluations.filter(F.isnotnull("info_diagnosis")).select(
        *RECORD_KEY, "info_diagnosis"
    )

    def assign_codes(batch_df: DataFrame) -> DataFrame:
        return coder.code_rows(batch_df, "info_diagnosis").drop("info_diagnosis")

    writer = append_batches(deduplicate_stream(diagnoses), path, assign_codes)
    return StreamJob(
        lake.spark,
        [writer],
        lambda: lake.spark.read.schema(_CODED_DIAGNOSIS_SCHEMA)
        .parquet(path)
        .drop("batch"),
    )


def latest_points(
    evaluations: DataFrame, lake: Lake, max_points: int = LINE_POINTS
) -> StreamJob:
    """Maintain each patient's latest ``max_points`` weight readings, including late arrivals that rank among them.

    The stored points are the only state: each micro-batch is merged with the existing points of its patients, and
    only their buckets are read.
    """
    table = UpsertTable(
        lake.spark, lake.published("latest_points"), _POINT_SCHEMA, PATIENT_KEY
    )

    def merge(readings: DataFrame) -> DataFrame:
        existing_df = table.read(near=readings).join(
            readings.select(PATIENT_KEY).distinct(), PATIENT_KEY, "semi"
        )
        return latest_weights(
            readings.unionByName(existing_df.drop("point_index")), max_points
        )

    return StreamJob(
        lake.spark,
        [upsert_into(weight_readings(evaluations), table, merge)],
        table.read,
    )


def monthly_activity(evaluations: DataFrame, stays: DataFrame, lake: Lake) -> StreamJob:
    """Maintain consultation and admission counts per source, month and ward, upserting only changed counts."""
    counts = activity_by_event(
        deduplicate_within_batches(
            evaluations.select(*RECORD_KEY, "date", "department_id")
        ),
        deduplicate_within_batches(
            stays.select(*RECORD_KEY, "admission_date", "department_id")
        ),
    )
    table = UpsertTable(
        lake.spark, lake.published("live_activity"), counts.schema, WARD_MONTH_KEY
    )
    return StreamJob(lake.spark, [upsert_into(counts, table)], table.read)

"""Jobs that ingest source databases into the raw zone, and profile and register the raw tables."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import settings
from clinlake.concurrency import run_each, side_by_side
from clinlake.operators import catalog, profiling, source_health
from clinlake.operators.catalog import TABLE_KEY
from clinlake.operators.skew import union_all
from clinlake.plans.defaults import default_encoder
from clinlake.sources.inputs import CLINICAL_TABLES, InputTables
from clinlake.sources.lake import (
    Lake,
    register_external_table,
    write_by_source,
    write_json,
)
from clinlake.sources.progress import IngestionProgress
from clinlake.sources.snapshots import copy_extracts
from clinlake.storage import materialize

DATABASE_REPORT = "database_report"

# Each batch scans the combined extracts of all sources, so the batch count must not grow with the registry.
EXTRACT_WAVES = 4


def discover_and_ingest_databases(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Copy the relevant tables of every registered database to the raw zone, and report counts and failures.

    A failed table or source is reported and doesn't stop the others. The full report, with ordered columns and
    sample rows, and the list of failed tables are written as JSON. Each call performs a full reload of all sources.
    """
    lake = Lake(spark, lake_dir)
    return summarize_report(
        ingest_extracts(
            InputTables(spark, input_dir, registry_path), IngestionProgress.start(lake)
        )
    )


def resume_ingestion(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    registry_path: str | None = None,
) -> DataFrame:
    """Resume the lake's latest ingestion, or start one if none exists, copying only the pending databases.

    A source is complete once its report is saved and readable, even if it records errors. Its snapshots are then
    neither read nor written again. ``run_no`` identifies the run that completed each source.
    """
    report = ingest_extracts(
        InputTables(spark, input_dir, registry_path),
        IngestionProgress.last(Lake(spark, lake_dir)),
    )
    return summarize_report(report, "run_no")


def ingest_extracts(inputs: InputTables, progress: IngestionProgress) -> DataFrame:
    """Discover and ingest databases whose catalogs and clinical tables are provided as input tables."""
    registry, tables, columns = inputs.catalogs()

    def copy_tables(
        selected_tables: DataFrame, target_sources: DataFrame | None
    ) -> DataFrame:
        return copy_extracts(
            CLINICAL_TABLES,
            lambda name: inputs[name],
            selected_tables,
            progress.lake,
            target_sources,
        )

    def discover_tables(pending_sources: DataFrame) -> DataFrame:
        return catalog.discover_tables(
            pending_sources, tables, columns, default_encoder(inputs)
        )

    return ingest(registry, discover_tables, copy_tables, progress, EXTRACT_WAVES)


def ingest(
    registry: DataFrame,
    discover_tables: Callable[[DataFrame], DataFrame],
    copy_tables: Callable[[DataFrame, DataFrame | None], DataFrame],
    progress: IngestionProgress,
    max_batches: int | None = None,
) -> DataFrame:
    """Ingest the pending databases in batches, then write the combined report and the list of failed tables.

    ``discover_tables`` returns the report entries for a subset of the registry. ``copy_tables`` snapshots the readable
    tables; its second argument limits which sources' directories it may modify, and is ``None`` until a source has
    completed. If ``max_batches`` is set, the batch size grows as needed to cover all sources within that limit.
    """
    lake, run_no = progress.lake, progress.begin_run()
    pending_sources = materialize(
        progress.unfinished(catalog.database_sources(registry))
    )
    entries = None
    for batch_filter in _source_batch_filters(pending_sources, max_batches):
        entries = (
            materialize(discover_tables(pending_sources))
            if entries is None
            else entries
        )
        sources = pending_sources.filter(batch_filter)
        batch_entries = entries.filter(batch_filter)
        copy_results = copy_tables(
            batch_entries.filter(F.isnull("error")),
            sources if progress.has_reports() else None,
        )
        progress.finish(
            sources, _with_copy_results(batch_entries, copy_results), run_no
        )

    report = progress.entries()
    failures = source_health.failed_tables(report).select(*TABLE_KEY, "error")
    saved_report, _ = side_by_side(
        lake.spark,
        lambda: write_json(report, lake.metadata(DATABASE_REPORT)),
        lambda: write_json(failures, lake.metadata("failed_tables")),
    )
    return saved_report


def _source_batch_filters(sources: DataFrame, max_batches: int | None) -> list[Column]:
    """Return filters for consecutive name ranges, each of about ``settings.MAX_SOURCES_PER_BATCH`` sources or more."""
    name = F.col("source_name")
    total = sources.count()
    if not total:
        return []
    num_batches = min(
        math.ceil(total / settings.MAX_SOURCES_PER_BATCH.get(sources.sparkSession)),
        max_batches or total,
    )
    ranges = (
        sources.select(name)
        .repartitionByRange(4 * num_batches, name)
        .withColumn("range", F.spark_partition_id())
    )
    batch_bounds, offset = {}, 0
    for _, first, last, size in sorted(
        ranges.groupBy("range").agg(F.min(name), F.max(name), F.count("*")).collect()
    ):
        batch_bounds.setdefault(offset * num_batches // total, [first, last])[1] = last
        offset += size
    return [name.between(first, last) for first, last in batch_bounds.values()]


def _with_copy_results(entries: DataFrame, copy_results: DataFrame) -> DataFrame:
    rows_written = F.coalesce("rows_written", F.lit(0))
    report_columns = {
        "columns": F.col("columns"),
        "row_count": catalog.estimate_rows(F.col("reltuples"), rows_written),
        "rows_written": rows_written,
        "sample_data": F.coalesce("sample_data", F.array()),
    }
    error = F.coalesce("error", "copy_error")
    return entries.join(
        copy_results.withColumnRenamed("error", "copy_error"), TABLE_KEY, "left"
    ).select(
        *TABLE_KEY,
        "table_type",
        *(
            F.when(error.isNull(), value).alias(name)
            for name, value in report_columns.items()
        ),
        error.alias("error"),
    )


def summarize_report(report: DataFrame, *extra_columns: str) -> DataFrame:
    column_count = F.array_size("columns").alias("column_count")
    return report.select(
        *TABLE_KEY,
        "table_type",
        column_count,
        "row_count",
        "rows_written",
        "error",
        *extra_columns,
    )


def profile_raw_tables(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Profile each hospital's raw tables with ordered columns, an exact row count and sample rows."""
    profiles = profiling.profile_tables(InputTables(spark, input_dir).clinical())
    return write_json(profiles, Lake(spark, lake_dir).metadata("profiles"))


def register_lake_tables(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    database: str = "clinlake_raw",
) -> DataFrame:
    """Write the clinical tables to the raw zone as external tables, and query them for row and patient counts."""
    lake = Lake(spark, lake_dir)
    tables = InputTables(spark, input_dir).clinical()
    run_each(
        spark, lambda table: write_by_source(tables[table], lake.raw(table)), tables
    )
    sql_params = {"database": database, "path": lake.metadata("sql")}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :path", sql_params
    )

    counts = []
    for table, df in tables.items():
        register_external_table(
            spark, f"{database}.{table}", lake.raw(table), df.schema
        )
        id_col = "patient_id" if "patient_id" in df.columns else "id"
        by_source = spark.table(f"{database}.{table}").groupBy(
            F.lit(table).alias("table_name"), "source_name"
        )
        counts.append(
            by_source.agg(
                F.count("*").alias("row_count"),
                F.count_distinct(id_col).alias("patient_count"),
            )
        )
    return union_all(counts)

"""Jobs that discover clinically relevant tables in the source databases and track discovery status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake import storage
from clinlake.functions.text import qualified_name
from clinlake.operators import allow_lists, catalog, source_health
from clinlake.operators.catalog import TABLE_KEY
from clinlake.operators.skew import lookup, union_all
from clinlake.plans.defaults import default_encoder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, write_json, write_table
from clinlake.sources.reports import (
    save_reports,
    scan_reports,
    scan_saved_reports,
    union_reports,
)
from clinlake.storage import materialize


def filter_tables_by_keyword(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tables across all catalogs whose names contain a clinical keyword."""
    return catalog.filter_tables_by_keyword(
        InputTables(spark, input_dir)["catalog_tables"]
    )


def score_table_relevance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score clinical relevance by semantic similarity of table and column names, matching synonyms and translations."""
    inputs = InputTables(spark, input_dir)
    encoder = default_encoder(inputs)
    return catalog.score_table_relevance(
        inputs["catalog_tables"], inputs["catalog_columns"], encoder
    )


def select_source_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each database's tables to ingest by allow-list, falling back to keywords or semantic similarity."""
    inputs = InputTables(spark, input_dir)
    selected = catalog.select_source_tables(*inputs.catalogs(), default_encoder(inputs))
    return selected.select(*TABLE_KEY, "table_type", "method")


def tables_per_source(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count and list the selected tables per database, to validate a registry before ingestion."""
    return (
        select_source_tables(spark, input_dir)
        .groupBy("source_name", "method")
        .agg(
            F.count("*").alias("table_count"),
            F.sort_array(F.collect_list("table_name")).alias("table_names"),
        )
    )


def discover_tables_by_pattern(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each database's clinical tables by regex on table and column names, without a language model."""
    return catalog.select_tables_by_pattern(
        *InputTables(spark, input_dir).catalogs()
    ).select(*TABLE_KEY, "table_type")


def table_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the data dictionary: every table's columns and types in their declared order."""
    inputs = InputTables(spark, input_dir)
    tables = catalog.candidate_tables(inputs["catalog_tables"])
    return catalog.with_ordered_columns(tables, inputs["catalog_columns"]).select(
        *TABLE_KEY,
        qualified_name(*TABLE_KEY).alias("qualified_name"),
        "table_type",
        F.size("columns").alias("column_count"),
        "columns",
    )


def audit_allow_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report allow-list entries that match no table, and clinical tables missing from the allow-lists."""
    inputs = InputTables(spark, input_dir)
    return allow_lists.audit_allow_lists(
        inputs["source_registry"], inputs["catalog_tables"]
    )


def refresh_allow_lists(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Populate empty allow-lists from the discovery reports, and write the registry with a backup of the original."""
    inputs = InputTables(spark, input_dir)
    derived_lists = allow_lists.refine_allow_lists(
        scan_reports(inputs["lake_files"]).filter("readable")
    )
    merged = save_allow_lists(
        inputs["source_registry"], derived_lists, Lake(spark, lake_dir), overwrite
    )
    return merged.select("source_name", "action", "tables_to_include", "derived_count")


def save_allow_lists(
    registry: DataFrame, derived_lists: DataFrame, lake: Lake, overwrite: bool = False
) -> DataFrame:
    """Merge derived allow-lists into the registry and write it. Reading from the backup allows an in-place update."""
    backup = write_table(registry, lake.metadata("source_registry_backup.parquet"))
    merged = materialize(
        allow_lists.merge_allow_lists(backup, derived_lists, overwrite)
    )
    write_table(
        merged.select(registry.columns), lake.metadata("source_registry.parquet")
    )
    return merged


def load_discovery_reports(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Combine the saved per-source discovery reports. A corrupt file is recorded as entry 0 with an error."""
    entries = scan_reports(InputTables(spark, input_dir)["lake_files"])
    is_corrupt = ~F.col("readable")
    flagged_entries = entries.withColumns(
        {
            "entry_no": F.when(is_corrupt, 0).otherwise(F.col("entry_no")),
            "error": F.when(is_corrupt, "unreadable report").otherwise(F.col("error")),
        }
    )
    combined_report = flagged_entries.filter(F.isnotnull("entry_no")).drop("readable")
    return write_json(
        combined_report, Lake(spark, lake_dir).metadata("loaded_reports")
    ).select(
        "source_name",
        "entry_no",
        "table_name",
        "table_type",
        "row_count",
        F.col("columns.name").alias("column_names"),
        F.col("columns.type").alias("column_types"),
        F.array_size("sample_data").alias("sample_count"),
        "error",
    )


def resume_discovery(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted discovery, reusing cached reports and scanning only the databases without one."""
    inputs = InputTables(spark, input_dir)
    lake = Lake(spark, lake_dir)
    registry, tables, columns = inputs.catalogs()
    input_reports = scan_reports(inputs["lake_files"]).filter("readable")
    caches = [input_reports.withColumn("is_entry", F.isnotnull("entry_no"))]
    if storage.exists(spark, lake.metadata("source_reports")):
        caches.append(scan_saved_reports(spark, lake.metadata("source_reports")))

    pending_sources, reports = catalog.database_sources(registry), []
    for cache in caches:
        cached_entries = materialize(
            lookup(cache, pending_sources, ["source_name"], "semi")
        )
        pending_sources = pending_sources.join(
            cached_entries.select("source_name").distinct(), "source_name", "anti"
        )
        reports.append(
            union_reports([cached_entries.filter("is_entry")]).withColumn(
                "origin", F.lit("cache")
            )
        )

    pending_sources = materialize(pending_sources)
    if not pending_sources.isEmpty():
        tables, columns = (
            lookup(df, pending_sources, ["source_name"], "semi")
            for df in (tables, columns)
        )
        encoder = default_encoder(inputs)
        new_entries = materialize(
            catalog.discover_tables(pending_sources, tables, columns, encoder)
        )
        save_reports(new_entries, pending_sources, lake.metadata("source_reports"))
        reports.append(
            union_reports([new_entries]).withColumn("origin", F.lit("fresh"))
        )
    return write_json(union_all(reports), lake.metadata("resumed_report")).select(
        *TABLE_KEY, "origin", "error"
    )


def failed_tables(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Write and return the list of tables that failed discovery, flagging the retryable ones."""
    inputs = InputTables(spark, input_dir)
    entries = materialize(
        scan_reports(inputs["lake_files"]).select(*TABLE_KEY, "entry_no", "error")
    )
    failures = source_health.with_retry_advice(entries, inputs["catalog_tables"])
    return write_json(failures, Lake(spark, lake_dir).metadata("tables_to_retry"))


def source_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether the latest discovery succeeded for each registered source."""
    inputs = InputTables(spark, input_dir)
    return source_health.get_source_status(
        inputs["source_registry"], scan_reports(inputs["lake_files"])
    )


def schema_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect table and column changes in each database since its latest discovery report."""
    inputs = InputTables(spark, input_dir)
    entries = materialize(
        scan_reports(inputs["lake_files"]).select(
            *TABLE_KEY, "entry_no", "columns", "error"
        )
    )
    return source_health.detect_schema_drift(
        entries, inputs["catalog_tables"], inputs["catalog_columns"]
    )

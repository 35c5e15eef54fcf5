"""Source health checks based on saved discovery reports. ``entries`` comes from ``sources.reports.scan_reports``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.catalog import (
    TABLE_KEY,
    filter_tables_by_keyword,
    filter_source_schema,
)
from clinlake.operators.skew import lookup, union_all


def failed_tables(entries: DataFrame) -> DataFrame:
    """Return the entries for failed tables, excluding source-level failures."""
    return entries.filter(F.isnotnull("table_name") & F.isnotnull("error"))


def with_retry_advice(entries: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the failed tables, with ``retry`` true for those that never succeeded and are now readable."""
    succeeded = entries.filter(F.isnull("error")).select(TABLE_KEY).distinct()
    retryable = (
        filter_source_schema(tables)
        .filter("readable")
        .join(succeeded, TABLE_KEY, "anti")
    )
    flagged = failed_tables(entries).join(
        retryable.select(*TABLE_KEY, F.lit(True).alias("retry")), TABLE_KEY, "left"
    )
    return flagged.select(
        "source_name",
        "entry_no",
        "table_name",
        "error",
        F.isnotnull("retry").alias("retry"),
    )


def get_source_status(registry: DataFrame, entries: DataFrame) -> DataFrame:
    """Summarize each registered source's tables and first error. A source is ``ok`` if it has entries and no errors."""
    has_error = F.isnotnull("error")
    summary = entries.groupBy("source_name").agg(
        F.count("entry_no").alias("entry_count"),
        F.count("error").alias("error_count"),
        F.sort_array(F.collect_set(F.when(~has_error, F.col("table_name")))).alias(
            "table_names"
        ),
        F.min_by("error", F.when(has_error, F.col("entry_no"))).alias("error"),
    )
    sources = (
        registry.select("source_name").join(summary, "source_name", "left").fillna(0)
    )
    first_error = F.when(F.col("entry_count") == 0, "no data").otherwise(F.col("error"))
    return sources.select(
        "source_name",
        F.when(first_error.isNull(), "ok").otherwise("failed").alias("status"),
        "entry_count",
        "error_count",
        F.coalesce("table_names", F.array()).alias("table_names"),
        first_error.alias("first_error"),
    )


def detect_schema_drift(
    entries: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Find added or removed tables and columns, and type changes, in reachable databases since the saved reports."""
    table_entries = entries.filter(F.isnotnull("table_name"))
    table_entries = lookup(
        table_entries, tables.select("source_name").distinct(), ["source_name"], "semi"
    )
    old_tables = (
        table_entries.filter(F.isnull("error"))
        .groupBy(TABLE_KEY)
        .agg(F.max_by("columns", "entry_no").alias("columns"))
    )
    current_tables = filter_source_schema(tables).select(TABLE_KEY)

    removed = old_tables.select(TABLE_KEY).join(current_tables, TABLE_KEY, "anti")
    unreported = (
        filter_tables_by_keyword(tables)
        .select(TABLE_KEY)
        .join(table_entries.select(TABLE_KEY).distinct(), TABLE_KEY, "anti")
    )
    added = lookup(
        unreported, old_tables.select("source_name").distinct(), ["source_name"], "semi"
    )
    return union_all(
        [
            _detect_column_changes(
                old_tables.join(current_tables, TABLE_KEY, "semi"),
                filter_source_schema(columns),
            ),
            removed.withColumn("change", F.lit("table_removed")),
            added.withColumn("change", F.lit("table_added")),
        ]
    )


def _detect_column_changes(old_tables: DataFrame, columns: DataFrame) -> DataFrame:
    old_columns = old_tables.select(
        *TABLE_KEY, F.posexplode("columns").alias("position", "column")
    ).select(
        *TABLE_KEY,
        F.col("column.name").alias("column_name"),
        F.struct("position", "column.type").alias("old"),
    )
    definition = F.struct(
        F.col("ordinal_position").alias("position"), F.col("data_type").alias("type")
    )
    new_columns = columns.join(old_tables, TABLE_KEY, "semi").select(
        *TABLE_KEY, "column_name", definition.alias("new")
    )
    # If a column name is duplicated, use its first occurrence.
    by_name = union_all([old_columns, new_columns]).groupBy(*TABLE_KEY, "column_name")
    column_pairs = by_name.agg(F.min("old").alias("old"), F.min("new").alias("new"))
    change = (
        F.when(F.isnull("old"), "column_added")
        .when(F.isnull("new"), "column_removed")
        .when(~F.col("old.type").eqNullSafe(F.col("new.type")), "type_changed")
    )
    return column_pairs.filter(change.isNotNull() & F.isnotnull("column_name")).select(
        *TABLE_KEY,
        "column_name",
        change.alias("change"),
        F.col("old.type").alias("old_type"),
        F.col("new.type").alias("new_type"),
    )

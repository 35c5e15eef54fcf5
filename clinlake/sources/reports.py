"""Read and write discovery reports, which record the tables found and errors raised for each source."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators.schema import conform_schema, to_ddl
from clinlake.operators.skew import lookup, union_all
from clinlake.sources.files import select_source_json_files, with_json_document

# One entry per table. A failed table has an ``error``; a failed source has an ``error`` and no ``table_name``.
ENTRY_FIELDS = {
    "source_name": "string",
    "table_name": "string",
    "table_type": "string",
    "columns": "array<struct<name:string,type:string>>",
    "row_count": "bigint",
    "sample_data": "array<string>",
    "error": "string",
}

# Read fields as raw JSON strings first, so a type mismatch invalidates only that field rather than the whole file.
_REPORT_FILE_SCHEMA = (
    "array<struct<" + ",".join(f"{name}:string" for name in ENTRY_FIELDS) + ">>"
)


def scan_reports(files: DataFrame) -> DataFrame:
    """Parse ``reports/<source>.json`` files into one row per entry, with a 1-based ``entry_no``.

    A file with no entries yields one row with a null ``entry_no``. ``readable`` is false if the file is not
    a UTF-8 JSON array of objects.
    """
    reports = with_json_document(
        select_source_json_files(files, "reports"), _REPORT_FILE_SCHEMA
    )
    is_readable = F.coalesce(F.forall("document", F.isnotnull), F.lit(False))
    entries = reports.select(
        "source_name",
        is_readable.alias("readable"),
        F.posexplode_outer(F.when(is_readable, F.col("document"))).alias(
            "index", "entry"
        ),
    )
    return entries.select(
        "source_name",
        "readable",
        (F.col("index") + 1).alias("entry_no"),
        "entry.table_name",
        "entry.table_type",
        F.from_json("entry.columns", ENTRY_FIELDS["columns"]).alias("columns"),
        F.col("entry.row_count")
        .try_cast("decimal(38,0)")
        .try_cast("bigint")
        .alias("row_count"),
        F.from_json("entry.sample_data", ENTRY_FIELDS["sample_data"]).alias(
            "sample_data"
        ),
        "entry.error",
    )


def scan_combined_reports(files: DataFrame) -> DataFrame:
    """Parse multi-source report files (``{source: [entry, ...]}``) into the same schema as ``scan_reports``."""
    reports = with_json_document(files, "map<string,string>").select(
        F.explode("document").alias("source", "entries")
    )
    file_path = F.format_string("reports/%s.json", "source").alias("file_path")
    return scan_reports(
        reports.select(file_path, F.col("entries").cast("binary").alias("content"))
    )


def explode_report_columns(entries: DataFrame) -> DataFrame:
    """Return one row per column of each error-free table. A table with no columns yields null column fields."""
    tables = entries.filter(F.isnull("error") & F.isnotnull("table_name"))
    return tables.select(
        "source_name",
        "table_name",
        F.inline_outer("columns").alias("column_name", "data_type"),
    )


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    """Union database, workbook and error entries into one report, adding the fields that each is missing."""
    return union_all([conform_schema(report, ENTRY_FIELDS) for report in reports])


def save_reports(entries: DataFrame, sources: DataFrame, path: str) -> None:
    """Append each source's report to a JSON Lines folder: its entries plus a control record with the entry count."""
    entry_counts = entries.groupBy("source_name").agg(F.count("*").alias("entry_count"))
    control_records = (
        sources.select("source_name")
        .join(entry_counts, "source_name", "left")
        .fillna(0)
    )
    lines = union_all([conform_schema(entries, ENTRY_FIELDS), control_records])
    lines.withColumn("saved_at", F.lit(time.time_ns())).write.mode("append").json(path)


def scan_saved_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read each source's latest complete report from ``save_reports``. ``is_entry`` is false for control records."""
    schema = to_ddl(ENTRY_FIELDS | {"entry_count": "bigint", "saved_at": "bigint"})
    lines = (
        spark.read.schema(schema)
        .json(path)
        .withColumn("is_entry", F.isnull("entry_count"))
    )
    completeness = lines.groupBy("source_name", "saved_at").agg(
        (F.count_if("is_entry") == F.max("entry_count")).alias("ok")
    )
    latest_versions = (
        completeness.filter("ok")
        .groupBy("source_name")
        .agg(F.max("saved_at").alias("saved_at"))
    )
    return lookup(lines, latest_versions, ["source_name", "saved_at"], "semi")

"""Ingestion jobs for the spreadsheets that small sites use instead of a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake.functions.text import base_name
from clinlake.operators import sheets
from clinlake.operators.mapping import map_columns_combined, apply_reviewed_mappings
from clinlake.plans.defaults import default_encoder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import (
    Lake,
    read_by_source,
    write_by_source,
    write_json,
    write_table,
)
from clinlake.sources.mappings import write_mapping
from clinlake.sources.workbooks import read_named_sheets, read_registered_sheets
from clinlake.storage import materialize

WORKBOOK_REPORT = "workbook_report"
_RAW_TABLE = "workbooks"
_RAW_COLUMNS = "workbook_columns"
_SUMMARY_COLUMNS = [
    "source_name",
    "table_name",
    "column_count",
    "row_count",
    "cell_count",
    "error",
]


def ingest_workbooks(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest each registered spreadsheet into the raw zone as a typed table, and report its size or error."""
    return ingest_registered_sheets(
        InputTables(spark, input_dir), Lake(spark, lake_dir)
    ).select(_SUMMARY_COLUMNS)


def ingest_workbooks_with_options(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest spreadsheets using each source's ``workbook_options``, and include their columns in the report.

    If ``header`` is false, row 1 is treated as data and the columns are numbered. If ``infer_schema`` is false, all
    columns are strings. Missing or null options default to true.
    """
    inputs = InputTables(spark, input_dir)
    report = ingest_registered_sheets(
        inputs, Lake(spark, lake_dir), inputs["workbook_options"]
    )
    return report.select(*_SUMMARY_COLUMNS, "columns")


def ingest_registered_sheets(
    inputs: InputTables, lake: Lake, options: DataFrame | None = None
) -> DataFrame:
    """Write a snapshot and column list for each spreadsheet source, and return the saved report.

    The decoded cells are read twice: once to infer the column types, and once to cast the values.
    """
    rows = sheets.with_sample_cells(sheets.with_extents(_read_sheet_rows(inputs)))
    rows = materialize(
        rows if options is None else sheets.apply_header_option(rows, options)
    )
    inferred = sheets.infer_columns(rows)
    columns = sheets.collect_column_lists(
        inferred if options is None else sheets.apply_type_option(inferred, options)
    )
    columns = write_table(columns, lake.raw(_RAW_COLUMNS))
    write_by_source(
        sheets.to_typed_rows(rows, columns), lake.raw(_RAW_TABLE), small_sources=True
    )

    report_fields = {
        "table_name": base_name("file_path"),
        "table_type": F.lit("EXCEL"),
        "columns": F.coalesce("columns", F.array()),
        "sample_data": F.coalesce("sample_data", F.array()),
    }
    report = (
        sheets.compute_sheet_sizes(rows, ["source_name"])
        .join(
            inputs["source_registry"].select("source_name", "file_path"), "source_name"
        )
        .join(columns, "source_name", "left")
        .join(sheets.sample_rows(rows, columns), "source_name", "left")
        .withColumns(
            {
                name: F.when(F.isnull("error"), value)
                for name, value in report_fields.items()
            }
        )
    )
    return write_json(report, lake.metadata(WORKBOOK_REPORT))


def infer_workbook_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer the header and type of every column in the registered spreadsheets, using all cells."""
    return sheets.infer_columns(_read_sheet_rows(InputTables(spark, input_dir))).drop(
        "name"
    )


def conform_workbook_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conform visit registers with different layouts to the pivot schema. Invalid values become null."""
    return sheets.conform_rows(
        materialize(_read_sheet_rows(InputTables(spark, input_dir)))
    )


def map_workbook_columns(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map the headers of all registered spreadsheets to FHIR fields, and save the mapping.

    Manual entries in ``column_mappings`` take precedence. Other headers are treated as evaluation table columns and
    mapped by rule, then by semantic similarity. A missing or corrupt workbook yields no columns.
    """
    inputs = InputTables(spark, input_dir)
    mapping = materialize(_map_headers(inputs, _read_sheet_rows(inputs)))
    write_mapping(mapping, Lake(spark, lake_dir).metadata("workbook_mapping"))
    return mapping


def load_mapped_visits(inputs: InputTables) -> DataFrame:
    """Load the visit registers and conform each to the pivot schema using its own column mapping."""
    rows = materialize(_read_sheet_rows(inputs))
    positions = materialize(sheets.resolve_field_positions(_map_headers(inputs, rows)))
    return materialize(sheets.conform_rows_by_position(rows, positions).drop("row_no"))


def read_workbook_table(lake: Lake, source: str) -> DataFrame:
    """Read an ingested spreadsheet's snapshot as a flat table with its own column names and types."""
    schema_row = (
        lake.spark.read.parquet(lake.raw(_RAW_COLUMNS))
        .filter(F.col("source_name") == source)
        .first()
    )
    if schema_row is None:
        raise LookupError(f"No workbook of {source} has been ingested")
    typed_rows = read_by_source(
        lake.spark, lake.raw(_RAW_TABLE), StructType.fromDDL(sheets.TYPED_ROW), [source]
    )
    return sheets.flatten_typed_rows(typed_rows, schema_row.columns)


def scan_excel(
    spark: SparkSession,
    path: str,
    sheet: str | None = None,
    header: bool = True,
    infer_schema: bool = True,
    first_row: int = 1,
    first_column: int = 1,
) -> DataFrame:
    """Read one sheet of an xlsx file (the first by default). If ``infer_schema`` is false, all columns are strings."""
    file_df = spark.read.format("binaryFile").load(path)
    workbook_df = file_df.withColumns(
        {"source_name": F.col("path"), "sheet_name": F.lit(sheet).cast("string")}
    )
    rows = materialize(
        sheets.extract_table_range(
            read_named_sheets(workbook_df), first_row, first_column, header
        )
    )
    inferred = sheets.infer_columns(rows)
    typed_columns = (
        inferred if infer_schema else inferred.withColumn("data_type", F.lit("string"))
    )
    columns = materialize(sheets.collect_column_lists(typed_columns))
    schema_rows = columns.take(2)
    if len(schema_rows) != 1:
        raise ValueError(
            f"{path} is not one readable workbook with a filled sheet of that name"
        )
    return sheets.flatten_typed_rows(
        sheets.to_typed_rows(rows, columns), schema_rows[0].columns
    )


def _map_headers(inputs: InputTables, rows: DataFrame) -> DataFrame:
    headers = sheets.infer_columns(rows).filter(F.isnotnull("header"))
    columns = headers.withColumns(
        {"column_name": F.trim("header"), "table_name": F.lit("evaluation")}
    )
    mapping = map_columns_combined(materialize(columns), default_encoder(inputs)).drop(
        "table_name"
    )
    table_names = inputs["source_registry"].select(
        "source_name", base_name("file_path").alias("table_name")
    )
    return apply_reviewed_mappings(
        mapping.join(table_names, "source_name"), inputs["column_mappings"]
    ).select(
        "source_name",
        "position",
        "table_name",
        "column_name",
        "method",
        "fhir_resource",
        "fhir_field",
        "code",
    )


def _read_sheet_rows(inputs: InputTables) -> DataFrame:
    return read_registered_sheets(inputs["source_registry"], inputs["lake_files"])

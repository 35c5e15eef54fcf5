"""Convert sheet rows (see ``sources.workbooks``) to typed tables. Row 1 of a sheet is its header."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_iso_date
from clinlake.functions.identifiers import record_key
from clinlake.functions.rules import first_match
from clinlake.functions.values import JSON_OPTIONS, parse_number
from clinlake.operators.bindings import pivot_field
from clinlake.operators.skew import lookup
from clinlake.sources.xlsx import EPOCH
from clinlake.vocabulary import (
    FIELD_ROUTES,
    FOREIGN_KEY_COLUMNS,
    PIVOT_FIELDS,
    SAMPLE_ROWS,
)

# Every workbook has its own schema, so a stored row holds one map of column name to value for each type. That
# lets a single job write the typed snapshots of any number of workbooks.
TYPED_MAPS = {
    "string": "texts",
    "double": "numbers",
    "timestamp": "times",
    "boolean": "flags",
}
TYPED_ROW = (
    "source_name string, row_no int, texts map<string,string>, numbers map<string,double>, "
    "times map<string,timestamp_ntz>, flags map<string,boolean>"
)

# The pivot fields that visit registers can supply, besides the patient id.
REGISTER_FIELDS = (
    "name",
    "birth_date",
    "date",
    "weight",
    "hb",
    "gravida",
    "ward_name",
    "diagnosis",
)

# The Excel serial dates for 0001-01-01 and 9999-12-31.
_EXCEL_SERIAL_RANGE = (-693_593, 2_958_465.99999)


def extract_table_range(
    rows: DataFrame, first_row: int, first_column: int, has_header: bool = True
) -> DataFrame:
    """Crop a sheet to the table at the given offset, renumbering it so that its data starts at row 2, column 1."""
    in_range = F.filter("cells", lambda cell: cell["position"] >= first_column)
    shifted = F.transform(
        in_range,
        lambda cell: cell.withField("position", cell["position"] - first_column + 1),
    )
    renumbered = {
        "row_no": F.col("row_no") - first_row + (1 if has_header else 2),
        "cells": shifted,
    }
    return (
        rows.filter(F.col("row_no") >= first_row)
        .withColumns(renumbered)
        .filter(F.size("cells") > 0)
    )


def apply_header_option(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Increment row numbers for sources whose ``header`` option is false, so that every row is treated as data."""
    headerless = options.filter(~F.col("header")).select(
        "source_name", F.lit(1).alias("shift")
    )
    joined = lookup(rows, headerless, ["source_name"]).withColumn(
        "shift", F.when(F.size("cells") > 0, F.col("shift"))
    )
    return joined.withColumn(
        "row_no", F.col("row_no") + F.coalesce("shift", F.lit(0))
    ).drop("shift")


def apply_type_option(columns: DataFrame, options: DataFrame) -> DataFrame:
    """Override all inferred column types with string for sources whose ``infer_schema`` option is false."""
    type_overrides = options.filter(~F.col("infer_schema")).select(
        "source_name", F.lit("string").alias("fixed_type")
    )
    joined = lookup(columns, type_overrides, ["source_name"])
    return joined.withColumn("data_type", F.coalesce("fixed_type", "data_type")).drop(
        "fixed_type"
    )


def with_extents(rows: DataFrame) -> DataFrame:
    """Add each row's cell count and last position, so that ``compute_sheet_sizes`` need not rescan stored cells."""
    return rows.withColumns(
        {"n_cells": F.size("cells"), "last_position": F.array_max("cells.position")}
    )


def with_sample_cells(rows: DataFrame) -> DataFrame:
    """Copy the cells of a sheet's first rows to ``sample_cells``, so that ``sample_rows`` need not scan ``cells``."""
    return rows.withColumn(
        "sample_cells", F.when(F.col("place") <= SAMPLE_ROWS, F.col("cells"))
    )


def compute_sheet_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each sheet's last populated column and data row and cell counts. All are null if ``error`` is set."""
    is_data = F.col("row_no") > 1
    sizes = {
        "column_count": F.coalesce(F.max("last_position"), F.lit(0)),
        "row_count": F.count_if(is_data),
        "cell_count": F.sum(F.when(is_data, F.col("n_cells")).otherwise(0)),
    }
    sheets = rows.groupBy(*keys, "error").agg(
        *(size.alias(name) for name, size in sizes.items())
    )
    return sheets.select(
        *keys,
        *(F.when(F.isnull("error"), F.col(name)).alias(name) for name in sizes),
        "error",
    )


def infer_columns(rows: DataFrame) -> DataFrame:
    """Infer the ``header``, ``data_type``, ``filled`` count and a unique ``name`` per source and column ``position``.

    A column takes the type shared by all its values, or string if they differ. A missing or duplicate header gets
    its position appended, as in ``weight#7``.
    """
    cell_type = F.when(F.col("row_no") > 1, F.col("kind"))
    column_stats = (
        rows.select("source_name", "row_no", F.inline("cells"))
        .groupBy("source_name", "position")
        .agg(
            F.get(F.collect_set(F.when(F.col("row_no") == 1, F.col("text"))), 0).alias(
                "header"
            ),
            F.collect_set(cell_type).alias("kinds"),
            F.count(cell_type).alias("filled"),
        )
    )
    # Fill gaps by generating the empty columns before each populated one. A sheet has at most 16,384 columns.
    previous = F.lag("position", default=0).over(
        Window.partitionBy("source_name").orderBy("position")
    )
    exploded = column_stats.withColumn(
        "gap", F.sequence(previous + 1, "position")
    ).withColumn("at", F.explode("gap"))
    is_populated = F.col("at") == F.col("position")
    columns = exploded.select(
        "source_name",
        F.col("at").alias("position"),
        F.when(is_populated, F.col("header")).alias("header"),
        F.when(is_populated & (F.size("kinds") == 1), F.get("kinds", 0))
        .otherwise("string")
        .alias("data_type"),
        F.when(is_populated, F.col("filled")).otherwise(0).alias("filled"),
    )
    first_position = F.min("position").over(
        Window.partitionBy("source_name", F.lower("header"))
    )
    is_valid_name = (
        (F.col("position") == first_position)
        & (F.trim("header") != "")
        & ~F.col("header").rlike(r"#[0-9]+\z")
    )
    fallback_name = F.format_string(
        "%s#%d", F.coalesce("header", F.lit("column")), "position"
    )
    return columns.withColumn(
        "name", F.when(is_valid_name, F.col("header")).otherwise(fallback_name)
    )


def collect_column_lists(columns: DataFrame) -> DataFrame:
    """Aggregate the result of ``infer_columns`` into one ordered list of ``(name, type)`` per source."""
    column = F.struct(
        "position", F.struct("name", F.col("data_type").alias("type")).alias("column")
    )
    return columns.groupBy("source_name").agg(
        F.sort_array(F.collect_list(column))["column"].alias("columns")
    )


def to_typed_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Convert data rows to ``TYPED_ROW``, casting each value to its column's type from ``collect_column_lists``."""

    def get_column(cell: Column) -> Column:
        return F.element_at("columns", cell["position"])

    def build_map(data_type: str) -> Column:
        cells = F.filter("cells", lambda cell: get_column(cell)["type"] == data_type)
        return F.map_from_entries(
            F.transform(
                cells,
                lambda cell: F.struct(
                    get_column(cell)["name"], _cast_to_inferred_type(cell, data_type)
                ),
            )
        )

    joined = lookup(_data_rows(rows), columns, ["source_name"], "inner")
    return joined.select(
        "source_name",
        "row_no",
        *(build_map(dtype).alias(name) for dtype, name in TYPED_MAPS.items()),
    )


def flatten_typed_rows(typed_rows: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Flatten the typed rows of one source into a table with the given ``columns``."""
    return typed_rows.select(
        [F.col(TYPED_MAPS[data_type])[name].alias(name) for name, data_type in columns]
    )


def sample_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Collect each source's first data rows into ``sample_data``, as JSON objects of their typed values."""
    sampled = rows.select(
        "source_name", "row_no", F.col("sample_cells").alias("cells")
    ).filter(F.isnotnull("cells"))
    json_members = (
        F.nullif(
            F.regexp_extract(F.to_json(name, JSON_OPTIONS), r"(?s)^\{(.*)\}\z", 1),
            F.lit(""),
        )
        for name in TYPED_MAPS.values()
    )
    sample = F.struct(
        "row_no", F.format_string("{%s}", F.concat_ws(",", *json_members)).alias("json")
    )
    first_rows = F.slice(F.sort_array(F.collect_list(sample))["json"], 1, SAMPLE_ROWS)
    return (
        to_typed_rows(sampled, columns)
        .groupBy("source_name")
        .agg(first_rows.alias("sample_data"))
    )


def conform_rows(rows: DataFrame, fields: Sequence[str] = REGISTER_FIELDS) -> DataFrame:
    """Conform the data rows of sheets that have a ``patient_id`` column to the pivot's field names and types.

    Each field is read from the leftmost column whose header matches its name, ignoring case and surrounding spaces.
    """

    def find_position(field: str) -> Column:
        return first_match(
            "cells", lambda cell: F.lower(F.trim(cell["text"])) == field
        )["position"].alias(field)

    headers = rows.filter(F.col("row_no") == 1)
    return conform_rows_by_position(
        rows,
        headers.select("source_name", *map(find_position, ["patient_id", *fields])),
    )


def resolve_field_positions(mapping: DataFrame) -> DataFrame:
    """Resolve the ``position`` of each pivot field's mapped column per source, for ``conform_rows_by_position``.

    A column with the field's standard name takes precedence, then the leftmost. A register is a single table, so any
    column that the manually reviewed mapping marks as the patient's id can also be its key.
    """
    is_reviewed_key = F.expr(
        "method = 'reviewed' AND fhir_resource = 'Patient' AND fhir_field = 'id'"
    )
    field = F.coalesce(pivot_field(), F.when(is_reviewed_key, "patient_id"))
    name = F.col("column_name")
    standard_names = {"patient_id": FOREIGN_KEY_COLUMNS} | {
        route.field: route.columns for route in FIELD_ROUTES
    }

    def find_position(target_field: str) -> Column:
        sort_key = F.struct(
            *(name != standard_name for standard_name in standard_names[target_field]),
            "position",
        )
        return F.min(F.when(F.col("field") == target_field, sort_key))[
            "position"
        ].alias(target_field)

    return (
        mapping.withColumn("field", field)
        .groupBy("source_name")
        .agg(*map(find_position, standard_names))
    )


def conform_rows_by_position(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Conform rows like ``conform_rows``, using per-source column ``positions`` for ``patient_id`` and each field."""

    def get_cell(field: str) -> Column:
        return F.get(
            "cells", F.array_position("cells.position", F.col(field)).cast("int") - 1
        ).alias(field)

    fields = positions.drop("source_name", "patient_id").columns
    selected_fields = ["patient_id", *fields]
    positions_with_key = positions.filter(F.isnotnull("patient_id"))
    joined = lookup(_data_rows(rows), positions_with_key, ["source_name"], "inner")
    cells = joined.select("source_name", "row_no", *map(get_cell, selected_fields))

    numeric_id = _cell_number(F.col("patient_id"), "double")
    integer_id = F.when(
        numeric_id == F.rint(numeric_id),
        numeric_id.try_cast("decimal(38,0)").cast("string"),
    )
    return cells.select(
        "source_name",
        "row_no",
        record_key("source_name", F.coalesce("patient_id.text", integer_id)).alias(
            "patient_id"
        ),
        *(
            _cast_to_pivot_type(F.col(field), PIVOT_FIELDS[field]).alias(field)
            for field in fields
        ),
    )


def _data_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("row_no") > 1).select("source_name", "row_no", "cells")


def _cell_number(cell: Column, cell_type: str) -> Column:
    return F.when(cell["kind"] == cell_type, cell["number"])


def _cell_timestamp(cell: Column) -> Column:
    """Convert a date cell to a timestamp, rounded to the nearest second."""
    days = _cell_number(cell, "timestamp")
    seconds = F.floor(F.when(days.between(*_EXCEL_SERIAL_RANGE), days) * 86_400 + 0.5)
    return F.lit(EPOCH.isoformat()).cast("timestamp_ntz") + seconds * F.expr(
        "INTERVAL 1 SECOND"
    )


def _cast_to_inferred_type(cell: Column, data_type: str) -> Column:
    """Cast a cell to its column's inferred type. Values in mixed-type columns are formatted as strings."""
    if data_type == "timestamp":
        return _cell_timestamp(cell)
    if data_type == "boolean":
        return _cell_number(cell, "boolean") != 0
    number = cell["number"]
    if data_type == "double":
        return number
    integer = F.when(number == F.rint(number), number.try_cast("bigint"))
    fallbacks = (
        _cell_timestamp(cell),
        _cast_to_inferred_type(cell, "boolean"),
        integer,
        number,
    )
    return F.coalesce(cell["text"], *(value.cast("string") for value in fallbacks))


def _cast_to_pivot_type(cell: Column, data_type: str) -> Column:
    """Convert a cell to the given pivot data type."""
    if data_type == "string":
        return cell["text"]
    if data_type == "timestamp_ntz":
        return F.coalesce(
            _cell_timestamp(cell), parse_iso_date(cell["text"]).cast(data_type)
        )
    return F.coalesce(
        _cell_number(cell, "double"), parse_number(cell["text"])
    ).try_cast(data_type)

"""Read and write column mappings as JSON, nested by source, table and column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.sources.files import with_json_document

MAPPING_COLUMNS = (
    "source_name",
    "table_name",
    "column_name",
    "fhir_resource",
    "fhir_field",
    "code",
)

_MAPPING_FILE_SCHEMA = "map<string,map<string,map<string,struct<fhir_resource:string,fhir_field:string,code:string>>>>"


def scan_mappings(files: DataFrame) -> DataFrame:
    """Flatten mapping files to one row per column, preserving the other columns of ``files``.

    An empty table, source or mapping yields one row with nulls for the nested levels. A file with a non-object value
    at any mapping level yields one such row with ``readable`` set to false.
    """
    documents = with_json_document(files, _MAPPING_FILE_SCHEMA)
    is_readable = _is_nested_object(F.col("document"), depth=3)
    rows = documents.withColumns(
        {"readable": is_readable, "document": F.when(is_readable, F.col("document"))}
    )
    for level in ("source_name", "table_name", "column_name"):
        other_columns = [name for name in rows.columns if name != "document"]
        rows = rows.select(
            *other_columns,
            F.inline_outer(_get_object_entries(F.col("document"))).alias(
                level, "document"
            ),
        )
    passthrough_columns = [name for name in files.columns if name != "content"]
    return rows.select(
        *passthrough_columns,
        "source_name",
        "table_name",
        "column_name",
        "document.*",
        "readable",
    )


def write_mapping(mapping: DataFrame, path: str) -> None:
    """Overwrite a mapping as JSON Lines, with one ``{source: {table: {column: target}}}`` line per table.

    Columns with a null ``fhir_field`` are omitted, but their table is still written.
    """
    target = F.struct("fhir_resource", "fhir_field", "code")
    entry = F.when(
        F.isnotnull("fhir_field"),
        F.struct(F.col("column_name").alias("key"), target.alias("value")),
    )
    tables = mapping.groupBy("source_name", "table_name").agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    columns = F.map_from_entries(_deduplicate_entries(F.col("entries")))
    lines = tables.select(
        F.to_json(F.create_map("source_name", F.create_map("table_name", columns)))
    )
    lines.write.mode("overwrite").text(path)


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read ``write_mapping`` output or a handwritten ``.json`` file. Raise ``ValueError`` if any part is malformed."""
    documents = spark.read.text(path, wholetext=path.endswith(".json"))
    mapping = scan_mappings(
        documents.select(F.col("value").cast("binary").alias("content"))
    )
    if not mapping.filter(~F.col("readable")).isEmpty():
        raise ValueError(f"{path} is not a column mapping")
    return mapping.drop("readable")


def _is_nested_object(value: Column, depth: int) -> Column:
    if depth == 0:
        return value.isNotNull()
    return value.isNotNull() & F.forall(
        F.map_values(value), lambda child: _is_nested_object(child, depth - 1)
    )


def _get_object_entries(json_object: Column) -> Column:
    return _deduplicate_entries(F.map_entries(json_object))


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate entries by key, keeping the last occurrence as most JSON parsers do."""
    keys = entries["key"]
    deduplicated = F.filter(
        entries,
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == F.size(keys) - index,
    )
    return F.when(
        F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
    ).otherwise(entries)

"""Jobs that map source database columns to FHIR fields, and FHIR fields to pivot fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.operators import bindings, mapping
from clinlake.operators.catalog import (
    TABLE_KEY,
    filter_source_schema,
    select_source_tables,
)
from clinlake.operators.classifier import training_label, with_split
from clinlake.plans.defaults import default_encoder
from clinlake.sources.files import filter_by_folder
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake
from clinlake.sources.mappings import MAPPING_COLUMNS, scan_mappings, write_mapping
from clinlake.sources.reports import explode_report_columns, scan_reports
from clinlake.storage import materialize

_COLUMN = [*TABLE_KEY, "ordinal_position", "column_name"]
_TARGET = ["fhir_resource", "fhir_field", "code"]


def map_columns_by_rules(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map catalog columns to FHIR resources and fields using name-based rules, and save the mapping."""
    mapped = mapping.map_columns_by_rules(
        _read_catalog_columns(InputTables(spark, input_dir))
    )
    write_mapping(mapped, Lake(spark, lake_dir).metadata("rule_mapping"))
    return mapped.filter(F.isnotnull("fhir_field")).select(*_COLUMN, *_TARGET)


def match_columns_to_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each catalog column name to the most semantically similar FHIR field above the score threshold."""
    inputs = InputTables(spark, input_dir)
    matched = mapping.match_columns_to_fields(
        _read_catalog_columns(inputs), default_encoder(inputs)
    )
    return matched.filter(F.isnotnull("fhir_field")).select(
        *_COLUMN, "fhir_field", "score"
    )


def assign_observation_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign an observation code to each measurement or test column based on its name and data type."""
    coded = mapping.assign_observation_codes(
        _read_catalog_columns(InputTables(spark, input_dir))
    )
    return coded.select(*_COLUMN, "fhir_field", "matched_key", "code")


def generate_fhir_mapping(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map discovery report columns by semantic similarity, validate by type and name, and save the mapping."""
    inputs = InputTables(spark, input_dir)
    columns = materialize(explode_report_columns(scan_reports(inputs["lake_files"])))
    matched = mapping.match_columns_to_fields(columns, default_encoder(inputs))
    mapped = mapping.validate_semantic_matches(matched).select(*MAPPING_COLUMNS)
    write_mapping(mapped, Lake(spark, lake_dir).metadata("semantic_mapping"))
    return mapped.filter(F.isnotnull("fhir_field")).distinct()


def map_columns_combined(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Map the selected tables' columns by rule, falling back to semantic similarity; keep unmapped columns."""
    inputs = InputTables(spark, input_dir)
    encoder = default_encoder(inputs)
    selected = select_source_tables(*inputs.catalogs(), encoder)
    mapped = mapping.map_columns_combined(
        materialize(_read_catalog_columns(inputs).join(selected, TABLE_KEY, "semi")),
        encoder,
    )
    write_mapping(mapped, Lake(spark, lake_dir).metadata("mapping"))
    return mapped.select(*_COLUMN, "method", *_TARGET)


def load_fhir_mappings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the nested, manually curated mapping files; a corrupt file yields one row flagged as unreadable."""
    return scan_mappings(
        filter_by_folder(
            InputTables(spark, input_dir)["lake_files"], "mappings"
        ).select("file_path", "content")
    )


def learn_column_mapper(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a classifier on the curated mappings and predict a FHIR field for every source column.

    About 20% of the labelled tables, selected by table name length, are held out to measure accuracy.
    """
    path_matches_source = F.col("file_path") == F.format_string(
        "mappings/%s.json", "source_name"
    )
    curated_mappings = materialize(
        load_fhir_mappings(spark, input_dir).filter(path_matches_source)
    )
    labelled = mapping.label_columns(
        _read_catalog_columns(InputTables(spark, input_dir)), curated_mappings
    )
    split = with_split(labelled, held_out=F.length("table_name") % 5 == 0)
    predictions = mapping.predict_fields(split, training_label())
    return predictions.select(
        *TABLE_KEY, "ordinal_position", "split", "label", "predicted", "confidence"
    )


def resolve_patient_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve the patient join key for each table."""
    inputs = InputTables(spark, input_dir)
    return bindings.resolve_patient_keys(
        inputs["catalog_tables"], inputs["catalog_columns"]
    )


def pivot_field_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the candidate table and columns per source and pivot field, including fields with no candidate."""
    inputs = InputTables(spark, input_dir)
    return bindings.pivot_field_sources(
        inputs["catalog_tables"], inputs["catalog_columns"]
    )


def _read_catalog_columns(inputs: InputTables) -> DataFrame:
    return filter_source_schema(inputs["catalog_columns"])

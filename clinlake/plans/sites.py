"""Jobs that integrate hospitals with site-specific schemas, using a manually curated column mapping per site."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import pivot, sites
from clinlake.operators.catalog import TABLE_KEY
from clinlake.operators.skew import union_all
from clinlake.plans.defaults import default_coder
from clinlake.plans.workbooks import load_mapped_visits
from clinlake.sources.code_lists import read_code_list
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import Lake, read_by_source, write_by_source, write_table
from clinlake.sources.mappings import read_mapping


def route_mapped_columns(
    spark: SparkSession, input_dir: str, mapping_path: str | None = None
) -> DataFrame:
    """Resolve the patient key of each site table and the target pivot field of each remaining column.

    Throughout this module, ``mapping_path`` is a saved JSON mapping that overrides the ``column_mappings`` input.
    """
    routes = _load_routes(InputTables(spark, input_dir), mapping_path)
    return routes.select(*TABLE_KEY, "ordinal_position", "column_name", "pivot_field")


def conform_mapped_rows(
    spark: SparkSession, input_dir: str, mapping_path: str | None = None
) -> DataFrame:
    """Conform site tables that have a patient key to the pivot schema; invalid values become null."""
    inputs = InputTables(spark, input_dir)
    return sites.conform_rows(inputs["site_rows"], _load_routes(inputs, mapping_path))


def transform_mapped_resources(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    mapping_path: str | None = None,
) -> DataFrame:
    """Write site rows as FHIR resources partitioned by source and resource type, including non-pivot fields."""
    inputs = InputTables(spark, input_dir)
    path = Lake(spark, lake_dir).processed("site_resources")
    resources = sites.build_mapped_resources(
        inputs["site_rows"], _load_routes(inputs, mapping_path)
    )
    write_by_source(
        resources, path, count_in=inputs["site_rows"], then_by=["fhir_resource"]
    )
    return read_by_source(spark, path, resources.schema)


def build_mapped_pivot(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    mapping_path: str | None = None,
    code_list_path: str | None = None,
    merge_null_keys: bool = False,
) -> DataFrame:
    """Build the 19-field pivot from all sites, coding diagnoses and deduplicating patients.

    The job fails if the mapping or the code list can't be loaded. Mapped tables that are missing or have no patient
    key are skipped. With ``merge_null_keys``, deduplication uses null-safe equality on name and birth date.
    """
    inputs = InputTables(spark, input_dir)
    coder = default_coder(
        inputs, read_code_list(spark, code_list_path) if code_list_path else None
    )
    parts = sites.build_site_parts(
        inputs["site_rows"], _load_routes(inputs, mapping_path)
    )
    pivot_df = pivot.build_pivot(parts, coder, merge_null_keys=merge_null_keys)
    return write_table(pivot_df, Lake(spark, lake_dir).pivot())


def build_network_pivot(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build a single pivot from all source types: standard extracts, sites with custom schemas, and spreadsheets.

    Patients are deduplicated across sources.
    """
    inputs = InputTables(spark, input_dir)
    part_lists = pivot.build_pivot_parts(inputs.clinical()), sites.build_site_parts(
        inputs["site_rows"], _load_routes(inputs, None)
    )
    parts = [
        union_all([part for part in group if part is not None])
        for group in itertools.zip_longest(*part_lists)
    ]
    pivot_df = pivot.build_pivot(
        pivot.add_visit_registers(parts, load_mapped_visits(inputs)),
        default_coder(inputs),
    )
    return write_table(pivot_df, Lake(spark, lake_dir).pivot())


def _load_routes(inputs: InputTables, mapping_path: str | None) -> DataFrame:
    mapping = (
        read_mapping(inputs.spark, mapping_path)
        if mapping_path
        else inputs["column_mappings"]
    )
    return sites.route_columns(inputs["site_columns"], mapping)

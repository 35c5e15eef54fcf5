"""Jobs that build and audit the pivot, the canonical patient table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinlake.operators import pivot
from clinlake.operators.bindings import get_contributing_tables
from clinlake.plans.defaults import default_coder
from clinlake.plans.workbooks import load_mapped_visits
from clinlake.sources.code_lists import read_code_list
from clinlake.sources.inputs import CLINICAL_TABLES, InputTables
from clinlake.sources.lake import Lake, write_table
from clinlake.sources.mappings import read_mapping
from clinlake.sources.snapshots import scan_zone_tables


def build_patient_pivot(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    mapping_path: str | None = None,
    code_list_path: str | None = None,
    from_raw_zone: bool = False,
    merge_null_keys: bool = False,
) -> DataFrame:
    """Build the 19-field pivot from the raw tables, coding diagnoses and deduplicating patients.

    ``mapping_path`` is a saved column mapping (default: the name-based rules) and ``code_list_path`` is a CSV file
    (default: the ``code_list`` input). The job fails if either can't be loaded. Raw tables are read from the input
    directory or, with ``from_raw_zone``, from the lake; tables that are unreadable or have no patient key are
    skipped. With ``merge_null_keys``, deduplication uses null-safe equality on name and birth date.
    """
    inputs = InputTables(spark, input_dir)
    lake = Lake(spark, lake_dir)
    parts = _load_pivot_parts(inputs, lake, mapping_path, from_raw_zone)
    coder = default_coder(
        inputs, read_code_list(spark, code_list_path) if code_list_path else None
    )
    return write_table(
        pivot.build_pivot(parts, coder, merge_null_keys=merge_null_keys), lake.pivot()
    )


def build_patient_pivot_outer(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    mapping_path: str | None = None,
    from_raw_zone: bool = False,
) -> DataFrame:
    """Build the 17-field full outer join pivot, keeping patients from any table and coalescing shared fields."""
    inputs = InputTables(spark, input_dir)
    lake = Lake(spark, lake_dir)
    parts = _load_pivot_parts(
        inputs, lake, mapping_path, from_raw_zone, merge_fields=True
    )
    return write_table(pivot.build_outer_pivot(parts), lake.pivot("all_patients"))


def build_pivot_with_workbooks(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Build the 19-field pivot from databases and visit registers, deduplicating patients across both.

    Each register has its own column mapping (see ``map_workbook_columns``), so headers can vary between registers.
    """
    inputs = InputTables(spark, input_dir)
    parts = pivot.add_visit_registers(
        pivot.build_pivot_parts(inputs.clinical()), load_mapped_visits(inputs)
    )
    return write_table(
        pivot.build_pivot(parts, default_coder(inputs)), Lake(spark, lake_dir).pivot()
    )


def pivot_fanout_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the pivot's join fan-out and the number of dropped evaluations per hospital."""
    return pivot.audit_fanout(
        pivot.build_pivot_parts(InputTables(spark, input_dir).clinical())
    )


def pivot_field_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the completeness of each pivot field per hospital to identify mapping gaps."""
    inputs = InputTables(spark, input_dir)
    return pivot.compute_field_completeness(
        pivot.build_pivot_parts(inputs.clinical()), default_coder(inputs)
    )


def _load_pivot_parts(
    inputs: InputTables,
    lake: Lake,
    mapping_path: str | None,
    from_raw_zone: bool,
    merge_fields: bool = False,
) -> list[DataFrame]:
    mapping = read_mapping(inputs.spark, mapping_path) if mapping_path else None
    table_names = (
        CLINICAL_TABLES if mapping is None else get_contributing_tables(mapping)
    )
    resolve_path = lake.raw if from_raw_zone else inputs.path
    tables = scan_zone_tables(
        inputs.spark, {name: resolve_path(name) for name in table_names}
    )
    return pivot.build_pivot_parts(tables, mapping, merge_fields)

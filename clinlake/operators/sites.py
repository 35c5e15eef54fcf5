"""Apply per-source mappings to raw tables whose names, columns and types differ between sources.

``columns`` lists the columns of all tables, like the ``site_columns`` input. ``rows`` holds the rows of all tables as
arrays of string ``cells``, like ``site_rows``. The column mapping is itself a table that is joined to the rows, so one
scan and one plan handle any number of schemas, and no table or column name is ever collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.dates import parse_iso_timestamp
from clinlake.functions.identifiers import record_key
from clinlake.functions.rules import first_match
from clinlake.functions.values import lenient_cast
from clinlake.operators.bindings import is_foreign_key, pivot_field
from clinlake.operators.catalog import TABLE_KEY
from clinlake.operators.identity import IDENTITY_KEY
from clinlake.operators.skew import lookup
from clinlake.storage import materialize
from clinlake.vocabulary import PIVOT_FIELDS

ROUTED_FIELDS = [field for field in PIVOT_FIELDS if field != "diagnosis_code"]

# A table has one key column and one diagnosis column. Any other field may come from several columns.
_SINGLE_COLUMN_FIELDS = ("patient_id", "diagnosis")


def route_columns(columns: DataFrame, mapping: DataFrame) -> DataFrame:
    """Annotate each column with its FHIR target and the ``pivot_field`` it supplies, or null where unmapped.

    A table's key is its leftmost foreign key to a patient or, in a patient table that has none, its own id.
    """
    targets = mapping.withColumnRenamed("column_name", "_name")
    mapped = columns.withColumn("_name", F.lower("column_name")).join(
        targets, [*TABLE_KEY, "_name"], "left"
    )
    field = F.col("pivot_field")
    rank = F.row_number().over(
        Window.partitionBy(*TABLE_KEY, field).orderBy(
            ~is_foreign_key(), "ordinal_position"
        )
    )
    resolved_field = F.when(~field.isin(*_SINGLE_COLUMN_FIELDS) | (rank == 1), field)
    return (
        mapped.withColumn("pivot_field", pivot_field())
        .withColumn("pivot_field", resolved_field)
        .drop("_name")
    )


def conform_rows(
    rows: DataFrame, routes: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Conform the rows of tables that have a key to the pivot's field names and types. Invalid values become null.

    Each field takes the leftmost cell that casts successfully, using ``create_date`` only as a last resort.
    ``passthrough_cols`` names table-level columns of ``routes`` to add to each of the table's rows.
    """
    sort_key = F.struct(F.lower("column_name") == "create_date", "ordinal_position")

    def collect_positions(field: str) -> Column:
        candidates = F.collect_list(F.when(F.col("pivot_field") == field, sort_key))
        return F.sort_array(candidates)["ordinal_position"].alias(field)

    def extract_value(field: str) -> Column:
        converted = F.transform(
            field, lambda position: _cast_cell(_cell_at(position), PIVOT_FIELDS[field])
        )
        first_valid = F.when(F.size(field) > 0, first_match(converted, F.isnotnull))
        return (
            record_key("source_name", first_valid)
            if field == "patient_id"
            else first_valid
        ).alias(field)

    layouts = (
        routes.groupBy(*TABLE_KEY, *passthrough_cols)
        .agg(*map(collect_positions, ROUTED_FIELDS))
        .filter(F.size("patient_id") > 0)
    )
    joined = lookup(rows, materialize(layouts), TABLE_KEY, "inner", repeats=True)
    return joined.select(
        "row_id", *TABLE_KEY, *map(extract_value, ROUTED_FIELDS), *passthrough_cols
    )


def build_mapped_resources(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Explode each distinct row that has a patient key into one row per FHIR resource its non-null cells map to.

    ``elements`` lists those cells unchanged and in column order, each with its FHIR field and code.
    """
    is_element = F.col("fhir_field") != "id"
    is_key = F.col("pivot_field") == "patient_id"
    target_struct = F.struct("ordinal_position", "fhir_resource", "fhir_field", "code")
    layouts = routes.groupBy(TABLE_KEY).agg(
        F.min(F.when(is_key, F.col("ordinal_position"))).alias("key"),
        F.sort_array(F.collect_list(F.when(is_element, target_struct))).alias(
            "targets"
        ),
    )

    def build_element(target: Column) -> Column:
        value = _cell_at(target["ordinal_position"]).alias("value")
        return F.struct(
            target["fhir_field"].alias("fhir_field"),
            target["code"].alias("code"),
            value,
        )

    populated_targets = F.filter(
        "targets", lambda target: _cell_at(target["ordinal_position"]).isNotNull()
    )
    elements = F.transform(
        F.filter(
            "targets", lambda target: target["fhir_resource"] == F.col("fhir_resource")
        ),
        build_element,
    )
    subject = F.concat(
        F.lit("Patient/"), record_key("source_name", _cell_at(F.col("key")))
    )
    return (
        lookup(
            rows.distinct(),
            materialize(layouts.filter(F.isnotnull("key"))),
            TABLE_KEY,
            "inner",
            count_in=rows,
        )
        .withColumns({"subject": subject, "targets": populated_targets})
        .filter(F.isnotnull("subject"))
        .withColumn(
            "fhir_resource", F.explode(F.array_distinct("targets.fhir_resource"))
        )
        .select(
            "row_id", "fhir_resource", *TABLE_KEY, "subject", elements.alias("elements")
        )
    )


def build_site_parts(rows: DataFrame, routes: DataFrame) -> list[DataFrame]:
    """Build the pivot parts (see ``operators.pivot``): every source's patients, then its n-th contributing table.

    There are fewer parts than pivot fields regardless of the number of tables, and the rows are converted only once.
    """
    pivot_routes = materialize(_select_pivot_routes(routes))
    fields_by_part = defaultdict(list, {0: []})
    for part, field in (
        pivot_routes.filter("pivot_field != 'patient_id'")
        .select("part", "pivot_field")
        .distinct()
        .collect()
    ):
        fields_by_part[part].append(field)
    conformed = (
        conform_rows(rows, pivot_routes, "part")
        .filter(F.isnotnull("patient_id"))
        .drop("row_id", "table_name")
    )
    materialized = materialize(conformed, partition_by="part")
    return [
        materialized.filter(F.col("part") == part).select(
            "source_name", "patient_id", *sorted(fields_by_part[part])
        )
        for part in sorted(fields_by_part)
    ]


def _select_pivot_routes(routes: DataFrame) -> DataFrame:
    """Select the routes that the pivot uses and assign each table its ``part`` index.

    A source's patient table (the anchor) is its first table by name that is keyed by its own id and has a name or a
    birth date. Each field comes from the anchor if available, otherwise from the first table with a foreign key that
    supplies it. Sources without a patient table are dropped.
    """
    field = F.col("pivot_field")
    source_window = Window.partitionBy("source_name")
    table_window = Window.partitionBy(TABLE_KEY)
    is_key = field == "patient_id"
    is_anchor = F.col("table_name") == F.col("anchor")
    is_patient_table = ~F.col("is_child") & F.col("names_patients")
    sort_key = F.struct(~is_anchor, "table_name")
    return (
        routes.filter(field.isNotNull())
        .withColumn(
            "is_child", F.max(F.when(is_key, is_foreign_key())).over(table_window)
        )
        .withColumn(
            "names_patients", F.bool_or(field.isin(IDENTITY_KEY)).over(table_window)
        )
        .withColumn(
            "anchor",
            F.min(F.when(is_patient_table, F.col("table_name"))).over(source_window),
        )
        .filter(F.isnotnull("anchor") & (is_anchor | F.col("is_child")))
        .withColumn(
            "place",
            F.dense_rank().over(
                Window.partitionBy("source_name", field).orderBy(sort_key)
            ),
        )
        .filter(is_key | (F.col("place") == 1))
        .withColumn("supplies", F.bool_or(is_anchor | ~is_key).over(table_window))
        .filter("supplies")
        .withColumn("part", F.dense_rank().over(source_window.orderBy(sort_key)) - 1)
    )


def _cell_at(position: Column) -> Column:
    return F.get("cells", position - 1)


def _cast_cell(cell: Column, data_type: str) -> Column:
    return (
        parse_iso_timestamp(F.trim(cell))
        if data_type == "timestamp_ntz"
        else lenient_cast(cell, "string", data_type)
    )

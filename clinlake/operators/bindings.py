"""Resolve patient join keys and the source tables and columns for each pivot field."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinlake.functions.rules import nested_literal, case_when, first_match
from clinlake.operators.catalog import TABLE_KEY, candidate_tables, filter_source_schema
from clinlake.operators.identity import IDENTITY_KEY
from clinlake.operators.mapping import map_columns_by_rules
from clinlake.operators.skew import lookup
from clinlake.storage import materialize
from clinlake.vocabulary import (
    FIELD_ROUTES,
    FOREIGN_KEY_COLUMNS,
    PIVOT_RESOURCES,
    FieldRoute,
)

# Wildcard ``source_name`` for default mapping rows, which apply to every source without its own mapping.
ALL_SOURCES = "*"

# Precedence when several tables map to a field: the patient table, then these table types, then the rest by name.
TABLE_PRECEDENCE = ("inpatient", "hospitalization", "evaluation", "appointment")

# Precomputed result of the name-based rules for the clinical input tables: table -> source column -> pivot field.
_STANDARD_COLUMNS = {
    "clinic_patient": {"id": "patient_id", "name": "name", "birth_date": "birth_date"},
    "inpatient_stay": {
        "patient_id": "patient_id",
        "admission_date": "admission_date",
        "department_id": "ward_name",
    },
    "patient_evaluation": {
        **{
            column: column
            for column in ("patient_id", "date", "weight", "height", "bmi", "hb")
        },
        "create_date": "date",
        "department_id": "ward_name",
        "info_diagnosis": "diagnosis",
    },
    "clinic_appointment": {
        **{column: column for column in ("patient_id", "appointment_date")},
        "department_id": "ward_name",
    },
    "perinatal_record": {
        **{
            column: column
            for column in (
                "patient_id",
                "birth_weight",
                "birth_height",
                "abortions",
                "stillbirths",
            )
        },
        "gravida_number": "gravida",
        "hiv": "hiv",
    },
}

_ROUTES_SCHEMA = (
    "array<struct<field:string,fhir_field:string,columns:array<string>,code:string,"
    "table_words:array<string>,by_name:boolean>>"
)


@dataclass(frozen=True)
class Binding:
    """Column mapping from a raw table to one pivot part. Part 0 holds the patients, and earlier parts take precedence.

    ``columns`` holds ``(lowercase column, pivot field)`` pairs, including ``patient_id``. If mappings vary by source,
    ``by_source`` lists each source's pairs in ``uses``, and unlisted sources fall back to ``default``.
    """

    table: str
    part: int
    columns: frozenset[tuple[str, str]]
    by_source: DataFrame | None = None
    default: frozenset[tuple[str, str]] = frozenset()


def is_foreign_key() -> Column:
    """Whether a column is a patient foreign key. Ids such as ``partner_id`` may reference anyone and are excluded."""
    return F.lower("column_name").isin(*FOREIGN_KEY_COLUMNS)


def is_patient_primary_key() -> Column:
    """Whether a column is the primary key of a patient table."""
    return (F.lower("column_name") == "id") & F.lower("table_name").contains("patient")


def pivot_field() -> Column:
    """Return the candidate pivot field for a mapped column. Routes that match by column name are tried first."""
    fhir_field = F.col("fhir_field")

    def matches_route(route: Column) -> Column:
        same_target = (route["fhir_field"] == fhir_field) & (
            route["code"].isNull() | (route["code"] == F.col("code"))
        )
        # The encounter type of a start date can only be inferred from the table name.
        table_matches = (fhir_field != "period.start") | _matches_table_name(route)
        return (
            same_target
            & table_matches
            & (~route["by_name"] | _matches_column_name(route))
        )

    routes = _routes_literal(sorted(FIELD_ROUTES, key=lambda route: not route.by_name))
    expected_resource = F.try_element_at(
        nested_literal(PIVOT_RESOURCES, "map<string,string>"), fhir_field
    )
    return case_when(
        [
            (expected_resource != F.col("fhir_resource"), None),
            (
                fhir_field == "id",
                F.when(is_foreign_key() | is_patient_primary_key(), "patient_id"),
            ),
        ],
        otherwise=first_match(routes, matches_route)["field"],
    )


def resolve_patient_keys(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Return each candidate table's ``key_kind`` and ``key_column``, preferring a foreign key to the primary key."""

    def first_column(condition: Column) -> Column:
        return F.min_by("column_name", F.when(condition, F.col("ordinal_position")))

    is_id = F.lower("column_name") == "id"
    key_conditions = {
        "foreign_key": is_foreign_key(),
        "own_id": is_patient_primary_key(),
        "surrogate": is_id,
    }
    keys = (
        filter_source_schema(columns)
        .filter(is_id | is_foreign_key())
        .groupBy(TABLE_KEY)
        .agg(
            *(
                first_column(condition).alias(kind)
                for kind, condition in key_conditions.items()
            )
        )
    )
    return (
        candidate_tables(tables)
        .join(keys, TABLE_KEY, "left")
        .select(
            *TABLE_KEY,
            case_when(
                ((F.isnotnull(kind), kind) for kind in key_conditions), "skipped"
            ).alias("key_kind"),
            F.coalesce("foreign_key", "own_id").alias("key_column"),
        )
    )


def pivot_field_sources(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Per source and pivot field, count patient-keyed tables with a matching column and return the first by name."""
    known_names = sorted({column for route in FIELD_ROUTES for column in route.columns})
    fields = F.filter(
        _routes_literal(FIELD_ROUTES),
        lambda route: _matches_column_name(route) & _matches_table_name(route),
    )["field"]
    keyed_tables = resolve_patient_keys(tables, columns).filter(
        F.isnotnull("key_column")
    )
    ordered_columns = F.sort_array(
        F.collect_list(F.struct("ordinal_position", "column_name"))
    )["column_name"]
    field_sources = (
        filter_source_schema(columns)
        .filter(F.lower("column_name").isin(known_names))
        .join(keyed_tables, TABLE_KEY, "semi")
        .withColumn("pivot_field", F.explode(fields))
        .groupBy(*TABLE_KEY, "pivot_field")
        .agg(ordered_columns.alias("column_names"))
        .groupBy("source_name", "pivot_field")
        .agg(
            F.count("*").alias("table_count"),
            F.min("table_name").alias("table_name"),
            F.min_by("column_names", "table_name").alias("column_names"),
        )
    )
    all_fields = F.explode(F.lit([route.field for route in FIELD_ROUTES]))
    expected_fields = (
        tables.select("source_name").distinct().withColumn("pivot_field", all_fields)
    )
    return expected_fields.join(
        field_sources, ["source_name", "pivot_field"], "left"
    ).fillna(0, "table_count")


def standard_mapping(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the default mapping for all sources by applying the name-based rules to the columns of ``tables``."""
    spark = next(iter(tables.values())).sparkSession
    names = [
        {"table_name": table, "column_name": column}
        for table, df in tables.items()
        for column in df.columns
    ]
    columns = F.inline(
        nested_literal(names, "array<struct<table_name:string,column_name:string>>")
    )
    catalog = spark.range(1, numPartitions=1).select(
        F.lit(ALL_SOURCES).alias("source_name"), columns
    )
    return map_columns_by_rules(catalog)


def standard_bindings(merge_fields: bool = False) -> list[Binding]:
    """Return the ``standard_mapping`` bindings for the clinical input tables without triggering a Spark job."""
    bindings, bound_fields = [], set()
    for part, (table, columns) in enumerate(_STANDARD_COLUMNS.items()):
        bindings.append(
            Binding(
                table,
                part,
                frozenset(
                    pair for pair in columns.items() if pair[1] not in bound_fields
                ),
            )
        )
        if not merge_fields:
            bound_fields |= set(columns.values()) - {"patient_id"}
    return bindings


def get_contributing_tables(mapping: DataFrame) -> list[str]:
    """Return the names of the tables that have a patient key and can contribute to the pivot in any source."""
    contributing = _candidate_fields_by_table(mapping).filter(
        F.col("is_patient_table") | (F.size("offers") > 0)
    )
    return [
        name
        for (name,) in contributing.select("table_name").distinct().toLocalIterator()
    ]


def resolve_bindings(
    mapping: DataFrame, tables: Collection[str], merge_fields: bool = False
) -> list[Binding]:
    """Resolve which of ``tables`` and which columns populate each pivot field, for every source in the mapping.

    Each field comes from its highest-precedence table only, unless ``merge_fields`` lets later tables fill its nulls.
    Only table and column names are collected to the driver. Per-source mappings stay in a DataFrame, so a table is
    scanned once per part even if every source maps it differently.
    """
    resolved = materialize(
        _resolve_source_columns(
            mapping.filter(F.col("table_name").isin(list(tables))), merge_fields
        )
    )
    is_default = F.col("source_name") == ALL_SOURCES
    columns = defaultdict(set)
    defaults = defaultdict(set)
    distinct_columns = resolved.select(
        "part", "table_name", "column", "field", is_default.alias("is_default")
    ).distinct()
    for row in distinct_columns.toLocalIterator():
        columns[row.part, row.table_name].add((row.column, row.field))
        if row.is_default:
            defaults[row.part, row.table_name].add((row.column, row.field))

    explicit_sources = mapping.filter(~is_default).select("source_name").distinct()
    if explicit_sources.isEmpty():
        return [
            Binding(table, part, frozenset(pairs))
            for (part, table), pairs in sorted(columns.items())
        ]
    explicit_sources = materialize(explicit_sources)

    def get_source_pairs(part: int, table: str) -> DataFrame:
        grouped = resolved.filter(
            (F.col("part") == part) & (F.col("table_name") == table)
        ).groupBy("source_name")
        source_pairs = grouped.agg(
            F.collect_list(F.array("column", "field")).alias("uses")
        )
        return explicit_sources.join(source_pairs, "source_name", "left").withColumn(
            "uses", F.coalesce("uses", F.array())
        )

    return [
        Binding(
            table,
            part,
            frozenset(pairs),
            get_source_pairs(part, table),
            frozenset(defaults[part, table]),
        )
        for (part, table), pairs in sorted(columns.items())
    ]


def _candidate_fields_by_table(mapping: DataFrame) -> DataFrame:
    """Return ``foreign_key``, ``is_patient_table`` and the candidate fields (``offers``) per patient-keyed table.

    A primary key identifies a patient only in the patient table. Every other table needs a foreign key.
    """
    column = F.lower("column_name").alias("column")
    is_key = F.col("field") == "patient_id"
    return (
        mapping.withColumn("field", pivot_field())
        .filter(F.isnotnull("field"))
        .groupBy(TABLE_KEY)
        .agg(
            F.min(F.when(is_key & is_foreign_key(), column)).alias("foreign_key"),
            (
                F.bool_or(is_key & is_patient_primary_key())
                & ~F.bool_or(is_key & is_foreign_key())
            ).alias("is_patient_table"),
            F.collect_set(F.when(~is_key, F.struct(column, "field"))).alias("offers"),
        )
        .filter(F.col("is_patient_table") | F.isnotnull("foreign_key"))
    )


def _resolve_source_columns(mapping: DataFrame, merge_fields: bool) -> DataFrame:
    """Return one ``(source_name, table_name, part, column, field)`` row per column used to build a source's pivot."""
    tables = materialize(_candidate_fields_by_table(mapping))
    identity_field_count = F.size(
        F.array_intersect("offers.field", F.lit(IDENTITY_KEY))
    )
    best_table = F.min(F.struct(-identity_field_count, "table_name"))[
        "table_name"
    ].alias("patient_table")
    patient_tables = (
        tables.filter("is_patient_table").groupBy("source_name").agg(best_table)
    )

    in_patient_table = F.col("table_name") == F.col("patient_table")
    precedence_keys = (
        ~F.lower("table_name").contains(kind) for kind in TABLE_PRECEDENCE
    )
    join_key = (
        F.when(in_patient_table, "id").otherwise(F.col("foreign_key")).alias("column")
    )
    candidates = (
        lookup(tables, patient_tables, ["source_name"], "inner")
        .filter(join_key.isNotNull())
        .withColumn(
            "rank", F.struct(F.array(~in_patient_table, *precedence_keys), "table_name")
        )
        .select(
            "*",
            F.inline(
                F.array_append(
                    "offers", F.struct(join_key, F.lit("patient_id").alias("field"))
                )
            ),
        )
        # Read identity fields from the patient table only; a name in another table is not the patient's name.
        .filter(in_patient_table | ~F.col("field").isin(IDENTITY_KEY))
    )
    is_key = F.col("field") == "patient_id"
    if not merge_fields:
        min_rank = F.min("rank").over(Window.partitionBy("source_name", "field"))
        candidates = candidates.withColumn("first", min_rank).filter(
            is_key | (F.col("rank") == F.col("first"))
        )
    flagged = candidates.withColumn(
        "supplies",
        F.bool_or(in_patient_table | ~is_key).over(Window.partitionBy(TABLE_KEY)),
    )
    part = F.dense_rank().over(Window.partitionBy("source_name").orderBy("rank")) - 1
    return flagged.filter("supplies").select(
        *TABLE_KEY, part.alias("part"), "column", "field"
    )


def _routes_literal(routes: Iterable[FieldRoute]) -> Column:
    return nested_literal([route._asdict() for route in routes], _ROUTES_SCHEMA)


def _matches_table_name(route: Column) -> Column:
    table_words = route["table_words"]
    return (F.size(table_words) == 0) | F.exists(
        table_words, lambda word: F.lower("table_name").contains(word)
    )


def _matches_column_name(route: Column) -> Column:
    return F.array_contains(route["columns"], F.lower("column_name"))

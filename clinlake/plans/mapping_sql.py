"""DuckDB SQL reference queries for ``plans.mapping``."""

from clinlake import vocabulary
from clinlake.plans.common_sql import listed, similarities
from clinlake.plans.discovery_sql import (
    CANDIDATES,
    COLUMNS,
    ENTRIES,
    SELECT_SOURCE_TABLES,
)

_LOWERCASED_COLUMNS = f"(SELECT * REPLACE (lower(column_name) AS column_name, lower(data_type) AS data_type) FROM {COLUMNS})"
_IS_TEXT = "regexp_matches(data_type, 'char|text|string')"
_IS_TEMPORAL = "regexp_matches(data_type, 'date|timestamp')"
_EVENT_DATE_TARGET = """CASE WHEN contains(lower(table_name), 'evaluation') THEN ['Observation', 'effectiveDateTime']
                      ELSE ['Encounter', 'period.start'] END"""
_TARGET = "target[1] AS fhir_resource, target[2] AS fhir_field, target[3] AS code"


def _code_lookup_sql(key_expr: str, codes: dict[str, str]) -> str:
    return f"{listed(codes.values())}[list_position({listed(codes)}, {key_expr})]"


def _longest_key_match_sql(field: str, codes: dict[str, str]) -> str:
    matching_keys = f"list_filter({listed(codes)}, lambda k: contains(column_name, k))"
    longest_key = f"list_min(list_transform({matching_keys}, lambda k, i: {{size: -len(k), place: i, name: k}})).name"
    return f"['{field}', {longest_key}, {_code_lookup_sql(longest_key, codes)}]"


_RULE_TARGET = f"""CASE
    WHEN column_name IN ('patient_id', 'id', 'partner_id') THEN ['Patient', 'id']
    WHEN column_name = 'name' THEN ['Patient', 'name.given']
    WHEN column_name = 'birth_date' THEN ['Patient', 'birthDate']
    WHEN column_name IN {listed(vocabulary.MEASUREMENT_CODES)}
        THEN ['Observation', 'valueQuantity', {_code_lookup_sql("column_name", vocabulary.MEASUREMENT_CODES)}]
    WHEN column_name IN {listed(vocabulary.EVENT_DATE_COLUMNS)} THEN {_EVENT_DATE_TARGET}
    WHEN regexp_matches(column_name, 'diagnosis|disease') THEN ['Condition', 'code']
    WHEN regexp_matches(column_name, 'ward|department') THEN ['Location', 'name']
    WHEN column_name IN {listed(vocabulary.OBSTETRIC_COLUMNS)} THEN ['Observation', 'valueQuantity', '11612-9']
    WHEN column_name IN ('hiv', 'hbsag')
        THEN ['Observation', 'valueCodeableConcept', {_code_lookup_sql("column_name", vocabulary.TEST_RESULT_CODES)}] END"""

_OBSERVATION_MATCH = f"""CASE
    WHEN regexp_matches(data_type, 'numeric|double') THEN {_longest_key_match_sql("valueQuantity", vocabulary.QUANTITY_CODES)}
    WHEN {_IS_TEXT} THEN {_longest_key_match_sql("valueCodeableConcept", vocabulary.TEST_RESULT_CODES)} END"""

_VALIDATED_TARGET = f"""CASE
    WHEN field = 'id' AND (column_name IN ('patient', 'patient_id')
                           OR column_name = 'id' AND contains(lower(table_name), 'patient')) THEN ['Patient', field]
    WHEN field IN ('name.given', 'gender') AND {_IS_TEXT} OR field = 'birthDate' AND {_IS_TEMPORAL}
        THEN ['Patient', field]
    WHEN field = 'effectiveDateTime' AND {_IS_TEMPORAL} THEN {_EVENT_DATE_TARGET}
    WHEN field = 'code' AND {_IS_TEXT} AND regexp_matches(column_name, 'diagnosis|disease') THEN ['Condition', field]
    WHEN field = 'name' AND {_IS_TEXT} AND regexp_matches(column_name, 'ward|department') THEN ['Location', field]
    WHEN field = observation[1] AND observation[3] IS NOT NULL THEN ['Observation', field, observation[3]] END"""


def _semantic_match_sql(columns: str) -> str:
    fields = listed(vocabulary.FHIR_FIELDS)
    return f"""(
    SELECT *, {_OBSERVATION_MATCH} AS observation FROM {columns} LEFT JOIN (
        SELECT text AS column_name, first(label ORDER BY score DESC, list_position({fields}, label)) AS field,
               max(score) AS score
        FROM {similarities(f"SELECT column_name FROM {columns}", f"SELECT unnest({fields})")}
        WHERE score > 0.7 GROUP BY text) USING (column_name))"""


MAP_COLUMNS_BY_RULES = f"""
SELECT source_name, table_name, ordinal_position, column_name, {_TARGET}
FROM (SELECT *, {_RULE_TARGET} AS target FROM {_LOWERCASED_COLUMNS}) WHERE target IS NOT NULL"""

MATCH_COLUMNS_TO_FIELDS = f"""
SELECT source_name, table_name, ordinal_position, column_name, field AS fhir_field, score
FROM {_semantic_match_sql(_LOWERCASED_COLUMNS)} WHERE field IS NOT NULL"""

ASSIGN_OBSERVATION_CODES = f"""
SELECT source_name, table_name, ordinal_position, column_name,
       found[1] AS fhir_field, found[2] AS matched_key, found[3] AS code
FROM (SELECT *, {_OBSERVATION_MATCH} AS found FROM {_LOWERCASED_COLUMNS}) WHERE found[3] IS NOT NULL"""

GENERATE_FHIR_MAPPING = f"""
WITH reported AS (
    SELECT source_name, table_name, lower(c.name) AS column_name, lower(c.type) AS data_type
    FROM (SELECT *, unnest(cols) AS c FROM {ENTRIES} WHERE error IS NULL AND table_name IS NOT NULL))
SELECT DISTINCT source_name, table_name, column_name, {_TARGET}
FROM (SELECT *, {_VALIDATED_TARGET} AS target FROM {_semantic_match_sql("reported")}) WHERE target IS NOT NULL"""

MAP_COLUMNS_COMBINED = f"""
SELECT source_name, table_name, ordinal_position, column_name,
       CASE WHEN by_rule IS NOT NULL THEN 'rule' WHEN target IS NOT NULL THEN 'similarity' ELSE 'unmapped' END
           AS method,
       {_TARGET}
FROM (SELECT *, {_RULE_TARGET} AS by_rule, coalesce(by_rule, {_VALIDATED_TARGET}) AS target FROM {_semantic_match_sql(_LOWERCASED_COLUMNS)})
SEMI JOIN ({SELECT_SOURCE_TABLES}) USING (source_name, table_name)"""

RESOLVE_PATIENT_KEYS = f"""
SELECT source_name, table_name,
       CASE WHEN link IS NOT NULL THEN 'foreign_key' WHEN id IS NULL THEN 'skipped'
            WHEN contains(lower(table_name), 'patient') THEN 'own_id' ELSE 'surrogate' END AS key_kind,
       CASE key_kind WHEN 'foreign_key' THEN link WHEN 'own_id' THEN id END AS key_column
FROM (
    SELECT source_name, table_name,
           arg_min(column_name, ordinal_position) FILTER (lower(column_name) IN ('patient', 'patient_id')) AS link,
           arg_min(column_name, ordinal_position) FILTER (lower(column_name) = 'id') AS id
    FROM {CANDIDATES} LEFT JOIN {COLUMNS} USING (source_name, table_name) GROUP BY source_name, table_name)"""

PIVOT_FIELD_SOURCES = f"""
WITH fields(pivot_field, column_pattern, table_pattern) AS (
    SELECT name, name, '' FROM unnest(['name', 'birth_date', 'weight', 'height', 'bmi', 'birth_weight', 'birth_height',
                                       'hb', 'hiv', 'abortions', 'stillbirths']) t(name)
    UNION ALL VALUES
        ('gravida', 'gravida|gravida_number', ''),
        ('diagnosis', 'diagnosis|info_diagnosis', ''),
        ('ward_name', 'ward_name|department_id', ''),
        ('date', 'date|create_date', 'evaluation'),
        ('appointment_date', 'appointment_date|date', 'appointment'),
        ('admission_date', 'admission_date|date_from|hospitalization_date', 'inpatient|hospitalization|perinatal')),
suppliers AS (
    SELECT source_name, pivot_field, table_name, list(column_name ORDER BY ordinal_position) AS supplying
    FROM {COLUMNS} JOIN ({RESOLVE_PATIENT_KEYS}) USING (source_name, table_name)
    JOIN fields
        ON regexp_full_match(lower(column_name), column_pattern) AND regexp_matches(lower(table_name), table_pattern)
    WHERE key_column IS NOT NULL GROUP BY source_name, pivot_field, table_name)
SELECT source_name, pivot_field, count(table_name) AS table_count, min(table_name) AS table_name,
       arg_min(supplying, suppliers.table_name) AS column_names
FROM (SELECT DISTINCT source_name, pivot_field FROM catalog_tables, fields)
LEFT JOIN suppliers USING (source_name, pivot_field) GROUP BY source_name, pivot_field"""

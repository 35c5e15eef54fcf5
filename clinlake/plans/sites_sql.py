"""DuckDB SQL reference queries for ``plans.sites``, evaluated one cell at a time."""

from clinlake.plans.coding_sql import CODED_TEXTS
from clinlake.plans.common_sql import number, trim_spaces
from clinlake.plans.pivot_sql import rekeyed
from clinlake.vocabulary import PIVOT_FIELDS

_FIELDS = [
    field for field in PIVOT_FIELDS if field not in ("patient_id", "diagnosis_code")
]

_MAPPED_COLUMNS = """(
    SELECT c.*, lower(c.column_name) AS n, lower(c.table_name) AS t, fhir_resource, fhir_field, code,
           fhir_resource || '/' || fhir_field AS target
    FROM site_columns c LEFT JOIN column_mappings m
        ON (m.source_name, m.table_name, m.column_name) = (c.source_name, c.table_name, lower(c.column_name)))"""

_CANDIDATE_FIELD = """CASE
    WHEN target = 'Patient/id' AND (n IN ('patient', 'patient_id') OR n = 'id' AND contains(t, 'patient'))
        THEN 'patient_id'
    WHEN fhir_field = 'name.given' THEN 'name'
    WHEN fhir_field = 'birthDate' THEN 'birth_date'
    WHEN fhir_field = 'effectiveDateTime' AND n IN ('date', 'create_date') THEN 'date'
    WHEN target = 'Condition/code' AND n IN ('diagnosis', 'info_diagnosis') THEN 'diagnosis'
    WHEN target = 'Location/name' AND n IN ('ward_name', 'department_id') THEN 'ward_name'
    WHEN target = 'Encounter/period.start' THEN CASE
        WHEN n IN ('admission_date', 'date_from', 'hospitalization_date')
            AND regexp_matches(t, 'inpatient|hospitalization|perinatal') THEN 'admission_date'
        WHEN n IN ('appointment_date', 'date') AND contains(t, 'appointment') THEN 'appointment_date' END
    WHEN fhir_field = 'valueCodeableConcept' AND code = '55277-8' THEN 'hiv'
    WHEN fhir_field = 'valueQuantity' THEN CASE code
        WHEN '29463-7' THEN 'weight' WHEN '8302-2' THEN if(n = 'birth_height', n, 'height') WHEN '39156-5' THEN 'bmi'
        WHEN '8339-4' THEN 'birth_weight' WHEN '718-7' THEN 'hb'
        WHEN '11612-9' THEN CASE
            WHEN n IN ('gravida', 'abortions', 'stillbirths') THEN n WHEN n = 'gravida_number' THEN 'gravida' END END
    END"""

ROUTE_MAPPED_COLUMNS = f"""
SELECT source_name, table_name, ordinal_position, column_name,
       CASE WHEN candidate NOT IN ('patient_id', 'diagnosis') OR 1 = row_number() OVER (
           PARTITION BY source_name, table_name, candidate ORDER BY n = 'id', ordinal_position) THEN candidate END
           AS pivot_field
FROM (SELECT *, {_CANDIDATE_FIELD} AS candidate FROM {_MAPPED_COLUMNS})"""

_ROUTES = f"(SELECT * FROM ({ROUTE_MAPPED_COLUMNS}) WHERE pivot_field IS NOT NULL)"
_KEYS = f"""(
    SELECT source_name, table_name, ordinal_position AS key_position, lower(column_name) = 'id' AS own_id
    FROM {_ROUTES} WHERE pivot_field = 'patient_id')"""

_TIMESTAMP_PATTERN = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)
_CAST_EXPRESSIONS = {
    "string": "cell",
    "double": number("cell"),
    "int": f"try_cast(trunc({number('cell')}) AS INT)",
    "timestamp_ntz": f"""CASE WHEN regexp_full_match({trim_spaces("cell")}, '{_TIMESTAMP_PATTERN}') AND cell NOT LIKE '%0000-%'
                         THEN try_cast({trim_spaces("cell")} AS TIMESTAMP) END""",
}


def _first_value_sql(field: str) -> str:
    cast_expr = _CAST_EXPRESSIONS[PIVOT_FIELDS[field]]
    sort_key = "(lower(column_name) = 'create_date', ordinal_position)"
    return f"arg_min({cast_expr}, {sort_key}) FILTER (pivot_field = '{field}' AND {cast_expr} IS NOT NULL)"


CONFORM_MAPPED_ROWS = f"""
SELECT row_id, source_name, table_name, source_name || ':' || {_first_value_sql("patient_id")} AS patient_id,
       {", ".join(f"{_first_value_sql(field)} AS {field}" for field in _FIELDS)}
FROM (SELECT * EXCLUDE (cells), cells[ordinal_position] AS cell
      FROM (SELECT *, row_number() OVER () AS delivery FROM site_rows)
      JOIN {_KEYS} USING (source_name, table_name) JOIN {_ROUTES} USING (source_name, table_name))
GROUP BY delivery, row_id, source_name, table_name"""

TRANSFORM_MAPPED_RESOURCES = f"""
SELECT row_id, fhir_resource, source_name, table_name,
       'Patient/' || source_name || ':' || cells[key_position] AS subject,
       list({{fhir_field: fhir_field, code: code, value: cells[ordinal_position]}} ORDER BY ordinal_position)
           AS elements
FROM (SELECT DISTINCT * FROM site_rows)
JOIN {_KEYS} USING (source_name, table_name) JOIN {_MAPPED_COLUMNS} USING (source_name, table_name)
WHERE cells[key_position] IS NOT NULL AND cells[ordinal_position] IS NOT NULL AND fhir_field <> 'id'
GROUP BY ALL"""

# The recursive CTE builds the Cartesian product of each patient's rows by joining one child table per step.
BUILD_MAPPED_PIVOT = rekeyed(f"""(
WITH RECURSIVE conformed AS MATERIALIZED ({CONFORM_MAPPED_ROWS}),
offers AS MATERIALIZED (SELECT * FROM {_ROUTES} JOIN {_KEYS} USING (source_name, table_name)),
anchors AS (
    SELECT source_name, min(table_name) AS anchor FROM offers
    WHERE own_id AND pivot_field IN ('name', 'birth_date') GROUP BY ALL),
children AS MATERIALIZED (
    SELECT source_name, supplier, list(pivot_field) AS supplied,
           row_number() OVER (PARTITION BY source_name ORDER BY supplier) AS step
    FROM (SELECT source_name, anchor, pivot_field, arg_min(table_name, (table_name <> anchor, table_name)) AS supplier
          FROM offers JOIN anchors USING (source_name) WHERE table_name = anchor OR NOT own_id GROUP BY ALL)
    WHERE supplier <> anchor GROUP BY source_name, supplier),
combined AS (
    (SELECT 0::BIGINT AS step, source_name, patient_id, {", ".join(_FIELDS)}
     FROM conformed JOIN anchors USING (source_name) WHERE table_name = anchor AND patient_id IS NOT NULL
     QUALIFY name IS NULL OR birth_date IS NULL OR patient_id = min(patient_id) OVER (PARTITION BY name, birth_date))
    UNION ALL
    SELECT c.step, p.source_name, p.patient_id,
           {", ".join(f"if(list_contains(supplied, '{field}'), r.{field}, p.{field})" for field in _FIELDS)}
    FROM combined p JOIN children c ON c.source_name = p.source_name AND c.step = p.step + 1
    LEFT JOIN conformed r ON r.patient_id = p.patient_id AND r.table_name = c.supplier),
patient_evaluation AS (SELECT diagnosis AS info_diagnosis FROM conformed)
SELECT * FROM combined p LEFT JOIN {CODED_TEXTS} ON info_diagnosis = diagnosis
WHERE step = (SELECT count(*) FROM children c WHERE c.source_name = p.source_name))""")

"""DuckDB SQL reference queries for ``plans.pivot``, computed from the fully joined pivot rows."""

from clinlake.plans.coding_sql import CODED_TEXTS
from clinlake.plans.common_sql import number
from clinlake.plans.identity_sql import DEDUP_PATIENTS, deterministic_uuid
from clinlake.vocabulary import OUTER_PIVOT_FIELDS, PIVOT_FIELDS


def _pivot_join_sql(patients: str, join_type: str, ward_expr: str) -> str:
    return f"""(
    SELECT source_name, source_name || ':' || patient_id AS patient_id, name, birth_date::TIMESTAMP AS birth_date,
           coalesce(e.date, e.create_date) AS date, appointment_date, admission_date::TIMESTAMP AS admission_date,
           weight::DOUBLE AS weight, height, bmi, birth_weight, birth_height, {number("e.hb")} AS hb, hiv,
           {ward_expr}::TEXT AS ward_name, info_diagnosis AS diagnosis, gravida_number AS gravida, abortions, stillbirths
    FROM (SELECT source_name, id AS patient_id, name, birth_date FROM {patients})
    {join_type} JOIN patient_evaluation e USING (source_name, patient_id)
    {join_type} JOIN clinic_appointment a USING (source_name, patient_id)
    {join_type} JOIN inpatient_stay s USING (source_name, patient_id)
    {join_type} JOIN perinatal_record USING (source_name, patient_id))"""


UNCODED_ROWS = _pivot_join_sql(f"({DEDUP_PATIENTS})", "LEFT", "s.department_id")
CODED_ROWS = f"(SELECT * FROM {UNCODED_ROWS} LEFT JOIN {CODED_TEXTS} ON info_diagnosis = diagnosis)"
_VALUE_FIELDS = [field for field in PIVOT_FIELDS if field != "patient_id"]


def rekeyed(rows_sql: str) -> str:
    """Return SQL for the 19 pivot fields, replacing all IDs with UUIDs if any non-null (name, birth date) repeats."""
    return f"""
WITH built AS {rows_sql},
repeated AS (
    SELECT name FROM built WHERE name IS NOT NULL AND birth_date IS NOT NULL
    GROUP BY name, birth_date HAVING count(*) > 1)
SELECT CASE WHEN EXISTS (FROM repeated) THEN {deterministic_uuid("built.patient_id")} ELSE built.patient_id END AS patient_id,
       {", ".join(_VALUE_FIELDS)}
FROM built"""


BUILD_PATIENT_PIVOT = rekeyed(CODED_ROWS)

BUILD_PATIENT_PIVOT_OUTER = f"""
SELECT {", ".join(OUTER_PIVOT_FIELDS)}
FROM {_pivot_join_sql("clinic_patient", "FULL", "coalesce(s.department_id, e.department_id, a.department_id)")}"""

PIVOT_FANOUT_AUDIT = f"""
WITH kept AS (SELECT source_name, patient_id AS kept_key, count(*) AS size FROM {UNCODED_ROWS} GROUP BY ALL),
evaluations AS (
    SELECT e.source_name, count(kept_key) AS kept_rows, count(*) - count(kept_key) AS lost_rows
    FROM patient_evaluation e LEFT JOIN kept ON kept_key = e.source_name || ':' || e.patient_id GROUP BY ALL)
SELECT source_name, count(size) AS patients_kept, registered - count(size) AS patients_dropped,
       coalesce(sum(size), 0)::BIGINT AS pivot_rows, coalesce(max(size), 0) AS max_patient_rows,
       coalesce(max(kept_rows), 0) AS evaluations_kept, coalesce(max(lost_rows), 0) AS evaluations_lost
FROM (SELECT source_name, count(DISTINCT id) AS registered FROM clinic_patient GROUP BY source_name)
LEFT JOIN kept USING (source_name) LEFT JOIN evaluations USING (source_name)
GROUP BY source_name, registered"""

_NON_NULL_COUNTS = ", ".join(
    f"{{pivot_field: '{field}', filled: count({field})}}" for field in _VALUE_FIELDS
)

PIVOT_FIELD_COMPLETENESS = f"""
SELECT source_name, pivot_field, row_count, filled, filled / row_count AS filled_share
FROM (SELECT source_name, count(*) AS row_count, unnest([{_NON_NULL_COUNTS}], recursive := true)
      FROM (SELECT * REPLACE (nullif(diagnosis_code, 'UNKNOWN') AS diagnosis_code) FROM {CODED_ROWS})
      GROUP BY source_name)"""

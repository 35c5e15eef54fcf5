"""DuckDB SQL reference queries for ``plans.quality``."""

from clinlake.plans.coding_sql import EVALUATIONS
from clinlake.plans.common_sql import number

_MEASUREMENTS = {
    "weight": "e.weight::DOUBLE",
    "height": "e.height",
    "bmi": "e.bmi",
    "hb": number("e.hb"),
}
_VALID_MEASUREMENTS = ", ".join(
    f"CASE WHEN isfinite({expr}) AND {expr} > 0 THEN {expr} END AS {name}"
    for name, expr in _MEASUREMENTS.items()
)

CLEAN_RAW_EVALUATIONS = f"""
SELECT source_name, id, patient_id, coalesce(e.date, create_date) AS date,
       coalesce(department_id::TEXT, 'unknown') AS ward_name,
       coalesce(nullif(trim(info_diagnosis, ' '), ''), 'unknown') AS diagnosis, {_VALID_MEASUREMENTS}
FROM {EVALUATIONS} e WHERE patient_id IS NOT NULL AND coalesce(e.date, create_date) IS NOT NULL"""

# A string matches a date format only if it is unchanged by a parse/format round trip.
_DATE_PARSE_CASES = " ".join(
    f"WHEN strftime(try_strptime(typed, '{fmt}'), '{fmt}') = typed THEN try_strptime(typed, '{fmt}')::DATE"
    for fmt in (
        "%Y-%m-%d",
        "%Y-%m-%d %H:%M:%S",
        "%Y-%m-%dT%H:%M:%S",
        "%d/%m/%Y",
        "%d-%m-%Y",
        "%Y%m%d",
    )
)

DELIVERIES = f"""(
    SELECT *, CASE WHEN year(parsed) BETWEEN 1900 AND 2099 THEN parsed END AS delivered
    FROM (SELECT DISTINCT *, trim(delivery_date, ' ') AS typed, CASE {_DATE_PARSE_CASES} END AS parsed FROM perinatal_record))"""

NORMALIZE_DATES = f"""
SELECT source_name, id, delivered::TEXT AS iso_date,
       CASE WHEN delivered IS NOT NULL THEN 'ok' WHEN typed <> '' THEN 'invalid' ELSE 'missing' END AS status
FROM {DELIVERIES}"""

CHECK_CONSISTENCY = f"""
WITH stacked AS (
    SELECT 'clinic_patient' AS table_name, source_name, id, id AS patient_id FROM clinic_patient
    UNION ALL BY NAME SELECT 'patient_evaluation' AS table_name, *, date::DATE AS happened FROM patient_evaluation
    UNION ALL BY NAME
    SELECT 'clinic_appointment' AS table_name, *, appointment_date::DATE AS happened FROM clinic_appointment
    UNION ALL BY NAME SELECT 'inpatient_stay' AS table_name, *, admission_date AS happened FROM inpatient_stay
    UNION ALL BY NAME SELECT 'perinatal_record' AS table_name, * FROM perinatal_record),
counted AS (
    SELECT source_name, table_name, count(DISTINCT id) AS checked, count(*) - count(DISTINCT id) AS repeated_row,
           count(DISTINCT id) FILTER (patient_id IS NULL) AS null_patient,
           count(DISTINCT id) FILTER (patient_id IS NOT NULL AND registered IS NULL) AS orphan,
           count(DISTINCT id) FILTER (happened < birth_date) AS before_birth,
           count(DISTINCT id) FILTER (discharge_date < admission_date) AS negative_stay,
           count(DISTINCT id) FILTER (hb IS NOT NULL AND {number("hb")} IS NULL) AS bad_number
    FROM stacked
    LEFT JOIN (SELECT DISTINCT source_name, id AS patient_id, birth_date, true AS registered FROM clinic_patient)
        USING (source_name, patient_id)
    GROUP BY source_name, table_name)
SELECT source_name, table_name, check_name, violations, checked
FROM counted
UNPIVOT (violations FOR check_name IN (repeated_row, null_patient, orphan, before_birth, negative_stay, bad_number))
WHERE violations > 0"""

"""DuckDB SQL equivalents of the jobs in ``plans.fhir``."""

from clinlake.plans.coding_sql import (
    CODED_TEXTS,
    EVALUATIONS,
    NORMALIZE_DIAGNOSIS_CODES,
)
from clinlake.plans.common_sql import number
from clinlake.plans.quality_sql import DELIVERIES

_SUBJECT = "'Patient/' || source_name || ':' || patient_id AS subject"

FHIR_PATIENTS = """
SELECT DISTINCT source_name || ':' || id AS resource_id, source_name, {given: nullif(trim(p.name, ' '), '')} AS name,
       birth_date::TEXT AS birth_date,
       CASE WHEN lower(trim(p.gender, ' ')) IN ('m', 'male', 'masculin') THEN 'male'
            WHEN lower(trim(p.gender, ' ')) IN ('f', 'female', 'féminin') THEN 'female' ELSE 'unknown' END AS gender,
       ident_no AS identifier
FROM clinic_patient p"""

FHIR_ENCOUNTERS = f"""
SELECT DISTINCT concat_ws(':', source_name, kind, id) AS resource_id, source_name, kind, {_SUBJECT}, period_start,
       CASE WHEN (discharge_date < admission_date) IS NOT TRUE THEN discharge_date::TIMESTAMP END AS period_end,
       department_id::TEXT AS location
FROM (SELECT *, 'evaluation' AS kind, coalesce(date, create_date) AS period_start FROM patient_evaluation
      UNION ALL BY NAME SELECT *, 'appointment' AS kind, appointment_date AS period_start FROM clinic_appointment
      UNION ALL BY NAME SELECT *, 'stay' AS kind, admission_date::TIMESTAMP AS period_start FROM inpatient_stay)
WHERE patient_id IS NOT NULL"""

FHIR_LOCATIONS = f"""
SELECT source_name || ':' || location AS resource_id, source_name, location AS name, count(*) AS encounter_count,
       min(period_start) AS first_used, max(period_start) AS last_used
FROM ({FHIR_ENCOUNTERS}) WHERE location IS NOT NULL GROUP BY source_name, location"""

FHIR_OBSERVATIONS = f"""
WITH observed AS (
    SELECT source_name, id, patient_id, coalesce(date, create_date) AS effective,
           unnest(['weight', 'height', 'bmi', 'hb']) AS measure,
           unnest(['29463-7', '8302-2', '39156-5', '718-7']) AS code,
           unnest([weight::DOUBLE, height, bmi, {number("hb")}]) AS value_quantity, NULL::TEXT AS value_text
    FROM {EVALUATIONS}
    UNION ALL
    SELECT source_name, id, patient_id, delivered,
           unnest(['birth_weight', 'birth_height', 'gravida_number', 'abortions', 'stillbirths']),
           unnest(['8339-4', '8302-2', '11612-9', '11612-9', '11612-9']),
           unnest([birth_weight, birth_height, gravida_number, abortions, stillbirths]), NULL
    FROM {DELIVERIES}
    UNION ALL
    SELECT source_name, id, patient_id, delivered, 'hiv', '55277-8', NULL, hiv FROM {DELIVERIES})
SELECT source_name, id AS record_id, measure, {_SUBJECT}, code, effective, value_quantity, value_text
FROM observed WHERE patient_id IS NOT NULL AND (value_quantity IS NOT NULL OR value_text IS NOT NULL)"""

FHIR_CONDITIONS = f"""
SELECT source_name || ':' || id AS resource_id, source_name, {_SUBJECT}, coalesce(date, create_date) AS recorded,
       CASE WHEN status = 'listed' THEN entered.code ELSE diagnosis_code END AS code,
       CASE WHEN status = 'listed' THEN 'clinician' WHEN diagnosis_code = 'UNKNOWN' THEN 'none' ELSE 'similarity' END
           AS coded_by,
       info_diagnosis AS text
FROM {EVALUATIONS} LEFT JOIN ({NORMALIZE_DIAGNOSIS_CODES}) entered USING (source_name, id)
LEFT JOIN {CODED_TEXTS} USING (info_diagnosis)
WHERE patient_id IS NOT NULL AND (info_diagnosis IS NOT NULL OR status = 'listed')"""

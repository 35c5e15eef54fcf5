"""DuckDB SQL equivalents of the jobs in ``plans.ingestion``."""

from clinlake.plans.discovery_sql import COLUMNS, DISCOVERED_TABLES

CLINICAL_ROWS = """(
    SELECT 'clinic_patient' AS table_name, source_name, id, id AS patient_id FROM clinic_patient
    UNION ALL SELECT 'patient_evaluation', source_name, id, patient_id FROM patient_evaluation
    UNION ALL SELECT 'clinic_appointment', source_name, id, patient_id FROM clinic_appointment
    UNION ALL SELECT 'inpatient_stay', source_name, id, patient_id FROM inpatient_stay
    UNION ALL SELECT 'perinatal_record', source_name, id, patient_id FROM perinatal_record)"""

DISCOVER_AND_INGEST_DATABASES = f"""
SELECT source_name, table_name, table_type,
       CASE WHEN error IS NULL THEN coalesce(width, 0)::INT END AS column_count,
       CASE WHEN error IS NOT NULL THEN NULL WHEN reltuples IS NULL THEN 0 WHEN reltuples > 100000 THEN reltuples
            ELSE coalesce(held, 0) END AS row_count,
       CASE WHEN error IS NULL THEN coalesce(held, 0) END AS rows_written,
       error
FROM {DISCOVERED_TABLES}
LEFT JOIN (SELECT source_name, table_name, count(*) AS width FROM {COLUMNS} GROUP BY ALL)
    USING (source_name, table_name)
LEFT JOIN (SELECT source_name, table_name, count(*) AS held FROM {CLINICAL_ROWS} GROUP BY ALL)
    USING (source_name, table_name)"""

REGISTER_LAKE_TABLES = f"""
SELECT table_name, source_name, count(*) AS row_count, count(DISTINCT patient_id) AS patient_count
FROM {CLINICAL_ROWS} GROUP BY table_name, source_name"""

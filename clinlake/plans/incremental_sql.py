"""DuckDB SQL equivalents of the jobs in ``plans.incremental``, using a full recompute of each table."""

from clinlake.plans.pivot_sql import CODED_ROWS
from clinlake.plans.reports_sql import EVENTS
from clinlake.vocabulary import PIVOT_FIELDS

_VERSIONS = """(
    SELECT DISTINCT * REPLACE (active IS NOT FALSE AS active)
    FROM (SELECT * FROM clinic_patient UNION ALL BY NAME SELECT * FROM patient_changes))"""
_VERSION_WINDOW = "WINDOW w AS (PARTITION BY source_name, id ORDER BY write_date NULLS FIRST, change_id NULLS FIRST)"

UPSERT_PATIENT_CHANGES = f"""
SELECT source_name, id, name, birth_date, gender, ident_no, write_date, change_id
FROM {_VERSIONS} {_VERSION_WINDOW} QUALIFY lead(id) OVER w IS NULL AND active"""

PATIENT_HISTORY = f"""
SELECT source_name, id, (row_number() OVER w)::INT AS version_no, name, birth_date, gender, ident_no, active,
       write_date AS valid_from, lead(write_date) OVER w AS valid_to, lead(id) OVER w IS NULL AS is_current
FROM (SELECT * FROM (SELECT *, [name, birth_date::TEXT, gender, ident_no, active::TEXT] AS state FROM {_VERSIONS})
      {_VERSION_WINDOW} QUALIFY state IS DISTINCT FROM lag(state) OVER w)
{_VERSION_WINDOW}"""

INCREMENTAL_PIVOT_REFRESH = f"""
WITH merged AS ({UPSERT_PATIENT_CHANGES})
SELECT * FROM (WITH clinic_patient AS (SELECT * FROM merged) SELECT {", ".join(PIVOT_FIELDS)} FROM {CODED_ROWS})"""

INCREMENTAL_ACTIVITY_REFRESH = f"""
SELECT source_name, month, ward_name, count(*) FILTER (NOT is_stay) AS consultation_count,
       count(*) FILTER (is_stay) AS hospitalization_count,
       count(*) FILTER (NOT is_stay AND create_date >= '2025-12-01') AS added_consultations,
       count(*) FILTER (is_stay AND create_date >= '2025-12-01') AS added_hospitalizations
FROM {EVENTS} GROUP BY ALL"""

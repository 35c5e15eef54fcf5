"""DuckDB SQL reference queries for ``plans.patients``."""

from clinlake.plans.coding_sql import EVALUATIONS
from clinlake.plans.common_sql import number

PATIENTS = "(SELECT DISTINCT source_name, id AS patient_id, name, birth_date FROM clinic_patient)"


def _latest_value_sql(value_expr: str, time_col: str) -> str:
    return f"last({value_expr} ORDER BY {time_col} NULLS FIRST, id) FILTER ({value_expr} IS NOT NULL)"


def _aggregate_per_patient_sql(table: str, *aggregates: str) -> str:
    columns = ", ".join(
        ["source_name", "patient_id", "count(DISTINCT id) AS records", *aggregates]
    )
    return f"(SELECT {columns} FROM {table} GROUP BY source_name, patient_id)"


_EVALUATION_AGGREGATES = (
    "max(date) AS last_date",
    f"{_latest_value_sql('weight', 'date')} AS last_weight",
    f"{_latest_value_sql(number('hb'), 'date')} AS last_hb",
    f"{_latest_value_sql('info_diagnosis', 'date')} AS diagnosis",
)
_LATEST_WARD = f"{_latest_value_sql('department_id', 'admission_date')} AS ward"

PATIENT_SUMMARY = f"""
SELECT source_name, patient_id AS id, name, coalesce(e.records, 0) AS evaluation_count,
       coalesce(a.records, 0) AS appointment_count, coalesce(s.records, 0) AS stay_count,
       coalesce(d.records, 0) AS perinatal_count, last_date, last_weight::DOUBLE AS weight, last_hb AS hb, diagnosis,
       ward::TEXT AS ward_name
FROM {PATIENTS}
LEFT JOIN {_aggregate_per_patient_sql("patient_evaluation", *_EVALUATION_AGGREGATES)} e USING (source_name, patient_id)
LEFT JOIN {_aggregate_per_patient_sql("clinic_appointment")} a USING (source_name, patient_id)
LEFT JOIN {_aggregate_per_patient_sql("inpatient_stay", _LATEST_WARD)} s USING (source_name, patient_id)
LEFT JOIN {_aggregate_per_patient_sql("perinatal_record")} d USING (source_name, patient_id)"""

PATIENT_DOCUMENTS = f"""
WITH pages AS (
    SELECT source_name, patient_id, page,
           list({{id: id, date: date, diagnosis: info_diagnosis}} ORDER BY date NULLS FIRST, id) AS entries
    FROM (SELECT *, ceil(row_number() OVER (PARTITION BY source_name, patient_id ORDER BY date NULLS FIRST, id) / 500)
                        AS page
          FROM {EVALUATIONS})
    GROUP BY source_name, patient_id, page)
SELECT source_name, patient_id, coalesce(page, 1)::INT AS page_no,
       (count(*) OVER (PARTITION BY source_name, patient_id))::INT AS page_count, name, birth_date,
       coalesce(entries, []) AS evaluations
FROM {PATIENTS} LEFT JOIN pages USING (source_name, patient_id)"""

SEARCH_PATIENTS_PAGE = f"""
SELECT row_number() OVER (ORDER BY lower(name), source_name, patient_id) AS "position", source_name, patient_id AS id,
       name, birth_date, count(*) OVER () AS total_matches
FROM {PATIENTS} WHERE contains(lower(name), 'ana') AND birth_date >= DATE '1970-01-01'
QUALIFY "position" BETWEEN 21 AND 40"""

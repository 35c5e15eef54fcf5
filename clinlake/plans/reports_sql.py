"""DuckDB SQL reference queries for ``plans.reports``."""

from clinlake.plans.coding_sql import CODED_TEXTS, EVALUATIONS
from clinlake.plans.common_sql import CHAPTER_OF_CATEGORY, category, month
from clinlake.plans.patients_sql import PATIENTS
from clinlake.plans.pivot_sql import UNCODED_ROWS
from clinlake.plans.quality_sql import DELIVERIES

MONTHLY_ACTIVITY_REPORT = f"""
SELECT month, ward_name, coalesce(seen, 0) AS consultation_count, coalesce(admitted, 0) AS hospitalization_count
FROM (SELECT {month("date")} AS month, ward_name, count(*) AS seen FROM {UNCODED_ROWS} GROUP BY ALL)
FULL JOIN (SELECT {month("admission_date")} AS month, ward_name, count(*) AS admitted FROM {UNCODED_ROWS} GROUP BY ALL)
    USING (month, ward_name)"""

EVENTS = f"""(
    SELECT source_name, {month("moment")} AS month, department_id::TEXT AS ward_name, is_stay, create_date
    FROM (SELECT source_name, id, date AS moment, department_id, create_date, false AS is_stay FROM patient_evaluation
          UNION
          SELECT source_name, id, admission_date, department_id, create_date, true FROM inpatient_stay)
    WHERE moment IS NOT NULL)"""

MONTHLY_ACTIVITY_BY_EVENT = f"""
SELECT source_name, month, ward_name, count(*) FILTER (NOT is_stay) AS consultation_count,
       count(*) FILTER (is_stay) AS hospitalization_count
FROM {EVENTS} GROUP BY ALL"""

MONTHLY_MORBIDITY_REPORT = f"""
SELECT {month("date")} AS month, coalesce(placed, 'none') AS chapter,
       CASE WHEN age >= 50 THEN '50+' WHEN age >= 15 THEN '15-49' WHEN age >= 5 THEN '5-14' WHEN age >= 0 THEN '0-4'
            ELSE 'unknown' END AS age_band,
       count(*) AS case_count, count(DISTINCT source_name || ':' || patient_id) AS patient_count
FROM (
    SELECT source_name, patient_id, date, chapter AS placed,
           year(date) - year(birth_date) - (strftime(date, '%m%d') < strftime(birth_date, '%m%d'))::INT AS age
    FROM {EVALUATIONS} JOIN {CODED_TEXTS} USING (info_diagnosis)
    LEFT JOIN {CHAPTER_OF_CATEGORY} ON category = {category("diagnosis_code")}
    LEFT JOIN {PATIENTS} USING (source_name, patient_id)
    WHERE date IS NOT NULL)
GROUP BY ALL"""

MONTHLY_MATERNITY_REPORT = f"""
SELECT source_name, {month("delivered")} AS month, count(*) AS deliveries, count(kg) AS weighed,
       count(*) FILTER (kg < 2.5) AS low_weight, avg(kg) AS mean_weight,
       count(*) FILTER (result IN ('positive', 'pos', 'negative', 'neg')) AS hiv_tested,
       count(*) FILTER (result IN ('positive', 'pos')) AS hiv_positive
FROM (SELECT *, lower(trim(hiv, ' ')) AS result,
             CASE WHEN birth_weight BETWEEN 0.3 AND 7 THEN birth_weight
                  WHEN birth_weight BETWEEN 300 AND 7000 THEN birth_weight / 1000 END AS kg
      FROM {DELIVERIES})
GROUP BY ALL"""

MONTHLY_BED_DAYS = f"""
WITH nights AS (
    SELECT source_name, id, department_id::TEXT AS ward_name,
           admission_date + unnest(range(greatest(discharge_date - admission_date, 1)))::INT AS night
    FROM (SELECT DISTINCT * FROM inpatient_stay) WHERE discharge_date >= admission_date)
SELECT source_name, {month("night")} AS month, ward_name, count(*) AS bed_days, count(DISTINCT id) AS stay_count,
       max(beds) AS peak_beds
FROM (SELECT *, count(*) OVER (PARTITION BY source_name, ward_name, night) AS beds FROM nights) GROUP BY ALL"""

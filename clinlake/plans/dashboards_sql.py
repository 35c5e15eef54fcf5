"""DuckDB SQL equivalents of the jobs in ``plans.dashboards``."""

from clinlake.plans.coding_sql import EVALUATIONS
from clinlake.plans.common_sql import CHAPTER_OF_CATEGORY, category

DASHBOARD_HEATMAP = f"""
WITH counted AS (
    SELECT source_name, month(date)::INT AS x, department_id::TEXT AS y, count(*) AS n
    FROM {EVALUATIONS} WHERE year(date) = 2024 AND department_id IS NOT NULL GROUP BY ALL),
grid AS (
    SELECT source_name, x, y, coalesce(n, 0) AS value
    FROM (SELECT DISTINCT source_name, x FROM counted) JOIN (SELECT DISTINCT source_name, y FROM counted)
        USING (source_name)
    LEFT JOIN counted USING (source_name, x, y))
SELECT *, coalesce((value - min(value) OVER w) / nullif(max(value) OVER w - min(value) OVER w, 0), 0.5) AS scaled
FROM grid WINDOW w AS (PARTITION BY source_name)"""

DASHBOARD_STACKED_BARS = """
WITH booked AS (
    SELECT DISTINCT source_name, id, coalesce(department_id::TEXT, 'unknown') AS label,
           CASE lower(trim(state, ' ')) WHEN 'done' THEN 1 WHEN 'cancel' THEN 2 WHEN 'no_show' THEN 2 ELSE 3 END AS own
    FROM clinic_appointment WHERE year(appointment_date) = 2024)
SELECT source_name, label, category, count(*) FILTER (own = place) AS value,
       count(*) FILTER (own < place) AS lower_offset, count(*) FILTER (own <= place) AS upper_offset,
       count(*) AS label_total, max(count(*)) OVER (PARTITION BY source_name) AS max_total
FROM (SELECT *, unnest(['success', 'failed', 'neutral']) AS category, unnest([1, 2, 3]) AS place FROM booked)
GROUP BY source_name, label, category"""

DASHBOARD_RADAR = f"""
WITH axes AS (
    SELECT chapitre AS axis, (row_number() OVER (ORDER BY min(line_no)) - 1)::INT AS axis_index, count(*) OVER () AS n
    FROM code_list WHERE chapitre IS NOT NULL GROUP BY chapitre),
counted AS (
    SELECT source_name, chapter AS axis, count(*) AS cases
    FROM {EVALUATIONS} JOIN {CHAPTER_OF_CATEGORY} ON category = {category("icd_code")}
    WHERE year(date) = 2024 GROUP BY ALL)
SELECT source_name, axis, axis_index, 2 * pi() * axis_index / n AS angle, coalesce(cases, 0) AS case_count,
       coalesce(cases, 0) / max(cases) OVER (PARTITION BY source_name) AS value
FROM (SELECT DISTINCT source_name, axes.* FROM counted, axes) LEFT JOIN counted USING (source_name, axis)"""

DASHBOARD_LATEST_POINTS = f"""
SELECT source_name, patient_id,
       (row_number() OVER (PARTITION BY source_name, patient_id ORDER BY date, id) - 1)::INT AS point_index,
       id, date, weight::DOUBLE AS value
FROM (SELECT * FROM {EVALUATIONS} WHERE patient_id IS NOT NULL AND date IS NOT NULL AND weight IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY source_name, patient_id ORDER BY date DESC, id DESC) <= 20)"""

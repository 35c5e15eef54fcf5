"""DuckDB SQL equivalents of the jobs in ``plans.identity``, using all-pairs comparison and transitive closure."""

import uuid

from clinlake.plans.coding_sql import EVALUATIONS
from clinlake.plans.ingestion_sql import CLINICAL_ROWS

_KEYED_ROWS = "(SELECT *, source_name || ':' || id AS own_key FROM clinic_patient)"

_NORMALIZED_RECORDS = f"""(
    SELECT DISTINCT *, nullif(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), '') AS folded,
           CASE WHEN regexp_matches(ident_no, '[1-9]') THEN regexp_replace(ident_no, '[^0-9]', '', 'g') END AS card
    FROM {_KEYED_ROWS})"""

_WITH_SURVIVOR_KEY = f"""(
    SELECT *, CASE WHEN name IS NULL OR birth_date IS NULL THEN own_key
                   ELSE min(own_key) OVER (PARTITION BY name, birth_date) END AS patient_key
    FROM {_KEYED_ROWS})"""


def deterministic_uuid(text_expr: str) -> str:
    digest = f"sha1(unhex('{uuid.NAMESPACE_URL.hex}') || encode({text_expr}))"
    variant = f"hex(('0x' || {digest}[17])::INT & 3 | 8)"
    return f"({digest}[1:12] || '5' || {digest}[14:16] || {variant} || {digest}[18:32])::UUID::TEXT"


DEDUP_PATIENTS = f"""
SELECT patient_key, source_name, id, name, birth_date FROM {_WITH_SURVIVOR_KEY} WHERE patient_key = own_key"""

DUPLICATE_PATIENT_GROUPS = f"""
SELECT name, birth_date, count(*) AS row_count, count(DISTINCT own_key) AS patient_count,
       count(DISTINCT source_name) AS source_count, min(own_key) AS kept_key
FROM {_KEYED_ROWS} WHERE name IS NOT NULL AND birth_date IS NOT NULL GROUP BY name, birth_date HAVING count(*) > 1"""

ASSIGN_PATIENT_UUIDS = f"""
SELECT source_name, patient_id, {deterministic_uuid("source_name || ':' || patient_id")} AS patient_uuid,
       bool_or(table_name = 'clinic_patient') AS registered
FROM {CLINICAL_ROWS} WHERE patient_id IS NOT NULL GROUP BY source_name, patient_id"""

RELINK_EVALUATIONS = f"""
SELECT e.source_name, e.id, patient_key,
       CASE WHEN patient_id IS NULL THEN 'no_patient' WHEN own_key IS NULL THEN 'orphan'
            WHEN own_key = patient_key THEN 'kept' ELSE 'relinked' END AS status
FROM {EVALUATIONS} e
LEFT JOIN (SELECT DISTINCT * FROM {_WITH_SURVIVOR_KEY}) p ON p.source_name = e.source_name AND p.id = e.patient_id"""

# DuckDB measures edit distance in bytes, so each name pair is first re-encoded with one ASCII character per code point.
FUZZY_PATIENT_MATCHES = f"""
WITH spelled AS (
    SELECT birth_date, folded, count(*) AS records, regexp_extract_all(folded, '(?s).') AS letters
    FROM {_NORMALIZED_RECORDS} WHERE birth_date IS NOT NULL AND folded IS NOT NULL GROUP BY birth_date, folded)
SELECT birth_date, a.folded AS name_a, b.folded AS name_b,
       levenshtein(
           array_to_string(list_transform(a.letters, lambda c: chr(list_position(alphabet, c))), ''),
           array_to_string(list_transform(b.letters, lambda c: chr(coalesce(list_position(alphabet, c), 127))), '')
       )::INT AS distance,
       a.records AS count_a, b.records AS count_b
FROM (SELECT *, list_sort(list_distinct(letters)) AS alphabet FROM spelled) a JOIN spelled b USING (birth_date)
WHERE a.folded < b.folded AND distance <= 2"""

_PERSON_CTES = f"""
WITH RECURSIVE records AS {_NORMALIZED_RECORDS},
ties AS (
    SELECT own_key AS a, min(own_key) OVER (PARTITION BY card) AS b FROM records WHERE card IS NOT NULL
    UNION
    SELECT own_key, min(own_key) OVER (PARTITION BY folded, birth_date) FROM records
    WHERE folded IS NOT NULL AND birth_date IS NOT NULL),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached(own_key, origin) AS (
    SELECT own_key, own_key FROM records WHERE own_key NOT IN (SELECT a FROM ties WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = own_key),
persons AS (
    SELECT * FROM records
    JOIN (SELECT own_key, min(origin) AS master_key FROM reached GROUP BY own_key) USING (own_key))
"""

MASTER_PATIENT_INDEX = f"""{_PERSON_CTES}
SELECT source_name, id, master_key, count(*) OVER person AS record_count,
       count(DISTINCT source_name) OVER person AS source_count
FROM persons WINDOW person AS (PARTITION BY master_key)"""

_LATEST_VALUES = ", ".join(
    f"first({field} ORDER BY write_date DESC NULLS LAST, own_key) FILTER (trim({field}::TEXT, ' ') <> '') AS {field}"
    for field in ("name", "birth_date", "gender", "ident_no")
)

GOLDEN_PATIENT_RECORDS = f"""{_PERSON_CTES}
SELECT master_key, {_LATEST_VALUES}, max(write_date) AS last_write, count(*) AS record_count
FROM persons GROUP BY master_key"""

"""DuckDB reference queries for ``plans.coding``. They compare every text with every description."""

from clinlake.plans.common_sql import (
    CHAPTER_OF_CATEGORY,
    category,
    similarities,
    text_vectors,
    words,
)

EVALUATIONS = "(SELECT DISTINCT * FROM patient_evaluation)"
_TEXTS = "SELECT DISTINCT info_diagnosis FROM patient_evaluation WHERE info_diagnosis IS NOT NULL"
_CANDIDATES = (
    "(SELECT * FROM code_list WHERE code_cim10 IS NOT NULL AND libelle IS NOT NULL)"
)

_SCORES = f"""(
    SELECT text AS info_diagnosis, line_no, code_cim10, score
    FROM {similarities(_TEXTS, f"SELECT libelle FROM {_CANDIDATES}")} JOIN {_CANDIDATES} ON libelle = label)"""


def _best_match_sql(scores: str, threshold: float) -> str:
    return f"""(
    SELECT info_diagnosis, nearest, coalesce(best, 0) AS score,
           CASE WHEN best > {threshold} THEN nearest ELSE 'UNKNOWN' END AS diagnosis_code
    FROM ({_TEXTS}) LEFT JOIN (
        SELECT info_diagnosis, arg_min(code_cim10, (-score, line_no)) AS nearest, max(score) AS best
        FROM {scores} GROUP BY info_diagnosis) USING (info_diagnosis))"""


CODED_TEXTS = _best_match_sql(_SCORES, 0.7)

CODE_DIAGNOSES = f"""
SELECT source_name, id, diagnosis_code, score FROM {EVALUATIONS} LEFT JOIN {CODED_TEXTS} USING (info_diagnosis)"""


def _trigrams_sql(text: str, relation: str) -> str:
    word_trigrams = f"list_transform({words(text)}, lambda w: list_transform(range(1, len(w) - 1), lambda i: w[i:i + 2]))"
    return f"""(SELECT * EXCLUDE (grams), len(grams) AS size, unnest(grams) AS gram
                FROM (SELECT *, list_distinct(flatten({word_trigrams})) AS grams FROM {relation}))"""


_SPELLING_SCORES = f"""(
    SELECT info_diagnosis, line_no, code_cim10, round(count(*) / sqrt(a.size * b.size), 6) AS score
    FROM {_trigrams_sql("info_diagnosis", f"({_TEXTS})")} a JOIN {_trigrams_sql("libelle", _CANDIDATES)} b USING (gram)
    GROUP BY info_diagnosis, line_no, code_cim10, a.size, b.size)"""

CODE_DIAGNOSES_LEXICAL = f"SELECT info_diagnosis, diagnosis_code, score FROM {_best_match_sql(_SPELLING_SCORES, 0.6)}"

EMBED_DIAGNOSIS_TEXTS = f"""
SELECT info_diagnosis, len({words("info_diagnosis")})::INT AS word_count, coalesce(known, 0)::INT AS known_count,
       CASE WHEN size > 0 THEN list_transform(vector, lambda x: x / size) END AS embedding
FROM ({_TEXTS})
LEFT JOIN (SELECT *, sqrt(list_dot_product(vector, vector)) AS size FROM {text_vectors(_TEXTS)})
    ON text = info_diagnosis"""

UNCODED_DIAGNOSIS_QUEUE = f"""
SELECT info_diagnosis, evaluation_count, source_count, coalesce(nearest, []) AS suggestions
FROM (SELECT info_diagnosis, count(*) AS evaluation_count, count(DISTINCT source_name) AS source_count
      FROM {EVALUATIONS} WHERE info_diagnosis IS NOT NULL GROUP BY info_diagnosis)
LEFT JOIN (
    SELECT info_diagnosis, max(best) AS score, arg_min(code_cim10, (-best, code_cim10), 3) AS nearest
    FROM (SELECT info_diagnosis, code_cim10, max(score) AS best FROM {_SCORES} WHERE score > 0 GROUP BY ALL)
    GROUP BY info_diagnosis) USING (info_diagnosis)
WHERE coalesce(score, 0) <= 0.7"""

CODING_THRESHOLD_SWEEP = f"""
WITH cases AS (
    SELECT score, starts_with(nearest, {category("icd_code")}) AS agrees
    FROM {EVALUATIONS} JOIN {CODED_TEXTS} USING (info_diagnosis) WHERE {category("icd_code")} IS NOT NULL)
SELECT *, coded / nullif(labelled, 0) AS coverage, agreed / nullif(coded, 0) AS agreement
FROM (SELECT pct::INT AS threshold_pct, count(score) AS labelled, count(*) FILTER (score > pct / 100) AS coded,
             count(*) FILTER (score > pct / 100 AND agrees) AS agreed
      FROM range(50, 100, 5) t(pct) LEFT JOIN cases ON true GROUP BY pct)"""

ASSIGN_CODE_CHAPTER = f"""
SELECT source_name, id, category, chapter, title
FROM (SELECT *, {category("icd_code")} AS category FROM {EVALUATIONS} WHERE icd_code IS NOT NULL)
LEFT JOIN {CHAPTER_OF_CATEGORY} USING (category)"""

NORMALIZE_DIAGNOSIS_CODES = f"""
SELECT source_name, id, code,
       CASE WHEN code IS NULL THEN 'malformed' WHEN code IN (SELECT code_cim10 FROM code_list) THEN 'listed'
            ELSE 'unlisted' END AS status,
       (SELECT arg_min(libelle, line_no) FROM code_list WHERE code_cim10 = code AND libelle IS NOT NULL) AS description
FROM (
    SELECT source_name, id, upper(trim(icd_code, ' ')) AS typed,
           CASE WHEN regexp_full_match(typed, '[A-Z][0-9][0-9]') THEN typed
                WHEN regexp_full_match(typed, '[A-Z][0-9][0-9][.,]?[0-9][0-9]?')
                    THEN typed[1:3] || '.' || ltrim(typed[4:], '.,') END AS code
    FROM {EVALUATIONS} WHERE icd_code IS NOT NULL)"""

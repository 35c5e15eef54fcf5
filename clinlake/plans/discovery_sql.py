"""DuckDB SQL equivalents of the jobs in ``plans.discovery``."""

from clinlake.plans.common_sql import contains_any, listed, similarities
from clinlake.vocabulary import RELEVANCE_KEYWORDS

CANDIDATES = "(SELECT * FROM catalog_tables WHERE table_schema = 'public' AND table_type IN ('BASE TABLE', 'VIEW'))"
COLUMNS = "(SELECT * FROM catalog_columns WHERE table_schema = 'public')"
DATABASES = "(SELECT * FROM source_registry WHERE source_type = 'postgres')"
_HAS_KEYWORD = contains_any("lower(table_name)", RELEVANCE_KEYWORDS)

REPORTS = """(
    SELECT source_name, document,
           coalesce(json_type(document) = 'ARRAY'
                    AND len(list_filter(json_type(document, '$[*]'), lambda t: t <> 'OBJECT')) = 0, false) AS readable
    FROM (SELECT file_path[9:-6] AS source_name, try(decode(content)::JSON) AS document
          FROM lake_files WHERE file_path LIKE 'reports/%.json'))"""

ENTRIES = f"""(
    SELECT source_name, entry_no::INT AS entry_no, entry, entry ->> 'table_name' AS table_name,
           entry ->> 'error' AS error, json_transform(entry -> 'columns', '[{{"name":"TEXT","type":"TEXT"}}]') AS cols
    FROM (SELECT source_name, unnest(items) AS entry, generate_subscripts(items, 1) AS entry_no
          FROM (SELECT source_name, json_extract(document, '$[*]') AS items FROM {REPORTS} WHERE readable)))"""

FILTER_TABLES_BY_KEYWORD = f"""
SELECT source_name, table_name,
       list_filter({listed(RELEVANCE_KEYWORDS)}, lambda k: contains(lower(table_name), k)) AS keywords
FROM {CANDIDATES} WHERE {_HAS_KEYWORD}"""

SCORE_TABLE_RELEVANCE = f"""
WITH terms AS (
    SELECT source_name, table_name, table_name AS text FROM {CANDIDATES}
    UNION ALL
    SELECT source_name, table_name, column_name FROM {CANDIDATES} JOIN {COLUMNS} USING (source_name, table_name))
SELECT source_name, table_name, max(score) AS score, max(score) >= 0.6 AS relevant
FROM terms JOIN {similarities("SELECT text FROM terms", f"SELECT unnest({listed(RELEVANCE_KEYWORDS)})")} USING (text)
GROUP BY source_name, table_name"""

SELECT_SOURCE_TABLES = f"""
SELECT source_name, table_name, table_type,
       CASE WHEN len(tables_to_include) > 0 THEN 'allow_list' WHEN disable_taln THEN 'keyword' ELSE 'similarity' END
           AS method
FROM {CANDIDATES} JOIN {DATABASES} USING (source_name) JOIN ({SCORE_TABLE_RELEVANCE}) USING (source_name, table_name)
WHERE CASE method WHEN 'allow_list' THEN list_contains(tables_to_include, table_name)
                  WHEN 'keyword' THEN {_HAS_KEYWORD} ELSE relevant END"""

TABLES_PER_SOURCE = f"""
SELECT source_name, method, count(*) AS table_count, list(table_name ORDER BY table_name) AS table_names
FROM ({SELECT_SOURCE_TABLES}) GROUP BY source_name, method"""

DISCOVER_TABLES_BY_PATTERN = f"""
SELECT DISTINCT source_name, table_name, table_type
FROM {CANDIDATES} JOIN {DATABASES} USING (source_name) LEFT JOIN {COLUMNS} USING (source_name, table_name)
WHERE CASE WHEN len(tables_to_include) > 0 THEN list_contains(tables_to_include, table_name)
           ELSE column_name IS NOT NULL
               AND (regexp_matches(lower(table_name), 'patient|diagn|hospitalization|encounter|consultation')
                    OR regexp_matches(lower(column_name), 'patient.id|diagnosis|admission.date', 's')) END"""

TABLE_SCHEMAS = f"""
SELECT source_name, table_name, source_name || '.' || table_name AS qualified_name, table_type,
       count(column_name)::INT AS column_count,
       coalesce(list({{name: column_name, type: data_type}} ORDER BY ordinal_position)
                    FILTER (column_name IS NOT NULL), []) AS "columns"
FROM {CANDIDATES} LEFT JOIN {COLUMNS} USING (source_name, table_name)
GROUP BY source_name, table_name, table_type"""

AUDIT_ALLOW_LISTS = f"""
WITH named AS (SELECT DISTINCT source_name, unnest(tables_to_include) AS table_name FROM {DATABASES})
SELECT source_name, table_name, 'unknown' AS finding,
       (SELECT min(t.table_name) FROM {CANDIDATES} t
        WHERE t.source_name = named.source_name
          AND lower(trim(t.table_name, ' ')) = lower(trim(named.table_name, ' '))) AS suggestion
FROM named ANTI JOIN {CANDIDATES} USING (source_name, table_name) WHERE table_name IS NOT NULL
UNION ALL
SELECT source_name, table_name, 'unlisted', NULL
FROM {CANDIDATES} ANTI JOIN named USING (source_name, table_name)
WHERE source_name IN (SELECT source_name FROM named) AND {_HAS_KEYWORD}"""

REFRESH_ALLOW_LISTS = f"""
WITH derived AS (
    SELECT source_name,
           coalesce(list(table_name ORDER BY entry_no) FILTER (error IS NULL AND {_HAS_KEYWORD}), []) AS found
    FROM {REPORTS} LEFT JOIN {ENTRIES} USING (source_name) WHERE readable GROUP BY source_name)
SELECT source_name,
       CASE WHEN len(r.tables_to_include) > 0 THEN 'kept' WHEN found IS NULL THEN 'no_report' ELSE 'filled' END
           AS action,
       CASE WHEN action = 'filled' THEN found ELSE r.tables_to_include END AS tables_to_include,
       len(found)::INT AS derived_count
FROM source_registry r LEFT JOIN derived USING (source_name)"""

LOAD_DISCOVERY_REPORTS = f"""
SELECT source_name, entry_no, table_name, entry ->> 'table_type' AS table_type,
       try_cast(entry ->> 'row_count' AS BIGINT) AS row_count,
       list_transform(cols, lambda c: c.name) AS column_names, list_transform(cols, lambda c: c.type) AS column_types,
       CASE WHEN json_type(entry, '$.sample_data') = 'ARRAY' THEN json_array_length(entry, '$.sample_data')::INT END
           AS sample_count,
       error
FROM {ENTRIES}
UNION ALL BY NAME
SELECT source_name, 0 AS entry_no, 'unreadable report' AS error FROM {REPORTS} WHERE NOT readable"""

DISCOVERED_TABLES = f"""(
    SELECT source_name, table_name, t.table_type, reltuples, CASE WHEN NOT readable THEN 'unreadable' END AS error
    FROM ({SELECT_SOURCE_TABLES}) JOIN {CANDIDATES} t USING (source_name, table_name)
    UNION ALL BY NAME
    SELECT source_name, 'unreachable' AS error FROM {DATABASES} ANTI JOIN catalog_tables USING (source_name))"""

RESUME_DISCOVERY = f"""
SELECT source_name, table_name, 'cache' AS origin, error FROM {ENTRIES} SEMI JOIN {DATABASES} USING (source_name)
UNION ALL
SELECT source_name, table_name, 'fresh', error FROM {DISCOVERED_TABLES}
WHERE source_name NOT IN (SELECT source_name FROM {REPORTS} WHERE readable)"""

FAILED_TABLES = f"""
SELECT source_name, entry_no, table_name, error,
       NOT EXISTS (FROM {ENTRIES} o
                   WHERE o.source_name = e.source_name AND o.table_name = e.table_name AND o.error IS NULL)
       AND EXISTS (FROM catalog_tables t WHERE t.source_name = e.source_name AND t.table_name = e.table_name
                                           AND t.table_schema = 'public' AND t.readable) AS retry
FROM {ENTRIES} e WHERE table_name IS NOT NULL AND error IS NOT NULL"""

SOURCE_STATUS = f"""
SELECT source_name, CASE WHEN count(entry_no) = 0 OR count(error) > 0 THEN 'failed' ELSE 'ok' END AS status,
       count(entry_no) AS entry_count, count(error) AS error_count,
       list_sort(list_distinct(list(CASE WHEN error IS NULL THEN table_name END))) AS table_names,
       CASE WHEN count(entry_no) = 0 THEN 'no data' ELSE first(error ORDER BY entry_no) FILTER (error IS NOT NULL) END
           AS first_error
FROM source_registry LEFT JOIN {ENTRIES} USING (source_name) GROUP BY source_name"""

SCHEMA_DRIFT = f"""
WITH earlier AS (
    SELECT source_name, table_name, last(cols ORDER BY entry_no) AS cols
    FROM {ENTRIES} SEMI JOIN catalog_tables USING (source_name)
    WHERE error IS NULL AND table_name IS NOT NULL GROUP BY source_name, table_name),
present AS (SELECT * FROM catalog_tables WHERE table_schema = 'public'),
surviving AS (SELECT * FROM earlier SEMI JOIN present USING (source_name, table_name)),
old_columns AS (
    SELECT source_name, table_name, c.name AS column_name, first(c.type ORDER BY place) AS old_type, true AS existed
    FROM (SELECT *, unnest(cols) AS c, generate_subscripts(cols, 1) AS place FROM surviving)
    WHERE c.name IS NOT NULL GROUP BY source_name, table_name, c.name),
new_columns AS (
    SELECT source_name, table_name, column_name, first(data_type ORDER BY ordinal_position) AS new_type
    FROM {COLUMNS} SEMI JOIN surviving USING (source_name, table_name) GROUP BY source_name, table_name, column_name)
SELECT source_name, table_name, column_name,
       CASE WHEN existed IS NULL THEN 'column_added' WHEN new_type IS NULL THEN 'column_removed' ELSE 'type_changed' END
           AS change,
       old_type, new_type
FROM old_columns FULL JOIN new_columns USING (source_name, table_name, column_name)
WHERE (old_type = new_type) IS NOT TRUE
UNION ALL BY NAME
SELECT source_name, table_name, 'table_removed' AS change FROM earlier ANTI JOIN present USING (source_name, table_name)
UNION ALL BY NAME
SELECT source_name, table_name, 'table_added' AS change
FROM ({FILTER_TABLES_BY_KEYWORD}) ANTI JOIN {ENTRIES} USING (source_name, table_name)
WHERE source_name IN (SELECT source_name FROM earlier)"""

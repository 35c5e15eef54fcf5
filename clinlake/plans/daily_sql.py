"""DuckDB reference query for the daily run: the monthly report, restricted to ingested rows."""

from clinlake.plans.discovery_sql import DISCOVERED_TABLES
from clinlake.plans.reports_sql import MONTHLY_ACTIVITY_REPORT
from clinlake.sources.inputs import CLINICAL_TABLES

_SNAPSHOT_CTES = ", ".join(
    f"""raw_{table} AS (
    SELECT * FROM {table} WHERE source_name IN (SELECT source_name FROM ingested WHERE table_name = '{table}'))"""
    for table in CLINICAL_TABLES
)
_INPUT_OVERRIDE_CTES = ", ".join(
    f"{table} AS (SELECT * FROM raw_{table})" for table in CLINICAL_TABLES
)

LAKE_DAILY_RUN = f"""
WITH ingested AS (SELECT * FROM {DISCOVERED_TABLES} WHERE error IS NULL), {_SNAPSHOT_CTES}
SELECT * FROM (WITH {_INPUT_OVERRIDE_CTES} {MONTHLY_ACTIVITY_REPORT})"""

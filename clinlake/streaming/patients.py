"""Streaming jobs for incoming patient records and change events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.functions.identifiers import record_key
from clinlake.operators.identity import IDENTITY_KEY, has_identity
from clinlake.operators.incremental import patient_table, unapplied_changes
from clinlake.operators.records import RECORD_KEY
from clinlake.operators.versions import filter_active_patients
from clinlake.sources.lake import Lake
from clinlake.sources.upserts import UpsertTable
from clinlake.streaming.jobs import StreamJob, upsert_into
from clinlake.streaming.repeats import deduplicate_stream


def apply_changes(changes: DataFrame, snapshot: DataFrame, lake: Lake) -> StreamJob:
    """Upsert ``changes`` into the current patients table, which is initialized from the static ``snapshot``."""
    table = patient_table(lake.processed("live_patients"), snapshot)
    writer = upsert_into(
        changes, table, lambda batch_df: unapplied_changes(batch_df, table)
    )
    return StreamJob(lake.spark, [writer], lambda: filter_active_patients(table.read()))


def flag_duplicates(patients: DataFrame, lake: Lake) -> StreamJob:
    """Maintain a table of identities (name and birth date) that have been registered more than once.

    The aggregation state per identity is a count, a key and a set of sources, so it doesn't grow with record count.
    """
    records = deduplicate_stream(
        patients.filter(has_identity()).select(*RECORD_KEY, *IDENTITY_KEY)
    )
    identities = records.groupBy(IDENTITY_KEY).agg(
        F.count("*").alias("patient_count"),
        F.size(F.collect_set("source_name")).cast("bigint").alias("source_count"),
        F.min(record_key(*RECORD_KEY)).alias("kept_key"),
    )
    table = UpsertTable(
        lake.spark, lake.processed("live_duplicates"), identities.schema, IDENTITY_KEY
    )
    return StreamJob(
        lake.spark,
        [upsert_into(identities.filter(F.col("patient_count") > 1), table)],
        table.read,
    )

"""Incremental table refreshes that write only changed rows."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.concurrency import run_each
from clinlake.operators.activity import WARD_MONTH_KEY, activity_by_event
from clinlake.operators.coding import DiagnosisCoder
from clinlake.operators.identity import IDENTITY_KEY
from clinlake.operators.pivot import build_pivot, deduplicate_patient_part, pivot_rows
from clinlake.operators.records import RECORD_KEY
from clinlake.operators.schema import to_ddl
from clinlake.operators.skew import lookup, sparse_lookup, union_all
from clinlake.operators.versions import (
    filter_active_patients,
    changes_to_versions,
    get_newer_versions,
    snapshot_to_versions,
)
from clinlake.sources.upserts import UpsertTable
from clinlake.storage import materialize
from clinlake.vocabulary import PIVOT_FIELDS

_PATIENT_VERSION_SCHEMA = (
    "source_name string, id bigint, name string, birth_date date, gender string, ident_no string, "
    "write_date timestamp_ntz, change_id bigint, active boolean"
)

# Maps each count column of the activity table to the column storing the increment's contribution to it.
_INCREMENT_COLUMNS = {
    "consultation_count": "added_consultations",
    "hospitalization_count": "added_hospitalizations",
}
_ACTIVITY_SCHEMA = (
    "source_name string, month date, ward_name string, consultation_count bigint, hospitalization_count bigint, "
    "added_consultations bigint, added_hospitalizations bigint"
)


def patient_table(path: str, snapshot: DataFrame) -> UpsertTable:
    """Open the table holding each patient's latest version, initializing it from ``snapshot`` if it is new.

    Deleted patients are kept as inactive rows (tombstones), so a late-arriving older change can't restore them.
    """
    table = UpsertTable(
        snapshot.sparkSession, path, _PATIENT_VERSION_SCHEMA, RECORD_KEY
    )
    if table.version == 0:
        table.upsert(snapshot_to_versions(snapshot).distinct())
    return table


def unapplied_changes(changes: DataFrame, patients: UpsertTable) -> DataFrame:
    """Return the rows to upsert in order to apply ``changes`` to the patient table."""
    return get_newer_versions(changes_to_versions(changes), patients.read(near=changes))


def pivot_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, to_ddl(PIVOT_FIELDS), ["patient_id"], bucketed=False
    )


def refresh_pivot(
    pivot: UpsertTable,
    patients: UpsertTable,
    build_parts: Callable[[DataFrame], Sequence[DataFrame]],
    coder: DiagnosisCoder,
) -> None:
    """Sync the pivot with the patient table: build it in full if it is new, otherwise update only affected patients.

    ``build_parts`` returns the pivot parts for a set of raw patient rows. Each write is tagged with the patient table
    version it was built from, so if a run stops between updating the two tables, the next run catches up. The pivot
    is fully rebuilt if its last synced version is older than the patient table's retained history.
    """
    version = patients.version
    current_patients = filter_active_patients(patients.read(version))
    synced_version = int(pivot.tags[-1]) if pivot.tags else None
    if synced_version is None or synced_version < patients.oldest_version:
        pivot.replace(
            build_pivot(build_parts(current_patients), coder, rekey=False),
            tag=str(version),
        )
        return
    if synced_version == version:
        return

    affected = _find_affected_patients(
        filter_active_patients(patients.read(synced_version)),
        current_patients,
        patients.keys_changed_since(synced_version),
    )
    (old, *_), (new, *record_parts) = (
        build_parts(affected.filter(state)) for state in ("before", "after")
    )
    signed_parts = [
        deduplicate_patient_part(old).withColumn("sign", F.lit(-1)),
        deduplicate_patient_part(new).withColumn("sign", F.lit(1)),
    ]
    net_counts = (
        union_all(signed_parts).groupBy(new.columns).agg(F.sum("sign").alias("sign"))
    )
    diff = materialize(net_counts.filter(F.col("sign") != 0))
    added = diff.filter(F.col("sign") > 0).drop("sign")
    removed = diff.filter(F.col("sign") < 0)
    added_ids = added.select("patient_id")

    def filter_to_added_patients(part: DataFrame) -> DataFrame:
        return materialize(
            sparse_lookup(part, added_ids, ["patient_id"], added_ids, "semi")
        )

    record_parts = run_each(pivot.spark, filter_to_added_patients, record_parts)
    pivot.upsert(
        pivot_rows([added, *record_parts], coder), tag=str(version), removed=removed
    )


def activity_table(spark: SparkSession, path: str) -> UpsertTable:
    return UpsertTable(
        spark, path, _ACTIVITY_SCHEMA, WARD_MONTH_KEY, partition_by="month"
    )


def initialize_activity(
    table: UpsertTable, evaluations: DataFrame, stays: DataFrame, cutoff: str
) -> None:
    """Run the initial load of a new activity table from rows whose ``create_date`` is null or before ``cutoff``."""
    if table.version == 0:
        is_finalized = F.isnull("create_date") | (F.col("create_date") < cutoff)
        counts = activity_by_event(
            evaluations.filter(is_finalized), stays.filter(is_finalized)
        )
        _upsert_activity(
            table,
            counts.withColumns(
                dict.fromkeys(_INCREMENT_COLUMNS.values(), F.lit(0).cast("bigint"))
            ),
            cutoff,
        )


def refresh_activity(
    table: UpsertTable, evaluations: DataFrame, stays: DataFrame, cutoff: str
) -> None:
    """Merge the increment (all rows created at or after ``cutoff``) into the monthly counts.

    The table stores the increment's contribution to each count, and a refresh overwrites it instead of adding to it.
    The refresh is therefore idempotent and can be rerun as more rows arrive; only changed counts are written.
    Advancing ``cutoff`` finalizes the earlier rows, which are never read again.
    """
    last_cutoff = table.tags[-1].partition("#")[0]
    if datetime.datetime.fromisoformat(cutoff) < datetime.datetime.fromisoformat(
        last_cutoff
    ):
        raise ValueError(f"Rows entered before {last_cutoff} are already settled")

    def count_since(timestamp: str) -> DataFrame:
        return activity_by_event(
            *(
                df.filter(F.col("create_date") >= timestamp)
                for df in (evaluations, stays)
            )
        )

    recent_counts = materialize(count_since(last_cutoff))
    increment = (
        recent_counts if cutoff == last_cutoff else count_since(cutoff)
    ).withColumnsRenamed(_INCREMENT_COLUMNS)
    join_key = F.struct(WARD_MONTH_KEY).alias("key")
    existing = materialize(
        table.read()
        .select("*", join_key)
        .join(recent_counts.select(join_key), "key", "semi")
        .drop("key")
    )
    finalized_columns = (
        (F.col(total) - F.col(delta)).alias(total)
        for total, delta in _INCREMENT_COLUMNS.items()
    )
    finalized_counts = existing.select(*WARD_MONTH_KEY, *finalized_columns)
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*_INCREMENT_COLUMNS, *_INCREMENT_COLUMNS.values())
    )
    merged = (
        union_all([finalized_counts, recent_counts, increment])
        .groupBy(WARD_MONTH_KEY)
        .agg(*sums)
    )
    _upsert_activity(table, merged.subtract(existing), cutoff)


def _upsert_activity(table: UpsertTable, updates: DataFrame, cutoff: str) -> None:
    table.upsert(updates, tag=f"{cutoff}#{table.version}")


def _find_affected_patients(
    before: DataFrame, after: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Return the before and after rows of changed patients, plus unchanged patients with the same identity key.

    The unchanged patients are included because a change can alter which duplicate survives deduplication.
    """
    changed_rows = materialize(
        union_all(
            [
                before.join(changed_keys, RECORD_KEY, "semi").withColumn(
                    "before", F.lit(True)
                ),
                after.join(changed_keys, RECORD_KEY, "semi").withColumn(
                    "after", F.lit(True)
                ),
            ]
        )
    )
    duplicates = lookup(
        after, changed_rows.select(IDENTITY_KEY).distinct(), IDENTITY_KEY, "semi"
    ).join(changed_keys, RECORD_KEY, "anti")
    return materialize(
        union_all(
            [
                changed_rows,
                duplicates.withColumns({"before": F.lit(True), "after": F.lit(True)}),
            ]
        )
    )

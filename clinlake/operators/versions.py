"""Patient record versioning, built from a snapshot and the changes extracted since.

Versions are ordered by ``write_date`` and then ``change_id``, nulls first. Ordering depends only on row values, so
results are unaffected by arrival order, duplicate delivery or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.operators.ordering import GroupWindow, transform_ordered_groups
from clinlake.operators.records import RECORD_KEY

TRACKED_COLUMNS = ["name", "birth_date", "gender", "ident_no"]
ORDER = ["write_date", "change_id"]


def snapshot_to_versions(patients: DataFrame) -> DataFrame:
    null_change_id = F.lit(None).cast("bigint").alias("change_id")
    return patients.select(
        *RECORD_KEY,
        *TRACKED_COLUMNS,
        "write_date",
        null_change_id,
        F.lit(True).alias("active"),
    )


def changes_to_versions(changes: DataFrame) -> DataFrame:
    return changes.select(
        *RECORD_KEY,
        *TRACKED_COLUMNS,
        *ORDER,
        F.coalesce("active", F.lit(True)).alias("active"),
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each patient, including soft deletes."""
    latest = versions.groupBy(RECORD_KEY).agg(
        F.max(F.struct(*ORDER, *TRACKED_COLUMNS, "active")).alias("latest")
    )
    return latest.select(*RECORD_KEY, "latest.*").select(versions.columns)


def get_newer_versions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each patient's latest ``incoming`` version, unless ``stored`` has the same or a newer one.

    ``stored`` is only filtered by the incoming keys, so a small batch never triggers a shuffle of the whole table.
    """
    latest = get_latest_versions(incoming)
    sort_keys = latest.select(*RECORD_KEY, F.struct(*ORDER).alias("offered"))
    up_to_date = stored.join(sort_keys, RECORD_KEY).filter(
        F.struct(*ORDER) >= F.col("offered")
    )
    return latest.join(up_to_date.select(RECORD_KEY), RECORD_KEY, "anti")


def filter_active_patients(latest: DataFrame) -> DataFrame:
    return latest.filter("active").drop("active")


def build_version_history(versions: DataFrame) -> DataFrame:
    """Build each record's SCD Type 2 history with validity periods, dropping versions that change nothing."""
    state_columns = [*TRACKED_COLUMNS, "active"]

    def build_validity_periods(df: DataFrame, window: GroupWindow) -> DataFrame:
        with_previous = window.neighbour(
            window.number(df.withColumn("state", F.struct(state_columns))),
            "state",
            -1,
            "before",
        )
        changed = with_previous.filter(
            ~F.col("state").eqNullSafe(F.col("before"))
        ).drop("state", "before")
        return window.neighbour(
            window.number(changed), "write_date", 1, "valid_to"
        ).select(
            *RECORD_KEY,
            F.col("position").cast("int").alias("version_no"),
            *state_columns,
            F.col("write_date").alias("valid_from"),
            "valid_to",
            (F.col("position") == F.col("group_size")).alias("is_current"),
        )

    return transform_ordered_groups(
        versions.distinct(),
        RECORD_KEY,
        ORDER,
        build_validity_periods,
        count_in=versions,
    )

"""Keys and helpers for clinical records, which overlapping extracts may deliver more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = ["source_name", "id"]
PATIENT_KEY = ["source_name", "patient_id"]


def deduplicate_records(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the record key and the given ``columns``, and drop duplicates.

    Duplicates are identical in every column, so a plain ``distinct`` is enough: only the selected columns are shuffled,
    and partial aggregation collapses heavily duplicated rows before the shuffle.
    """
    return df.select(*RECORD_KEY, *columns).distinct()


def ward_name() -> Column:
    """Return the department id as the ward name, since sources have no ward lookup table."""
    return F.col("department_id").cast("string")


def evaluation_time() -> Column:
    """Return an evaluation's event time, falling back to the record's creation time."""
    return F.coalesce("date", "create_date")

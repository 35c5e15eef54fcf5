"""Dropping repeated records from streams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clinlake.operators.records import RECORD_KEY


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Drop the repeats within each Arrow batch, before any shuffle.

    A stream's own deduplication has no such partial step, and would send every copy of a record to one task.
    """

    def thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.table(
                {
                    **{name: batch[name] for name in RECORD_KEY},
                    "row": np.arange(len(batch)),
                }
            )
            firsts = keys.group_by(RECORD_KEY, use_threads=False).aggregate(
                [("row", "min")]
            )["row_min"]
            yield batch.take(firsts.combine_chunks())

    return rows.mapInArrow(thin, rows.schema)


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Each record on its first arrival, however much later its repeats come."""
    return deduplicate_within_batches(rows).dropDuplicates(RECORD_KEY)

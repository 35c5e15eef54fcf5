"""Helpers for applying NumPy functions to text columns in size-bounded slices of Arrow batches."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Target slice size, which a single long text can exceed. Working memory is a small multiple of the slice size.
SLICE_BYTES = 1 << 20
_ROW_BYTES = 256

SliceFunction = Callable[[pa.RecordBatch], dict]


def sanitize_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def select_texts_with_id(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select sanitized ``text``, ``doc_id`` and any ``extra_cols`` from documents with a non-null ID."""
    return documents.filter(F.isnotnull("doc_id")).select(
        sanitize_text(), F.col("doc_id").cast("long"), *extra_cols
    )


def iter_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of about ``SLICE_BYTES``, based on the byte size of its first column."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch.column(0)).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(np.diff(cumulative_bytes // SLICE_BYTES, prepend=-1))
    for start, end in itertools.pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def map_slices(df: DataFrame, func: SliceFunction, schema: str) -> DataFrame:
    """Apply ``func`` to each slice of ``df`` and return its rows. The first input column must be string or binary."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch):
                yield pa.record_batch(func(batch_slice), schema=output_schema)

    return df.mapInArrow(process_batches, schema)


def with_computed_columns(
    df: DataFrame, func: SliceFunction, schema: str, **inputs: Column
) -> DataFrame:
    """Add the columns ``func`` computes from slices of ``inputs``, with one output row per input row.

    The first input must be a text column. Only the inputs are serialized to Python; other columns stay in the JVM.
    """
    output_schema = arrow_schema(schema)
    input_names = list(inputs)

    def compute_columns(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(list(columns), input_names)
        results = [
            pa.record_batch(func(batch_slice), schema=output_schema)
            for batch_slice in iter_slices(batch)
        ]
        return (
            pa.concat_batches(results).to_struct_array()
            if results
            else pa.array([], pa.struct(output_schema))
        )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each filter on its result.
    computed = F.arrow_udf(compute_columns, f"struct<{schema}>").asNondeterministic()(
        *inputs.values()
    )
    temp_col = unique_column_name(df, "computed")
    return (
        df.withColumn(temp_col, computed)
        .withColumns({field: F.col(temp_col)[field] for field in output_schema.names})
        .drop(temp_col)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    return next(
        candidate
        for n in itertools.count(1)
        if (candidate := "_" * n + name) not in existing_names
    )


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))

"""Shared test helpers."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinlake.sources.inputs import SCHEMAS


@contextlib.contextmanager
def configured(spark: SparkSession, conf: dict):
    """Temporarily set Spark config options. They are unset on exit; previous values are not restored."""
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the input tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    return connection


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing values become null; dates and decimals may be strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    assert all(set(record) <= set(arrow_schema.names) for record in records)

    def build_column(field: pa.Field) -> pa.Array:
        values = [record.get(field.name) for record in records]
        if pa.types.is_temporal(field.type) or pa.types.is_decimal(field.type):
            return pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            ).cast(field.type)
        return pa.array(values, field.type)

    return pa.table(
        [build_column(field) for field in arrow_schema], schema=arrow_schema
    )


def create_df(schema: str, rows) -> DataFrame:
    """Create a small DataFrame; ``schema`` is a DDL string or the name of an input table."""
    schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def build_file_rows(contents: dict[str, str | bytes]) -> list[tuple]:
    """Build ``lake_files`` rows from a mapping of file path to content."""
    return [
        (path, "2025-01-01", data.encode() if isinstance(data, str) else data)
        for path, data in contents.items()
    ]


def write_inputs(folder: Path, **tables) -> str:
    """Write all input tables to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.pop(table, [])),
            folder / f"{table}.parquet",
        )
    assert not tables
    return str(folder)


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset of tuples, converting dates and timestamps to strings."""
    return Counter(
        _to_hashable(row)
        for row in (df.select(*columns) if columns else df).toArrow().to_pylist()
    )


def multiset(*rows: tuple) -> Counter:
    return Counter(rows)


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@contextlib.contextmanager
def written_plans():
    """Yield a list that captures the physical plan of every Parquet or JSON write within the block."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "json"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names and rows match, ignoring row order, with a float tolerance of about 1e-6."""
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(map(_to_hashable, table.to_pylist())) for table in (actual, expected)
    )
    extra, missing = (
        sorted(rows.elements(), key=_sort_key_ignoring_floats)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(
        missing
    ), f"extra rows such as {extra[:3]}, missing rows such as {missing[:3]}"
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(extra, missing)
        if not _is_close(actual_row, expected_row)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def _to_hashable(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    if isinstance(value, datetime.date):
        return str(value)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _sort_key_ignoring_floats(value) -> str:
    if isinstance(value, tuple):
        return str([_sort_key_ignoring_floats(item) for item in value])
    return "" if isinstance(value, float) else repr(value)


def _is_close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=1.01e-6)
    return a == b

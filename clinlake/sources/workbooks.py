"""Read spreadsheets as *sheet rows*: one DataFrame row per non-empty row of a sheet, regardless of workbook layout.

Tasks only decode cell values. Header detection, type inference and further processing are in ``operators.sheets``.
"""

from __future__ import annotations

import itertools
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clinlake.operators.skew import repartition_across_cores
from clinlake.sources.xlsx import DECODE_ERRORS, Workbook

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row 1 is emitted for every sheet, even if empty. An unreadable workbook yields one row, with sheet 0 and an error.
# ``place`` is the zero-based index of the rows read from a workbook. Unlike ``row_no``, it has no gaps.
_SHEET_ROW = (
    "place int, sheet_no int, sheet_name string, row_no int, "
    "cells array<struct<position:int,kind:string,text:string,number:double>>, error string"
)
_BATCH_ROWS = 10_000


def read_all_sheets(files: DataFrame) -> DataFrame:
    """Read every sheet of every file, keyed by ``file_path``. Also supports streaming DataFrames."""
    return _decode_workbooks(files.select("file_path", "content"), "file_path").drop(
        "place"
    )


def read_registered_sheets(registry: DataFrame, files: DataFrame) -> DataFrame:
    """Read each spreadsheet source's registered sheet (the first, by default), keyed by ``source_name``."""
    sources = registry.filter(F.col("source_type") == "excel").select(
        "source_name", "file_path", "sheet_name"
    )
    # Unlike a left join, an inner and an anti join let Spark broadcast the registry and avoid moving file contents.
    matched_df = files.select("file_path", "content").join(sources, "file_path")
    missing_df = sources.join(files.select("file_path"), "file_path", "anti")
    return read_named_sheets(matched_df).unionByName(
        missing_df.select(
            "source_name", F.lit(0).alias("sheet_no"), F.lit("missing").alias("error")
        ),
        allowMissingColumns=True,
    )


def read_named_sheets(workbooks: DataFrame) -> DataFrame:
    """Read one sheet for each row of ``workbooks(source_name, sheet_name, content)``."""
    return _decode_workbooks(
        workbooks.select("source_name", "sheet_name", "content"), "source_name"
    )


def _decode_workbooks(workbooks: DataFrame, key: str) -> DataFrame:
    schema = StructType.fromDDL(f"{key} string, {_SHEET_ROW}")
    row_type = pa.struct(list(to_arrow_schema(schema)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        )
        rows = (
            (file[key], index, *row)
            for file in files
            for index, row in enumerate(_read_rows_or_error(file))
        )
        while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, row_type))

    return repartition_across_cores(workbooks, key).mapInArrow(decode, schema)


def _read_rows_or_error(workbook: dict) -> Iterable[tuple]:
    """Return either all rows of a workbook or a single error row, buffering at most one batch.

    Larger workbooks are validated in full and then decoded again, so a late failure produces no partial output.
    This matters for streams, which cannot retract emitted rows.
    """
    try:
        rows = _iter_sheet_rows(workbook)
        first_batch = list(itertools.islice(rows, _BATCH_ROWS))
        return _iter_sheet_rows(workbook) if sum(1 for _ in rows) else first_batch
    except DECODE_ERRORS:
        return [(0, None, None, None, "unreadable")]


def _iter_sheet_rows(workbook: dict) -> Iterator[tuple]:
    reader = Workbook(workbook["content"])
    sheets = [
        (sheet_no, name, part)
        for sheet_no, (name, part) in enumerate(reader.sheets, start=1)
    ]
    if "sheet_name" in workbook:
        sheets = [
            sheet for sheet in sheets if workbook["sheet_name"] in (None, sheet[1])
        ][:1]
    if not sheets:
        raise LookupError("No such sheet")
    for sheet_no, name, part in sheets:
        rows = reader.rows(part)
        first_row = next(rows, (1, []))
        for row_no, cells in itertools.chain(
            [(1, [])] if first_row[0] > 1 else [], [first_row], rows
        ):
            yield sheet_no, name, row_no, cells, None

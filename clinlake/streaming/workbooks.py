"""Streaming ingestion of spreadsheets from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from clinlake.operators.sheets import compute_sheet_sizes, with_extents
from clinlake.sources.files import filter_by_folder
from clinlake.sources.lake import Lake
from clinlake.sources.workbooks import read_all_sheets
from clinlake.streaming.jobs import StreamJob, append_to_parquet


def ingest(files_df: DataFrame, lake: Lake) -> StreamJob:
    """Append the rows of every sheet under ``workbooks/`` to the raw zone; a corrupt file produces one error row.

    The job's result contains the size of each stored sheet.
    """
    path = lake.raw("streamed_workbooks")
    sheet_rows_df = read_all_sheets(filter_by_folder(files_df, "workbooks"))

    def read_sheet_sizes() -> DataFrame:
        stored_df = lake.spark.read.schema(sheet_rows_df.schema).parquet(path)
        return compute_sheet_sizes(
            with_extents(stored_df), ["file_path", "sheet_no", "sheet_name"]
        ).drop("column_count")

    return StreamJob(
        lake.spark, [append_to_parquet(sheet_rows_df, path)], read_sheet_sizes
    )

"""The end-to-end batch pipeline, from the source registry to the monthly report."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinlake import storage
from clinlake.operators.allow_lists import refine_allow_lists
from clinlake.operators.bindings import standard_mapping, get_contributing_tables
from clinlake.operators.mapping import map_columns_combined
from clinlake.operators.pivot import build_pivot, build_pivot_parts
from clinlake.operators.schema import to_ddl, create_empty_df
from clinlake.plans.defaults import default_coder, default_encoder
from clinlake.plans.discovery import save_allow_lists
from clinlake.plans.ingestion import DATABASE_REPORT, ingest_extracts
from clinlake.plans.live import ingest_databases
from clinlake.plans.reports import ACTIVITY_REPORT, publish_activity, read_pivot
from clinlake.plans.workbooks import ingest_registered_sheets
from clinlake.sources.inputs import CLINICAL_TABLES, SCHEMAS, InputTables
from clinlake.sources.jdbc import Database, read_connections
from clinlake.sources.lake import (
    Lake,
    read_by_source,
    read_json,
    write_json,
    write_table,
)
from clinlake.sources.mappings import read_mapping, write_mapping
from clinlake.sources.progress import IngestionProgress
from clinlake.sources.reports import ENTRY_FIELDS, explode_report_columns, union_reports
from clinlake.sources.snapshots import scan_zone_tables

log = logging.getLogger(__name__)

STAGES = (
    "ingest",
    "refresh_allow_lists",
    "map_columns",
    "build_pivot",
    "publish_report",
)


def lake_daily_run(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str | None = None,
    registry_path: str | None = None,
    connections_path: str | None = None,
) -> DataFrame:
    """Ingest the databases, refresh allow-lists and mapping, build the pivot and publish the monthly report.

    The databases are read over JDBC if ``connections_path`` is set, and otherwise from their delivered extracts.
    Stages exchange data only through the lake, and each writes a completion marker. If the lake's last run didn't
    finish, this call resumes it after the last completed stage or, within ingestion, the last completed source.
    Otherwise it starts a new run.

    The refreshed registry is saved as ``metadata/source_registry.parquet``. Pass it as ``registry_path`` to apply its
    allow-lists in later runs.
    """
    lake = Lake(spark, lake_dir)
    databases = read_connections(connections_path) if connections_path else None
    run_dir = _get_or_create_run_dir(lake)
    progress = IngestionProgress(lake, f"{run_dir}/sources")
    run = DailyRun(
        InputTables(spark, input_dir, registry_path), lake, databases, progress
    )
    completed_stages = storage.list_names(spark, run_dir)
    for stage in STAGES:
        if stage in completed_stages:
            log.info("Stage %s is already done", stage)
            continue
        getattr(run, stage)()
        storage.touch(spark, f"{run_dir}/{stage}")
    return spark.read.parquet(lake.processed(ACTIVITY_REPORT))


def discover_all_sources(
    spark: SparkSession, input_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Ingest databases and spreadsheets, and save a single discovery report covering all source types."""
    inputs = InputTables(spark, input_dir)
    lake = Lake(spark, lake_dir)
    other_sources = inputs["source_registry"].filter(
        ~F.col("source_type").isin("postgres", "excel")
    )
    unsupported = other_sources.select(
        "source_name", F.lit("unsupported").alias("error")
    )
    database_report = ingest_extracts(inputs, IngestionProgress.start(lake))
    report = union_reports(
        [database_report, ingest_registered_sheets(inputs, lake), unsupported]
    )
    return write_json(report, lake.metadata("discovery_report")).drop("sample_data")


@dataclass(frozen=True)
class DailyRun:
    """The stages of the daily run."""

    inputs: InputTables
    lake: Lake
    databases: Sequence[Database] | None
    progress: IngestionProgress

    def ingest(self) -> None:
        if self.databases is None:
            ingest_extracts(self.inputs, self.progress)
        else:
            ingest_databases(self.inputs, self.databases, self.progress)

    def refresh_allow_lists(self) -> None:
        allow_lists = refine_allow_lists(self._report(), order="table_name")
        save_allow_lists(self.inputs["source_registry"], allow_lists, self.lake)

    def map_columns(self) -> None:
        """Write each source's column mapping, plus a standard mapping for extracts, which share a schema."""
        mapping = map_columns_combined(
            explode_report_columns(self._report()), default_encoder(self.inputs)
        )
        write_mapping(mapping, self.lake.metadata("mapping"))
        if self.databases is None:
            write_mapping(
                standard_mapping(self._snapshots_of_extracts),
                self.lake.metadata("extract_mapping"),
            )

    def build_pivot(self) -> None:
        spark, lake = self.lake.spark, self.lake
        if self.databases is None:
            mapping = read_mapping(spark, lake.metadata("extract_mapping"))
            raw_tables = self._snapshots_of_extracts
        else:
            mapping = read_mapping(spark, lake.metadata("mapping"))
            raw_tables = scan_zone_tables(
                spark,
                {name: lake.raw(name) for name in get_contributing_tables(mapping)},
            )
        write_table(
            build_pivot(
                build_pivot_parts(raw_tables, mapping), default_coder(self.inputs)
            ),
            lake.pivot(),
        )

    def publish_report(self) -> None:
        publish_activity(read_pivot(self.lake), self.lake)

    @functools.cached_property
    def _snapshots_of_extracts(self) -> dict[str, DataFrame]:
        """The clinical tables in the raw zone. A table this run failed to ingest is empty, even if files exist."""
        spark = self.lake.spark
        ingested = self._report().filter(
            F.isnull("error") & F.col("table_name").isin(*CLINICAL_TABLES)
        )
        ingested_names = ingested.agg(F.collect_set("table_name")).first()[0]
        schemas = {name: StructType.fromDDL(SCHEMAS[name]) for name in CLINICAL_TABLES}
        return {
            name: (
                read_by_source(spark, self.lake.raw(name), schema)
                if name in ingested_names
                else create_empty_df(spark, schema)
            )
            for name, schema in schemas.items()
        }

    def _report(self) -> DataFrame:
        return read_json(
            self.lake.spark, self.lake.metadata(DATABASE_REPORT), to_ddl(ENTRY_FIELDS)
        )


def _get_or_create_run_dir(lake: Lake) -> str:
    """Return the marker directory of the last run if it is incomplete, or the path for a new run."""
    runs_dir = lake.metadata("runs")
    last_run_id = max(
        (
            int(name)
            for name in storage.list_names(lake.spark, runs_dir)
            if name.isdigit()
        ),
        default=1,
    )
    is_complete = set(STAGES) <= set(
        storage.list_names(lake.spark, f"{runs_dir}/{last_run_id:06d}")
    )
    return f"{runs_dir}/{last_run_id + 1 if is_complete else last_run_id:06d}"

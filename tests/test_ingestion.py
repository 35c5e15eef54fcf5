"""Test single-scan ingestion, failure isolation and per-source resumption. All rows are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader

from clinlake import settings
from clinlake.plans import ingestion
from clinlake.plans.ingestion_sql import DISCOVER_AND_INGEST_DATABASES
from clinlake.sources import snapshots
from clinlake.sources.inputs import InputTables
from clinlake.sources.progress import REPORT_SCHEMA, IngestionProgress
from tests import awkward
from tests.support import (
    assert_same_rows,
    multiset,
    configured,
    connect_duckdb,
    create_df,
    collect_rows,
    write_inputs,
    written_plans,
)


def wanted(table: str, *sources: str):
    return create_df(
        "source_name string, table_name string", [(source, table) for source in sources]
    )


def write_database_inputs(folder: Path, num_sources: int) -> str:
    """Write inputs for ``num_sources`` databases, where the database at index n has n patients."""
    names = [f"s{i:02d}" for i in range(num_sources)]
    return write_inputs(
        folder,
        source_registry=[
            (name, "postgres", None, None, ["clinic_patient"]) for name in names
        ],
        catalog_tables=[
            (name, "public", "clinic_patient", "BASE TABLE", 1, True) for name in names
        ],
        clinic_patient=[
            (name, patient_id)
            for count, name in enumerate(names)
            for patient_id in range(count)
        ],
    )


def test_failing_sources_do_not_block_other_snapshots():
    sources = [f"s{i:03d}" for i in range(1_000)]
    written_sources = []
    failing_sources = set(sources[7::100])

    def append_batch(batch):
        if failing_sources.intersection(batch):
            raise PySparkException("made-up failure")
        written_sources.extend(batch)

    assert set(snapshots._isolate_failures(sources, append_batch)) == failing_sources
    assert written_sources == [
        source for source in sources if source not in failing_sources
    ]


def test_table_is_fully_scanned_once_and_sampled_from_one_file_per_source(
    spark, sample_dir, lake, monkeypatch
):
    inputs = InputTables(spark, sample_dir)
    table = "patient_evaluation"
    sources = [
        source for (source,) in inputs[table].select("source_name").distinct().collect()
    ]
    original_read = DataFrameReader.parquet
    read_paths = []
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.extend(paths)
        or original_read(reader, *paths),
    )
    with written_plans() as plans:
        outcomes = snapshots.copy_extracts(
            [table], lambda name: inputs[name], wanted(table, *sources), lake
        )
    (scan,) = re.findall("FileScan.*", "".join(plans))
    assert (
        "PushedFilters: [IsNotNull(source_name), GreaterThanOrEqual(source_name" in scan
    )
    assert sum("/part-" in path for path in read_paths) == len(sources)
    expected_counts = inputs[table].groupBy("source_name").count().selectExpr("*", "10")
    assert collect_rows(
        outcomes.selectExpr("source_name", "rows_written", "size(sample_data)")
    ) == collect_rows(expected_counts)


def test_resume_skips_completed_sources_and_overwrites_interrupted_source(
    spark, awkward_dir, lake, monkeypatch
):
    def list_raw_files() -> set[Path]:
        return set(Path(lake.root, "raw").rglob("*.parquet"))

    def finish_first_batch_only(progress, *args):
        if progress.has_reports():
            raise KeyboardInterrupt
        original_finish(progress, *args)

    original_finish = IngestionProgress.finish
    with configured(
        spark, {settings.MAX_SOURCES_PER_BATCH.key: 2}
    ), monkeypatch.context() as patch:
        patch.setattr(IngestionProgress, "finish", finish_first_batch_only)
        with pytest.raises(KeyboardInterrupt):
            ingestion.discover_and_ingest_databases(spark, awkward_dir, lake.root)
    interrupted_files = {
        file for file in list_raw_files() if file.parent.name == "source_folder=north"
    }
    completed_files = list_raw_files() - interrupted_files

    report = ingestion.resume_ingestion(spark, awkward_dir, lake.root)
    expected = (
        connect_duckdb(awkward_dir).sql(DISCOVER_AND_INGEST_DATABASES).to_arrow_table()
    )
    assert_same_rows(report.drop("run_no").toArrow(), expected)
    assert set(collect_rows(report.filter("run_no = 1"), "source_name")) == set(
        zip(awkward.SOURCES[1:])
    )
    assert (
        interrupted_files
        and completed_files
        and completed_files <= list_raw_files()
        and not interrupted_files & list_raw_files()
    )

    rows_before = collect_rows(report)
    files_before = list_raw_files()
    assert (
        collect_rows(ingestion.resume_ingestion(spark, awkward_dir, lake.root))
        == rows_before
        and list_raw_files() == files_before
    )


def test_stale_snapshot_is_removed_when_source_becomes_empty(spark, lake):
    before = create_df("source_name string, id long", [("a", 1), ("b", 2), ("c", 3)])
    snapshots.copy_extracts(["t"], lambda _: before, wanted("t", *"abc"), lake)
    after = create_df("source_name string, id long", [("a", 9), ("c", 4)])
    outcomes = snapshots.copy_extracts(
        ["t"], lambda _: after, wanted("t", *"bc"), lake, only=["b", "c"]
    )
    assert collect_rows(outcomes, "source_name", "rows_written") == multiset(("c", 1))
    assert collect_rows(
        spark.read.parquet(lake.raw("t")), "source_name", "id"
    ) == multiset(("a", 1), ("c", 4))


def test_large_registry_increases_batch_size_not_batch_count(
    spark, tmp_path, lake, monkeypatch
):
    original_copy = ingestion.copy_extracts
    batches = []
    monkeypatch.setattr(
        ingestion,
        "copy_extracts",
        lambda *args: batches.append(args) or original_copy(*args),
    )
    with configured(spark, {settings.MAX_SOURCES_PER_BATCH.key: 2}):
        report = ingestion.discover_and_ingest_databases(
            spark, write_database_inputs(tmp_path / "inputs", 19), lake.root
        )
    assert len(batches) == 4
    assert collect_rows(report, "source_name", "rows_written") == multiset(
        *((f"s{i:02d}", i) for i in range(19))
    )
    assert spark.read.parquet(lake.raw("clinic_patient")).count() == sum(range(19))


def test_resume_parses_saved_reports_once_to_find_pending_sources(
    spark, tmp_path, lake
):
    def discover(pending):
        assert collect_rows(pending, "source_name") == multiset(("s01",), ("s02",))
        assert not any(progress.reports_path in file for file in pending.inputFiles())
        raise KeyboardInterrupt

    progress = IngestionProgress.last(lake)
    create_df(REPORT_SCHEMA, [("s00", 1, b"[]")]).write.parquet(progress.reports_path)
    with pytest.raises(KeyboardInterrupt):
        ingestion.ingest(
            InputTables(spark, write_database_inputs(tmp_path / "inputs", 3))[
                "source_registry"
            ],
            discover,
            None,
            progress,
        )


def test_sample_rows_are_never_collected_to_driver(spark, lake, monkeypatch):
    df = create_df("source_name string, note string", [("a", "private")] * 12)
    original_collect, collected = type(df).collect, []
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.append(original_collect(self)) or collected[-1],
    )
    outcomes = snapshots.copy_extracts(["t"], lambda _: df, wanted("t", "a"), lake)
    assert "private" not in str(collected) and outcomes.inputFiles()
    assert collect_rows(outcomes, "rows_written", "sample_data") == multiset(
        (12, ('{"note":"private"}',) * 10)
    )


def test_later_batch_reads_only_its_own_source_partitions(spark, lake, monkeypatch):
    df = create_df("id long, source_name string", [(1, "a"), (2, "b"), (3, "c")])
    snapshots.copy_extracts(["t"], lambda _: df, wanted("t", "a", "c"), lake)
    original_read = DataFrameReader.parquet
    read_paths = []
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths, **options: read_paths.extend(paths)
        or original_read(reader, *paths, **options),
    )
    outcomes = snapshots.copy_extracts(
        ["t"], lambda _: df, wanted("t", "b"), lake, only=["b"]
    )
    assert collect_rows(outcomes, "source_name", "rows_written") == multiset(("b", 1))
    assert read_paths and all("/source_folder=b" in path for path in read_paths)
    assert collect_rows(
        spark.read.parquet(lake.raw("t")).drop("source_folder")
    ) == collect_rows(df)

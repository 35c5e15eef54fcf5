"""Tests for job interruptions, partial failures and reruns on the same lake. All rows are synthetic."""

import itertools
from pathlib import Path

import pytest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinlake import storage
from clinlake.operators import incremental
from clinlake.operators.versions import filter_active_patients
from clinlake.plans import daily, daily_sql, discovery, incremental_sql
from clinlake.plans.incremental import (
    incremental_activity_refresh,
    incremental_pivot_refresh,
)
from clinlake.plans.ingestion import discover_and_ingest_databases
from clinlake.plans.ingestion_sql import DISCOVER_AND_INGEST_DATABASES
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import SPARK_ERRORS, register_external_table, write_by_source
from clinlake.sources.snapshots import copy_extracts
from clinlake.sources.upserts import UpsertTable
from tests import awkward
from tests.support import (
    assert_same_rows,
    multiset,
    connect_duckdb,
    create_df,
    collect_rows,
    write_inputs,
    written_plans,
)


def inject_failure(df: DataFrame, condition: Column) -> DataFrame:
    return df.withColumn(
        "id", F.when(condition, F.raise_error("made-up failure")).otherwise(F.col("id"))
    )


def test_daily_run_resumes_after_interruption_and_restarts_after_completion(
    spark, awkward_dir, lake, monkeypatch
):
    completed_stages = []

    def make_interruptible(name, stage):
        def wrapper(*args):
            if len(completed_stages) > attempt:
                raise KeyboardInterrupt
            stage(*args)
            completed_stages.append(name)

        return wrapper

    stages = daily.STAGES
    for name in stages:
        monkeypatch.setattr(
            daily.DailyRun,
            name,
            make_interruptible(name, getattr(daily.DailyRun, name)),
        )
    for attempt in range(len(stages) - 1):
        with pytest.raises(KeyboardInterrupt):
            daily.lake_daily_run(spark, awkward_dir, lake.root)

    attempt = 2 * len(stages)
    expected = (
        connect_duckdb(awkward_dir).sql(daily_sql.LAKE_DAILY_RUN).to_arrow_table()
    )
    for run_count in (1, 2):
        assert_same_rows(
            daily.lake_daily_run(spark, awkward_dir, lake.root).toArrow(), expected
        )
        assert completed_stages == list(stages) * run_count


def test_daily_run_skips_missing_extract_and_ignores_its_stale_snapshot(
    spark, tmp_path, lake
):
    input_dir = write_inputs(
        tmp_path / "inputs", **(awkward.tables() | {"inpatient_stay": []})
    )
    expected = connect_duckdb(input_dir).sql(daily_sql.LAKE_DAILY_RUN).to_arrow_table()
    Path(input_dir, "inpatient_stay.parquet").unlink()
    write_by_source(
        create_df("inpatient_stay", awkward.tables()["inpatient_stay"]),
        lake.raw("inpatient_stay"),
    )

    assert_same_rows(
        daily.lake_daily_run(spark, input_dir, lake.root).toArrow(), expected
    )
    assert ("inpatient_stay",) in collect_rows(
        spark.read.json(lake.metadata("failed_tables")), "table_name"
    )


def test_resume_discovery_rediscovers_only_sources_with_corrupt_reports(
    spark, awkward_dir, lake
):
    first_run_rows = collect_rows(
        discovery.resume_discovery(spark, awkward_dir, lake.root).drop("origin")
    )
    report_files = sorted(Path(lake.metadata("source_reports")).iterdir())
    second_run_df = discovery.resume_discovery(spark, awkward_dir, lake.root)
    assert collect_rows(second_run_df.drop("origin")) == first_run_rows
    assert set(collect_rows(second_run_df, "origin")) == {("cache",)}
    assert sorted(Path(lake.metadata("source_reports")).iterdir()) == report_files

    # Simulate corruption by truncating the cached reports, so the affected sources are rediscovered.
    for file in Path(lake.metadata("source_reports")).glob("*.json"):
        file.write_bytes(file.read_bytes()[:-30])
        file.with_name(f".{file.name}.crc").unlink()
    third_run_df = discovery.resume_discovery(spark, awkward_dir, lake.root)
    assert collect_rows(third_run_df.drop("origin")) == first_run_rows
    assert ("fresh",) in collect_rows(third_run_df, "origin")


def test_registry_is_backed_up_and_can_be_refreshed_in_place(spark, lake):
    registry_df = create_df(
        "source_registry",
        [("a", "postgres", None, None, [], True), ("b", "postgres", None, None, ["t"])],
    )
    allow_lists_df = create_df(
        "source_name string, derived array<string>", [("a", ["ward"]), ("b", ["ward"])]
    )
    discovery.save_allow_lists(registry_df, allow_lists_df, lake)
    assert collect_rows(
        spark.read.parquet(lake.metadata("source_registry_backup.parquet"))
    ) == collect_rows(registry_df)

    metadata_tables = InputTables(spark, lake.metadata(""))
    discovery.save_allow_lists(metadata_tables["source_registry"], allow_lists_df, lake)
    refreshed_rows = collect_rows(
        metadata_tables["source_registry"], "tables_to_include", "disable_taln"
    )
    assert refreshed_rows == multiset((("ward",), True), (("t",), None))
    discovery.save_allow_lists(
        metadata_tables["source_registry"], allow_lists_df, lake, overwrite=True
    )
    assert set(
        collect_rows(metadata_tables["source_registry"], "tables_to_include")
    ) == {(("ward",),)}


def test_discovery_report_covers_all_source_types(spark, awkward_dir):
    report_df = daily.discover_all_sources(spark, awkward_dir)
    common_columns = "source_name, table_name, table_type, row_count, error"
    expected_tables = connect_duckdb(awkward_dir).sql(
        f"SELECT {common_columns} FROM ({DISCOVER_AND_INGEST_DATABASES}) WHERE table_name NOT NULL"
    )
    assert collect_rows(
        report_df.filter("table_name IS NOT NULL"), *common_columns.split(", ")
    ) == multiset(*expected_tables.fetchall())
    failures_df = report_df.filter("table_name IS NULL")
    expected_failures = multiset(
        ("silent", "unreachable"), ("sheet", "missing"), ("documents", "unsupported")
    )
    assert collect_rows(failures_df, "source_name", "error") == expected_failures


def test_failed_source_or_table_does_not_block_other_snapshots(
    spark, awkward_dir, lake
):
    healthy_source, failing_source, other_source = awkward.SOURCES
    stays_df = InputTables(spark, awkward_dir)["inpatient_stay"]
    requested_df = create_df(
        "source_name string, table_name string",
        itertools.product(awkward.SOURCES, ["stays", "lost"]),
    )
    copy_extracts(["stays"], lambda table: stays_df, requested_df, lake)

    partial_failure_df = inject_failure(
        stays_df, F.col("source_name") == failing_source
    )
    total_failure_df = inject_failure(stays_df, F.lit(True))
    results_df = copy_extracts(
        ["stays", "lost"],
        {"stays": partial_failure_df, "lost": total_failure_df}.get,
        requested_df,
        lake,
    )
    assert collect_rows(
        results_df.select("source_name", "table_name", F.isnull("error"))
    ) == multiset(
        *(
            (source, "stays", source in (healthy_source, other_source))
            for source in awkward.SOURCES
        ),
        *((source, "lost", False) for source in awkward.SOURCES),
    )
    actual_counts_df = results_df.filter("error IS NULL").select(
        "source_name", "rows_written", F.size("sample_data")
    )
    expected_counts_df = (
        stays_df.filter(F.col("source_name") != failing_source)
        .groupBy("source_name")
        .agg(F.count("*"), F.lit(10))
    )
    assert collect_rows(actual_counts_df) == collect_rows(expected_counts_df)
    snapshot_df = spark.read.parquet(lake.raw("stays"))
    assert collect_rows(snapshot_df, *stays_df.columns) == collect_rows(
        stays_df.filter(F.col("source_name") != failing_source)
    )


def test_ingestion_reports_errors_when_raw_zone_is_not_writable(
    spark, awkward_dir, lake
):
    Path(lake.root).mkdir()
    Path(lake.root, "raw").write_text("a file where the folder should be")
    report_df = discover_and_ingest_databases(spark, awkward_dir, lake.root).filter(
        "table_name = 'clinic_patient'"
    )
    results_df = report_df.selectExpr("left(error, 11)", "row_count", "rows_written")
    assert collect_rows(results_df) == {("copy failed", None, None): 3}
    assert (
        spark.read.json(lake.metadata("failed_tables"))
        .filter("table_name = 'clinic_patient'")
        .count()
        == 3
    )


def test_external_table_registration_is_idempotent_and_drop_preserves_data(spark, lake):
    df = create_df("source_name string, id bigint", [("007", 1), ("", 2)])
    write_by_source(df, lake.raw("visits"))
    for _ in range(2):
        register_external_table(spark, "visits", lake.raw("visits"), df.schema)
        assert collect_rows(spark.table("visits"), *df.columns) == collect_rows(df)
    spark.sql("DROP TABLE visits")
    assert spark.read.parquet(lake.raw("visits")).count() == 2

    df.write.saveAsTable("managed_visits")
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, "managed_visits", lake.raw("visits"), df.schema)


def test_upserts_replace_delete_and_compact(spark, lake):
    schema = "key string, value int"
    table = UpsertTable(spark, lake.processed("t"), schema, ["key"], compact_after=2)
    assert not collect_rows(table.read())
    table.upsert(
        create_df(schema, [("a", 1), ("a", 2), ("b", 1), (None, 1), ("c", 1)]), "first"
    )
    table.upsert(
        create_df(schema, [("a", 3), (None, 2)]),
        "10:00/x.y",
        removed=create_df(schema, [("a",), ("b",)]),
    )
    table.upsert(create_df(schema, [("a", 9)]), "10:00/x.y")
    assert collect_rows(table.read()) == multiset(("a", 3), (None, 2), ("c", 1))

    table.upsert(create_df(schema, [("b", 4)]))
    assert collect_rows(table.read()) == multiset(
        ("a", 3), ("b", 4), (None, 2), ("c", 1)
    )
    assert len({Path(file).parent.parent for file in table.read().inputFiles()}) == 1
    assert table.read(1).count() == 5
    assert collect_rows(table.keys_changed_since(2)) == multiset(("b",))


def test_key_lookup_reads_one_bucket_and_repeated_upserts_keep_storage_bounded(
    spark, lake
):
    schema = "id long, value long"
    table_dir = Path(lake.processed("t"))
    table = UpsertTable(spark, str(table_dir), schema, ["id"])
    expected = dict.fromkeys(range(100), -1)
    table.upsert(create_df(schema, expected.items()))
    for batch in range(50):
        expected[batch % 3] = batch
        table.upsert(create_df(schema, [(batch % 3, batch)]), f"batch-{batch}")
    assert collect_rows(table.read()) == multiset(*expected.items())
    assert (
        len(list(table_dir.glob("rows*"))) <= 16
        and len(list(table_dir.glob("_manifests/*.json"))) == 2
    )
    assert sum("rows0000" in file for file in table.read().inputFiles()) >= 5

    bucket_df = table.read(near=create_df("id int", [(1,)]))
    assert (1, 49) in collect_rows(bucket_df) and len(
        {Path(file).parent.name for file in bucket_df.inputFiles()}
    ) == 1
    with pytest.raises(LookupError, match="no longer kept"):
        table.read(1)


def test_truncated_manifest_falls_back_to_previous_version(spark, lake):
    table = UpsertTable(spark, lake.processed("t"), "id bigint", ["id"])
    table.upsert(spark.range(1))
    table.upsert(spark.range(5))
    storage.write_bytes(spark, f"{table.path}/_manifests/0.json", b"[2, 8")
    assert (table.version, collect_rows(table.read())) == (1, multiset((0,)))
    table.replace(spark.range(7, 8))
    assert collect_rows(table.read()) == multiset((7,))


def test_failed_upsert_preserves_last_committed_version(spark, lake):
    table = UpsertTable(spark, lake.processed("t"), "id bigint", ["id"])
    table.upsert(spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        table.upsert(inject_failure(spark.range(9), F.col("id") == 8))
    assert collect_rows(table.read()) == multiset((0,), (1,))
    table.upsert(spark.range(1, 3))
    assert collect_rows(table.read()) == multiset((0,), (1,), (2,))


def test_merging_extracts_is_order_independent_and_idempotent(spark, awkward_dir, lake):
    inputs = InputTables(spark, awkward_dir)
    table = incremental.patient_table(
        lake.processed("patients"), inputs["clinic_patient"]
    )
    for extract_filter in ("change_id >= 30", "change_id < 30", "change_id >= 30"):
        table.upsert(
            incremental.unapplied_changes(
                inputs["patient_changes"].filter(extract_filter), table
            )
        )
    expected = (
        connect_duckdb(awkward_dir)
        .sql(incremental_sql.UPSERT_PATIENT_CHANGES)
        .to_arrow_table()
    )
    assert_same_rows(filter_active_patients(table.read()).toArrow(), expected)
    assert table.keys_changed_since(3).isEmpty()


def test_pivot_refresh_rewrites_only_affected_patients(spark, tmp_path, lake):
    birth_date = "1990-01-01"
    input_dir = write_inputs(
        tmp_path / "inputs",
        clinic_patient=[
            ("s", id, name, birth_date)
            for id, name in enumerate(["Ana", "Ana", "Bo", "Cy", "Di"], 1)
        ],
        patient_evaluation=[("s", 1, 2), ("s", 2, 2), ("s", 3, 5)],
        patient_changes=[
            {"change_id": 1, "source_name": "s", "id": 1, "active": False},
            (2, "s", 0, "Bo", birth_date),
            (3, "s", 4, "Cy", birth_date, "only the gender changes"),
        ],
    )
    for _ in range(2):
        refreshed_df = incremental_pivot_refresh(spark, input_dir, lake.root)
        assert collect_rows(refreshed_df, "patient_id") == {
            ("s:0",): 1,
            ("s:2",): 2,
            ("s:4",): 1,
            ("s:5",): 1,
        }
    changed_keys_df = incremental.pivot_table(
        spark, lake.pivot("current_patients")
    ).keys_changed_since(1)
    assert collect_rows(changed_keys_df) == multiset(
        ("s:0",), ("s:1",), ("s:2",), ("s:3",)
    )


def test_pivot_is_written_without_shuffle(spark, lake):
    table = incremental.pivot_table(spark, lake.pivot())
    df = create_df(
        table.schema.toDDL(),
        [("s:1", "Ana"), ("s:1", "Ana"), ("s:2", "Bo"), ("s:3", "Cy")],
    )
    with written_plans() as plans:
        table.replace(df)
        table.upsert(
            create_df(table.schema.toDDL(), [("s:2", "Bob")]),
            removed=df.filter("name = 'Cy'"),
        )
    assert len(plans) == 2 and "Exchange" not in "".join(plans)
    assert collect_rows(table.read(), "patient_id", "name") == multiset(
        ("s:1", "Ana"), ("s:1", "Ana"), ("s:2", "Bob")
    )


def test_activity_refresh_writes_only_affected_month_partitions_and_is_idempotent(
    spark, tmp_path, lake
):
    evaluations = [
        ("s", 1, 1, "2025-01-05"),
        ("s", 2, 1, "2025-02-05"),
        ("s", 3, 1, "2025-02-06", "2025-12-01"),
    ]
    input_dir = write_inputs(tmp_path / "inputs", patient_evaluation=evaluations)
    for _ in range(2):
        report_df = incremental_activity_refresh(spark, input_dir, lake.root)
        counts = collect_rows(
            report_df, "month", "consultation_count", "added_consultations"
        )
        assert counts == multiset(("2025-01-01", 1, 0), ("2025-02-01", 2, 1))
    written_partitions = sorted(
        path.name
        for path in Path(lake.processed("activity_by_month")).glob("*/month=*")
    )
    assert written_partitions == [
        "month=2025-01-01",
        "month=2025-02-01",
        "month=2025-02-01",
    ]


def test_activity_refresh_includes_rows_arriving_after_future_dated_entry_and_cutoff_only_advances(
    spark, tmp_path, lake
):
    def run_refresh(run_name: str, cutoff: str, *entry_dates: str):
        rows = [
            ("s", id, 1, "2025-01-05", entry_date)
            for id, entry_date in enumerate(entry_dates)
        ]
        input_dir = write_inputs(tmp_path / run_name, patient_evaluation=rows)
        report_df = incremental_activity_refresh(spark, input_dir, lake.root, cutoff)
        return collect_rows(report_df, "consultation_count", "added_consultations")

    entry_dates = ["2025-01-05", "2099-01-01", "2025-12-09", "2026-01-02"]
    assert run_refresh("first", "2025-12-01", *entry_dates[:2]) == multiset((2, 1))
    assert run_refresh("second", "2025-12-01", *entry_dates[:3]) == multiset((3, 2))
    assert run_refresh("third", "2026-01-01", *entry_dates) == multiset((4, 2))
    with pytest.raises(ValueError, match="already settled"):
        run_refresh("fourth", "2025-12-01", *entry_dates)

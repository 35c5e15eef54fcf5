"""Each stream gets its rows shuffled over several files, is stopped half-way, and must end like its batch job."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from clinlake.plans import (
    coding_sql,
    dashboards_sql,
    identity_sql,
    incremental_sql,
    reports_sql,
    streams,
)
from clinlake.sources.files import stream_files
from clinlake.sources.inputs import SCHEMAS
from clinlake.streaming import workbooks
from clinlake.streaming.repeats import deduplicate_within_batches
from tests import awkward
from tests.spreadsheets import workbook
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    multiset,
    connect_duckdb,
    create_df,
    collect_rows,
    write_inputs,
)

INGESTED_EVALUATIONS_SQL = """
SELECT source_name,
       CASE WHEN patient_id IS NULL THEN 'no_patient' WHEN date IS NULL THEN 'no_date' ELSE 'stored' END AS outcome,
       date_trunc('month', date)::DATE AS month, count(DISTINCT id) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM patient_evaluation GROUP BY ALL"""

CASES = {
    streams.stream_ingest_evaluations: (
        ["patient_evaluation"],
        INGESTED_EVALUATIONS_SQL,
    ),
    streams.stream_latest_points: (
        ["patient_evaluation"],
        dashboards_sql.DASHBOARD_LATEST_POINTS,
    ),
    streams.stream_monthly_activity: (
        ["patient_evaluation", "inpatient_stay"],
        reports_sql.MONTHLY_ACTIVITY_BY_EVENT,
    ),
    streams.stream_code_diagnoses: (
        ["patient_evaluation"],
        f"SELECT * FROM ({coding_sql.CODE_DIAGNOSES}) WHERE score IS NOT NULL",
    ),
    streams.stream_patient_upserts: (
        ["patient_changes"],
        incremental_sql.UPSERT_PATIENT_CHANGES,
    ),
    streams.stream_duplicate_patients: (
        ["clinic_patient"],
        f"SELECT * EXCLUDE (row_count) FROM ({identity_sql.DUPLICATE_PATIENT_GROUPS}) WHERE patient_count > 1",
    ),
}


def delete_last_checkpoint_commits(root: str) -> None:
    """Leave each checkpoint as a crash would, after a batch was written and before that was recorded."""
    for commits in Path(root).rglob("_checkpoint/commits"):
        last = max(int(path.name) for path in commits.glob("[0-9]*"))
        for name in (str(last), f".{last}.crc"):
            (commits / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_a_stream_survives_a_crash_and_ends_like_its_batch_job(
    spark, tmp_path, lake, job
):
    def deliver(table: str, name: str, rows: list) -> None:
        (folder := tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[table], rows), folder / f"{name}.parquet"
        )

    streamed, statement = CASES[job]
    tables = awkward.tables()
    daily_weights = [
        ("north", 100 + day, 3, f"2024-03-{day:02d}", None, 1, day)
        for day in range(1, 31)
    ]
    tables["patient_evaluation"] += daily_weights
    for table, rows in tables.items():
        random.Random(2).shuffle(rows)
        deliver(table, "first", rows[::2] if table in streamed else rows)
    job(spark, str(tmp_path), lake.root)

    delete_last_checkpoint_commits(lake.root)
    for table in streamed:
        deliver(table, "second", tables[table][1::2] + tables[table][:20])
    assert_same_rows(
        job(spark, str(tmp_path), lake.root).toArrow(),
        connect_duckdb(tmp_path).sql(statement).to_arrow_table(),
    )


def test_seen_records_are_kept_on_disk_in_a_session_that_names_no_state_store(
    spark, tmp_path, lake
):
    folder = write_inputs(
        tmp_path / "inputs", patient_evaluation=[("s", 1, 1, "2025-01-05")] * 2
    )
    key = "spark.sql.streaming.stateStore.providerClass"
    chosen = spark.conf.get(key)
    spark.conf.unset(key)
    try:
        counts = streams.stream_monthly_activity(spark, folder, lake.root)
        assert spark.conf.get(key, None) is None
    finally:
        spark.conf.set(key, chosen)
    assert collect_rows(counts, "consultation_count") == multiset((1,))
    assert (
        "RocksDBStateStoreProvider"
        in next(Path(lake.root).rglob("_checkpoint/offsets/0")).read_text()
    )


def test_a_batch_of_counts_writes_one_file_per_bucket(spark, tmp_path, lake):
    visits = [("s", id, 1, "2025-01-05", None, id) for id in range(200)]
    counts = streams.stream_monthly_activity(
        spark, write_inputs(tmp_path / "in", patient_evaluation=visits), lake.root
    )
    folders = [Path(file).parent for file in counts.inputFiles()]
    assert counts.count() == 200 and len(folders) == len(set(folders))


def test_copies_are_thinned_before_the_shuffle_and_values_stay_unchanged():
    rows = create_df(
        "patient_evaluation", awkward.tables()["patient_evaluation"] * 3
    ).coalesce(1)
    assert collect_rows(deduplicate_within_batches(rows)) == multiset(
        *collect_rows(rows)
    )


def test_each_dropped_workbook_is_ingested_once(spark, tmp_path, lake):
    def catch_up():
        return workbooks.ingest(
            stream_files(spark, str(landing), files_per_batch=1), lake
        ).catch_up()

    (folder := (landing := tmp_path / "landing") / "workbooks").mkdir(parents=True)
    (folder / "a.xlsx").write_bytes(
        workbook({"visits": [["id", "hb"], [1, 12], [], [1]], "blank": []})
    )
    catch_up()

    delete_last_checkpoint_commits(lake.root)
    (folder / "b.xlsx").write_text("a made-up broken workbook")
    (landing / "elsewhere.xlsx").write_bytes(workbook({"ignored": []}))
    assert collect_rows(catch_up()) == multiset(
        ("workbooks/a.xlsx", 1, "visits", 2, 3, None),
        ("workbooks/a.xlsx", 2, "blank", 0, 0, None),
        ("workbooks/b.xlsx", 0, None, None, None, "unreadable"),
    )

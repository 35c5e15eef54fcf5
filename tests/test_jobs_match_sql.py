"""Test that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util

import pytest

from clinlake.cli import get_available_jobs
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    written_plans,
)

JOBS = get_available_jobs()


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

# Together, these jobs cover every operator that changes its plan when data is large or skewed.
SIZE_SENSITIVE_JOBS = [
    "build_mapped_pivot",
    "build_patient_pivot",
    "build_patient_pivot_outer",
    "check_consistency",
    "code_diagnoses_lexical",
    "discover_and_ingest_databases",
    "embed_diagnosis_texts",
    "fhir_conditions",
    "incremental_pivot_refresh",
    "master_patient_index",
    "patient_documents",
    "patient_history",
    "relink_evaluations",
    "uncoded_diagnosis_queue",
]


def check(spark, name: str, folder: str) -> None:
    with written_plans() as plans:
        result = JOBS[name](spark, folder)
    assert_same_rows(
        result.toArrow(),
        connect_duckdb(folder).sql(get_reference_sql(name)).to_arrow_table(),
    )
    plan = "".join([*plans, get_physical_plan(result)])
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "BroadcastNestedLoopJoin",
            "BatchEvalPython",
        )
        if operator in plan
    ]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_JOBS)
def test_matches_sql_with_large_data_plans(spark, awkward_dir, large_data_plans, name):
    check(spark, name, awkward_dir)

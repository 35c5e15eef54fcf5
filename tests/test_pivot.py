"""Tests for the patient pivot and the monthly activity report. All patients are synthetic."""

import json
import uuid
from pathlib import Path

import pytest

from clinlake import settings
from clinlake.operators.activity import monthly_activity
from clinlake.operators.bindings import (
    resolve_bindings,
    standard_bindings,
    standard_mapping,
)
from clinlake.operators.pivot import build_pivot, build_pivot_parts, add_visit_registers
from clinlake.plans.pivot import build_patient_pivot, build_pivot_with_workbooks
from clinlake.plans.reports import monthly_activity_report
from clinlake.sources.inputs import InputTables
from clinlake.sources.lake import SPARK_ERRORS
from clinlake.vocabulary import PIVOT_FIELDS
from tests.spreadsheets import workbook
from tests.support import (
    multiset,
    configured,
    build_file_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    write_inputs,
)


@pytest.fixture
def clinic(tmp_path) -> str:
    return write_inputs(
        tmp_path / "inputs",
        clinic_patient=[
            ("north", 1, "Ana", None, "f"),
            ("south", 1, "Bo", None, "Beatriz"),
        ],
        patient_evaluation=[
            {
                "source_name": source,
                "id": 5,
                "patient_id": 1,
                "date": "2024-01-05",
                "hb": "12",
                "info_diagnosis": "flu",
            }
            for source in ("north", "south")
        ],
        inpatient_stay=[
            ("north", 2, 1, "2024-01-06", None, 7),
            ("north", 1, 2, "2024-01-06", None, 8),
        ],
        word_vectors=[("flu", [1.0])],
    )


@pytest.mark.parametrize("merge_fields", [False, True])
def test_standard_mapping_resolves_to_standard_bindings(spark, clinic, merge_fields):
    tables = InputTables(spark, clinic).clinical()
    assert resolve_bindings(
        standard_mapping(tables), tables, merge_fields
    ) == standard_bindings(merge_fields)


@pytest.mark.parametrize(("born", "rekeyed"), [("1990-01-01", True), (None, False)])
def test_ids_are_rekeyed_to_uuids_only_when_an_identity_has_multiple_rows(
    born, rekeyed
):
    tables = {
        "clinic_patient": create_df(
            "clinic_patient", [("s", 1, "Ana", born), ("s", 2, "Bo", "1990-01-01")]
        ),
        "patient_evaluation": create_df(
            "patient_evaluation", [("s", id, 1) for id in range(2)]
        ),
        "inpatient_stay": create_df(
            "inpatient_stay", [("s", id, 1) for id in range(3)]
        ),
    }
    ana_id, bo_id = (
        str(uuid.uuid5(uuid.NAMESPACE_URL, key)) if rekeyed else key
        for key in ("s:1", "s:2")
    )
    pivot_df = build_pivot(build_pivot_parts(tables), coder=None)
    assert pivot_df.dtypes == list(PIVOT_FIELDS.items())
    assert collect_rows(pivot_df, "patient_id") == {(ana_id,): 6, (bo_id,): 1}


def test_skew_handling_applies_to_hot_keys_missing_from_patient_table(large_data_plans):
    tables = {
        "clinic_patient": create_df("clinic_patient", [("s", 1)]),
        "patient_evaluation": create_df(
            "patient_evaluation", [("s", id, 99) for id in range(20)]
        ),
    }
    pivot_df = build_pivot(build_pivot_parts(tables), coder=None)
    assert "_slice" in get_physical_plan(pivot_df)
    assert collect_rows(pivot_df, "patient_id") == multiset(("s:1",))


def test_pivot_applies_per_source_mappings_and_skips_unusable_tables(
    spark, clinic, lake, tmp_path
):
    id_field = {"fhir_field": "id"}
    name_field = {"fhir_field": "name.given"}
    mapping = {
        "*": {
            "clinic_patient": {"id": id_field, "name": name_field},
            "patient_evaluation": {
                "id": id_field,
                "PATIENT_ID": id_field,
                "info_diagnosis": {"fhir_field": "code"},
            },
            "inpatient_stay": {"id": id_field, "department_id": {"fhir_field": "name"}},
            "clinic_appointment": {
                "patient_id": id_field,
                "appointment_date": {"fhir_field": "period.start"},
            },
            "never_delivered": {
                "patient_id": id_field,
                "weight": {"fhir_field": "valueQuantity", "code": "29463-7"},
            },
        },
        "south": {
            "clinic_patient": {"id": id_field, "gender": name_field},
            "patient_evaluation": {
                "patient_id": id_field,
                "hb": {"fhir_field": "valueQuantity", "code": "29463-7"},
            },
        },
    }
    (mapping_path := tmp_path / "mapping.json").write_text(
        json.dumps(mapping, indent=2)
    )
    (codes_path := tmp_path / "codes.csv").write_text("cim10;libelle\nJ11;Flu\n")
    Path(clinic, "clinic_appointment.parquet").write_text("made-up corrupt file")

    pivot_df = build_patient_pivot(
        spark, clinic, lake.root, str(mapping_path), str(codes_path)
    )
    assert collect_rows(
        pivot_df, "patient_id", "name", "weight", "diagnosis_code", "ward_name"
    ) == multiset(
        ("north:1", "Ana", None, "J11", None), ("south:1", "Beatriz", 12.0, None, None)
    )


def test_register_visits_are_included_in_pivot_and_deduplicated(spark, tmp_path):
    birth_date = "1990-01-01"
    register_rows = [
        ["patient_id", "name", "birth_date", "diagnosis"],
        [1, "Ana", birth_date, "flu"],
        [2, "Bo", birth_date],
    ]
    register_rows.append([None, "Cy"])
    input_dir = write_inputs(
        tmp_path,
        source_registry=[("post", "excel", "workbooks/visits.xlsx")],
        lake_files=build_file_rows(
            {"workbooks/visits.xlsx": workbook({"visits": register_rows})}
        ),
        clinic_patient=[
            ("south", 1, "Ana", birth_date),
            ("north", 1, "Bo", birth_date),
        ],
        patient_evaluation=[
            {
                "source_name": "north",
                "id": 1,
                "patient_id": 1,
                "info_diagnosis": "tired",
            }
        ],
        code_list=[(1, "J11", "Flu")],
        word_vectors=[("flu", [1.0])],
    )
    pivot_df = build_pivot_with_workbooks(spark, input_dir)
    assert collect_rows(pivot_df, "patient_id", "diagnosis_code") == multiset(
        ("post:1", "J11"), ("north:1", "UNKNOWN")
    )


def test_pivot_drops_duplicate_register_patient_with_all_visits_and_accepts_mapped_headers(
    spark, tmp_path
):
    birth_date = "1990-01-01"
    register_rows = [
        [" N° Dossier", "name", "birth_date", "Poids (kg)", "HEIGHT"],
        [1, "Ana", birth_date, 50, 160],
    ]
    register_rows += [
        [1, "Ana", None, 51],
        [2, "Bo", birth_date, 70],
        [2, None, None, "71"],
    ]
    reviewed_mappings = [
        ("n° dossier", "Patient", "id"),
        ("poids (kg)", "Observation", "valueQuantity", "29463-7"),
    ]
    input_dir = write_inputs(
        tmp_path,
        source_registry=[("post", "excel", "workbooks/visits.xlsx")],
        lake_files=build_file_rows(
            {"workbooks/visits.xlsx": workbook({"visits": register_rows})}
        ),
        column_mappings=[
            ("post", "visits.xlsx", *entry) for entry in reviewed_mappings
        ],
        clinic_patient=[("north", 1, "Bo", birth_date)],
    )
    assert collect_rows(
        build_pivot_with_workbooks(spark, input_dir), "name", "weight", "height"
    ) == multiset(("Ana", 50.0, 160.0), ("Ana", 51.0, None), ("Bo", None, None))


def test_partner_id_is_not_used_as_patient_join_key():
    tables = {
        "clinic_patient": create_df("clinic_patient", [("s", 1, "Ana")]),
        "medical_shipment": create_df(
            "source_name string, id long, partner_id long, weight double",
            [("s", 1, 1, 950)],
        ),
    }
    pivot_df = build_pivot(
        build_pivot_parts(tables, standard_mapping(tables)), coder=None
    )
    assert collect_rows(pivot_df, "patient_id", "weight") == multiset(("s:1", None))


def test_pivot_parts_are_independent_of_input_column_order(spark, awkward_dir):
    tables = InputTables(spark, awkward_dir).clinical()
    reordered_tables = {
        name: df.select(df.columns[::-1]) for name, df in tables.items()
    }
    for original_df, reordered_df in zip(
        build_pivot_parts(tables), build_pivot_parts(reordered_tables), strict=True
    ):
        assert collect_rows(reordered_df, *original_df.columns) == collect_rows(
            original_df
        )


def test_tables_are_unioned_in_batches_when_plan_limit_is_exceeded(spark):
    tables = {
        f"patient_{n}": create_df(
            "source_name string, id long, name string", [(f"s{n}", 1, "A")]
        )
        for n in range(3)
    }
    targets = [("id", "Patient", "id"), ("name", "Patient", "name.given")]
    mapping_df = create_df(
        "column_mappings",
        [(f"s{n}", f"patient_{n}", *target) for n in range(3) for target in targets],
    )
    with configured(spark, {settings.PLAN_TABLES.key: 2}):
        (patients_df,) = build_pivot_parts(tables, mapping_df)
    assert collect_rows(patients_df, "patient_id") == multiset(
        ("s0:1",), ("s1:1",), ("s2:1",)
    )
    assert get_physical_plan(patients_df).count(") Scan parquet") == 2


@pytest.mark.parametrize(("merge_null_keys", "kept"), [(False, "12345"), (True, "135")])
def test_patients_with_null_keys_are_deduplicated_only_with_merge_null_keys(
    merge_null_keys, kept
):
    patients_df = create_df(
        "clinic_patient",
        [("s", 1), ("s", 2), ("s", 3, "Ana"), ("s", 4, "Ana"), ("s", 5, "Bo")],
    )
    pivot_df = build_pivot(
        build_pivot_parts({"clinic_patient": patients_df}),
        None,
        merge_null_keys=merge_null_keys,
    )
    assert collect_rows(pivot_df, "patient_id") == multiset(
        *((f"s:{id}",) for id in kept)
    )


def test_pivot_job_fails_on_invalid_mapping_or_missing_code_list(
    spark, clinic, lake, tmp_path
):
    (truncated_mapping_path := tmp_path / "mapping.json").write_text('{"north": {')
    with pytest.raises(ValueError, match="not a column mapping"):
        build_patient_pivot(
            spark, clinic, lake.root, mapping_path=str(truncated_mapping_path)
        )
    with pytest.raises(SPARK_ERRORS):
        build_patient_pivot(
            spark, clinic, lake.root, code_list_path=str(tmp_path / "absent.csv")
        )
    assert not Path(lake.pivot()).exists()


def test_activity_report_reads_stored_pivot_and_publishes_csv_without_header(
    spark, clinic, lake, tmp_path
):
    build_patient_pivot(spark, clinic, lake.root)
    monthly_activity_report(spark, str(tmp_path / "no inputs"), lake.root)
    files = Path(lake.published("monthly_activity")).glob("*.csv")
    lines = sorted(line for file in files for line in file.read_text().splitlines())
    assert lines == [",,0,1", "2024-01-01,,1,0", "2024-01-01,7,1,1"]


def test_monthly_activity_merges_null_key_groups_only_when_null_safe():
    rows = [
        ("2024-01-05", "2024-01-06", "A"),
        ("2024-01-20", None, "A"),
        ("2024-02-10", "2024-02-11", None),
    ]
    pivot_df = create_df(
        "date timestamp_ntz, admission_date timestamp_ntz, ward_name string", rows
    )
    january_row = ("2024-01-01", "A", 2, 1)
    assert collect_rows(monthly_activity(pivot_df)) == multiset(
        january_row,
        ("2024-02-01", None, 1, 0),
        ("2024-02-01", None, 0, 1),
        (None, "A", 0, 1),
    )
    merged_df = monthly_activity(pivot_df, drop_undated=True, null_safe=True)
    assert collect_rows(merged_df) == multiset(january_row, ("2024-02-01", None, 1, 1))


def test_register_patients_are_computed_only_once():
    schema = (
        "source_name string, patient_id string, name string, birth_date timestamp_ntz"
    )
    visits_df = create_df(
        schema, [("r", "r:1", name) for name in ("Ana", "Ana", "Anna")]
    )
    patients_df, _ = add_visit_registers(
        [create_df(schema, [("s", "s:1", "Bo")])], visits_df
    )
    assert "Aggregate" not in get_physical_plan(patients_df)
    assert collect_rows(patients_df, "patient_id", "name") == multiset(
        ("r:1", "Ana"), ("s:1", "Bo")
    )

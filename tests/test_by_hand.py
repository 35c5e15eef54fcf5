"""Test jobs on small synthetic inputs against manually computed results."""

from clinlake.plans import discovery, fhir, mapping, reports, sites
from tests.spreadsheets import workbook
from tests.support import multiset, build_file_rows, collect_rows, write_inputs

KEY = ("Patient", "id")
NAME = ("Patient", "name.given")
BORN = ("Patient", "birthDate")
WEIGHT = ("Observation", "valueQuantity", "29463-7")
SEEN = ("Observation", "effectiveDateTime")


def catalog(**tables: dict[str, str]) -> dict[str, list]:
    """Build the catalog input tables for a single source ``s``."""
    return {
        "catalog_tables": [
            ("s", "public", table, "BASE TABLE", None, True) for table in tables
        ],
        "catalog_columns": [
            ("s", "public", table, *column, position)
            for table, columns in tables.items()
            for position, column in enumerate(columns.items(), 1)
        ],
    }


def build_site_tables(
    *tables: tuple[str, str, dict[str, tuple], list[list]]
) -> dict[str, list]:
    inputs = {"site_columns": [], "column_mappings": [], "site_rows": []}
    for source, table, columns, rows in tables:
        inputs["site_columns"] += [
            (source, table, name, "text", position)
            for position, name in enumerate(columns, 1)
        ]
        inputs["column_mappings"] += [
            (source, table, name.lower(), *target) for name, target in columns.items()
        ]
        inputs["site_rows"] += [
            (len(inputs["site_rows"]) + offset, source, table, row)
            for offset, row in enumerate(rows)
        ]
    return inputs


TWO_SITES = build_site_tables(
    (
        "a",
        "Patients",
        {"Nom": NAME, "ID": KEY, "né.le": BORN},
        [["Ana", "1", "1990-01-01"]],
    ),
    (
        "a",
        "visite",
        {"id": KEY, "create_date": SEEN, "Poids": WEIGHT, "patient": KEY, "date": SEEN},
        [["7", "2024-06-01", " 61.5", "1", "2024-01-05T08:00:00"]],
    ),
    (
        "a",
        "shipment",
        {"id": KEY, "partner_id": KEY, "weight": WEIGHT},
        [["1", "1", "950"]],
    ),
    (
        "b",
        "patient",
        {"id": KEY, "val_1": NAME, "dob": BORN},
        [["1", "Bo"], ["2", "Ana", "1990-01-01"]],
    ),
    (
        "b",
        "exam",
        {"patient_id": KEY, "val_1": WEIGHT, "val_2": WEIGHT},
        [["1", "12,4", "+70"], ["2", "99"]],
    ),
)


def test_differently_named_columns_map_to_same_pivot_field(spark, tmp_path):
    pivot = sites.build_mapped_pivot(spark, write_inputs(tmp_path, **TWO_SITES))
    assert collect_rows(pivot, "patient_id", "name", "date", "weight") == multiset(
        ("a:1", "Ana", "2024-01-05 08:00:00", 61.5), ("b:1", "Bo", None, 70.0)
    )


def test_network_pivot_deduplicates_patients_across_source_types(spark, tmp_path):
    sheet_rows = [
        ["patient_id", "name", "birth_date", "bmi"],
        [1, "Ana", "1990-01-01", 30],
        [2, "Cy", "2001-01-01", 21],
    ]
    folder = write_inputs(
        tmp_path,
        **TWO_SITES,
        clinic_patient=[
            ("north", 1, "Ana", "1990-01-01"),
            ("north", 2, "Di"),
            ("south", 1, "Cy", "2001-01-01"),
        ],
        patient_evaluation=[
            {"source_name": "north", "id": 1, "patient_id": 2, "weight": 55, "bmi": 19}
        ],
        source_registry=[("post", "excel", "workbooks/visits.xlsx")],
        lake_files=build_file_rows(
            {"workbooks/visits.xlsx": workbook({"visits": sheet_rows})}
        ),
    )
    assert collect_rows(
        sites.build_network_pivot(spark, folder), "patient_id", "weight", "bmi"
    ) == multiset(
        ("a:1", 61.5, None),
        ("b:1", 70.0, None),
        ("north:2", 55.0, 19.0),
        ("post:2", None, 21.0),
    )


def test_schema_drift(spark, tmp_path):
    report = """[{"table_name": "visit", "columns": [{"name": "id", "type": "integer"}, {"name": "x", "type": "text"}]},
                 {"table_name": "gone", "columns": []}, {"table_name": "ward", "error": "denied"}]"""
    tables = catalog(
        visit={"id": "bigint", "hb": "text"}, ward={}, patient={}, ledger={}
    )
    folder = write_inputs(
        tmp_path, **tables, lake_files=build_file_rows({"reports/s.json": report})
    )
    assert collect_rows(
        discovery.schema_drift(spark, folder).drop("source_name")
    ) == multiset(
        ("visit", "id", "type_changed", "integer", "bigint"),
        ("visit", "x", "column_removed", "text", None),
        ("visit", "hb", "column_added", None, "text"),
        ("gone", None, "table_removed", None, None),
        ("patient", None, "table_added", None, None),
    )


def test_stale_allow_lists(spark, tmp_path):
    registry = [
        ("s", "postgres", None, None, ["patient", " Ledger", "gone", "gone", None])
    ]
    folder = write_inputs(
        tmp_path,
        **catalog(patient={}, ledger={}, Reward={}, stock={}),
        source_registry=registry,
    )
    assert collect_rows(
        discovery.audit_allow_lists(spark, folder).drop("source_name")
    ) == multiset(
        (" Ledger", "unknown", "ledger"),
        ("gone", "unknown", None),
        ("Reward", "unlisted", None),
    )


def test_pivot_field_sources(spark, tmp_path):
    tables = catalog(
        evaluation=dict.fromkeys(["create_date", "patient", "Date", "weight"], "text"),
        birth=dict.fromkeys(["patient_id", "date", "weight"], "text"),
        a_shipment=dict.fromkeys(["id", "partner_id", "weight", "name"], "text"),
    )
    result = mapping.pivot_field_sources(spark, write_inputs(tmp_path, **tables))
    assert result.count() == 17
    assert collect_rows(
        result.filter("table_count > 0").drop("source_name")
    ) == multiset(
        ("date", 1, "evaluation", ("create_date", "Date")),
        ("weight", 2, "birth", ("weight",)),
    )


def test_monthly_bed_days(spark, tmp_path):
    periods = [
        ("2024-01-30", "2024-02-03"),
        ("2024-02-02", "2024-02-02"),
        ("2024-02-03", "2024-03-01"),
    ]
    periods += [("2024-02-09", "2024-02-01"), ("2024-02-09", None)]
    stays = [("s", stay_id, 1, *period, 4) for stay_id, period in enumerate(periods)]
    assert collect_rows(
        reports.monthly_bed_days(
            spark, write_inputs(tmp_path, inpatient_stay=stays + stays[:1])
        )
    ) == multiset(
        ("s", "2024-01-01", "4", 2, 1, 1), ("s", "2024-02-01", "4", 2 + 1 + 27, 3, 2)
    )


def test_fhir_locations(spark, tmp_path):
    folder = write_inputs(
        tmp_path,
        patient_evaluation=[("s", 1, 1, "2024-03-01", None, 4)] * 2
        + [("s", 2, 1, "2024-03-02")],
        clinic_appointment=[("s", 1, 1, "2024-05-01", 4), ("t", 1, 1, "2024-06-01", 4)],
        inpatient_stay=[("s", 1, 1, "2024-01-30", "2024-12-03", 4)],
    )
    assert collect_rows(fhir.fhir_locations(spark, folder)) == multiset(
        ("s:4", "s", "4", 3, "2024-01-30 00:00:00", "2024-05-01 00:00:00"),
        ("t:4", "t", "4", 1, "2024-06-01 00:00:00", "2024-06-01 00:00:00"),
    )

"""Small input tables of edge-case values that are likely to break a job.

All people, card numbers, diseases and corrupt files here are synthetic test data.
"""

from __future__ import annotations

import itertools
import json
import random

from tests.support import build_file_rows

SOURCES = ["north", "007", "Hôpital / Sud=1%"]
NAN, INFINITY = float("nan"), float("inf")

_CONCEPTS = [
    ("fever", "fièvre"),
    ("cough", "toux"),
    ("acute",),
    ("chronic",),
    ("patient", "malade", "id"),
    ("date", "effectivedatetime"),
    ("name", "nom", "ward"),
    ("given", "prénom"),
    ("weight", "valuequantity", "hb"),
    ("hiv", "valuecodeableconcept"),
    ("diagnosis", "code"),
    ("birthdate", "naissance"),
    ("gender", "sexe"),
]
_PATIENT_NAMES = [
    None,
    "",
    " ",
    "Ana Diaz",
    "Ana Diaz",
    "ana  diaz ",
    "Ana Dias",
    "Aná Diaz",
    "Diaz Ana",
    "Ana\tDiaz",
]
_PATIENT_NAMES += ["𝒜na", "Bo"]
_BIRTH_DATES = [
    None,
    "1901-01-01",
    "1990-01-01",
    "1990-01-01",
    "1990-01-01",
    "2020-02-29",
]
_ID_NUMBERS = [None, None, "", "K-000", "k 12", "K-12", "012", "13", "14", "sans"]
_TIMESTAMPS = [
    None,
    "2023-12-31 23:59:59.999999",
    "2024-01-01 00:00:00",
    "2024-01-01 00:00:00",
    "2024-09-08 00:30:00",
    "2025-02-28 12:00:00",
    "2025-03-01 00:00:00",
    "2025-12-01 00:00:00",
    "1989-06-01 08:00:00",
    "2099-01-01 00:00:00",
]
_STAY_DATES = [
    None,
    "2024-01-31",
    "2024-02-01",
    "2024-02-29",
    "2024-09-08",
    "2025-01-01",
]
_NUMBERS = [None, 0.0, -1.0, 0.3, 2.5, 7.0, 8.0, 300.0, 2499.0, NAN, INFINITY]
_NUMERIC_STRINGS = [
    None,
    "",
    " 12.5 ",
    "+7",
    "-0.5",
    "12,4",
    "1e3",
    "NaN",
    "11\n",
    "1d",
    ".",
    "١٢",
]
_TEXTS = [
    None,
    "",
    " ",
    "fever",
    "FIÈVRE acute",
    "toux_chronic",
    "cough\ncough fever",
    "fevr",
    "fever nofever",
    "42",
]
_CODES = [
    None,
    "",
    "a00",
    " b201 ",
    "B20.1",
    "B20,12",
    "B20.",
    "B2",
    "C50.123",
    "D49",
    "Z99\n",
    "É10",
]
_DELIVERY_DATES = [
    None,
    "",
    " 2024-02-29 ",
    "2023-02-29",
    "29/02/2024",
    "01-03-2024",
    "20240301",
    "2024-03-01T23:59:59",
]
_DELIVERY_DATES += [
    "2024-03-01 24:00:00",
    "1899-12-31",
    "2100-01-01",
    "1/3/2024",
    "2024-03",
    "2024-03-01\n",
]
_TEST_RESULTS = [None, "", " POS", "neg"]
_COLUMNS = [
    "id",
    "ID",
    "patient",
    "Patient_Id",
    "patientXid",
    "name",
    "nom_prénom",
    "date",
    "create_date",
    "naissance",
]
_COLUMNS += [
    "birth_weight",
    "dashboard_id",
    "hbsag_hiv",
    "hiv",
    "sexe",
    "ward_name",
    "diagnosis",
    "a.b",
    " weight",
]
_TYPES = [
    "integer",
    "text",
    "character varying",
    "numeric",
    "double precision",
    "date",
    "TIMESTAMP",
]
_CLINICAL_TABLES = [
    "clinic_patient",
    "patient_evaluation",
    "clinic_appointment",
    "inpatient_stay",
    "perinatal_record",
]


def tables() -> dict[str, list]:
    rng = random.Random(7)
    generated = {
        **_generate_clinical_tables(rng),
        **_generate_catalog_tables(rng),
        **_generate_site_tables(rng),
    }
    return {
        **generated,
        **_build_reference_tables(),
        "lake_files": _build_report_files(),
        "workbook_options": [("sheet", False)],
    }


def _generate_clinical_tables(rng: random.Random) -> dict[str, list]:
    def generate_rows(rows_per_source: int, *value_pools: list) -> list[tuple]:
        rows = [
            (source, row_id, *map(rng.choice, value_pools))
            for source in SOURCES
            for row_id in range(1, rows_per_source + 1)
        ]
        return rows + rng.sample(rows, 3) + [rows[0]] * 4

    patient_values = (
        _PATIENT_NAMES,
        _BIRTH_DATES,
        [None, " M ", "Féminin", "?", " "],
        _ID_NUMBERS,
        _TIMESTAMPS,
    )
    patient_ids = [None, 99, *[2] * 6, *range(1, 13)]
    ward_ids = [None, 1, 10]
    counts = [None, 0, 3]
    long_text = "acute " * 500 + "cough " * 2_000
    changes = [
        (
            change_id,
            rng.choice(SOURCES),
            rng.choice(patient_ids[1:]),
            *map(rng.choice, patient_values),
        )
        + (rng.choice([None, True, True, False]), "2025-11-05")
        for change_id in range(60)
    ]
    measurements = (
        [None, "0.00", "-1.00", "70.25"],
        _NUMBERS,
        _NUMBERS,
        _NUMERIC_STRINGS,
    )
    return {
        "clinic_patient": generate_rows(30, *patient_values),
        "patient_evaluation": generate_rows(
            70,
            patient_ids,
            _TIMESTAMPS,
            _TIMESTAMPS,
            ward_ids,
            *measurements,
            [*_TEXTS, long_text],
            _CODES,
        ),
        "clinic_appointment": generate_rows(
            12,
            patient_ids,
            _TIMESTAMPS,
            ward_ids,
            [None, "", " DONE ", "cancel", "no_show", "draft"],
        ),
        "inpatient_stay": generate_rows(
            10, patient_ids, _STAY_DATES, _STAY_DATES, ward_ids, _TIMESTAMPS
        ),
        "perinatal_record": generate_rows(
            14,
            [None, *range(1, 30)],
            _DELIVERY_DATES,
            _NUMBERS,
            _NUMBERS,
            counts,
            counts,
            counts,
            _TEST_RESULTS,
        ),
        "patient_changes": changes
        + changes[:5]
        + [(change[0] + 100, *change[1:]) for change in changes[:9]],
    }


def _generate_catalog_tables(rng: random.Random) -> dict[str, list]:
    configured_tables = [
        *_CLINICAL_TABLES[:3],
        "clinic_patient",
        None,
        " REWARD ",
        "gone",
        "malade",
    ]
    registry = [
        (SOURCES[0], "postgres", None, None, None, True),
        (SOURCES[1], "postgres", None, None, configured_tables, None),
        (SOURCES[2], "postgres", None, None, [], None),
        ("silent", "postgres"),
        ("only_null", "postgres", None, None, [None]),
        ("sheet", "excel", "workbooks/sheet/gone.xlsx"),
        ("documents", "mongodb", None, None, []),
    ]
    table_rows, column_rows = [], []
    for source in [*SOURCES, "only_null", "unregistered"]:
        other_tables = [
            (name, "public")
            for name in (
                "Reward",
                "reward",
                "malade",
                "healthXservice",
                "ledger",
                "ward list",
            )
        ]
        for name, schema in [
            *((name, "public") for name in _CLINICAL_TABLES),
            *other_tables,
            ("ledger", "audit"),
        ]:
            table_type = (
                "BASE TABLE"
                if name in _CLINICAL_TABLES
                else rng.choice(["BASE TABLE", "VIEW", "VIEW", "FOREIGN"])
            )
            readable = (source, name) not in [
                (SOURCES[0], "perinatal_record"),
                (SOURCES[2], "malade"),
            ]
            table_rows.append(
                (
                    source,
                    schema,
                    name,
                    table_type,
                    rng.choice([None, -1, 100_000, 100_001]),
                    readable,
                )
            )
            for position in rng.sample(range(1, 40), rng.choice([0, 4, 9])):
                column_rows.append(
                    (
                        source,
                        schema,
                        name,
                        rng.choice(_COLUMNS),
                        rng.choice(_TYPES),
                        position,
                    )
                )
    return {
        "source_registry": registry,
        "catalog_tables": table_rows,
        "catalog_columns": column_rows,
    }


def _generate_site_tables(rng: random.Random) -> dict[str, list]:
    ids = [None, "", " 1", *"1122334"]
    numbers = [*_NUMERIC_STRINGS, "2.9", "-2.9", "2147483648"]
    timestamps = [*_DELIVERY_DATES, "0000-01-01", "2024-03-01 10:00:00"]
    key_columns = [
        (name, "Patient", "id", None, ids)
        for name in ("ID", "partner_id", "Patient", "patient_id")
    ]
    demographic_columns = [
        ("Nom", "Patient", "name.given", None, _PATIENT_NAMES[:5]),
        ("dob", "Patient", "birthDate", None, _BIRTH_DATES[:3]),
    ]
    value_columns = [
        *(
            (name, "Observation", "effectiveDateTime", None, timestamps)
            for name in ("Create_Date", "date", "jour")
        ),
        *(
            (name, "Encounter", "period.start", None, timestamps)
            for name in ("date_from", "appointment_date")
        ),
        *(
            (name, "Condition", "code", None, _TEXTS)
            for name in ("diagnosis", "INFO_DIAGNOSIS")
        ),
        *(
            (name, "Observation", "valueQuantity", "8302-2", numbers)
            for name in ("val.1", "birth_height", "taille")
        ),
        *(
            (name, "Observation", "valueQuantity", "11612-9", numbers)
            for name in ("gravida_number", "menarche")
        ),
        ("ward_name", "Location", "name", None, _TEXTS),
        ("department_id", "Organization", "name", None, ids),
        ("vih", "Observation", "valueCodeableConcept", "55277-8", _TEST_RESULTS),
        ("unmapped", None, None, None, _TEXTS),
    ]
    base_columns = {
        "a_patient_tag": key_columns[:1],
        "Patients": [*key_columns[:2], *demographic_columns],
        "inpatient": key_columns,
        "appointment": key_columns[3:],
        "shipment": key_columns[:2],
        "visit": [key_columns[2], demographic_columns[0]],
    }
    column_rows = []
    mappings = [(SOURCES[0], "never_delivered", "patient", "Patient", "id")]
    rows = []
    for source, table in itertools.product([*SOURCES, "no_patients"], base_columns):
        table_columns = base_columns[table] + rng.sample(
            value_columns, 1 if table == "Patients" else 9
        )
        if table == "Patients":
            omitted_columns = {
                SOURCES[1]: demographic_columns[:1],
                "no_patients": demographic_columns,
            }.get(source, [])
            table_columns = [
                column for column in table_columns if column not in omitted_columns
            ]
        rng.shuffle(table_columns)
        column_rows += [
            (source, table, column[0], "text", position)
            for position, column in enumerate(table_columns, 1)
        ]
        mappings += [
            (source, table, column[0].lower(), *column[1:4])
            for column in table_columns
            if column[1]
        ]
        for _ in range(0 if (source, table) == (SOURCES[2], "appointment") else 12):
            cells = [rng.choice(column[4]) for column in table_columns]
            rows.append(
                (len(rows), source, table, rng.choice([None, cells[:4], *[cells] * 10]))
            )
    return {
        "site_columns": column_rows,
        "column_mappings": mappings,
        "site_rows": rows + rng.sample(rows, 20),
    }


def _build_reference_tables() -> dict[str, list]:
    def build_vector(concept_index: int, scale: float) -> list[float]:
        return [scale * (dim == concept_index) for dim in range(len(_CONCEPTS))]

    word_vectors = [
        (word, build_vector(concept_index, 1 + rank / 4))
        for concept_index, synonyms in enumerate(_CONCEPTS)
        for rank, word in enumerate(synonyms)
    ]
    code_list = [
        (9, "A01", "Fever"),
        (3, "A00", "fièvre"),
        (4, "B20.1", None),
        (5, "B20.1", "Chronic cough"),
        (6, "B20.1", "cough"),
        (7, None, "acute fever"),
        (8, "D49", "acute; fever"),
        (10, "Z00", "nothing known"),
        (2, None, None, "I", "A00-B49", None),
        (1, None, None, "II", "B20-C99", "Overlaps the next line"),
        (11, None, None, "III", "Z99-D00", "Reversed"),
        (12, None, None, "IV", "D00 - Z99", "Malformed"),
    ]
    return {
        "word_vectors": [*word_vectors, ("nofever", build_vector(0, -1))],
        "code_list": code_list,
    }


def _build_report_files() -> list[tuple]:
    def build_entry(table: str, *columns: tuple[str, str]) -> dict:
        column_metadata = [{"name": name, "type": dtype} for name, dtype in columns]
        return {
            "table_name": table,
            "table_type": "VIEW",
            "columns": column_metadata,
            "row_count": 2,
            "sample_data": [{}],
        }

    report = [
        build_entry("clinic_patient", ("gone", "text")),
        {"table_name": "reward", "error": 'line one\n"line two"'},
        build_entry(
            "clinic_patient",
            ("ID", "integer"),
            ("id", "date"),
            ("id", "text"),
            ("hiv", "StringType()"),
        ),
        build_entry(
            "patient_evaluation",
            ("Date", "timestamp"),
            ("weight", "DoubleType()"),
            ("nom_prénom", "text"),
        ),
        {"table_name": "patient_evaluation", "error": ""},
        {"error": "connection lost"},
        build_entry("old_ward"),
        {"table_name": "ledger", "columns": None, "error": None},
        {},
    ]
    return build_file_rows(
        {
            f"reports/{SOURCES[0]}.json": json.dumps(report, indent=1),
            f"reports/{SOURCES[1]}.json": json.dumps(report)[:-9],
            "reports/only_null.json": json.dumps(report[0]),
            "reports/sheet.json": " [ ] ",
            "reports/documents.json": b'[{"table_name": "patient\xff"}]',
            "reports/unregistered.json": json.dumps(report, ensure_ascii=False),
            "reports/scalars.json": "[{}, 1]",
            "reports/nulls.json": "[null]",
            "reports/trailing.json": "[{}]]",
            "reports/empty.json": "",
            "reports/notes.txt": "[{}]",
        }
    )

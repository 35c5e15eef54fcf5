"""Test the CSV and JSON readers for landed files. The corrupt files and disease entries are synthetic."""

import csv
import io
import json
import random

import pytest

from clinlake.plans.coding import load_code_lists
from clinlake.plans.mapping import load_fhir_mappings
from clinlake.sources.code_lists import read_code_list, scan_code_lists
from clinlake.sources.files import scan_files
from clinlake.sources.inputs import InputTables
from clinlake.sources.mappings import (
    MAPPING_COLUMNS,
    read_mapping,
    scan_mappings,
    write_mapping,
)
from clinlake.sources.reports import scan_combined_reports, scan_reports
from tests.support import (
    multiset,
    connect_duckdb,
    build_file_rows,
    create_df,
    collect_rows,
)


def read_landing_files(folder: str, prefix: str) -> list[tuple[str, bytes]]:
    return (
        connect_duckdb(folder)
        .sql(
            f"SELECT file_path, content FROM lake_files WHERE file_path LIKE '{prefix}/%'"
        )
        .fetchall()
    )


def code_rows(path: str, content: bytes) -> list[tuple]:
    csv.field_size_limit(len(content) + 1)
    try:
        header, *records = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), delimiter=";"
        )
        code_index = max(i for i, name in enumerate(header) if "cim10" in name.lower())
        description_index = max(
            i
            for i, name in enumerate(header)
            if "libelle" in name.lower() or "lib_long" in name.lower()
        )
    except ValueError:
        return [(path, None, None, "rejected")]
    padded = (record + [""] * len(header) for record in records)
    return [
        (path, record[code_index] or None, record[description_index], None)
        for record in padded
        if record[description_index]
    ]


def mapping_rows(path: str, content: bytes) -> list[tuple]:
    def items_or_placeholder(value: dict) -> list[tuple]:
        return list(value.items()) or [(None, {})]

    try:
        return [
            (path, source, table, column, *map(target.get, MAPPING_COLUMNS[3:]), True)
            for source, tables in items_or_placeholder(json.loads(content.decode()))
            for table, columns in items_or_placeholder(tables)
            for column, target in items_or_placeholder(columns)
        ]
    except (ValueError, AttributeError):
        return [(path, *[None] * 6, False)]


def build_expected_rows(parse, file_rows) -> dict:
    return multiset(
        *(row for path, *_, content in file_rows for row in parse(path, content))
    )


def test_sample_code_list_parsing_matches_csv_module(spark, sample_dir):
    assert collect_rows(load_code_lists(spark, sample_dir)) == build_expected_rows(
        code_rows, read_landing_files(sample_dir, "codes")
    )


def test_fuzzed_and_edge_case_parsing_matches_csv_module():
    rng = random.Random(5)
    tokens = ["a", "é ", ";", ";", '"', '""', "\n", "\r\n"]
    texts = {
        f"random{n}": "cim10;libelle\n" + "".join(rng.choices(tokens, k=30))
        for n in range(300)
    }
    file_rows = build_file_rows(
        texts
        | {
            "marked": '﻿"LIB_LONG";cim10_parent;"Code_CIM10"\r\n"two\nlines; ""quoted""";A;A1\r\n\r\n x ;;\r\n',
            "long": "cim10;libelle\nA00;" + '"' + 'fever"" ' * 20_000 + '"',
            "header only": "cim10;libelle",
            "no code": "code;libelle\nA00;fever",
            "not utf-8": "cim10;libelle\nA00;fièvre".encode("latin-1"),
            "empty": "",
        }
    )
    assert collect_rows(
        scan_code_lists(create_df("lake_files", file_rows)).drop("line_no")
    ) == build_expected_rows(code_rows, file_rows)


def test_codes_and_descriptions_remain_aligned(spark, tmp_path):
    (tmp_path / "codes.csv").write_text("code_cim10;libelle\nA01;\nJ45;Asthme\n")
    (tmp_path / "other.csv").write_text("code;titre\nJ45;Asthme\n")
    assert collect_rows(read_code_list(spark, str(tmp_path / "codes.csv"))) == multiset(
        (2, "J45", "Asthme")
    )
    with pytest.raises(ValueError, match="no codes"):
        read_code_list(spark, str(tmp_path / "other.csv"))


def test_sample_mapping_parsing_matches_json_module(spark, sample_dir):
    assert collect_rows(load_fhir_mappings(spark, sample_dir)) == build_expected_rows(
        mapping_rows, read_landing_files(sample_dir, "mappings")
    )


def test_empty_duplicate_and_corrupt_mappings():
    texts = ["{}", '{"s": {}}', '{"s": {"t": {}}}', '{"s": {"t": {"c": {}}}}']
    texts += ["", "[]", "null", "{} x", "{}}", "{'s': {}}", '{"s": {"t": {']
    texts += [
        '{"s": null}',
        '{"s": {"t": []}}',
        '{"s": {"t": {"c": "id"}}}',
        '{"s": {"t": {"c": null}}}',
    ]
    texts += [
        '{"s": {"t": {"\\u00e9": {"code": "1"}, "é": {"fhir_field": "id", "note": [1]}}}}',
        b'{"\xff": {}}',
    ]
    file_rows = build_file_rows({str(i): text for i, text in enumerate(texts)})
    assert collect_rows(
        scan_mappings(create_df("lake_files", file_rows).drop("modified_at"))
    ) == build_expected_rows(mapping_rows, file_rows)


def test_mapping_round_trip_preserves_tables_without_mapped_columns(spark, lake):
    mapped_row = ("s", 't"1', "hb", "Observation", "valueQuantity", "718-7")
    rows = [mapped_row, mapped_row, ("s", 't"1', "note"), ("s", "ledger", "amount")]
    write_mapping(
        create_df(", ".join(f"{name} string" for name in MAPPING_COLUMNS), rows),
        lake.metadata("mapping"),
    )
    assert collect_rows(read_mapping(spark, lake.metadata("mapping"))) == multiset(
        mapped_row, ("s", "ledger", *[None] * 4)
    )


def test_type_mismatch_nulls_only_affected_field():
    report = '[{"table_name": "a", "row_count": "many", "columns": [1, {}]}, {"table_name": "b", "row_count": 2}]'
    entries = scan_reports(
        create_df("lake_files", build_file_rows({"reports/s.json": report}))
    )
    assert collect_rows(entries, "entry_no", "table_name", "row_count") == multiset(
        (1, "a", None), (2, "b", 2)
    )


def test_combined_report_is_split_by_source():
    combined = {
        "north": [{"table_name": "ward", "row_count": 2}, {"error": "timeout"}],
        "south": [],
    }
    entries = scan_combined_reports(
        create_df("lake_files", build_file_rows({"all.json": json.dumps(combined)}))
    )
    assert collect_rows(
        entries, "source_name", "entry_no", "row_count", "error"
    ) == multiset(
        ("north", 1, 2, None),
        ("north", 2, None, "timeout"),
        ("south", None, None, None),
    )


def test_source_registry_loads_from_json(spark, tmp_path):
    (path := tmp_path / "sources.json").write_text(
        '[\n{"source_name": "north", "tables_to_include": ["ward"]}\n]'
    )
    registry = InputTables(spark, str(tmp_path), str(path))["source_registry"]
    assert collect_rows(
        registry, "source_name", "tables_to_include", "disable_taln"
    ) == multiset(("north", ("ward",), None))


def test_scan_files_returns_paths_relative_to_landing_folder(spark, tmp_path):
    (folder := tmp_path / "landing zone" / "reports").mkdir(parents=True)
    (folder / "north 1%.json").write_text("[]")
    result = scan_files(spark, str(folder.parent))
    assert collect_rows(result, "file_path", "content") == multiset(
        ("reports/north 1%.json", b"[]")
    )


def test_report_with_trailing_json_is_unreadable():
    suffixes = [
        ',"x":1',
        ',"x":[]',
        ',"complete":true}',
        "}}",
        '},"document":{"x":[]',
        ",[]",
        "",
    ]
    reports = build_file_rows(
        {
            f"reports/{i}.json": '[{"table_name":"t"}]' + suffix
            for i, suffix in enumerate(suffixes)
        }
    )
    assert collect_rows(
        scan_reports(create_df("lake_files", reports)).filter("readable"), "source_name"
    ) == multiset(("6",))

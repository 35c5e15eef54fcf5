"""Tests for workbook ingestion. The patient records in these registers and the corrupt files are synthetic."""

import datetime
import json
import re
import shutil
from collections.abc import Iterator

import pytest

from clinlake.operators.sheets import REGISTER_FIELDS
from clinlake.plans import workbooks
from clinlake.sources import workbooks as decoding
from clinlake.sources.mappings import read_mapping
from clinlake.sources.xlsx import DECODE_ERRORS, Workbook
from clinlake.vocabulary import PIVOT_FIELDS, SAMPLE_ROWS
from tests.spreadsheets import StyledNumber, read_cells, workbook
from tests.support import (
    multiset,
    connect_duckdb,
    build_file_rows,
    collect_rows,
    write_inputs,
    written_plans,
)

REGISTER_ROWS = [
    [
        " Patient_ID ",
        "date",
        "weight",
        "WEIGHT",
        None,
        None,
        "gravida",
        "insured",
        "name",
    ],
    [
        7,
        StyledNumber(45_543.020833333, 2),
        StyledNumber(60.5, 3),
        "x",
        None,
        1,
        "2.7",
        True,
    ],
    [],
    ["P-8", "2024-02-30", 61, 12.0, None, None, -1e12, False],
    [7.5, "2024-02-29", None, StyledNumber(45_000)],
]


@pytest.fixture(scope="module")
def registers(tmp_path_factory) -> str:
    content = workbook(
        {"visits": REGISTER_ROWS, "blank": [], "notes": [[], ["no header"]]}
    )
    registry_rows = [
        ("first", "excel", "workbooks/a/visits.xlsx"),
        ("blank", "excel", "workbooks/a/visits.xlsx", "blank"),
        ("notes", "excel", "workbooks/a/visits.xlsx", "notes"),
        ("wrong sheet", "excel", "workbooks/a/visits.xlsx", "Visits"),
        ("cut off", "excel", "workbooks/b.xlsx"),
        ("absent", "excel", "workbooks/c.xlsx"),
        ("no path", "excel"),
        ("database", "postgres", "workbooks/a/visits.xlsx"),
    ]
    file_rows = build_file_rows(
        {"workbooks/a/visits.xlsx": content, "workbooks/b.xlsx": content[:-40]}
    )
    return write_inputs(
        tmp_path_factory.mktemp("registers"),
        source_registry=registry_rows,
        lake_files=file_rows,
    )


@pytest.fixture(scope="module")
def sample_sheets(sample_dir) -> dict[str, dict]:
    query = "SELECT source_name, sheet_name, content FROM source_registry JOIN lake_files USING (file_path)"
    books = (
        (source, sheet, read_cells(content))
        for source, sheet, content in connect_duckdb(sample_dir).sql(query).fetchall()
    )
    cells_by_source = {
        source: book.get(sheet or next(iter(book)))
        for source, sheet, book in books
        if book
    }
    return {
        source: cells for source, cells in cells_by_source.items() if cells is not None
    }


def decode_first_sheet(content: bytes) -> list:
    book = Workbook(content)
    return list(book.rows(book.sheets[0][1]))


def test_shared_and_inline_strings_decode_identically():
    assert decode_first_sheet(workbook({"s": REGISTER_ROWS})) == decode_first_sheet(
        workbook({"s": REGISTER_ROWS}, shared=False)
    )


def test_decoder_handles_missing_cell_references_rich_text_formulas_and_1904_dates():
    row_xml = (
        '<row><c t="inlineStr"><is><r><t>a</t></r><r><t>b</t></r><rPh><t>x</t></rPh></is></c><c s="1"/>'
        '<c t="str"><f>A1</f><v>ab</v></c><c r="AA1" s="1"><v>0</v></c><c t="d"><v>1900-01-01T12:00:00</v></c></row>'
    )
    expected_cells = [(1, "string", "ab", None), (3, "string", "ab", None)]
    expected_cells += [(27, "timestamp", None, 1462), (28, "timestamp", None, 2.5)]
    assert decode_first_sheet(workbook({"s": row_xml}, from_1904=True)) == [
        (1, expected_cells)
    ]


@pytest.mark.parametrize(
    "rows",
    [
        "<row>",
        '<row><c t="s"><v>9</v></c></row>',
        "<row><c><v>x</v></c></row>",
        '<row><c r="ZZZZ1"><v>1</v></c></row>',
    ],
)
def test_malformed_sheet_raises_decode_error(rows):
    with pytest.raises(DECODE_ERRORS):
        decode_first_sheet(workbook({"s": rows}))


def test_ingestion_writes_typed_tables_and_continues_after_failures(
    spark, registers, lake
):
    expected_errors = {
        "wrong sheet": "unreadable",
        "cut off": "unreadable",
        "absent": "missing",
        "no path": "missing",
    }
    assert collect_rows(
        workbooks.ingest_workbooks(spark, registers, lake.root)
    ) == multiset(
        ("first", "visits.xlsx", 9, 3, 16, None),
        ("blank", "visits.xlsx", 0, 0, 0, None),
        ("notes", "visits.xlsx", 1, 1, 1, None),
        *(
            (source, None, None, None, None, error)
            for source, error in expected_errors.items()
        ),
    )
    table_df = workbooks.read_workbook_table(lake, "first")
    assert table_df.columns[2:6] == ["weight", "WEIGHT#4", "column#5", "column#6"]
    assert collect_rows(table_df) == multiset(
        ("7", "2024-09-08 00:30:00", 60.5, "x", None, 1.0, "2.7", True, None),
        ("P-8", "2024-02-30", 61.0, "12", None, None, "-1000000000000", False, None),
        (
            "7.5",
            "2024-02-29",
            None,
            "2023-03-15 00:00:00",
            None,
            None,
            None,
            None,
            None,
        ),
    )
    report_row = (
        spark.read.json(lake.metadata(workbooks.WORKBOOK_REPORT))
        .filter("source_name = 'first'")
        .first()
    )
    assert [json.loads(row).get("weight") for row in report_row.sample_data] == [
        60.5,
        61,
        None,
    ]


def test_ingestion_scans_decoded_cells_twice(spark, registers, lake):
    with written_plans() as plans:
        workbooks.ingest_workbooks(spark, registers, lake.root)
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bcells#", "\n".join(plans))) == 2


def test_report_samples_first_non_empty_data_rows_with_or_without_header(
    spark, tmp_path, lake
):
    content = workbook(
        {"s": [row for i in range(SAMPLE_ROWS + 5) for row in ([f"v{i}"], [])]}
    )
    input_dir = write_inputs(
        tmp_path / "inputs",
        source_registry=[
            (source, "excel", "workbooks/a.xlsx") for source in ("headed", "headless")
        ],
        lake_files=build_file_rows({"workbooks/a.xlsx": content}),
        workbook_options=[("headless", False)],
    )
    workbooks.ingest_workbooks_with_options(spark, input_dir, lake.root)
    report_rows = (
        spark.read.json(lake.metadata(workbooks.WORKBOOK_REPORT))
        .orderBy("source_name")
        .collect()
    )
    samples = [
        [value for row in entry.sample_data for value in json.loads(row).values()]
        for entry in report_rows
    ]
    assert samples == [
        [f"v{offset + i}" for i in range(SAMPLE_ROWS)] for offset in (1, 0)
    ]


def test_column_type_is_inferred_from_all_cells(spark, registers):
    schema_df = workbooks.infer_workbook_schemas(spark, registers).filter(
        "source_name = 'first' AND position > 2"
    )
    assert collect_rows(schema_df.drop("source_name")) == multiset(
        (3, "weight", "double", 2),
        (4, "WEIGHT", "string", 3),
        (5, None, "string", 0),
        (6, None, "double", 1),
        (7, "gravida", "string", 2),
        (8, "insured", "boolean", 2),
        (9, "name", "string", 0),
    )


def test_conform_workbook_rows_converts_invalid_values_to_null(spark, registers):
    conformed_df = workbooks.conform_workbook_rows(spark, registers)
    assert collect_rows(
        conformed_df, "row_no", "patient_id", "date", "weight", "gravida", "hb"
    ) == multiset(
        (2, "first:7", "2024-09-08 00:30:00", 60.5, 2, None),
        (4, "first:P-8", None, 61.0, None, None),
        (5, None, "2024-02-29 00:00:00", None, None, None),
    )


def test_large_workbook_is_decoded_lazily_and_late_failure_yields_only_error_row(
    monkeypatch,
):
    monkeypatch.setattr(decoding, "_BATCH_ROWS", 5)
    rows_xml = "<row><c><v>1</v></c></row>" * 20
    valid_rows = decoding._read_rows_or_error({"content": workbook({"s": rows_xml})})
    assert isinstance(valid_rows, Iterator) and [row[2] for row in valid_rows] == list(
        range(1, 21)
    )
    error_rows = decoding._read_rows_or_error(
        {"content": workbook({"s": rows_xml + "<row><c><v>x</v></c></row>"})}
    )
    assert [row[-1] for row in error_rows] == ["unreadable"]


def test_per_source_options_are_applied_and_snapshots_are_readable_without_report(
    spark, tmp_path, lake
):
    options = [
        ("plain", None, None),
        ("headless", False, None),
        ("untyped", True, False),
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        source_registry=[
            (source, "excel", "workbooks/a.xlsx") for source, *_ in options
        ],
        lake_files=build_file_rows(
            {"workbooks/a.xlsx": workbook({"s": [["hb", None], [12, True]]})}
        ),
        workbook_options=options,
    )
    report_df = workbooks.ingest_workbooks_with_options(spark, input_dir, lake.root)
    assert collect_rows(
        report_df, "source_name", "row_count", "cell_count", "columns"
    ) == multiset(
        ("plain", 1, 2, (("hb", "double"), ("column#2", "boolean"))),
        ("headless", 2, 3, (("column#1", "string"), ("column#2", "boolean"))),
        ("untyped", 1, 2, (("hb", "string"), ("column#2", "string"))),
    )
    shutil.rmtree(lake.metadata(workbooks.WORKBOOK_REPORT))
    assert collect_rows(workbooks.read_workbook_table(lake, "headless")) == multiset(
        ("hb", None), ("12", True)
    )
    assert collect_rows(workbooks.read_workbook_table(lake, "untyped")) == multiset(
        ("12", "true")
    )


def test_header_mapping_precedence_is_reviewed_then_rule_then_similarity(
    spark, tmp_path, lake
):
    sheet_rows = [
        [" Date ", "WEIGHT", "weight", None, "Sexe", "Naissance", "HB"],
        [1, 2, 3, 4, "f", "1990", 12],
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        source_registry=[
            ("post", "excel", "workbooks/p/a.xlsx"),
            ("lost", "excel", "workbooks/b.xlsx"),
        ],
        lake_files=build_file_rows({"workbooks/p/a.xlsx": workbook({"s": sheet_rows})}),
        column_mappings=[
            ("post", "a.xlsx", "hb", "Condition", "code"),
            ("post", "b.xlsx", "date", "Patient", "id"),
        ],
        word_vectors=[
            ("sexe", [1, 0]),
            ("gender", [1, 0]),
            ("naissance", [0, 1]),
            ("birthdate", [0, 1]),
        ],
    )
    mapping_df = workbooks.map_workbook_columns(spark, input_dir, lake.root)
    assert set(collect_rows(mapping_df, "source_name", "table_name")) == {
        ("post", "a.xlsx")
    }
    assert collect_rows(mapping_df.drop("source_name", "table_name")) == multiset(
        (1, "date", "rule", "Observation", "effectiveDateTime", None),
        (2, "weight", "rule", "Observation", "valueQuantity", "29463-7"),
        (3, "weight", "rule", "Observation", "valueQuantity", "29463-7"),
        (5, "sexe", "similarity", "Patient", "gender", None),
        (6, "naissance", "unmapped", None, None, None),
        (7, "hb", "reviewed", "Condition", "code", None),
    )
    assert read_mapping(spark, lake.metadata("workbook_mapping")).count() == 4


def test_scan_excel_reads_single_file_as_dataframe(spark, tmp_path):
    (path := tmp_path / "visits.xlsx").write_bytes(
        workbook({"a": [], "b": [["a.b", "day"], [1, StyledNumber(2)]]})
    )
    table_df = workbooks.scan_excel(spark, str(path), "b")
    assert table_df.dtypes == [("a.b", "double"), ("day", "timestamp_ntz")]
    assert collect_rows(table_df) == multiset((1.0, "1900-01-01 00:00:00"))
    offset_df = workbooks.scan_excel(
        spark,
        str(path),
        "b",
        header=False,
        infer_schema=False,
        first_row=2,
        first_column=2,
    )
    assert offset_df.dtypes == [("column#1", "string")]
    assert collect_rows(offset_df) == multiset(("1900-01-01 00:00:00",))
    with pytest.raises(ValueError, match="readable workbook"):
        workbooks.scan_excel(spark, str(path), "c")


def test_inferred_sample_schemas_match_reference_reader(
    spark, sample_dir, sample_sheets
):
    type_names = {
        StyledNumber: "timestamp",
        float: "double",
        bool: "boolean",
        str: "string",
    }
    expected = []
    for source, cells in sample_sheets.items():
        for position in range(1, max((column for _, column in cells), default=0) + 1):
            values = [
                value
                for (row, column), value in cells.items()
                if row > 1 and column == position
            ]
            cell_types = [type_names[type(value)] for value in values]
            data_type = cell_types[0] if len(set(cell_types)) == 1 else "string"
            expected.append(
                (source, position, cells.get((1, position)), data_type, len(cell_types))
            )
    assert collect_rows(
        workbooks.infer_workbook_schemas(spark, sample_dir)
    ) == multiset(*expected)


def test_sample_snapshots_preserve_row_and_cell_counts(
    spark, sample_dir, sample_sheets, lake
):
    cell_rows_by_source = {
        source: [row for row, _ in cells if row > 1]
        for source, cells in sample_sheets.items()
    }
    expected = [
        (source, len(set(rows)), len(rows))
        for source, rows in cell_rows_by_source.items()
    ]
    report_df = workbooks.ingest_workbooks(spark, sample_dir, lake.root).filter(
        "error IS NULL"
    )
    assert collect_rows(
        report_df, "source_name", "row_count", "cell_count"
    ) == multiset(*expected)
    snapshot_counts_df = spark.sql(
        "SELECT source_name, count(*), sum(size(texts) + size(numbers) + size(times) + size(flags)) "
        "FROM {raw} GROUP BY source_name",
        raw=spark.read.parquet(lake.raw("workbooks")),
    )
    assert collect_rows(snapshot_counts_df) == multiset(
        *(counts for counts in expected if counts[1])
    )


def test_conformed_sample_rows_match_reference_reader(spark, sample_dir, sample_sheets):
    def cast_value(value, data_type: str):
        text = value if isinstance(value, str) else ""
        if data_type == "string":
            return value if isinstance(value, str) else None
        if data_type == "timestamp_ntz" and isinstance(value, StyledNumber):
            return str(
                datetime.datetime(1899, 12, 30)
                + datetime.timedelta(seconds=round(value.number * 86_400))
            )
        if data_type == "timestamp_ntz":
            return str(timestamps_by_date[text]) if text in timestamps_by_date else None
        number = float(text) if re.fullmatch(r" *[+-]?\d+(\.\d+)? *", text) else value
        return (
            {"double": float, "int": int}[data_type](number)
            if type(number) is float
            else None
        )

    days = (
        datetime.datetime(1900, 1, 1) + datetime.timedelta(offset)
        for offset in range(73_000)
    )
    timestamps_by_date = {str(day.date()): day for day in days}
    expected = []
    for source, cells in sample_sheets.items():
        header_positions = {
            cells[coord].lower().strip(" "): coord[1]
            for coord in sorted(cells, reverse=True)
            if coord[0] == 1
        }
        for row in {
            row for row, _ in cells if row > 1 and "patient_id" in header_positions
        }:
            patient_id = cells.get((row, header_positions["patient_id"]))
            patient_id = (
                str(int(patient_id))
                if type(patient_id) is float and patient_id.is_integer()
                else patient_id
            )
            fields = (
                cast_value(
                    cells.get((row, header_positions.get(name))), PIVOT_FIELDS[name]
                )
                for name in REGISTER_FIELDS
            )
            expected.append(
                (
                    source,
                    row,
                    f"{source}:{patient_id}" if isinstance(patient_id, str) else None,
                    *fields,
                )
            )
    assert collect_rows(workbooks.conform_workbook_rows(spark, sample_dir)) == multiset(
        *expected
    )

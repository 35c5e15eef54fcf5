"""Readers for diagnosis code lists in semicolon-delimited CSV files.

Spark's CSV source can't handle a different header in each hospital's file, so regular expressions are used to split
all files into records and fields in a single scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.functions.text import contains_any
from clinlake.sources.files import decode_utf8

# Header substrings that identify the description and code columns.
DESCRIPTION_HEADERS = ("libelle", "lib_long")
CODE_HEADERS = ("cim10",)

_QUOTED_PATTERN = r'"((?:[^"]++|"")*+)"?'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^;\r\n]*+"
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"


def scan_code_lists(files: DataFrame) -> DataFrame:
    """Return one ``(file_path, line_no, code, description, error)`` row per record that has a description.

    A file that isn't valid UTF-8, or lacks the code or description column, yields one row with the error ``rejected``.
    """
    text = F.regexp_replace(decode_utf8(), "^\N{BYTE ORDER MARK}", "")
    file_records = files.select(
        "file_path",
        F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0).alias("records"),
    )
    header = F.transform(_split_fields(F.get("records", 0)), F.lower)
    with_column_indexes = file_records.withColumns(
        {
            "code_at": _find_last_header_index(header, CODE_HEADERS),
            "description_at": _find_last_header_index(header, DESCRIPTION_HEADERS),
        }
    )
    has_required_columns = F.isnotnull("code_at") & F.isnotnull("description_at")
    records = with_column_indexes.select(
        "file_path",
        "code_at",
        "description_at",
        F.posexplode_outer(F.when(has_required_columns, F.col("records"))).alias(
            "line_no", "record"
        ),
    ).withColumn("fields", _split_fields(F.col("record")))
    rows = records.select(
        "file_path",
        F.col("line_no").cast("bigint"),
        _value(F.get("fields", "code_at")).alias("code"),
        _value(F.get("fields", "description_at")).alias("description"),
        F.when(~has_required_columns, "rejected").alias("error"),
    )
    return rows.filter(
        F.isnotnull("error") | ((F.col("line_no") > 0) & F.isnotnull("description"))
    )


def read_code_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV code list as ``(line_no, code_cim10, libelle)``. Raise ``ValueError`` if it has no usable codes."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnRenamed("path", "file_path")
    )
    codes = scan_code_lists(files).filter(F.isnotnull("code"))
    if codes.isEmpty():
        raise ValueError(
            f"{path} has no codes under headers containing {CODE_HEADERS} and {DESCRIPTION_HEADERS}"
        )
    return codes.select(
        "line_no",
        F.col("code").alias("code_cim10"),
        F.col("description").alias("libelle"),
    )


def _split_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(";"), record), F.lit(f";({_FIELD_PATTERN})"), 1
    )


def _find_last_header_index(header: Column, substrings: Sequence[str]) -> Column:
    return F.array_max(
        F.transform(
            header, lambda name, index: F.when(contains_any(name, substrings), index)
        )
    )


def _value(field: Column) -> Column:
    """Unquote a CSV field, returning null if it is empty."""
    unescaped = F.replace(
        F.regexp_extract(field, f"^{_QUOTED_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.concat(unescaped, F.regexp_replace(field, f"^{_QUOTED_PATTERN}", "")),
        F.lit(""),
    )

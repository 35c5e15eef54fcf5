import json
import uuid

import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions import codes, dates, identifiers, text, values, vectors
from clinlake.operators.schema import coalesce_variants, conform_schema
from tests.support import (
    multiset,
    configured,
    create_df,
    get_physical_plan,
    collect_rows,
)


def assert_expression_results(
    expression: Column, expected: dict, input_type: str = "string"
) -> None:
    """Assert that ``expression`` maps each key of ``expected``, supplied in column ``v``, to its value."""
    df = create_df(f"v {input_type}", [(value,) for value in expected]).withColumn(
        "result", expression
    )
    assert dict(collect_rows(df).keys()) == expected


def test_words_splits_on_non_letters():
    decomposed = "e\u0301t"
    assert_expression_results(
        text.words("v"),
        {
            "Birth_date2.É": ("birth", "date", "é"),
            decomposed: ("e", "t"),
            "a a": ("a", "a"),
            "12": (),
            None: None,
        },
    )


def test_trigrams_do_not_cross_word_boundaries():
    assert_expression_results(
        text.trigrams("v"),
        {"Abcd abc xy": ("abc", "bcd"), "𝒜𝒜bc": ("𝒜𝒜b", "𝒜bc"), "": ()},
    )


def test_names_are_normalized():
    assert_expression_results(
        text.normalize_name("v"),
        {"  Aná   DIAZ ": "aná diaz", "a\tb": "a\tb", "  ": None},
    )
    assert_expression_results(
        text.unaccented_words("v"), {"Zoé Ve\u0300se": ("zoe", "vese")}
    )


def test_contains_any_matches_literals_and_like_any_matches_wildcards():
    assert_expression_results(
        text.contains_any(F.col("v"), ["a_b", "c.d"]),
        {"xa_b": True, "aXb": False, "cXd": False},
    )
    assert_expression_results(text.contains_any(F.col("v"), []), {"a": False})
    assert_expression_results(
        text.like_any(F.col("v"), ["a_b"]), {"AXB": True, "ab": False}
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_invalid_values_become_null(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_expression_results(
            values.parse_number("v"),
            {" -1.50 ": -1.5, ".5": 0.5, "1,5": None, "1e3": None, "1\n": None},
        )
        assert_expression_results(
            values.lenient_cast(F.col("v"), "string", "int"),
            {"2.7": 2, "-2.7": -2, "9" * 12: None, "x": None},
        )
        assert_expression_results(
            values.lenient_cast(F.col("v"), "double", "int"),
            {2.7: 2, float("inf"): None},
            "double",
        )
        assert_expression_results(
            values.lenient_cast(F.col("v"), "bigint", "timestamp_ntz"),
            {7: None},
            "bigint",
        )
        assert_expression_results(
            dates.parse_raw_date("v"),
            {"29/02/2024": "2024-02-29", "31/02/2024": None, "01/03/24": None},
        )


def test_leap_day_birthday_falls_on_march_first_in_non_leap_years():
    ages = {
        "2020-02-28": -1,
        "2020-02-29": 0,
        "2021-02-28": 0,
        "2021-03-01": 1,
        "2024-02-29": 4,
    }
    assert_expression_results(
        dates.age_in_years(F.lit("2020-02-29").cast("date"), "v"), ages, "date"
    )


def test_year_filter_is_pushed_down(spark, sample_dir):
    evaluations = spark.read.parquet(f"{sample_dir}/patient_evaluation.parquet")
    assert "GreaterThanOrEqual(date,2024-01-01" in get_physical_plan(
        evaluations.filter(dates.in_year(F.col("date"), 2024))
    )


def test_surrogate_ids_are_version_5_uuids():
    names = ["", "hôpital:𝒜", *(f"north:{i}" for i in range(100))]
    expected = {name: str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in names}
    assert_expression_results(identifiers.surrogate_id("v"), expected | {None: None})


def test_folder_names_are_safe_and_distinct():
    names = ["north", "", "..", "a/b", "a b", "_hidden", "é" * 300, "è" * 300]
    folders = dict(
        create_df("v string", zip(names))
        .withColumn("folder", identifiers.folder_name("v"))
        .collect()
    )
    assert folders["north"] == "north"
    assert len(set(folders.values())) == len(names)
    assert all(
        folder.isascii() and folder[0].isalnum() and "/" not in folder
        for folder in folders.values()
    )
    assert max(map(len, folders.values())) <= 100


def test_codes_are_normalized():
    assert_expression_results(
        codes.normalize_code("v"),
        {" b201 ": "B20.1", "B20,12": "B20.12", "B20": "B20", "B20.": None, "": None},
    )
    assert_expression_results(
        codes.categories_between(F.col("v"), F.lit("B01")),
        {"A99": ("A99", "B00", "B01"), "B02": None},
    )


def test_row_to_json_preserves_nulls_and_timestamp_precision():
    df = create_df(
        "`a.b` decimal(6,2), seen timestamp_ntz, note string",
        [("1.50", "2024-09-08 00:30:00.000001")],
    )
    encoded = df.select(values.row_to_json(df.columns)).first()[0]
    assert json.loads(encoded) == {
        "a.b": 1.5,
        "seen": "2024-09-08T00:30:00.000001",
        "note": None,
    }


def test_cosine_similarity_is_zero_for_zero_or_null_vectors():
    expected = {(3.0, 4.0): 0.6, (0.0, 0.0): 0.0, None: 0.0}
    assert_expression_results(
        vectors.cosine_similarity(F.col("v"), F.lit([2.0, 0.0])),
        expected,
        "array<float>",
    )


def test_columns_are_coalesced_and_conformed_to_schema():
    coalesced = coalesce_variants(
        create_df("a string, b string, extra int", [(None, "2.7"), ("1", "5")]),
        {"n": ["a", "b"]},
    )
    conformed = conform_schema(coalesced, {"missing": "date", "n": "int"})
    assert conformed.dtypes == [("missing", "date"), ("n", "int")]
    assert collect_rows(conformed) == multiset((None, 2), (None, 1))

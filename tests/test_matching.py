"""Tests for vector matching and diagnosis coding. All diagnoses are synthetic."""

import itertools

import numpy as np
import pytest

from clinlake.operators.catalog import score_table_relevance
from clinlake.operators.coding import DiagnosisCoder
from clinlake.operators.encoders import ModelEncoder, WordVectorEncoder
from clinlake.operators.matching import VectorMatcher
from tests.support import multiset, create_df, get_physical_plan, collect_rows


@pytest.fixture
def encoder() -> WordVectorEncoder:
    return WordVectorEncoder(
        create_df(
            "word_vectors",
            [("ward", [1.0, 0.0]), ("unit", [3.0, 4.0]), ("cold", [-1.0, 0.0])],
        )
    )


def coded(coder: DiagnosisCoder, *texts: str | None) -> dict:
    return {
        text: (code, score)
        for text, code, score in collect_rows(
            coder.code_rows(create_df("t string", zip(texts)), "t")
        )
    }


def test_threshold_is_inclusive_for_table_relevance_and_exclusive_for_diagnosis_coding(
    encoder,
):
    tables_df = create_df("catalog_tables", [("s", "public", "unit", "VIEW")])
    scores_df = score_table_relevance(
        tables_df, create_df("catalog_columns", []), encoder
    )
    assert collect_rows(scores_df, "score", "relevant") == multiset((0.6, True))
    coder = DiagnosisCoder.by_meaning(
        create_df("code_list", [(1, "A00", "ward")]), encoder, threshold=0.6
    )
    assert coded(coder, "unit", "ward", "cold", "ward cold", None) == {
        "unit": ("UNKNOWN", 0.6),
        "ward": ("A00", 1.0),
        "cold": ("UNKNOWN", -1.0),
        "ward cold": ("UNKNOWN", 0.0),
        None: (None, None),
    }


@pytest.mark.parametrize("code_lines", [[], [(1, "A00", "zz")]])
def test_coders_return_unknown_without_usable_descriptions(encoder, code_lines):
    code_list_df = create_df("code_list", code_lines)
    for coder in (
        DiagnosisCoder.by_meaning(code_list_df, encoder),
        DiagnosisCoder.by_approximate_meaning(code_list_df, encoder),
        DiagnosisCoder.by_spelling(code_list_df),
    ):
        assert coded(coder, "ward", "") == {
            "ward": ("UNKNOWN", 0.0),
            "": ("UNKNOWN", 0.0),
        }


def test_encoding_and_matching_run_in_single_arrow_eval_node(encoder):
    matcher = VectorMatcher(create_df("label int, text string", [(1, "ward")]), encoder)
    assert (
        get_physical_plan(matcher.best(create_df("t string", [("unit",)]), "t")).count(
            ") ArrowEvalPython"
        )
        == 1
    )


def test_encoding_and_diagnosis_coding_support_custom_models():
    def load_letter_counter():
        return lambda texts: np.array(
            [[text.count(letter) for letter in "abc"] for text in texts]
        )

    encoder = ModelEncoder(load_letter_counter)
    vectors_df = encoder.encode(
        create_df("t string", [("aaabbbb",), ("z",), (None,)]), "t"
    )
    assert collect_rows(vectors_df) == multiset(
        ("aaabbbb", (0.6, 0.8, 0.0)), ("z", None), (None, None)
    )
    coder = DiagnosisCoder.by_meaning(
        create_df("code_list", [(1, "A00", "aa"), (2, "C00", "cc")]), encoder
    )
    assert coded(coder, "z" * 5_000 + "c") == {"z" * 5_000 + "c": ("C00", 1.0)}


def test_approximate_coding_stays_within_tolerance_when_most_texts_have_no_match():
    rng = np.random.default_rng(0)
    words = ["".join(letters) for letters in itertools.product("abcdefgh", repeat=3)]
    vectors = rng.normal(size=(len(words), 16)) * np.repeat(
        np.eye(2), [300, 212], axis=0
    ).repeat(8, axis=1)
    encoder = WordVectorEncoder(create_df("word_vectors", zip(words, vectors.tolist())))
    code_list_df = create_df(
        "code_list",
        [(line_no, f"A{line_no}", word) for line_no, word in enumerate(words[:280])],
    )
    texts = words[280:300] + [
        " ".join(pair) for pair in itertools.combinations(words[300:], 2)
    ]
    exact_results = coded(DiagnosisCoder.by_meaning(code_list_df, encoder), *texts)
    approx_results = coded(
        DiagnosisCoder.by_approximate_meaning(code_list_df, encoder), *texts
    )
    matched_texts = [
        text for text, (code, _) in exact_results.items() if code != "UNKNOWN"
    ]
    assert 10 < len(matched_texts) < len(texts) / 1_000
    assert all(
        approx_results[text][0] != "UNKNOWN"
        and approx_results[text][1] >= exact_results[text][1] - 0.01
        for text in matched_texts
    )

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clinlake.llm.language import CharacterNgrams, fit_language_model, identify_language
from clinlake.llm.queries import document_languages
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import multiset, create_df, get_physical_plan, collect_rows

TRAINING_ROWS = [
    (0, "the thin hen", "en"),
    (1, "then the ten", "en"),
    (2, "der grüne Zug", "de"),
    (3, "zzz", None),
]


def count_char_ngrams(text: str) -> Counter:
    padded = f" {text.lower()} "
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model():
    return fit_language_model(
        with_conflicting_columns(
            create_df(DOCUMENTS_SCHEMA, TRAINING_ROWS), "language"
        ),
        grams=CharacterNgrams(bits=20),
    )


def test_posteriors_match_reference_naive_bayes(model):
    counts = {
        lang: sum(
            (count_char_ngrams(row[1]) for row in TRAINING_ROWS if row[2] == lang),
            Counter(),
        )
        for lang in ("de", "en")
    }
    texts = ["n", "Ü e", "ne zt", "dh"]
    for doc_id, row in collect_by_id(
        identify_language(documents(texts), model)
    ).items():
        known_ngrams = [
            ngram
            for ngram in count_char_ngrams(texts[doc_id]).elements()
            if ngram in counts["de"] + counts["en"]
        ]
        joint_probs = {
            lang: prior
            * math.prod(
                (counts[lang][ngram] + 0.1) / (counts[lang].total() + 0.1 * 2**20)
                for ngram in known_ngrams
            )
            for lang, prior in (("de", 1 / 3), ("en", 2 / 3))
        }
        assert row["lang_pred"] == max(joint_probs, key=joint_probs.get)
        assert row["lang_score"] == pytest.approx(
            max(joint_probs.values()) / sum(joint_probs.values()), abs=1e-4
        )


def test_counts_all_ngrams_in_multi_chunk_text():
    texts = ["ab", "xyz é" * 150_000, ""]
    counters = [Counter() for _ in texts]
    for buckets, counts, offsets in CharacterNgrams(bits=24).counts(pa.array(texts)):
        for counter, start, end in zip(counters, offsets, offsets[1:]):
            counter.update(dict(zip(buckets[start:end], counts[start:end])))
    assert [sorted(counter.values()) for counter in counters] == [
        sorted(count_char_ngrams(text).values()) for text in texts
    ]


def test_predicts_held_out_languages_on_sample_data(spark, sample_dir):
    languages_df = document_languages(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(languages_df)
    predictions = collect_by_id(languages_df)
    rows = read_sample_rows(sample_dir, "documents")
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in predictions.items()
    )
    held_out_rows = [row for row in rows if predictions[row["doc_id"]]["held_out"]]
    assert (
        np.mean(
            [
                predictions[row["doc_id"]]["lang_pred"] == row["lang"]
                for row in held_out_rows
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows(model):
    rows = [(0, None), (1, ""), (2, "12 ½ _!"), (None, "the"), (3, "Zug"), (3, "Zug")]
    rows.append((4, "the " * 1_000 + "grüne Zug " * 200_000))
    result_df = identify_language(
        with_conflicting_columns(
            create_df(DOCUMENTS_SCHEMA, rows), "lang_pred", "_computed"
        ),
        model,
    )
    assert collect_rows(result_df, "doc_id", "lang_pred") == multiset(
        (0, "und"),
        (1, "und"),
        (2, "und"),
        (None, "en"),
        (3, "de"),
        (3, "de"),
        (4, "de"),
    )
    assert identify_language(documents([]), model).collect() == []


def test_ties_break_alphabetically_and_empty_model_predicts_und():
    tied_model = fit_language_model(
        create_df(
            DOCUMENTS_SCHEMA,
            [(0, "aa", "y"), (1, "aa", "x"), (2, None, "x"), (3, "", "y")],
        )
    )
    assert collect_rows(
        identify_language(documents(["aa"]), tied_model), "lang_pred", "lang_score"
    ) == multiset(("x", 0.5))
    empty_model = fit_language_model(documents([]))
    assert collect_rows(
        identify_language(documents(["aa"]), empty_model), "lang_pred", "lang_score"
    ) == multiset(("und", 0.0))


def test_rejects_matrix_too_large_to_broadcast():
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(
            create_df(DOCUMENTS_SCHEMA, TRAINING_ROWS), grams=CharacterNgrams(bits=23)
        )

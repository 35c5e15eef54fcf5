import zlib

import numpy as np
import pyarrow as pa
import pytest

from clinlake.llm.additive import fit_additive
from clinlake.llm.quality import (
    FEATURES,
    fit_quality_model,
    score_quality,
    text_features,
)
from clinlake.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import multiset, create_df, get_physical_plan, collect_rows


def test_learns_xor_only_with_pairwise_interaction():
    features = np.random.default_rng(0).random((4_000, 4))
    labels = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    interaction_model, main_effects_model = (
        fit_additive(features[:3_000], labels[:3_000], 60, n_pairs)
        for n_pairs in (1, 0)
    )
    assert list(interaction_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert (
        np.mean(
            (interaction_model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]
        )
        > 0.97
    )
    assert (
        np.mean(
            (main_effects_model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]
        )
        < 0.6
    )


def test_text_features_match_hand_computed_values():
    features = text_features(pa.array(["", "Go go go A 12!\n", "go"]))
    expected = {
        "capitals": 2 / 15,
        "digits": 2 / 15,
        "white_space": 5 / 15,
        "line_breaks": 1 / 15,
        "exclamations": 1 / 15,
        "repeated_words": 2 / 5,
        "repeated_pairs": 1 / 4,
        "doubled_words": 2 / 5,
        "one_letter_words": 1 / 5,
        "word_length": np.log(3),
        "length": np.log(6),
    }
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        dict.fromkeys(FEATURES, 0) | expected
    )
    assert not features[0].any()


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    scores_df = quality_scores(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(scores_df)
    predictions = collect_by_id(scores_df)
    assert len(predictions) == len(read_sample_rows(sample_dir, "documents"))
    for doc_id, row in predictions.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    held_out_rows = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]]["predicted"] == label
                    for row in held_out_rows
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_scores_edge_case_rows_and_does_not_truncate_long_text():
    texts = [
        generate_text(doc_id, 60) + " ###" * 60 * (doc_id % 2) for doc_id in range(80)
    ]
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(80)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (80, None),
    ]
    model = fit_quality_model(
        with_conflicting_columns(documents([*texts, None]), "label"),
        create_df(LABELS_SCHEMA, labels),
    )
    rows = [
        (0, None),
        (1, ""),
        (None, generate_text(99, 60)),
        (2, texts[0]),
        (2, texts[0]),
    ]
    rows.append((3, generate_text(7, 5_000) + " ###" * 500_000))
    scores_df = score_quality(
        with_conflicting_columns(create_df(DOCUMENTS_SCHEMA, rows), "quality_score"),
        model,
    )
    scores = [row.quality_score for row in scores_df.select("quality_score").collect()]
    assert 0 <= scores[0] == scores[1] <= 1 and scores[3] == scores[4]
    assert min(scores[2:5]) > 0.9 > 0.1 > scores[5]


def test_score_defaults_to_one_half_without_labels():
    model = fit_quality_model(documents([]), create_df(LABELS_SCHEMA, []))
    assert collect_rows(
        score_quality(documents(["a", None]), model), "quality_score"
    ) == multiset((0.5,), (0.5,))
    assert score_quality(documents([]), model).collect() == []

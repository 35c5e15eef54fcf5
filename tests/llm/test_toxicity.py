import random
from pathlib import Path

import numpy as np
import pytest

from clinlake.llm.ordinal import SparseRows, fit_ordinal
from clinlake.llm.queries import read_table, toxicity_grades
from clinlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from clinlake.llm.training import fold, labelled_sample
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    collect_by_id,
    documents,
    mutate_text,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import multiset, create_df, get_physical_plan, collect_rows

# Made-up insults keyed by toxicity grade, from mild to severe.
INSULTS = {
    0: [""],
    1: ["grumph", "blarg"],
    2: ["snorkle", "fézzle"],
    3: ["zarking", "smeg"],
}


def graded_text(number: int) -> str:
    return f"{generate_text(number, 15, 300)} {random.Random(number).choice(INSULTS[number % 4])} {generate_text(-number, 15, 300)}"


@pytest.fixture(scope="module")
def model():
    labels_df = create_df(
        LABELS_SCHEMA, [(doc_id, None, doc_id % 4) for doc_id in range(400)]
    )
    return fit_toxicity_model(documents(map(graded_text, range(400))), labels_df)


def test_fit_ordinal_recovers_known_thresholds_and_shared_weights():
    rng = np.random.default_rng(0)
    features = rng.random((20_000, 4)) < 0.3
    grades = np.searchsorted(
        [-0.5, 1.0, 2.5],
        features @ [2.0, -1.0, 0.0, 0.5] + rng.logistic(size=len(features)),
    )
    sparse_features = SparseRows(
        np.nonzero(features)[1],
        np.ones(features.sum()),
        np.append(0, features.sum(axis=1).cumsum()),
        4,
    )
    fitted_model = fit_ordinal(sparse_features, grades, sparsity=0.1, iterations=100)
    assert fitted_model.thresholds == pytest.approx([-0.5, 1.0, 2.5], abs=0.1)
    assert fitted_model.weights == pytest.approx([2.0, -1.0, 0.0, 0.5], abs=0.1)
    assert fitted_model.probabilities(sparse_features).sum(axis=1) == pytest.approx(1)


def test_classifies_four_grades_on_unseen_texts(model):
    predictions = collect_by_id(
        score_toxicity(documents(map(graded_text, range(400, 600))), model)
    )
    assert len(model.regression.thresholds) == 3
    assert (
        np.mean([row["grade"] == doc_id % 4 for doc_id, row in predictions.items()])
        > 0.97
    )
    assert (
        np.mean(
            [abs(row["severity"] - doc_id % 4) for doc_id, row in predictions.items()]
        )
        < 0.15
    )


def test_near_duplicates_of_long_toxic_text_do_not_dominate_training():
    long_text = " ".join(f"{i}filler" for i in range(1_500))
    near_duplicates = [
        f"{mutate_text(long_text, seed, 3)} zarking" for seed in range(100)
    ]
    toxic_texts = [f"{generate_text(seed, 30, 300)} smeg" for seed in range(30)]
    clean_texts = [generate_text(seed, 30, 300) for seed in range(30, 400)]
    labels_df = create_df(
        LABELS_SCHEMA, [(doc_id, None, int(doc_id < 130)) for doc_id in range(500)]
    )
    fitted_model = fit_toxicity_model(
        documents([*near_duplicates, *toxic_texts, *clean_texts]), labels_df
    )
    unseen_texts = [generate_text(seed, 30, 300) for seed in range(400, 420)]
    input_df = documents(
        [
            *unseen_texts,
            *(f"{text} smeg" for text in unseen_texts),
            f"{long_text} zarking",
        ]
    )
    assert set(collect_by_id(drop_toxic(input_df, fitted_model))) == set(range(20))


def test_predicts_held_out_labels_on_sample_data(spark, sample_dir):
    """Use the largest sample, as the others have very few toxic documents in three of their four languages."""
    sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    corpus_df = read_table(spark, sample_dir, "documents")
    labels_df = read_table(spark, sample_dir, "labels")
    predictions = collect_by_id(
        score_toxicity(
            corpus_df.filter(fold(3) == 0),
            fit_toxicity_model(corpus_df, labels_df.filter(fold(3) != 0)),
        )
    )
    held_out_rows = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if row["doc_id"] in predictions
    ]
    for label, min_recall in ((0, 0.99), (1, 0.88)):
        assert (
            np.mean(
                [
                    predictions[row["doc_id"]]["toxic"] == label
                    for row in held_out_rows
                    if row["toxic"] == label
                ]
            )
            >= min_recall
        )


def test_query_scores_every_document_without_shuffle(spark, sample_dir):
    grades_df = toxicity_grades(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(grades_df)
    assert set(collect_by_id(grades_df)) == {
        row["doc_id"] for row in read_sample_rows(sample_dir, "documents")
    }


def test_keeps_edge_case_rows_and_detects_insult_at_end_of_long_text(model):
    rows = [
        (1, None),
        (2, ""),
        (None, "w1"),
        (3, "w2"),
        (3, "w2"),
        (4, "plain " * 400_000 + "FÉZZLE!"),
    ]
    input_df = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, rows), "toxic", "severity", "document", "_computed"
    )
    result_df = drop_toxic(input_df, model)
    assert result_df.columns == input_df.columns
    assert collect_rows(result_df, "doc_id", "text", "toxic") == multiset(
        *((*row, "mine") for row in rows[:-1])
    )
    assert get_physical_plan(result_df).count(") ArrowEvalPython") == 1


def test_flags_nothing_as_toxic_without_labels_or_documents(model):
    empty_model = fit_toxicity_model(
        documents(["smeg"]), create_df(LABELS_SCHEMA, [(0, 1, None), (None, 1, 1)])
    )
    assert collect_rows(
        score_toxicity(documents(["smeg"]), empty_model), "severity", "grade", "toxic"
    ) == multiset((0.0, 0, False))
    assert score_toxicity(documents([]), model).collect() == []


def test_training_sample_respects_row_limit_and_uses_max_label_per_document():
    labels_df = create_df(
        LABELS_SCHEMA,
        [(doc_id, None, grade) for doc_id in range(30) for grade in (0, 2)],
    )
    assert collect_rows(
        labelled_sample(documents(["a"] * 30), labels_df, "toxic", 7), "label"
    ) == multiset(*[(2,)] * 7)

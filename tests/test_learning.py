"""Tests for ML and approximate jobs, evaluated on held-out rows or against exact results. All test rows are synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.operators.coding import predict_categories
from clinlake.operators.linkage import predict_matches
from clinlake.operators.logistic import fit_logistic
from clinlake.plans import coding, coding_sql
from clinlake.plans.identity import learn_patient_matcher
from clinlake.plans.mapping import learn_column_mapper
from clinlake.sources.inputs import InputTables
from clinlake.storage import materialize
from tests.support import multiset, connect_duckdb, create_df, collect_rows


def get_majority_labels(examples) -> dict:
    label_counts = defaultdict(Counter)
    for key, label in examples:
        label_counts[key][label] += 1
    return {
        key: min(counts, key=lambda label: (-counts[label], label))
        for key, counts in label_counts.items()
    }


def test_diagnosis_coder_outperforms_lookup_baseline(spark, sample_dir):
    texts = (
        connect_duckdb(sample_dir)
        .sql(
            "SELECT DISTINCT source_name, id, info_diagnosis AS text FROM patient_evaluation"
        )
        .df()
    )
    predictions = (
        coding.learn_diagnosis_coder(spark, sample_dir)
        .toPandas()
        .merge(texts, on=["source_name", "id"])
    )
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline = test.text.map(get_majority_labels(zip(train.text, train.label)))
    unseen = test[baseline.isna()]

    assert len(predictions) == texts.text.notna().sum()
    assert (
        set(predictions.predicted) <= set(train.label)
        and predictions.confidence.between(0, 1).all()
    )
    assert predictions.groupby("text").predicted.nunique().max() == 1
    assert (test.predicted == test.label).mean() > (baseline == test.label).mean()
    assert (unseen.predicted == unseen.label).mean() > (
        unseen.label == train.label.mode()[0]
    ).mean()


def test_diagnosis_coder_handles_typos_unknown_texts_and_missing_labels():
    labelled_rows = [("bronchitis", "J40")] * 3 + [("dermatosis", "L98")] * 4
    df = create_df(
        "info_diagnosis string, label string",
        [*labelled_rows, ("Bronchitsi",), ("",), ("???",)],
    )
    predictions_df = predict_categories(df, F.col("label")).filter("label IS NULL")
    assert collect_rows(predictions_df, "info_diagnosis", "predicted") == multiset(
        ("Bronchitsi", "J40"), ("", "L98"), ("???", "L98")
    )
    untrained_df = predict_categories(df, F.lit(None).cast("string"))
    assert set(collect_rows(untrained_df, "predicted", "confidence")) == {(None, 0.0)}


def test_column_mapper_accuracy_is_comparable_to_lookup_baseline(spark, sample_dir):
    columns = (
        connect_duckdb(sample_dir)
        .sql("SELECT *, lower(column_name) AS lowered FROM catalog_columns")
        .df()
    )
    columns = columns[columns.table_schema == "public"]
    predictions = learn_column_mapper(spark, sample_dir).toPandas().merge(columns)
    train = predictions[predictions.split == "train"]
    test = predictions[predictions.split == "test"]
    baseline = test.lowered.map(
        get_majority_labels(zip(train.lowered, train.label))
    ).fillna("none")

    assert len(predictions) == len(columns) and len(test) >= 300
    assert (predictions.label.isna() == (predictions.split == "unlabelled")).all()
    assert (
        set(predictions.predicted) <= set(train.label)
        and predictions.confidence.between(0, 1).all()
    )
    assert (test.predicted == test.label).mean() >= (
        baseline == test.label
    ).mean() - 0.05


def test_patient_matcher_meets_exact_name_baseline_on_held_out_pairs(spark, sample_dir):
    labelled_pairs = connect_duckdb(sample_dir).sql("""WITH carded AS (
               SELECT DISTINCT source_name || ':' || id AS k, name, birth_date,
                      regexp_replace(ident_no, '[^0-9]', '', 'g') AS card
               FROM clinic_patient WHERE regexp_matches(ident_no, '[1-9]'))
           SELECT a.k, b.k, a.card = b.card, a.name = b.name, year(birth_date) % 5 = 0
           FROM carded a JOIN carded b USING (birth_date) WHERE a.k < b.k""").fetchall()
    held_out_pairs = {
        (a, b) for a, b, _, _, is_held_out in labelled_pairs if is_held_out
    }
    labels = {(a, b): label for a, b, label, _, _ in labelled_pairs}
    true_matches = {pair for pair in held_out_pairs if labels[pair]}

    def f1_score(pairs: set) -> float:
        return (
            2
            * len(pairs & true_matches)
            / (len(pairs & held_out_pairs) + len(true_matches))
        )

    matches = learn_patient_matcher(spark, sample_dir).collect()
    predicted_pairs = {(match.key_a, match.key_b) for match in matches}
    assert len(predicted_pairs) == len(matches)
    assert all(
        a < b and label == labels.get((a, b)) and 0.5 <= probability <= 1
        for a, b, label, probability in matches
    )
    assert f1_score(predicted_pairs) >= f1_score(
        {(a, b) for a, b, _, same_name, _ in labelled_pairs if same_name}
    )


def test_fit_logistic_overrides_wrong_prior_on_large_input_and_returns_prior_on_empty_input(
    spark,
):
    x = (F.col("id") % 4).cast("double")
    prior = [6.0, -6.0]
    args = [x], 1 / (1 + F.exp(1 - 0.8 * x)), F.col("id"), prior
    assert fit_logistic(spark.range(100_000), *args) == pytest.approx(
        [-1, 0.8], abs=0.01
    )
    assert fit_logistic(spark.range(0), *args) == prior


def test_held_out_card_numbers_do_not_leak_into_predictions():
    def get_match_probabilities(held_out_cards_match: bool) -> Counter:
        patient_rows = [
            (
                f"s{year}-{day}",
                id,
                name,
                f"{year}-05-{day:02d}",
                "f",
                f"{day}{0 if cards_match else id}",
            )
            for year, cards_match in ((1991, True), (1990, held_out_cards_match))
            for day in range(1, 21)
            for id, name in enumerate(["Ana Vega", "Anna Vega"])
        ]
        matches_df = predict_matches(
            create_df("clinic_patient", patient_rows),
            held_out=F.year("birth_date") == 1990,
        )
        return collect_rows(matches_df, "key_a", "key_b", "probability")

    probabilities = get_match_probabilities(held_out_cards_match=True)
    assert len(probabilities) == 40 and probabilities == get_match_probabilities(
        held_out_cards_match=False
    )


def test_untrained_matcher_links_equal_normalized_names_and_ignores_names_without_letters():
    birth_date = "1991-05-06"
    named_rows = [
        ("a", 1, "Zoé Vega", birth_date),
        ("b", 1, "VEGA  Zoe", birth_date),
        ("b", 2, "Zoé Vega", "1991-05-07"),
    ]
    unnamed_rows = [
        ("c", 1, "???", birth_date),
        ("c", 2, "12345", birth_date),
        ("d", 1),
        ("d", 2),
    ]
    matches_df = predict_matches(
        create_df("clinic_patient", [*named_rows, *unnamed_rows]), held_out=F.lit(False)
    )
    assert collect_rows(matches_df, "key_a", "key_b", "label") == multiset(
        ("a:1", "b:1", None)
    )


def test_all_pairs_of_skewed_held_out_patient_are_matched_across_partitions(
    spark, sample_dir
):
    skewed_df = create_df(
        "clinic_patient",
        [("new", id, "Quirin Zabala", "1985-03-04", "m", "77") for id in range(700)],
    )
    matches_df = predict_matches(
        InputTables(spark, sample_dir)["clinic_patient"].union(skewed_df),
        F.year("birth_date") % 5 == 0,
    )
    skewed_matches_df = matches_df.filter(
        "key_a LIKE 'new:%' AND key_b LIKE 'new:%'"
    ).withColumn("task", F.spark_partition_id())
    pairs = skewed_matches_df.toPandas()
    assert (
        len(pairs) == len(pairs[["key_a", "key_b"]].drop_duplicates()) == 700 * 699 // 2
        and pairs.label.all()
    )
    assert pairs.task.value_counts(normalize=True).max() < 0.6


@pytest.mark.parametrize("spellings", [13, 150])
def test_all_pairs_sharing_a_token_are_scored_regardless_of_block_size(spellings):
    def build_patient_rows(
        patient_index: int, birth_date: str, count: int
    ) -> list[tuple]:
        aliases = ("".join(rng.choices("bcdfghjklm", k=12)) for _ in range(count))
        return [
            (
                f"s{patient_index}",
                id,
                f"Vega {alias}",
                birth_date,
                "f",
                f"{patient_index + 1}",
            )
            for id, alias in enumerate(aliases)
        ]

    rng = random.Random(0)
    training_rows = [
        row
        for i in range(8)
        for row in build_patient_rows(i, f"1991-05-{i + 2:02d}", 4 + 4 * i)
    ]
    patients_df = create_df(
        "clinic_patient",
        training_rows + build_patient_rows(99, "1990-05-05", spellings),
    )
    matches_df = predict_matches(patients_df, held_out=F.year("birth_date") == 1990)
    assert (
        matches_df.filter("key_a LIKE 's99:%'").count()
        == spellings * (spellings - 1) // 2
    )


def test_pairs_sharing_only_a_token_are_counted_without_being_materialized(monkeypatch):
    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def fit_logistic_spy(examples_df, *args):
        assert examples_df.count() == 60 * 59 // 2
        return fit_logistic(examples_df, *args)

    rng, materialized_dfs = random.Random(0), []
    names = [
        f"Vega {''.join(rng.choices('bcdfghjklm', k=12))}{' Ana' * (id < 5)}"
        for id in range(60)
    ]
    patient_rows = [
        ("s", id, name, "1991-05-06", "f", f"{id + 1}") for id, name in enumerate(names)
    ]
    monkeypatch.setattr("clinlake.operators.linkage.materialize", materialize_spy)
    monkeypatch.setattr("clinlake.operators.linkage.fit_logistic", fit_logistic_spy)
    assert predict_matches(
        create_df("clinic_patient", patient_rows), held_out=F.lit(False)
    ).isEmpty()
    assert max(df.count() for df in materialized_dfs) == 60


def test_rare_text_keeps_its_code_despite_sharing_a_token_with_majority_class():
    rare_rows = [(f"fever {i}", f"B{i % 90:02d}") for i in range(144)]
    df = create_df(
        "info_diagnosis string, label string",
        rare_rows * 2 + [("fever", "A00")] * 2_000,
    )
    assert (
        predict_categories(df, F.col("label")).filter("predicted != label").count() == 0
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approximate_coding_has_high_recall(spark, request, data):
    input_dir = request.getfixturevalue(data)
    exact_scores = dict(
        connect_duckdb(input_dir)
        .sql(f"SELECT info_diagnosis, score FROM {coding_sql.CODED_TEXTS}")
        .fetchall()
    )
    approx_rows = coding.code_diagnoses_approx(spark, input_dir).collect()
    assert sorted(row.info_diagnosis for row in approx_rows) == sorted(exact_scores)
    for text, code, line_no, score in approx_rows:
        assert (
            (code, line_no) == ("UNKNOWN", None)
            if score is None
            else 0.7 < score <= exact_scores[text] + 1e-6
        )
    within_tolerance = [
        (row.score or 0) >= exact_scores[row.info_diagnosis] - 0.01
        for row in approx_rows
        if exact_scores[row.info_diagnosis] > 0.7
    ]
    assert np.mean(within_tolerance) >= 0.95


@pytest.mark.parametrize(
    ("data", "least_clusters"), [("sample_dir", 15), ("awkward_dir", 0)]
)
def test_uncoded_texts_are_assigned_to_nearest_centroid(
    spark, request, data, least_clusters
):
    input_dir = request.getfixturevalue(data)
    uncoded_query = f"""SELECT info_diagnosis, embedding FROM ({coding_sql.EMBED_DIAGNOSIS_TEXTS})
                  JOIN {coding_sql.CODED_TEXTS} USING (info_diagnosis) WHERE score <= 0.7 AND embedding IS NOT NULL"""
    vectors = dict(connect_duckdb(input_dir).sql(uncoded_query).fetchall())
    rows = coding.cluster_uncoded_diagnoses(spark, input_dir).collect()
    cluster_vectors = defaultdict(list)
    for row in rows:
        cluster_vectors[row.cluster].append(vectors[row.info_diagnosis])
    centroids = {
        cluster: np.mean(points, axis=0) for cluster, points in cluster_vectors.items()
    }

    assert sorted(row.info_diagnosis for row in rows) == sorted(vectors)
    assert len(cluster_vectors) >= least_clusters and set(cluster_vectors) <= set(
        range(20)
    )
    misassigned_count = 0
    for text, cluster, size, distance in rows:
        distances = {
            cluster_id: np.linalg.norm(centroid - vectors[text])
            for cluster_id, centroid in centroids.items()
        }
        assert size == len(cluster_vectors[cluster]) and distance == pytest.approx(
            distances[cluster], abs=1e-9
        )
        misassigned_count += distance > min(distances.values()) + 1e-9
    assert misassigned_count <= 0.05 * len(rows)

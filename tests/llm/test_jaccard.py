import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.llm import signature_tree
from clinlake.llm.arrays import counts_to_offsets
from clinlake.llm.jaccard import drop_near_duplicates, jaccard_join
from clinlake.llm.queries import near_duplicate_classes
from clinlake.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from clinlake.llm.signature_tree import find_similar_pairs
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    connect_duckdb_corpus,
    mutate_text,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    multiset,
    configured,
    create_df,
    collect_rows,
)


def brute_force_jaccard_join(
    texts: list[str | None], n: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = [
        {tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))}
        for words in map(spaced_words, texts)
    ]
    component_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return list(
        zip(range(len(texts)), map(len, shingle_sets), component_ids, link_counts)
    )


def find_pairs_with_tree(
    token_sets: list[set], left, right, threshold: Fraction, **options
) -> list[tuple]:
    tokens = np.array(
        [token for token_set in token_sets for token in sorted(token_set)]
    )
    offsets = counts_to_offsets([len(token_set) for token_set in token_sets])
    pair_batches = find_similar_pairs(
        tokens, offsets, np.array(left), np.array(right), threshold, **options
    )
    return sorted(pair for a, b in pair_batches for pair in zip(a.tolist(), b.tolist()))


def generate_edge_case_texts() -> list[str | None]:
    base_text = generate_text(1, 120)
    boilerplate = generate_text(2, 100)
    chain_words = generate_text(3, 400).split()
    texts = [mutate_text(base_text, seed, 1 + seed % 5) for seed in range(60)] + [
        base_text
    ] * 40
    texts += [
        f"{boilerplate} {generate_text(100 + seed, 10 + seed)}" for seed in range(30)
    ]
    texts += [
        f"{boilerplate} " + " ".join(f"own{seed}x{n}" for n in range(10 + seed % 4 * 7))
        for seed in range(20)
    ]
    texts += [" ".join(chain_words[i : i + 84]) for i in range(0, 300, 10)]
    texts += [
        generate_text(4, 44),
        generate_text(4, 34),
        generate_text(5, 44),
        generate_text(5, 33),
        *(generate_text(seed, 30, 2) for seed in range(30)),
    ]
    texts += [
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        "a\xa0b",
        "a b",
    ]
    texts += ["x " * 9, "x " * 5]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("max_bits", [64, 1 << 16])
@pytest.mark.parametrize("seed", range(6))
def test_signature_tree_finds_exact_pairs_despite_bit_collisions(seed, max_bits):
    rng = random.Random(seed)
    threshold = Fraction(1 + seed % 3, 4)
    bases = [rng.sample(range(600), rng.randint(1, 60)) for _ in range(8)]
    token_sets = [
        {token for token in rng.choice(bases) if rng.random() < 0.9}
        | {rng.randrange(900)}
        for _ in range(70)
    ]
    left = rng.sample(range(70), rng.randint(1, 70))
    right = rng.sample(range(70), rng.randint(1, 70))
    similar_pairs = [
        (a, b)
        for a in left
        for b in right
        if len(token_sets[a] & token_sets[b])
        >= threshold * len(token_sets[a] | token_sets[b])
    ]
    assert find_pairs_with_tree(
        token_sets, left, right, threshold, max_bits=max_bits
    ) == sorted((a, b) for a, b in similar_pairs if a < b)


def test_signature_tree_prunes_most_dissimilar_pairs(monkeypatch):
    comparison_counts = []
    original_popcount = signature_tree._ones
    monkeypatch.setattr(
        signature_tree,
        "_ones",
        lambda bitmaps: comparison_counts.append(len(bitmaps))
        or original_popcount(bitmaps),
    )
    token_sets = [
        set(range(100 * (i // 2), 100 * (i // 2) + 40 + i % 2)) for i in range(1_000)
    ]
    assert find_pairs_with_tree(
        token_sets, range(1_000), range(1_000), Fraction(3, 4)
    ) == [(a, a + 1) for a in range(0, 1_000, 2)]
    assert sum(comparison_counts) < 5_000


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    expected = (
        connect_duckdb_corpus(sample_dir).sql(NEAR_DUPLICATE_CLASSES).to_arrow_table()
    )
    assert_same_rows(near_duplicate_classes(spark, sample_dir).toArrow(), expected)


def test_tiled_join_matches_brute_force_on_skewed_clusters_chains_and_borderline_pairs(
    spark,
):
    texts = generate_edge_case_texts()
    input_df = with_conflicting_columns(
        documents(texts), "size", "shingles", "component_id", "digest"
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_rows(jaccard_join(input_df, tile_shingles=2_000)) == multiset(
            *brute_force_jaccard_join(texts)
        )


def test_custom_threshold_on_long_texts_with_common_prefix():
    prefix = generate_text(8, 60_000)
    texts = [
        f"{prefix} {generate_text(9, 150_000)}",
        f"{prefix} {generate_text(10, 150_000)}",
        f"{prefix} {generate_text(9, 100_000)}",
    ]
    texts += [generate_text(seed, 12, 3) for seed in range(12)]
    assert collect_rows(jaccard_join(documents(texts), 2, 0.5)) == multiset(
        *brute_force_jaccard_join(texts, 2, Fraction(1, 2))
    )


def test_deduplication_keeps_all_rows_of_canonical_document_empty_texts_and_null_ids():
    text = generate_text(1, 80)
    retained_rows = [(1, text), (1, text), (None, text), (4, None), (5, None), (6, "")]
    input_df = with_conflicting_columns(
        create_df(
            DOCUMENTS_SCHEMA, [*retained_rows, (2, text), (3, mutate_text(text, 0, 1))]
        ),
        "component_id",
    )
    result_df = drop_near_duplicates(input_df)
    assert result_df.columns == input_df.columns and collect_rows(
        result_df, "doc_id", "text"
    ) == multiset(*retained_rows)


def test_texts_sharing_an_id_are_linked_independently_and_no_cluster_is_dropped():
    first_text = generate_text(1, 80)
    second_text = generate_text(2, 90)
    unique_text = generate_text(3, 500)
    retained_rows = [
        (1, first_text),
        (5, mutate_text(first_text, 0, 1)),
        (5, second_text),
        (5, unique_text),
    ]
    input_df = create_df(
        DOCUMENTS_SCHEMA, [*retained_rows, (9, mutate_text(second_text, 0, 1))]
    )
    expected = multiset(
        (1, 76, 1, 1), (5, 76, 1, 1), (5, 86, 5, 1), (5, 496, 5, 0), (9, 86, 5, 1)
    )
    assert collect_rows(jaccard_join(input_df)) == expected
    assert collect_rows(drop_near_duplicates(input_df), "doc_id", "text") == multiset(
        *retained_rows
    )


def test_links_large_template_cluster_without_enumerating_pairs(spark):
    text = F.concat(F.lit(f"{generate_text(1, 40)} visitor"), F.col("id"))
    clusters_df = jaccard_join(
        spark.range(50_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    )
    assert collect_rows(clusters_df.drop("doc_id")) == {(37, 0, 49_999): 50_000}


def test_handles_empty_input():
    result_df = jaccard_join(documents([]))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "n_shingles", "component_id", "n_links"],
        0,
    )

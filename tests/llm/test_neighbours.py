import numpy as np
import pytest
from pyspark.sql import functions as F

from clinlake.llm.neighbours import build_index, measure_recall, search_index
from clinlake.llm.queries import nearest_embeddings
from clinlake.llm.small_world import SmallWorldGraph
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import multiset, create_df, collect_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def compute_recall(neighbours_df, vectors: np.ndarray, query_ids: np.ndarray) -> float:
    """Return recall@5 against brute-force cosine search, using each vector's row index as its ID.

    Also asserts that scores are exact and sorted in descending order for each query.
    """
    vectors = unit(vectors.astype(np.float32).astype(float))
    table = neighbours_df.toArrow().sort_by(
        [("query_id", "ascending"), ("rank", "ascending")]
    )
    assert table["query_id"].to_pylist() == query_ids.repeat(5).tolist()
    actual_ids, scores = (
        table[name].to_numpy().reshape(-1, 5) for name in ("vec_id", "score")
    )
    similarities = vectors[query_ids] @ vectors.T
    similarities[np.arange(len(query_ids)), query_ids] = -np.inf
    assert scores == pytest.approx(
        np.take_along_axis(similarities, actual_ids, axis=1), abs=1e-12
    )
    assert (np.diff(scores) <= 0).all()
    expected_ids = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    return np.mean([len(set(a) & set(b)) / 5 for a, b in zip(actual_ids, expected_ids)])


def test_graph_layers_are_valid_and_narrow_beam_search_finds_nearest_neighbour():
    vectors, queries = np.split(
        unit(np.random.default_rng(0).normal(size=(3_100, 8))).astype(np.float32),
        [3_000],
    )
    graph = SmallWorldGraph.build(vectors, degree=16, width=32)
    assert graph.layer_sizes == [3_000, 375, 46, 5]
    for layer, size in enumerate(graph.layer_sizes):
        for node, links in enumerate(graph.links(layer).tolist()):
            neighbours = [link for link in links if link >= 0]
            assert (
                len(set(neighbours)) == len(neighbours) > 0
                and node not in neighbours
                and max(neighbours) < size
            )
    expected_ids = (queries @ vectors.T).argmax(axis=1)
    assert (graph.search(queries, 12) == expected_ids[:, None]).any(
        axis=1
    ).mean() > 0.97


def test_recall_on_sample_data(spark, sample_dir):
    rows = sorted(
        read_sample_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            nearest_embeddings(spark, sample_dir), vectors, np.arange(0, len(rows), 50)
        )
        >= 0.95
    )


def test_recall_across_shards_and_blocks_with_duplicates_and_dense_cluster():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 32)) * rng.uniform(0.1, 10, (6_000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + 0.05 * rng.normal(size=(1_000, 32))
    embeddings_df = create_df(EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, shard_rows=2_000)
    assert sorted(index_df.select(F.explode("ids")).toArrow()[0].to_pylist()) == list(
        range(6_000)
    )
    assert index_df.count() == 3
    neighbours_df = search_index(
        index_df, embeddings_df.filter("vec_id % 25 = 0"), block_rows=100
    )
    assert compute_recall(neighbours_df, vectors, np.arange(0, 6_000, 25)) >= 0.95


def test_measure_recall_matches_brute_force_on_low_recall_index():
    vectors = np.random.default_rng(2).normal(size=(2_000, 32))
    embeddings_df = create_df(EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    index_df = build_index(embeddings_df, shard_rows=1_000, degree=6, width=8)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = compute_recall(
        search_index(index_df, queries_df, width=8), vectors, np.arange(0, 2_000, 20)
    )
    assert expected < 0.9 and measure_recall(
        index_df, queries_df, width=8
    ) == pytest.approx(expected)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id():
    rows = [
        (9, [1, 0]),
        (9, [1, 0]),
        (3, [2, 0]),
        (2, [1, 0]),
        (4, [0, 3e38]),
        (5, [-1e-45, 0]),
        (20, [1, 0, 0]),
    ]
    rows += [
        (6, None),
        (7, [0, 0]),
        (8, [1, None]),
        (10, [1, np.nan]),
        (11, [-np.inf, 1]),
        (12, []),
        (None, [1, 0]),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(EMBEDDINGS_SCHEMA, rows), "id", "shard", "score", "dimension"
    )
    neighbours_df = search_index(
        build_index(embeddings_df), embeddings_df.filter("vec_id > 5")
    )
    assert collect_rows(neighbours_df) == multiset(
        (9, 1, 2, 1.0), (9, 2, 3, 1.0), (9, 3, 4, 0.0), (9, 4, 5, -1.0)
    )


def test_handles_empty_inputs():
    single_row_df = create_df(EMBEDDINGS_SCHEMA, [(0, [1.0])])
    empty_df = create_df(EMBEDDINGS_SCHEMA, [])
    assert (
        search_index(build_index(empty_df), single_row_df).collect()
        == search_index(build_index(single_row_df), empty_df).collect()
        == []
    )
    assert measure_recall(build_index(single_row_df), single_row_df) == 1

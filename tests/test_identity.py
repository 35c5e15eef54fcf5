"""Test patient deduplication and record linkage. All names and card numbers are synthetic."""

import itertools
import random
from collections import defaultdict

import pytest

from clinlake import settings
from clinlake.operators.components import connected_components
from clinlake.operators.edit_join import pairs_within_distance
from clinlake.operators.identity import dedup_patients, master_patient_index
from tests.support import multiset, configured, create_df, collect_rows


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        previous, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (left != right))
            )
    return row[-1]


def test_dedup_keeps_lexicographically_smallest_key_and_never_merges_unidentified_patients():
    birth_date = "1990-01-01"
    expected = [
        ("10", "Ana", birth_date),
        ("10", "Ana", birth_date),
        ("11", "ana", birth_date),
        ("20", None, None),
        ("21", None, None),
    ]
    result = dedup_patients(
        create_df(
            "patient_key string, name string, birth_date date",
            [("9", "Ana", birth_date), *expected],
        )
    )
    assert collect_rows(result) == multiset(*expected)
    assert collect_rows(dedup_patients(result)) == multiset(*expected)


@pytest.mark.parametrize(
    ("max_distance", "bucket_names"), [(2, 1_000), (2, 12), (1, 8), (3, 1_000)]
)
def test_edit_distance_join_matches_brute_force(spark, max_distance, bucket_names):
    rng = random.Random(max_distance)
    rows = {
        (rng.choice([1, 1, 2]), "".join(rng.choices("aa𝒜", k=rng.randrange(11))))
        for _ in range(900)
    }
    rows |= {(1, "x" * 300 + suffix) for suffix in ("", "y", "yz", "wwww")}
    candidate_pairs = (
        (block, a, b, edit_distance(a, b))
        for (block, a), (other_block, b) in itertools.combinations(sorted(rows), 2)
        if block == other_block and abs(len(a) - len(b)) <= max_distance
    )
    with configured(spark, {settings.MAX_NAMES_PER_BUCKET.key: bucket_names}):
        result = pairs_within_distance(
            create_df("block int, name string", rows), "block", "name", max_distance
        )
    assert collect_rows(result) == multiset(
        *(pair for pair in candidate_pairs if pair[3] <= max_distance)
    )


@pytest.mark.parametrize("task_edges", [40, 10_000])
def test_connected_components_of_chain_star_and_ring_graphs(spark, task_edges):
    nodes = random.Random(3).sample(range(10_000), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    ring = nodes[400:418]
    pair = nodes[418:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], node) for node in star),
        *itertools.pairwise([*ring, ring[0]]),
    ]
    with configured(spark, {settings.MAX_EDGES_PER_TASK.key: task_edges}):
        labels = connected_components(
            create_df("a int, b int", [*edges, pair, pair[::-1], (None, 1), (-1, -1)])
        )
    nodes_by_component = defaultdict(list)
    for node, component in labels.collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring, pair])
    )


def test_master_patient_index_links_by_card_and_name_ignoring_placeholders():
    patients = [
        ("b", 1, "Ana Diaz", "1990-01-01", None, "K-12"),
        ("a", 2, "Ana Vega", "1991-01-01", None, "k 1 2"),
        ("c", 3, " ANA  VEGA", "1991-01-01", None, "000"),
        ("c", 4, None, None, None, "12"),
        ("c", 5, "", "1991-01-01", None, "000"),
        ("c", 6, "", "1991-01-01", None, "012"),
    ]
    index = master_patient_index(create_df("clinic_patient", patients))
    linked_rows = [(patient_id, "a:2", 4, 3) for patient_id in (1, 2, 3, 4)]
    assert collect_rows(index.drop("source_name")) == multiset(
        *linked_rows, (5, "c:5", 1, 1), (6, "c:6", 1, 1)
    )

import itertools
import os
import zlib
from collections import Counter, defaultdict
from operator import itemgetter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clinlake.llm.packing import assemble_sequences, pack_mixture
from clinlake.llm.queries import packed_pieces
from clinlake.llm.round_robin import UNITS, Schedule
from clinlake.llm.tokenizer import Vocabulary, read_vocabulary
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import multiset, create_df, collect_rows


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_vocabulary(None))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return Vocabulary(read_vocabulary(None)).encoder()


def simulate_deficit_round_robin(
    totals: list[int], weights: list[int], window: int
) -> list[int]:
    """Return the queue index of each emitted token, using textbook deficit round-robin."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    stream = []
    while any(remaining):
        active_queues = [queue for queue in range(len(totals)) if remaining[queue]]
        total_weight = sum(weights[queue] for queue in active_queues)
        for queue in active_queues:
            deficits[queue] += round(weights[queue] / total_weight * window * UNITS)
            n_emitted = min(deficits[queue] // UNITS, remaining[queue])
            deficits[queue], remaining[queue] = (
                deficits[queue] - n_emitted * UNITS,
                remaining[queue] - n_emitted,
            )
            stream += [queue] * n_emitted
    return stream


def group_contiguous_segments(
    segments: list[dict], key_col: str, position_col: str
) -> dict[int, list[dict]]:
    """Group segments by document or sequence in position order, asserting that they are contiguous and non-empty."""
    groups = defaultdict(list)
    for segment in sorted(segments, key=itemgetter(key_col, position_col)):
        group = groups[segment[key_col]]
        assert (
            segment[position_col]
            == (group[-1][position_col] + group[-1]["length"] if group else 0)
            and segment["length"]
        )
        group.append(segment)
    return groups


def source_tokens(segments: list[dict], window: int) -> list[Counter]:
    """Count tokens per source in each sequence, asserting that all sequences but the last are full."""
    sequences = group_contiguous_segments(segments, "sequence_id", "offset")
    source_counts = [
        sum((Counter({s["source"]: s["length"]}) for s in group), Counter())
        for group in sequences.values()
    ]
    assert list(sequences) == list(range(len(sequences)))
    assert (
        all(counts.total() == window for counts in source_counts[:-1])
        and source_counts[-1].total() <= window
    )
    return source_counts


@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(1, 40)), min_size=1, max_size=5),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_schedule_matches_simulated_deficit_round_robin(queues, window):
    totals, weights = map(list, zip(*queues))
    schedule = Schedule.plan(totals, weights, window)
    expected = np.array(simulate_deficit_round_robin(totals, weights, window))
    for queue in np.flatnonzero(totals):
        starts = np.arange(0, totals[queue], 7)
        _, _, lengths, positions = schedule.place(
            queue, starts, np.minimum(starts + 7, totals[queue])
        )
        token_positions = [
            position + n
            for position, length in zip(positions, lengths)
            for n in range(length)
        ]
        assert token_positions == np.flatnonzero(expected == queue).tolist()


@given(
    st.lists(
        st.text(max_size=8)
        | st.sampled_from([" ", "\n", "  ", "'s", "'LL", "<|endoftext|>"])
    ).map("".join)
)
@settings(deadline=None, max_examples=300)
def test_fast_encoder_matches_huggingface_tokenizer(encode, ids_of, text):
    assert encode(text).tolist() == ids_of(text)


def test_encoder_handles_long_whitespace_runs_and_other_vocabulary_types(
    encode, ids_of
):
    assert encode("a" + "\n" * 1_100_000 + "b").tolist() == ids_of(
        "a" + "\n" * 1_100_000 + "b"
    )
    tokenizer_json = read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("Two  Words", add_special_tokens=False)
        .ids
    )
    assert Vocabulary(tokenizer_json).encoder()("Two  Words").tolist() == expected


def test_packing_preserves_all_tokens_and_source_proportions_on_sample_data(
    spark, sample_dir, ids_of
):
    segments = packed_pieces(spark, sample_dir).toArrow().to_pylist()
    segments_by_doc = group_contiguous_segments(segments, "doc_id", "start")
    for document in read_sample_rows(sample_dir, "documents"):
        token_ids, doc_segments = (
            np.array([*ids_of(document["text"]), 1], "<u4"),
            segments_by_doc[document["doc_id"]],
        )
        assert (
            sum(segment["length"] for segment in doc_segments)
            == len(token_ids)
            == doc_segments[0]["doc_tokens"]
        )
        assert all(
            segment["ids_crc32"]
            == zlib.crc32(token_ids[segment["start"] :][: segment["length"]])
            for segment in doc_segments
        )
    source_counts = source_tokens(segments, 2048)
    corpus_counts = sum(source_counts, Counter())
    for counts, source in itertools.product(source_counts[1:-2], corpus_counts):
        assert (
            abs(counts[source] - 2048 * corpus_counts[source] / corpus_counts.total())
            < 12
        )


def test_target_shares_hold_until_source_is_exhausted_regardless_of_partitioning():
    rows = [
        (
            n,
            generate_text(n, 30),
            None,
            "hot" if n % 10 < 7 else "rare" if n % 10 == 7 else None,
        )
        for n in range(200)
    ]
    options = {"window": 64, "shares": {"rare": 0.5, "absent": 0.2}, "min_quantum": 4}
    single_partition_df, multi_partition_df = (
        pack_mixture(create_df(DOCUMENTS_SCHEMA, rows).repartition(n), **options)
        for n in (1, 5)
    )
    assert collect_rows(single_partition_df) == collect_rows(multi_partition_df)
    source_counts = source_tokens(single_partition_df.toArrow().to_pylist(), 64)
    n_with_rare = sum(counts["rare"] > 0 for counts in source_counts)
    assert (
        all(
            abs(counts["rare"] - 40) <= 1 for counts in source_counts[: n_with_rare - 1]
        )
        and n_with_rare > 20
    )
    assert all(
        abs(counts["hot"] - 64 * 7 / 9) <= 2
        for counts in source_counts[n_with_rare + 1 : -2]
    )


@pytest.mark.parametrize("large, small", [(50, 100), (0, 150)])
def test_preserves_shares_of_many_small_sources(ids_of, large, small):
    sources = ["large"] * large + [None, *(f"s{n}" for n in range(1, small))]
    rows = [
        (n, generate_text(n, 100), None, source) for n, source in enumerate(sources * 2)
    ]
    segments = pack_mixture(create_df(DOCUMENTS_SCHEMA, rows)).toArrow().to_pylist()
    restored = {
        n: b"".join(s["token_ids"] for s in doc_segments)
        for n, doc_segments in group_contiguous_segments(
            segments, "doc_id", "start"
        ).items()
    }
    assert restored == {
        n: np.array([*ids_of(text), 1], "<u4").tobytes() for n, text, *_ in rows
    }
    source_counts = source_tokens(segments, 2048)
    corpus_counts = sum(source_counts, Counter())
    for counts in [*source_counts, *itertools.accumulate(source_counts)][:-1]:
        fraction = counts.total() / corpus_counts.total()
        assert (
            max(
                abs(counts[source] - fraction * corpus_counts[source])
                for source in sources[large:]
            )
            < 32
        )


def test_token_ids_of_edge_case_rows_round_trip_through_sequences(ids_of):
    texts = {
        1: None,
        2: "",
        3: "twice",
        4: "twice",
        5: generate_text(1, 200_000),
        6: "é😀 <|endoftext|>",
    }
    rows = [
        *((doc_id, text, None, f"s{doc_id}") for doc_id, text in texts.items()),
        (3, "twice", None, "s3"),
    ]
    input_df = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, [*rows, (None, "nameless")]),
        "ids",
        "queue",
        "length",
        "offset",
    )
    restored = defaultdict(list)
    for sequence in (
        assemble_sequences(pack_mixture(input_df))
        .toArrow()
        .sort_by("sequence_id")
        .to_pylist()
    ):
        token_ids = iter(sequence["input_ids"])
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            restored[doc_id] += itertools.islice(token_ids, length)
        assert len(sequence["input_ids"]) == 2048 and not any(token_ids)
    assert restored == {doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()}


def test_limits_fragmentation_of_tiny_single_document_source():
    rows = [(n, generate_text(n, 2_000), None, "ab"[n % 2]) for n in range(20)] + [
        (20, generate_text(20, 10), None, "tiny")
    ]
    assert (
        pack_mixture(create_df(DOCUMENTS_SCHEMA, rows)).filter("doc_id = 20").count()
        <= 2
    )


def test_power_of_two_length_is_not_padded_and_empty_input_yields_no_sequences():
    assert collect_rows(
        assemble_sequences(pack_mixture(documents([""] * 4))), "input_ids"
    ) == multiset(((1, 1, 1, 1),))
    assert assemble_sequences(pack_mixture(documents([]))).collect() == []

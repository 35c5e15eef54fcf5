import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm.decontamination import decontaminate, find_contamination
from clinlake.llm.queries import benchmark_contamination
from clinlake.llm.queries_sql import BENCHMARK_CONTAMINATION
from clinlake.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    alphanumeric_words,
    documents,
    connect_duckdb_corpus,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    multiset,
    create_df,
    get_physical_plan,
    collect_rows,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_contamination(text: str | None, items: list[tuple], n: int) -> tuple:
    words = alphanumeric_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = alphanumeric_words(item_text)
        size = min(n, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
@settings(deadline=None)
def test_suffix_automaton_tracks_longest_match(sequences, text):
    automaton = SuffixAutomaton([list(sequence.encode()) for sequence in sequences])
    expected_lengths = [
        max(
            (
                n
                for n in range(end + 1)
                if any(text[end - n : end] in sequence for sequence in sequences)
            ),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.stream(text.encode())] == expected_lengths
    assert len(automaton.lengths) <= 2 * sum(map(len, sequences)) + 1


def test_sample_matches_reference_sql_without_shuffle(spark, sample_dir):
    result_df = benchmark_contamination(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.toArrow(),
        connect_duckdb_corpus(sample_dir).sql(BENCHMARK_CONTAMINATION).to_arrow_table(),
    )


@pytest.mark.parametrize("shard_bytes", [1_000_000, 300])
def test_edge_case_items_match_brute_force_across_shard_sizes(shard_bytes):
    items = [(seed, generate_text(seed, 2 + seed % 14, 4)) for seed in range(1, 28)]
    items += [
        (30, None),
        (31, "?!"),
        (None, "Naïve ONE"),
        (32, "solo"),
        (32, "solo"),
        (33, "solo"),
        (33, "w0 w0 w0"),
    ]
    texts = [generate_text(100 + seed, seed, 4 + seed % 5) for seed in range(60)]
    texts += [
        None,
        "",
        "naïve,one",
        "NAÏVE one",
        "solo",
        "solo",
        "solo " + "x " * 19,
        "solo " + "x " * 20,
    ]
    input_df = with_conflicting_columns(
        documents(texts), "n_hit", "item_id", "_earlier", "digest"
    )
    result_df = find_contamination(
        input_df,
        with_conflicting_columns(create_df(BENCHMARK_SCHEMA, items), "doc_id"),
        5,
        shard_bytes=shard_bytes,
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5))
        for doc_id, text in enumerate(texts)
    ]
    assert collect_rows(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == multiset(*expected)


def test_reports_spans_longest_match_and_clean_text():
    item_text = generate_text(1, 30)
    result_df = find_contamination(
        documents([f"😀 é: {generate_text(1, 20)}, and so on"]),
        create_df(BENCHMARK_SCHEMA, [(7, item_text)]),
    )
    span = (5, 5 + len(generate_text(1, 20)), 20)
    assert collect_rows(result_df, "spans", "longest_match", "clean_text") == multiset(
        ((span,), 20, "😀 é: , and so on")
    )


def test_drops_contaminated_documents_and_removes_only_matched_passage_from_long_document():
    item_text = generate_text(1, 20)
    long_text = generate_text(2, 250_000)
    clean_rows = [
        (2, None),
        (3, ""),
        (None, generate_text(1, 12)),
        (4, "twice"),
        (4, "twice"),
    ]
    input_df = create_df(
        DOCUMENTS_SCHEMA,
        [(0, f"Q: {item_text}"), (1, f"{long_text} {item_text}."), *clean_rows],
    )
    input_df = with_conflicting_columns(
        input_df, "contaminated", "clean_text", "document"
    )
    result_df = decontaminate(input_df, create_df(BENCHMARK_SCHEMA, [(1, item_text)]))
    assert result_df.columns == input_df.columns
    assert collect_rows(result_df, "doc_id", "text") == multiset(
        (1, f"{long_text} ."), *clean_rows
    )


def test_handles_empty_tables():
    empty_benchmark_df = create_df(BENCHMARK_SCHEMA, [])
    assert collect_rows(
        find_contamination(documents(["a b"]), empty_benchmark_df),
        "n_words",
        "contaminated",
    ) == multiset((2, False))
    assert (
        find_contamination(
            documents([]), create_df(BENCHMARK_SCHEMA, [(1, "a")])
        ).collect()
        == []
    )

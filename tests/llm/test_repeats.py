import pytest

from clinlake.llm.queries import texts_without_repeats
from clinlake.llm.repeats import deduplicate_passages, remove_repeated_passages
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    documents,
    mutate_text,
    generate_text,
    read_sample_rows,
    spaced_words,
    with_conflicting_columns,
)
from tests.support import multiset, create_df, collect_rows


def brute_force_deduplicate_spans(
    texts: dict[int, str | None], n: int
) -> dict[int, list[str]]:
    """Return each document's words after removing every previously seen n-gram, scanning in doc_id order."""
    seen_hashes, retained_words = set(), {}
    for doc_id in sorted(texts):
        words, removed_positions = spaced_words(texts[doc_id]), set()
        for i in range(len(words) - n + 1):
            if (ngram_hash := hash(tuple(words[i : i + n]))) in seen_hashes:
                removed_positions.update(range(i, i + n))
            seen_hashes.add(ngram_hash)
        retained_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return retained_words


def assert_matches_brute_force(result_df, texts: dict[int, str | None], n: int) -> None:
    rows = collect_by_id(result_df)
    expected = brute_force_deduplicate_spans(texts, n)
    assert {
        doc_id: spaced_words(row["text"]) for doc_id, row in rows.items()
    } == expected
    for doc_id, row in rows.items():
        assert (
            row["n_words"]
            == len(spaced_words(texts[doc_id]))
            == row["n_removed"] + len(expected[doc_id])
        )
        assert row["n_removed"] or row["text"] == texts[doc_id]
        for span in row["removed"]:
            assert (
                len(spaced_words(texts[doc_id][span["start"] : span["end"]]))
                == span["words"]
                >= n
            )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    assert_matches_brute_force(texts_without_repeats(spark, sample_dir), texts, 50)


def test_handles_frequent_borderline_and_self_repeating_passages_and_long_text():
    frequent_passage = generate_text(1, 70)
    at_threshold = generate_text(2, 50)
    below_threshold = generate_text(3, 49)
    prefix = generate_text(4, 45)
    texts = [
        f"é{seed} {generate_text(100 + seed, seed)} {frequent_passage} {generate_text(300 + seed, 60 - seed)}"
        for seed in range(60)
    ]
    texts += [
        f"a{seed} {passage} b{seed}"
        for seed in range(3)
        for passage in (at_threshold, below_threshold)
    ]
    texts += [
        f"{generate_text(500 + seed, 20)} {prefix} {generate_text(600 + seed % 7, 5)}"
        for seed in range(20)
    ]
    texts += [
        generate_text(5, 300),
        mutate_text(generate_text(5, 300), 0, 3),
        "la " * 200,
        f"{generate_text(6, 60)} 😀 {generate_text(6, 60).upper()}",
    ]
    texts += [
        None,
        "",
        " ",
        "short",
        "short",
        f"{generate_text(7, 250_000)}\n{at_threshold}",
    ]
    assert_matches_brute_force(
        remove_repeated_passages(documents(texts)), dict(enumerate(texts)), 50
    )


@pytest.mark.parametrize("n, vocabulary", [(6, 6), (17, 2)])
def test_handles_small_vocabulary_with_many_partial_matches(n, vocabulary):
    texts = [generate_text(seed, 150, vocabulary) for seed in range(60)]
    assert_matches_brute_force(
        remove_repeated_passages(documents(texts), n), dict(enumerate(texts)), n
    )


def test_drops_fully_duplicated_documents_and_preserves_edge_case_rows_and_columns():
    text = generate_text(1, 60)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (3, f"Ünï\n{text} end"),
        (4, None),
        (5, ""),
    ]
    input_df = with_conflicting_columns(
        create_df(DOCUMENTS_SCHEMA, rows),
        "n_words",
        "removed",
        "document",
        "_matches",
        "windows",
    )
    result_df = deduplicate_passages(input_df)
    assert result_df.columns == input_df.columns
    expected = [*rows[:3], (3, "Ünï\n end"), *rows[5:]]
    assert collect_rows(result_df, "doc_id", "text", "removed") == multiset(
        *((*row, "mine") for row in expected)
    )


def test_removes_spans_per_text_when_texts_share_an_id():
    first_passage = generate_text(1, 60)
    second_passage = generate_text(2, 70)
    rows = [
        (1, first_passage),
        (2, f"{first_passage} a"),
        (2, f"{second_passage} b"),
        (2, f"c {second_passage} d {second_passage}"),
        (3, f"e {second_passage}"),
    ]
    expected = multiset(
        (1, first_passage),
        (2, " a"),
        (2, f"{second_passage} b"),
        (2, f"c {second_passage} d "),
        (3, "e "),
    )
    assert (
        collect_rows(
            remove_repeated_passages(create_df(DOCUMENTS_SCHEMA, rows)),
            "doc_id",
            "text",
        )
        == expected
    )


def test_handles_empty_input():
    assert (
        remove_repeated_passages(
            with_conflicting_columns(documents([]), "_matches", "_shortened")
        ).collect()
        == []
    )

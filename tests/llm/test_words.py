import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clinlake.llm.arrays import count_distinct
from clinlake.llm.batches import SLICE_BYTES, iter_slices
from clinlake.llm.words import (
    PUNCTUATION_RULE,
    WHITESPACE_RULE,
    ngram_hashes,
    split_words,
)
from tests.llm.corpus import alphanumeric_words, spaced_words

TEXTS = st.lists(
    st.text("aAb0 \n\x0b\x00\x1c_.éÉ\xa0😀", max_size=40) | st.text("aB", max_size=30),
    max_size=6,
)


@given(TEXTS)
@settings(deadline=None)
def test_split_words_matches_regex_and_hashes_match_iff_words_match(texts):
    for rule, reference_split in (
        (WHITESPACE_RULE, spaced_words),
        (PUNCTUATION_RULE, alphanumeric_words),
    ):
        words = split_words(pa.array(["skipped", *texts])[1:], rule)
        actual = [
            words.data[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert actual == [word for text in texts for word in reference_split(text)]
        assert words.counts.tolist() == [len(reference_split(text)) for text in texts]
        assert (
            len(set(actual))
            == len(set(words.hashes))
            == len(set(zip(actual, words.hashes)))
        )


@given(st.lists(st.sampled_from("ab"), min_size=13, max_size=60), st.integers(1, 13))
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_match(letters, n):
    ngrams = [tuple(letters[i : i + n]) for i in range(len(letters) - n + 1)]
    hashes = ngram_hashes(
        split_words(pa.array([" ".join(letters)]), WHITESPACE_RULE).hashes, n
    )[: len(ngrams)]
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_count_distinct_respects_row_boundaries():
    values, counts, offsets = count_distinct(
        np.array([2, 1, 2, 2, 2, 3]), np.array([0, 0, 3, 3, 6, 6])
    )
    assert (values.tolist(), counts.tolist(), offsets.tolist()) == (
        [1, 2, 2, 3],
        [1, 2, 2, 1],
        [0, 0, 2, 2, 4, 4],
    )


def test_slices_respect_size_limits_and_preserve_all_rows():
    texts = ["x" * (SLICE_BYTES // 3)] * 10 + [""] * 10_000
    batches = list(iter_slices(pa.record_batch({"text": texts})))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert (
        max(batch.nbytes for batch in batches) < 1.5 * SLICE_BYTES
        and max(map(len, batches)) < 5_000
    )

"""Detect and remove benchmark contamination in training documents using a suffix automaton of the benchmark items."""

from __future__ import annotations

import functools
import math
from array import array
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.arrays import offsets_to_row_indices, run_starts
from clinlake.llm.batches import (
    map_slices,
    sanitize_text,
    unique_column_name,
    with_computed_columns,
)
from clinlake.llm.suffix_automaton import SuffixAutomaton
from clinlake.llm.words import (
    PUNCTUATION_RULE,
    SPAN_TYPE,
    Words,
    ngram_hashes,
    split_words,
    remove_spans,
)
from clinlake.storage import materialize

# Each match is a half-open range [start, end) of word indices.
_MATCHES_SCHEMA = "ranges array<array<int>>, item_ids array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
    shard_bytes: int = 4_000_000,
) -> DataFrame:
    """Find the words in each document that match a window of a ``benchmark`` item (``item_id``, ``text``).

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter. Text is split on
    non-alphanumeric ASCII characters, and A-Z are lowercased. Adds these columns:

    - ``n_words``, ``n_hit`` and ``spans``: the word count, matched word count and contiguous runs of matched words;
    - ``longest_match``: the length in words of the longest sequence shared with an item that has a matching window;
    - ``item_ids``: the ids of the matched items, as sorted strings;
    - ``contaminated``: true if any word matches and the matched fraction is at least ``max_coverage``;
    - ``clean_text``: the text with spans of at least ``window`` words removed.

    Null text is treated as empty. Items with no words never match, items with a null id match but are omitted from
    ``item_ids``, and duplicate items count once. Each document row is evaluated independently, on its text only.

    A benchmark of up to ``shard_bytes`` is built into a single automaton and sent to every task, which takes one scan
    and no shuffle. A larger benchmark is hash-partitioned into shards of about that size. Each additional shard
    requires another scan, and its matches are joined back to the documents.
    """
    items = benchmark.select(
        sanitize_text(), F.col("item_id").cast("string")
    ).distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "item_id")))
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / shard_bytes)

    def build_matcher(shard: int) -> _BenchmarkMatcher:
        return _BenchmarkMatcher(
            items.filter(
                F.pmod(F.xxhash64("text", "item_id"), F.lit(n_shards)) == shard
            ).toArrow(),
            window,
        )

    matches_col = unique_column_name(documents, "earlier")
    cleaned_col = unique_column_name(documents, "shortened")
    shard_matches = [
        materialize(_matches_by_text(documents, build_matcher(shard)))
        for shard in range(1, n_shards)
    ]
    first_shard_matcher = build_matcher(0)

    def annotate_batch(batch: pa.RecordBatch) -> dict:
        words = split_words(batch["text"], PUNCTUATION_RULE)
        matches_by_row = first_shard_matcher.matches(words)
        columns = defaultdict(list)
        for row, prior_matches in enumerate(batch["earlier"].to_pylist()):
            ranges, item_ids = matches_by_row.get(row, ([], set()))
            if prior_matches:
                ranges, item_ids = ranges + prior_matches["ranges"], item_ids.union(
                    prior_matches["item_ids"]
                )
            spans = words.spans(row, *np.array(ranges).T) if ranges else []
            long_spans = [span for span in spans if span["words"] >= window]
            columns["n_hit"].append(sum(span["words"] for span in spans))
            columns["spans"].append(spans)
            columns["longest_match"].append(
                max((end - start for start, end in ranges), default=0)
            )
            columns["item_ids"].append(sorted(item_ids))
            columns[cleaned_col].append(
                remove_spans(batch["text"][row].as_py(), long_spans)
                if long_spans
                else None
            )
        return {"n_words": words.counts, **columns}

    schema = (
        f"n_words long, n_hit long, spans array<{SPAN_TYPE}>, longest_match long, item_ids array<string>, "
        f"{cleaned_col} string"
    )
    joined = _with_matches(documents, shard_matches, matches_col)
    annotated = with_computed_columns(
        joined, annotate_batch, schema, text=sanitize_text(), earlier=F.col(matches_col)
    )
    threshold = Fraction(max_coverage).limit_denominator(10_000)
    n_hit = F.col("n_hit")
    contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    flagged = annotated.withColumns(
        {"contaminated": contaminated, "clean_text": F.coalesce(cleaned_col, "text")}
    )
    return flagged.drop(matches_col, cleaned_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_coverage: float = 0.05,
) -> DataFrame:
    """Drop documents flagged by ``find_contamination`` and remove spans of at least ``window`` words from the rest."""
    nested = documents.select("text", F.struct("*").alias("document"))
    clean = find_contamination(nested, benchmark, window, max_coverage).filter(
        ~F.col("contaminated")
    )
    return clean.select(
        F.col("document").withField("text", F.col("clean_text")).alias("document")
    ).select("document.*")


class _BenchmarkMatcher:
    """A suffix automaton over benchmark items, with lookup tables from its states to the matching items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), PUNCTUATION_RULE)
        sequences = [
            item_hashes.tolist()
            for item_hashes in np.split(words.hashes, words.bounds[1:-1])
        ]
        self.window = window
        self.automaton = SuffixAutomaton(sequences)
        lengths = self.automaton.lengths
        links = self.automaton.links
        order = self.automaton.shortest_first()

        # Map the state of a match of at least ``window`` words to the state of its last ``window`` words.
        self.window_state = array("i", range(len(lengths)))
        for state in order:
            if lengths[links[state]] >= window:
                self.window_state[state] = self.window_state[links[state]]

        self.window_items = defaultdict(list)
        self.short_items = defaultdict(list)
        for item_id, sequence in zip(items["item_id"].to_pylist(), sequences):
            states = [state for state, _ in self.automaton.stream(sequence)]
            for state in {self.window_state[state] for state in states[window - 1 :]}:
                self.window_items[state].append(item_id)
            if 0 < len(states) < window:
                self.short_items[states[-1]].append(item_id)

        # Map each state to its nearest suffix-link ancestor (or itself) whose longest sequence is a whole short item.
        self.short_state = array("i", [0]) * len(lengths)
        for state in order:
            self.short_state[state] = (
                state if state in self.short_items else self.short_state[links[state]]
            )

        # Two hashed prefilters that allow false positives but no false negatives: whether a bigram occurs in any item,
        # and the minimum length of a window starting with a given word.
        self.shift = 64 - max(16 * len(words.hashes), 2).bit_length()
        self.adjacent = np.zeros(1 << 64 - self.shift, bool)
        self.adjacent[ngram_hashes(words.hashes, 2) >> self.shift] = True
        self.shortest = np.full(len(self.adjacent), min(window, 255), np.uint8)
        has_words = words.counts > 0
        first_word_buckets = words.hashes[words.bounds[:-1][has_words]] >> self.shift
        np.minimum.at(
            self.shortest,
            first_word_buckets,
            np.minimum(words.counts[has_words], 255).astype(np.uint8),
        )

    def matches(self, words: Words) -> dict[int, tuple[list[list[int]], set[str]]]:
        """Return the matched word ranges and item ids for each text that contains a window, keyed by row index."""
        lengths = self.automaton.lengths
        links = self.automaton.links
        results = defaultdict(lambda: ({}, set()))

        def record_match(row: int, start: int, end: int, item_ids: list[str]) -> None:
            results[row][0][start] = end
            results[row][1].update(item_ids)

        for row, start, hashes in self._promising_runs(words):
            for end, (state, length) in enumerate(
                self.automaton.stream(hashes), start + 1
            ):
                if length >= self.window:
                    record_match(
                        row,
                        end - length,
                        end,
                        self.window_items[self.window_state[state]],
                    )
                while state := self.short_state[state]:
                    if lengths[state] <= length:
                        record_match(
                            row, end - lengths[state], end, self.short_items[state]
                        )
                    state = links[state]
        return {
            row: ([*map(list, ends.items())], item_ids - {None})
            for row, (ends, item_ids) in results.items()
        }

    def _promising_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield the row index, start word index and word hashes of each candidate run to feed to the automaton.

        A match cannot span a bigram that occurs in no item, so the text is split into runs at those bigrams. Runs too
        short to contain a window cannot affect the result and are skipped.
        """
        is_run_start = ~np.roll(
            self.adjacent[(ngram_hashes(words.hashes, 2) >> self.shift).view(np.int64)],
            1,
        )
        is_run_start[words.bounds[words.bounds < len(is_run_start)]] = True
        offsets = np.append(np.flatnonzero(is_run_start), len(is_run_start))
        run_ids = offsets_to_row_indices(offsets)
        min_lengths = self.shortest[(words.hashes >> self.shift).view(np.int64)]
        candidates = run_ids[
            offsets[run_ids + 1] - np.arange(len(run_ids)) >= min_lengths
        ]
        candidates = candidates[run_starts(candidates)]
        rows = np.searchsorted(words.bounds, offsets[candidates], "right") - 1
        for row, start, end in zip(
            rows.tolist(),
            offsets[candidates].tolist(),
            offsets[candidates + 1].tolist(),
        ):
            yield row, start - int(words.bounds[row]), words.hashes[start:end].tolist()


def _matches_by_text(documents: DataFrame, matcher: _BenchmarkMatcher) -> DataFrame:
    """Return one row of matches per distinct matching text, keyed by its SHA-256 ``digest``."""

    def match_batch(batch: pa.RecordBatch) -> dict:
        matches_by_row = matcher.matches(split_words(batch["text"], PUNCTUATION_RULE))
        return {
            "digest": batch["digest"].take(pa.array(matches_by_row.keys(), pa.int64())),
            "ranges": [ranges for ranges, _ in matches_by_row.values()],
            "item_ids": [sorted(item_ids) for _, item_ids in matches_by_row.values()],
        }

    texts = documents.select(
        sanitize_text(), F.sha2(sanitize_text(), 256).alias("digest")
    )
    return map_slices(
        texts, match_batch, f"digest string, {_MATCHES_SCHEMA}"
    ).dropDuplicates(["digest"])


def _with_matches(
    documents: DataFrame, shard_matches: list[DataFrame], output_col: str
) -> DataFrame:
    """Merge the per-shard matches and left-join them to the documents as ``output_col``, null for unmatched texts."""
    if not shard_matches:
        return documents.withColumn(
            output_col, F.lit(None).cast(f"struct<{_MATCHES_SCHEMA}>")
        )
    merged = (
        functools.reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(
            *(
                F.flatten(F.collect_list(column)).alias(column)
                for column in ("ranges", "item_ids")
            )
        )
    )
    matches = materialize(merged).select(F.struct("*").alias(output_col))
    return documents.join(
        matches, F.sha2(sanitize_text(), 256) == matches[output_col]["digest"], "left"
    )

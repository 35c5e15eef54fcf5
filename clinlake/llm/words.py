"""Split batches of text into words and compute their 64-bit hashes, without allocating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clinlake.llm.arrays import counts_to_offsets, from_binary, ranges

# A span of words in a text: zero-based code point offsets ``start`` (inclusive) and ``end`` (exclusive), and word count.
SPAN_TYPE = "struct<start: bigint, end: bigint, words: bigint>"

_SPACE = ord(" ")
_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps separators to spaces and A-Z to a-z."""
    separators = set(separators)
    return bytes(_SPACE if byte in separators else byte for byte in range(256)).lower()


WHITESPACE_RULE = _build_translation_table(string.whitespace.encode())
PUNCTUATION_RULE = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


@dataclass(frozen=True)
class Words:
    """Word i is ``data[starts[i]:ends[i]]``. Text t begins at byte ``offsets[t]`` and at word ``bounds[t]``."""

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self.hashes))

    def stems(self, length: int) -> np.ndarray:
        """Hash the first ``length`` bytes (at most 7) of each word, tagged to keep them distinct from whole-word hashes."""
        prefixes = _read_uint64_prefixes(
            self.data, self.starts, np.minimum(self.ends, self.starts + length)
        )
        return _mix(prefixes | np.uint64(length << 56))

    def spans(self, row: int, starts: np.ndarray, ends: np.ndarray) -> list[dict]:
        """Convert one text's word ranges to sorted spans, merging overlapping or adjacent ranges."""
        if not len(starts):
            return []
        order = np.argsort(starts)
        starts = starts[order] + self.bounds[row]
        max_ends = np.maximum.accumulate(ends[order]) + self.bounds[row]
        gaps = starts[1:] > max_ends[:-1]
        spans = []
        byte_offset = self.offsets[row]
        char_offset = 0
        for start_word, end_word in zip(
            starts[np.append(True, gaps)].tolist(),
            max_ends[np.append(gaps, True)].tolist(),
        ):
            char_start = char_offset + len(
                self.data[byte_offset : self.starts[start_word]].decode()
            )
            byte_offset = self.ends[end_word - 1]
            char_offset = char_start + len(
                self.data[self.starts[start_word] : byte_offset].decode()
            )
            spans.append(
                {
                    "start": char_start,
                    "end": char_offset,
                    "words": end_word - start_word,
                }
            )
        return spans


def split_words(texts: pa.Array, rule: bytes) -> Words:
    """Split texts using ``WHITESPACE_RULE`` or ``PUNCTUATION_RULE``. Both split on and lowercase ASCII characters only."""
    raw, offsets = from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " "), np.uint8
    )
    data = raw.tobytes().translate(rule) + b" " * 8
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        data,
        offsets,
        np.searchsorted(starts, offsets),
        starts,
        ends,
        _fingerprints(data, starts, ends),
    )


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word. Values are invalid where the text has fewer than n words left."""
    if n == 1:
        return hashes
    half_hashes = ngram_hashes(hashes, n // 2)
    combined = half_hashes * np.uint64(pow(_MULTIPLIER, n // 2, 1 << 64)) + np.roll(
        half_hashes, -(n // 2)
    )
    return (
        combined * np.uint64(_MULTIPLIER) + np.roll(hashes, 1 - n)
        if n % 2
        else combined
    )


def remove_spans(text: str, spans: list[dict]) -> str:
    """Remove sorted, disjoint spans from ``text``. Separators on both sides are kept, so no new word is formed."""
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return "".join(text[start:end] for start, end in zip(starts, ends))


def _fingerprints(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word in eight-byte chunks. Most words fit in the first chunk."""
    lengths = ends - starts
    hashes = _mix(_read_uint64_prefixes(data, starts, ends)) + lengths.astype(np.uint64)
    long_words = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_words] - 1) // 8
    chunk_indices = ranges(1, chunk_counts)
    chunks = _read_uint64_prefixes(
        data,
        np.repeat(starts[long_words], chunk_counts) + 8 * chunk_indices,
        np.repeat(ends[long_words], chunk_counts),
    )
    hashes[long_words] += np.add.reduceat(
        _mix(chunks ^ _mix(chunk_indices.astype(np.uint64))),
        counts_to_offsets(chunk_counts)[:-1],
    )
    return _mix(hashes)


def _read_uint64_prefixes(
    data: bytes, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Read up to the first eight bytes of each range as a little-endian uint64."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        & _LOW_BYTES[np.minimum(ends - starts, 8)]
    )


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)

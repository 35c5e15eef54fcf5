"""Encode text as token ids using the vocabulary in a ``tokenizer.json`` file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenizer pattern for byte-level BPE. The atomic group only speeds up matching.
_SPLIT_PATTERN = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# Bytes that byte-level vocabularies map to the same code point. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# A whitespace run several times this long causes a stack overflow in tiktoken's regex engine.
_LONG_WHITESPACE_RUN = 100_000


def read_vocabulary(path: str | None) -> str:
    """Read a ``tokenizer.json`` file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


class Vocabulary:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Plain byte-level BPE vocabularies use tiktoken, which returns identical ids in a sixth of the time.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self.ranks = _byte_level_ranks(json.loads(definition))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Load the vocabulary and return an encoding function. Call this once per task."""
        if not self.ranks:
            return self._general_encoder()
        ranks, special_tokens = self.ranks
        encoding = tiktoken.Encoding(
            "vocabulary",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        long_whitespace_pattern = re.compile(
            rf"\s(?<!\s\s)\s{{{_LONG_WHITESPACE_RUN}}}"
        )

        def encode(text: str) -> np.ndarray:
            if len(text) > _LONG_WHITESPACE_RUN and long_whitespace_pattern.search(
                text
            ):
                return self._general_encoder()(text)
            return encoding.encode_to_numpy(text, allowed_special="all")

        return encode

    def _general_encoder(self) -> Callable[[str], np.ndarray]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda text: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
        )


def _byte_level_ranks(spec: dict) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Return the mergeable ranks and special tokens, or None unless ``spec`` is plain byte-level BPE with ids in merge order."""
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    non_printable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(0x100 + n): byte for n, byte in enumerate(non_printable)
    }
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return ranks, special_tokens

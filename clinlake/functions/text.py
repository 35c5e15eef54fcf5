"""Column expressions for names and free text."""

from __future__ import annotations

import functools
import operator
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.rules import nested_literal, case_when

# Accented lowercase Latin letters and their unaccented equivalents.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
_UNACCENTED = "aaaaaaceeeeiiiinooooouuuuyy"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters, keeping duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def trigrams(text: Column | str) -> Column:
    """Extract distinct lowercase letter trigrams that do not cross word boundaries."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(r"(?=(\p{L}{3}))\p{L}"), 1)
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if the result is empty."""
    return trim_to_null(F.regexp_replace(F.lower(name), " {2,}", " "))


def unaccented_words(name: Column | str) -> Column:
    """Tokenize a name after stripping accents, handling both precomposed characters and combining marks."""
    return words(
        F.translate(
            F.regexp_replace(F.lower(name), r"\p{M}", ""), _ACCENTED, _UNACCENTED
        )
    )


def trim_to_null(text: Column | str) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal ``substrings``."""
    return text.rlike("|".join(map(re.escape, substrings)) or "(?!)")


def like_any(text: Column, patterns: Iterable[str]) -> Column:
    """Check whether any of the LIKE ``patterns`` matches anywhere in the text, ignoring case."""
    return functools.reduce(
        operator.or_, (text.ilike(f"%{pattern}%") for pattern in patterns), F.lit(False)
    )


def matching_substrings(text: Column, substrings: Iterable[str]) -> Column:
    """Return the ``substrings`` found in the text, in the order given."""
    return F.filter(
        nested_literal(list(substrings), "array<string>"),
        lambda substring: text.contains(substring),
    )


def standardize_spelling(
    text: Column | str,
    spellings: Mapping[str, Iterable[str]],
    otherwise: str | None = None,
) -> Column:
    """Map a spelling variant to its canonical key in ``spellings``, ignoring case and surrounding spaces."""
    cleaned = F.lower(F.trim(text))
    return case_when(
        (
            (cleaned.isin(*variants), canonical)
            for canonical, variants in spellings.items()
        ),
        otherwise,
    )


def base_name(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def qualified_name(*parts: Column | str) -> Column:
    return F.concat_ws(".", *parts)


def quoted(name: str) -> str:
    """Backtick-quote a column or table name so it can safely contain dots, spaces or quotes."""
    return "`" + name.replace("`", "``") + "`"

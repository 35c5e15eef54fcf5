"""Deterministic keys, UUIDs and folder names that are stable across retries and reruns."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_key(*parts: Column | str) -> Column:
    """Build a colon-delimited key such as ``<source>:<id>``. Return null if any part is null."""
    first, *rest = (_to_column(part).cast("string") for part in parts)
    separator = F.lit(":")
    return F.concat(first, *(expr for part in rest for expr in (separator, part)))


def surrogate_id(*parts: Column | str) -> Column:
    """Generate the version 5 UUID (RFC 9562) of ``record_key(*parts)`` in the URL namespace."""
    digest = F.sha1(
        F.concat(F.lit(uuid.NAMESPACE_URL.bytes), record_key(*parts).cast("binary"))
    )
    variant = F.translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return F.concat(
        digest.substr(1, 8),
        F.lit("-"),
        digest.substr(9, 4),
        F.lit("-5"),
        digest.substr(14, 3),
        F.lit("-"),
        variant,
        digest.substr(18, 3),
        F.lit("-"),
        digest.substr(21, 12),
    )


def normalize_card_number(card_number: Column | str) -> Column:
    """Strip non-digits from an identity card number. Return null for placeholders with no nonzero digit."""
    digits = F.regexp_replace(card_number, "[^0-9]", "")
    return F.when(_to_column(card_number).rlike("[1-9]"), digits)


def folder_name(name: Column | str) -> Column:
    """Return a filesystem-safe name. Unsafe names are sanitized and prefixed with a hash to avoid collisions."""
    name = _to_column(name)
    sanitized = F.substring(F.regexp_replace(name, "[^A-Za-z0-9_-]", "_"), 1, 60)
    return F.when(name.rlike(r"^[A-Za-z0-9][A-Za-z0-9_-]{0,99}\z"), name).otherwise(
        F.concat(F.md5(name), F.lit("."), sanitized)
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value

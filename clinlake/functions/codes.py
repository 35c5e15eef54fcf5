"""Column expressions for ICD-10 style diagnosis codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_PATTERN = "[A-Z][0-9]{2}"
_RAW_CODE_PATTERN = rf"^({CATEGORY_PATTERN})(?:[.,]?([0-9]{{1,2}}))?\z"


def extract_code_category(code: Column | str) -> Column:
    """Extract the uppercase category (leading letter and two digits) from a raw code, or null if there is none."""
    return F.regexp_substr(F.upper(F.trim(code)), F.lit(f"^{CATEGORY_PATTERN}"))


def normalize_code(code: Column | str) -> Column:
    """Normalize a raw code, e.g. `` b201 `` to ``B20.1``. Return null if it is malformed."""
    cleaned = F.upper(F.trim(code))
    return F.when(
        cleaned.rlike(_RAW_CODE_PATTERN),
        F.rtrim(F.regexp_replace(cleaned, _RAW_CODE_PATTERN, "$1.$2"), F.lit(".")),
    )


def categories_between(first: Column, last: Column) -> Column:
    """Return the categories from ``first`` to ``last`` inclusive (at most 2,600), or null for a reversed range."""
    return F.when(
        first <= last,
        F.transform(F.sequence(_rank(first), _rank(last)), _category_from_rank),
    )


def _rank(category: Column) -> Column:
    return F.ascii(category) * 100 + category.substr(2, 2).try_cast("int")


def _category_from_rank(rank: Column) -> Column:
    return F.concat(F.char(F.floor(rank / 100)), F.right(rank.cast("string"), F.lit(2)))

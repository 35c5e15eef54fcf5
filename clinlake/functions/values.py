"""Type conversions for raw values. Invalid input becomes null regardless of the session's ANSI mode or time zone."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.text import quoted

_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_number(text: Column | str) -> Column:
    """Parse digits with an optional sign and decimal point as a double. ``12,4``, ``1e3`` and ``NaN`` become null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_NUMBER_PATTERN), trimmed.try_cast("double"))


def lenient_cast(value: Column, from_type: str, to_type: str) -> Column:
    """Cast between Spark types. Integer casts truncate toward zero, so the string ``2.7`` becomes 2."""
    if from_type == to_type:
        return value
    if from_type == "string" and to_type in ("double", "int", "bigint"):
        number = parse_number(value)
        if to_type == "double":
            return number
        return F.when(
            number.isNotNull(),
            F.coalesce(value.try_cast(to_type), number.try_cast(to_type)),
        )
    if to_type == "timestamp_ntz" and from_type not in (
        "string",
        "date",
        "timestamp",
        "timestamp_ntz",
    ):
        return F.lit(None).cast(to_type)
    if to_type in ("double", "int", "bigint") and from_type.startswith(
        ("date", "time", "binary", "array", "map")
    ):
        return F.lit(None).cast(to_type)
    return value.try_cast(to_type)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def row_to_json(columns: Iterable[str]) -> Column:
    """Serialize columns to a JSON object, keeping nulls and writing timestamps as ISO 8601 and decimals as numbers."""
    return F.to_json(F.struct(*map(quoted, columns)), JSON_OPTIONS)

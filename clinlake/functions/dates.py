"""Date expressions. Results for date and ``timestamp_ntz`` inputs are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinlake.functions.rules import case_when

_YEAR = "(?<year>(?:19|20)[0-9]{2})"
_MONTH = "(?<month>[0-9]{2})"
_DAY = "(?<day>[0-9]{2})"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Accepted formats for manually entered dates.
_DATE_PATTERNS = (
    rf"^{_YEAR}-{_MONTH}-{_DAY}(?:[ T]{_TIME})?\z",
    rf"^{_DAY}/{_MONTH}/{_YEAR}\z",
    rf"^{_DAY}-{_MONTH}-{_YEAR}\z",
    rf"^{_YEAR}{_MONTH}{_DAY}\z",
)


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(F.to_date(date_col), "month")


def in_year(date_col: Column, year: int) -> Column:
    """Match dates in ``year`` using a half-open range on the raw column, which allows Parquet row group pruning."""
    return (date_col >= f"{year:04d}-01-01") & (date_col < f"{year + 1:04d}-01-01")


def parse_raw_date(text: Column | str) -> Column:
    """Parse a date in any accepted format. Return null if it is invalid or outside 1900-2099."""
    trimmed = F.trim(text)
    iso_date = case_when(
        (
            trimmed.rlike(pattern),
            F.regexp_replace(trimmed, pattern, "${year}-${month}-${day}"),
        )
        for pattern in _DATE_PATTERNS
    )
    return iso_date.try_cast("date")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null if it is invalid."""
    return F.when(
        text.rlike(r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional ``HH:mm:ss`` after a space or ``T``. Return null if it is invalid."""
    pattern = rf"^(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[ T]{_TIME})?\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def age_in_years(birth_date: Column | str, as_of_date: Column | str) -> Column:
    """Compute age in whole years, negative before birth. In non-leap years a 29 February birthday falls on 1 March."""
    return F.floor((_date_key(as_of_date) - _date_key(birth_date)) / 10_000)


def _date_key(date_col: Column | str) -> Column:
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )

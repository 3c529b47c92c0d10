"""Parsing and formatting for the sources' date formats. Invalid dates parse to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erari.functions.literals import map_lookup
from erari.functions.numbers import integer
from erari.functions.text import strip

# Case-sensitive month abbreviations used by the accounting system, January to December.
CATALAN_MONTHS = (
    "GEN.",
    "FEBR.",
    "MARÇ",
    "ABR.",
    "MAIG",
    "JUNY",
    "JUL.",
    "AG.",
    "SET.",
    "OCT.",
    "NOV.",
    "DES.",
)
ENGLISH_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

_MONTH_NUMBERS = {
    name: number
    for months in (CATALAN_MONTHS, ENGLISH_MONTHS)
    for number, name in enumerate(months, 1)
}
_SECONDS_PER_DAY = 86_400


def invoice_day(cell: Column | str) -> Column:
    """Parse a date such as ``5-MARÇ-2023`` or ``01-AUG-2024``. Year ``24`` is parsed as 0024."""
    parts = F.split(cell, "-")
    day = integer(F.get(parts, 0))
    year = integer(F.get(parts, 2))
    month = map_lookup(strip(F.get(parts, 1)), _MONTH_NUMBERS, "int")
    zero = F.lit(0)
    midnight = F.try_make_timestamp_ntz(
        F.when(year.between(1, 9999), year),
        month,
        day.try_cast("int"),
        zero,
        zero,
        zero,
    )
    return midnight.cast("date")


def _parse_iso_or_slash_date(
    text: Column | str, iso_pattern: str, slash_pattern: str
) -> Column:
    """Parse the date captured by ``iso_pattern`` (year first) or ``slash_pattern`` (day first)."""
    return F.coalesce(
        F.regexp_extract(text, iso_pattern, 1).try_cast("date"),
        reverse_date_parts(F.regexp_extract(text, slash_pattern, 1), "-").try_cast(
            "date"
        ),
    )


def project_day(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` (with an optional ``T`` time suffix) or ``dd/MM/yyyy``, ignoring surrounding whitespace."""
    return _parse_iso_or_slash_date(
        strip(text),
        r"\A((?!0000)\d{4}-\d\d-\d\d)(?:T|\z)",
        r"\A(\d\d/\d\d/(?!0000)\d{4})\z",
    )


def plan_day(text: Column | str) -> Column:
    """Parse a date formatted exactly as ``yyyy-MM-dd`` or ``d/M/yyyy``."""
    return _parse_iso_or_slash_date(
        text, r"\A((?!0000)\d{4}-\d\d-\d\d)\z", r"\A(\d\d?/\d\d?/(?!0000)\d{4})\z"
    )


def reverse_date_parts(text: Column | str, separator: str) -> Column:
    """Reverse the slash-separated parts of a string without validating them: ``3/1/2024`` to ``2024-1-3``."""
    return F.array_join(F.reverse(F.split(text, "/")), separator)


def format_iso_date(date: Column) -> Column:
    return date.cast("string")


def format_iso_month(date: Column) -> Column:
    return F.substring(format_iso_date(date), 1, 7)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )

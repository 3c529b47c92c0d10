"""Strict CSV parsing for string columns.

Spark's CSV reader uses one header for all files and accepts stray quotes. Each download has its own
header and must be rejected if its quoting is invalid, so downloads are parsed with these regexes.
All quantifiers are possessive, so matching takes linear time and constant stack space at any file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?>"{_QUOTED_TEXT_PATTERN}"|[^",\n]*+)'
_VALID_QUOTING_PATTERN = rf"\A(?:{_CELL_PATTERN}(?:,|\r?\n))*+{_CELL_PATTERN}\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_CELL_CONTENT_PATTERN = rf'"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?+,'
_NON_SEPARATOR_PATTERN = r'(?:[^",]++|"[^"]*+")++'


def has_valid_quoting(text: Column | str) -> Column:
    """Check that quotes only enclose whole cells, are escaped by doubling and are all closed."""
    return F.regexp_like(text, F.lit(_VALID_QUOTING_PATTERN))


def problem(
    is_encoding_valid: Column,
    is_quoting_valid: Column,
    min_cells: Column,
    max_cells: Column,
) -> Column:
    """Return the first failed check (``encoding``, ``quoting``, ``empty``, ``cell_count``), or null if all pass."""
    return (
        F.when(~is_encoding_valid, "encoding")
        .when(~is_quoting_valid, "quoting")
        .when(min_cells.isNull(), "empty")
        .when(min_cells != max_cells, "cell_count")
    )


def records(text: Column | str) -> Column:
    """Split correctly quoted CSV text into records, header first, skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def header(text: Column | str) -> Column:
    """Return the column names of correctly quoted CSV text. Empty names and repeat occurrences become null."""

    def nullify_duplicates(names: Column) -> Column:
        return F.transform(
            names, lambda name, i: F.when(F.array_position(names, name) == i + 1, name)
        )

    return F.flatten(
        F.transform(
            F.array(cells(F.regexp_extract(text, _RECORD_PATTERN, 0))),
            nullify_duplicates,
        )
    )


def cell_count(record: Column) -> Column:
    return F.length(F.regexp_replace(record, _NON_SEPARATOR_PATTERN, "")) + 1


def cells(record: Column | str) -> Column:
    """Split a record into cells, unquoted but otherwise unchanged. Empty cells become null."""
    contents = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_CELL_CONTENT_PATTERN), 1
    )
    return F.transform(
        contents,
        lambda cell: F.when(cell != "", F.replace(cell, F.lit('""'), F.lit('"'))),
    )

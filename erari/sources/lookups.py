"""Lookup lists used by the jobs: category codes, quote repairs and source keys.

These are manually maintained settings whose size does not grow with the number of organizations,
so they are embedded in the query plans as literals.
"""

from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

MAX_SETTINGS_ROWS = 10_000

Pairs = tuple[tuple[str, str], ...]


def collect_settings_rows(df: DataFrame, table_name: str) -> list[Row]:
    """Collect a settings table to the driver, raising ``ValueError`` if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = df.limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"{table_name} holds settings and may have at most {MAX_SETTINGS_ROWS} rows."
        )
    return rows


def to_dict_keep_first(pairs: Pairs) -> dict[str, str]:
    """Convert pairs to a dictionary, keeping the first value for duplicate keys."""
    return dict(reversed(pairs))


def invert_keep_first(pairs: Pairs) -> dict[str, str]:
    """Map each target text to its first source text."""
    return {target: source for source, target in reversed(pairs)}


@dataclass(frozen=True)
class Lookups:
    """The lookup lists as ``(source text, target text)`` pairs, ordered by ``entry_id``."""

    categories: Pairs = ()
    quote_repairs: Pairs = ()
    source_keys: Pairs = ()

    @classmethod
    def from_table(cls, lookup_entries: DataFrame) -> "Lookups":
        pairs_by_list = defaultdict(list)
        for entry in sorted(
            collect_settings_rows(lookup_entries, "lookup_entries"),
            key=lambda row: row.entry_id,
        ):
            pairs_by_list[entry.list_name].append(
                (entry.source_text, entry.target_text)
            )
        return cls(
            tuple(pairs_by_list["category"]),
            tuple(pairs_by_list["quote_repair"]),
            tuple(pairs_by_list["source_key"]),
        )

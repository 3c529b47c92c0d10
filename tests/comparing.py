"""Test helpers for comparing results regardless of row order."""

import inspect
import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession

from erari.sinks.exports import Export
from erari.sources.schemas import SCHEMAS

Record = dict[str, Any]


def list_queries(module: ModuleType) -> list[Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in a queries module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


def records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def query_duckdb(sql: str, folder: str) -> list[Record]:
    """Run a DuckDB query against the input tables in ``folder`` and return its rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table().to_pylist()


def published(export: Export, output: str) -> dict[tuple, list[str]]:
    """Read an export's file contents by partition via its latest published manifest, as a non-Spark consumer would."""
    root = Path(output, export.name)
    latest_manifest = max(
        int(marker.parent.name.split("=")[1])
        for marker in root.glob("manifest=*/_PUBLISHED")
    )
    contents_by_partition = {}
    for line in "".join(
        file.read_text() for file in root.glob(f"manifest={latest_manifest}/part-*")
    ).splitlines():
        entry = json.loads(line)
        folder = Path(
            root,
            f"generation={entry.pop('generation')}",
            *(f"{key}={entry[key]}" for key in entry),
        )
        contents_by_partition[tuple(entry.values())] = [
            file.read_text() for file in sorted(folder.glob("part-*"))
        ]
    return contents_by_partition


def read_published_records(export: Export, output: str) -> list[Record]:
    texts = (text for files in published(export, output).values() for text in files)
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def grouped(items: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def to_sorted_tuples(rows: DataFrame | Iterable[Record], *columns: str) -> list[tuple]:
    """Return the selected columns as a sorted list of tuples."""
    rows = records(rows.select(*columns)) if isinstance(rows, DataFrame) else rows
    return sorted((tuple(row[name] for name in columns) for row in rows), key=_order)


def assert_same_rows(
    actual: DataFrame | Iterable[Record], expected: Iterable[Record]
) -> None:
    """Assert that both results have the same columns and rows, in any order. Floats are compared with a tolerance."""
    actual = records(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    assert actual and expected, "An empty result proves nothing."
    columns = sorted(expected[0])
    assert sorted(actual[0]) == columns
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual, *columns), to_sorted_tuples(expected, *columns)
    ):
        assert all(
            map(_is_same, actual_row, expected_row)
        ), f"{dict(zip(columns, actual_row))} != {dict(zip(columns, expected_row))}"
    assert len(actual) == len(expected)


def _order(row: tuple) -> tuple:
    non_float_keys = [
        (value is not None, _value_sort_key(value))
        for value in row
        if not isinstance(value, float)
    ]
    return non_float_keys, [value for value in row if isinstance(value, float)]


def _value_sort_key(value: Any) -> tuple:
    if isinstance(value, datetime):
        return "datetime", value.astimezone(UTC)
    return type(value).__name__, (
        repr(value) if value is None or isinstance(value, (dict, list)) else value
    )


def _is_same(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted

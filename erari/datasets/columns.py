"""Pivot records with a dynamic schema into tables with one column per header, and unpivot those tables."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RESERVED_COLUMNS = {"organization_id", "file_year", "record_no", "load"}


def column_name(header: str) -> str:
    """Return a Spark-safe column name. Headers that could collide, e.g. by case, are sanitized and get a hash suffix."""
    if re.fullmatch(r"[a-z][a-z0-9_]*", header) and header not in _RESERVED_COLUMNS:
        return header
    sanitized = re.sub(r"[^A-Za-z0-9]+", "_", header)
    return f"{sanitized}-{hashlib.sha256(header.encode()).hexdigest()[:10]}"


def pivot_cells(
    records: DataFrame, files: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Pivot the ``cells`` map into one string column per header name in ``files``.

    The distinct names are collected to the driver because they define the schema. Each column
    stores its original header in its metadata.
    """
    headers = sorted(
        name
        for (name,) in files.select(F.explode("header")).dropna().distinct().collect()
    )
    columns = (
        F.col("cells")[header].alias(column_name(header), metadata={"header": header})
        for header in headers
    )
    return records.select(*key_columns, *columns)


def unpivot_columns(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Unpivot the output of :func:`pivot_cells` to one row per non-null cell, with its original header name."""
    fields = [field for field in df.schema if "header" in field.metadata]
    headers = F.array(*(F.lit(field.metadata["header"]) for field in fields))
    cells = F.arrays_zip(headers, F.array(*(df[field.name] for field in fields)))
    cells = cells.cast("array<struct<column_name string, cell string>>")
    return df.select(*key_columns, F.inline(cells)).dropna(subset=["cell"])

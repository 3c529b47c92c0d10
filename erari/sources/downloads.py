"""Decode, repair, validate and parse downloaded CSV files.

Validation produces a small summary per download, so selecting the latest valid files shuffles no
file content. Only the selected files are then parsed into cells. Large downloads are validated and
read in parallel; see :mod:`erari.sources.ranges`.
"""

import codecs
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions import csv_text
from erari.functions.binding import once
from erari.functions.literals import typed_literal
from erari.operators.reshape import union_all, with_column_evaluated_once
from erari.session import get_shuffle_partitions
from erari.sources import ranges
from erari.sources.lookups import Pairs
from erari.workspace import materialize, materialize_with_metrics

FILE_KEY = ("organization_id", "file_name")
VERSION_COLUMNS = ("fetched_at", "file_id")

# Approximate size of each byte range that is validated or read. It affects performance only, not results.
RANGE_BYTES = 4 << 20
_VALID_FILE_COLUMNS = ("header", "header_cells", "records", "parts")


def filter_yearly_downloads(downloads_df: DataFrame, dataset: str) -> DataFrame:
    """Return the downloads named ``<dataset>_YYYY.csv``, with a ``file_year`` column added."""
    file_name = F.col("file_name")
    return downloads_df.filter(
        file_name.startswith(f"{dataset}_")
        & file_name.rlike(rf"\A{dataset}_\d{{4}}\.csv\z")
    ).withColumn(
        "file_year", F.substring(file_name, len(dataset) + 2, 4).try_cast("int")
    )


def _decode_downloads(downloads_df: DataFrame, quote_repairs: Pairs) -> DataFrame:
    """Decode ``raw_bytes`` into ``text`` (null on failure) and count the quote ``repairs`` applied.

    ``start`` is the offset of ``raw_bytes`` within the file. Debt files are UTF-8 and all others
    ISO-8859-1. Only budget files are repaired.
    """
    has_bom = (F.col("start") == 0) & F.startswith("raw_bytes", F.lit(codecs.BOM_UTF8))
    utf8_text = F.try_validate_utf8(
        F.substr("raw_bytes", 1 + len(codecs.BOM_UTF8) * has_bom.cast("int")).cast(
            "string"
        )
    )
    text = F.when(F.col("file_name").startswith("debt"), utf8_text).otherwise(
        F.decode("raw_bytes", "ISO-8859-1")
    )
    initial_state = F.struct(text.alias("text"), F.lit(0).alias("repairs"))
    repair_pairs = typed_literal(
        [pair for pair in quote_repairs if pair[0]], "array<array<string>>"
    )
    applicable_repairs = F.when(
        F.col("file_name").startswith("budget"), repair_pairs
    ).otherwise(F.array())
    return downloads_df.select(
        "*",
        F.inline(
            F.array(F.aggregate(applicable_repairs, initial_state, _apply_quote_repair))
        ),
    )


def _apply_quote_repair(file: Column, pair: Column) -> Column:
    search, replacement = pair[0], pair[1]
    occurrences = (
        F.octet_length(file.text) - F.octet_length(F.replace(file.text, search))
    ) / F.octet_length(search)
    return F.when(
        file.text.contains(search),
        F.struct(
            F.replace(file.text, search, replacement).alias("text"),
            (file.repairs + occurrences.cast("int")).alias("repairs"),
        ),
    ).otherwise(file)


def validate_downloads(
    downloads_df: DataFrame, quote_repairs: Pairs = (), range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return materialized validation results, with ``repairs`` and ``problem`` in place of each download's bytes.

    The input bytes are read once. ``problem`` is the first of ``encoding``, ``empty``, ``quoting`` and
    ``cell_count`` that applies, or null for a well-formed file. A well-formed file also gets its
    ``header``, ``header_cells``, number of data ``records``, and the byte ranges to read it in (``parts``).
    """
    spark = downloads_df.sparkSession
    metadata_cols = downloads_df.drop("raw_bytes").columns
    content = F.col("raw_bytes")
    is_whole = F.col("is_whole")
    # A repair that spans or changes line breaks must be applied to the whole file.
    has_multiline_repair = F.lit(
        any("\n" in "".join(pair) for pair in quote_repairs)
    ) & F.col("file_name").startswith("budget")
    single_range = F.array(F.struct(F.lit(0).alias("start"), content))
    split_ranges = once(
        content,
        lambda raw_bytes: ranges.split_on_line_boundaries(
            raw_bytes, F.lit(range_bytes)
        ),
    )
    ranges_df = (
        downloads_df.withColumn(
            "is_whole", has_multiline_repair | (F.length(content) <= range_bytes)
        )
        .withColumn("ranges", F.when(is_whole, single_range).otherwise(split_ranges))
        .select(*metadata_cols, is_whole, F.inline("ranges"))
        .withColumns(
            {
                "raw_bytes": F.when(is_whole, content),
                "unchecked": F.when(~is_whole, content),
            }
        )
    )
    validation_df, metrics = materialize_with_metrics(
        _validate_whole_files(_decode_downloads(ranges_df, quote_repairs)),
        ranges=F.count("unchecked"),
    )
    if metrics["ranges"]:
        pending_df = validation_df.filter(~is_whole).select(
            *metadata_cols, "start", F.col("unchecked").alias("raw_bytes")
        )
        repartitioned_df = pending_df.repartition(
            min(metrics["ranges"], get_shuffle_partitions(spark)), "file_id", "start"
        )
        large_files_df = ranges.validate_ranges(
            _decode_downloads(repartitioned_df, quote_repairs)
        ).join(pending_df.select(*metadata_cols).distinct(), "file_id")
        validation_df = union_all(
            [validation_df.filter(is_whole), materialize(large_files_df)]
        )
    return validation_df.withColumn("header_cells", F.size("header")).select(
        *metadata_cols,
        "repairs",
        "problem",
        *(
            F.when(is_well_formed(), F.col(name)).alias(name)
            for name in _VALID_FILE_COLUMNS
        ),
    )


def _validate_whole_files(decoded_df: DataFrame) -> DataFrame:
    cell_counts = F.col("widths")
    problem = csv_text.problem(
        F.isnotnull("text"),
        csv_text.has_valid_quoting("text"),
        F.array_min(cell_counts),
        F.array_max(cell_counts),
    )
    result_cols = {
        "problem": problem,
        "header": csv_text.header("text"),
        "records": (F.size(cell_counts) - 1).cast("bigint"),
        "parts": F.array(ranges.part(0, F.length("raw_bytes"), 0)),
    }
    cell_counts_df = decoded_df.withColumn(
        "widths", F.transform(csv_text.records("text"), csv_text.cell_count)
    )
    return cell_counts_df.withColumns(result_cols).drop("raw_bytes", "text", "widths")


def is_well_formed() -> Column:
    return F.col("problem").isNull()


def get_latest_valid_files(validation_df: DataFrame) -> DataFrame:
    """Return the latest well-formed download for each organization and file name."""
    non_key_cols = [name for name in validation_df.columns if name not in FILE_KEY]
    return (
        validation_df.filter(is_well_formed())
        .groupBy(*FILE_KEY)
        .agg(
            *(
                F.max_by(name, F.struct(*VERSION_COLUMNS)).alias(name)
                for name in non_key_cols
            )
        )
    )


def _chunks(
    downloads_df: DataFrame, valid_files_df: DataFrame, quote_repairs: Pairs
) -> DataFrame:
    """Split validated files into text chunks with the columns of both inputs, repartitioning before decoding."""

    def slice_parts(content: Column) -> Column:
        return F.transform(
            "parts",
            lambda part: part.withField(
                "raw_bytes", F.substr(content, part.start + 1, part.length)
            ),
        )

    selected_df = downloads_df.join(
        valid_files_df.drop(
            *(name for name in downloads_df.columns if name != "file_id")
        ),
        "file_id",
    )
    parts = once(F.col("raw_bytes"), slice_parts)
    chunks_df = selected_df.select(
        *selected_df.drop("raw_bytes", "parts", "repairs").columns, F.inline(parts)
    )
    decoded_df = _decode_downloads(
        chunks_df.repartition("file_id", "start"), quote_repairs
    )
    return decoded_df.drop("raw_bytes", "start", "length", "repairs")


def _parse_records(chunks_df: DataFrame) -> DataFrame:
    lines_df = chunks_df.select(
        *chunks_df.drop("text").columns,
        F.posexplode(csv_text.records("text")).alias("offset", "line"),
    )
    records_df = lines_df.withColumn(
        "record_no", F.col("first_record") + F.col("offset")
    ).filter(F.col("record_no") > 0)
    return with_column_evaluated_once(records_df, "cells", csv_text.cells("line")).drop(
        "first_record", "offset", "line"
    )


def read_records(
    downloads_df: DataFrame,
    valid_files_df: DataFrame,
    headers: Mapping[str, str],
    quote_repairs: Pairs = (),
) -> DataFrame:
    """Return one row per data record of the valid files, with ``record_no`` and the declared columns.

    ``headers`` maps each output column to its CSV header name. Columns missing from a file are null,
    and undeclared columns are ignored.
    """
    positions = F.transform(
        F.lit(list(headers.values())),
        lambda name: F.array_position("header", name).cast("int"),
    )
    records_df = _parse_records(
        _chunks(downloads_df, valid_files_df, quote_repairs).withColumn(
            "positions", positions
        )
    )
    declared_cols = {
        name: F.get("cells", F.col("positions")[index] - 1)
        for index, name in enumerate(headers)
    }
    return records_df.withColumns(declared_cols).drop("header", "positions", "cells")


def read_open_records(downloads_df: DataFrame, valid_files_df: DataFrame) -> DataFrame:
    """Return one row per data record of the valid files, where ``cells`` maps header names to non-null values."""
    non_null_entries = F.filter(
        F.arrays_zip("header", "cells"),
        lambda pair: pair.header.isNotNull() & pair.cells.isNotNull(),
    )
    return (
        _parse_records(_chunks(downloads_df, valid_files_df, ()))
        .withColumn("cells", F.map_from_entries(non_null_entries))
        .drop("header")
    )

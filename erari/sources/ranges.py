"""Parallel validation of a single large CSV download.

The download is split into byte *ranges* on line feeds, so each can be decoded independently.
A line feed may fall inside a quoted cell, however. The parity of the preceding quotes, computed
as a prefix sum of per-range quote counts, determines whether a range starts inside one. Adding
a quote at each open end makes the range standalone CSV that is validated like a small file.
Only the cell counts of records that span range boundaries need to be merged afterwards.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.functions import csv_text
from erari.functions.binding import once
from erari.functions.numbers import zero_if_null


def part(start: Column | int, length: Column, first_record: Column | int) -> Column:
    """Build a struct describing a byte span of complete records and its first record's index (0 is the header)."""
    fields = {"start": start, "length": length, "first_record": first_record}
    return F.struct(
        *(F.lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def split_on_line_boundaries(content: Column, range_bytes: Column) -> Column:
    """Split ``content`` on line boundaries into ``(start, raw_bytes)`` ranges of about ``range_bytes`` each."""

    def find_last_line_end(start: Column) -> Column:
        chunk = F.substring(content, start + 1, range_bytes).cast("string")
        tail_length = F.octet_length(F.substring_index(chunk, "\n", -1))
        return F.when(tail_length < range_bytes, start + range_bytes - tail_length)

    def slice_ranges(offsets: Column) -> Column:
        return F.transform(
            F.slice(offsets, 2, F.size(offsets)),
            lambda end, i: F.struct(
                offsets[i].alias("start"),
                F.substring(content, offsets[i] + 1, end - offsets[i]).alias(
                    "raw_bytes"
                ),
            ),
        )

    size = F.length(content)
    starts = F.filter(
        F.sequence(F.lit(0), size, range_bytes),
        lambda start: size - start > range_bytes,
    )
    offsets = F.concat(
        F.array(F.lit(0)),
        F.array_compact(F.transform(starts, find_last_line_end)),
        F.array(size),
    )
    return once(offsets, slice_ranges)


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Validate ranges and return ``repairs``, ``problem``, ``header``, ``records`` and ``parts`` per ``file_id``.

    ``ranges`` must have ``file_id``, ``start``, ``raw_bytes``, ``text`` (null if decoding failed) and ``repairs``.
    """
    file_window = Window.partitionBy("file_id").orderBy("start")
    records_started = F.col("begun")
    first_record = F.col("first_record")
    # Ranges that continue the same record have the same number of preceding records, so they share a window partition.
    continuation_cells = F.sum("further_cells").over(
        Window.partitionBy("file_id", "first_record")
    )
    merged_stats = (
        _compute_range_stats(_add_quote_state(ranges))
        .withColumn(
            "first_record", F.sum(records_started).over(file_window) - records_started
        )
        .withColumn("further_cells", continuation_cells)
        .withColumn(
            "last_width",
            F.col("last_width")
            + zero_if_null(F.lead("further_cells").over(file_window)),
        )
        .withColumn(
            "next_start",
            F.min("record_start").over(
                file_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        )
        .withColumn(
            "next_start",
            F.coalesce("next_start", F.max("end").over(Window.partitionBy("file_id"))),
        )
    )
    header_fragment = F.when(
        first_record == F.col("opens_within").cast("int"), F.struct("start", "opening")
    )
    range_part = F.when(
        records_started > 0,
        part(
            F.col("record_start"),
            F.col("next_start") - F.col("record_start"),
            first_record,
        ),
    )
    return merged_stats.groupBy("file_id").agg(
        F.sum("repairs").cast("int").alias("repairs"),
        csv_text.problem(
            F.bool_and("decodes"),
            F.bool_and("well_quoted") & ~F.max_by("ends_within", "start"),
            F.min(F.least("narrowest", "last_width")),
            F.max(F.greatest("widest", "last_width")),
        ).alias("problem"),
        csv_text.header(
            F.concat_ws("", F.sort_array(F.collect_list(header_fragment)).opening)
        ).alias("header"),
        (F.sum(records_started) - 1).alias("records"),
        F.sort_array(F.collect_list(range_part)).alias("parts"),
    )


def _add_quote_state(ranges: DataFrame) -> DataFrame:
    """Add ``opens_within`` and ``ends_within``, which flag ranges that start or end inside a quoted cell."""
    quotes = F.col("quotes")
    running_total = F.sum(quotes).over(Window.partitionBy("file_id").orderBy("start"))
    quote_states = ranges.select(
        "file_id",
        "start",
        zero_if_null(_count_occurrences(F.col("text"), '"')).alias("quotes"),
    ).select(
        "file_id",
        "start",
        ((running_total - quotes) % 2 == 1).alias("opens_within"),
        (running_total % 2 == 1).alias("ends_within"),
    )
    return ranges.join(quote_states, ["file_id", "start"])


def _compute_range_stats(ranges: DataFrame) -> DataFrame:
    """Compute each range's validation statistics and ``opening``, its text up to the first record terminator."""
    starts_in_quotes = F.col("opens_within")
    ends_in_quotes = F.col("ends_within")
    widths = F.col("widths")
    balanced_text = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "text", F.when(ends_in_quotes, '"')
    )
    is_continuation = starts_in_quotes.cast("int")
    first_text = F.get("records", 0)
    records_started = F.greatest(F.size(widths) - is_continuation, F.lit(0))
    quote_appended = ends_in_quotes & (F.size(widths) == 1)
    complete_widths = F.slice(
        widths, 1 + is_continuation, F.greatest(records_started - 1, F.lit(0))
    )
    # Decoding and repairs preserve line feeds, so the line count maps a text position back to a byte offset.
    raw_opening = F.call_function(
        "substring_index",
        F.col("raw_bytes").cast("string"),
        F.lit("\n"),
        F.col("lines"),
    )
    return (
        ranges.withColumn("closed", balanced_text)
        .withColumn("records", csv_text.records("closed"))
        .withColumns(
            {
                "widths": F.transform("records", csv_text.cell_count),
                "lines": _count_occurrences(first_text, "\n") + 1,
            }
        )
        .select(
            *("file_id", "start", "repairs", starts_in_quotes, ends_in_quotes),
            (F.col("start") + F.length("raw_bytes")).alias("end"),
            F.isnotnull("text").alias("decodes"),
            csv_text.has_valid_quoting("closed").alias("well_quoted"),
            records_started.alias("begun"),
            F.when(starts_in_quotes, F.get(widths, 0) - 1).alias("further_cells"),
            F.array_min(complete_widths).alias("narrowest"),
            F.array_max(complete_widths).alias("widest"),
            F.when(records_started > 0, F.try_element_at(widths, F.lit(-1))).alias(
                "last_width"
            ),
            F.substr(
                first_text,
                1 + is_continuation,
                F.length(first_text) - is_continuation - quote_appended.cast("int"),
            ).alias("opening"),
            F.when(
                records_started > 0,
                F.col("start") + is_continuation * (F.octet_length(raw_opening) + 1),
            ).alias("record_start"),
        )
    )


def _count_occurrences(text: Column, character: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))

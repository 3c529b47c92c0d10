"""Parse JSON whose value types vary between documents, and serialize columns to JSON.

Values are stored as ``VARIANT``, which distinguishes strings from numbers and missing keys from
JSON nulls. The ``as_`` functions return null if the value is not of the requested type.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from erari.functions.binding import once
from erari.functions.numbers import amount

_END_SENTINEL = "end of the document"
_JSON_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}
_JSON_STRING_PATTERN = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+"'


def parsed(json_text: Column | str) -> Column:
    """Parse JSON into a variant. Return null unless the text is exactly one valid value.

    Spark ignores content after the first value, so the text is wrapped in an array whose second
    element is a sentinel that must parse intact. Spark's fast parser rejects very long strings, so
    rejected input falls back to :func:`parse_json_strict`. A variant is limited to 128 MB; for larger
    input, call that function with a schema of multiple variants, or use :func:`parse_large_json`.
    """
    values = variant_to_array(
        F.try_parse_json(F.concat(F.lit("["), json_text, F.lit(f',"{_END_SENTINEL}"]')))
    )
    fast_path_result = F.get(
        values, F.when(F.get(values, 1).try_cast("string") == _END_SENTINEL, 0)
    )
    return F.coalesce(fast_path_result, parse_json_strict(json_text, "variant"))


def parse_json_strict(json_text: Column | str, data_type: str) -> Column:
    """Parse JSON of any size. Return null unless the text is exactly one valid value of ``data_type``."""
    wrapped = F.concat(
        F.lit('{"values":['), json_text, F.lit(f'],"end":"{_END_SENTINEL}"}}')
    )
    result = F.from_json(
        wrapped,
        f"values array<{data_type}>, end string, fault string",
        _JSON_PARSER_OPTIONS,
    )
    valid_results = F.filter(
        F.array(result),
        lambda x: x.fault.isNull()
        & (x.end == _END_SENTINEL)
        & (F.size(x["values"]) == 1),
    )
    return F.get(F.get(valid_results, 0)["values"], 0)


def parse_large_json(
    json_text: Column, key: str, get_parents: Callable[[Column], Column]
) -> Column:
    """Parse JSON too large for one variant into a ``document`` and an array of extracted strings, ``lifted``.

    ``get_parents`` returns the objects in a document that have a large string under ``key``. Each such
    string is replaced by its zero-based index in ``lifted``. Other values are unchanged, even under that key.

    The first pass replaces every string under the key with an index placeholder to find which ones
    belong to those objects. The second pass parses the text again with the other strings restored.
    """
    key_pattern = "".join(
        rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key
    )
    member_pattern = (
        rf'(?<!\\)"{key_pattern}"[ \t\n\r]*+:[ \t\n\r]*+({_JSON_STRING_PATTERN})'
    )

    def make_placeholder(index: Column) -> Column:
        return F.format_string('"%d"', index)

    def parse_segments(segments: Column, literals: Column) -> Column:
        def parse_with_values(values: Column) -> Column:
            members = F.transform(
                values, lambda value: F.concat(F.lit(f'"{key}":'), value)
            )
            return once(
                F.concat_ws(
                    "",
                    F.flatten(
                        F.zip_with(segments, members, lambda a, b: F.array(a, b))
                    ),
                ),
                parsed,
            )

        def extract_strings(large_indices: Column) -> Column:
            values = F.concat(
                F.transform(
                    large_indices,
                    lambda i: _make_indexed_struct(i, make_placeholder(i)),
                ),
                F.transform(
                    F.array_except(indices, large_indices),
                    lambda i: _make_indexed_struct(i, literals[i]),
                ),
            )
            extracted = F.transform(
                literals, lambda literal: parse_json_strict(literal, "string")
            )
            return F.struct(
                parse_with_values(F.sort_array(values)["value"]).alias("document"),
                extracted.alias("lifted"),
            )

        indices = F.transform(literals, lambda _, i: i)
        parents = once(
            parse_with_values(F.transform(indices, make_placeholder)), get_parents
        )
        return once(
            F.array_compact(
                F.transform(
                    parents, lambda x: as_string(member(x, key)).try_cast("int")
                )
            ),
            extract_strings,
        )

    segments_and_literals = F.array(
        F.split(json_text, member_pattern),
        F.regexp_extract_all(json_text, F.lit(member_pattern), 1),
    )
    return once(segments_and_literals, lambda pair: parse_segments(pair[0], pair[1]))


def _make_indexed_struct(index: Column, value: Column) -> Column:
    return F.struct(index.alias("no"), value.alias("value"))


def member(value: Column, path: str) -> Column:
    """Return the value at a JSON path such as ``nom`` or ``items[0].id``."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def variant_to_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def variant_to_map(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def is_json_null(value: Column) -> Column:
    """Check whether a value is missing or a JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_string(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    return F.when(is_number(value), value.try_cast("double"))


def as_text(value: Column) -> Column:
    """Return strings unchanged and cast numbers to strings, omitting the fractional part of whole numbers."""
    json_type = F.schema_of_variant(value)
    double_value = value.try_cast("double")
    return (
        F.when(json_type == "STRING", value.try_cast("string"))
        .when(
            (json_type == "DOUBLE") & (double_value % 1 == 0),
            double_value.try_cast("decimal(38,0)").cast("string"),
        )
        .when(is_number(value), value.try_cast("string"))
    )


def variant_to_amount(value: Column) -> Column:
    """Parse a number or string as an amount, exact to the cent. Return 0 for other values and null on overflow."""
    return amount(value.try_cast("string"))


def to_json_record(**members: Column) -> Column:
    """Serialize the members as a JSON object, including nulls."""
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in members.items())),
        {"ignoreNullFields": "false"},
    )


def to_json_members(**members: Column) -> Column:
    """Serialize the members without the enclosing braces, for use with :func:`build_json_object`."""
    return F.regexp_extract(to_json_record(**members), r"(?s)\A.(.*).\z", 1)


def build_json_object(*members: Column) -> Column:
    """Build a JSON object string from serialized members, skipping null arguments."""
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def build_json_array(elements: Column) -> Column:
    """Build a JSON array string from an array of serialized elements."""
    return F.concat(F.lit("["), F.concat_ws(",", elements), F.lit("]"))

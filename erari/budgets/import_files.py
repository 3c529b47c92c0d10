"""Serialize budget lines to the JSON arrays that the portal imports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets.lines import LINE_KEY
from erari.budgets.rows import BUDGET_FILE_KEY, PHASES, PLANNED
from erari.functions.json_values import to_json_record
from erari.functions.numbers import MONEY_TYPE

# Fields common to all JSON objects, with their types. Chapter breakdowns also include the code being broken down.
IMPORT_FIELD_TYPES = {
    **dict.fromkeys(
        ["organization_id", "ine_code", "province_id", "autonomy_id"], "bigint"
    ),
    **dict.fromkeys(["year", "population"], "int"),
    **dict.fromkeys(["type", "kind", "code"], "string"),
    "level": "int",
    "parent_code": "string",
    **dict.fromkeys(["amount", "amount_per_inhabitant"], MONEY_TYPE),
}
BREAKDOWN_FIELD_TYPES = dict.fromkeys(["custom_code", "functional_code"], "string")
# Each array is parsed twice, once for values and once for keys only, to distinguish missing fields from nulls.
VALUES_SCHEMA = f"array<struct<{', '.join(f'{name} {dtype}' for name, dtype in (IMPORT_FIELD_TYPES | BREAKDOWN_FIELD_TYPES).items())}>>"
KEYS_SCHEMA = "array<map<string,void>>"
# Maps portal fields to budget line columns where the names differ.
_FIELD_TO_LINE_COLUMN = {
    "ine_code": "organization_id",
    "autonomy_id": "autonomous_region_id",
    "year": "file_year",
}


def build_array_envelopes(coverage: DataFrame) -> DataFrame:
    """Return a JSON array envelope for each loadable phase of each budget file, even if it has no lines."""
    is_loadable = F.when(
        F.col("phase") == PLANNED, F.col("planned_loadable")
    ).otherwise(F.col("executed_loadable"))
    loadable_phases = coverage.withColumn(
        "phase", F.explode(F.lit(list(PHASES)))
    ).filter(is_loadable)
    return loadable_phases.select(
        *BUDGET_FILE_KEY, "phase", F.lit(["[", "]"]).alias("frame")
    )


def serialize_array_elements(lines: DataFrame) -> DataFrame:
    """Serialize each line to a JSON object, using the line key as the sort key for deterministic output."""
    common_fields = {
        name: F.col(_FIELD_TO_LINE_COLUMN.get(name, name))
        for name in IMPORT_FIELD_TYPES
    }
    breakdowns = (
        F.when(
            F.isnotnull(name), to_json_record(**common_fields, **{name: F.col(name)})
        )
        for name in BREAKDOWN_FIELD_TYPES
    )
    return lines.select(
        *BUDGET_FILE_KEY,
        "phase",
        F.lit(0).alias("list"),
        F.struct(*LINE_KEY).alias("order"),
        F.coalesce(*breakdowns, to_json_record(**common_fields)).alias("json"),
    )


def explode_json_arrays(arrays: DataFrame) -> DataFrame:
    """Return one row per JSON object, with its ``key_count`` and its file's ``phase`` and ``array_length``.

    Expects each array as a ``document`` column (``VALUES_SCHEMA``) and a ``keys`` column (``KEYS_SCHEMA``).
    """
    return (
        arrays.withColumn("array_length", F.size("document").cast("bigint"))
        .select("phase", "array_length", F.inline(F.arrays_zip("document", "keys")))
        .select(
            "document.*", "phase", "array_length", F.size("keys").alias("key_count")
        )
    )

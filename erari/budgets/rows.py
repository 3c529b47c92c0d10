"""Parse raw budget rows into their kind, phases, per-phase amounts and label codes.

A *budget file* is one organization's rows for one year. Each row is classified in three hierarchies
(*areas*), with one label per level, and contributes to up to three budget *phases*.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.literals import typed_literal, map_lookup
from erari.functions.numbers import amount, integer, sum_money, sum_money_or_zero
from erari.functions.text import WHITESPACE_CLASS, is_blank, strip, null_if_empty
from erari.operators.reshape import explode_variants
from erari.sources.lookups import Pairs, to_dict_keep_first

BUDGET_FILE_KEY = ("organization_id", "file_year")

EXPENSE, REVENUE = "G", "I"
PLANNED, EXECUTED, UPDATED = PHASES = ("planned", "executed", "updated")
CUSTOM, ECONOMIC, FUNCTIONAL = AREAS = ("custom", "economic", "functional")

# Kind and stage values used by the source accounting system, and the label columns for each area.
KINDS = {"Despeses": EXPENSE, "Ingressos": REVENUE}
EXECUTED_STAGES = {
    EXPENSE: "Obligaciones Reconocidas",
    REVENUE: "Derechos Reconocidos Netos",
}
UPDATED_STAGE = "Presupuesto Actual"
AREA_LABELS = {
    CUSTOM: ("programa", "subprograma", "prjnom", "parclsfun_grp"),
    ECONOMIC: ("parcapitol", "parclseco_2d", "parclseco_3d", "parclseco"),
    FUNCTIONAL: ("parclsfun_1d", "parclsfun_2d", "parclsfun"),
}
LABELS = tuple(label for labels in AREA_LABELS.values() for label in labels)

# Years whose approved budget is version 3 of the plan; all other years use version 4.
VERSION_3_YEARS = (2025, 2026)

# Matches "<code>-<name>" on a single line, ignoring surrounding whitespace.
_CODE_AND_NAME_PATTERN = (
    rf"\A{WHITESPACE_CLASS}*+([I\d-]+)-([^\n]*[^\s\x00]){WHITESPACE_CLASS}*+\z"
)


def to_budget_rows(records: DataFrame) -> DataFrame:
    """Convert downloaded records to budget rows. ``row_id`` is only meaningful for ordering within a file."""
    return records.withColumn("row_id", F.col("record_no").cast("bigint"))


def kind() -> Column:
    return map_lookup(strip("tippartida"), KINDS)


def accrues_in_file_year() -> Column:
    return integer("anyacum") == F.col("file_year")


def with_phases(rows: DataFrame) -> DataFrame:
    """Add ``kind``, ``chapter``, ``is_<phase>`` flags and per-phase amounts (null if the phase does not apply).

    The custom area uses the project-level ``project_<phase>`` amounts for its executed and updated totals.
    """
    has_kind = F.col("kind").isNotNull()
    stage = F.col("stage")
    uses_version_3 = F.col("file_year").isin(*VERSION_3_YEARS)
    return (
        rows.withColumns(
            {
                "kind": kind(),
                "chapter": null_if_empty(
                    F.regexp_extract("parcapitol", r"\A(\d++)-", 1)
                ),
                "stage": F.when(accrues_in_file_year(), strip("desacum")),
                "planned_cell": F.when(uses_version_3, F.col("impassig_v3")).otherwise(
                    F.col("impassig_v4")
                ),
            }
        )
        .withColumns(
            {
                "is_planned": has_kind & ~is_blank("planned_cell"),
                "is_executed": has_kind
                & stage.eqNullSafe(map_lookup(F.col("kind"), EXECUTED_STAGES)),
                "is_updated": has_kind
                & stage.eqNullSafe(UPDATED_STAGE)
                & ~is_blank("importpardefin"),
            }
        )
        .withColumns(
            {
                "planned": F.when(F.col("is_planned"), amount("planned_cell")),
                "executed": F.when(F.col("is_executed"), amount("importpartotal")),
                "project_executed": F.when(
                    F.col("is_executed"), amount("importprjpartotal")
                ),
                "updated": F.when(F.col("is_updated"), amount("importpardefin")),
                "project_updated": F.when(
                    F.col("is_updated"), amount("importprjpardefin")
                ),
            }
        )
        .drop("stage", "planned_cell")
    )


def sum_phase(phase: str, amount_col: str | None = None) -> Column:
    """Sum a phase's :func:`with_phases` amount, or ``amount_col`` if given. Null if the phase has no rows."""
    return sum_money(amount_col or phase, where=F.col(f"is_{phase}"))


def sum_phase_or_zero(phase: str) -> Column:
    return sum_money_or_zero(phase, where=F.col(f"is_{phase}"))


def explode_labels(areas: Sequence[str] = AREAS) -> Column:
    """Explode the areas' labels into rows of ``area``, ``label_no`` (index into ``LABELS``) and ``label``."""
    return explode_variants(
        {"area": area, "label_no": LABELS.index(name), "label": F.col(name)}
        for area in areas
        for name in AREA_LABELS[area]
    )


def label_code(label: Column | str, categories: Pairs = ()) -> Column:
    """Return a label's code prefix, falling back to its category code, then an empty string. Null for a blank label."""
    prefix_code = null_if_empty(F.regexp_extract(label, _CODE_AND_NAME_PATTERN, 1))
    return F.coalesce(
        prefix_code,
        map_lookup(strip(label), to_dict_keep_first(categories)),
        F.when(~is_blank(label), ""),
    )


def extract_label_name(label: Column | str) -> Column:
    """Remove a label's code prefix, if any, and strip surrounding whitespace."""
    return strip(F.regexp_replace(label, _CODE_AND_NAME_PATTERN, "$2"))


def group_no(categories: Pairs) -> Column:
    """Return the zero-based index of a row's group in the category list, or null if it is not listed.

    Unlike the string code, an integer index can be used in Spark's hash aggregation buffer.
    """
    index_by_name = {
        name: index for index, (name, _) in reversed(list(enumerate(categories)))
    }
    return map_lookup(strip("parclsfun_grp"), index_by_name, "int")


def group_code(group_index: Column, categories: Pairs) -> Column:
    """Look up the category code for a :func:`group_no` index."""
    return F.get(
        typed_literal([code for _, code in categories], "array<string>"), group_index
    )

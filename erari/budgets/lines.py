"""Build the portal's budget lines: total and per-capita amounts for the top levels of each hierarchy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.budgets.rollup import explode_contributions
from erari.budgets.rows import (
    AREAS,
    BUDGET_FILE_KEY,
    CUSTOM,
    ECONOMIC,
    EXPENSE,
    FUNCTIONAL,
    PHASES,
    PLANNED,
    group_code,
)
from erari.corrections import Corrections
from erari.functions.numbers import sum_cents, sum_money, per_capita
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.sources.dimensions import get_population_with_fallback, get_territories
from erari.sources.inputs import Inputs
from erari.sources.lookups import Pairs
from erari.workspace import materialize

# Custom codes: groups have up to 3 characters, programs 4 and subprograms 5. Projects are not shown.
PROGRAM_LENGTH, SUBPROGRAM_LENGTH = 4, 5
# Economic and functional codes have one character per level, and three levels are shown.
MAX_LEVEL = 3
# Uniquely identifies a line within a budget file and phase.
LINE_KEY = ("type", "kind", "code", "custom_code", "functional_code")


def budget_lines(
    rows: DataFrame,
    inputs: Inputs,
    phases: Sequence[str] = PHASES,
    areas: Sequence[str] = AREAS,
    breakdowns: bool = False,
    file_key: Sequence[str] = BUDGET_FILE_KEY,
) -> DataFrame:
    """Build lines for the given phases and areas, plus planned totals by chapter if ``breakdowns`` is set.

    ``inputs`` supplies the category lookup, places and populations. Budget files without a place or a
    positive population produce no lines; only the planned phase can fall back to the previous year's
    population. Add columns to ``file_key`` to aggregate multiple versions of a budget file separately.
    A total is null if it or any of its components overflows. Rows are scanned and aggregated once
    for both lines and breakdowns.
    """
    categories = inputs.lookups.categories
    hierarchy_key = [*file_key, "phase", "area"]
    code_totals = _aggregate_by_code(
        explode_contributions(rows, categories, phases, areas, file_key),
        hierarchy_key,
        breakdowns,
    )
    if breakdowns:
        code_totals = materialize(code_totals)
    lines = _build_hierarchy_lines(
        code_totals, hierarchy_key, categories, inputs.corrections
    )
    if breakdowns:
        lines = union_all([_build_chapter_breakdowns(code_totals, file_key), lines])
    population_dim = (
        get_population_with_fallback(inputs.table("populations"))
        .filter(F.col("population") > 0)
        .join(get_territories(inputs.table("places")), "organization_id")
    )
    return (
        lines.join(prepare_for_skew_join(population_dim), list(BUDGET_FILE_KEY))
        .filter(
            (F.col("phase") == PLANNED)
            | (F.col("population_year") == F.col("file_year"))
        )
        .select(
            "organization_id",
            "province_id",
            "autonomous_region_id",
            "file_year",
            "population",
            *(name for name in lines.columns if name not in BUDGET_FILE_KEY),
            per_capita(F.col("amount"), F.col("population")).alias(
                "amount_per_inhabitant"
            ),
        )
    )


def _is_in_hierarchy() -> Column:
    """Return whether a code is shown or can affect the visibility of another code."""
    is_custom = F.col("area") == CUSTOM
    return F.when(is_custom, F.length("code").between(1, SUBPROGRAM_LENGTH)).otherwise(
        (F.col("area") != FUNCTIONAL) | (F.col("kind") == EXPENSE)
    )


def _truncate_code() -> Column:
    """Truncate economic and functional codes to ``MAX_LEVEL + 1`` characters.

    Deeper codes are only needed for the sibling check, so one extra character is enough. This bounds
    code cardinality per hierarchy, and therefore window partition size, by the character set rather
    than the file size.
    """
    return F.when(F.col("area") == CUSTOM, F.col("code")).otherwise(
        F.substring("code", 1, MAX_LEVEL + 1)
    )


def _aggregate_by_code(
    contributions: DataFrame, hierarchy_key: Sequence[str], breakdowns: bool
) -> DataFrame:
    """Sum amounts by code, and by ``chapter`` where needed for breakdowns, keeping the last row's group."""
    needs_breakdown = (
        F.lit(breakdowns)
        & (F.col("phase") == PLANNED)
        & (F.col("area") != ECONOMIC)
        & F.isnotnull("chapter")
    )
    code = F.when(needs_breakdown, F.col("code")).otherwise(_truncate_code())
    return (
        contributions.filter(needs_breakdown | _is_in_hierarchy())
        .groupBy(
            *hierarchy_key,
            "kind",
            code.alias("code"),
            F.when(needs_breakdown, F.col("chapter")).alias("chapter"),
        )
        .agg(
            sum_cents("cents").alias("amount"),
            F.max("row_id").alias("last_row"),
            F.max_by("group_no", "row_id").alias("last_group"),
        )
    )


def _build_hierarchy_lines(
    code_totals: DataFrame,
    hierarchy_key: Sequence[str],
    categories: Pairs,
    corrections: Corrections,
) -> DataFrame:
    """Return one line per visible code, with its level and parent code."""
    code = F.col("code")
    length = F.length("code")
    is_custom = F.col("area") == CUSTOM
    code_totals = (
        code_totals.filter(_is_in_hierarchy())
        .groupBy(*hierarchy_key, "kind", _truncate_code().alias("code"))
        .agg(
            sum_money("amount").alias("amount"),
            F.max("last_row").alias("last_row"),
            F.max_by("last_group", "last_row").alias("last_group"),
        )
        .repartition(*hierarchy_key)
    )
    prefix = F.left(code, length - 1)
    custom_level = (
        F.when(length < PROGRAM_LENGTH, 1)
        .when(length == PROGRAM_LENGTH, 2)
        .otherwise(3)
    )
    parent_group = group_code(
        _get_last_group(hierarchy_key, corrections.parents_by_kind), categories
    )
    custom_parent = F.when(length == PROGRAM_LENGTH, parent_group).when(
        length > PROGRAM_LENGTH, prefix
    )
    passes_sibling_check = _has_sibling(hierarchy_key, prefix) | F.lit(
        corrections.only_children
    )
    is_shown = is_custom | (
        (length <= MAX_LEVEL) & ~F.col("amount").eqNullSafe(0) & passes_sibling_check
    )
    return (
        code_totals.select(
            *hierarchy_key,
            "kind",
            "code",
            F.when(is_custom, custom_level).otherwise(length).alias("level"),
            F.when(is_custom, custom_parent).otherwise(prefix).alias("parent_code"),
            "amount",
            is_shown.alias("is_shown"),
        )
        .filter("is_shown")
        .drop("is_shown")
        .withColumnRenamed("area", "type")
    )


def _get_last_group(hierarchy_key: Sequence[str], parents_by_kind: bool) -> Column:
    """Return the group of a program's last row, which is used as its parent.

    The last row is chosen per kind in the planned phase or if ``parents_by_kind`` is set, and across
    both kinds otherwise.
    """
    last_group_across_kinds = F.max_by("last_group", "last_row").over(
        Window.partitionBy(*hierarchy_key, "code")
    )
    return F.when(
        (F.col("phase") == PLANNED) | F.lit(parents_by_kind), F.col("last_group")
    ).otherwise(last_group_across_kinds)


def _has_sibling(hierarchy_key: Sequence[str], parent: Column) -> Column:
    """Return whether another code exists under the same parent. A single child would duplicate its parent's line.

    Codes with a common prefix are adjacent in sort order, with the prefix itself first, so checking
    the previous and next rows is enough.
    """
    code_window = Window.partitionBy(*hierarchy_key, "kind").orderBy("code")
    prev_code = F.lag("code").over(code_window)
    next_code = F.lead("code").over(code_window)
    return next_code.startswith(parent) | (
        prev_code.startswith(parent) & (prev_code != parent)
    )


def _build_chapter_breakdowns(
    code_totals: DataFrame, file_key: Sequence[str]
) -> DataFrame:
    """Return planned totals by economic chapter for all custom and functional codes, including hidden ones."""
    area = F.col("area")
    return code_totals.dropna(subset=["chapter"]).select(
        *file_key,
        "phase",
        F.concat(F.lit("economic-"), area).alias("type"),
        "kind",
        F.col("chapter").alias("code"),
        F.lit(1).alias("level"),
        F.lit(None).cast("string").alias("parent_code"),
        F.when(area == CUSTOM, F.col("code")).alias("custom_code"),
        F.when(area == FUNCTIONAL, F.col("code")).alias("functional_code"),
        "amount",
    )

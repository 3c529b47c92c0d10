"""Aggregate amounts for every code in the three hierarchies, using one scan and one shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import (
    AREAS,
    BUDGET_FILE_KEY,
    CUSTOM,
    EXECUTED,
    PHASES,
    PLANNED,
    UPDATED,
    explode_labels,
    group_no,
    label_code,
    with_phases,
)
from erari.functions.numbers import try_cast_money, sum_cents, ratio, to_cents
from erari.functions.text import empty_if_null
from erari.operators.reshape import explode_variants, with_column_evaluated_once
from erari.sources.lookups import Pairs

_CUSTOM_AMOUNT_COLUMNS = {
    PLANNED: "planned",
    EXECUTED: "project_executed",
    UPDATED: "project_updated",
}


def explode_contributions(
    rows: DataFrame,
    categories: Pairs,
    phases: Sequence[str] = PHASES,
    areas: Sequence[str] = AREAS,
    file_key: Sequence[str] = BUDGET_FILE_KEY,
) -> DataFrame:
    """Explode each budget row into one row per label and applicable phase, with ``code`` and ``cents``.

    All labels in an area share one code namespace, so a code that appears in two labels of a row is
    counted twice. Blank labels are skipped in the planned phase and map to the empty code otherwise.
    """
    is_custom = F.col("area") == CUSTOM
    cents_cols = {
        name: to_cents(F.col(name))
        for phase in phases
        for name in (phase, _CUSTOM_AMOUNT_COLUMNS[phase])
    }
    exploded_phases = explode_variants(
        {
            "phase": F.when(F.col(f"is_{phase}"), phase),
            "cents": F.when(is_custom, F.col(_CUSTOM_AMOUNT_COLUMNS[phase])).otherwise(
                F.col(phase)
            ),
        }
        for phase in phases
    )
    labels = (
        with_column_evaluated_once(
            with_phases(rows),
            "counts",
            F.greatest(F.lit(False), *(f"is_{phase}" for phase in phases)),
        )
        .filter("counts")
        .withColumns({"group_no": group_no(categories), **cents_cols})
        .select("*", explode_labels(areas))
    )
    return (
        with_column_evaluated_once(labels, "code", label_code("label", categories))
        .select(
            *file_key,
            "row_id",
            "area",
            "kind",
            "code",
            "chapter",
            "group_no",
            exploded_phases,
        )
        .filter(
            F.isnotnull("phase") & ((F.col("phase") != PLANNED) | F.isnotnull("code"))
        )
        .withColumn("code", empty_if_null("code"))
    )


def rollup_by_code(rows: DataFrame, categories: Pairs) -> DataFrame:
    """Compute the total amount and contribution count per code and phase, without filtering out any codes."""
    return (
        explode_contributions(rows, categories)
        .groupBy(*BUDGET_FILE_KEY, "phase", "area", "kind", "code")
        .agg(sum_cents("cents").alias("amount"), F.count("*").alias("labels"))
    )


def compute_execution_rates(rows: DataFrame, categories: Pairs) -> DataFrame:
    """Pivot totals by phase for each non-empty code and add the modification, unspent amount and execution rate."""
    phase_totals = {
        phase: sum_cents("cents", where=F.col("phase") == phase)
        for phase in (PLANNED, UPDATED, EXECUTED)
    }
    planned, updated, executed = (
        F.when(F.bool_or(F.col("phase") == phase), phase_totals[phase]).otherwise(0)
        for phase in phase_totals
    )
    return (
        explode_contributions(rows, categories)
        .filter(F.col("code") != "")
        .groupBy(*BUDGET_FILE_KEY, "area", "kind", "code")
        .agg(
            *(total.alias(phase) for phase, total in phase_totals.items()),
            try_cast_money(updated - planned).alias("modification"),
            try_cast_money(updated - executed).alias("unspent"),
            ratio(executed, updated).alias("execution_rate"),
        )
    )

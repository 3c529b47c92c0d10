"""Datasets derived from budget lines: totals, the bubble chart, named lines and comparisons."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.budgets.lines import SUBPROGRAM_LENGTH
from erari.budgets.rows import (
    AREAS,
    BUDGET_FILE_KEY,
    ECONOMIC,
    EXPENSE,
    FUNCTIONAL,
    PLANNED,
    explode_labels,
    kind,
    label_code,
    extract_label_name,
)
from erari.functions.numbers import (
    try_cast_money,
    sum_money,
    sum_money_or_zero,
    per_capita,
    ratio,
)
from erari.operators.ordered import compute_distribution, compute_medians
from erari.operators.reshape import (
    prepare_for_skew_join,
    explode_variants,
    with_column_evaluated_once,
)
from erari.sources.lookups import Pairs
from erari.workspace import materialize


def totals(lines: DataFrame) -> DataFrame:
    """Compute total expense and revenue per budget file and phase by summing the economic chapters."""
    return (
        lines.filter((F.col("type") == ECONOMIC) & (F.col("level") == 1))
        .groupBy(
            *BUDGET_FILE_KEY, "province_id", "autonomous_region_id", "phase", "kind"
        )
        .agg(
            F.count("*").alias("chapters"),
            F.max("population").alias("population"),
            sum_money("amount").alias("total"),
        )
        .withColumn(
            "total_per_inhabitant", per_capita(F.col("total"), F.col("population"))
        )
    )


def compute_territory_totals(organization_totals: DataFrame) -> DataFrame:
    """Aggregate :func:`totals` by province, region and country. Per capita values count only contributing places."""
    territory_ids = {
        "province": F.col("province_id"),
        "region": F.col("autonomous_region_id"),
        "country": 0,
    }
    return (
        organization_totals.select(
            "*",
            explode_variants(
                {"scope": scope, "territory_id": territory_id}
                for scope, territory_id in territory_ids.items()
            ),
        )
        .groupBy("scope", "territory_id", "file_year", "phase", "kind")
        .agg(
            F.count("*").alias("organizations"),
            F.sum("population").alias("population"),
            sum_money("total").alias("total"),
        )
        .withColumn(
            "total_per_inhabitant", per_capita(F.col("total"), F.col("population"))
        )
    )


def build_bubbles(lines: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot planned level-2 lines by year, using functional lines for expenses and economic lines for revenue."""

    def agg_for_year(measure: str, year: int) -> Column:
        return F.max(F.when(F.col("file_year") == year, F.col(measure)))

    def percent_change(year: int) -> Column:
        previous_amount = F.col(f"amount_{year - 1}")
        return (
            ratio(F.col(f"amount_{year}") - previous_amount, F.abs(previous_amount))
            * 100
        )

    line_type = F.when(F.col("kind") == EXPENSE, FUNCTIONAL).otherwise(ECONOMIC)
    return (
        lines.filter(
            (F.col("phase") == PLANNED)
            & (F.col("type") == line_type)
            & (F.col("level") == 2)
        )
        .filter(F.col("file_year").isin(*years))
        .groupBy("organization_id", "kind", "code")
        .agg(
            *(agg_for_year("amount", year).alias(f"amount_{year}") for year in years),
            *(
                agg_for_year("amount_per_inhabitant", year).alias(
                    f"per_inhabitant_{year}"
                )
                for year in years
            ),
        )
        .withColumns(
            {
                f"change_{year}": percent_change(year)
                for year in years
                if year - 1 in years
            }
        )
    )


def named_lines(lines: DataFrame, rows: DataFrame, categories: Pairs) -> DataFrame:
    """Return the lines of the three hierarchies, with ``name`` from the file's first label matching each code."""
    # Labels repeat across rows, so deduplicate them before parsing.
    distinct_labels = (
        rows.withColumn("kind", kind())
        .select(*BUDGET_FILE_KEY, "kind", "row_id", explode_labels())
        .groupBy(*BUDGET_FILE_KEY, "kind", "area", "label_no", "label")
        .agg(F.min("row_id").alias("row_id"))
    )
    name_lookup = (
        with_column_evaluated_once(
            distinct_labels, "code", label_code("label", categories)
        )
        .filter(F.length("code").between(1, SUBPROGRAM_LENGTH))
        .groupBy(*BUDGET_FILE_KEY, F.col("area").alias("type"), "kind", "code")
        .agg(
            extract_label_name(F.min_by("label", F.struct("row_id", "label_no"))).alias(
                "name"
            )
        )
    )
    return (
        lines.filter(F.col("type").isin(*AREAS))
        .join(name_lookup, [*BUDGET_FILE_KEY, "type", "kind", "code"], "left")
        .select(
            *BUDGET_FILE_KEY,
            "phase",
            "type",
            "kind",
            "code",
            "name",
            "level",
            "parent_code",
            "amount",
            "amount_per_inhabitant",
        )
    )


def find_hierarchy_gaps(lines: DataFrame) -> DataFrame:
    """Find parent lines that are missing or cannot be reconciled with their children's sum. Expects a single phase."""
    node_roles = [
        {"node": F.col("code"), "is_child": False},
        {"node": F.col("parent_code"), "is_child": True},
    ]
    is_child = F.col("is_child")
    children_total = sum_money("amount", where=is_child)
    return (
        lines.select("*", explode_variants(node_roles))
        .filter(F.col("node") != "")
        .groupBy(*BUDGET_FILE_KEY, "type", "kind", F.col("node").alias("code"))
        .agg(
            sum_money("amount", where=~is_child).alias("amount"),
            F.count_if(is_child).alias("children"),
            children_total.alias("children_amount"),
            try_cast_money(
                sum_money_or_zero("amount", where=~is_child) - children_total
            ).alias("gap"),
        )
        .filter(
            (F.col("children") > 0)
            & ~(F.col("amount") == F.col("children_amount")).eqNullSafe(True)
        )
    )


def rank_peers(lines: DataFrame) -> DataFrame:
    """Rank level-1 and level-2 functional lines within their region by per capita spending.

    Expects a single phase. Lines whose amount overflows get a null rank and are excluded from peer groups.
    """
    peer_keys = ["autonomous_region_id", "file_year", "code"]
    spending_col = "amount_per_inhabitant"
    functional_lines = materialize(
        lines.filter((F.col("type") == FUNCTIONAL) & F.col("level").isin(1, 2)).select(
            *BUDGET_FILE_KEY, "code", "autonomous_region_id", spending_col
        )
    )
    distribution = materialize(
        compute_distribution(
            functional_lines.dropna(subset=[spending_col]), peer_keys, spending_col
        )
    )
    return (
        functional_lines.join(distribution, [*peer_keys, spending_col], "left")
        .join(
            prepare_for_skew_join(
                compute_medians(distribution, peer_keys, spending_col).drop(
                    "group_rows"
                )
            ),
            peer_keys,
            "left",
        )
        .select(
            *functional_lines.columns,
            F.col("group_rows").alias("peers"),
            (F.col("group_rows") - F.col("rows_below") - F.col("ties") + 1).alias(
                "peer_rank"
            ),
            F.col("median").cast("double").alias("peer_median"),
        )
    )

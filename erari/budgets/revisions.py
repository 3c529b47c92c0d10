"""Reconstruct the change history that is lost when published lines are overwritten."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.budgets.lines import LINE_KEY, budget_lines
from erari.budgets.rows import BUDGET_FILE_KEY, to_budget_rows
from erari.operators.reshape import prepare_for_skew_join
from erari.sources.downloads import (
    validate_downloads,
    read_records,
    filter_yearly_downloads,
)
from erari.sources.inputs import Inputs
from erari.sources.schemas import BUDGET_HEADERS
from erari.sources.versions import assign_comparison_roles, pair_consecutive_versions


def compute_line_revisions(inputs: Inputs) -> DataFrame:
    """Return the lines added, removed or changed between consecutive well-formed budget downloads.

    A line counts as changed if its amount or parent code differs. Each download is converted to lines
    only once, even if it appears in two comparisons.
    """

    def agg_previous_and_current(col_name: str) -> list[Column]:
        conditions = {
            f"previous_{col_name}": ~F.col("is_new"),
            col_name: F.col("is_new"),
        }
        return [
            F.max(F.when(condition, F.col(col_name))).alias(alias)
            for alias, condition in conditions.items()
        ]

    downloads = filter_yearly_downloads(inputs.table("source_files"), "budget")
    quote_repairs = inputs.lookups.quote_repairs
    validation_results = validate_downloads(downloads, quote_repairs)
    version_pairs = pair_consecutive_versions(validation_results)
    roles = assign_comparison_roles(version_pairs, validation_results)
    rows = to_budget_rows(
        read_records(downloads, roles.drop("roles"), BUDGET_HEADERS, quote_repairs)
    )
    lines = budget_lines(
        inputs.corrections.of_sums(rows),
        inputs,
        breakdowns=True,
        file_key=[*BUDGET_FILE_KEY, "file_id"],
    )
    is_unchanged = F.struct("amount", "parent_code") == F.struct(
        "previous_amount", "previous_parent_code"
    )
    change_type = (
        F.when(F.min("is_new"), "added")
        .when(~F.max("is_new"), "removed")
        .otherwise("changed")
    )
    revisions = (
        lines.join(prepare_for_skew_join(roles.select("file_id", "roles")), "file_id")
        .select("*", F.inline("roles"))
        .groupBy(
            F.col("comparison").alias("file_id"), *BUDGET_FILE_KEY, "phase", *LINE_KEY
        )
        .agg(
            change_type.alias("change"),
            *agg_previous_and_current("amount"),
            *agg_previous_and_current("parent_code"),
        )
        .filter((F.col("change") != "changed") | ~is_unchanged)
    )
    return version_pairs.select("file_id", "previous_file_id").join(
        revisions, "file_id"
    )

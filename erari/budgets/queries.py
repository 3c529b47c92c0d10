"""Entry points for budget jobs and reports over a folder of input tables. Jobs write to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from erari.budgets import (
    categories,
    jobs,
    models,
    quality,
    revisions,
    rollup,
    summaries,
)
from erari.budgets.lines import budget_lines
from erari.budgets.rows import ECONOMIC, EXECUTED, FUNCTIONAL, PLANNED, UPDATED
from erari.periods import CURRENT_YEAR
from erari.sources.inputs import Inputs
from erari.sources.intake import split_into_two_runs
from erari.workspace import scratch_folder


def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full budget job on two successive batches and return the stored lines for all phases."""
    output_dir = scratch_folder(spark)
    first_batch, second_batch = split_into_two_runs(Inputs(spark, folder))
    jobs.refresh_budgets(first_batch, output_dir)
    return jobs.refresh_budgets(second_batch, output_dir)


def files_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the latest well-formed budget file per organization and year and return the rows."""
    _, rows = jobs.ingest_budget_files(Inputs(spark, folder), scratch_folder(spark))
    return rows


def planned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the approved budget lines for the three hierarchies, with breakdowns by chapter."""
    return jobs.publish_lines(Inputs(spark, folder), scratch_folder(spark), PLANNED)


def executed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish recognized obligations and revenue rights as lines for the three hierarchies."""
    return jobs.publish_lines(Inputs(spark, folder), scratch_folder(spark), EXECUTED)


def updated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the amended budget lines for the three hierarchies."""
    return jobs.publish_lines(Inputs(spark, folder), scratch_folder(spark), UPDATED)


def line_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the published lines added, removed or changed by each new download of a budget file."""
    return revisions.compute_line_revisions(Inputs(spark, folder))


def category_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert custom categories and return all existing and new ones with their action: create, update or keep."""
    return jobs.upsert_categories(Inputs(spark, folder), scratch_folder(spark))


def category_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the name history of each custom category, with the year range of each name."""
    history = categories.build_name_history(Inputs(spark, folder).table("budget_rows"))
    return jobs.NAME_HISTORY.at(spark, scratch_folder(spark)).replace(history)


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total expense and revenue per organization, year and phase."""
    return jobs.update_totals(Inputs(spark, folder), scratch_folder(spark)).drop(
        "province_id", "autonomous_region_id"
    )


def territory_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate budget totals by province, region and country."""
    inputs = Inputs(spark, folder)
    lines = budget_lines(inputs.table("budget_rows"), inputs, areas=[ECONOMIC])
    return summaries.compute_territory_totals(summaries.totals(lines))


def bubbles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the bubble chart dataset: planned level-2 lines pivoted by year."""
    return jobs.publish_bubbles(Inputs(spark, folder), scratch_folder(spark))


def annual_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the yearly open datasets of named lines and read them back."""
    return jobs.publish_annual_data(Inputs(spark, folder), scratch_folder(spark))


def import_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the JSON arrays that the portal imports and read their records back."""
    return jobs.publish_import_files(Inputs(spark, folder), scratch_folder(spark))


def code_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum amounts by code and phase, down to projects and subconcepts."""
    inputs = Inputs(spark, folder)
    return rollup.rollup_by_code(inputs.table("budget_rows"), inputs.lookups.categories)


def execution_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the planned, updated and executed totals for each code."""
    inputs = Inputs(spark, folder)
    return rollup.compute_execution_rates(
        inputs.table("budget_rows"), inputs.lookups.categories
    )


def hierarchy_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find planned parent lines that are not published or differ from the sum of their children."""
    inputs = Inputs(spark, folder)
    return summaries.find_hierarchy_gaps(
        budget_lines(inputs.table("budget_rows"), inputs, [PLANNED])
    )


def peer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank organizations within their region by planned per capita spending on each function."""
    inputs = Inputs(spark, folder)
    return summaries.rank_peers(
        budget_lines(inputs.table("budget_rows"), inputs, [PLANNED], [FUNCTIONAL])
    )


def row_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find budget rows that are missing a required value."""
    violations = jobs.check_rows(Inputs(spark, folder), scratch_folder(spark))
    return violations.filter(violations.rule != quality.OVERSIZED_AMOUNT)


def thousands_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how enabling the thousands separator correction would change each chapter total."""
    return quality.compute_thousands_separator_impact(
        Inputs(spark, folder).table("budget_rows")
    )


def unmapped_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Find labels that do not map to a code, with their planned amounts."""
    inputs = Inputs(spark, folder)
    return quality.find_unmapped_labels(
        inputs.table("budget_rows"), inputs.lookups.categories
    )


def parent_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find programs assigned to more than one group."""
    inputs = Inputs(spark, folder)
    return quality.find_parent_conflicts(
        inputs.table("budget_rows"), inputs.lookups.categories
    )


def population_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each budget file has the place and population data required to load it."""
    inputs = Inputs(spark, folder)
    files = quality.budget_files(inputs.table("budget_rows"))
    return quality.check_population_coverage(
        files, inputs.table("places"), inputs.table("populations")
    )


def execution_forecast(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Forecast the execution of each economic concept planned for the given year."""
    return models.forecast_execution(Inputs(spark, folder), scratch_folder(spark), year)


def spending_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group budget files into four clusters based on spending by function."""
    return models.cluster_spending(Inputs(spark, folder), scratch_folder(spark))


def group_suggestions(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Suggest a group for each row without one, and for the given year's rows as validation."""
    return models.suggest_groups(Inputs(spark, folder), scratch_folder(spark), year)

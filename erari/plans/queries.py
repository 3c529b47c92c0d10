"""Plan jobs and reports over a folder of input tables. Jobs write to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erari.periods import CURRENT_YEAR
from erari.plans import fields, jobs, reports
from erari.plans.projects import PLAN_KEY, Plans
from erari.sources.inputs import Inputs
from erari.workspace import scratch_folder


def _load_plans(spark: SparkSession, folder: str) -> Plans:
    return Plans.of(Inputs(spark, folder).table("plan_nodes"))


def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full plans job and return the stored projects, each marked created, updated or untouched."""
    return jobs.refresh_plans(Inputs(spark, folder), scratch_folder(spark))


def request_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return one upsert request per plan, containing its projects, category terms and status terms."""
    return jobs.write_requests(Inputs(spark, folder), scratch_folder(spark))


def request_pages(spark: SparkSession, folder: str, page_size: int = 250) -> DataFrame:
    """Return the upsert requests, paginating large plans to stay within web server size limits."""
    return jobs.write_requests(
        Inputs(spark, folder), scratch_folder(spark), page_size=page_size
    )


def projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nodes at each plan's project level as project records."""
    return _load_plans(spark, folder).projects()


def project_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each project's labelled dates into four columns."""
    columns = {
        "has_dates": fields.has_elements("l_dates"),
        **fields.date_fields(),
        "missing_labels": fields.count_missing_date_labels(),
    }
    return (
        _load_plans(spark, folder)
        .project_rows()
        .withColumns(columns)
        .select("row_id", *PLAN_KEY, *columns)
    )


def project_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Format each project's comments and quarterly progress as text."""
    columns = {"comments": fields.comments(), "evolution": fields.evolution()}
    return (
        _load_plans(spark, folder)
        .project_rows()
        .withColumns(columns)
        .select("row_id", *PLAN_KEY, *columns)
    )


def category_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's internal nodes as category terms with slugs and parents."""
    return _load_plans(spark, folder).category_terms()


def status_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each plan's distinct statuses, in order of first appearance."""
    return _load_plans(spark, folder).status_terms()


def tree_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each node's path from its root, flagging orphaned and cyclic nodes."""
    return reports.compute_tree_paths(Inputs(spark, folder).table("plan_nodes"))


def progress_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up project progress to every ancestor category."""
    return reports.compute_progress_rollup(_load_plans(spark, folder))


def leftover_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored projects of merged plans that the source no longer updates."""
    return reports.find_stale_projects(
        _load_plans(spark, folder), Inputs(spark, folder).table("stored_projects")
    )


def schedule_slippage(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Summarize projects that finished late or are overdue at year end, per responsible unit."""
    return reports.compute_schedule_slippage(
        _load_plans(spark, folder), date(year, 12, 31)
    )

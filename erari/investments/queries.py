"""Investment jobs and reports over a folder of input tables. Jobs write to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from erari.investments import content, fields, jobs, quality, reports
from erari.investments.form import Form, source_keys
from erari.sources.inputs import Inputs
from erari.workspace import scratch_folder

_TERM_MATCH_COLUMNS = ("matched_by", "term_key", "is_matched")


def refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full investments pipeline and return the stored projects, marked created, updated or untouched."""
    return jobs.refresh_investments(Inputs(spark, folder), scratch_folder(spark))


def index_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed projects with their public code, extra data and detail file."""
    return jobs.extract_index(Inputs(spark, folder), scratch_folder(spark))


def projects_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Transform each project into the portal's JSON document format."""
    return jobs.transform_projects(Inputs(spark, folder), scratch_folder(spark))


def projects_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's upsert action: create, update, superseded or reject."""
    return jobs.upsert_projects(Inputs(spark, folder), scratch_folder(spark))


def projects_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Delete and return the stored projects that the source no longer lists."""
    return jobs.delete_projects(Inputs(spark, folder), scratch_folder(spark))


def field_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project's value for every plain, localized and date field of the form."""
    inputs = Inputs(spark, folder)
    form = Form.read(inputs)
    return fields.field_values(
        content.load_projects_with_keys(inputs, source_keys(form.plain_fields)), form
    )


def term_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary terms that each project references, with their portal ids."""
    inputs = Inputs(spark, folder)
    form = Form.read(inputs)
    projects = content.load_projects_with_keys(
        inputs, source_keys(form.vocabulary_fields)
    )
    return fields.term_links(projects, form, inputs.table("custom_fields")).drop(
        *_TERM_MATCH_COLUMNS
    )


def table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cells of each project's nested tables, such as state history and funding."""
    inputs = Inputs(spark, folder)
    form = Form.read(inputs)
    projects = content.load_projects_with_keys(inputs, source_keys(form.table_fields))
    cells = fields.table_cells(projects, form, inputs.table("custom_fields"))
    return cells.dropna(subset=["column_id"]).drop(*_TERM_MATCH_COLUMNS)


def new_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Create and return the vocabulary terms that are used by projects but missing from the portal."""
    return jobs.create_terms(Inputs(spark, folder), scratch_folder(spark))


def attachment_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the images and documents to upload, with their content length and digest."""
    uploads = jobs.list_uploads(Inputs(spark, folder), scratch_folder(spark))
    return uploads.drop("upload_id", "collection_id", "description")


def unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source JSON keys that are missing from the key mapping."""
    inputs = Inputs(spark, folder)
    known_keys = inputs.lookups.source_keys
    projects = content.load_projects_by_key_predicate(
        inputs, lambda key: quality.is_unknown_key(key, known_keys)
    )
    return quality.unknown_keys(quality.count_unknown_keys(projects, known_keys))


def violations(spark: SparkSession, folder: str) -> DataFrame:
    """Report unreadable, missing and orphaned files, missing ids and codes, and invalid dates."""
    return jobs.check_source(Inputs(spark, folder), scratch_folder(spark))


def cost_overruns(spark: SparkSession, folder: str) -> DataFrame:
    """Return tendered, awarded and settled totals by organization and project type."""
    return reports.compute_cost_overruns(Inputs(spark, folder))


def state_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return how long projects stay in each state before transitioning to the next."""
    return reports.compute_state_durations(Inputs(spark, folder))


def zone_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total amount invested in each zone."""
    return reports.compute_zone_totals(Inputs(spark, folder))


def budget_links(spark: SparkSession, folder: str) -> DataFrame:
    """Compare awarded amounts with the budgets of the project codes that fund them."""
    return reports.join_awards_to_budgets(Inputs(spark, folder))


def contractor_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each contractor's awarded and invoiced amounts."""
    return reports.match_contractor_invoices(Inputs(spark, folder))

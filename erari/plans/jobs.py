"""Plan jobs. Output is written under ``<output>/plans``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.operators.merge import with_missing_ids, merge_with_status, with_stored_id
from erari.operators.reshape import union_all
from erari.plans import fields
from erari.plans.projects import PLAN_KEY, Plans
from erari.plans.requests import (
    build_paged_requests,
    build_request_envelopes,
    build_request_items,
    build_unpaged_requests,
)
from erari.plans.settings import PLAN_TYPES, PlanType
from erari.sinks.exports import Export
from erari.sinks.tables import Table
from erari.sources import files
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.workspace import run_concurrently, materialize

FOLDER = "plans"
_EXTERNAL_ID_KEY = (*PLAN_KEY, "external_id")
PROJECTS = Table(f"{FOLDER}/projects", key=["stored_id"])
CATEGORY_TERMS = Table(f"{FOLDER}/category_terms", key=_EXTERNAL_ID_KEY)
STATUS_TERMS = Table(f"{FOLDER}/status_terms", key=_EXTERNAL_ID_KEY)
PROJECTS_WITHOUT_ID = Table(f"{FOLDER}/projects_without_id", key=PLAN_KEY)
LOADED_COUNTS = Table(f"{FOLDER}/loaded_counts", key=PLAN_KEY)
UNREADABLE_FILES = Table(f"{FOLDER}/unreadable_files", key=PLAN_KEY)
REQUESTS = Export(f"{FOLDER}/requests", "organization_id bigint, plan_name string")


def read_plans(
    inputs: Inputs,
    output: str,
    selection: Selection,
    plan_types: Sequence[PlanType] = PLAN_TYPES,
) -> Plans:
    """Read the selected plans. Unreadable files are quarantined and yield no nodes, leaving the stored plan unchanged."""
    plans = Plans.of(
        selection.of(inputs.table("plan_nodes")), plan_types
    ).with_staged_levels()
    if inputs.is_downloaded("plan_nodes"):
        unreadable_df = selection.of(
            files.find_unreadable_plans(inputs.spark, inputs.folder)
        )
        UNREADABLE_FILES.at(inputs.spark, output).replace(
            unreadable_df, cleared=plans.levels
        )
    return plans


def refresh_plans(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    plan_types: Sequence[PlanType] = PLAN_TYPES,
) -> DataFrame:
    """Run the full plans job and return all remaining projects, marked as created, updated or untouched.

    The project table is seeded from the portal's ``stored_projects``. A plan's deletes and upserts are
    applied together in the run's final write, so an interrupted run cannot leave it partially reset.
    """
    spark = inputs.spark
    snapshot = inputs.table("stored_projects")
    projects_table = PROJECTS.at(spark, output)
    plans, _ = run_concurrently(
        spark,
        lambda: read_plans(inputs, output, selection, plan_types),
        lambda: projects_table.seed(snapshot.dropna(subset=["plan_name"])),
    )
    stored_df = projects_table.read()
    reset_plans = plans.levels.filter("reset_plan")

    def filter_to_reset_plans(df: DataFrame) -> DataFrame:
        return df.join(reset_plans, list(PLAN_KEY), "left_semi")

    def write_terms(table_spec: Table, terms: DataFrame) -> None:
        terms_table = table_spec.at(spark, output)
        terms_table.replace(
            terms,
            cleared=(
                filter_to_reset_plans(terms_table.read())
                if terms_table.exists()
                else None
            ),
        )

    def match_projects() -> DataFrame:
        projects = materialize(_build_project_records(plans))
        mergeable_df = stored_df.join(reset_plans, list(PLAN_KEY), "left_anti")
        missing_id_df = projects.filter(F.isnull("external_id"))
        return run_concurrently(
            spark,
            lambda: materialize(
                with_stored_id(
                    _deduplicate_projects(projects),
                    mergeable_df,
                    _EXTERNAL_ID_KEY,
                    "stored_id",
                )
            ),
            lambda: PROJECTS_WITHOUT_ID.at(spark, output).replace(
                missing_id_df, cleared=plans.levels
            ),
        )[0]

    changes, *_ = run_concurrently(
        spark,
        match_projects,
        lambda: write_terms(CATEGORY_TERMS, plans.category_terms()),
        lambda: write_terms(STATUS_TERMS, plans.status_terms()),
    )
    LOADED_COUNTS.at(spark, output).replace(_count_loaded_projects(plans, changes))
    removed_df = filter_to_reset_plans(stored_df)
    projects_table.replace(
        with_missing_ids(
            changes, _EXTERNAL_ID_KEY, "stored_id", union_all([stored_df, snapshot])
        ),
        cleared=removed_df,
    )
    merged_df = merge_with_status(
        changes, stored_df.select(*snapshot.columns), "stored_id", removed_df
    )
    return merged_df.select(
        *_EXTERNAL_ID_KEY,
        "stored_id",
        "title",
        "status_external_id",
        "progress",
        "status",
    )


def write_requests(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    plan_types: Sequence[PlanType] = PLAN_TYPES,
    page_size: int | None = None,
    largest_file: int = 100_000,
) -> DataFrame:
    """Write each plan's request to its own directory and return the requests.

    Writing never holds a whole plan in memory. Plans with more than ``largest_file`` elements are
    written in parallel as part files that form the request when concatenated in filename order. The
    returned rows do contain whole plans, but are evaluated lazily.

    If ``page_size`` is set, larger plans are paginated, one JSON line per request with its wave and page.
    """
    plans = read_plans(inputs, output, selection, plan_types)
    export = REQUESTS.at(inputs.spark, output)
    if page_size is None:
        items = build_request_items(plans)
        export.write_documents(
            build_request_envelopes(plans),
            items.dropna(subset=["json"]),
            plans.levels,
            largest_file,
        )
        return build_unpaged_requests(items, plans)
    pages = materialize(build_paged_requests(plans, page_size))
    json_line = F.format_string(
        '{"wave":%d,"page_no":%d,"request":%s}', "wave", "page_no", "body"
    )
    export.write_lines(pages, json_line, plans.levels, key=["wave", "page_no"])
    return pages


def _build_project_records(plans: Plans) -> DataFrame:
    return plans.projects(
        **fields.date_fields(),
        comments=fields.comments(),
        evolution=fields.evolution(),
        document=plans.project_json(),
    ).withColumnRenamed("name_ca", "title")


def _deduplicate_projects(projects: DataFrame) -> DataFrame:
    latest_row_ids = (
        projects.dropna(subset=["external_id"])
        .groupBy(*_EXTERNAL_ID_KEY)
        .agg(F.max("row_id").alias("row_id"))
    )
    return projects.join(latest_row_ids, [*PLAN_KEY, "row_id"], "left_semi").drop(
        "row_id"
    )


def _count_loaded_projects(plans: Plans, changes: DataFrame) -> DataFrame:
    counts = changes.groupBy(*PLAN_KEY).agg(
        F.count("*").alias("projects"), F.count("stored_id").alias("updated")
    )
    return plans.levels.join(counts, list(PLAN_KEY), "left").select(
        *PLAN_KEY,
        "reset_plan",
        zero_if_null("projects").alias("projects"),
        zero_if_null("updated").alias("updated"),
    )

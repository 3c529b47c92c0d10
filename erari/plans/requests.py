"""Build the requests that load a plan into the portal."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.functions.json_values import to_json_members, to_json_record
from erari.operators.ordered import id_to_block, with_running_totals
from erari.operators.reshape import union_all
from erari.operators.trees import add_root_paths
from erari.plans.fields import name_translations
from erari.plans.projects import PLAN_KEY, Plans, category_slug
from erari.workspace import materialize, materialize_with_metrics

# The lists in a request body, in the order the portal requires.
STATUSES, CATEGORIES, PROJECTS = 0, 1, 2
_LIST_NAMES = {
    STATUSES: "statuses_vocabulary_terms",
    CATEGORIES: "categories_vocabulary_terms",
    PROJECTS: "projects",
}

DEFAULT_PAGE_SIZE = 10_000
# Categories in or below a cycle have no topological order, so they sort last.
_CYCLE_DEPTH = 2**31


def build_unpaged_requests(items: DataFrame, plans: Plans) -> DataFrame:
    """Build one request per plan, with all its items from :func:`build_request_items` in a single body."""
    return _assemble_requests(
        items.withColumns({"wave": F.lit(0), "page_no": F.lit(0)}), plans
    ).drop("wave", "page_no")


def build_request_envelopes(plans: Plans) -> DataFrame:
    """Build each plan's ``frame``: the JSON fragments before, between and after its unpaged request's three lists."""
    return plans.levels.select(
        *PLAN_KEY, F.array(*_build_envelope(F.col("reset_plan"))).alias("frame")
    )


def _build_envelope(reset: Column) -> list[Column]:
    first_start, *other_starts = (f'"{name}":[' for name in _LIST_NAMES.values())
    prefix = F.concat(
        F.lit('{"data":{"attributes":{'),
        to_json_members(reset_plan=reset),
        F.lit(f",{first_start}"),
    )
    return [prefix, *(F.lit(f"],{start}") for start in other_starts), F.lit("]}}}")]


def build_paged_requests(plans: Plans, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Build requests of at most ``page_size`` items, so that no task or request holds an entire large plan.

    A plan that fits on one page is a single request in ``wave`` 0. For a larger plan, wave 0 holds the reset
    and the first page of statuses. Later waves, numbered consecutively, hold the remaining statuses, the
    categories (parents before children) and the projects. Pages within a wave may be sent in any order.
    """
    items = build_request_items(plans)
    plan_sizes = items.groupBy(*PLAN_KEY).agg(F.count("json").alias("elements"))
    large_plans, metrics = materialize_with_metrics(
        plan_sizes.filter(F.col("elements") > page_size), plans=F.count("*")
    )
    single_page_columns = {"wave": F.lit(0), "page_no": F.lit(0).cast("bigint")}
    if not metrics["plans"]:
        return _assemble_requests(items.withColumns(single_page_columns), plans)
    items_with_size = items.join(large_plans, list(PLAN_KEY), "left")
    is_paged = F.isnotnull("elements") & F.isnotnull("json")
    paged_items = _assign_waves(
        _assign_pages(_add_depth(items_with_size.filter(is_paged)), page_size)
    )
    return _assemble_requests(
        union_all(
            [
                items_with_size.filter(~is_paged).withColumns(single_page_columns),
                paged_items,
            ]
        ),
        plans,
    )


def _add_depth(items: DataFrame) -> DataFrame:
    """Add ``depth``: the number of ancestor categories, or 0 for non-categories. Duplicate ids use the first row."""
    is_category = F.col("list") == CATEGORIES
    parent = F.col("parent")
    categories = items.filter(is_category)
    nodes = materialize(
        categories.dropna(subset=["external_id"])
        .groupBy(*PLAN_KEY, F.col("external_id").alias("id"))
        .agg(F.min_by("parent_id", "order").alias("parent"))
    )
    known_parents = nodes.select(
        *PLAN_KEY, F.col("id").alias("parent"), F.lit(True).alias("is_known")
    )
    forest = nodes.join(known_parents, [*PLAN_KEY, "parent"], "left").withColumn(
        "parent", F.when(F.col("is_known"), parent)
    )
    depths = add_root_paths(forest.drop("is_known"), PLAN_KEY).select(
        *PLAN_KEY,
        F.col("id").alias("parent_id"),
        F.coalesce(F.array_size("path"), F.lit(_CYCLE_DEPTH)).alias("depth"),
    )
    categories_with_depth = categories.join(depths, [*PLAN_KEY, "parent_id"], "left")
    return materialize(
        union_all([categories_with_depth, items.filter(~is_category)]).fillna(
            {"depth": 0}
        )
    )


def _assign_pages(items: DataFrame, page_size: int) -> DataFrame:
    """Number each list's items by depth, then source order, and derive ``page_no`` from that row number."""
    block = F.col("depth").cast("decimal(10)") * 2**48 + id_to_block("order")
    with_sort_key = items.withColumn("place", F.struct("depth", "order"))
    numbered = with_running_totals(
        with_sort_key, [*PLAN_KEY, "list"], "place", block, {"items": F.lit(1)}
    )
    return numbered.withColumns(
        {
            "order": F.col("items_below"),
            "page_no": F.floor(F.col("items_below") / page_size),
        }
    )


def _assign_waves(items: DataFrame) -> DataFrame:
    """Rank pages into waves by list, then by the sum of their minimum and maximum depth.

    Pages are ordered by depth, so a page containing the parent of another page's item has the smaller sum.
    """
    page_key = [*PLAN_KEY, "list", "page_no"]
    is_first_page = (F.col("list") == STATUSES) & (F.col("page_no") == 0)
    items = materialize(items)
    waves = (
        items.filter(~is_first_page)
        .groupBy(*page_key)
        .agg((F.min("depth") + F.max("depth")).alias("depths"))
        .select(
            *page_key,
            F.dense_rank()
            .over(Window.partitionBy(*PLAN_KEY).orderBy("list", "depths"))
            .alias("wave"),
        )
    )
    return items.join(waves, page_key, "left").fillna({"wave": 0})


def build_request_items(plans: Plans) -> DataFrame:
    """Serialize every list item as JSON, adding an empty placeholder per plan so that every plan gets a request."""

    def build_term_json(**members: Column) -> Column:
        return to_json_record(
            name_translations=name_translations("name_ca"),
            **members,
            external_id=F.col("external_id"),
        )

    is_project = F.col("is_project")
    category_json = build_term_json(slug=category_slug(), parent_id=F.col("id_parent"))
    node_items = plans.records_of(
        plans.classified_nodes().filter(is_project | F.col("is_category")),
        list=F.when(is_project, PROJECTS).otherwise(CATEGORIES),
        order=F.col("row_id"),
        parent_id=F.col("id_parent"),
        json=F.when(is_project, plans.project_json()).otherwise(category_json),
    )
    statuses = plans.status_terms().withColumns(
        {"order": F.col("term_no"), "json": build_term_json(slug=F.col("slug"))}
    )
    status_items = union_all([statuses, plans.levels.select(*PLAN_KEY)]).withColumn(
        "list", F.lit(STATUSES)
    )
    return materialize(
        union_all([node_items, status_items]).select(
            *PLAN_KEY, "list", "order", "external_id", "parent_id", "json"
        )
    )


def _assemble_requests(items: DataFrame, plans: Plans) -> DataFrame:
    def collect_sorted_items(list_no: int) -> Column:
        is_list_item = (F.col("list") == list_no) & F.isnotnull("json")
        return F.sort_array(
            F.collect_list(
                F.when(is_list_item, F.struct("order", "external_id", "json"))
            )
        )

    reset = F.col("reset_plan") & (F.col("wave") == 0)
    prefix, *suffixes = _build_envelope(reset)
    json_lists = (
        F.concat(F.concat_ws(",", F.col(name).json), suffix)
        for name, suffix in zip(_LIST_NAMES.values(), suffixes)
    )
    return (
        items.groupBy(*PLAN_KEY, "wave", "page_no")
        .agg(
            *(
                collect_sorted_items(list_no).alias(name)
                for list_no, name in _LIST_NAMES.items()
            )
        )
        .join(plans.levels, list(PLAN_KEY), "left")
        .select(
            *PLAN_KEY,
            "wave",
            "page_no",
            "project_level",
            "level_detected",
            reset.alias("reset_plan"),
            F.size(_LIST_NAMES[PROJECTS]).cast("bigint").alias("projects"),
            F.size(_LIST_NAMES[CATEGORIES]).cast("bigint").alias("category_terms"),
            F.size(_LIST_NAMES[STATUSES]).cast("bigint").alias("status_terms"),
            F.array_join(F.col(_LIST_NAMES[PROJECTS]).external_id, ",").alias(
                "project_ids"
            ),
            F.concat(prefix, *json_lists).alias("body"),
        )
    )

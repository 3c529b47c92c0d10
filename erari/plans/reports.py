"""Reports on plan hierarchy, progress and schedule slippage."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.dates import plan_day
from erari.functions.json_values import parsed
from erari.functions.numbers import point_number
from erari.operators.reshape import prepare_for_skew_join
from erari.operators.trees import compute_descendant_sums, add_root_paths
from erari.plans import fields
from erari.plans.projects import PLAN_KEY, Plans

AT_RISK_STATES = ("RETARD", "DIFICULTATS")


def _build_tree_nodes(rows: DataFrame, **columns: Column) -> DataFrame:
    """Deduplicate nodes by plan and id, taking ``parent`` and ``columns`` from the last row."""
    node = F.struct(
        F.col("id_parent").alias("parent"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return (
        rows.dropna(subset=["id"])
        .select(*PLAN_KEY, "id", "row_id", F.explode(F.array(node)).alias("node"))
        .groupBy(*PLAN_KEY, "id")
        .agg(F.max_by("node", "row_id").alias("node"))
        .select(*PLAN_KEY, "id", "node.*")
    )


def compute_tree_paths(nodes: DataFrame) -> DataFrame:
    """Return each node's root path and whether its declared level matches its depth, or why it has no root."""
    depth = F.array_size("path")
    return add_root_paths(
        _build_tree_nodes(nodes, level=F.col("nivell")), PLAN_KEY
    ).select(
        *PLAN_KEY,
        "id",
        "status",
        depth.alias("depth"),
        F.get("path", 0).alias("root_id"),
        F.array_join("path", "/").alias("path"),
        F.when(
            depth.isNotNull(), F.col("level").eqNullSafe(depth.cast("string"))
        ).alias("level_matches"),
    )


def compute_progress_rollup(plans: Plans) -> DataFrame:
    """Compute the count and unweighted mean progress of descendant projects for each node that has any."""
    is_project = F.col("is_project")
    progress = F.col("progress")

    def project_indicator(condition: Column) -> Column:
        return F.when(is_project & condition, 1).otherwise(0).cast("bigint")

    measures = {
        "projects": project_indicator(F.lit(True)),
        "progress": F.when(is_project, progress).otherwise(0.0),
        "finished": project_indicator(progress >= 100),
        "troubled": project_indicator(
            F.try_element_at("l_trimestres.estat", F.lit(-1)).isin(*AT_RISK_STATES)
        ),
    }
    nodes = _build_tree_nodes(
        plans.classified_nodes().withColumn("progress", point_number("progres")),
        **measures,
    )
    return (
        compute_descendant_sums(nodes, PLAN_KEY, list(measures))
        .filter(F.col("projects") > 0)
        .select(
            *PLAN_KEY,
            "id",
            "projects",
            (progress / F.col("projects")).alias("mean_progress"),
            "finished",
            "troubled",
        )
    )


def find_stale_projects(plans: Plans, stored_projects: DataFrame) -> DataFrame:
    """Find stored projects of merged plans that are no longer updated. They remain because merging never deletes.

    ``reason`` is ``withdrawn`` (the plan has no such node), ``no_project`` (the node is at
    another level or has not started) or ``copy`` (a duplicate with a lower ``stored_id`` gets the updates).
    """
    join_keys = [*PLAN_KEY, "external_id"]
    grouped_nodes = plans.classified_nodes().groupBy(
        *PLAN_KEY, F.col("id").alias("external_id")
    )
    reason = (
        F.when(F.isnull("is_project"), "withdrawn")
        .when(~F.col("is_project"), "no_project")
        .when(F.col("stored_id") > F.col("updated_id"), "copy")
    )
    return (
        stored_projects.join(
            prepare_for_skew_join(plans.levels.filter(~F.col("reset_plan"))),
            list(PLAN_KEY),
            "left_semi",
        )
        .join(
            prepare_for_skew_join(
                grouped_nodes.agg(F.max("is_project").alias("is_project"))
            ),
            join_keys,
            "left",
        )
        .join(
            prepare_for_skew_join(
                stored_projects.groupBy(*join_keys).agg(
                    F.min("stored_id").alias("updated_id")
                )
            ),
            join_keys,
            "left",
        )
        .select(*stored_projects.columns, reason.alias("reason"))
        .dropna(subset=["reason"])
    )


def compute_schedule_slippage(plans: Plans, as_of: date) -> DataFrame:
    """Summarize projects that finished late or are still open past their due date, per responsible unit."""
    due_date = F.col("due")
    end_date = F.col("end")
    slip_days = F.col("slip")
    return (
        plans.project_rows()
        .withColumns(
            {
                "unit": parsed("nomouact"),
                "due": plan_day(fields.get_date_by_label("planned_end")),
                "end": plan_day(fields.get_date_by_label("ends_at")),
            }
        )
        .withColumns(
            {
                "unit": fields.extract_choice_name(F.col("unit")),
                "slip": F.datediff(end_date, due_date),
            }
        )
        .groupBy("organization_id", "unit")
        .agg(
            F.count("*").alias("projects"),
            F.count(slip_days).alias("finished"),
            F.count_if(slip_days > 0).alias("finished_late"),
            F.count_if((due_date < F.lit(as_of)) & end_date.isNull()).alias("overdue"),
            F.avg(slip_days).alias("mean_slip_days"),
            F.max(slip_days).alias("max_slip_days"),
        )
    )

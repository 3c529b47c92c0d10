"""Split plan nodes into projects, category terms and status terms."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.json_values import to_json_members, build_json_object, parsed
from erari.functions.numbers import point_number
from erari.functions.text import is_blank, empty_if_null, slug
from erari.operators.ordered import id_to_block, with_running_totals
from erari.operators.reshape import prepare_for_skew_join
from erari.plans import fields
from erari.plans.settings import PLAN_TYPES, PlanType, get_plan_type_setting
from erari.workspace import materialize

PLAN_KEY = ("organization_id", "plan_name")
ROOT_LEVEL = "1"
PUBLICATION_FIELDS = {"visibility_level": "published", "moderation_stage": "approved"}


def category_slug() -> Column:
    return slug(F.concat_ws("-", empty_if_null("codi_tipus"), empty_if_null("id")))


@dataclass(frozen=True)
class Plans:
    """Plan nodes and ``levels``, which holds one row per plan with its ``project_level`` and ``reset_plan``."""

    nodes: DataFrame
    levels: DataFrame
    plan_types: Sequence[PlanType]

    @classmethod
    def of(
        cls, nodes: DataFrame, plan_types: Sequence[PlanType] = PLAN_TYPES
    ) -> "Plans":
        """Build from nodes. A plan's project level is the level shared by all its leaves, or else its type's default."""
        source_plan_id = get_plan_type_setting(
            plan_types, lambda plan_type: plan_type.source_plan_id
        )
        nodes = nodes.filter(
            source_plan_id.isNull() | (F.col("id_plan") == source_plan_id)
        )
        is_leaf = F.col("is_leaf")
        has_single_leaf_level = F.count_if(is_leaf) == 1
        default_level = get_plan_type_setting(
            plan_types, lambda plan_type: plan_type.default_level
        )
        levels = (
            nodes.select(
                *PLAN_KEY, F.col("es_fulla").eqNullSafe("1").alias("is_leaf"), "nivell"
            )
            .distinct()
            .groupBy(*PLAN_KEY)
            .agg(
                F.when(has_single_leaf_level, F.max_by("nivell", is_leaf))
                .otherwise(default_level)
                .alias("project_level"),
                has_single_leaf_level.alias("level_detected"),
            )
            .withColumn(
                "reset_plan",
                get_plan_type_setting(plan_types, lambda plan_type: plan_type.reset),
            )
        )
        return cls(nodes, levels, plan_types)

    def with_staged_levels(self) -> "Plans":
        """Materialize ``levels`` to avoid recomputing it when deriving multiple tables."""
        return replace(self, levels=materialize(self.levels))

    def classified_nodes(self) -> DataFrame:
        """Add ``is_project`` and ``is_category``. Project-level nodes with no state and zero progress are neither."""
        level = F.col("nivell")
        is_project_level = level.eqNullSafe(F.col("project_level"))
        is_unstarted = is_blank(fields.first_state_code()) & F.col(
            "progres"
        ).eqNullSafe("0")
        return self.nodes.join(
            prepare_for_skew_join(self.levels.select(*PLAN_KEY, "project_level")),
            list(PLAN_KEY),
            "left",
        ).withColumns(
            {
                "is_project": is_project_level & ~is_unstarted,
                "is_category": ~is_project_level & ~level.eqNullSafe(ROOT_LEVEL),
            }
        )

    def project_rows(self) -> DataFrame:
        return self.classified_nodes().filter("is_project")

    def projects(self, **extra_columns: Column) -> DataFrame:
        """Return one record per project row."""
        return self.records_of(self.project_rows(), **extra_columns)

    def records_of(self, nodes: DataFrame, **extra_columns: Column) -> DataFrame:
        """Convert nodes to project records. ``extra_columns`` may reference both record and node columns."""
        vocabulary_fields = dict.fromkeys(
            name
            for plan_type in self.plan_types
            for name in plan_type.vocabulary_fields
        )
        string_fields = dict.fromkeys(
            name for plan_type in self.plan_types for name in plan_type.string_fields
        )
        record_columns = {
            "external_id": F.col("id"),
            "name_ca": F.col("nom"),
            "category_external_id": F.col("id_parent"),
            "status_external_id": F.coalesce(
                fields.first_state_code(), F.lit(fields.UNKNOWN_STATUS)
            ),
            "progress": point_number("progres"),
            **{
                name: fields.extract_choice_name(F.col(name))
                for name in vocabulary_fields
            },
            **{name: F.col(name) for name in string_fields},
            **{name: F.lit(value) for name, value in PUBLICATION_FIELDS.items()},
        }
        return (
            nodes.withColumns({name: parsed(name) for name in vocabulary_fields})
            .withColumns(record_columns)
            .select(
                "row_id",
                *PLAN_KEY,
                *record_columns,
                *(column.alias(name) for name, column in extra_columns.items()),
            )
        )

    def project_json(self) -> Column:
        """Build the portal JSON payload, including plan-type-specific fields, as an extra column for :meth:`projects`."""
        field_builders = {
            builder
            for plan_type in self.plan_types
            for builder in plan_type.derived_fields
        }
        derived_members = {builder: builder() for builder in field_builders}
        base_fields = [
            "external_id",
            *PUBLICATION_FIELDS,
            "category_external_id",
            "status_external_id",
            "progress",
        ]

        def build_payload(plan_type: PlanType) -> Column:
            members = to_json_members(
                **{name: F.col(name) for name in base_fields},
                name_translations=fields.name_translations("name_ca"),
                **{
                    f"custom_field_vocabulary_options_{name}": F.col(name)
                    for name in plan_type.vocabulary_fields
                },
                **{
                    f"custom_field_string_{name}": F.col(name)
                    for name in plan_type.string_fields
                },
            )
            return build_json_object(
                members,
                *(derived_members[builder] for builder in plan_type.derived_fields),
            )

        return get_plan_type_setting(self.plan_types, build_payload)

    def category_terms(self) -> DataFrame:
        """Return the nodes between the root and the projects as terms of the plan's category vocabulary."""
        return (
            self.classified_nodes()
            .filter("is_category")
            .select(
                "row_id",
                *PLAN_KEY,
                F.col("id").alias("external_id"),
                F.col("id_parent").alias("parent_id"),
                F.col("nom").alias("name_ca"),
                category_slug().alias("slug"),
            )
        )

    def status_terms(self) -> DataFrame:
        """Return each plan's distinct states, numbered in order of first appearance."""
        states = (
            self.nodes.select(
                *PLAN_KEY, "row_id", F.posexplode("l_estats").alias("position", "state")
            )
            .groupBy(
                *PLAN_KEY,
                F.col("state.codi").alias("external_id"),
                F.col("state.nom").alias("name_ca"),
            )
            .agg(F.min(F.struct("row_id", "position")).alias("first_seen"))
        )
        ranked_states = with_running_totals(
            states,
            PLAN_KEY,
            "first_seen",
            id_to_block("first_seen.row_id"),
            {"terms": F.lit(1)},
        )
        return ranked_states.select(
            *PLAN_KEY,
            (F.col("terms_below") + 1).cast("int").alias("term_no"),
            "external_id",
            "name_ca",
            F.col("external_id").alias("slug"),
        )

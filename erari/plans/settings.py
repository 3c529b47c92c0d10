"""Settings for each plan type."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from erari.plans import fields


@dataclass(frozen=True)
class PlanType:
    """Settings for plans whose name starts with ``name_prefix``.

    ``default_level`` is the project level used when the leaves do not share a single level. ``reset`` deletes
    a plan's stored data before loading it. ``source_plan_id`` keeps only the nodes with that
    ``id_plan``. Each of ``derived_fields`` returns additional members of a project's JSON, or null.
    """

    name_prefix: str
    default_level: str
    reset: bool
    source_plan_id: str | None = None
    vocabulary_fields: Sequence[str] = ("l_valoracions", "nom_responsable", "nomouact")
    string_fields: Sequence[str] = ("codi", "descripcio")
    derived_fields: Sequence[Callable[[], Column]] = (
        fields.date_members,
        fields.evolution_member,
        fields.comments_member,
    )


# Action plans are fully reloaded; any other plan, such as an urban agenda, is merged.
PLAN_TYPES = (
    PlanType("action", default_level="7", reset=True),
    PlanType("", default_level="4", reset=False),
)


def get_plan_type_setting(
    plan_types: Sequence[PlanType], get_setting: Callable[[PlanType], Any]
) -> Column:
    """Return the setting (a value or column) of the first type matching ``plan_name``, defaulting to the last type."""
    setting = F.lit(get_setting(plan_types[-1]))
    for plan_type in reversed(plan_types[:-1]):
        setting = F.when(
            F.col("plan_name").startswith(plan_type.name_prefix), get_setting(plan_type)
        ).otherwise(setting)
    return setting

"""Cost and duration reports for investment projects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import (
    BUDGET_FILE_KEY,
    EXECUTED,
    EXPENSE,
    UPDATED,
    label_code,
    sum_phase,
    with_phases,
)
from erari.functions.dates import project_day
from erari.functions.json_values import (
    variant_to_amount,
    variant_to_array,
    as_number,
    as_string,
    as_text,
    member,
)
from erari.functions.numbers import (
    is_positive,
    sum_money,
    zero_if_null,
    ratio,
    null_on_overflow,
    sum_money_wide,
)
from erari.functions.text import name_key, empty_if_null, strip
from erari.investments.content import load_projects_with_keys, value
from erari.invoices.cleaning import invoices
from erari.operators.reshape import explode_variants, with_column_evaluated_once
from erari.sources.inputs import Inputs

_AMOUNT_SOURCE_KEYS = {
    "tendered": "import_licitacio",
    "awarded": "import_adjudicacio",
    "settled": "import_liquidacio",
}


def stated_sums(inputs: Inputs) -> DataFrame:
    """Unpivot project amounts into a string ``cell`` and a ``column_name`` such as ``investments.import``."""
    keys = ["import", *_AMOUNT_SOURCE_KEYS.values()]
    cells = explode_variants(
        {"column_name": f"investments.{key}", "cell": value(key).try_cast("string")}
        for key in keys
    )
    return load_projects_with_keys(inputs, keys).select("organization_id", cells)


def compute_cost_overruns(inputs: Inputs) -> DataFrame:
    """Sum tendered, awarded and settled amounts by organization and type, for projects where all three are positive."""
    tendered, awarded, settled = (F.col(name) for name in _AMOUNT_SOURCE_KEYS)
    is_large_overrun = 10 * settled > 11 * awarded
    return (
        load_projects_with_keys(
            inputs, ["tipus_projecte", *_AMOUNT_SOURCE_KEYS.values()]
        )
        .withColumns(
            {
                name: variant_to_amount(value(key))
                for name, key in _AMOUNT_SOURCE_KEYS.items()
            }
        )
        .filter(
            F.least(
                *(
                    is_positive(F.col(name), value(key).try_cast("string"))
                    for name, key in _AMOUNT_SOURCE_KEYS.items()
                )
            )
        )
        .groupBy(
            "organization_id",
            empty_if_null(strip(as_string(value("tipus_projecte")))).alias(
                "project_type"
            ),
        )
        .agg(
            F.count("*").alias("projects"),
            *(sum_money(name).alias(name) for name in _AMOUNT_SOURCE_KEYS),
            (1 - ratio(sum_money_wide(awarded), sum_money_wide(tendered))).alias(
                "award_discount"
            ),
            (ratio(sum_money_wide(settled), sum_money_wide(awarded)) - 1).alias(
                "overrun"
            ),
            null_on_overflow(F.count_if(is_large_overrun), is_large_overrun).alias(
                "large_overruns"
            ),
        )
    )


def compute_state_durations(inputs: Inputs) -> DataFrame:
    """Compute the days between consecutive dated states. States are sorted within each project's array."""
    parsed_states = F.transform(
        variant_to_array(value("estats")),
        lambda state, index: F.struct(
            project_day(as_string(member(state, "data"))).alias("day"),
            index,
            as_text(member(state, "codi")).alias("code"),
        ),
    )
    sorted_states = F.sort_array(
        F.filter(
            parsed_states, lambda state: state.day.isNotNull() & state.code.isNotNull()
        )
    )
    transitions = F.transform(
        F.slice("states", 2, F.size("states")),
        lambda state, index: F.struct(
            F.col("states")[index].code.alias("from_state"),
            state.code.alias("to_state"),
            F.datediff(state.day, F.col("states")[index].day).alias("days"),
        ),
    )
    return (
        load_projects_with_keys(inputs, ["estats"])
        .withColumn("states", sorted_states)
        .select("organization_id", "project_id", F.inline(transitions))
        .groupBy("organization_id", "from_state", "to_state")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("project_id").alias("projects"),
            F.avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )


def compute_zone_totals(inputs: Inputs) -> DataFrame:
    """Split each project's amount evenly across its zones and sum by zone. Projects without a zone go to zone ``""``."""
    zone_ids = F.transform(
        variant_to_array(value("zones")), lambda zone: as_text(member(zone, "id"))
    )
    return (
        load_projects_with_keys(inputs, ["import", "zones"])
        .withColumn("zones", F.array_distinct(F.array_compact(zone_ids)))
        .withColumn("zone_count", F.greatest(F.size("zones"), F.lit(1)))
        .withColumn(
            "share",
            variant_to_amount(value("import")).cast("double") / F.col("zone_count"),
        )
        .withColumn("zone_id", F.explode_outer("zones"))
        .groupBy("organization_id", empty_if_null("zone_id").alias("zone_id"))
        .agg(
            F.count("*").alias("projects"),
            F.count_if(F.col("zone_count") > 1).alias("shared_projects"),
            sum_money_wide("share").alias("invested"),
        )
    )


def join_awards_to_budgets(inputs: Inputs) -> DataFrame:
    """Join awarded amounts to the budget of the project code that funds them. Both sides are aggregated before the join."""
    join_keys = [*BUDGET_FILE_KEY, "code"]
    year = F.col("year")
    awarded = (
        load_projects_with_keys(
            inputs, ["partida", "any_partida", _AMOUNT_SOURCE_KEYS["awarded"]]
        )
        .withColumns(
            {
                "code": strip(as_string(value("partida"))),
                "year": as_number(value("any_partida")),
            }
        )
        .withColumn("file_year", year.try_cast("int"))
        .filter((F.col("code") != "") & (F.col("file_year") == year))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("projects"),
            sum_money(variant_to_amount(value(_AMOUNT_SOURCE_KEYS["awarded"]))).alias(
                "awarded"
            ),
        )
    )
    expenses = with_phases(inputs.table("budget_rows")).filter(F.col("kind") == EXPENSE)
    budgeted = (
        with_column_evaluated_once(
            expenses, "code", label_code("prjnom", inputs.lookups.categories)
        )
        .groupBy(*join_keys)
        .agg(
            *(
                sum_phase(phase, f"project_{phase}").alias(phase)
                for phase in (UPDATED, EXECUTED)
            )
        )
    )
    return awarded.join(budgeted, join_keys, "left").withColumn(
        "over_budget", F.col("awarded") > F.col("updated")
    )


def match_contractor_invoices(inputs: Inputs) -> DataFrame:
    """Join awarded and invoiced totals on organization and normalized contractor name."""
    join_keys = ["organization_id", "contractor"]
    projects = load_projects_with_keys(
        inputs, ["adjudicatari", _AMOUNT_SOURCE_KEYS["awarded"]]
    )
    awarded = (
        with_column_evaluated_once(
            projects, "contractor", name_key(as_string(value("adjudicatari")))
        )
        .dropna(subset=["contractor"])
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("projects"),
            sum_money(variant_to_amount(value(_AMOUNT_SOURCE_KEYS["awarded"]))).alias(
                "awarded"
            ),
        )
    )
    invoiced = (
        with_column_evaluated_once(
            invoices(inputs.table("invoice_rows")), "contractor", name_key("nom_prov")
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("invoices"), sum_money("amount").alias("invoiced"))
    )
    zero_filled_columns = {
        "invoices": zero_if_null("invoices"),
        "invoiced": F.nvl2("invoices", "invoiced", F.lit(0)),
    }
    return awarded.join(invoiced, join_keys, "left").withColumns(zero_filled_columns)

"""Column expressions for plan project fields, each derived from a single node row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from erari.functions.dates import reverse_date_parts
from erari.functions.json_values import (
    variant_to_array,
    as_string,
    to_json_members,
    member,
)
from erari.functions.literals import map_lookup
from erari.functions.numbers import integer
from erari.functions.text import is_blank, empty_if_null

# Source labels for the four project dates.
DATE_LABELS = {
    "planned_start": "Data inici prevista",
    "planned_end": "Data final prevista",
    "starts_at": "Data inici real",
    "ends_at": "Data final real",
}
# Mappings from source quarters and quarterly states to portal labels.
QUARTERS = {
    "1er Trimestre": "1 Trim",
    "2on Trimestre": "2 Trim",
    "3er Trimestre": "3 Trim",
    "4rt Trimestre": "4 Trim",
}
QUARTER_STATES = {
    "EVOLUCIONA": "Evoluciona adequadament",
    "SENSE": "Sense informació",
    "RETARD": "Retard/Dificultats",
    "DIFICULTATS": "Greus dificultats",
}
UNDETERMINED = "Indeterminat"
UNKNOWN_STATUS = "unknown"


def has_elements(array_column: str) -> Column:
    return F.coalesce(F.size(array_column) > 0, F.lit(False))


def first_state_code() -> Column:
    return F.get("l_estats", 0).codi


def name_translations(name_column: str) -> Column:
    null_string = F.lit(None).cast("string")
    return F.struct(
        F.col(name_column).alias("ca"), null_string.alias("en"), null_string.alias("es")
    )


def extract_choice_name(choice: Column) -> Column:
    """Extract the name from a parsed source field that is either a string or a list of terms."""
    return F.coalesce(
        as_string(choice),
        as_string(member(F.get(variant_to_array(choice), 0), "nom")),
        F.lit(UNDETERMINED),
    )


def get_date_by_label(name: str) -> Column:
    """Return the raw string of the first date labelled ``DATE_LABELS[name]``."""
    return F.get(
        "l_dates.data",
        F.array_position("l_dates.literal", DATE_LABELS[name]).cast("int") - 1,
    )


def date_fields() -> dict[str, Column]:
    """Return the four dates with their parts in ISO order. They are not validated, so the portal gets what was entered."""
    raw_dates = {name: get_date_by_label(name) for name in DATE_LABELS}
    return {
        name: F.when(~is_blank(raw_date), reverse_date_parts(raw_date, "-"))
        for name, raw_date in raw_dates.items()
    }


def count_missing_date_labels() -> Column:
    """Count the date labels missing from ``l_dates``, or return 0 if it is null or empty."""
    missing_count = F.size(
        F.array_except(F.lit(list(DATE_LABELS.values())), "l_dates.literal")
    )
    return F.when(has_elements("l_dates"), missing_count).otherwise(0)


def comments() -> Column:
    """Format the comments as a bulleted list, oldest first; null if there are none."""

    def build_sortable_line(comment: Column, index: Column) -> Column:
        raw_date = empty_if_null(comment.data)
        unpadded_date = F.when(
            raw_date != "",
            F.array_join(F.transform(F.split(raw_date, "/"), integer), "/"),
        )
        line = F.concat_ws("", F.lit("* "), unpadded_date, F.lit(": "), comment.valor)
        return F.struct(reverse_date_parts(raw_date, ""), index, line.alias("line"))

    lines = F.sort_array(F.transform("l_comentaris", build_sortable_line)).line
    return F.when(has_elements("l_comentaris"), F.array_join(lines, "\n"))


def evolution() -> Column:
    """Format the quarterly reports as a bulleted list in source order; null if there are none."""

    def format_report(report: Column) -> Column:
        quarter = map_lookup(report.literal, QUARTERS)
        state = map_lookup(report.estat, QUARTER_STATES)
        return F.concat_ws(
            "",
            F.lit("* "),
            quarter,
            F.lit(": "),
            state,
            F.lit(" / "),
            report.valor,
            F.lit("%"),
        )

    return F.when(
        has_elements("l_trimestres"),
        F.array_join(F.transform("l_trimestres", format_report), "\n"),
    )


def date_members() -> Column:
    """Serialize the dates as JSON members. Omitted if ``l_dates`` is null or empty, as nulls would erase stored dates."""
    dates = date_fields()
    members = to_json_members(
        custom_field_date_data_inici_prevista=dates["planned_start"],
        custom_field_date_data_final_prevista=dates["planned_end"],
        starts_at=dates["starts_at"],
        ends_at=dates["ends_at"],
    )
    return F.when(has_elements("l_dates"), members)


def evolution_member() -> Column:
    return F.when(
        has_elements("l_trimestres"),
        to_json_members(custom_field_paragraph_l_trimestres=evolution()),
    )


def comments_member() -> Column:
    return F.when(
        has_elements("l_comentaris"),
        to_json_members(custom_field_paragraph_l_comentaris=comments()),
    )

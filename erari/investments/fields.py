"""Mapping of project content to form fields: plain values, vocabulary selections and table cells."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.dates import format_iso_date, project_day
from erari.functions.json_values import (
    variant_to_array,
    as_number,
    variant_to_map,
    as_string,
    as_text,
    member,
)
from erari.functions.text import is_blank
from erari.investments.content import PROJECT_KEY
from erari.investments.form import DATE, LOCALIZED, Field, Form, build_fields_literal
from erari.investments.vocabularies import BY_EXTERNAL_ID, BY_NAME, with_term_id
from erari.operators.reshape import with_column_evaluated_once

# Source placeholder values to rewrite, as (field uid, placeholder, replacement).
VALUE_REWRITES = (("estat", "-", "Creat"), ("wkt", "POINT( )", None))
# The state history table. Its rows are sorted by code, and each row's code and name identify its term.
STATE_HISTORY_UID = "estats"


def explode_fields(projects: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per project and field, with the field definition and the ``value`` of its source key."""
    values = F.transform(
        build_fields_literal(fields),
        lambda field: F.struct(
            field.alias("field"), F.col("content")[field.source_key].alias("value")
        ),
    )
    return projects.select(*PROJECT_KEY, F.inline(values)).select(
        *PROJECT_KEY, "field.*", "value"
    )


def apply_value_rewrites(uid: Column, text: Column) -> Column:
    rewrite = F.when(F.lit(False), None)
    for field_uid, placeholder, replacement in VALUE_REWRITES:
        rewrite = rewrite.when((uid == field_uid) & (text == placeholder), replacement)
    return rewrite.otherwise(text)


def _normalize_date_text(text: Column) -> Column:
    """Normalize a date string to ``yyyy-MM-dd``. Blank text is unchanged, and unparseable text becomes null."""
    return F.when(is_blank(text), text).otherwise(format_iso_date(project_day(text)))


def normalize_plain_field(uid: Column, field_type: Column, text: Column) -> Column:
    """Normalize a plain field's string value: format dates, and apply ``VALUE_REWRITES`` to other field types."""
    return F.when(field_type == DATE, _normalize_date_text(text)).otherwise(
        apply_value_rewrites(uid, text)
    )


def field_values(projects: DataFrame, form: Form) -> DataFrame:
    """Return one row per project and plain, localized or date field, including fields with no value."""
    field_type = F.col("field_type")
    return (
        explode_fields(projects, form.plain_fields)
        .withColumn("text", as_string(F.col("value")))
        .select(
            *PROJECT_KEY,
            "uid",
            field_type,
            F.when(field_type == LOCALIZED, "ca").alias("locale"),
            normalize_plain_field(F.col("uid"), field_type, F.col("text")).alias(
                "text_value"
            ),
            F.when(field_type != DATE, as_number(F.col("value"))).alias("number_value"),
        )
    )


def term_links(projects: DataFrame, form: Form, custom_fields: DataFrame) -> DataFrame:
    """Return one row per term a project selects, matched by external id in multiple-choice fields and otherwise by name."""
    is_multiple = F.col("is_multiple")
    item = F.col("item")
    choices = F.when(is_multiple, variant_to_array(F.col("value"))).otherwise(
        F.array("value")
    )
    name = F.when(is_multiple, as_text(member(item, "nom"))).otherwise(
        apply_value_rewrites(F.col("uid"), as_text(item))
    )
    items = explode_fields(projects, form.vocabulary_fields).select(
        "*", F.posexplode(choices).alias("position", "item")
    )
    links = (
        with_column_evaluated_once(items, "source_name", name)
        .filter(is_multiple | ~is_blank("source_name"))
        .withColumn("source_id", F.when(is_multiple, as_text(member(item, "id"))))
        .select(
            *PROJECT_KEY,
            "uid",
            (F.col("position") + 1).alias("item_no"),
            "vocabulary_id",
            "source_id",
            "source_name",
            F.when(is_multiple, BY_EXTERNAL_ID).otherwise(BY_NAME).alias("matched_by"),
            F.when(is_multiple, F.col("source_id"))
            .otherwise(F.col("source_name"))
            .alias("term_key"),
        )
    )
    return with_term_id(links, custom_fields)


def table_cells(projects: DataFrame, form: Form, custom_fields: DataFrame) -> DataFrame:
    """Explode each table row into one row per configured column present. A row with none yields a null ``column_id``."""
    is_history = F.col("uid") == STATE_HISTORY_UID
    rows = F.col("rows")
    row = F.col("row")
    cell = F.col("cell")
    sort_keys = F.sort_array(
        F.transform(
            rows,
            lambda table_row, i: F.struct(
                F.when(is_history, as_text(member(table_row, "codi"))), i.alias("no")
            ),
        )
    )

    def is_state_name(column_id: Column) -> Column:
        return is_history & (column_id == "nom")

    present_columns = F.map_filter(
        "column_types",
        lambda name, _: is_state_name(name) | F.map_contains_key(row, name),
    )
    state_term = F.to_variant_object(
        F.struct(row["codi"].alias("id"), row["nom"].alias("nom"))
    )
    is_term = F.col("column_type").eqNullSafe("vocabulary")
    is_date = F.col("column_type").eqNullSafe(DATE)
    text = (
        F.when(is_term, as_text(member(cell, "nom")))
        .when(is_date, _normalize_date_text(F.col("text")))
        .otherwise(F.col("text"))
    )
    cells = (
        explode_fields(projects, form.table_fields)
        .withColumn("rows", variant_to_array(F.col("value")))
        .select(
            "*",
            F.posexplode(
                F.transform(sort_keys, lambda key: variant_to_map(rows[key.no]))
            ).alias("position", "row"),
        )
        .select("*", F.explode_outer(present_columns).alias("column_id", "column_type"))
        .withColumn(
            "cell",
            F.when(is_state_name(F.col("column_id")), state_term).otherwise(
                row[F.col("column_id")]
            ),
        )
        .withColumn("text", as_string(cell))
        .select(
            *PROJECT_KEY,
            "uid",
            (F.col("position") + 1).alias("row_no"),
            "column_id",
            text.alias("text_value"),
            F.when(~is_term & ~is_date, as_number(cell)).alias("number_value"),
            F.when(is_term, F.col("column_vocabularies")[F.col("column_id")]).alias(
                "vocabulary_id"
            ),
            F.when(is_term, as_text(member(cell, "id"))).alias("source_id"),
            F.lit(BY_EXTERNAL_ID).alias("matched_by"),
        )
        .withColumn(
            "term_key", F.when(F.col("vocabulary_id").isNotNull(), F.col("source_id"))
        )
    )
    return with_term_id(cells, custom_fields)

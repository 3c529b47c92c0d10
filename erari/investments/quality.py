"""Data quality and schema drift checks for investment sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.dates import project_day
from erari.functions.json_values import as_string, as_text, is_json_null
from erari.functions.text import is_blank
from erari.investments.content import value
from erari.investments.form import Form, build_fields_literal
from erari.sources.lookups import Pairs


def is_unknown_key(key: Column, source_keys: Pairs) -> Column:
    return ~key.isin([source for source, _ in source_keys])


def count_unknown_keys(projects: DataFrame, source_keys: Pairs) -> DataFrame:
    """Count unmapped content keys per organization. These are often the first sign of schema drift."""
    unknown_content = F.map_filter(
        "content", lambda key, _: is_unknown_key(key, source_keys)
    )
    return (
        projects.select(
            "organization_id", F.explode(unknown_content).alias("json_key", "value")
        )
        .groupBy("organization_id", "json_key")
        .agg(
            F.count("*").alias("projects"),
            F.count_if(is_json_null(F.col("value"))).alias("null_values"),
        )
    )


def unknown_keys(counts: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`count_unknown_keys` across organizations."""
    return counts.groupBy("json_key").agg(
        F.sum("projects").alias("projects"),
        F.sum("null_values").alias("null_values"),
        F.count("*").alias("organizations"),
    )


def index_violations(entries: DataFrame) -> DataFrame:
    """Return violations for index documents that are unreadable or contain an entry without an id."""
    rule = F.when(~F.col("readable"), "unreadable_index").when(
        F.isnotnull("position") & F.isnull("project_id"), "entry_without_id"
    )
    subject = F.col("document_id").cast("string")
    return (
        entries.select("organization_id", rule.alias("rule"), subject.alias("subject"))
        .dropna()
        .distinct()
    )


def find_violations(entries: DataFrame, files: DataFrame, form: Form) -> DataFrame:
    """Validate index entries and joined detail files. Return one row per organization, violated rule and subject."""

    def build_violation(rule: str, subject: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), subject.alias("subject"))

    def has_invalid_date(field: Column) -> Column:
        raw_value = F.col("content")[field.source_key]
        return (
            ~is_blank(raw_value.try_cast("string"))
            & project_day(as_string(raw_value)).isNull()
        )

    project_id = F.col("project_id")
    file_violation = (
        F.when(
            project_id.isNull(), build_violation("orphan_detail", F.col("file_name"))
        )
        .when(F.isnull("fetched_at"), build_violation("missing_detail", project_id))
        .when(F.isnull("content"), build_violation("unreadable_detail", project_id))
        .when(
            as_text(value("codi")).isNull(), build_violation("missing_code", project_id)
        )
    )
    date_violations = F.transform(
        F.filter(build_fields_literal(form.date_fields), has_invalid_date),
        lambda field: build_violation(
            "bad_date", F.concat_ws(":", project_id, field.uid)
        ),
    )
    violations = files.select(
        "organization_id",
        F.inline(F.array_compact(F.concat(F.array(file_violation), date_violations))),
    )
    return violations.distinct().unionByName(index_violations(entries))

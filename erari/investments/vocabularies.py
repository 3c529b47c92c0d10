"""Resolve source values to the portal's vocabulary terms and create missing terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.operators.merge import with_new_ids
from erari.operators.reshape import prepare_for_skew_join, explode_variants

BY_EXTERNAL_ID, BY_NAME = "external_id", "name"
# Natural key of a created term, shared across all organizations and fields.
TERM_KEY = ("vocabulary_id", "matched_by", "term_key")


def _explode_field_terms(custom_fields: DataFrame) -> DataFrame:
    return custom_fields.select(
        "*", F.posexplode("vocabulary_terms").alias("position", "term")
    ).select(
        "uid",
        F.coalesce("vocabulary_id", F.get("vocabulary_ids", 0)).alias("vocabulary_id"),
        "position",
        F.col("term.id").alias("term_id"),
        "term.external_id",
        "term.name",
        F.col("term.name_translations.ca").alias("name_ca"),
    )


def with_term_id(term_uses: DataFrame, custom_fields: DataFrame) -> DataFrame:
    """Add ``is_matched`` and ``term_id``, using the first term of field ``uid`` that matches ``term_key``.

    A matched term can still have a null id. Terms are exploded to one row per lookup key, so matching
    on either name is a plain equi-join.
    """
    join_keys = ["uid", "matched_by", "term_key"]
    match_rules = [
        (BY_EXTERNAL_ID, "external_id"),
        (BY_NAME, "name"),
        (BY_NAME, "name_ca"),
    ]
    first_matches = (
        _explode_field_terms(custom_fields)
        .select(
            "*",
            explode_variants(
                {"matched_by": method, "term_key": F.col(column)}
                for method, column in match_rules
            ),
        )
        .groupBy(*join_keys)
        .agg(F.min_by("term_id", "position").alias("term_id"))
    )
    joined = term_uses.join(
        prepare_for_skew_join(first_matches.withColumn("is_matched", F.lit(True))),
        join_keys,
        "left",
    )
    return joined.select(
        *term_uses.columns, "term_id", F.isnotnull("is_matched").alias("is_matched")
    )


def get_form_terms(custom_fields: DataFrame) -> DataFrame:
    """Return the terms defined in the form, deduplicated across fields that share a vocabulary."""
    null_key = F.lit(None).cast("string")
    return (
        _explode_field_terms(custom_fields)
        .drop("uid")
        .distinct()
        .withColumns({"matched_by": null_key, "term_key": null_key})
    )


def get_created_terms(vocabularies: DataFrame) -> DataFrame:
    """Return the keys and ids of the terms that earlier runs added to the vocabulary table."""
    return vocabularies.dropna(subset=["term_key"]).select(*TERM_KEY, "term_id")


def find_new_terms(term_uses: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Return one row with a ``new_term_id`` for each unmatched term in use that has not been created yet."""
    missing_terms = (
        term_uses.filter(~F.col("is_matched"))
        .dropna(subset=list(TERM_KEY))
        .groupBy(*TERM_KEY)
        .agg(
            F.min("text_value").alias("name_ca"),
            F.count("*").alias("uses"),
            F.count_distinct("organization_id").alias("organizations"),
        )
        .join(get_created_terms(vocabularies), list(TERM_KEY), "left_anti")
    )
    return with_new_ids(
        missing_terms, TERM_KEY, "term_id", vocabularies
    ).withColumnRenamed("term_id", "new_term_id")


def to_vocabulary_rows(terms: DataFrame) -> DataFrame:
    """Convert :func:`find_new_terms` output to vocabulary rows. They have no ``position``, so they follow the form's terms."""
    return terms.select(
        *TERM_KEY,
        F.col("new_term_id").alias("term_id"),
        F.when(F.col("matched_by") == BY_EXTERNAL_ID, F.col("term_key")).alias(
            "external_id"
        ),
        F.col("name_ca").alias("name"),
        "name_ca",
    )

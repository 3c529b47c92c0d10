"""Synchronize the portal's investment projects with the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.operators.merge import with_stored_id
from erari.operators.reshape import prepare_for_skew_join

PUBLIC_CODE_KEY = ("organization_id", "external_id")
REJECT = "reject"
SUPERSEDED = "superseded"
UPDATE = "update"
CREATE = "create"


def filter_stored_investments(stored_projects: DataFrame) -> DataFrame:
    return stored_projects.filter(F.isnull("plan_name")).drop("plan_name")


def classify_upsert_actions(documents: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each project's ``action`` and, for updates, the target ``stored_id``.

    The portal identifies projects by public code, so projects without one are rejected. If several
    share a code, all but the last listed are superseded.
    """
    last_listed = documents.groupBy(*PUBLIC_CODE_KEY).agg(
        F.max("listed_at").alias("last_listed")
    )
    codes = prepare_for_skew_join(
        with_stored_id(last_listed, stored, PUBLIC_CODE_KEY, "stored_id")
    )
    action = (
        F.when(F.isnull("external_id"), REJECT)
        .when(F.col("listed_at") < F.col("last_listed"), SUPERSEDED)
        .when(F.isnotnull("stored_id"), UPDATE)
        .otherwise(CREATE)
    )
    return (
        documents.join(codes, list(PUBLIC_CODE_KEY), "left")
        .withColumn("action", action)
        .select(
            *documents.columns,
            "action",
            F.when(F.col("action") == UPDATE, F.col("stored_id")).alias("stored_id")
        )
    )


def build_outbox(actions: DataFrame) -> DataFrame:
    """Filter the output of :func:`classify_upsert_actions` to the creates and updates to send to the portal."""
    return actions.filter(F.col("action").isin(CREATE, UPDATE))


def get_listed_codes(
    entries: DataFrame, kept_codes: DataFrame | None = None
) -> DataFrame:
    """Return the distinct public codes from all index entries and any manually retained ``kept_codes``."""
    codes = entries.select(
        "organization_id", F.col("code").alias("external_id")
    ).dropna()
    return (codes if kept_codes is None else codes.unionByName(kept_codes)).distinct()


def check_index_readability(entries: DataFrame) -> DataFrame:
    """Return, for each organization with index documents, whether all of them are ``readable``."""
    return entries.groupBy("organization_id").agg(F.min("readable").alias("readable"))


def deletions(entries: DataFrame, codes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the highest ``stored_id`` and the number of ``copies`` for each stored code that is not in ``codes``.

    Organizations with a missing or partly unreadable index are skipped, since removals cannot be confirmed.
    """
    return (
        stored.groupBy(*PUBLIC_CODE_KEY)
        .agg(F.max("stored_id").alias("stored_id"), F.count("*").alias("copies"))
        .join(codes, list(PUBLIC_CODE_KEY), "left_anti")
        .join(
            prepare_for_skew_join(check_index_readability(entries).filter("readable")),
            "organization_id",
            "left_semi",
        )
        .select("stored_id", *PUBLIC_CODE_KEY, "copies")
    )

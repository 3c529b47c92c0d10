"""Provider jobs and reports over a folder of input tables. Jobs write to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from erari.providers import identity, jobs, spending
from erari.sources.inputs import Inputs
from erari.workspace import scratch_folder


def ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization's top ten providers by yearly spending."""
    return spending.rank_providers(Inputs(spark, folder).table("invoice_rows"))


def concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return provider concentration metrics for each organization's yearly spending."""
    return spending.concentration(Inputs(spark, folder).table("invoice_rows"))


def rolling_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days on which a provider's rolling one-year total of small invoices reaches the tender threshold."""
    return spending.compute_rolling_spend(Inputs(spark, folder).table("invoice_rows"))


def count_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate yearly distinct provider counts per organization, region and country."""
    return jobs.update_provider_counts(Inputs(spark, folder), scratch_folder(spark))


def directory(spark: SparkSession, folder: str) -> DataFrame:
    """Return one record per provider, with its most frequent name and invoice statistics."""
    return jobs.rebuild_directory(Inputs(spark, folder), scratch_folder(spark))


def identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the tax ids that belong to the same provider, linked transitively by shared names."""
    return identity.find_identity_groups(Inputs(spark, folder).table("invoice_rows"))


def name_near_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of provider names that are likely variants of the same name."""
    return identity.find_similar_names(Inputs(spark, folder).table("invoice_rows"))

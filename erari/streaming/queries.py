"""Queries that replay input tables through the streaming jobs in micro-batches, writing to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from erari.sources.inputs import Inputs
from erari.streaming import jobs
from erari.workspace import scratch_folder


def invoice_load(spark: SparkSession, folder: str) -> DataFrame:
    """Return the invoice table, with each cleaned row appended exactly once."""
    return jobs.INVOICE_LOAD.replay(Inputs(spark, folder), scratch_folder(spark)).drop(
        "batch_id"
    )


def invoice_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly invoice totals, with earlier months updated as late invoices arrive."""
    return jobs.INVOICE_TOTALS.replay(Inputs(spark, folder), scratch_folder(spark))


def invoice_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of duplicate invoice rows, regardless of the time between deliveries."""
    duplicates = jobs.INVOICE_DUPLICATES.replay(
        Inputs(spark, folder), scratch_folder(spark)
    )
    return duplicates.select(
        "first_row_id",
        "last_row_id",
        "organization_id",
        "copies",
        "first_received_at",
        "last_received_at",
    )


def invoice_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each invoice with the budget codes of its latest booking, regardless of arrival order."""
    return jobs.INVOICE_BOOKINGS.replay(Inputs(spark, folder), scratch_folder(spark))


def budget_execution(spark: SparkSession, folder: str) -> DataFrame:
    """Return running totals of planned, updated and executed amounts per budget chapter."""
    return jobs.BUDGET_EXECUTION.replay(Inputs(spark, folder), scratch_folder(spark))


def costs_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cost records from the latest well-formed file received for each year."""
    return jobs.COSTS_REFRESH.replay(Inputs(spark, folder), scratch_folder(spark))


def investment_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest state of each investment project, handling out-of-order downloads."""
    return jobs.INVESTMENT_UPSERT.replay(Inputs(spark, folder), scratch_folder(spark))

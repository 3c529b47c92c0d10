"""Run dataset jobs and reports against a folder of input tables. Jobs write to a scratch folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.datasets import jobs, reports
from erari.datasets.columns import unpivot_columns
from erari.operators.reshape import union_all
from erari.sources.inputs import Inputs
from erari.workspace import scratch_folder


def costs_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load costs for all years and return one row per non-null cell."""
    return unpivot_columns(
        jobs.load_costs(Inputs(spark, folder), scratch_folder(spark)), jobs.COSTS_KEY
    )


def debt_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three debt tables and return one row per non-null cell."""
    tables = jobs.load_debt(Inputs(spark, folder), scratch_folder(spark))
    return union_all(
        unpivot_columns(df, jobs.DEBT_KEY).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def upload_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the upload request for each current costs and debt file, with its payload size and checksum."""
    return jobs.queue_uploads(Inputs(spark, folder), scratch_folder(spark)).drop(
        "payload"
    )


def format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each download's encoding and CSV format, and flag the latest valid version of each file."""
    return jobs.check_formats(Inputs(spark, folder), scratch_folder(spark))


def source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which sources are stale because their latest downloads are malformed."""
    inputs = Inputs(spark, folder)
    return reports.check_source_freshness(
        inputs.table("source_files"), inputs.lookups.quote_repairs
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the columns of the costs and debt files to detect schema drift and empty columns."""
    return reports.profile_columns(Inputs(spark, folder).table("source_files"))


def costs_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's annual cost, cost per capita and year-over-year change."""
    inputs = Inputs(spark, folder)
    return reports.compute_yearly_cost_change(
        inputs.table("source_files"), inputs.table("populations")
    )


def debt_burden(spark: SparkSession, folder: str) -> DataFrame:
    """Return each organization's annual debt, debt per capita and ratio of debt to operating revenue."""
    inputs = Inputs(spark, folder)
    return reports.compute_debt_burden(
        inputs.table("source_files"),
        inputs.table("budget_rows"),
        inputs.table("populations"),
    )

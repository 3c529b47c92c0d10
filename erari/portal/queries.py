"""Preview what the jobs would send for a folder of input tables, without contacting a portal."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from erari.budgets import jobs as budgets
from erari.invoices import jobs as invoices
from erari.portal.delivery import PortalClient
from erari.portal.jobs import deliver_all
from erari.portal.outboxes import stored_announcements
from erari.portal.sending import RateLimit
from erari.portal.transport import DryRunTransport
from erari.sources.inputs import Inputs
from erari.sources.intake import split_into_two_runs
from erari.workspace import run_concurrently, scratch_folder


def dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a delivery and return a receipt for every request in each wave. No requests leave the cluster."""
    client = PortalClient(
        DryRunTransport(), scratch_folder(spark), RateLimit(requests_per_second=None)
    )
    return deliver_all(Inputs(spark, folder), client).drop(
        "version", "answer", "uploaded", "updated_projects"
    )


def load_announcements(spark: SparkSession, folder: str) -> DataFrame:
    """Return the announcements produced by two successive runs of the budget and invoice jobs."""
    output = scratch_folder(spark)
    for run_no, inputs in enumerate(split_into_two_runs(Inputs(spark, folder)), 1):
        jobs = (budgets.refresh_budgets, invoices.refresh_invoices)
        run_concurrently(
            spark, *(partial(job, inputs, output, run_no=run_no) for job in jobs)
        )
    return stored_announcements(spark, output).drop("file_ids", "module")

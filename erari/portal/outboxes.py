"""Deliver the dataset uploads and announcements that other jobs write to their outboxes.

Both consist of many short queues. Each queue is sent in order and stops at its first failure without blocking
the others; the next run resumes from there. Every run also stores a report of the requests still pending.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.budgets import jobs as budgets
from erari.invoices import jobs as invoices
from erari.operators.reshape import union_all
from erari.portal import requests
from erari.portal.delivery import DELIVERED, PortalClient
from erari.portal.requests import Endpoints
from erari.sinks.announcements import AnnouncementOutbox
from erari.sinks.tables import Table
from erari.workspace import materialize

DATASET_RECEIPTS = Table("dataset_receipts", key=["subject"])
PENDING_UPLOADS = Table("waiting_uploads", key=["scope"])
ANNOUNCEMENT_RECEIPTS = Table("announcement_receipts", key=["subject"])
PENDING_CALLS = Table("waiting_calls", key=["scope"])


def deliver_datasets(
    outbox: DataFrame, courier: PortalClient, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Upload the files in ``datasets.jobs.UPLOAD_OUTBOX``, sending each dataset's replacement before its appends.

    Returns a receipt for every queued request. A new year is simply appended. Appends cannot be
    rolled back, so if a previously sent file has changed, its whole dataset is resent.
    """
    courier = replace(courier, receipts=DATASET_RECEIPTS)
    uploads = materialize(requests.build_dataset_requests(outbox, endpoints))
    courier.start_over_changed(uploads)
    files = outbox.select(
        requests.subject(requests.UPLOAD_KEY).alias("upload_id"),
        F.col("payload").alias("file"),
    )
    return _report_pending(
        PENDING_UPLOADS, courier, courier.deliver(uploads, files, in_turn=True)
    )


def deliver_announcements(
    outbox: DataFrame, courier: PortalClient, endpoints: Endpoints = Endpoints()
) -> DataFrame:
    """Publish the :func:`stored_announcements` and invalidate cached pages. Returns a receipt for every call.

    Calls for the same organization and event are sent in run order, with the activity call before
    the cache invalidation. No calls are merged or dropped.
    """
    courier = replace(courier, receipts=ANNOUNCEMENT_RECEIPTS)
    calls = requests.build_outbox_announcement_requests(outbox, endpoints)
    return _report_pending(PENDING_CALLS, courier, courier.deliver(calls, in_turn=True))


def stored_announcements(
    spark: SparkSession,
    output: str,
    outboxes: Sequence[AnnouncementOutbox] = (
        budgets.NOTIFICATIONS,
        invoices.ANNOUNCEMENTS,
    ),
) -> DataFrame:
    """Read all announcements queued so far. Jobs write them as their last step, so the data is already stored."""
    return union_all(
        outbox.read(spark, output).withColumn("module", F.lit(outbox.folder))
        for outbox in outboxes
    )


def _report_pending(
    pending_table: Table, courier: PortalClient, receipts: DataFrame
) -> DataFrame:
    undelivered = receipts.filter(F.col("outcome") != DELIVERED)
    courier.table(receipts.sparkSession, pending_table).replace(
        undelivered, cleared=receipts
    )
    return receipts

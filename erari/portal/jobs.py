"""Job that delivers investments and plans to the portal in dependency order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.investments import documents, sync
from erari.investments.content import PROJECT_KEY
from erari.investments.jobs import DEFAULT_COLLECTION, PreparedSource, prepare_source
from erari.investments.vocabularies import TERM_KEY, get_created_terms
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.plans.jobs import read_plans
from erari.plans.requests import DEFAULT_PAGE_SIZE, build_paged_requests
from erari.portal import requests
from erari.portal.delivery import DELIVERED, PortalClient
from erari.portal.requests import Endpoints
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.workspace import run_concurrently, materialize, materialize_with_metrics


def deliver_all(
    inputs: Inputs,
    courier: PortalClient,
    selection: Selection = SELECT_ALL,
    endpoints: Endpoints = Endpoints(),
    collection_id: str = DEFAULT_COLLECTION,
    page_size: int = DEFAULT_PAGE_SIZE,
    kept_codes: DataFrame | None = None,
    template: str = documents.EMPTY_TEMPLATE,
) -> DataFrame:
    """Deliver requests in sequential waves and return all receipts.

    Terms and attachments are sent first, since projects reference the ids and URLs that the portal
    returns. Deletions follow the projects. Each plan continues as long as its own pages are
    accepted. An organization's update is announced once all its requests for a module are delivered.
    A failure therefore blocks only the requests that depend on it.
    """

    def build_plan_pages() -> tuple[DataFrame, dict]:
        plans = read_plans(inputs, courier.output, selection)
        pages, page_metrics = materialize_with_metrics(
            build_paged_requests(plans, page_size), last_wave=F.max("wave")
        )
        return requests.add_plan_version(pages), page_metrics

    def deliver_wave(**request_groups: DataFrame) -> None:
        receipts = courier.deliver(
            {
                requests.REQUEST_KINDS[group]: request_groups[group]
                for group in request_groups
            },
            prepared.upload_records,
        )
        wave_receipts.append(receipts.withColumn("wave", F.lit(len(wave_receipts))))

    def build_next_plan_requests() -> DataFrame:
        return _hold_blocked_requests(
            wave_receipts[-1:],
            requests.plan_requests(pages, len(wave_receipts), endpoints),
        )

    wave_receipts: list[DataFrame] = []
    prepared, (pages, page_metrics) = run_concurrently(
        inputs.spark,
        lambda: prepare_source(inputs, courier.output, selection, collection_id),
        build_plan_pages,
    )
    stored_projects = sync.filter_stored_investments(inputs.table("stored_projects"))
    deliver_wave(
        terms=requests.build_term_requests(prepared.vocabularies, endpoints),
        attachments=requests.build_attachment_requests(prepared.attachments, endpoints),
        plans=requests.plan_requests(pages, 0, endpoints),
    )
    actions = sync.classify_upsert_actions(
        materialize(documents.select_public_codes(prepared.projects)), stored_projects
    )
    outbox = _resolve_project_documents(prepared, wave_receipts[0], template).join(
        sync.build_outbox(actions), list(PROJECT_KEY), "left_semi"
    )
    deliver_wave(
        projects=requests.project_requests(outbox, endpoints),
        plans=build_next_plan_requests(),
    )
    deletions = sync.deletions(
        prepared.entries,
        sync.get_listed_codes(prepared.entries, kept_codes),
        stored_projects,
    )
    deliver_wave(
        projects=_hold_blocked_requests(
            wave_receipts, requests.deletion_requests(deletions, endpoints)
        ),
        plans=build_next_plan_requests(),
    )
    while len(wave_receipts) <= (page_metrics["last_wave"] or 0):
        deliver_wave(plans=build_next_plan_requests())
    deliver_wave(
        updates=_hold_blocked_requests(
            wave_receipts,
            requests.build_announcement_requests(union_all(wave_receipts), endpoints),
            ["organization_id", "module"],
        )
    )
    return union_all(wave_receipts)


def _hold_blocked_requests(
    wave_receipts: Sequence[DataFrame],
    pending: DataFrame,
    join_keys: Sequence[str] = ("scope",),
) -> DataFrame:
    """Mark requests as not ready if they match an undelivered request from an earlier wave on ``join_keys``."""
    undelivered = union_all(wave_receipts).filter(F.col("outcome") != DELIVERED)
    blocked_keys = prepare_for_skew_join(
        undelivered.select(*join_keys, F.lit(True).alias("blocked")).distinct()
    )
    return (
        pending.join(blocked_keys, list(join_keys), "left")
        .withColumn("ready", F.isnull("blocked"))
        .drop("blocked")
    )


def _resolve_project_documents(
    prepared: PreparedSource, receipts: DataFrame, template: str
) -> DataFrame:
    """Build the project documents using the term ids and attachment URLs assigned by the portal."""

    def join_receipts(
        df: DataFrame, key_columns: Sequence[str], kind: str
    ) -> DataFrame:
        delivered = receipts.filter(
            (F.col("kind") == kind) & (F.col("outcome") == DELIVERED)
        )
        with_subject = df.withColumn("subject", requests.subject(key_columns))
        return with_subject.join(
            delivered.select("subject", "answer", "uploaded"), "subject", "left"
        )

    terms = join_receipts(get_created_terms(prepared.vocabularies), TERM_KEY, "term")
    terms = materialize(
        terms.select(*TERM_KEY, F.col("answer").try_cast("bigint").alias("term_id"))
    )
    uploads = join_receipts(prepared.attachments, requests.ATTACHMENT_KEY, "attachment")
    files = documents.join_upload_responses(
        prepared.attachments, uploads.select(*documents.ATTACHMENT_KEY, "uploaded.*")
    )
    return documents.build_project_documents(
        prepared.projects, prepared.form, prepared.term_uses, terms, files, template
    )

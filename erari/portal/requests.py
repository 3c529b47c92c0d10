"""Build a DataFrame for each kind of portal request, with its subject, path and body.

``subject`` identifies the portal resource that a request changes, and ``version`` its target
state. A request that is not ``ready`` depends on one that has not been delivered; ``scope``
groups the requests that may depend on each other. ``answer_path`` is the JSON path of a required
response value that later requests need. If ``upload_id`` is set, that file is attached at send time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.datasets.uploads import DATASET_KEY
from erari.functions.json_values import to_json_record
from erari.investments.content import PROJECT_KEY
from erari.investments.sync import PUBLIC_CODE_KEY
from erari.investments.vocabularies import TERM_KEY
from erari.plans.projects import PLAN_KEY
from erari.workspace import materialize

INVESTMENTS = "investments"
PLANS = "plans"
DATASETS = "datasets"
ATTACHMENT_KEY = (*PROJECT_KEY, "file_name", "file_sha256")
UPLOAD_KEY = (*DATASET_KEY, "request_no")
PUBLISH_ACTIVITY = "publish_activity"
CLEAR_CACHE = "clear_cache"
# Request kinds by subject type. Each type has a different key, so subjects never collide across types.
REQUEST_KINDS = {
    "terms": ("term",),
    "attachments": ("attachment",),
    "projects": ("project", "deletion"),
    "plans": ("plan",),
    "updates": ("activity", "cache"),
}
# The events that notify the portal's subscribers of an update.
_EVENTS = {INVESTMENTS: "investments_projects_updated", PLANS: "plans_projects_updated"}


@dataclass(frozen=True)
class Endpoints:
    """The portal's URL path templates. Placeholders are filled from the request's columns."""

    terms: str = "/admin/api/vocabularies/{vocabulary_id}/terms"
    attachments: str = "/organizations/{organization_id}/attachments"
    projects: str = "/organizations/{organization_id}/projects"
    project: str = "/organizations/{organization_id}/projects/{stored_id}"
    plan: str = "/organizations/{organization_id}/plans/{plan_name}"
    dataset: str = "/organizations/{organization_id}/datasets/{slug}"
    activities: str = "/organizations/{organization_id}/activities"
    cache: str = "/organizations/{organization_id}/caches/{module}"


def subject(key: Sequence[str]) -> Column:
    return to_json_record(**{name: F.col(name) for name in key})


def aggregate_version_hash(*columns: str) -> Column:
    """Return an order-independent aggregate hash that changes when any row in the group changes."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")


def render_path(template: str) -> Column:
    """Fill a path template's placeholders with URL-encoded column values."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if column:
            parts.append(
                F.replace(
                    F.url_encode(F.col(column).cast("string")), F.lit("+"), F.lit("%20")
                )
            )
    return F.concat(*parts)


def _build_requests(
    rows: DataFrame,
    kind: str,
    key: Sequence[str],
    method: str,
    endpoint: str,
    **given: Column
) -> DataFrame:
    """Convert rows to requests. ``given`` supplies the ``body`` and any other added or overridden columns."""
    defaults = {
        "module": F.lit(INVESTMENTS),
        "organization_id": F.col("organization_id"),
        **dict.fromkeys(
            ["scope", "body", "upload_id", "answer_path"], F.lit(None).cast("string")
        ),
        "file_chars": F.lit(0).cast("bigint"),
        "ready": F.lit(True),
        "version": F.lit(""),
    }
    derived_columns = {
        "scope": F.concat_ws("/", "module", "organization_id", "scope"),
        "body_bytes": F.octet_length("body") + F.col("file_chars"),
        "version": F.sha2(F.concat_ws(" ", "version", "method", "path", "body"), 256),
    }
    return rows.select(
        F.lit(kind).alias("kind"),
        subject(key).alias("subject"),
        F.lit(method).alias("method"),
        render_path(endpoint).alias("path"),
        *(value.alias(name) for name, value in {**defaults, **given}.items()),
    ).withColumns(derived_columns)


def build_term_requests(vocabularies: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build one request per created term. Vocabularies are shared, so these requests have no organization."""
    term = F.struct(
        F.struct(F.col("name_ca").alias("ca")).alias("name_translations"), "external_id"
    )
    return _build_requests(
        vocabularies.dropna(subset=["term_key"]),
        "term",
        TERM_KEY,
        "POST",
        endpoints.terms,
        body=F.to_json(F.struct(term.alias("term"))),
        answer_path=F.lit("$.id"),
        organization_id=F.lit(None).cast("bigint"),
    )


def build_attachment_requests(manifest: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build one request per attachment, deduplicating files that a project lists more than once."""
    metadata = F.struct(
        "collection_id", "description", "name", "upload_id", "file_chars"
    )
    files = manifest.groupBy(*ATTACHMENT_KEY).agg(
        F.min_by(metadata, F.struct("target", "item_no")).alias("first")
    )
    attachment = F.struct(
        "file_name", "collection_id", "description", "name", F.lit("").alias("file")
    )
    return _build_requests(
        files.select(*ATTACHMENT_KEY, "first.*"),
        "attachment",
        ATTACHMENT_KEY,
        "POST",
        endpoints.attachments,
        body=to_json_record(attachment=attachment),
        answer_path=F.lit("$.attachment.url"),
        **{name: F.col(name) for name in ("upload_id", "file_chars")},
    )


def embed_file_in_body(body: Column, file_text: Column) -> Column:
    """Insert ``file_text`` into an attachment body's empty ``file`` field, which must be the last field."""
    body_prefix = F.left(body, F.length(body) - len('"file":""}}'))
    return F.concat(
        body_prefix, F.substr(to_json_record(file=file_text), F.lit(2)), F.lit("}")
    )


def project_requests(outbox: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build project requests. The portal upserts by public code, so creates and updates share an endpoint."""
    return _build_requests(
        outbox,
        "project",
        PUBLIC_CODE_KEY,
        "POST",
        endpoints.projects,
        body=F.col("document"),
        ready=F.col("is_complete"),
    )


def deletion_requests(deletions: DataFrame, endpoints: Endpoints) -> DataFrame:
    return _build_requests(
        deletions, "deletion", PUBLIC_CODE_KEY, "DELETE", endpoints.project
    )


def add_plan_version(pages: DataFrame) -> DataFrame:
    """Add a plan-level ``version``. A plan may be reset, so all its pages are resent when any page changes."""
    versions = pages.groupBy(*PLAN_KEY).agg(
        aggregate_version_hash("wave", "page_no", "body").alias("version")
    )
    return pages.join(materialize(versions), list(PLAN_KEY))


def plan_requests(pages: DataFrame, wave: int, endpoints: Endpoints) -> DataFrame:
    """Build the requests for one ``wave`` of the pages returned by :func:`add_plan_version`."""
    return _build_requests(
        pages.filter(F.col("wave") == wave),
        "plan",
        [*PLAN_KEY, "wave", "page_no"],
        "PUT",
        endpoints.plan,
        module=F.lit(PLANS),
        scope=F.col("plan_name"),
        body=F.col("body"),
        version=F.col("version"),
    )


def build_announcement_requests(receipts: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build an update event and a cache invalidation request for each organization and module in ``receipts``."""
    key = ["organization_id", "module"]
    updates = (
        receipts.dropna(subset=key)
        .groupBy(*key)
        .agg(aggregate_version_hash("idempotency_key").alias("version"))
    )
    overrides = {"module": F.col("module"), "version": F.col("version")}
    event = F.when(F.col("module") == PLANS, _EVENTS[PLANS]).otherwise(
        _EVENTS[INVESTMENTS]
    )
    events = updates.withColumn("event", event)
    body = to_json_record(event=F.col("event"))
    activities = _build_requests(
        events,
        "activity",
        [*key, "event"],
        "POST",
        endpoints.activities,
        body=body,
        **overrides,
    )
    return activities.unionByName(
        _build_requests(updates, "cache", key, "DELETE", endpoints.cache, **overrides)
    )


def build_dataset_requests(outbox: DataFrame, endpoints: Endpoints) -> DataFrame:
    """Build one request per queued file. ``turn`` is the send order within each dataset."""
    body_fields = {name: F.col(name) for name in ("slug", "table_name", "append")}
    return _build_requests(
        outbox,
        "dataset",
        UPLOAD_KEY,
        "PUT",
        endpoints.dataset,
        module=F.lit(DATASETS),
        scope=F.col("slug"),
        turn=F.col("request_no"),
        body=to_json_record(
            name=F.col("dataset_name"), **body_fields, file_name=F.col("file_name")
        ),
        version=F.col("payload_sha256"),
        upload_id=subject(UPLOAD_KEY),
        file_chars=F.col("payload_bytes"),
        **{name: F.col(name) for name in ("slug", "request_no", "file_name", "append")},
    )


def build_outbox_announcement_requests(
    outbox: DataFrame, endpoints: Endpoints
) -> DataFrame:
    """Build one or two requests per stored announcement. ``turn`` is the send order per organization and event."""

    def build_for_action(
        rows: DataFrame,
        action: str,
        step: int,
        method: str,
        endpoint: str,
        **given: Column
    ) -> DataFrame:
        key = ["organization_id", "event", "run_no", "action"]
        send_order = 2 * F.col("run_no").cast("bigint") + step
        given |= {name: F.col(name) for name in ("module", "event", "run_no")}
        rows = rows.withColumn("action", F.lit(action))
        return _build_requests(
            rows,
            action,
            key,
            method,
            endpoint,
            scope=F.col("event"),
            turn=send_order,
            **given,
        )

    body = to_json_record(event=F.col("event"))
    activities = build_for_action(
        outbox, PUBLISH_ACTIVITY, 0, "POST", endpoints.activities, body=body
    )
    return activities.unionByName(
        build_for_action(
            outbox.filter("clear_cache"), CLEAR_CACHE, 1, "DELETE", endpoints.cache
        )
    )

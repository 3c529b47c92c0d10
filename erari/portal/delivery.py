"""Deliver DataFrames of requests and store a receipt for each request.

Delivery is at least once: a retried task resends its partition with the same idempotency keys. A delivered
request is not resent until it changes, so a rerun only retries failed or held requests.
Receipts are stored after each batch, so an interrupted run repeats at most one batch.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erari.investments.documents import UPLOAD_RESPONSE_FIELDS
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.portal.requests import embed_file_in_body
from erari.portal.sending import (
    RateLimit,
    split_into_batches,
    send_requests,
    assign_buckets,
)
from erari.portal.transport import Transport
from erari.sinks.tables import StoredTable, Table
from erari.sources.schemas import string_columns
from erari.workspace import MAX_BROADCAST_BYTES, materialize, materialize_with_metrics

DELIVERED = "delivered"
FAILED = "failed"
HELD = "held"
WITHDRAWN = "withdrawn"
RECEIPTS = Table("receipts", key=["subject"])

_UPLOADED = f"struct<{string_columns(UPLOAD_RESPONSE_FIELDS)}>"
# Receipt columns derived from the portal's response.
_RESPONSE_COLUMN_TYPES = {
    "http_status": "int",
    "answer": "string",
    "uploaded": _UPLOADED,
    "updated_projects": "int",
}

# Request DataFrames, each keyed by all the request kinds that can apply to its subjects.
RequestsByKinds = Mapping[tuple[str, ...], DataFrame]


@dataclass(frozen=True)
class PortalClient:
    """Client that delivers requests to one portal and stores its ``receipts`` under ``output``."""

    transport: Transport
    output: str
    pace: RateLimit = RateLimit()
    receipts: Table = RECEIPTS

    def table(self, spark: SparkSession, table_def: Table) -> StoredTable:
        """Return the stored table for ``table_def`` in this portal's folder."""
        return table_def.at(spark, f"{self.output}/portal/{self.transport.destination}")

    def deliver(
        self,
        requests: DataFrame | RequestsByKinds,
        files: DataFrame | None = None,
        in_turn: bool = False,
    ) -> DataFrame:
        """Send the requests that are ready and not yet delivered, and return a receipt for every request.

        Requests keyed by kind are matched only against receipts of those kinds.

        ``files`` maps each ``upload_id`` to a ``file`` sent alongside the body or a ``file_text`` embedded in
        it. With ``in_turn``, the requests in a ``scope`` are sent sequentially by ``turn``, each only after
        the previous one is delivered; a failure blocks only the rest of its scope.

        A receipt's ``answer`` is the id or URL assigned by the portal, or the full response for a failed
        or sequential request. ``uploaded`` is the returned attachment metadata, and ``updated_projects``
        counts the projects returned for a plan. ``attempts`` covers the current run only.
        """
        requests_by_kinds = (
            requests if isinstance(requests, Mapping) else {(): requests}
        )
        table = self.table(
            next(iter(requests_by_kinds.values())).sparkSession, self.receipts
        )
        is_pending = F.isnull("outcome")
        bucket_key = "scope" if in_turn else "subject"
        outbox, metrics = materialize_with_metrics(
            assign_buckets(
                union_all(
                    _apply_delivery_history(df, _read_receipts(table, kinds))
                    for kinds, df in requests_by_kinds.items()
                ),
                bucket_key,
            ),
            due=F.count_if(is_pending),
            upload_bytes=F.sum(
                F.when(
                    is_pending & F.isnotnull("upload_id"),
                    F.octet_length(F.to_json(F.struct("*"))),
                )
            ),
        )
        skipped = outbox.filter(~is_pending).drop(
            "body", "answer_path", "upload_id", "lot"
        )
        pending = outbox.filter(is_pending).drop(
            "outcome", "attempts", *_RESPONSE_COLUMN_TYPES
        )
        num_batches = self.pace.batch_count(metrics["due"])
        if metrics["upload_bytes"]:
            uploads = _join_upload_files(
                pending, files, are_few=metrics["upload_bytes"] <= MAX_BROADCAST_BYTES
            )
            if num_batches > 1:
                uploads = materialize(assign_buckets(uploads, bucket_key))
            pending = union_all([pending.filter(F.isnull("upload_id")), uploads])
        receipts = [
            skipped,
            *(
                self._send(batch, in_turn)
                for batch in split_into_batches(pending.drop("upload_id"), num_batches)
            ),
        ]
        return (
            table.replace_in_steps(receipts)
            if num_batches > 1
            else table.replace(union_all(receipts))
        )

    def start_over_changed(self, requests: DataFrame) -> None:
        """Invalidate all receipts in each scope where a previously sent request is no longer in ``requests``.

        Use this for cumulative requests, which cannot be corrected individually.
        """
        table = self.table(requests.sparkSession, self.receipts)
        if not table.exists():
            return
        receipts = table.read()
        attempted = receipts.filter(F.col("outcome").isin(DELIVERED, FAILED))
        stale_scopes = (
            attempted.join(requests, ["subject", "version"], "left_anti")
            .select("scope")
            .distinct()
        )
        changed_scopes, metrics = materialize_with_metrics(
            stale_scopes.join(requests, "scope", "left_semi"), scopes=F.count("*")
        )
        if metrics["scopes"]:
            withdrawn_columns = {
                "outcome": F.lit(WITHDRAWN),
                "version": F.lit(None).cast("string"),
            }
            table.replace(
                receipts.join(
                    prepare_for_skew_join(changed_scopes), "scope", "left_semi"
                ).withColumns(withdrawn_columns)
            )

    def _send(self, pending: DataFrame, in_turn: bool) -> DataFrame:
        responses = send_requests(
            pending,
            self.transport,
            self.pace,
            *(("scope", "turn") if in_turn else ("subject",)),
        )
        response = F.col("response")
        answer = F.call_function("get_json_object", "response", "answer_path")
        is_delivered = F.col("accepted") & (
            F.isnull("answer_path") | answer.isNotNull()
        )
        project_count = F.json_array_length(
            F.get_json_object(response, "$.data.attributes.projects")
        )
        return (
            responses.withColumn("response", F.make_valid_utf8(response.cast("string")))
            .withColumns(
                {
                    "outcome": F.when(is_delivered, DELIVERED)
                    .when(F.col("attempts") == 0, HELD)
                    .otherwise(FAILED),
                    "answer": F.when(is_delivered & (not in_turn), answer).otherwise(
                        response
                    ),
                    "uploaded": F.when(
                        is_delivered,
                        F.from_json(response, f"attachment {_UPLOADED}").attachment,
                    ),
                    "updated_projects": F.when(is_delivered, project_count),
                }
            )
            .drop("accepted", "answer_path", "response")
        )


def _join_upload_files(
    pending: DataFrame, files: DataFrame, are_few: bool
) -> DataFrame:
    """Join upload requests to their files. If ``are_few``, broadcast them so only pending files get shuffled."""
    content_column = "file" if "file" in files.columns else "file_text"
    uploads = pending.dropna(subset=["upload_id"])
    joined = files.select("upload_id", content_column).join(
        F.broadcast(uploads) if are_few else uploads, "upload_id"
    )
    if content_column == "file_text":
        joined = joined.withColumn(
            "body", embed_file_in_body(F.col("body"), F.col(content_column))
        ).drop(content_column)
    return joined


def _read_receipts(table: StoredTable, kinds: tuple[str, ...]) -> DataFrame | None:
    """Read the receipts of the given kinds, or all if ``kinds`` is empty. Return ``None`` if there are none to read."""
    if not kinds:
        return table.read() if table.exists() else None
    kind_filter = F.col("kind").isin(*kinds)
    return table.read(kind_filter) if table.may_hold(kind_filter) else None


def _apply_delivery_history(
    requests: DataFrame, receipts: DataFrame | None
) -> DataFrame:
    """Set ``outcome`` for already delivered or held requests. Pending ones keep their body and a null ``outcome``.

    A subject's idempotency keys form a hash chain, so reverting to an earlier version counts as a new request.
    """
    column_types = (
        dict.fromkeys(["subject", "version", "idempotency_key", "outcome"], "string")
        | _RESPONSE_COLUMN_TYPES
    )
    receipt_schema = StructType.fromDDL(
        ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())
    )
    if receipts is None:
        with_history = requests.withColumn("last", F.lit(None).cast(receipt_schema))
    else:
        with_history = requests.join(
            receipts.to(receipt_schema).select("subject", F.struct("*").alias("last")),
            "subject",
            "left",
        )
    is_unchanged = F.col("version").eqNullSafe(F.col("last.version"))
    is_delivered = is_unchanged & (F.col("last.outcome") == DELIVERED)
    new_key = F.sha2(
        F.concat_ws(" ", "subject", "version", "last.idempotency_key"), 256
    )
    return with_history.select(
        *requests.drop("body", "ready", "file_chars").columns,
        F.when(is_unchanged, F.col("last.idempotency_key"))
        .otherwise(new_key)
        .alias("idempotency_key"),
        F.when(is_delivered, DELIVERED).when(~F.col("ready"), HELD).alias("outcome"),
        *(
            F.when(is_delivered, F.col("last")[name]).alias(name)
            for name in _RESPONSE_COLUMN_TYPES
        ),
        F.lit(0).alias("attempts"),
        F.when(~is_delivered & F.col("ready"), F.col("body")).alias("body"),
    )

"""The extract stage of the investments job: downloads the detail file of every listed project."""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.investments import content, quality
from erari.investments.content import PROJECT_KEY
from erari.investments.jobs import FOLDER, INDEX_VIOLATIONS
from erari.portal.requests import render_path
from erari.portal.sending import RateLimit, send_requests
from erari.portal.transport import NOT_FOUND, Transport
from erari.sinks.tables import Table
from erari.sources.downloads import FILE_KEY
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.sources.schemas import SCHEMAS
from erari.workspace import scratch_scope, materialize, materialize_with_metrics

STORED = "stored"
MISSING = "missing"
FAILED = "failed"

# Downloads share the schema of the ``investment_details`` input table. The log records each file's latest outcome.
DOWNLOADS = Table(f"{FOLDER}/downloads", key=FILE_KEY)
FETCH_LOG = Table(f"{FOLDER}/fetch_log", key=FILE_KEY)
FETCH_ERRORS = Table(f"{FOLDER}/fetch_problems", key=["organization_id"])

_FETCH_LOG_SCHEMA = """
    organization_id bigint, file_name string, fetched_at timestamp, outcome string, http_status int, attempts int,
    file_bytes bigint, file_sha256 string, readable boolean
"""


@dataclass(frozen=True)
class WebSource:
    """Client for the source's web API, with a path template for each of its two versions. Braces mark placeholders."""

    transport: Transport
    pace: RateLimit = RateLimit()
    new_path: str = "/organizations/{organization_id}/detallobrainv/{project_id}"
    old_path: str = "/organizations/{organization_id}/detallobre2/{project_id}"

    def answers_for(self, projects: DataFrame) -> DataFrame:
        """Request each project's detail file. See :func:`erari.portal.sending.send_requests` for the added columns."""
        is_new_api = F.col("file_name") == F.concat(
            "project_id", F.lit(content.NEW_SUFFIX)
        )
        path = F.when(is_new_api, render_path(self.new_path)).otherwise(
            render_path(self.old_path)
        )
        idempotency_key = F.sha2(
            F.concat_ws("/", *FILE_KEY, F.unix_micros("fetched_at")), 256
        )
        requests = projects.withColumns(
            {"method": F.lit("GET"), "path": path, "idempotency_key": idempotency_key}
        )
        return send_requests(
            requests, self.transport, self.pace, queue="idempotency_key"
        )


def fetch_details(
    inputs: Inputs,
    output: str,
    source: WebSource,
    selection: Selection = SELECT_ALL,
    fresh_since: datetime | None = None,
) -> DataFrame:
    """Download each listed project's file once, store it unchanged, and return each project's ``outcome``.

    The outcome is ``stored`` (with the file's size, digest and ``readable`` flag), ``missing`` (not
    found at the source) or ``failed`` (no attempt succeeded). Missing files are deleted from the stored
    downloads, while a failure keeps the previous download.

    Files are written in batches and are never partially stored. To resume an interrupted run, pass its start
    time as ``fresh_since``: files logged as ``stored`` or ``missing`` at or after that time are skipped.
    """
    spark = inputs.spark
    started_at = datetime.now(UTC)
    downloads = DOWNLOADS.at(spark, output)
    fetch_log = FETCH_LOG.at(spark, output)
    entries = materialize(
        content.explode_index_entries(selection.of(inputs.table("investment_index")))
    )
    INDEX_VIOLATIONS.at(spark, output).replace(
        quality.index_violations(entries), cleared=entries
    )
    listed_projects = pending = content.get_listed_projects(entries).select(
        *PROJECT_KEY, "file_name"
    )
    if fresh_since and fetch_log.exists():
        completed = fetch_log.read().filter(
            (F.col("fetched_at") >= fresh_since) & (F.col("outcome") != FAILED)
        )
        pending = listed_projects.join(completed, list(FILE_KEY), "left_anti")
    pending, metrics = materialize_with_metrics(
        pending.withColumn("fetched_at", F.lit(started_at)), files=F.count("*")
    )
    for batch in source.pace.batches_of(pending, metrics["files"], "file_name"):
        with scratch_scope(spark):
            responses = materialize(_classify_responses(source.answers_for(batch)))
            files = responses.filter(F.col("outcome") == STORED).select(
                *FILE_KEY, "fetched_at", "raw_json"
            )
            downloads.replace(
                files, cleared=responses.filter(F.col("outcome") == MISSING)
            )
            fetch_log.replace(responses.drop("raw_json"))
    outcomes = materialize(
        listed_projects.join(
            fetch_log.read_or(spark.createDataFrame([], _FETCH_LOG_SCHEMA)),
            list(FILE_KEY),
        )
    )
    FETCH_ERRORS.at(spark, output).replace(
        outcomes.filter(~F.col("readable").eqNullSafe(True)), cleared=entries
    )
    return outcomes.select(
        *PROJECT_KEY,
        "file_name",
        "outcome",
        "attempts",
        "file_bytes",
        "file_sha256",
        "readable",
    )


def with_fetched_details(inputs: Inputs, output: str) -> Inputs:
    """Return ``inputs`` with ``investment_details`` replaced by the files stored by :func:`fetch_details`."""
    empty_df = inputs.spark.createDataFrame([], SCHEMAS["investment_details"])
    return inputs.with_tables(
        investment_details=DOWNLOADS.at(inputs.spark, output).read_or(empty_df)
    )


def _classify_responses(responses: DataFrame) -> DataFrame:
    is_stored, file = F.col("accepted"), F.col("file")
    decoded = responses.withColumn(
        "file", F.when(is_stored, F.col("response"))
    ).withColumn("raw_json", file.cast("string"))
    return content.parse_details(decoded, lambda _: F.lit(False)).select(
        *FILE_KEY,
        "fetched_at",
        F.when(is_stored, STORED)
        .when(F.col("http_status") == NOT_FOUND, MISSING)
        .otherwise(FAILED)
        .alias("outcome"),
        "http_status",
        "attempts",
        F.length(file).cast("bigint").alias("file_bytes"),
        F.sha2(file, 256).alias("file_sha256"),
        F.when(is_stored, F.isnotnull("detail")).alias("readable"),
        file.cast("string").alias("raw_json"),
    )

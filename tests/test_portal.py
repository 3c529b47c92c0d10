"""Tests for delivery using fake portal transports. No test opens a connection."""

import http.client
import json
import re
import time
from collections import Counter
from dataclasses import dataclass
from itertools import count
from operator import itemgetter
from pathlib import Path
from types import SimpleNamespace

import pytest

from erari.budgets import jobs as budgets
from erari.budgets.lines import budget_lines
from erari.budgets.rows import to_budget_rows
from erari.filesystem import HadoopDirectory
from erari.investments.vocabularies import TERM_KEY
from erari.invoices import jobs as invoices
from erari.plans.sql import PROJECT_LEVELS
from erari.portal import queries, transport
from erari.portal.delivery import PortalClient
from erari.portal.jobs import deliver_all
from erari.portal.requests import (
    REQUEST_KINDS,
    Endpoints,
    deletion_requests,
    project_requests,
    build_term_requests,
)
from erari.portal.sending import RateLimit
from erari.portal.transport import HttpTransport, Request, Response, RetryingSender
from erari.sinks.tables import StoredTable
from erari.sources.inputs import Inputs
from erari.sources.schemas import string_columns
from erari.workspace import get_shared_folder
from tests import plain_csv
from tests.building import (
    detail_file,
    download,
    index_document,
    utc_timestamp,
    invoice_csv,
    invoice_row,
    plan_node,
    read_table,
    write_inputs,
)
from tests.comparing import (
    assert_same_rows,
    grouped,
    to_sorted_tuples,
    records,
    query_duckdb,
)
from tests.plain_investments import Source

REQUEST = Request("POST", "/projects", '{"name":"Plaça"}', "key-1")
UPLOAD_RESPONSE = {
    "file_name": "a.png",
    "url": "/files/a.png",
    "human_readable_url": "/docs/a",
    "file_size": 1,
}
TERM_COLUMNS = string_columns([*TERM_KEY, "name_ca", "external_id"])


def make_recording_portal(log_path: Path, failing_suffix: str | None = None):
    """Return a fake portal that logs requests and responds with 503 to paths ending in ``failing_suffix``."""

    @dataclass
    class RecordingPortal:
        destination = "test"

        def send(self, request):
            with log_path.open("a") as file:
                file.write(json.dumps(request._asdict()) + "\n")
            if failing_suffix and request.path.endswith(failing_suffix):
                return SimpleNamespace(status=503, body="busy", retry_after=0)
            response_body = json.loads(request.body or "{}") | {
                "id": 777,
                "attachment": UPLOAD_RESPONSE,
            }
            return SimpleNamespace(
                status=201, body=json.dumps(response_body), retry_after=0
            )

    return RecordingPortal()


@pytest.fixture
def run(inputs_of, tmp_path, output):
    """Provide a function that delivers a small dataset and returns the outcomes by kind and the requests sent."""
    log_paths = (tmp_path / f"{i}.log" for i in range(10))

    def deliver(failing_suffix: str | None = None, title: str = "Pont"):
        files = [{"filename": "a.png", "content": "QQ=="}]
        detail = {
            "codi": "A",
            "nom_projecte": title,
            "tipus": "Nou",
            "imagenes": files,
            "documents": files,
        }
        inputs = inputs_of(
            investment_index=[index_document({"id": 1, "codi": "A"})],
            investment_details=[detail_file("1-new.json", detail)] * 2,
            stored_projects=[
                {"stored_id": 40, "organization_id": 1, "external_id": "GONE"}
            ],
            plan_nodes=[
                plan_node("c", None, "2", plan_name="action 1"),
                plan_node("p", "c", "7", plan_name="action 1"),
            ],
        )
        log_path = next(log_paths)
        log_path.touch()
        client = PortalClient(
            make_recording_portal(log_path, failing_suffix),
            output,
            RateLimit(None, senders=2, attempts=2, backoff_seconds=0),
        )
        outcomes = set(
            to_sorted_tuples(
                deliver_all(inputs, client, page_size=1), "module", "kind", "outcome"
            )
        )
        return outcomes, [
            json.loads(line) for line in log_path.read_text().splitlines()
        ]

    return deliver


def test_failure_blocks_dependents_and_rerun_sends_only_undelivered_requests(run):
    outcomes, sent = run(failing_suffix="/attachments")
    assert {outcome for module, _, outcome in outcomes if module == "plans"} == {
        "delivered"
    }
    assert {
        kind: outcome for module, kind, outcome in outcomes if module == "investments"
    } == {
        "term": "delivered",
        "attachment": "failed",
        **dict.fromkeys(["project", "deletion", "activity", "cache"], "held"),
    }
    pages = [
        json.loads(r["body"])["data"]["attributes"]
        for r in sent
        if r["path"] == "/organizations/1/plans/action%201"
    ]
    assert [(page["reset_plan"], len(page["projects"])) for page in pages] == [
        (True, 0),
        (False, 0),
        (False, 1),
    ]
    failed_keys = [
        request["idempotency_key"]
        for request in sent
        if request["path"].endswith("/attachments")
    ]

    outcomes, sent = run()
    assert {outcome for *_, outcome in outcomes} == {"delivered"}
    paths = [request["path"].removeprefix("/organizations/1/") for request in sent]
    assert paths[:3] + sorted(paths[3:]) == [
        "attachments",
        "projects",
        "projects/40",
        "activities",
        "caches/investments",
    ]
    assert failed_keys == [sent[0]["idempotency_key"]] * 2
    project = json.loads(sent[1]["body"])["data"]["attributes"]
    assert (project["tipus"], project["gallery"]) == (777, ["/files/a.png"])
    assert project["documents"] == [UPLOAD_RESPONSE | {"nom": None}]
    assert json.loads(sent[0]["body"])["attachment"]["file"] == "QQ=="

    assert run()[1] == []
    assert len(run(title="Pont nou")[1]) == 3


def test_failed_plan_does_not_block_other_plans(inputs_of, tmp_path, output):
    nodes = [
        ("child", "parent", "3", "0"),
        ("parent", None, "2", "0"),
        ("project", "child", "4", "1"),
    ]
    inputs = inputs_of(
        plan_nodes=[
            plan_node(*node, es_fulla=is_leaf, plan_name=name)
            for name in ("action_1", "agenda_1")
            for *node, is_leaf in nodes
        ]
    )
    client = PortalClient(
        make_recording_portal(tmp_path / "log", "agenda_1"),
        output,
        RateLimit(None, senders=2, attempts=1),
    )
    receipts_df = deliver_all(inputs, client, page_size=1)
    assert to_sorted_tuples(
        receipts_df.filter("kind = 'plan'"), "scope", "wave", "outcome"
    ) == [
        *(("plans/1/action_1", wave, "delivered") for wave in range(4)),
        *(
            ("plans/1/agenda_1", wave, "held" if wave else "failed")
            for wave in range(4)
        ),
    ]
    assert to_sorted_tuples(
        receipts_df.filter("updated_projects > 0"), "wave", "updated_projects"
    ) == [(3, 1)]
    sent = [json.loads(line) for line in (tmp_path / "log").read_text().splitlines()]
    bodies = "".join(
        request["body"] for request in sent if request["path"].endswith("action_1")
    )
    assert re.findall(r'"external_id":"(\w+)"', bodies) == [
        "parent",
        "child",
        "project",
    ]


def test_interrupted_delivery_resends_at_most_one_batch(
    spark, tmp_path, output, monkeypatch
):
    terms_df = spark.createDataFrame(
        [("7", "name", str(i), "Nou", None) for i in range(40)], TERM_COLUMNS
    )
    client = PortalClient(
        make_recording_portal(tmp_path / "log"),
        output,
        RateLimit(None, senders=1, batch_size=10),
    )
    original_replace = StoredTable.replace
    load_counter = count()

    def interrupt_after_send(table, receipts_df):
        if next(load_counter) < 3:
            return original_replace(table, receipts_df)
        receipts_df.collect()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "replace", interrupt_after_send)
        client.deliver(build_term_requests(terms_df, Endpoints()))
    first_run_count = len((tmp_path / "log").read_text().splitlines())
    assert (
        to_sorted_tuples(
            client.deliver(build_term_requests(terms_df, Endpoints())), "outcome"
        )
        == [("delivered",)] * 40
    )
    sent = (tmp_path / "log").read_text().splitlines()
    assert len(set(sent)) == 40 and 0 < len(sent) - 40 < first_run_count / 2


def test_batched_delivery_materializes_requests_once_and_returns_stored_receipts(
    spark, tmp_path, output
):
    terms_df = spark.createDataFrame(
        [("7", "name", str(i), "Nou", None) for i in range(30)], TERM_COLUMNS
    )
    client = PortalClient(
        make_recording_portal(tmp_path / "log"),
        output,
        RateLimit(None, senders=1, batch_size=10),
    )
    shared_dir = HadoopDirectory(spark, get_shared_folder(spark))
    initial_entries = set(shared_dir.names())
    receipts_df = client.deliver(build_term_requests(terms_df.coalesce(1), Endpoints()))
    assert len(set(shared_dir.names()) - initial_entries) == 1
    assert all("/receipts/load=" in file for file in receipts_df.inputFiles())
    assert (
        to_sorted_tuples(receipts_df, "outcome", "attempts") == [("delivered", 1)] * 30
    )
    assert (
        len((tmp_path / "log").read_text().splitlines())
        == len(set(to_sorted_tuples(receipts_df, "subject")))
        == 30
    )


def test_receipt_lookup_reads_only_kinds_that_can_share_a_subject(
    spark, output, monkeypatch
):
    def deliver(kind_group: str, requests_df) -> tuple:
        return to_sorted_tuples(
            client.deliver({REQUEST_KINDS[kind_group]: requests_df.coalesce(1)}),
            "attempts",
            "idempotency_key",
        )[0]

    def spy_read(table, *args):
        kinds_read.append(to_sorted_tuples(original_read(table, *args), "kind"))
        return original_read(table, *args)

    client = PortalClient(
        transport.DryRunTransport(), output, RateLimit(None, senders=1)
    )
    original_read = StoredTable.read
    kinds_read = []
    monkeypatch.setattr(StoredTable, "read", spy_read)
    term_df = spark.createDataFrame([("7", "name", "Nou", "Nou", None)], TERM_COLUMNS)
    project_df = spark.sql(
        "SELECT 1L organization_id, 'A' external_id, 40 stored_id, '{}' document, true is_complete"
    )
    deliver("terms", build_term_requests(term_df, Endpoints()))
    request_builders = (
        project_requests,
        deletion_requests,
        project_requests,
        project_requests,
    )
    attempts, keys = zip(
        *(
            deliver("projects", build(project_df, Endpoints()))
            for build in request_builders
        )
    )
    assert attempts == (1, 1, 1, 0) and len(set(keys)) == 3
    assert kinds_read == [[("project",)], [("deletion",)], [("project",)]]


def test_announcements_report_loaded_files_and_stored_row_counts_per_run(
    spark, odd, tmp_path
):
    expected = []
    downloads = read_table(odd, "source_files")
    first_batch = [file for file in downloads if file["fetched_at"] < utc_timestamp(9)]
    for run_no, new_files, cumulative_files in (
        (1, first_batch, first_batch),
        (2, [file for file in downloads if file not in first_batch], downloads),
    ):
        incremental_dir = write_inputs(
            tmp_path / f"only_{run_no}", source_files=new_files
        )
        cumulative_dir = write_inputs(
            tmp_path / f"up_to_{run_no}", source_files=cumulative_files
        )
        inputs = Inputs(spark, odd).with_tables(
            source_files=Inputs(spark, cumulative_dir).table("source_files")
        )
        _, df = budgets.ingest_budget_files(inputs, f"{cumulative_dir}/output")
        stored_dfs = {
            ("budgets_updated", r"budget_\d{4}\.csv"): budget_lines(
                to_budget_rows(df), inputs, breakdowns=True
            ),
            ("providers_updated", r"invoices\.csv"): invoices.refresh_invoices(
                inputs, f"{cumulative_dir}/output"
            ),
        }
        for (event, pattern), df in stored_dfs.items():
            counts = Counter(
                organization
                for (organization,) in to_sorted_tuples(df, "organization_id")
            )
            files_by_organization = grouped(
                plain_csv.current(incremental_dir, pattern),
                itemgetter("organization_id"),
            )
            for organization, files in files_by_organization.items():
                expected.append(
                    {"run_no": run_no, "organization_id": organization, "event": event}
                    | {
                        "file_names": ",".join(
                            sorted(file["file_name"] for file in files)
                        )
                    }
                    | {
                        "stored_rows": counts[organization],
                        "clear_cache": event == "budgets_updated",
                    }
                )
    assert_same_rows(queries.load_announcements(spark, odd), expected)


def test_announcements_are_recorded_exactly_once_across_interruptions_and_reruns(
    spark, inputs_of, output, stop_before
):
    first_inputs, second_inputs = (
        inputs_of(
            source_files=[
                download(
                    "invoices.csv", invoice_csv(*[invoice_row()] * i), i, file_id=i
                )
            ]
        )
        for i in (1, 2)
    )
    outbox = invoices.ANNOUNCEMENTS.table
    with stop_before(invoices.INVOICES):
        invoices.refresh_invoices(first_inputs, output)
    assert not outbox.at(spark, output).exists()
    invoices.refresh_invoices(first_inputs, output)
    with stop_before(outbox):
        invoices.refresh_invoices(second_inputs, output)
    for inputs in (second_inputs, second_inputs, first_inputs):
        invoices.refresh_invoices(inputs, output)
    assert to_sorted_tuples(
        outbox.at(spark, output).read(), "run_no", "stored_rows"
    ) == [(1, 1), (2, 2)]


def test_term_request_fails_when_response_has_no_id(spark, output):
    terms_df = spark.createDataFrame([("7", "name", "Nou", "Nou", None)], TERM_COLUMNS)
    portal = SimpleNamespace(
        destination="test",
        send=lambda _: SimpleNamespace(status=200, body="{}", retry_after=0),
    )
    receipts_df = PortalClient(portal, output, RateLimit(None, senders=1)).deliver(
        build_term_requests(terms_df, Endpoints())
    )
    assert to_sorted_tuples(receipts_df, "path", "outcome", "answer") == [
        ("/admin/api/vocabularies/7/terms", "failed", "{}")
    ]


def test_rate_limit_applies_across_all_senders(spark, output):
    def respond_with_timestamp(_):
        return SimpleNamespace(
            status=200, body=json.dumps({"id": time.time()}), retry_after=0
        )

    terms_df = spark.createDataFrame(
        [("7", "name", str(i), "Nou", None) for i in range(9)], TERM_COLUMNS
    )
    client = PortalClient(
        SimpleNamespace(destination="test", send=respond_with_timestamp),
        output,
        RateLimit(5, senders=2),
    )
    send_times = [
        float(timestamp)
        for (timestamp,) in to_sorted_tuples(
            client.deliver(build_term_requests(terms_df, Endpoints())), "answer"
        )
    ]
    assert max(send_times) - min(send_times) > 1.5
    assert (RateLimit(0.5).senders_on(1000), RateLimit(None).senders_on(1000)) == (
        2,
        1000,
    )


def test_dry_run_returns_receipt_for_every_request(spark, sample):
    receipts = records(queries.dry_run(spark, sample))
    source = Source(sample)
    kind_counts = Counter(receipt["kind"] for receipt in receipts)
    assert kind_counts["project"] == sum(
        row["action"] in ("create", "update") for row in source.actions()
    )
    assert kind_counts["deletion"] == len(list(source.deletions()))
    assert kind_counts["attachment"] == len(
        set(
            to_sorted_tuples(
                source.attachments(),
                "organization_id",
                "project_id",
                "file_name",
                "file_sha256",
            )
        )
    )
    assert kind_counts["plan"] == len(query_duckdb(PROJECT_LEVELS, sample))
    assert {(receipt["outcome"], receipt["attempts"]) for receipt in receipts} == {
        ("delivered", 1)
    }
    assert len({receipt["idempotency_key"] for receipt in receipts}) == len(receipts)


def test_sender_throttles_and_retries_with_backoff(monkeypatch):
    clock, send_times = [0.0], []
    responses = iter(
        [
            Response(200, ""),
            Response(503, ""),
            Response(429, "", 30),
            Response(500, ""),
            Response(422, ""),
        ]
    )
    monkeypatch.setattr(
        transport,
        "time",
        SimpleNamespace(
            monotonic=lambda: clock[-1], sleep=lambda s: clock.append(clock[-1] + s)
        ),
    )
    sender = RetryingSender(
        SimpleNamespace(send=lambda _: send_times.append(clock[-1]) or next(responses)),
        interval=2,
        attempts=3,
        backoff=5,
    )
    results = [sender.send(REQUEST) for _ in range(3)]
    assert [(response.status, attempts) for response, attempts in results] == [
        (200, 1),
        (500, 3),
        (422, 1),
    ]
    assert send_times == [0, 2, 7, 37, 57]


def test_http_transport_sends_bearer_token_and_handles_connection_reset(monkeypatch):
    calls = []

    class FakeConnection:
        def __init__(self, host, timeout):
            self.host = host

        def request(self, *args):
            calls.append((self.host, *args))

        def getresponse(self):
            if len(calls) > 1:
                raise ConnectionResetError
            return SimpleNamespace(
                status=429, read=lambda: b"later", getheader=lambda name, default: "7"
            )

        def close(self):
            pass

    monkeypatch.setattr(http.client, "HTTPSConnection", FakeConnection)
    # The token and URL are dummy test values.
    monkeypatch.setenv("ERARI_PORTAL_TOKEN", "made-up")
    portal = HttpTransport("https://portal.invalid/api/")
    assert portal.send(REQUEST) == Response(429, "later", 7)
    assert portal.send(REQUEST).status == transport.NO_RESPONSE
    host, method, path, body, headers = calls[0]
    assert (host, method, path, body.decode()) == (
        "portal.invalid",
        "POST",
        "/api/projects",
        REQUEST.body,
    )
    assert (headers["Authorization"], headers["Idempotency-Key"]) == (
        "Bearer made-up",
        "key-1",
    )

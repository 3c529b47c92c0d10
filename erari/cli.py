"""Command-line interface: ``python -m erari <command> --input <folder> --output <folder>``."""

import argparse
import importlib
import inspect
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from erari.budgets import jobs as budgets
from erari.budgets.rows import PHASES
from erari.corrections import Corrections
from erari.datasets import jobs as datasets
from erari.investments import jobs as investments
from erari.investments.fetching import (
    STORED,
    WebSource,
    fetch_details,
    with_fetched_details,
)
from erari.invoices import jobs as invoices
from erari.plans import jobs as plans
from erari.plans.settings import PLAN_TYPES
from erari.portal import outboxes
from erari.portal.delivery import DELIVERED, PortalClient
from erari.portal.jobs import deliver_all
from erari.portal.requests import Endpoints
from erari.portal.sending import RateLimit
from erari.portal.transport import DryRunTransport, HttpTransport
from erari.providers import jobs as providers
from erari.session import build_session
from erari.sinks.quarantine import DataQualityError
from erari.sources import files
from erari.sources.inputs import Inputs, Selection
from erari.streaming import jobs as streams
from erari.streaming.runner import read_stream

JOBS: dict[str, tuple[Callable, str]] = {
    "budgets": (
        budgets.refresh_budgets,
        "load budget files: lines, categories, totals and exports",
    ),
    "invoices": (invoices.refresh_invoices, "load invoice files"),
    "investments": (
        investments.refresh_investments,
        "bring the stored investment projects in step with the source",
    ),
    "plans": (plans.refresh_plans, "reset or merge the stored plans"),
    "costs": (datasets.load_costs, "load the yearly costs files into one dataset"),
    "debt": (datasets.load_debt, "load the debt files into their three tables"),
    "budget-files": (
        budgets.ingest_budget_files,
        "only check budget files and store their rows",
    ),
    "budget-lines": (budgets.publish_lines, "export one phase's lines of budget_rows"),
    "budget-categories": (
        budgets.upsert_categories,
        "merge the categories of budget_rows into the stored ones",
    ),
    "budget-totals": (budgets.update_totals, "store the totals of budget_rows"),
    "budget-bubbles": (
        budgets.publish_bubbles,
        "export the bubble chart data of budget_rows",
    ),
    "budget-annual": (
        budgets.publish_annual_data,
        "export the yearly open datasets of budget_rows",
    ),
    "budget-import-files": (
        budgets.publish_import_files,
        "export budget_rows as the portal's JSON arrays",
    ),
    "invoice-rows": (invoices.load_invoices, "load invoice_rows"),
    "invoice-export": (
        invoices.export_invoices,
        "export the invoices of invoice_rows as the portal's JSON records",
    ),
    "provider-counts": (
        providers.update_provider_counts,
        "store summaries for counting distinct providers",
    ),
    "investment-index": (
        investments.extract_index,
        "list the detail files to download, the codes and the extra data",
    ),
    "investment-documents": (
        investments.transform_projects,
        "export one JSON document per project",
    ),
    "investment-bodies": (
        investments.write_request_bodies,
        "export the documents with template and upload answers",
    ),
    "investment-upserts": (
        investments.upsert_projects,
        "only create and update projects",
    ),
    "investment-deletions": (
        investments.delete_projects,
        "only delete the projects that are no longer listed",
    ),
    "plan-requests": (plans.write_requests, "export one JSON request per plan"),
    "dataset-uploads": (
        datasets.queue_uploads,
        "queue the costs and debt files for upload as open datasets",
    ),
    "check-files": (
        datasets.check_formats,
        "check the encoding and format of all CSV downloads",
    ),
    "check-budget-rows": (
        budgets.check_rows,
        "list the budget_rows that lack a required value",
    ),
    "check-investments": (
        investments.check_source,
        "list what is wrong in the investment source",
    ),
}
STREAMS = {
    "invoices": streams.INVOICE_LOAD,
    "invoice-totals": streams.INVOICE_TOTALS,
    "invoice-repeats": streams.INVOICE_DUPLICATES,
    "invoice-bookings": streams.INVOICE_BOOKINGS,
    "budget-execution": streams.BUDGET_EXECUTION,
    "costs": streams.COSTS_REFRESH,
    "investments": streams.INVESTMENT_UPSERT,
}

# CLI flags by parameter name. A flag is added to every job that accepts the parameter.
_JOB_OPTIONS = {
    "phase": ("--phase", {"choices": PHASES, "required": True}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail if there is any violation"},
    ),
    "bubble_years": (
        "--bubble-years",
        {"type": int, "nargs": "+", "help": "the years of the bubble chart"},
    ),
    "collection_id": (
        "--collection-id",
        {"help": "the portal's collection for attachments"},
    ),
    "page_size": (
        "--page-size",
        {"type": int, "help": "cut plans with more elements into several requests"},
    ),
    "answers": (
        "--answers",
        {
            "required": True,
            "help": "Parquet table of the portal's answers to the uploads",
        },
    ),
    "run_no": (
        "--run-no",
        {"type": int, "help": "the run's number in announcements; by default the next"},
    ),
    "fresh_since": (
        "--fresh-since",
        {"type": datetime.fromisoformat, "help": "keep answers from this instant on"},
    ),
    "template": (
        "--template",
        {
            "type": lambda path: Path(path).read_text(encoding="utf-8"),
            "help": "JSON file that documents start from",
        },
    ),
    "plan_types": (
        "--source-plan-id",
        {
            "type": lambda plan_id: [
                replace(plan_type, source_plan_id=plan_id) for plan_type in PLAN_TYPES
            ],
            "help": "keep only the nodes with this id_plan",
        },
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 on strict-mode violations or unsuccessful requests."""
    options = _build_parser().parse_args(argv)
    corrections = Corrections(**dict.fromkeys(getattr(options, "correct", []), True))
    inputs = Inputs(spark or build_session(), options.input, corrections=corrections)
    if getattr(options, "fetched", False):
        inputs = with_fetched_details(inputs, options.output)
    try:
        return options.run(inputs, options)
    except DataQualityError as error:
        print(error, file=sys.stderr)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="erari", description="Municipal open-finance data on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, summary: str, handler: Callable, job: Callable | None = None
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.set_defaults(run=handler, job=job)
        command.add_argument(
            "--input", required=True, help="folder of input tables or downloaded files"
        )
        command.add_argument(
            "--output", required=True, help="folder of the stored tables and exports"
        )
        if job:
            command.add_argument(
                "--organizations",
                nargs="+",
                help="only these, by id or slug; all by default",
            )
            command.add_argument(
                "--years", type=int, nargs="+", help="of yearly files, only these"
            )
            command.add_argument("--plans", nargs="+", help="of plans, only these")
            command.add_argument(
                "--fetched",
                action="store_true",
                help="read the files that investment-fetch stored",
            )
            corrections = [correction.name for correction in fields(Corrections)]
            command.add_argument(
                "--correct",
                nargs="+",
                default=[],
                choices=corrections,
                help="quirks to correct",
            )
            for parameter in sorted(
                _JOB_OPTIONS.keys() & inspect.signature(job).parameters.keys()
            ):
                flag, settings = _JOB_OPTIONS[parameter]
                command.add_argument(
                    flag, dest=parameter, default=argparse.SUPPRESS, **settings
                )
        return command

    for name, (job, summary) in JOBS.items():
        add_command(name, summary, _run_job, job)

    for name, (handler, job, summary) in _DELIVERY_COMMANDS.items():
        deliver_parser = add_command(name, summary, handler, job)
        target_group = deliver_parser.add_mutually_exclusive_group(required=True)
        target_group.add_argument("--portal", help="the portal's base address")
        target_group.add_argument("--dry-run", action="store_true", help="send nothing")
        _add_delivery_options(deliver_parser, HttpTransport.token_variable)
        for endpoint in fields(Endpoints):
            deliver_parser.add_argument(
                f"--{endpoint.name}-path",
                default=endpoint.default,
                help="default: %(default)s",
            )

    fetch_parser = add_command(
        "investment-fetch",
        "download the listed projects' detail files",
        _run_fetch,
        fetch_details,
    )
    fetch_parser.add_argument(
        "--source", required=True, help="the source's base address"
    )
    for name in ("new_path", "old_path"):
        fetch_parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=getattr(WebSource, name),
            help="default: %(default)s",
        )
    _add_delivery_options(fetch_parser, None)

    stream_parser = add_command(
        "stream", "keep a table up to date from arriving Parquet files", _run_stream
    )
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval", help="such as '5 minutes'; without it, catch up and stop"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    report_parser = add_command(
        "report", "write the result of any query to a new Parquet folder", _run_report
    )
    report_parser.add_argument(
        "query", type=_find_query, help="such as providers.ranking"
    )
    return parser


def _build_job_arguments(inputs: Inputs, options: argparse.Namespace) -> dict:
    job_kwargs = {
        name: value for name, value in vars(options).items() if name in _JOB_OPTIONS
    }
    if "kept_codes" in inspect.signature(options.job).parameters:
        job_kwargs["kept_codes"] = files.kept_codes(inputs.spark, inputs.folder)
    if "answers" in job_kwargs:
        job_kwargs["answers"] = inputs.spark.read.parquet(options.answers)
    organization_ids = options.organizations and _resolve_organization_ids(
        inputs, options.organizations
    )
    return {
        "selection": Selection(organization_ids, options.years, options.plans),
        **job_kwargs,
    }


def _resolve_organization_ids(inputs: Inputs, ids_or_slugs: Sequence[str]) -> list[int]:
    ids = {name: int(name) for name in ids_or_slugs if name.isdecimal()}
    if slugs := [name for name in ids_or_slugs if name not in ids]:
        places = inputs.table("places")
        ids.update(
            places.filter(places.slug.isin(slugs))
            .groupBy("slug")
            .min("place_id")
            .collect()
        )
    if unknown_slugs := [name for name in ids_or_slugs if name not in ids]:
        raise SystemExit(f"No place has the slug {', '.join(unknown_slugs)}.")
    return list(ids.values())


def _run_job(inputs: Inputs, options: argparse.Namespace) -> int:
    options.job(inputs, options.output, **_build_job_arguments(inputs, options))
    return 0


def _add_delivery_options(
    parser: argparse.ArgumentParser, token_variable: str | None
) -> None:
    parser.add_argument(
        "--token-variable",
        default=token_variable,
        help="where executors find the bearer token",
    )
    parser.add_argument(
        "--requests-per-second", type=float, default=RateLimit.requests_per_second
    )
    parser.add_argument("--senders", type=int, help="tasks that send at the same time")


def _build_portal_arguments(options: argparse.Namespace) -> dict:
    transport = (
        DryRunTransport()
        if options.dry_run
        else HttpTransport(options.portal, options.token_variable)
    )
    rate_limit = RateLimit(
        None if options.dry_run else options.requests_per_second, options.senders
    )
    endpoints = Endpoints(
        **{
            field.name: getattr(options, f"{field.name}_path")
            for field in fields(Endpoints)
        }
    )
    return {
        "courier": PortalClient(transport, options.output, rate_limit),
        "endpoints": endpoints,
    }


def _get_exit_code(results: DataFrame, success_outcome: str) -> int:
    outcome_counts = dict(results.groupBy("outcome").count().collect())
    print(
        ", ".join(
            f"{count} {outcome}" for outcome, count in sorted(outcome_counts.items())
        )
    )
    return 0 if outcome_counts.keys() <= {success_outcome} else 1


def _run_delivery(inputs: Inputs, options: argparse.Namespace) -> int:
    return _get_exit_code(
        deliver_all(
            inputs,
            **_build_portal_arguments(options),
            **_build_job_arguments(inputs, options),
        ),
        DELIVERED,
    )


def _run_outbox_delivery(
    read: Callable[[SparkSession, str], DataFrame],
    inputs: Inputs,
    options: argparse.Namespace,
) -> int:
    outbox = _build_job_arguments(inputs, options)["selection"].of(
        read(inputs.spark, options.output)
    )
    return _get_exit_code(
        options.job(outbox, **_build_portal_arguments(options)), DELIVERED
    )


def _run_fetch(inputs: Inputs, options: argparse.Namespace) -> int:
    rate_limit = RateLimit(options.requests_per_second, options.senders)
    source = WebSource(
        HttpTransport(options.source, options.token_variable),
        rate_limit,
        options.new_path,
        options.old_path,
    )
    return _get_exit_code(
        fetch_details(
            inputs, options.output, source, **_build_job_arguments(inputs, options)
        ),
        STORED,
    )


_DELIVERY_COMMANDS = {
    "deliver": (_run_delivery, deliver_all, "send investments and plans to the portal"),
    "deliver-datasets": (
        partial(
            _run_outbox_delivery,
            lambda spark, output: datasets.UPLOAD_OUTBOX.at(spark, output).read(),
        ),
        outboxes.deliver_datasets,
        "send the queued costs and debt files to the portal",
    ),
    "deliver-announcements": (
        partial(_run_outbox_delivery, outboxes.stored_announcements),
        outboxes.deliver_announcements,
        "tell the portal about stored budgets and invoices",
    ),
}


def _run_stream(inputs: Inputs, options: argparse.Namespace) -> int:
    job = STREAMS[options.name]
    source_streams = [
        read_stream(inputs.spark, name, inputs.path(name), options.files_per_batch)
        for name in job.sources
    ]
    job.start(
        source_streams, inputs, options.output, options.interval
    ).awaitTermination()
    return 0


def _run_report(inputs: Inputs, options: argparse.Namespace) -> int:
    options.query(inputs.spark, inputs.folder).write.parquet(options.output)
    return 0


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    package, _, function = name.partition(".")
    try:
        return getattr(importlib.import_module(f"erari.{package}.queries"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no query {name}") from None

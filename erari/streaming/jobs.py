"""Streaming job definitions. Output is written under ``<output>/streams``.

No job uses a watermark: invoices can arrive more than a year late and must still be counted. Rows are
partially aggregated within each task before they reach the state store, so a hot key costs one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import (
    BUDGET_FILE_KEY,
    EXECUTED,
    PHASES,
    PLANNED,
    UPDATED,
    sum_phase_or_zero,
    with_phases,
)
from erari.datasets.reports import COST_HEADERS
from erari.functions.dates import format_iso_month, to_utc_date
from erari.functions.json_values import as_string, as_text, to_json_record
from erari.functions.numbers import sum_money, sum_money_or_zero, ratio
from erari.investments.content import parse_details
from erari.investments.fields import apply_value_rewrites
from erari.invoices.bookings import BOOKED_LABELS, booked_invoices
from erari.invoices.cleaning import (
    BUDGET_CODE_COLUMNS,
    build_invoice_facts,
    invoices,
    quarantined_rows,
    compute_run_counters,
)
from erari.operators.reshape import explode_variants, with_column_evaluated_once
from erari.sinks.tables import Table
from erari.sources.downloads import FILE_KEY, read_records, filter_yearly_downloads
from erari.sources.inputs import Inputs
from erari.sources.intake import register_files_to_load
from erari.sources.schemas import INVOICE_COLUMNS
from erari.streaming.runner import StreamJob
from erari.workspace import run_concurrently, materialize

# An invoice received more than this many days after its invoice date counts as late.
LATE_ARRIVAL_DAYS = 30

INVOICES = Table("streams/invoices")
QUARANTINED_INVOICE_ROWS = Table("streams/quarantined_invoice_rows")
INVOICE_COUNTERS = Table("streams/invoice_counters")
MONTHLY_TOTALS = Table(
    "streams/monthly_totals", key=["organization_id", "invoice_month"]
)
DUPLICATES = Table("streams/repeats", key=["organization_id", "digest"])
BOOKED_INVOICES = Table("streams/booked_invoices", key=["row_id"])
BOOKINGS_WITHOUT_INVOICE = Table("streams/bookings_without_invoice", key=["row_id"])
UNKNOWN_CODES = Table("streams/unknown_codes", key=["row_id"])
EXECUTION = Table("streams/execution", key=[*BUDGET_FILE_KEY, "kind", "chapter"])
COSTS = Table("streams/costs/records", key=["organization_id", "file_year"])
PROJECTS = Table("streams/projects", key=FILE_KEY)
UNREADABLE_DETAILS = Table("streams/unreadable_details", key=[*FILE_KEY, "fetched_at"])


def _append_invoices(
    batch: DataFrame, batch_id: int, inputs: Inputs, output: str
) -> None:
    spark = inputs.spark
    facts = build_invoice_facts(
        batch, inputs.table("places"), ["row_id", "organization_id"]
    ).drop(*BUDGET_CODE_COLUMNS)
    run_concurrently(
        spark,
        lambda: INVOICES.at(spark, output).append(facts, batch_id),
        lambda: QUARANTINED_INVOICE_ROWS.at(spark, output).append(
            quarantined_rows(batch), batch_id
        ),
        lambda: INVOICE_COUNTERS.at(spark, output).append(
            compute_run_counters(batch), batch_id
        ),
    )


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Aggregate invoice totals by organization and invoice month."""
    return (
        invoices(rows)
        .groupBy(
            "organization_id",
            format_iso_month(F.col("invoice_date")).alias("invoice_month"),
        )
        .agg(
            F.count("*").alias("invoices"),
            sum_money("amount").alias("total"),
            sum_money_or_zero("amount", where=F.col("paid")).alias("paid_total"),
            F.count_if(
                F.datediff(to_utc_date("received_at"), "invoice_date")
                > LATE_ARRIVAL_DAYS
            ).alias("late_invoices"),
            F.max("received_at").alias("last_received_at"),
        )
    )


def repeats(rows: DataFrame) -> DataFrame:
    """Find groups of duplicate invoice rows. The state store holds each row's SHA-256 digest rather than its text."""
    digest = F.unhex(
        F.sha2(to_json_record(**{name: F.col(name) for name in INVOICE_COLUMNS}), 256)
    )
    return (
        rows.groupBy("organization_id", digest.alias("digest"))
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("copies") > 1)
    )


def _store_bookings(
    batch: DataFrame, _batch_id: int, inputs: Inputs, output: str
) -> None:
    """Upsert booked invoices and update the orphan booking and unknown code reports.

    A report row is deleted once the missing invoice arrives or a later booking has known codes.
    """
    spark = inputs.spark
    changes = materialize(batch)
    has_invoice = F.isnotnull("organization_id")
    booked = changes.filter(F.col("bookings") > 0)
    invoice_codes = changes.filter(has_invoice).select(
        "row_id", "organization_id", "booking_id", "bookings", *BUDGET_CODE_COLUMNS
    )
    orphan_bookings = changes.filter(~has_invoice).select(
        "row_id", "booking_id", "bookings"
    )
    codes_by_area = explode_variants(
        {
            "area": area,
            "cell": F.col(f"{area}_code"),
            "code": F.col(f"{area}_budget_line_code"),
        }
        for area in BOOKED_LABELS
    )
    unknown_codes = (
        booked.select("row_id", "organization_id", "booking_id", codes_by_area)
        .filter(F.isnull("code"))
        .drop("code")
    )
    run_concurrently(
        spark,
        lambda: BOOKED_INVOICES.at(spark, output).replace(invoice_codes),
        lambda: BOOKINGS_WITHOUT_INVOICE.at(spark, output).replace(
            orphan_bookings, cleared=booked
        ),
        lambda: UNKNOWN_CODES.at(spark, output).replace(unknown_codes, cleared=booked),
    )


def chapter_execution(rows: DataFrame) -> DataFrame:
    """Sum planned, updated and executed amounts by budget file, kind and chapter."""
    is_included = F.isnotnull("chapter") & F.greatest(
        *(f"is_{phase}" for phase in PHASES)
    )
    return (
        with_column_evaluated_once(with_phases(rows), "counts", is_included)
        .filter("counts")
        .groupBy(*BUDGET_FILE_KEY, "kind", "chapter")
        .agg(
            *(
                sum_phase_or_zero(phase).alias(phase)
                for phase in (PLANNED, UPDATED, EXECUTED)
            )
        )
        .withColumn("execution_rate", ratio(F.col(EXECUTED), F.col(UPDATED)))
    )


def _replace_costs(
    downloads: DataFrame, _batch_id: int, inputs: Inputs, output: str
) -> None:
    files = register_files_to_load(downloads, f"{output}/streams/costs")
    records = read_records(downloads, files, COST_HEADERS).select(
        *COSTS.key, "record_no", "file_id", *COST_HEADERS
    )
    COSTS.at(inputs.spark, output).replace(records, cleared=files)


def latest_projects(details: DataFrame) -> DataFrame:
    """Return the latest readable download of each detail file, plus a separate row for each unreadable one."""
    detail = F.col("detail")
    project = F.struct(
        "fetched_at",
        as_text(detail["codi"]).alias("external_id"),
        as_string(detail["nom_projecte"]).alias("title"),
        apply_value_rewrites(F.lit("estat"), as_string(detail["estat"])).alias("state"),
    )
    downloads = parse_details(
        details, lambda key: key.isin("codi", "nom_projecte", "estat")
    )
    return (
        with_column_evaluated_once(downloads, "project", project)
        .groupBy(
            *FILE_KEY,
            F.when(detail.isNull(), F.col("fetched_at")).alias("unreadable_at"),
        )
        .agg(F.max("project").alias("project"))
        .select(*FILE_KEY, "project.*", F.isnull("unreadable_at").alias("readable"))
    )


def _upsert_projects(
    batch: DataFrame, _batch_id: int, inputs: Inputs, output: str
) -> None:
    spark = inputs.spark
    changes = materialize(batch)
    readable = F.col("readable")
    run_concurrently(
        spark,
        lambda: PROJECTS.at(spark, output).replace(
            changes.filter(readable).drop(readable)
        ),
        lambda: UNREADABLE_DETAILS.at(spark, output).replace(
            changes.filter(~readable).select(*UNREADABLE_DETAILS.key)
        ),
    )


INVOICE_LOAD = StreamJob(["invoice_rows"], INVOICES, store=_append_invoices)
INVOICE_TOTALS = StreamJob(["invoice_rows"], MONTHLY_TOTALS, monthly_totals)
INVOICE_DUPLICATES = StreamJob(["invoice_rows"], DUPLICATES, repeats)
INVOICE_BOOKINGS = StreamJob(
    ["invoice_rows", "invoice_bookings"],
    BOOKED_INVOICES,
    booked_invoices,
    _store_bookings,
    fixed=["budget_rows"],
)
BUDGET_EXECUTION = StreamJob(["budget_rows"], EXECUTION, chapter_execution)
COSTS_REFRESH = StreamJob(
    ["source_files"],
    COSTS,
    lambda files: filter_yearly_downloads(files, "costs"),
    _replace_costs,
)
INVESTMENT_UPSERT = StreamJob(
    ["investment_details"], PROJECTS, latest_projects, _upsert_projects
)

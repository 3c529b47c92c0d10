"""Invoice ETL jobs. Stored invoices are replaced only after the new data is complete."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.invoices.audits import filter_invoice_downloads
from erari.invoices.cleaning import (
    count_outcomes,
    build_invoice_facts,
    is_invoice,
    build_annotated_facts,
    to_portal_records,
)
from erari.operators.reshape import union_all
from erari.sinks.announcements import AnnouncementOutbox
from erari.sinks.exports import Export
from erari.sinks.tables import Table
from erari.sources.downloads import read_records
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.sources.intake import register_files_to_load
from erari.sources.schemas import INVOICE_COLUMNS, INVOICE_HEADERS
from erari.workspace import run_concurrently, materialize

FOLDER = "invoices"
INVOICES = Table(f"{FOLDER}/invoices", key=["organization_id"])
QUARANTINED_ROWS = Table(f"{FOLDER}/quarantined_rows", key=["organization_id"])
COUNTERS = Table(f"{FOLDER}/counters", key=["organization_id"])
# Rows whose amount overflows the money type. They are still loaded, and any sum that includes them is null.
OVERFLOWED_ROWS = Table(f"{FOLDER}/oversized_rows", key=["organization_id"])
ANNOUNCEMENTS = AnnouncementOutbox(FOLDER, "providers_updated", clear_cache=False)
INVOICES_EXPORT = Export(f"{FOLDER}/export", "location_id bigint")


def refresh_invoices(
    inputs: Inputs,
    output: str,
    selection: Selection = SELECT_ALL,
    run_no: int | None = None,
) -> DataFrame:
    """Run the invoice pipeline end to end from the downloaded files, and return all stored invoices.

    A well-formed download, even an empty one, replaces all of its organization's invoices and is then announced.
    """
    downloads_df = selection.of(filter_invoice_downloads(inputs.table("source_files")))
    files_df = register_files_to_load(downloads_df, f"{output}/{FOLDER}")
    lineage_columns = ["organization_id", "record_no", "file_id"]
    raw_df = materialize(
        read_records(downloads_df, files_df, INVOICE_HEADERS).select(
            *lineage_columns, *INVOICE_COLUMNS
        )
    )
    stored_df = _replace_invoices(
        inputs.corrections.of_sums(raw_df), lineage_columns, inputs, output, files_df
    )
    ANNOUNCEMENTS.add(files_df, stored_df, output, run_no)
    return stored_df


def load_invoices(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Replace the invoices of each selected organization in ``invoice_rows``, and return all stored invoices."""
    raw_df = selection.of(inputs.table("invoice_rows"))
    return _replace_invoices(raw_df, ["row_id", "organization_id"], inputs, output)


def export_invoices(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Replace the JSON dataset of each selected organization in ``invoice_rows``, and read back all datasets.

    If an explicitly selected organization has no rows, its dataset is deleted.
    """
    spark = inputs.spark
    raw_df = selection.of(inputs.table("invoice_rows"))
    export = INVOICES_EXPORT.at(inputs.spark, output)
    records_df = materialize(
        to_portal_records(
            build_invoice_facts(
                raw_df, inputs.table("places"), ["row_id", "organization_id"]
            )
        )
    )
    selected_orgs_df = spark.range(1).select(
        F.explode(F.lit(list(selection.organizations or [])).cast("array<bigint>"))
    )
    target_orgs_df = raw_df.select(F.col("organization_id").alias("location_id")).union(
        selected_orgs_df
    )
    export.write_records(records_df, target_orgs_df, key=["invoice_id"])
    return export.read_records(records_df.schema)


def _replace_invoices(
    raw_df: DataFrame,
    lineage_columns: Sequence[str],
    inputs: Inputs,
    output: str,
    files_df: DataFrame | None = None,
) -> DataFrame:
    """Write the invoices in a single pass over the input, then build the reports from the ``note`` audit column.

    Organizations in ``files_df`` also have their data replaced, even if they have no input rows.
    """
    spark = inputs.spark
    annotated_df = build_annotated_facts(
        raw_df, inputs.table("places"), lineage_columns
    )
    if files_df is not None:
        annotated_df = union_all([annotated_df, files_df.select("organization_id")])
    table = INVOICES.at(spark, output)
    audit_df = table.replace_routed(annotated_df, is_invoice().eqNullSafe(True), "note")
    reports = [
        (
            COUNTERS,
            count_outcomes(
                audit_df.select("organization_id", "note.*").dropna(subset=["outcome"])
            ),
        ),
        (
            QUARANTINED_ROWS,
            audit_df.filter(F.isnotnull("note.quarantined.organization_id")).select(
                "note.quarantined.*"
            ),
        ),
        (
            OVERFLOWED_ROWS,
            audit_df.filter(F.isnotnull("note.oversized.organization_id")).select(
                "note.oversized.*"
            ),
        ),
    ]
    run_concurrently(
        spark,
        *(
            partial(report_table.at(spark, output).replace, report_df, audit_df)
            for report_table, report_df in reports
        ),
    )
    return table.read()

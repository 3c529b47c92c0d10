"""Costs and debt jobs, and format validation for all downloads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.datasets.columns import pivot_cells
from erari.datasets.uploads import (
    DATASET_KEY,
    filter_dataset_downloads,
    build_upload_requests,
)
from erari.sinks.quarantine import raise_on_violations
from erari.sinks.tables import Table
from erari.sources.downloads import (
    validate_downloads,
    get_latest_valid_files,
    is_well_formed,
    read_open_records,
    filter_yearly_downloads,
)
from erari.sources.inputs import SELECT_ALL, Inputs, Selection
from erari.sources.intake import register_files_to_load, quarantine_malformed_downloads
from erari.workspace import run_concurrently

COSTS_KEY = ("organization_id", "file_year", "record_no")
DEBT_KEY = ("organization_id", "record_no")

COSTS = Table("costs/costs", key=["organization_id"])
DEBT_TABLES = {
    name: Table(f"debt/{name}", key=["organization_id"])
    for name in ("debt_total", "debt_entity", "debt_trend")
}
UPLOAD_OUTBOX = Table("dataset_uploads/outbox", key=DATASET_KEY)
FORMAT_CHECKS = Table("format_checks", key=["file_id"])


def load_costs(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Load the yearly costs files into one table and return the full table.

    An organization's first year overwrites its existing rows and later years are appended. All
    years are written in a single load, so a rerun or restart cannot duplicate a year.
    """
    downloads = selection.of(
        filter_yearly_downloads(inputs.table("source_files"), "costs")
    )
    valid_files = quarantine_malformed_downloads(downloads, f"{output}/costs")
    table = COSTS.at(inputs.spark, output)
    table.replace(
        pivot_cells(read_open_records(downloads, valid_files), valid_files, COSTS_KEY),
        cleared=valid_files,
    )
    return table.read()


def load_debt(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> dict[str, DataFrame]:
    """Validate all debt files, overwrite each organization's rows and return the three tables by name."""
    file_name = F.col("file_name")
    is_debt = file_name.isin([f"{name}.csv" for name in DEBT_TABLES])
    downloads = selection.of(inputs.table("source_files")).filter(is_debt)
    files_to_load = register_files_to_load(downloads, f"{output}/debt")

    def load_table(name: str) -> DataFrame:
        files = files_to_load.filter(file_name == f"{name}.csv")
        table = DEBT_TABLES[name].at(inputs.spark, output)
        records = read_open_records(downloads.filter(file_name == f"{name}.csv"), files)
        table.replace(pivot_cells(records, files, DEBT_KEY), cleared=files)
        return table.read()

    return dict(
        zip(
            DEBT_TABLES,
            run_concurrently(
                inputs.spark, *(partial(load_table, name) for name in DEBT_TABLES)
            ),
        )
    )


def queue_uploads(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Queue the selected organizations' current costs and debt files for upload and return the full outbox.

    A dataset's requests overwrite its previous ones in a single load, so none is queued twice. They
    always cover all of its years because the first request truncates the dataset.
    """
    downloads = Selection(selection.organizations).of(
        filter_dataset_downloads(inputs.table("source_files"))
    )
    outbox = UPLOAD_OUTBOX.at(inputs.spark, output)
    outbox.replace(
        build_upload_requests(
            downloads,
            quarantine_malformed_downloads(downloads, f"{output}/dataset_uploads"),
        )
    )
    return outbox.read()


def check_formats(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL, strict: bool = False
) -> DataFrame:
    """Store and return each download's validation result. If ``strict``, raise after storing if any is malformed."""
    checks = validate_downloads(
        selection.of(inputs.table("source_files")), inputs.lookups.quote_repairs
    )
    checks = checks.drop("header", "parts")
    current_files = get_latest_valid_files(checks).select(
        "file_id", F.lit(True).alias("is_current")
    )
    table = FORMAT_CHECKS.at(inputs.spark, output)
    results = table.replace(
        checks.join(current_files, "file_id", "left")
        .fillna({"is_current": False})
        .drop("fetched_at")
    )
    if strict:
        raise_on_violations(results.filter(~is_well_formed()), table.path)
    return results

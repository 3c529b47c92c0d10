"""Jobs that write the provider tables under ``<output>/providers``."""

from pyspark.sql import DataFrame

from erari.functions.numbers import exceeds_money_precision
from erari.invoices.cleaning import get_provider_invoices
from erari.providers import identity, spending
from erari.sinks.tables import Table
from erari.sources.inputs import SELECT_ALL, Inputs, Selection

DIRECTORY = Table("providers/directory")
OVERSIZED_TOTALS = Table("providers/oversized_totals")
OVERSIZED_CELLS = Table("providers/oversized_cells")
SKETCHES = Table("providers/sketches", key=["organization_id"])


def rebuild_directory(inputs: Inputs, output: str) -> DataFrame:
    """Overwrite and return the provider directory, and report totals and cells that overflow the money type."""
    spark = inputs.spark
    invoice_rows = inputs.table("invoice_rows")
    directory = DIRECTORY.at(spark, output).overwrite(
        identity.build_provider_directory(invoice_rows)
    )
    oversized_totals = directory.filter(directory.total.isNull()).select(
        "provider", "invoices", "oversized_invoices"
    )
    has_oversized_cells = (
        not OVERSIZED_TOTALS.at(spark, output)
        .overwrite(oversized_totals)
        .filter("oversized_invoices > 0")
        .isEmpty()
    )
    oversized_cells = get_provider_invoices(
        invoice_rows.filter(exceeds_money_precision("import_fra") & has_oversized_cells)
    )
    OVERSIZED_CELLS.at(spark, output).overwrite(
        oversized_cells.select("provider", "organization_id", "row_id", "import_fra")
    )
    return directory.drop("oversized_invoices")


def update_provider_counts(
    inputs: Inputs, output: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Replace the selected organizations' sketches, and estimate distinct providers from all stored sketches."""
    invoice_rows = selection.of(inputs.table("invoice_rows"))
    sketches = SKETCHES.at(inputs.spark, output)
    sketches.replace(
        spending.build_provider_sketches(invoice_rows), cleared=invoice_rows
    )
    return spending.estimate_distinct_providers(sketches.read(), inputs.table("places"))

"""Invoice jobs and reports over a folder of input tables. Jobs write to a scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from erari.invoices import (
    audits,
    cleaning,
    coding,
    jobs,
    models,
    payments,
    reconciliation,
)
from erari.periods import CURRENT_YEAR, FIRST_INVOICE_YEAR
from erari.sources.inputs import Inputs
from erari.sources.intake import split_into_two_runs
from erari.workspace import scratch_folder


def load(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and load all invoice rows, and return the stored invoices."""
    return jobs.load_invoices(Inputs(spark, folder), scratch_folder(spark))


def files_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Run the invoice pipeline on two consecutive batches, and return the stored invoices."""
    output = scratch_folder(spark)
    first_inputs, second_inputs = split_into_two_runs(Inputs(spark, folder))
    jobs.refresh_invoices(first_inputs, output)
    return jobs.refresh_invoices(second_inputs, output)


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the cleaned invoices as JSON records for the portal, and read them back."""
    return jobs.export_invoices(Inputs(spark, folder), scratch_folder(spark))


def run_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count transformed, skipped and quarantined invoice rows per organization."""
    return cleaning.compute_run_counters(Inputs(spark, folder).table("invoice_rows"))


def payment_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compute days-to-pay statistics per organization and month."""
    return payments.compute_payment_periods(Inputs(spark, folder).table("invoice_rows"))


def unpaid_aging(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Compute the year-end aging of unpaid invoices per organization and provider."""
    return payments.compute_unpaid_aging(
        Inputs(spark, folder).table("invoice_rows"), date(year, 12, 31)
    )


def month_end_balances(
    spark: SparkSession,
    folder: str,
    first_year: int = FIRST_INVOICE_YEAR,
    last_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Compute each organization's accounts payable balance at every month end."""
    return payments.compute_month_end_balances(
        Inputs(spark, folder).table("invoice_rows"), first_year, last_year
    )


def value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute invoice amount quantiles per organization and year."""
    return payments.compute_amount_quantiles(
        Inputs(spark, folder).table("invoice_rows")
    )


def duplicate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find potential duplicate invoices issued within a week of each other."""
    return audits.find_duplicate_candidates(Inputs(spark, folder).table("invoice_rows"))


def value_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose amount is a high outlier for their provider."""
    return audits.find_amount_outliers(Inputs(spark, folder).table("invoice_rows"))


def file_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Report unchanged, changed, added and removed records between consecutive invoice downloads."""
    return audits.diff_consecutive_downloads(
        Inputs(spark, folder).table("source_files")
    )


def against_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile annual invoice totals with executed spending on goods, services and investment."""
    inputs = Inputs(spark, folder)
    return reconciliation.reconcile_invoices_with_budget(
        inputs.table("invoice_rows"), inputs.table("budget_rows")
    )


def misread_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much lenient parsing understates budget and invoice amounts."""
    inputs = Inputs(spark, folder)
    return reconciliation.audit_amount_parsing(
        inputs.table("invoice_rows"), inputs.table("budget_rows")
    )


def amount_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Profile amount ranges per organization, showing where values or totals overflow the money type."""
    return reconciliation.compute_amount_ranges(Inputs(spark, folder))


def late_payments(
    spark: SparkSession, folder: str, year: int = CURRENT_YEAR
) -> DataFrame:
    """Predict the probability that each invoice from ``year`` onwards takes more than 30 days to be paid."""
    return models.predict_late_payments(
        Inputs(spark, folder), scratch_folder(spark), year
    )


def budget_code_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest economic and functional budget codes for each invoice, based on booking history and budget labels."""
    return coding.suggest_budget_codes(Inputs(spark, folder), scratch_folder(spark))

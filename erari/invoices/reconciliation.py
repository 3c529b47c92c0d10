"""Reconciliation and data quality reports across invoice and budget rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import EXPENSE, with_phases
from erari.datasets import reports as datasets
from erari.functions.numbers import (
    amount,
    is_grouped_number,
    exceeds_money_precision,
    is_plain_number,
    sum_money,
    sum_money_or_zero,
    number,
    zero_if_null,
    ratio,
    remove_thousands_separators,
)
from erari.functions.text import is_blank
from erari.investments import reports as investments
from erari.invoices.cleaning import invoices
from erari.operators.reshape import union_all, with_column_evaluated_once
from erari.sources.inputs import Inputs
from erari.sources.schemas import BUDGET_AMOUNT_COLUMNS, INVOICE_AMOUNT_COLUMNS

# Expense chapters that are paid by invoice: goods and services, and investment.
INVOICED_CHAPTERS = ("2", "6")


def reconcile_invoices_with_budget(
    invoice_rows_df: DataFrame, budget_rows_df: DataFrame
) -> DataFrame:
    """Compare invoice totals with executed spending in ``INVOICED_CHAPTERS``, per organization and year."""
    invoiced_df = (
        invoices(invoice_rows_df)
        .groupBy("organization_id", F.col("invoice_year").alias("fiscal_year"))
        .agg(F.count("*").alias("invoices"), sum_money("amount").alias("invoiced"))
    )
    executed_df = (
        with_phases(budget_rows_df)
        .filter(
            F.col("chapter").isin(*INVOICED_CHAPTERS)
            & (F.col("kind") == EXPENSE)
            & F.col("is_executed")
        )
        .groupBy("organization_id", F.col("file_year").alias("fiscal_year"))
        .agg(sum_money("executed").alias("executed"))
    )
    return invoiced_df.join(
        executed_df, ["organization_id", "fiscal_year"], "full"
    ).withColumns(
        {
            "invoices": zero_if_null("invoices"),
            "coverage": ratio(F.col("invoiced"), F.col("executed")),
        }
    )


def audit_amount_parsing(
    invoice_rows_df: DataFrame, budget_rows_df: DataFrame
) -> DataFrame:
    """Profile each organization's number formats and the error from parsing thousands separators as decimal points."""
    notation = (
        F.when(is_plain_number("cell"), "plain")
        .when(is_grouped_number("cell"), "grouped")
        .when(~is_blank("cell"), "odd")
    )
    is_grouped = F.col("notation") == "grouped"
    return (
        with_column_evaluated_once(
            _unpivot_amount_cells(invoice_rows_df, budget_rows_df), "notation", notation
        )
        .dropna(subset=["notation"])
        .groupBy("organization_id", "column_name")
        .agg(
            *(
                F.count_if(F.col("notation") == name).alias(f"{name}_cells")
                for name in ("plain", "grouped", "odd")
            ),
            sum_money_or_zero(amount("cell"), is_grouped).alias("read_sum"),
            sum_money_or_zero(
                amount(remove_thousands_separators("cell")), is_grouped
            ).alias("meant_sum"),
        )
    )


def compute_amount_ranges(inputs: Inputs) -> DataFrame:
    """Profile amount ranges per organization and column, counting values that overflow the money type.

    Covers budgets, invoices, costs, debt and investments, so any null caused by an overflow can be traced
    here. ``turnover`` is the sum of absolute amounts; if it is not null, no sum of those amounts overflows.
    """
    amounts_df = _unpivot_amount_cells(
        inputs.table("invoice_rows"), inputs.table("budget_rows")
    )
    return (
        union_all(
            [
                amounts_df,
                datasets.extract_raw_amounts(inputs.table("source_files")),
                investments.stated_sums(inputs),
            ]
        )
        .dropna(subset=["cell"])
        .groupBy("organization_id", "column_name")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(exceeds_money_precision("cell")).alias("oversized_cells"),
            F.max(F.abs(number("cell"))).alias("largest"),
            sum_money(F.abs(amount("cell"))).alias("turnover"),
        )
    )


def _unpivot_amount_cells(
    invoice_rows_df: DataFrame, budget_rows_df: DataFrame
) -> DataFrame:
    def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
        return df.unpivot(
            "organization_id", list(columns), "column_name", "cell"
        ).dropna(subset=["cell"])

    return unpivot_columns(budget_rows_df, BUDGET_AMOUNT_COLUMNS).unionByName(
        unpivot_columns(invoice_rows_df, INVOICE_AMOUNT_COLUMNS)
    )

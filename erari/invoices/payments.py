"""Reports on payment periods, outstanding balances and invoice amount distributions per organization."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.functions.dates import format_iso_date, format_iso_month
from erari.functions.numbers import (
    try_cast_money,
    is_positive,
    sum_money,
    sum_money_or_zero,
    zero_if_null,
    ratio,
    sum_money_wide,
)
from erari.invoices.cleaning import invoices, with_payment_delay
from erari.operators.reshape import explode_variants, with_column_evaluated_once

# Statutory deadline for paying an invoice.
PAYMENT_TERM_DAYS = 30

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_QUANTILE_ACCURACY = 1_000


def compute_payment_periods(df: DataFrame) -> DataFrame:
    """Compute days-to-pay statistics for invoices with a positive amount, per organization and payment month.

    The exact median is cheap for any group size because tasks shuffle counts per delay value instead of rows.
    """
    amount, delay = F.col("amount"), F.col("delay")
    is_late = delay > PAYMENT_TERM_DAYS
    return (
        with_column_evaluated_once(with_payment_delay(invoices(df)), "amount", amount)
        .filter(delay.isNotNull() & is_positive(amount, "import_fra"))
        .groupBy(
            "organization_id",
            format_iso_month(F.date_add("invoice_date", delay)).alias("payment_month"),
        )
        .agg(
            F.count("*").alias("invoices"),
            sum_money(amount).alias("total"),
            ratio(F.sum(amount * delay), sum_money_wide(amount)).alias("weighted_days"),
            F.median(delay).alias("median_days"),
            F.count_if(is_late).alias("late_invoices"),
            sum_money_or_zero(amount, is_late).alias("late_total"),
        )
    )


def compute_unpaid_aging(df: DataFrame, as_of: date) -> DataFrame:
    """Sum unpaid invoices into aging buckets per organization and provider, as of the given date."""
    age = F.datediff(F.lit(as_of), "invoice_date")
    amount = F.col("amount")
    aging_buckets = {
        "due_0_30": age <= 30,
        "due_31_60": age.between(31, 60),
        "due_61_365": age.between(61, 365),
        "due_over_365": age > 365,
    }
    return (
        invoices(df)
        .filter(~F.col("paid") & (age >= 0))
        .groupBy("organization_id", "provider")
        .agg(
            F.count("*").alias("invoices"),
            *(
                sum_money_or_zero(amount, condition).alias(name)
                for name, condition in aging_buckets.items()
            ),
            format_iso_date(F.min("invoice_date")).alias("oldest_date"),
        )
    )


def compute_month_end_balances(
    df: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute each organization's open invoice count and total at every month end in the year range.

    An invoice increases the balance in its invoice month and decreases it in its payment month, so
    balances are running sums of at most one delta per organization and month. Paid invoices without
    a payment date are excluded. The total is null while any open invoice has an overflowed amount.
    """
    num_months = 12 * (last_year - first_year + 1)

    def to_month_index(date_col: Column) -> Column:
        """Return the month index, clamping dates before the period to 0 and dates after it to ``num_months``."""
        return F.least(
            F.greatest(
                12 * (F.year(date_col) - first_year) + F.month(date_col) - 1, F.lit(0)
            ),
            F.lit(num_months),
        )

    closing_month = F.when(
        F.col("paid"), to_month_index(F.greatest("invoice_date", "payment_date"))
    ).otherwise(num_months)
    open_event = {
        "month_no": to_month_index(F.col("invoice_date")),
        "count": 1,
        "worth": F.col("amount"),
    }
    close_event = {"month_no": closing_month, "count": -1, "worth": -F.col("amount")}
    monthly_delta = F.try_element_at("changes", "month_no")
    cumulative_window = Window.partitionBy("organization_id").orderBy("month_no")
    balance = {
        name: zero_if_null(F.sum(monthly_delta[name]).over(cumulative_window))
        for name in ("count", "worth", "overflows")
    }
    return (
        with_column_evaluated_once(invoices(df), "payment_date", F.col("payment_date"))
        .filter(~F.col("paid") | F.col("payment_date").isNotNull())
        .select("organization_id", explode_variants([open_event, close_event]))
        .withColumn("overflows", F.when(F.isnull("worth"), F.col("count")))
        .groupBy("organization_id", "month_no")
        .agg(F.struct(*(F.sum(name).alias(name) for name in balance)).alias("change"))
        .groupBy("organization_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month_no", "change"))).alias(
                "changes"
            )
        )
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), F.lit(num_months - 1))))
        .select(
            "organization_id",
            F.last_day(F.add_months(F.lit(date(first_year, 1, 1)), "month_no")).alias(
                "month_end"
            ),
            balance["count"].alias("open_invoices"),
            F.when(balance["overflows"] == 0, try_cast_money(balance["worth"])).alias(
                "open_total"
            ),
        )
    )


def compute_amount_quantiles(df: DataFrame) -> DataFrame:
    """Compute approximate invoice amount quantiles per organization and year, separately for companies and freelancers.

    Invoices whose amount overflows are counted but excluded from the quantiles.
    """
    group_keys = ["organization_id", "invoice_year", "freelance"]
    return (
        invoices(df)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("invoices"),
            F.percentile_approx(
                "amount", list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .select(
            *group_keys,
            "invoices",
            *(F.col("quantiles")[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )

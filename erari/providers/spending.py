"""Metrics on the distribution of invoiced spending across providers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erari.functions.dates import format_iso_date
from erari.functions.numbers import (
    try_cast_money,
    sum_money,
    ratio,
    null_on_overflow,
    sum_money_wide,
)
from erari.invoices.cleaning import get_provider_invoices
from erari.operators.ordered import compute_distribution
from erari.operators.reshape import (
    explode_variants,
    union_all,
    with_column_evaluated_once,
)
from erari.sources.dimensions import get_territories
from erari.workspace import materialize

# Yearly spending with one provider at or above this amount must be put out to tender.
TENDER_THRESHOLD = 15_000

_ORG_YEAR_KEY = ["organization_id", "invoice_year"]
# Sketches of 2**14 registers have a standard error of 0.8% and take at most 8 KB.
_SKETCH_PRECISION = 14


def _compute_yearly_totals(invoice_rows: DataFrame) -> DataFrame:
    return (
        get_provider_invoices(invoice_rows)
        .groupBy(*_ORG_YEAR_KEY, "provider")
        .agg(F.count("*").alias("invoices"), sum_money("amount").alias("total"))
    )


def rank_providers(invoice_rows: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each organization's top providers per year, with their share of total spending.

    Spark applies the top-N limit in each task before the shuffle, so no task sorts a whole organization.
    A total that overflows ranks first and makes that year's shares null.
    """
    totals = materialize(_compute_yearly_totals(invoice_rows))
    rank_window = Window.partitionBy(*_ORG_YEAR_KEY).orderBy(
        F.desc_nulls_first("total"), "provider"
    )
    return (
        totals.withColumn("provider_rank", F.row_number().over(rank_window))
        .filter(F.col("provider_rank") <= top_n)
        .join(
            totals.groupBy(*_ORG_YEAR_KEY).agg(
                sum_money_wide("total").alias("all_providers")
            ),
            _ORG_YEAR_KEY,
        )
        .select(
            *_ORG_YEAR_KEY,
            "provider_rank",
            "provider",
            "invoices",
            "total",
            ratio(F.col("total"), F.col("all_providers")).alias("share"),
        )
    )


def concentration(invoice_rows: DataFrame) -> DataFrame:
    """Compute provider concentration metrics for each organization's yearly spending.

    ``concentration`` is the Herfindahl index; ``providers_for_80`` is the number of top providers needed
    to reach 80% of the total. Providers without a positive total net of credit notes are excluded.
    If any provider's total overflows, all metrics except the provider count are null.
    """
    total = F.col("total")
    ties = F.col("ties")
    group_total = try_cast_money(F.col("group_sum"))
    share = ratio(total, group_total)
    # The tail is the smallest providers that sum to at most 20%, so it is not needed to reach 80%.
    tail_headroom = group_total - 5 * try_cast_money(F.col("sum_below"))
    tail_count = F.least(
        F.greatest(F.call_function("div", tail_headroom, 5 * total), F.lit(0)), ties
    )
    metrics = {
        "total": F.max(group_total),
        "concentration": F.least(F.sum(ties * share * share), F.lit(1.0)),
        "top_share": F.max(share),
        "providers_for_80": F.sum(ties - tail_count),
    }
    totals = materialize(_compute_yearly_totals(invoice_rows))
    overflowed = totals.filter(total.isNull()).select(
        *_ORG_YEAR_KEY, F.lit(1).alias("ties")
    )
    return (
        union_all(
            [
                compute_distribution(totals.filter(total > 0), _ORG_YEAR_KEY, "total"),
                overflowed,
            ]
        )
        .groupBy(*_ORG_YEAR_KEY)
        .agg(
            F.sum(ties).alias("providers"),
            *(null_on_overflow(metrics[name], share).alias(name) for name in metrics),
        )
    )


def compute_rolling_spend(
    invoice_rows: DataFrame, threshold: int = TENDER_THRESHOLD, window_days: int = 365
) -> DataFrame:
    """Return the invoice dates on which a provider's rolling total of below-threshold invoices reaches the threshold.

    Invoices are pre-aggregated by day, so a window holds at most one row per calendar day.
    """
    partition_keys = ["organization_id", "provider"]
    daily_window = Window.partitionBy(*partition_keys).orderBy("day_no")
    rolling_window = daily_window.rangeBetween(1 - window_days, 0)
    return (
        with_column_evaluated_once(
            get_provider_invoices(invoice_rows), "amount", F.col("amount")
        )
        .filter((F.col("amount") > 0) & (F.col("amount") < threshold))
        .groupBy(*partition_keys, F.unix_date("invoice_date").alias("day_no"))
        .agg(F.count("*").alias("invoices"), sum_money("amount").alias("total"))
        .withColumns(
            {
                "window_invoices": F.sum("invoices").over(rolling_window),
                "window_total": try_cast_money(F.sum("total").over(rolling_window)),
            }
        )
        .select(
            *partition_keys,
            format_iso_date(F.date_from_unix_date("day_no")).alias("invoice_date"),
            "window_invoices",
            "window_total",
            (F.lag("window_total", default=0).over(daily_window) < threshold).alias(
                "first_crossing"
            ),
        )
        .filter(F.col("window_total") >= threshold)
    )


def build_provider_sketches(invoice_rows: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of providers per organization and year."""
    return (
        get_provider_invoices(invoice_rows)
        .groupBy(*_ORG_YEAR_KEY)
        .agg(
            F.count("*").alias("invoices"),
            F.hll_sketch_agg("provider", _SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_providers(sketches: DataFrame, places: DataFrame) -> DataFrame:
    """Estimate distinct providers per organization, region and country.

    Merges the output of :func:`build_provider_sketches` without rereading the invoices.
    """
    scopes = {
        "organization": F.col("organization_id"),
        "region": F.col("autonomous_region_id"),
        "country": 0,
    }
    return (
        sketches.join(get_territories(places), "organization_id", "left")
        .select(
            "*",
            explode_variants(
                {"scope": scope, "scope_id": scope_id}
                for scope, scope_id in scopes.items()
            ),
        )
        .dropna(subset=["scope_id"])
        .groupBy("scope", "scope_id", "invoice_year")
        .agg(
            F.sum("invoices").alias("invoices"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "providers_estimate"
            ),
        )
    )

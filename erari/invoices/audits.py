"""Invoice audits: potential duplicates, amount outliers and changes between downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null, ratio
from erari.functions.text import empty_if_null, strip
from erari.invoices.cleaning import get_provider_invoices
from erari.operators.ordered import (
    compute_distribution,
    id_to_block,
    compute_medians,
    with_previous,
)
from erari.operators.reshape import prepare_for_skew_join, with_column_evaluated_once
from erari.sources.downloads import validate_downloads, read_records
from erari.sources.schemas import INVOICE_HEADERS
from erari.sources.versions import assign_comparison_roles, pair_consecutive_versions
from erari.workspace import materialize

# Identity columns match an invoice across downloads; state columns determine whether it has changed.
_IDENTITY_COLUMNS = ("data_fra", "import_fra", "nif_prov", "nom_prov", "concepte_fra")
_STATE_COLUMNS = ("estat_fra", "data_pagament")


def filter_invoice_downloads(downloads: DataFrame) -> DataFrame:
    return downloads.filter(F.col("file_name") == "invoices.csv")


def _filter_charges(invoice_rows: DataFrame) -> DataFrame:
    """Return invoices from known providers, excluding credit notes and zero amounts."""
    return with_column_evaluated_once(
        get_provider_invoices(invoice_rows), "amount", F.col("amount")
    ).filter(F.col("amount") > 0)


def find_duplicate_candidates(
    invoice_rows: DataFrame, within_days: int = 7
) -> DataFrame:
    """Find invoices dated at most ``within_days`` after the previous one with the same organization, provider and amount."""
    match_keys = ["organization_id", "provider", "amount"]
    lag_columns = ["row_id", "invoice_date", "paid", "subject"]
    charges = _filter_charges(invoice_rows).withColumn(
        "subject", F.lower(empty_if_null(strip("concepte_fra")))
    )
    lagged = with_previous(
        charges.select(*match_keys, *lag_columns),
        keys=match_keys,
        order=["invoice_date", "row_id"],
        carried=lag_columns,
        blocks=[F.col("invoice_date"), id_to_block("row_id")],
    )
    return lagged.select(
        "row_id",
        F.col("previous.row_id").alias("previous_row_id"),
        *match_keys,
        F.datediff("invoice_date", "previous.invoice_date").alias("days_apart"),
        (
            (F.col("subject") != "") & (F.col("subject") == F.col("previous.subject"))
        ).alias("same_subject"),
        (F.col("paid") & F.col("previous.paid")).alias("both_paid"),
    ).filter(F.col("days_apart") <= within_days)


def find_amount_outliers(
    invoice_rows: DataFrame, min_invoices: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Find invoices more than ``mad_threshold`` median absolute deviations (MAD) above their provider's median."""
    provider_key = ["provider"]
    charges = materialize(
        _filter_charges(invoice_rows).select(
            "row_id", "organization_id", "provider", "amount"
        )
    )
    provider_medians = materialize(
        compute_medians(
            compute_distribution(charges, provider_key, "amount"),
            provider_key,
            "amount",
        )
        .filter(F.col("group_rows") >= min_invoices)
        .select("provider", F.col("median").alias("median_amount"))
    )
    deviation = F.col("amount") - F.col("median_amount")
    mad = F.col("median")
    abs_deviations = charges.join(provider_medians, provider_key).withColumn(
        "distance", F.abs(deviation)
    )
    provider_mads = compute_medians(
        compute_distribution(abs_deviations, provider_key, "distance"),
        provider_key,
        "distance",
    )
    return (
        charges.join(
            prepare_for_skew_join(provider_medians.join(provider_mads, provider_key)),
            provider_key,
        )
        .filter((mad > 0) & (deviation > mad_threshold * mad))
        .select(
            *charges.columns,
            F.col("median_amount").cast("double"),
            mad.cast("double").alias("deviation"),
            ratio(deviation, mad).alias("score"),
        )
    )


def diff_consecutive_downloads(downloads: DataFrame) -> DataFrame:
    """Compare each well-formed invoice download with the organization's previous one.

    Records have no primary key and may be duplicated, so they are matched by count: first per identity
    and state, then per identity. This avoids join fan-out on duplicates.
    """
    downloads = filter_invoice_downloads(downloads)
    validation_results = validate_downloads(downloads)
    comparisons = pair_consecutive_versions(validation_results).drop("file_name")
    matched_count = F.least("new", "old")
    counts = (
        read_records(
            downloads,
            assign_comparison_roles(comparisons, validation_results),
            INVOICE_HEADERS,
        )
        .select(*_IDENTITY_COLUMNS, *_STATE_COLUMNS, F.inline("roles"))
        .groupBy("comparison", *_IDENTITY_COLUMNS, *_STATE_COLUMNS)
        .agg(
            F.count_if("is_new").alias("new"), F.count_if(~F.col("is_new")).alias("old")
        )
        .groupBy("comparison", *_IDENTITY_COLUMNS)
        .agg(
            F.sum(matched_count).alias("same"),
            F.sum("new").alias("new"),
            F.sum("old").alias("old"),
        )
        .groupBy(F.col("comparison").alias("file_id"))
        .agg(
            F.sum("same").alias("unchanged"),
            F.sum(matched_count - F.col("same")).alias("changed"),
            F.sum(F.col("new") - matched_count).alias("added"),
            F.sum(F.col("old") - matched_count).alias("removed"),
        )
    )
    return comparisons.join(counts, "file_id", "left").withColumns(
        {name: zero_if_null(name) for name in counts.columns[1:]}
    )

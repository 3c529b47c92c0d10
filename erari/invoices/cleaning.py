"""Transform raw invoice rows into invoice facts. All transformations are row-level and support batch and streaming."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.dates import invoice_day, format_iso_date
from erari.functions.numbers import amount, exceeds_money_precision, number
from erari.functions.text import is_blank, empty_if_null, strip
from erari.operators.reshape import with_column_evaluated_once
from erari.sources.dimensions import get_territories

# States that exclude a row from the invoices: offset by a credit note, payment proposed, or returned to the provider.
SKIPPED_STATES = ("Abonament compensat", "Proposta pagament", "Retornada a proveïdor")
PAID_STATE = "pagada"

SKIPPED_DATE, SKIPPED_STATE, QUARANTINED, TRANSFORMED = OUTCOMES = (
    "skipped_date",
    "skipped_state",
    "quarantined",
    "transformed",
)
BUDGET_CODE_COLUMNS = ("economic_budget_line_code", "functional_budget_line_code")


def provider() -> Column:
    """Return the provider's tax ID, trimmed and uppercased, or an empty string if it is missing."""
    return F.upper(empty_if_null(strip("nif_prov")))


def with_outcome(df: DataFrame) -> DataFrame:
    """Add ``invoice_date`` and classify each row's ``outcome`` as the first match in ``OUTCOMES``."""
    outcome = (
        F.when(F.isnull("invoice_date"), SKIPPED_DATE)
        .when(F.col("estat_fra").isin(*SKIPPED_STATES), SKIPPED_STATE)
        .when(F.isnull("estat_fra") | F.isnull("import_fra"), QUARANTINED)
        .otherwise(TRANSFORMED)
    )
    return with_column_evaluated_once(
        df, "invoice_date", invoice_day("data_fra")
    ).withColumn("outcome", outcome)


def invoices(df: DataFrame) -> DataFrame:
    """Return the valid invoices with typed columns for reporting. Spark prunes any unused columns.

    Company tax IDs start with a letter, so all other providers are flagged as ``freelance``.
    """
    return _with_typed_columns(with_outcome(df).filter(F.col("outcome") == TRANSFORMED))


def _with_typed_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "invoice_year": F.year("invoice_date"),
            "payment_date": invoice_day("data_pagament"),
            "amount": amount("import_fra"),
            "paid": F.lower(strip("estat_fra")) == PAID_STATE,
            "provider": provider(),
            "freelance": ~empty_if_null("nif_prov").rlike(r"\A[A-Za-z]"),
        }
    )


def get_provider_invoices(df: DataFrame) -> DataFrame:
    """Return the :func:`invoices` that have a provider tax ID."""
    return with_column_evaluated_once(
        invoices(df), "provider", F.col("provider")
    ).filter(F.col("provider") != "")


def with_payment_delay(invoices_df: DataFrame) -> DataFrame:
    """Add the payment ``delay`` in days to :func:`invoices`; null unless paid on or after the invoice date."""
    delay_days = F.col("delay")
    delay_df = with_column_evaluated_once(
        invoices_df, "delay", F.datediff("payment_date", "invoice_date")
    )
    return delay_df.withColumn(
        "delay", F.when(F.col("paid") & (delay_days >= 0), delay_days)
    )


def build_invoice_facts(
    df: DataFrame, places_df: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Build one invoice fact per valid row, in the portal's storage schema.

    ``invoice_id`` is derived from ``lineage_columns``, which identify the source row, so IDs are stable
    across reloads and rows with identical values remain distinct.
    """
    return (
        build_annotated_facts(df, places_df, lineage_columns)
        .filter(is_invoice())
        .drop("note")
    )


def is_invoice() -> Column:
    return F.col("note.outcome") == TRANSFORMED


def build_annotated_facts(
    df: DataFrame, places_df: DataFrame, lineage_columns: Sequence[str]
) -> DataFrame:
    """Map every row to the :func:`build_invoice_facts` schema, adding a ``note`` struct of audit metadata.

    The struct holds the ``outcome``, the ``lost_payment_date`` flag, the source row if it is
    ``quarantined``, and the lineage columns and raw amount if the amount is ``oversized``.
    """
    audit_struct = F.struct(
        "outcome",
        _is_payment_date_unparseable(),
        F.when(F.col("outcome") == QUARANTINED, F.struct(*df.columns)).alias(
            "quarantined"
        ),
        F.when(
            exceeds_money_precision("import_fra"),
            F.struct(*lineage_columns, "import_fra"),
        ).alias("oversized"),
    )
    return (
        _with_typed_columns(with_outcome(df))
        .join(get_territories(places_df), "organization_id", "left")
        .select(
            *lineage_columns,
            "province_id",
            "autonomous_region_id",
            F.concat_ws(":", *lineage_columns).alias("invoice_id"),
            format_iso_date(F.col("invoice_date")).alias("invoice_date"),
            format_iso_date(F.col("payment_date")).alias("payment_date"),
            number("import_fra").alias("value"),
            "paid",
            strip("nif_prov").alias("provider_id"),
            strip("nom_prov").alias("provider_name"),
            strip("concepte_fra").alias("subject"),
            "freelance",
            *(F.lit(None).cast("string").alias(name) for name in BUDGET_CODE_COLUMNS),
            audit_struct.alias("note"),
        )
    )


def to_portal_records(facts_df: DataFrame) -> DataFrame:
    """Map invoice facts to the portal's import schema. Infinite values become null, as JSON cannot represent them."""
    return facts_df.select(
        F.col("organization_id").alias("location_id"),
        "province_id",
        "autonomous_region_id",
        F.when(F.abs("value") < math.inf, F.col("value")).alias("value"),
        F.col("invoice_date").alias("date"),
        "invoice_id",
        "provider_id",
        "provider_name",
        "payment_date",
        "paid",
        "subject",
        "freelance",
        *BUDGET_CODE_COLUMNS,
    )


def quarantined_rows(df: DataFrame) -> DataFrame:
    """Return the otherwise valid rows that have a null state or amount."""
    incomplete_df = df.filter(F.isnull("estat_fra") | F.isnull("import_fra"))
    return (
        with_outcome(incomplete_df)
        .filter(F.col("outcome") == QUARANTINED)
        .select(*df.columns)
    )


def compute_run_counters(df: DataFrame) -> DataFrame:
    """Count each organization's rows by outcome, along with its invoices that have an unparseable payment date."""
    parsed_df = with_column_evaluated_once(
        with_outcome(df), "payment_date", invoice_day("data_pagament")
    )
    return count_outcomes(
        parsed_df.select("organization_id", "outcome", _is_payment_date_unparseable())
    )


def count_outcomes(audit_df: DataFrame) -> DataFrame:
    """Aggregate ``(organization_id, outcome, lost_payment_date)`` rows into the :func:`compute_run_counters` output."""
    return audit_df.groupBy("organization_id").agg(
        F.count("*").alias("input_rows"),
        *(
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in OUTCOMES
        ),
        F.count_if("lost_payment_date").alias("unreadable_payment_dates"),
    )


def _is_payment_date_unparseable() -> Column:
    is_unparseable = (
        (F.col("outcome") == TRANSFORMED)
        & ~is_blank("data_pagament")
        & F.isnull("payment_date")
    )
    return is_unparseable.alias("lost_payment_date")

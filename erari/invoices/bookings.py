"""Resolve the budget codes that accountants have booked invoices to. Supports batch and streaming inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.budgets.rows import ECONOMIC, EXPENSE, FUNCTIONAL, kind, label_code
from erari.functions.text import strip
from erari.invoices.cleaning import invoices
from erari.operators.reshape import union_all

# For each area, the budget label column with codes at the level used to book invoices.
BOOKED_LABELS = {ECONOMIC: "parclseco_3d", FUNCTIONAL: "parclsfun"}
BOOKED_CODE_LENGTH = 3


def collect_known_codes(budget_rows: DataFrame) -> dict[str, list[str]]:
    """Collect each area's three-character expense codes. The 12-character alphabet limits these to 1,728 per area."""
    codes = (
        budget_rows.filter(kind() == EXPENSE)
        .select(*map(label_code, BOOKED_LABELS.values()))
        .toDF(*BOOKED_LABELS)
    )
    code_sets = (
        F.collect_set(F.when(F.length(area) == BOOKED_CODE_LENGTH, codes[area]))
        for area in BOOKED_LABELS
    )
    return dict(zip(BOOKED_LABELS, map(sorted, codes.agg(*code_sets).first())))


def booked_invoices(
    invoice_rows: DataFrame, bookings: DataFrame, budget_rows: DataFrame
) -> DataFrame:
    """Return one row per ``row_id`` with an invoice or a booking; ``organization_id`` is null without an invoice.

    All codes come from the booking with the highest id. ``<area>_code`` holds the raw value and
    ``<area>_budget_line_code`` the trimmed value, if it is a known code. The inputs are unioned and aggregated
    instead of joined, so state is one small row per invoice regardless of the number or order of bookings.
    """
    booking = F.struct("booking_id", *(f"{area}_code" for area in BOOKED_LABELS))
    events = [
        invoices(invoice_rows).select("row_id", "organization_id"),
        bookings.select(
            F.col("invoice_row_id").alias("row_id"), booking.alias("booking")
        ),
    ]
    validated_codes = {
        f"{area}_budget_line_code": F.when(
            strip(f"{area}_code").isin(codes), strip(f"{area}_code")
        )
        for area, codes in collect_known_codes(budget_rows).items()
    }
    return (
        union_all(events)
        .groupBy("row_id")
        .agg(
            *(F.max(name).alias(name) for name in ("organization_id", "booking")),
            F.count("booking").alias("bookings"),
        )
        .select("row_id", "organization_id", "booking.*", "bookings")
        .withColumns(validated_codes)
    )

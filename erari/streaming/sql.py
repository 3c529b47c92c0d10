"""DuckDB reference queries over the input tables, giving the expected final output of the streaming jobs."""

from erari.budgets.sql import TYPED_BUDGET_ROWS
from erari.functions.sql import cast_money, ratio, strip_whitespace
from erari.invoices.sql import INVOICE_FACTS, INVOICES_CTE

APPENDED_INVOICES = f"SELECT * EXCLUDE (economic_budget_line_code, functional_budget_line_code) FROM ({INVOICE_FACTS})"

MONTHLY_TOTALS = f"""{INVOICES_CTE}
SELECT organization_id, left(CAST(invoice_date AS VARCHAR), 7) AS invoice_month, count(*) AS invoices,
    {cast_money("sum(amount)")} AS total, {cast_money("sum(if(paid, amount, 0))")} AS paid_total,
    count(*) FILTER (CAST(make_timestamp(epoch_us(received_at)) AS DATE) - invoice_date > 30) AS late_invoices,
    max(received_at) AS last_received_at
FROM invoice GROUP BY ALL
"""

DUPLICATE_ROWS = """
SELECT min(row_id) AS first_row_id, max(row_id) AS last_row_id, organization_id, count(*) AS copies,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM invoice_rows
GROUP BY organization_id, data_fra, data_pagament, estat_fra, import_fra, nif_prov, nom_prov, concepte_fra
HAVING count(*) > 1
"""

BOOKED_INVOICES = rf"""{INVOICES_CTE},
known AS (
    SELECT regexp_extract({strip_whitespace("parclseco_3d")}, '^([I0-9-]+)-[^\n]+$', 1) AS economic,
        regexp_extract({strip_whitespace("parclsfun")}, '^([I0-9-]+)-[^\n]+$', 1) AS functional
    FROM budget_rows WHERE {strip_whitespace("tippartida")} = 'Despeses'
),
latest AS (
    SELECT invoice_row_id AS row_id, booking_id, count(*) OVER (PARTITION BY invoice_row_id) AS bookings,
        {strip_whitespace("economic_code")} AS economic, {strip_whitespace("functional_code")} AS functional
    FROM invoice_bookings QUALIFY booking_id = max(booking_id) OVER (PARTITION BY invoice_row_id)
)
SELECT row_id, organization_id, booking_id, coalesce(bookings, 0) AS bookings,
    if(length(economic) = 3 AND economic IN (SELECT economic FROM known), economic, NULL) AS economic_budget_line_code,
    if(length(functional) = 3 AND functional IN (SELECT functional FROM known), functional, NULL)
        AS functional_budget_line_code
FROM invoice LEFT JOIN latest USING (row_id)
"""

CHAPTER_EXECUTION = f"""
SELECT organization_id, file_year, kind, chapter, {cast_money("coalesce(sum(r.planned), 0)")} AS planned,
    {cast_money("coalesce(sum(r.updated), 0)")} AS updated, {cast_money("coalesce(sum(r.executed), 0)")} AS executed,
    {ratio("coalesce(sum(r.executed), 0)", "sum(r.updated)")} AS execution_rate
FROM ({TYPED_BUDGET_ROWS}) r WHERE chapter IS NOT NULL AND (is_planned OR is_updated OR is_executed) GROUP BY ALL
"""

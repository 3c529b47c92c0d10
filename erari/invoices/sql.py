"""DuckDB SQL equivalents of the invoice queries, run against the input tables."""

from erari.budgets.sql import TYPED_BUDGET_ROWS
from erari.functions.sql import (
    amount,
    is_blank_text,
    has_thousands_separators,
    parse_invoice_date,
    cast_money,
    parse_number,
    ratio,
    strip_whitespace,
)

INVOICES_CTE = f"""
WITH classed AS (
    SELECT *, {parse_invoice_date("data_fra")} AS invoice_date, {parse_invoice_date("data_pagament")} AS payment_date,
        CASE WHEN invoice_date IS NULL THEN 'skipped_date'
            WHEN estat_fra IN ('Abonament compensat', 'Proposta pagament', 'Retornada a proveïdor') THEN 'skipped_state'
            WHEN estat_fra IS NULL OR import_fra IS NULL THEN 'quarantined'
            ELSE 'transformed' END AS outcome
    FROM invoice_rows
),
invoice AS (
    SELECT *, CAST(year(invoice_date) AS INT) AS invoice_year, {amount("import_fra")} AS amount,
        lower({strip_whitespace("estat_fra")}) = 'pagada' AS paid, coalesce(upper({strip_whitespace("nif_prov")}), '') AS provider,
        coalesce(NOT regexp_matches(nif_prov, '^[A-Za-z]'), true) AS freelance, payment_date - invoice_date AS delay
    FROM classed WHERE outcome = 'transformed'
)
"""

INVOICE_FACTS = f"""{INVOICES_CTE}
SELECT row_id, organization_id, province_id, autonomous_region_id, row_id || ':' || organization_id AS invoice_id,
    CAST(invoice_date AS VARCHAR) AS invoice_date, CAST(payment_date AS VARCHAR) AS payment_date,
    {parse_number("import_fra")} AS value, paid,
    {strip_whitespace("nif_prov")} AS provider_id, {strip_whitespace("nom_prov")} AS provider_name,
    {strip_whitespace("concepte_fra")} AS subject, freelance,
    CAST(NULL AS VARCHAR) AS economic_budget_line_code, CAST(NULL AS VARCHAR) AS functional_budget_line_code
FROM invoice LEFT JOIN places ON place_id = organization_id
"""

RUN_COUNTERS = f"""{INVOICES_CTE}
SELECT organization_id, count(*) AS input_rows,
    count(*) FILTER (outcome = 'skipped_date') AS skipped_date,
    count(*) FILTER (outcome = 'skipped_state') AS skipped_state,
    count(*) FILTER (outcome = 'quarantined') AS quarantined,
    count(*) FILTER (outcome = 'transformed') AS transformed,
    count(*) FILTER (outcome = 'transformed' AND payment_date IS NULL AND NOT {is_blank_text("data_pagament")})
        AS unreadable_payment_dates
FROM classed GROUP BY ALL
"""

PAYMENT_PERIODS = f"""{INVOICES_CTE}
SELECT organization_id, left(CAST(payment_date AS VARCHAR), 7) AS payment_month,
    count(*) AS invoices, {cast_money("sum(amount)")} AS total,
    {ratio("sum(CAST(amount AS DECIMAL(28, 2)) * delay)", "sum(amount)")} AS weighted_days,
    median(delay) AS median_days,
    count(*) FILTER (delay > 30) AS late_invoices, {cast_money("sum(if(delay > 30, amount, 0))")} AS late_total
FROM invoice WHERE paid AND amount > 0 AND delay >= 0 GROUP BY ALL
"""

UNPAID_AGING = f"""{INVOICES_CTE}
SELECT organization_id, provider, count(*) AS invoices,
    {cast_money("sum(if(age <= 30, amount, 0))")} AS due_0_30,
    {cast_money("sum(if(age BETWEEN 31 AND 60, amount, 0))")} AS due_31_60,
    {cast_money("sum(if(age BETWEEN 61 AND 365, amount, 0))")} AS due_61_365,
    {cast_money("sum(if(age > 365, amount, 0))")} AS due_over_365,
    CAST(min(invoice_date) AS VARCHAR) AS oldest_date
FROM (SELECT *, DATE '2026-12-31' - invoice_date AS age FROM invoice) WHERE NOT paid AND age >= 0 GROUP BY ALL
"""

MONTH_END_BALANCES = f"""{INVOICES_CTE}
SELECT organization_id, month_end, count(*) FILTER (is_open) AS open_invoices,
    {cast_money("sum(if(is_open, amount, 0))")} AS open_total
FROM (
    SELECT organization_id, amount, last_day(month_start) AS month_end,
        invoice_date <= month_end AND (NOT paid OR payment_date > month_end) AS is_open
    FROM invoice, range(DATE '2022-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) months (month_start)
    WHERE NOT paid OR payment_date IS NOT NULL
)
GROUP BY ALL
"""

DUPLICATE_CANDIDATES = f"""{INVOICES_CTE}
SELECT row_id, lag(row_id) OVER charge AS previous_row_id, organization_id, provider, amount,
    CAST(invoice_date - lag(invoice_date) OVER charge AS INT) AS days_apart,
    coalesce(subject = lag(subject) OVER charge, false) AS same_subject, paid AND lag(paid) OVER charge AS both_paid
FROM (SELECT *, nullif(lower({strip_whitespace("concepte_fra")}), '') AS subject FROM invoice)
WHERE provider <> '' AND amount > 0
WINDOW charge AS (PARTITION BY organization_id, provider, amount ORDER BY invoice_date, row_id)
QUALIFY days_apart <= 7
"""

VALUE_OUTLIERS = f"""{INVOICES_CTE},
centred AS (
    SELECT *, median(CAST(amount AS DECIMAL(24, 4))) OVER (PARTITION BY provider) AS centre
    FROM invoice WHERE provider <> '' AND amount > 0 QUALIFY count(*) OVER (PARTITION BY provider) >= 10
)
SELECT row_id, organization_id, provider, amount, CAST(centre AS DOUBLE) AS median_amount,
    CAST(spread AS DOUBLE) AS deviation, {ratio("amount - centre", "spread")} AS score
FROM (SELECT *, median(abs(amount - centre)) OVER (PARTITION BY provider) AS spread FROM centred)
WHERE spread > 0 AND amount - centre > 10 * spread
"""

INVOICES_AGAINST_BUDGET = f"""{INVOICES_CTE}
SELECT organization_id, fiscal_year, coalesce(invoices, 0) AS invoices, invoiced, executed,
    {ratio("invoiced", "executed")} AS coverage
FROM (
    SELECT organization_id, invoice_year AS fiscal_year, count(*) AS invoices, {cast_money("sum(amount)")} AS invoiced
    FROM invoice GROUP BY ALL
) FULL JOIN (
    SELECT organization_id, file_year AS fiscal_year, {cast_money("sum(executed)")} AS executed
    FROM ({TYPED_BUDGET_ROWS}) WHERE is_executed AND kind = 'G' AND chapter IN ('2', '6') GROUP BY ALL
) USING (organization_id, fiscal_year)
"""

MISREAD_AMOUNTS = rf"""
WITH cells AS (
    SELECT organization_id, column_name, cell FROM budget_rows UNPIVOT (cell FOR column_name IN (
        impassig_v3, impassig_v4, importpartotal, importprjpartotal, importpardefin, importprjpardefin
    ))
    UNION ALL SELECT organization_id, 'import_fra', import_fra FROM invoice_rows
),
classed AS (
    SELECT *, {amount("cell")} AS as_read, {amount("replace(cell, '.', '')")} AS as_meant,
        regexp_full_match({strip_whitespace("cell")}, '[+-]?[0-9]+([,.][0-9]+)?') AS is_plain,
        {has_thousands_separators("cell")} AS is_grouped
    FROM cells WHERE NOT {is_blank_text("cell")}
)
SELECT organization_id, column_name, count(*) FILTER (is_plain) AS plain_cells,
    count(*) FILTER (is_grouped) AS grouped_cells, count(*) FILTER (NOT is_plain AND NOT is_grouped) AS odd_cells,
    {cast_money("sum(if(is_grouped, as_read, 0))")} AS read_sum, {cast_money("sum(if(is_grouped, as_meant, 0))")} AS meant_sum
FROM classed GROUP BY ALL
"""

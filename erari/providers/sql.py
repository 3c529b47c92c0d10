"""DuckDB SQL equivalents of the provider queries, run against the input tables."""

from erari.functions.sql import cast_money, normalize_name, ratio, strip_whitespace
from erari.invoices.sql import INVOICES_CTE

_WITH_YEARLY = f"""{INVOICES_CTE},
yearly AS (
    SELECT organization_id, invoice_year, provider, count(*) AS invoices, {cast_money("sum(amount)")} AS total
    FROM invoice WHERE provider <> '' GROUP BY ALL
)
"""

RANKING = f"""{_WITH_YEARLY}
SELECT organization_id, invoice_year,
    CAST(row_number() OVER (peers ORDER BY total DESC, provider) AS INT) AS provider_rank,
    provider, invoices, total, {ratio("total", "sum(total) OVER peers")} AS share
FROM yearly WINDOW peers AS (PARTITION BY organization_id, invoice_year) QUALIFY provider_rank <= 10
"""

CONCENTRATION = f"""{_WITH_YEARLY}
SELECT organization_id, invoice_year, count(*) AS providers, {cast_money("sum(total)")} AS total,
    sum(share * share) AS concentration, max(share) AS top_share, min(place) FILTER (reaches_80) AS providers_for_80
FROM (
    SELECT *, {ratio("total", "sum(total) OVER peers")} AS share, row_number() OVER largest AS place,
        5 * sum(total) OVER largest >= 4 * sum(total) OVER peers AS reaches_80
    FROM yearly WHERE total > 0
    WINDOW peers AS (PARTITION BY organization_id, invoice_year), largest AS (peers ORDER BY total DESC, provider)
)
GROUP BY ALL
"""

ROLLING_SPEND = f"""{INVOICES_CTE},
small AS (SELECT * FROM invoice WHERE provider <> '' AND amount > 0 AND amount < 15000),
rolling AS (
    SELECT organization_id, provider, billing_day, count(*) AS window_invoices, {cast_money("sum(amount)")} AS window_total
    FROM (SELECT DISTINCT organization_id, provider, invoice_date AS billing_day FROM small)
    JOIN small USING (organization_id, provider)
    WHERE billing_day - invoice_date BETWEEN 0 AND 364 GROUP BY ALL
)
SELECT organization_id, provider, CAST(billing_day AS VARCHAR) AS invoice_date, window_invoices, window_total,
    coalesce(lag(window_total) OVER (PARTITION BY organization_id, provider ORDER BY billing_day) < 15000, true)
        AS first_crossing
FROM rolling QUALIFY window_total >= 15000
"""

DIRECTORY = f"""{INVOICES_CTE}
SELECT provider, first(name ORDER BY uses DESC, name) FILTER (name IS NOT NULL) AS usual_name,
    count(DISTINCT name) AS names, count(DISTINCT organization_id) AS organizations,
    count(*) AS invoices, {cast_money("sum(amount)")} AS total,
    CAST(min(invoice_date) AS VARCHAR) AS first_date, CAST(max(invoice_date) AS VARCHAR) AS last_date
FROM (
    SELECT *, nullif({strip_whitespace("nom_prov")}, '') AS name, count(*) OVER (PARTITION BY provider, name) AS uses
    FROM invoice WHERE provider <> ''
)
GROUP BY provider
"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT upper({strip_whitespace("nif_prov")}) AS provider, {normalize_name("nom_prov")} AS name, count(*) AS row_count
    FROM invoice_rows WHERE provider <> '' GROUP BY ALL
),
link AS (SELECT DISTINCT a.provider AS one, b.provider AS other FROM named a JOIN named b USING (name)),
reach (provider, reached) AS (
    SELECT DISTINCT provider, provider FROM named
    UNION SELECT provider, other FROM reach JOIN link ON one = reached
)
SELECT provider, group_id, count(*) OVER members AS group_size,
    CAST(sum(row_count) OVER members AS BIGINT) AS group_rows
FROM (SELECT provider, min(reached) AS group_id FROM reach GROUP BY provider)
JOIN (SELECT provider, sum(row_count) AS row_count FROM named GROUP BY provider) USING (provider)
WINDOW members AS (PARTITION BY group_id)
"""

EXACT_PROVIDER_COUNTS = f"""{INVOICES_CTE}
SELECT scope, scope_id, invoice_year, count(*) AS invoices, count(DISTINCT provider) AS providers
FROM (
    SELECT invoice_year, provider, unnest(['organization', 'region', 'country']) AS scope,
        unnest([organization_id, autonomous_region_id, 0]) AS scope_id
    FROM invoice LEFT JOIN places ON place_id = organization_id WHERE provider <> ''
)
WHERE scope_id IS NOT NULL GROUP BY ALL
"""

ALL_NEAR_MATCHES = f"""
WITH gram AS (
    SELECT DISTINCT name, substr(name, unnest(range(1, length(name) - 1)), 3) AS gram
    FROM (SELECT DISTINCT {normalize_name("nom_prov")} AS name FROM invoice_rows)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY name) AS grams FROM gram)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.grams + b.grams - count(*)) AS similarity
FROM sized a JOIN sized b ON a.gram = b.gram AND a.name < b.name
GROUP BY a.name, b.name, a.grams, b.grams HAVING similarity >= 0.7
"""

"""DuckDB SQL equivalents of the budget queries, run against the input tables."""

from erari.budgets.rows import LABELS
from erari.functions.sql import (
    amount,
    is_blank_text,
    has_thousands_separators,
    integer,
    cast_money,
    per_capita,
    ratio,
    strip_whitespace,
)
from erari.sources.schemas import BUDGET_AMOUNT_COLUMNS

_PLANNED_AMOUNT_EXPR = (
    "CASE WHEN file_year IN (2025, 2026) THEN impassig_v3 ELSE impassig_v4 END"
)

TYPED_BUDGET_ROWS = f"""
    SELECT *,
        CASE WHEN is_planned THEN {amount(_PLANNED_AMOUNT_EXPR)} END AS planned,
        CASE WHEN is_executed THEN {amount("importpartotal")} END AS executed,
        CASE WHEN is_executed THEN {amount("importprjpartotal")} END AS project_executed,
        CASE WHEN is_updated THEN {amount("importpardefin")} END AS updated,
        CASE WHEN is_updated THEN {amount("importprjpardefin")} END AS project_updated
    FROM (
        SELECT *,
            CASE {strip_whitespace("tippartida")} WHEN 'Despeses' THEN 'G' WHEN 'Ingressos' THEN 'I' END AS kind,
            nullif(regexp_extract(parcapitol, '^([0-9]+)-', 1), '') AS chapter,
            {integer("anyacum")} = file_year AS in_year,
            {strip_whitespace("desacum")} AS stage,
            kind IS NOT NULL AND NOT {is_blank_text(_PLANNED_AMOUNT_EXPR)} AS is_planned,
            in_year AND (kind = 'G' AND stage = 'Obligaciones Reconocidas'
                OR kind = 'I' AND stage = 'Derechos Reconocidos Netos') AS is_executed,
            in_year AND kind IS NOT NULL AND stage = 'Presupuesto Actual'
                AND NOT {is_blank_text("importpardefin")} AS is_updated
        FROM budget_rows
    )
"""

_BASE_CTES = rf"""
WITH category AS (
    SELECT source_text AS name, arg_min(target_text, entry_id) AS code
    FROM lookup_entries WHERE list_name = 'category' GROUP BY source_text
),
typed AS (
    SELECT r.*, category.code AS group_code
    FROM ({TYPED_BUDGET_ROWS}) r LEFT JOIN category ON category.name = {strip_whitespace("parclsfun_grp")}
),
raw_label AS (
    SELECT *, unnest([{", ".join(LABELS)}]) AS cell, unnest({list(LABELS)}) AS column_name,
        unnest(range({len(LABELS)})) AS label_no
    FROM typed
),
labelled AS (
    SELECT l.*,
        CASE WHEN label_no < 4 THEN 'custom' WHEN label_no < 8 THEN 'economic' ELSE 'functional' END AS area,
        coalesce(own_code, category.code, '') AS code
    FROM (
        SELECT *, {strip_whitespace("cell")} AS label_text,
            CASE WHEN NOT contains(label_text, chr(10))
                THEN nullif(regexp_extract(label_text, '^([0-9I-]+)-.', 1), '') END AS own_code
        FROM raw_label
    ) l LEFT JOIN category ON category.name = label_text
),
addition AS (
    SELECT *, 'planned' AS phase, planned AS amount FROM labelled WHERE is_planned AND label_text <> ''
    UNION ALL SELECT *, 'executed', if(area = 'custom', project_executed, executed) FROM labelled WHERE is_executed
    UNION ALL SELECT *, 'updated', if(area = 'custom', project_updated, updated) FROM labelled WHERE is_updated
),
code_sum AS (
    SELECT organization_id, file_year, phase, area, kind, code, {cast_money("sum(amount)")} AS amount, count(*) AS labels
    FROM addition GROUP BY ALL
),
bare_line AS (
    SELECT organization_id, file_year, phase, area AS type, kind, code,
        CASE length(code) WHEN 4 THEN 2 WHEN 5 THEN 3 ELSE 1 END AS level,
        CASE length(code) WHEN 5 THEN left(code, 4) WHEN 4 THEN (
            SELECT arg_max_null(group_code, row_id) FROM addition a
            WHERE a.organization_id = s.organization_id AND a.file_year = s.file_year AND a.phase = s.phase
                AND a.area = s.area AND a.code = s.code AND (a.kind = s.kind OR s.phase <> 'planned')
        ) END AS parent_code,
        NULL AS custom_code, NULL AS functional_code, amount
    FROM code_sum s WHERE area = 'custom' AND length(code) BETWEEN 1 AND 5
    UNION ALL
    SELECT organization_id, file_year, phase, area, kind, code, CAST(length(code) AS INT), left(code, -1),
        NULL, NULL, amount
    FROM code_sum s
    WHERE (area = 'economic' OR area = 'functional' AND kind = 'G') AND length(code) <= 3 AND amount <> 0 AND EXISTS (
        FROM code_sum o
        WHERE o.organization_id = s.organization_id AND o.file_year = s.file_year AND o.phase = s.phase
            AND o.area = s.area AND o.kind = s.kind
            AND starts_with(o.code, left(s.code, -1)) AND o.code NOT IN (s.code, left(s.code, -1))
    )
    UNION ALL
    SELECT organization_id, file_year, phase, 'economic-' || area, kind, chapter, 1, NULL,
        if(area = 'custom', code, NULL), if(area = 'functional', code, NULL), {cast_money("sum(amount)")}
    FROM addition WHERE phase = 'planned' AND area <> 'economic' AND chapter IS NOT NULL
    GROUP BY organization_id, file_year, phase, area, kind, chapter, code
),
budget_file AS (
    SELECT f.*, province_id, autonomous_region_id, places.place_id IS NOT NULL AS has_place,
        coalesce(own.population, earlier.population) AS population,
        CASE WHEN own.population IS NOT NULL THEN file_year
            WHEN earlier.population IS NOT NULL THEN file_year - 1 END AS population_year
    FROM (SELECT organization_id, file_year, count(*) AS row_count FROM budget_rows GROUP BY ALL) f
    LEFT JOIN places ON places.place_id = organization_id
    LEFT JOIN populations own ON own.place_id = organization_id AND own.census_year = file_year
    LEFT JOIN populations earlier ON earlier.place_id = organization_id AND earlier.census_year = file_year - 1
),
line AS (
    SELECT organization_id, province_id, autonomous_region_id, file_year, population,
        l.* EXCLUDE (organization_id, file_year), {per_capita("amount", "population")} AS amount_per_inhabitant
    FROM bare_line l JOIN budget_file USING (organization_id, file_year)
    WHERE has_place AND population > 0 AND (phase = 'planned' OR population_year = file_year)
),
file_total AS (
    SELECT organization_id, file_year, phase, kind, count(*) AS chapters, population, {cast_money("sum(amount)")} AS total
    FROM line WHERE type = 'economic' AND level = 1 GROUP BY ALL
),
offer AS (
    SELECT organization_id, file_year, kind, row_id, label_no, regexp_extract(cell, '^([0-9-]+)-', 1) AS code,
        split_part(substr(cell, length(code) + 2), chr(10), 1) AS name
    FROM raw_label WHERE kind IS NOT NULL AND label_no < 3 AND code <> '' AND name <> ''
)
"""

CODE_ROLLUP = f"{_BASE_CTES} SELECT * FROM code_sum"
ALL_LINES = f"{_BASE_CTES} SELECT * FROM line"
PLANNED_LINES = (
    f"{_BASE_CTES} SELECT * EXCLUDE (phase) FROM line WHERE phase = 'planned'"
)
EXECUTED_LINES = f"{_BASE_CTES} SELECT * EXCLUDE (phase, custom_code, functional_code) FROM line WHERE phase = 'executed'"
UPDATED_LINES = f"{_BASE_CTES} SELECT * EXCLUDE (phase, custom_code, functional_code) FROM line WHERE phase = 'updated'"
TOTALS = f"{_BASE_CTES} SELECT *, {per_capita('total', 'population')} AS total_per_inhabitant FROM file_total"

PROJECT_CODE_SUMS = f"""{_BASE_CTES}
SELECT organization_id, file_year, code,
    {cast_money("sum(project_updated)")} AS updated, {cast_money("sum(project_executed)")} AS executed
FROM labelled WHERE column_name = 'prjnom' AND kind = 'G' GROUP BY ALL
"""

TERRITORY_TOTALS = f"""{_BASE_CTES}
SELECT *, {per_capita("total", "population")} AS total_per_inhabitant
FROM (
    SELECT scope, territory_id, file_year, phase, kind, count(*) AS organizations,
        CAST(sum(population) AS BIGINT) AS population, {cast_money("sum(total)")} AS total
    FROM (
        SELECT *, unnest(['province', 'region', 'country']) AS scope,
            unnest([province_id, autonomous_region_id, 0]) AS territory_id
        FROM file_total JOIN places ON place_id = organization_id
    )
    GROUP BY ALL
)
"""

BUBBLES = f"""{_BASE_CTES}
SELECT organization_id, kind, code,
    max(amount) FILTER (file_year = 2024) AS amount_2024,
    max(amount) FILTER (file_year = 2025) AS amount_2025,
    max(amount) FILTER (file_year = 2026) AS amount_2026,
    max(amount_per_inhabitant) FILTER (file_year = 2024) AS per_inhabitant_2024,
    max(amount_per_inhabitant) FILTER (file_year = 2025) AS per_inhabitant_2025,
    max(amount_per_inhabitant) FILTER (file_year = 2026) AS per_inhabitant_2026,
    {ratio("amount_2025 - amount_2024", "abs(amount_2024)")} * 100 AS change_2025,
    {ratio("amount_2026 - amount_2025", "abs(amount_2025)")} * 100 AS change_2026
FROM line
WHERE phase = 'planned' AND level = 2 AND file_year BETWEEN 2024 AND 2026
    AND (kind = 'G' AND type = 'functional' OR kind = 'I' AND type = 'economic')
GROUP BY organization_id, kind, code
"""

NAMED_LINES = f"""{_BASE_CTES}
SELECT organization_id, file_year, phase, type, kind, code, name, level, parent_code, amount, amount_per_inhabitant
FROM line LEFT JOIN (
    SELECT organization_id, file_year, area AS type, kind, code,
        if(own_code IS NULL, label_text, {strip_whitespace("substr(label_text, length(own_code) + 2)")}) AS name
    FROM labelled WHERE code <> ''
    QUALIFY row_number() OVER (PARTITION BY organization_id, file_year, area, kind, code ORDER BY row_id, label_no) = 1
) USING (organization_id, file_year, type, kind, code)
WHERE type IN ('custom', 'economic', 'functional')
"""

EXECUTION_RATES = f"""{_BASE_CTES}
SELECT *,
    {cast_money("coalesce(updated, 0) - coalesce(planned, 0)")} AS modification,
    {cast_money("coalesce(updated, 0) - coalesce(executed, 0)")} AS unspent,
    {ratio("coalesce(executed, 0)", "updated")} AS execution_rate
FROM (
    SELECT organization_id, file_year, area, kind, code,
        max(amount) FILTER (phase = 'planned') AS planned,
        max(amount) FILTER (phase = 'updated') AS updated,
        max(amount) FILTER (phase = 'executed') AS executed
    FROM code_sum WHERE code <> '' GROUP BY ALL
)
"""

HIERARCHY_GAPS = f"""{_BASE_CTES}
SELECT organization_id, file_year, type, kind, code, amount, children, children_amount,
    {cast_money("coalesce(amount, 0) - children_amount")} AS gap
FROM (
    SELECT organization_id, file_year, phase, type, kind, parent_code AS code,
        count(*) AS children, {cast_money("sum(amount)")} AS children_amount
    FROM line WHERE phase = 'planned' AND parent_code <> '' GROUP BY ALL
) LEFT JOIN line USING (organization_id, file_year, phase, type, kind, code)
WHERE amount IS DISTINCT FROM children_amount
"""

PEER_RANKING = f"""{_BASE_CTES}
SELECT organization_id, file_year, code, autonomous_region_id, amount_per_inhabitant,
    count(*) OVER region AS peers,
    rank() OVER (region ORDER BY amount_per_inhabitant DESC) AS peer_rank,
    CAST(median(CAST(amount_per_inhabitant AS DECIMAL(18, 3))) OVER region AS DOUBLE) AS peer_median
FROM line WHERE phase = 'planned' AND type = 'functional' AND level IN (1, 2)
WINDOW region AS (PARTITION BY autonomous_region_id, file_year, code)
"""

ROW_VIOLATIONS = f"""{_BASE_CTES}
SELECT row_id, 'no_kind' AS rule, 'tippartida' AS column_name, organization_id, file_year, tippartida AS cell
FROM typed WHERE kind IS NULL
UNION ALL SELECT row_id, 'no_chapter', 'parcapitol', organization_id, file_year, parcapitol
FROM typed WHERE is_planned AND chapter IS NULL
UNION ALL SELECT row_id, 'null_stage', 'desacum', organization_id, file_year, NULL
FROM typed WHERE kind IS NOT NULL AND in_year AND desacum IS NULL
UNION ALL SELECT row_id, 'null_label', column_name, organization_id, file_year, NULL
FROM raw_label WHERE (is_executed OR is_updated) AND cell IS NULL
UNION ALL SELECT row_id, 'null_amount', 'importpartotal', organization_id, file_year, NULL
FROM typed WHERE is_executed AND importpartotal IS NULL
UNION ALL SELECT row_id, 'null_amount', 'importprjpartotal', organization_id, file_year, NULL
FROM typed WHERE is_executed AND importprjpartotal IS NULL
UNION ALL SELECT row_id, 'null_amount', 'importprjpardefin', organization_id, file_year, NULL
FROM typed WHERE is_updated AND importprjpardefin IS NULL
"""

_CHAPTER_SUMS = f"""
    SELECT organization_id, file_year, phase, kind, chapter, {cast_money("sum(amount)")} AS total
    FROM ({TYPED_BUDGET_ROWS}) UNPIVOT (amount FOR phase IN (planned, executed, updated)) GROUP BY ALL
"""
_CORRECTED_AMOUNT_EXPRS = ", ".join(
    f"if({has_thousands_separators(c)}, replace({c}, '.', ''), {c}) AS {c}"
    for c in BUDGET_AMOUNT_COLUMNS
)

THOUSANDS_EFFECTS = f"""
WITH fixed AS (SELECT * REPLACE ({_CORRECTED_AMOUNT_EXPRS}) FROM budget_rows)
SELECT organization_id, file_year, phase, kind, chapter, as_read.total AS published,
    {cast_money("as_meant.total - as_read.total")} AS lost, as_meant.total AS corrected
FROM ({_CHAPTER_SUMS}) as_read JOIN (WITH budget_rows AS (FROM fixed) {_CHAPTER_SUMS}) as_meant
    USING (organization_id, file_year, phase, kind, chapter)
WHERE lost <> 0
"""

UNMAPPED_LABELS = f"""{_BASE_CTES}
SELECT column_name, label_text, count(*) AS row_count, count(DISTINCT organization_id) AS organizations,
    {cast_money("coalesce(sum(planned), 0)")} AS planned_amount
FROM labelled WHERE label_text <> '' AND code = '' GROUP BY ALL
"""

PARENT_CONFLICTS = f"""{_BASE_CTES}
SELECT organization_id, file_year, kind, code, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS group_codes,
    first(group_code ORDER BY last_row DESC) AS last_parent,
    first(group_code ORDER BY n DESC, group_code NULLS LAST) AS usual_parent,
    max(n) AS usual_rows, last_parent IS DISTINCT FROM usual_parent AS disagrees
FROM (
    SELECT organization_id, file_year, kind, code, group_code, count(DISTINCT row_id) AS n, max(row_id) AS last_row
    FROM labelled WHERE is_planned AND area = 'custom' AND length(code) = 4 GROUP BY ALL
)
GROUP BY organization_id, file_year, kind, code HAVING count(*) > 1
"""

POPULATION_COVERAGE = f"""{_BASE_CTES}
SELECT organization_id, file_year, row_count, has_place, population, population_year,
    coalesce(has_place AND population > 0, false) AS planned_loadable,
    coalesce(planned_loadable AND population_year = file_year, false) AS executed_loadable
FROM budget_file
"""

CATEGORY_ACTIONS = f"""{_BASE_CTES},
winner AS (
    SELECT organization_id, 'custom' AS area_name, kind, code, name
    FROM (
        SELECT organization_id, file_year, unnest(['G', 'I']) AS kind, target_text AS code, source_text AS name,
            [0, entry_id] AS place
        FROM budget_file, lookup_entries WHERE list_name = 'category'
        UNION ALL SELECT organization_id, file_year, kind, code, name, [1, row_id, label_no] FROM offer
    )
    QUALIFY row_number() OVER (PARTITION BY organization_id, kind, code ORDER BY file_year DESC, place) = 1
),
change AS (
    SELECT organization_id, area_name, kind, code, name, min(category_id) AS category_id
    FROM winner LEFT JOIN stored_categories USING (organization_id, area_name, kind, code) GROUP BY ALL
)
SELECT organization_id, area_name, kind, code, category_id, name AS name_ca, name AS name_es,
    if(category_id IS NULL, 'create', 'update') AS action
FROM change
UNION ALL
SELECT organization_id, area_name, kind, code, category_id,
    custom_name_translations.ca, custom_name_translations.es, 'keep'
FROM stored_categories ANTI JOIN change USING (category_id)
"""

CATEGORY_NAME_HISTORY = f"""{_BASE_CTES},
yearly AS (
    SELECT organization_id, kind, code, file_year, first(name ORDER BY row_id, label_no) AS name FROM offer GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(lag(name) OVER years <> name OR lag(file_year) OVER years <> file_year - 1, true) AS is_new
    FROM yearly WINDOW years AS (PARTITION BY organization_id, kind, code ORDER BY file_year)
)
SELECT organization_id, kind, code, version_no, min(file_year) AS first_year, max(file_year) AS last_year, name,
    version_no = max(version_no) OVER (PARTITION BY organization_id, kind, code) AS is_latest
FROM (
    SELECT *,
        CAST(count_if(is_new) OVER (PARTITION BY organization_id, kind, code ORDER BY file_year) AS INT) AS version_no
    FROM marked
)
GROUP BY organization_id, kind, code, version_no, name
"""

CONCEPT_SUMS = f"""{_BASE_CTES}
SELECT organization_id, file_year, kind, code,
    {cast_money("sum(planned)")} AS planned, {cast_money("coalesce(sum(executed), 0)")} AS executed
FROM labelled WHERE column_name = 'parclseco_3d' AND length(code) = 3 GROUP BY ALL HAVING sum(planned) > 0
"""

FUNCTION_SUMS = f"""{_BASE_CTES}
SELECT organization_id, file_year, code, {cast_money("sum(planned)")} AS planned
FROM labelled WHERE column_name = 'parclsfun_1d' AND kind = 'G' AND code SIMILAR TO '[0-9]'
GROUP BY ALL HAVING sum(planned) > 0
"""

ROW_GROUP_CODES = (
    f"{_BASE_CTES} SELECT row_id, organization_id, file_year, group_code FROM typed"
)

IMPORTED_LINES = f"""
SELECT * EXCLUDE (autonomous_region_id, file_year), organization_id AS ine_code, autonomous_region_id AS autonomy_id,
    file_year AS year, count(*) OVER (PARTITION BY organization_id, file_year, phase) AS array_length,
    if(type LIKE 'economic-%', 14, 13) AS key_count
FROM (
    SELECT *, 'planned' AS phase FROM ({PLANNED_LINES})
    UNION ALL BY NAME SELECT *, 'executed' AS phase FROM ({EXECUTED_LINES})
    UNION ALL BY NAME SELECT *, 'updated' AS phase FROM ({UPDATED_LINES})
)
"""

"""DuckDB SQL equivalents of the plan queries, run over the input tables."""

from erari.functions.sql import is_blank_text, integer, parse_dot_decimal


def _extract_choice_name(column: str) -> str:
    return f"""coalesce(CASE WHEN json_valid({column}) THEN CASE
        WHEN json_type({column}) = 'VARCHAR' THEN json_extract_string({column}, '$')
        WHEN json_type({column}, '$[0].nom') = 'VARCHAR' THEN json_extract_string({column}, '$[0].nom')
    END END, 'Indeterminat')"""


def _date_text(label: str) -> str:
    return f"list_filter(l_dates, lambda d: d.literal = '{label}')[1].data"


def _reverse_date_parts(text: str, separator: str) -> str:
    return f"array_to_string(list_reverse(string_split({text}, '/')), '{separator}')"


def _date_field(label: str) -> str:
    return f"CASE WHEN NOT {is_blank_text(_date_text(label))} THEN {_reverse_date_parts(_date_text(label), '-')} END"


def _parse_date(label: str) -> str:
    text = _date_text(label)
    matches_format = f"regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    return f"CASE WHEN {matches_format} AND NOT contains({text}, '0000') THEN try_cast({_reverse_date_parts(text, '-')} AS DATE) END"


_PLAN_CTES = f"""
WITH RECURSIVE plan_level AS (
    SELECT organization_id, plan_name, count(DISTINCT [nivell]) FILTER (es_fulla = '1') = 1 AS level_detected,
        CASE WHEN level_detected THEN max(nivell) FILTER (es_fulla = '1')
            WHEN starts_with(plan_name, 'action') THEN '7' ELSE '4' END AS project_level
    FROM plan_nodes GROUP BY organization_id, plan_name
),
levelled AS (
    SELECT *, nivell IS NOT DISTINCT FROM project_level
        AND NOT ({is_blank_text("l_estats[1].codi")} AND progres IS NOT DISTINCT FROM '0') AS is_project,
        coalesce(l_estats[1].codi, 'unknown') AS status_external_id, {parse_dot_decimal("progres")} AS progress
    FROM plan_nodes JOIN plan_level USING (organization_id, plan_name)
),
project AS (SELECT * FROM levelled WHERE is_project),
node AS (
    SELECT * FROM levelled WHERE id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY organization_id, plan_name, id)
),
walk (organization_id, plan_name, id, next_id, path) AS (
    SELECT organization_id, plan_name, id, id_parent, [id] FROM node
    UNION ALL
    SELECT w.organization_id, w.plan_name, w.id, n.id_parent, list_prepend(n.id, w.path)
    FROM walk w JOIN node n ON n.organization_id = w.organization_id AND n.plan_name = w.plan_name AND n.id = w.next_id
    WHERE NOT list_contains(w.path, n.id)
)
"""

PROJECTS = f"""{_PLAN_CTES}
SELECT row_id, organization_id, plan_name, id AS external_id, nom AS name_ca, id_parent AS category_external_id,
    status_external_id, progress, {_extract_choice_name("l_valoracions")} AS l_valoracions,
    {_extract_choice_name("nom_responsable")} AS nom_responsable, {_extract_choice_name("nomouact")} AS nomouact,
    codi, descripcio, 'published' AS visibility_level, 'approved' AS moderation_stage
FROM project
"""

PROJECT_DATES = f"""{_PLAN_CTES}
SELECT row_id, organization_id, plan_name, coalesce(len(l_dates) > 0, false) AS has_dates,
    {_date_field("Data inici prevista")} AS planned_start, {_date_field("Data final prevista")} AS planned_end,
    {_date_field("Data inici real")} AS starts_at, {_date_field("Data final real")} AS ends_at,
    CAST(if(has_dates, 4 - len(list_intersect(
        [d.literal FOR d IN l_dates],
        ['Data inici prevista', 'Data final prevista', 'Data inici real', 'Data final real']
    )), 0) AS INT) AS missing_labels
FROM project
"""

PROJECT_PARAGRAPHS = f"""{_PLAN_CTES},
commented AS (
    SELECT row_id, string_agg(
        concat('* ', if(c.data <> '', array_to_string([{integer("p")} FOR p IN string_split(c.data, '/')], '/'), ''),
            ': ', c.valor),
        chr(10) ORDER BY {_reverse_date_parts("coalesce(c.data, '')", "")}, place
    ) AS comments
    FROM (SELECT row_id, unnest(l_comentaris) AS c, generate_subscripts(l_comentaris, 1) AS place FROM project)
    GROUP BY row_id
),
reported AS (
    SELECT row_id, string_agg(concat('* ',
        CASE q.literal WHEN '1er Trimestre' THEN '1 Trim' WHEN '2on Trimestre' THEN '2 Trim'
            WHEN '3er Trimestre' THEN '3 Trim' WHEN '4rt Trimestre' THEN '4 Trim' END, ': ',
        CASE q.estat WHEN 'EVOLUCIONA' THEN 'Evoluciona adequadament' WHEN 'SENSE' THEN 'Sense informació'
            WHEN 'RETARD' THEN 'Retard/Dificultats' WHEN 'DIFICULTATS' THEN 'Greus dificultats' END,
        ' / ', q.valor, '%'), chr(10) ORDER BY place) AS evolution
    FROM (SELECT row_id, unnest(l_trimestres) AS q, generate_subscripts(l_trimestres, 1) AS place FROM project)
    GROUP BY row_id
)
SELECT row_id, organization_id, plan_name, comments, evolution
FROM project LEFT JOIN commented USING (row_id) LEFT JOIN reported USING (row_id)
"""

CATEGORY_TERMS = f"""{_PLAN_CTES}
SELECT row_id, organization_id, plan_name, id AS external_id, id_parent AS parent_id, nom AS name_ca,
    trim(regexp_replace(lower(strip_accents(concat(codi_tipus, '-', id))), '[^a-z0-9_]+', '-', 'g'), '-') AS slug
FROM levelled WHERE nivell IS DISTINCT FROM '1' AND nivell IS DISTINCT FROM project_level
"""

STATUS_TERMS = """
SELECT organization_id, plan_name,
    CAST(row_number() OVER (PARTITION BY organization_id, plan_name ORDER BY min([row_id, place])) AS INT) AS term_no,
    s.codi AS external_id, s.nom AS name_ca, s.codi AS slug
FROM (SELECT *, unnest(l_estats) AS s, generate_subscripts(l_estats, 1) AS place FROM plan_nodes)
GROUP BY organization_id, plan_name, s.codi, s.nom
"""

PROJECT_LEVELS = f"{_PLAN_CTES} SELECT organization_id, plan_name, project_level, level_detected FROM plan_level"

TREE_PATHS = f"""{_PLAN_CTES}
SELECT organization_id, plan_name, id,
    CASE WHEN next_id IS NULL THEN 'rooted'
        WHEN list_contains(w.path, next_id) THEN 'cyclic' ELSE 'orphaned' END AS status,
    CASE WHEN next_id IS NULL THEN CAST(len(w.path) AS INT) END AS depth,
    CASE WHEN next_id IS NULL THEN w.path[1] END AS root_id,
    CASE WHEN next_id IS NULL THEN array_to_string(w.path, '/') END AS path,
    CASE WHEN next_id IS NULL THEN nivell IS NOT DISTINCT FROM CAST(len(w.path) AS VARCHAR) END AS level_matches
FROM walk w JOIN node USING (organization_id, plan_name, id)
QUALIFY len(w.path) = max(len(w.path)) OVER (PARTITION BY organization_id, plan_name, id)
"""

PROGRESS_ROLLUP = f"""{_PLAN_CTES}
SELECT organization_id, plan_name, path[1] AS id, count(*) AS projects, avg(progress) AS mean_progress,
    count(*) FILTER (progress >= 100) AS finished,
    count(*) FILTER (l_trimestres[-1].estat IN ('RETARD', 'DIFICULTATS')) AS troubled
FROM walk JOIN node USING (organization_id, plan_name, id) WHERE is_project AND len(path) > 1
GROUP BY organization_id, plan_name, path[1]
"""

SCHEDULE_SLIPPAGE = f"""{_PLAN_CTES}
SELECT organization_id, unit, count(*) AS projects, count(ended - due) AS finished,
    count(*) FILTER (ended > due) AS finished_late,
    count(*) FILTER (due < DATE '2026-12-31' AND ended IS NULL) AS overdue,
    avg(ended - due) AS mean_slip_days, CAST(max(ended - due) AS INT) AS max_slip_days
FROM (
    SELECT organization_id, {_extract_choice_name("nomouact")} AS unit,
        {_parse_date("Data final prevista")} AS due, {_parse_date("Data final real")} AS ended
    FROM project
)
GROUP BY ALL
"""

STALE_PROJECTS = f"""{_PLAN_CTES}
SELECT s.*,
    CASE WHEN count(row_id) = 0 THEN 'withdrawn' WHEN NOT bool_or(is_project) THEN 'no_project'
        WHEN stored_id > min(stored_id) OVER (PARTITION BY s.organization_id, s.plan_name, external_id) THEN 'copy'
    END AS reason
FROM stored_projects s SEMI JOIN plan_level USING (organization_id, plan_name)
LEFT JOIN levelled n ON n.organization_id = s.organization_id AND n.plan_name = s.plan_name AND n.id = external_id
WHERE NOT starts_with(s.plan_name, 'action')
GROUP BY stored_id, s.organization_id, s.plan_name, external_id, title QUALIFY reason IS NOT NULL
"""

REFRESHED_PROJECTS = f"""{_PLAN_CTES},
kept AS (
    SELECT * FROM stored_projects
    ANTI JOIN (FROM plan_level WHERE starts_with(plan_name, 'action')) USING (organization_id, plan_name)
    WHERE plan_name IS NOT NULL
),
incoming AS (
    SELECT organization_id, plan_name, id AS external_id, (
            SELECT min(stored_id) FROM kept k
            WHERE k.organization_id = p.organization_id AND k.plan_name = p.plan_name AND k.external_id = p.id
        ) AS stored_id, nom AS title, status_external_id, progress
    FROM project p WHERE id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY organization_id, plan_name, id)
)
SELECT *, if(stored_id IS NULL, 'created', 'updated') AS status FROM incoming
UNION ALL
SELECT organization_id, plan_name, external_id, stored_id, title, NULL, NULL, 'untouched'
FROM kept ANTI JOIN incoming USING (stored_id)
"""

import json
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from erari.functions.json_values import to_json_members
from erari.plans import jobs, queries, sql
from erari.plans.projects import Plans
from erari.plans.settings import PlanType
from tests.building import plan_node
from tests.comparing import (
    assert_same_rows,
    grouped,
    to_sorted_tuples,
    published,
    records,
    query_duckdb,
)

get_plan_key = itemgetter("organization_id", "plan_name")
LIST_NAMES = ("projects", "categories_vocabulary_terms", "statuses_vocabulary_terms")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.projects, sql.PROJECTS),
        (queries.project_dates, sql.PROJECT_DATES),
        (queries.project_paragraphs, sql.PROJECT_PARAGRAPHS),
        (queries.category_terms, sql.CATEGORY_TERMS),
        (queries.status_terms, sql.STATUS_TERMS),
        (queries.tree_paths, sql.TREE_PATHS),
        (queries.progress_rollup, sql.PROGRESS_ROLLUP),
        (queries.schedule_slippage, sql.SCHEDULE_SLIPPAGE),
        (queries.leftover_projects, sql.STALE_PROJECTS),
        (queries.refresh, sql.REFRESHED_PROJECTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(result_of, folder, query, statement):
    assert_same_rows(result_of(query, folder), query_duckdb(statement, folder))


def test_status_terms_are_numbered_consecutively_across_sparse_row_ids(inputs_of):
    codes_by_row_id = {5: "BA", 70_000: "AC", 70_001: "D", 9_000_000_000: "EB"}
    nodes = [
        plan_node("n", None, "1", row_id=i, l_estats=[{"codi": c} for c in codes])
        for i, codes in codes_by_row_id.items()
    ]
    terms_df = Plans.of(inputs_of(plan_nodes=nodes).table("plan_nodes")).status_terms()
    assert to_sorted_tuples(terms_df, "term_no", "slug") == list(enumerate("BACDE", 1))


def _parse_attributes(request: dict) -> dict:
    return json.loads(request["body"])["data"]["attributes"]


def _build_named_payload(row: dict, *fields: str) -> dict:
    return {"name_translations": {"ca": row["name_ca"], "en": None, "es": None}} | {
        name: row[name] for name in fields
    }


def _build_project_payload(row: dict, dates: dict, paragraphs: dict) -> dict:
    base_fields = (
        "external_id",
        "visibility_level",
        "moderation_stage",
        "category_external_id",
        "status_external_id",
        "progress",
    )
    project = _build_named_payload(row, *base_fields)
    project |= {
        f"custom_field_vocabulary_options_{name}": row[name]
        for name in ("l_valoracions", "nom_responsable", "nomouact")
    }
    project |= {
        f"custom_field_string_{name}": row[name] for name in ("codi", "descripcio")
    }
    if dates["has_dates"]:
        project |= {name: dates[name] for name in ("starts_at", "ends_at")}
        project["custom_field_date_data_inici_prevista"] = dates["planned_start"]
        project["custom_field_date_data_final_prevista"] = dates["planned_end"]
    texts = {
        "l_comentaris": paragraphs["comments"],
        "l_trimestres": paragraphs["evolution"],
    }
    return project | {
        f"custom_field_paragraph_{name}": text
        for name, text in texts.items()
        if text is not None
    }


def test_request_body_contains_full_plan(result_of, folder):
    def query_by_plan(statement: str, sort_column: str) -> dict:
        return grouped(
            sorted(query_duckdb(statement, folder), key=itemgetter(sort_column)),
            get_plan_key,
        )

    projects, dates, paragraphs, categories = (
        query_by_plan(statement, "row_id")
        for statement in (
            sql.PROJECTS,
            sql.PROJECT_DATES,
            sql.PROJECT_PARAGRAPHS,
            sql.CATEGORY_TERMS,
        )
    )
    statuses = query_by_plan(sql.STATUS_TERMS, "term_no")
    expected = []
    for level in query_duckdb(sql.PROJECT_LEVELS, folder):
        key, reset = get_plan_key(level), level["plan_name"].startswith("action")
        payload_lists = [
            list(
                map(
                    _build_project_payload,
                    projects.get(key, []),
                    dates.get(key, []),
                    paragraphs.get(key, []),
                )
            ),
            [
                _build_named_payload(row, "slug", "parent_id", "external_id")
                for row in categories.get(key, [])
            ],
            [
                _build_named_payload(row, "slug", "external_id")
                for row in statuses.get(key, [])
            ],
        ]
        ids = ",".join(
            project["external_id"]
            for project in payload_lists[0]
            if project["external_id"] is not None
        )
        body = json.dumps(
            {"reset_plan": reset} | dict(zip(LIST_NAMES, payload_lists)), sort_keys=True
        )
        counts = dict(
            zip(("projects", "category_terms", "status_terms"), map(len, payload_lists))
        )
        expected.append(
            level | counts | {"reset_plan": reset, "project_ids": ids, "body": body}
        )
    requests = result_of(queries.request_documents, folder)
    assert_same_rows(
        [
            row | {"body": json.dumps(_parse_attributes(row), sort_keys=True)}
            for row in requests
        ],
        expected,
    )


def test_pagination_preserves_content_and_resets_only_on_first_page(
    spark, result_of, odd
):
    all_pages = records(
        queries.request_pages(spark, odd, page_size=7).orderBy("wave", "page_no")
    )
    assert (
        max(
            page["projects"] + page["category_terms"] + page["status_terms"]
            for page in all_pages
        )
        <= 7
    )
    for request in result_of(queries.request_documents, odd):
        expected, pages = _parse_attributes(request), [
            _parse_attributes(page)
            for page in all_pages
            if get_plan_key(page) == get_plan_key(request)
        ]
        assert [page["reset_plan"] for page in pages] == [expected["reset_plan"]] + [
            False
        ] * (len(pages) - 1)
        projects, categories, statuses = (
            [element for page in pages for element in page[name]] for name in LIST_NAMES
        )
        assert (projects, statuses) == (
            expected[LIST_NAMES[0]],
            expected[LIST_NAMES[2]],
        )
        assert sorted(categories, key=json.dumps) == sorted(
            expected[LIST_NAMES[1]], key=json.dumps
        )


def test_pagination_splits_by_position_and_orders_parents_before_children(
    inputs_of, output
):
    categories = [plan_node(f"c{i}", f"c{i // 2}", "2") for i in range(40, 0, -1)]
    projects = [
        plan_node(f"p{i}", "c1", "4", l_estats=[{"codi": f"s{i}"}]) for i in range(25)
    ]
    nodes = [
        node | {"row_id": 100_000 * i} for i, node in enumerate(projects + categories)
    ]
    pages = records(
        jobs.write_requests(inputs_of(plan_nodes=nodes), output, page_size=10).orderBy(
            "wave", "page_no"
        )
    )
    sizes = [
        (page["status_terms"], page["category_terms"], page["projects"])
        for page in pages
    ]
    assert sizes == [
        *((n, 0, 0) for n in (10, 10, 5)),
        *[(0, 10, 0)] * 4,
        *((0, 0, n) for n in (10, 10, 5)),
    ]
    pages_by_wave = grouped(pages, itemgetter("wave"))
    delivered_ids = {"c0"}
    assert list(pages_by_wave) == list(range(len(pages_by_wave)))
    for wave_pages in pages_by_wave.values():
        prior_wave_ids = set(delivered_ids)
        for page in wave_pages:
            known_ids = set(prior_wave_ids)
            for term in _parse_attributes(page)[LIST_NAMES[1]]:
                assert term["parent_id"] in known_ids
                known_ids.add(term["external_id"])
            delivered_ids |= known_ids


def test_plan_type_configures_level_fields_and_node_filter(inputs_of, output):
    plan_type = PlanType(
        "",
        default_level="2",
        reset=True,
        source_plan_id="5",
        vocabulary_fields=["nomouact"],
        string_fields=[],
        derived_fields=[lambda: to_json_members(shout=F.upper("nom"))],
    )
    nodes = [
        plan_node("a", None, "2", id_plan="5"),
        plan_node("b", None, "2", id_plan="6", es_fulla="1"),
    ]
    (request,) = records(
        jobs.write_requests(inputs_of(plan_nodes=nodes), output, plan_types=[plan_type])
    )
    (project,) = _parse_attributes(request)["projects"]
    assert (request["level_detected"], request["reset_plan"], project["shout"]) == (
        False,
        True,
        "NODE A",
    )
    assert [name for name in project if name.startswith("custom")] == [
        "custom_field_vocabulary_options_nomouact"
    ]
    (written_body,) = published(jobs.REQUESTS, output)[1, "agenda_1"]
    assert json.loads(written_body) == json.loads(request["body"])


def test_only_large_requests_are_split_across_files(inputs_of, output):
    nodes = [
        plan_node(str(i), None, "4" if i % 5 else "2", nom='Line\nbreak, "]"')
        for i in range(2000)
    ]
    nodes += [
        plan_node("a", None, level, plan_name=f"agenda_{level}", organization_id=2)
        for level in "124"
    ]
    requests = records(
        jobs.write_requests(inputs_of(plan_nodes=nodes), output, largest_file=100)
    )
    files = published(jobs.REQUESTS, output)
    assert {
        plan_key: json.loads("".join(parts)) for plan_key, parts in files.items()
    } == {get_plan_key(request): json.loads(request["body"]) for request in requests}
    assert len(files.pop((1, "agenda_1"))) > 4 and {
        len(parts) for parts in files.values()
    } == {1}


def test_refresh_overwrites_or_upserts_and_recovers_from_interruption(
    spark, inputs_of, output, stop_before
):
    def build_inputs(category_id: str, *project_ids: str | None):
        nodes = [(category_id, None, "2", "0")] + [
            (project_id, category_id, "3", "1") for project_id in project_ids
        ]
        comments = [{"data": "03/01/2024", "valor": "Inici"}]
        return inputs_of(
            plan_nodes=[
                plan_node(
                    *node, es_fulla=is_leaf, plan_name=name, l_comentaris=comments
                )
                for name in ("action_1", "agenda_1")
                for *node, is_leaf in nodes
            ]
        )

    def read_keys(table) -> list[tuple]:
        return to_sorted_tuples(
            table.at(spark, output).read(), "plan_name", "external_id"
        )

    jobs.refresh_plans(build_inputs("c1", "p1", "p2"), output)
    initial_keys = read_keys(jobs.PROJECTS)
    updated_inputs = build_inputs("c2", "p2", "p3", None)
    with stop_before(jobs.PROJECTS):
        jobs.refresh_plans(updated_inputs, output)
    assert read_keys(jobs.PROJECTS) == initial_keys
    jobs.refresh_plans(updated_inputs, output)

    assert read_keys(jobs.PROJECTS) == [
        ("action_1", "p2"),
        ("action_1", "p3"),
        *(("agenda_1", p) for p in ("p1", "p2", "p3")),
    ]
    assert read_keys(jobs.CATEGORY_TERMS) == [
        ("action_1", "c2"),
        ("agenda_1", "c1"),
        ("agenda_1", "c2"),
    ]
    assert read_keys(jobs.PROJECTS_WITHOUT_ID) == [
        ("action_1", None),
        ("agenda_1", None),
    ]
    projects = records(jobs.PROJECTS.at(spark, output).read())
    assert len({project["stored_id"] for project in projects} - {None}) == 5
    assert {project["comments"] for project in projects} == {"* 3/1/2024: Inici"}
    counts = to_sorted_tuples(
        jobs.LOADED_COUNTS.at(spark, output).read(), "plan_name", "projects", "updated"
    )
    assert counts == [("action_1", 2, 0), ("agenda_1", 2, 1)]

import json
import re
from collections import Counter
from decimal import Decimal
from itertools import pairwise
from operator import itemgetter
from statistics import fmean

import pytest

from erari.budgets.sql import PROJECT_CODE_SUMS
from erari.investments import jobs, queries
from erari.invoices.sql import INVOICES_CTE
from erari.sources.inputs import Inputs
from tests.building import read_table
from tests.comparing import (
    assert_same_rows,
    grouped,
    to_sorted_tuples,
    records,
    query_duckdb,
)
from tests.plain_csv import strip
from tests.plain_investments import (
    EXTRA_KEYS,
    Source,
    day,
    to_money,
    to_float,
    to_dict_list,
    string,
    text,
)

get_project_key = itemgetter("organization_id", "project_id")


@pytest.fixture(scope="session")
def source(folder) -> Source:
    return Source(folder)


def test_index_extract(result_of, folder, source):
    expected = [
        project.key
        | {key: string(project.entry.get(key)) for key in EXTRA_KEYS if key != "import"}
        | {
            "external_id": text(project.entry.get("codi")),
            "entries": project.entries,
            "import_value": to_float(project.entry.get("import")),
            "present_keys": ",".join(key for key in EXTRA_KEYS if key in project.entry),
            "detail_file": project.file_name,
        }
        for project in source.listed
    ]
    assert_same_rows(result_of(queries.index_extract, folder), expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.field_values, Source.field_values),
        (queries.term_links, Source.term_links),
        (queries.table_cells, Source.table_cells),
        (queries.attachment_manifest, Source.attachments),
        (queries.projects_upsert, Source.actions),
        (queries.projects_delete, Source.deletions),
    ],
)
def test_matches_python_reference(result_of, folder, source, query, expected):
    assert_same_rows(result_of(query, folder), expected(source))


def test_refresh_applies_upserts_then_deletes(result_of, folder, source):
    expected = {
        row["stored_id"]: row | {"project_id": None, "status": "untouched"}
        for row in source.stored
    }
    for i, request in enumerate(source.actions()):
        if request["action"] in ("create", "update"):
            expected[request["stored_id"] or ("new", i)] = request | {
                "status": request["action"] + "d"
            }
    for deletion in source.deletions():
        del expected[deletion["stored_id"]]
    result = result_of(queries.refresh, folder)
    assert to_sorted_tuples(result, *result[0]) == to_sorted_tuples(
        expected.values(), *result[0]
    )


def _expected_term_usages(source: Source) -> list[dict]:
    multi_select_uids = {
        field["uid"]
        for field in source.fields
        if field["vocabulary_type"] == "multiple_select"
    }
    links = [
        link
        | {
            "name": link["source_name"],
            "by": "external_id" if link["uid"] in multi_select_uids else "name",
        }
        for link in source.term_links()
    ]
    cells = [
        cell | {"name": cell["text_value"], "by": "external_id"}
        for cell in source.table_cells()
    ]
    known_terms = {
        (field["uid"], "external_id" if i == 0 else "name", key)
        for field in source.fields
        for term in field["vocabulary_terms"] or []
        for i, key in enumerate(
            [
                term["external_id"],
                term["name"],
                (term["name_translations"] or {}).get("ca"),
            ]
        )
    }

    def add_term_match(usage: dict) -> dict:
        term = (
            usage["vocabulary_id"],
            usage["by"],
            usage["name" if usage["by"] == "name" else "source_id"],
        )
        return usage | {
            "term": term,
            "is_matched": None not in term and (usage["uid"], *term[1:]) in known_terms,
        }

    return [add_term_match(usage) for usage in links + cells]


def test_new_terms(result_of, folder, source):
    unmatched = [
        usage
        for usage in _expected_term_usages(source)
        if not usage["is_matched"] and None not in usage["term"]
    ]
    expected = [
        dict(zip(("vocabulary_id", "matched_by", "term_key"), term))
        | {
            "name_ca": min(
                (usage["name"] for usage in usages if usage["name"] is not None),
                default=None,
            ),
            "uses": len(usages),
            "organizations": len({usage["organization_id"] for usage in usages}),
        }
        for term, usages in grouped(unmatched, itemgetter("term")).items()
    ]
    terms = result_of(queries.new_terms, folder)
    new_ids = {term.pop("new_term_id") for term in terms}
    existing_ids = {
        term["id"]
        for field in read_table(folder, "custom_fields")
        for term in field["vocabulary_terms"] or []
    }
    assert_same_rows(terms, expected)
    assert len(new_ids - existing_ids - {None}) == len(terms)


def test_documents_contain_all_fields(spark, folder, source, output):
    rows = {
        get_project_key(row): row
        for row in records(jobs.transform_projects(Inputs(spark, folder), output))
    }
    attributes = {
        key: json.loads(row["document"])["data"]["attributes"]
        for key, row in rows.items()
    }
    vocabularies = records(jobs.VOCABULARIES.at(spark, output).read())
    term_ids = {
        (term["vocabulary_id"], term["matched_by"], term["term_key"]): term["term_id"]
        for term in vocabularies
    }
    usages_by_field = grouped(
        _expected_term_usages(source),
        lambda usage: (*get_project_key(usage), usage["uid"]),
    )
    files_by_target = grouped(
        source.attachments(), lambda file: (*get_project_key(file), file["target"])
    )

    def resolve_value(usage: dict) -> object:
        if usage["is_matched"]:
            return usage["term_id"]
        candidates = (
            usage["term_id"],
            term_ids.get(usage["term"]),
            usage.get("number_value"),
        )
        return next((value for value in candidates if value is not None), usage["name"])

    assert rows.keys() == {get_project_key(project.key) for project in source.projects}
    for scalar in source.field_values():
        value = (
            scalar["text_value"]
            if scalar["number_value"] is None
            else scalar["number_value"]
        )
        assert attributes[get_project_key(scalar)][scalar["uid"]] == (
            {"ca": value} if scalar["locale"] else value
        )
    for project in source.projects:
        key = get_project_key(project.key)
        row, document = rows[key], attributes[key]
        label = " - ".join(
            string(project.get(name)) or "" for name in ("tipus_projecte", "tipus")
        )
        gallery, attachments = files_by_target.get(
            (*key, "gallery"), []
        ), files_by_target.get((*key, "documents"), [])
        assert (
            row["external_id"] == document["external_id"] == text(project.get("codi"))
        )
        assert (
            row["title"]
            == document["title_translations"]["ca"]
            == string(project.get("nom_projecte"))
        )
        assert (
            row["type_label"]
            == document["tipus-projecte-tipus-concatenation"]["ca"]
            == label
        )
        assert (row["gallery_files"], row["document_files"]) == (
            len(gallery),
            len(attachments),
        )
        assert document["gallery"] == [
            f"sha256:{file['file_sha256']}" for file in gallery
        ]
        assert [file["nom"] for file in document["documents"]] == [
            file["name"] for file in attachments
        ]
        for field in source.fields:
            usages = usages_by_field.get((*key, field["uid"]), [])
            source_value = project.get(field["key"])
            actual = document[field["uid"]]
            if field["vocabulary_type"] == "multiple_select":
                assert actual == [
                    None if value is None else str(value)
                    for value in map(resolve_value, usages)
                ]
            elif field["field_type"] == "vocabulary_options":
                assert actual == (resolve_value(usages[0]) if usages else None)
            elif field["table_columns"]:
                row_numbers = range(1, len(to_dict_list(source_value)) + 1)
                expected_table = [
                    {
                        cell["column_id"]: resolve_value(cell)
                        for cell in usages
                        if cell["row_no"] == n
                    }
                    for n in row_numbers
                ]
                assert actual == (
                    expected_table if isinstance(source_value, list) else None
                )
            elif field["field_type"] == "plugin":
                assert actual == source_value


def test_unknown_keys(result_of, folder, source):
    unknown = [
        (key, project)
        for project in source.projects
        for key in project.content.keys() - source.known_keys
    ]
    expected = [
        {
            "json_key": key,
            "projects": len(group),
            "null_values": sum(project.get(key) is None for _, project in group),
            "organizations": len({project.organization for _, project in group}),
        }
        for key, group in grouped(unknown, itemgetter(0)).items()
    ]
    assert_same_rows(result_of(queries.unknown_keys, folder), expected)


def test_violations(result_of, folder, source):
    expected = set()
    for document in source.index:
        if document["entries"] is None:
            expected.add(
                (
                    document["organization_id"],
                    "unreadable_index",
                    str(document["document_id"]),
                )
            )
        elif any(
            text(entry.get("id")) is None for entry in to_dict_list(document["entries"])
        ):
            expected.add(
                (
                    document["organization_id"],
                    "entry_without_id",
                    str(document["document_id"]),
                )
            )
    for project in source.listed:
        if project.content is None:
            detail_exists = (project.organization, project.file_name) in source.details
            expected.add(
                (
                    project.organization,
                    "unreadable_detail" if detail_exists else "missing_detail",
                    project.id,
                )
            )
    for organization, name in source.details.keys() - {
        (p.organization, p.file_name) for p in source.listed
    }:
        expected.add((organization, "orphan_detail", name))
    for project in source.projects:
        if project.get("codi") is None:
            expected.add((project.organization, "missing_code", project.id))
        for field in source.fields:
            value = project.get(field["key"])
            if field["field_type"] == "date" and strip(value) and not day(value):
                expected.add(
                    (project.organization, "bad_date", f"{project.id}:{field['uid']}")
                )
    assert to_sorted_tuples(
        result_of(queries.violations, folder), "organization_id", "rule", "subject"
    ) == sorted(expected)


def test_cost_overruns(result_of, folder, source):
    expected = []
    by_type = grouped(
        source.projects,
        lambda p: (p.organization, strip(string(p.get("tipus_projecte")))),
    )
    for key, projects in by_type.items():
        stage_amounts = [
            [
                to_money(p.get(f"import_{stage}"))
                for stage in ("licitacio", "adjudicacio", "liquidacio")
            ]
            for p in projects
        ]
        if completed := [amounts for amounts in stage_amounts if min(amounts) > 0]:
            tendered, awarded, settled = map(sum, zip(*completed))
            expected.append(
                {
                    "organization_id": key[0],
                    "project_type": key[1],
                    "projects": len(completed),
                    "tendered": tendered,
                    "awarded": awarded,
                    "settled": settled,
                    "award_discount": float(1 - awarded / tendered),
                    "overrun": float(settled / awarded - 1),
                    "large_overruns": sum(
                        settlement > Decimal("1.1") * award
                        for _, award, settlement in completed
                    ),
                }
            )
    assert_same_rows(result_of(queries.cost_overruns, folder), expected)


def test_state_durations(result_of, folder, source):
    transitions = []
    for project in source.projects:
        states = [
            (day(state.get("data")), text(state.get("codi")))
            for state in to_dict_list(project.get("estats"))
        ]
        for (start, from_state), (end, to_state) in pairwise(
            sorted((s for s in states if None not in s), key=itemgetter(0))
        ):
            transitions.append(
                (
                    (project.organization, from_state, to_state),
                    project.id,
                    (end - start).days,
                )
            )
    expected = [
        dict(zip(("organization_id", "from_state", "to_state"), key))
        | {
            "moves": len(group),
            "projects": len({project_id for _, project_id, _ in group}),
            "mean_days": fmean(days for *_, days in group),
            "max_days": max(days for *_, days in group),
        }
        for key, group in grouped(transitions, itemgetter(0)).items()
    ]
    assert_same_rows(result_of(queries.state_durations, folder), expected)


def test_zone_totals(result_of, folder, source):
    shares = []
    for project in source.projects:
        zones = {
            text(zone.get("id")) for zone in to_dict_list(project.get("zones"))
        } - {None} or {""}
        shares += [
            (
                (project.organization, zone),
                len(zones),
                float(to_money(project.get("import"))),
            )
            for zone in zones
        ]
    expected = [
        {
            "organization_id": organization,
            "zone_id": zone,
            "projects": len(group),
            "shared_projects": sum(zone_count > 1 for _, zone_count, _ in group),
            "invested": sum(total / zone_count for _, zone_count, total in group),
        }
        for (organization, zone), group in grouped(shares, itemgetter(0)).items()
    ]
    assert_same_rows(result_of(queries.zone_totals, folder), expected)


def test_budget_links(result_of, folder, source):
    budgets = {
        (row["organization_id"], row["file_year"], row["code"]): row
        for row in query_duckdb(PROJECT_CODE_SUMS, folder)
    }
    by_code = grouped(
        source.projects,
        lambda p: (
            p.organization,
            to_float(p.get("any_partida")),
            strip(string(p.get("partida"))),
        ),
    )
    expected = []
    for (organization, year, code), projects in by_code.items():
        if code and year is not None and year.is_integer():
            budget = budgets.get((organization, year, code), {})
            awarded = sum(
                to_money(project.get("import_adjudicacio")) for project in projects
            )
            expected.append(
                {
                    "organization_id": organization,
                    "file_year": int(year),
                    "code": code,
                    "projects": len(projects),
                    "awarded": awarded,
                    "updated": budget.get("updated"),
                    "executed": budget.get("executed"),
                    "over_budget": (
                        None
                        if budget.get("updated") is None
                        else awarded > budget["updated"]
                    ),
                }
            )
    assert_same_rows(result_of(queries.budget_links, folder), expected)


def test_contractor_invoices(result_of, folder, source):
    def normalize_name(name: str | None) -> str:
        return strip(re.sub(" +", " ", re.sub("[.,]", "", (name or "").upper())))

    counts, totals = Counter(), Counter()
    for invoice in query_duckdb(
        f"{INVOICES_CTE} SELECT organization_id, nom_prov, amount FROM invoice", folder
    ):
        counts[invoice["organization_id"], normalize_name(invoice["nom_prov"])] += 1
        totals[
            invoice["organization_id"], normalize_name(invoice["nom_prov"])
        ] += invoice["amount"]
    by_contractor = grouped(
        source.projects,
        lambda p: (p.organization, normalize_name(p.get("adjudicatari"))),
    )
    expected = [
        {
            "organization_id": key[0],
            "contractor": key[1],
            "projects": len(projects),
            "awarded": sum(
                to_money(project.get("import_adjudicacio")) for project in projects
            ),
            "invoices": counts[key],
            "invoiced": Decimal(totals[key]),
        }
        for key, projects in by_contractor.items()
        if key[1]
    ]
    assert_same_rows(result_of(queries.contractor_invoices, folder), expected)

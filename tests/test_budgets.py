import json
from decimal import Decimal
from itertools import pairwise
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from erari.budgets import jobs, queries, sql
from erari.budgets.lines import LINE_KEY, budget_lines
from erari.budgets.rows import EXECUTED, LABELS, PLANNED
from erari.sinks.quarantine import DataQualityError
from erari.sources.inputs import Inputs, Selection
from erari.sources.intake import MALFORMED_FILES
from erari.sources.schemas import BUDGET_HEADERS
from tests import plain_csv
from tests.building import budget_csv, budget_row, download, read_table, write_inputs
from tests.comparing import (
    assert_same_rows,
    grouped,
    to_sorted_tuples,
    published,
    read_published_records,
    records,
    query_duckdb,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.planned_lines, sql.PLANNED_LINES),
        (queries.executed_lines, sql.EXECUTED_LINES),
        (queries.updated_lines, sql.UPDATED_LINES),
        (queries.category_upsert, sql.CATEGORY_ACTIONS),
        (queries.category_name_history, sql.CATEGORY_NAME_HISTORY),
        (queries.totals, sql.TOTALS),
        (queries.territory_totals, sql.TERRITORY_TOTALS),
        (queries.bubbles, sql.BUBBLES),
        (queries.annual_export, sql.NAMED_LINES),
        (queries.import_files, sql.IMPORTED_LINES),
        (queries.code_rollup, sql.CODE_ROLLUP),
        (queries.execution_rates, sql.EXECUTION_RATES),
        (queries.hierarchy_gaps, sql.HIERARCHY_GAPS),
        (queries.peer_ranking, sql.PEER_RANKING),
        (queries.row_violations, sql.ROW_VIOLATIONS),
        (queries.thousands_effects, sql.THOUSANDS_EFFECTS),
        (queries.unmapped_labels, sql.UNMAPPED_LABELS),
        (queries.parent_conflicts, sql.PARENT_CONFLICTS),
        (queries.population_coverage, sql.POPULATION_COVERAGE),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(result_of, folder, query, statement):
    assert_same_rows(result_of(query, folder), query_duckdb(statement, folder))


def test_files_ingest(result_of, folder):
    expected = plain_csv.read_latest_records(
        folder, r"budget_\d{4}\.csv", BUDGET_HEADERS
    )
    assert_same_rows(result_of(queries.files_ingest, folder), expected)


def test_incremental_refresh_matches_lines_from_latest_files(
    result_of, folder, tmp_path
):
    latest_records = plain_csv.read_latest_records(
        folder, r"budget_\d{4}\.csv", BUDGET_HEADERS
    )
    reference_folder = write_inputs(
        tmp_path,
        budget_rows=[
            record | {"row_id": record["record_no"]} for record in latest_records
        ],
        **{
            name: read_table(folder, name)
            for name in ("places", "populations", "lookup_entries")
        },
    )
    assert_same_rows(
        result_of(queries.refresh, folder),
        query_duckdb(sql.ALL_LINES, reference_folder),
    )


def test_planned_lines_match_manually_computed_totals(inputs_of):
    debt_labels = [
        "0111-D",
        "01111-D",
        "0111105-001-P",
        "Deute públic",
        "3-F",
        "31-I",
        "310-I",
        "31000-I",
        "0-D",
        "01-D",
        "011-D",
    ]
    tax_labels = [
        "I003-G",
        "I0031-G",
        None,
        "Ingressos, genèrics",
        "1-I",
        "11-C",
        "113-IBI",
        "11300-IBI",
        None,
        None,
        None,
    ]
    inputs = inputs_of(
        budget_rows=[
            budget_row(**dict(zip(LABELS, debt_labels)), impassig_v3="1000,50"),
            budget_row(prjnom=None, impassig_v3="250,25"),
            budget_row(
                prjnom="Sense codi",
                parclseco_3d="227-T",
                parclseco="22700-N",
                impassig_v3="99,75",
            ),
            budget_row(
                **dict(zip(LABELS, tax_labels)),
                tippartida="Ingressos",
                impassig_v3="5000",
            ),
            budget_row(impassig_v3=" "),
        ]
    )
    lines = records(
        budget_lines(inputs.table("budget_rows"), inputs, [PLANNED], breakdowns=True)
    )

    def select_lines(line_type: str, *columns: str) -> set[tuple]:
        return {
            (*map(line.get, columns), float(line["amount"]))
            for line in lines
            if line["type"] == line_type
        }

    assert select_lines("custom", "code", "level", "parent_code") == {
        *[
            ("9", 1, None, 1000.5),
            ("0111", 2, "9", 1000.5),
            ("01111", 3, "0111", 1000.5),
        ],
        *[("10", 1, None, 350), ("1651", 2, "10", 350), ("16511", 3, "1651", 350)],
        *[("16", 1, None, 5000), ("I003", 2, "16", 5000), ("I0031", 3, "I003", 5000)],
    }
    assert select_lines("economic", "code", "parent_code") == {
        *[("3", "", 1000.5), ("31", "3", 1000.5), ("310", "31", 1000.5)],
        *[
            ("2", "", 350),
            ("22", "2", 350),
            ("221", "22", 250.25),
            ("227", "22", 99.75),
        ],
        *[("1", "", 5000), ("11", "1", 5000), ("113", "11", 5000)],
    }
    assert select_lines("functional", "code") == {
        ("0", 1000.5),
        ("01", 1000.5),
        ("1", 350),
        ("16", 350),
    }
    assert {("2", "", 99.75), ("3", "0111105-001", 1000.5)} < select_lines(
        "economic-custom", "code", "custom_code"
    )
    assert ("2", "165", 350) in select_lines(
        "economic-functional", "code", "functional_code"
    )
    assert ("10", Decimal("0.35"), 350) in select_lines(
        "custom", "code", "amount_per_inhabitant"
    )


def _budget_download(
    total: str, month: int, year: int = 2025, organization: int = 1, **overrides
) -> dict:
    row = budget_row(impassig_v3=total, impassig_v4=total, **overrides)
    return download(f"budget_{year}.csv", budget_csv(row), month, organization)


def test_refresh_overwrites_per_file_and_recovers_from_interruption(
    spark, inputs_of, output, stop_before
):
    initial_files = [
        _budget_download("1", 5, 2024),
        _budget_download("2", 5),
        _budget_download("3", 5, 2026, programa="1651-Nom nou"),
        _budget_download("4", 5, organization=2),
    ]
    jobs.refresh_budgets(inputs_of(source_files=initial_files), output)
    incremental_inputs = inputs_of(
        source_files=[
            _budget_download("10", 6, 2024),
            _budget_download("20", 4),
            download("budget_2026.csv", 'TIPPARTIDA\n"cut', 6),
            download("budget_2025.csv", budget_csv(), 6, organization=2),
            _budget_download("50", 6, organization=3, tippartida="?"),
        ]
    )
    with stop_before(jobs.TOTALS):
        jobs.refresh_budgets(incremental_inputs, output)
    lines_df = jobs.refresh_budgets(incremental_inputs, output)

    expected = [(1, 2024, 10), (1, 2025, 2), (1, 2026, 3)]
    assert (
        sorted(
            set(to_sorted_tuples(lines_df, "organization_id", "file_year", "amount"))
        )
        == expected
    )
    assert lines_df.count() == lines_df.distinct().count()
    assert (
        to_sorted_tuples(
            jobs.TOTALS.at(spark, output).read(),
            "organization_id",
            "file_year",
            "total",
        )
        == expected
    )
    annual, bubbles = (
        read_published_records(export, output)
        for export in (jobs.ANNUAL_DATA_EXPORT, jobs.BUBBLES_EXPORT)
    )
    assert (
        sorted(set(to_sorted_tuples(annual, "organization_id", "file_year", "amount")))
        == expected
    )
    assert to_sorted_tuples(
        bubbles, "organization_id", "amount_2024", "change_2025"
    ) == [(1, 10, -80)]
    assert to_sorted_tuples(
        MALFORMED_FILES.at(spark, f"{output}/budgets").read(), "problem"
    ) == [("quoting",)]
    assert to_sorted_tuples(
        jobs.ROW_VIOLATIONS.at(spark, output).read(), "organization_id", "rule"
    ) == [(3, "no_kind")]
    assert to_sorted_tuples(
        jobs.UNLOADABLE_FILES.at(spark, output).read(), "organization_id", "population"
    ) == [(3, None)]
    program_df = (
        jobs.CATEGORIES.at(spark, output)
        .read()
        .filter("organization_id = 1 AND code = '1651'")
    )
    assert to_sorted_tuples(program_df, "custom_name_translations") == [
        ({"ca": "Nom nou", "es": "Nom nou"},)
    ]


def test_repairs_unescaped_quotes_in_known_phrases(inputs_of, output):
    text = 'PROGRAMA,EXTRA\r\n"1651-Obres a "Can Roca", "Sol, lluna"",x\r\n'
    files = [download("budget_2025.csv", text), download("budget_2024.csv", text)]
    _, rows_df = jobs.ingest_budget_files(
        inputs_of(source_files=files), output, Selection(years=[2025])
    )
    assert to_sorted_tuples(rows_df, "file_year", "programa", "tippartida") == [
        (2025, "1651-Obres a Can Roca, Sol, lluna", None)
    ]


def test_publishes_lines_and_reports_data_quality_issues(spark, inputs_of, output):
    executed_fields = {"desacum": "Obligaciones Reconocidas", "importpartotal": "7"}
    rows = [
        budget_row(**executed_fields, prjnom=None),
        budget_row(**executed_fields, importprjpartotal="1", organization_id=9),
    ]
    lines_df = jobs.publish_lines(inputs_of(budget_rows=rows), output, EXECUTED)
    columns = ("type", "code", "parent_code")
    assert to_sorted_tuples(
        read_published_records(jobs.PHASE_LINES_EXPORTS[EXECUTED], output), *columns
    ) == to_sorted_tuples(lines_df, *columns)
    violations = to_sorted_tuples(
        jobs.ROW_VIOLATIONS.at(spark, output).read(), "rule", "column_name"
    )
    assert violations == [
        ("null_amount", "importprjpartotal"),
        ("null_label", "prjnom"),
    ]
    assert to_sorted_tuples(
        jobs.UNLOADABLE_FILES.at(spark, output).read(), "organization_id", "has_place"
    ) == [(9, False)]


def test_import_files_are_json_arrays_and_phases_are_overwritten_together(
    spark, inputs_of, output
):
    def read_json_arrays() -> dict[tuple, list]:
        return {
            partition: json.loads(text)
            for partition, (text,) in published(
                jobs.IMPORT_FILES_EXPORT, output
            ).items()
        }

    executed_row = budget_row(
        desacum="Obligaciones Reconocidas", importpartotal="1234567890123456,78"
    )
    rows = [
        executed_row,
        budget_row(file_year=2026),
        budget_row(organization_id=2),
        budget_row(organization_id=9),
    ]
    published_df = jobs.publish_import_files(inputs_of(budget_rows=rows), output)
    first_export = read_json_arrays()
    assert (
        len(first_export) == 9
        and first_export[1, 2025, "updated"] == []
        and first_export[1, 2025, "executed"]
    )
    assert (Decimal("1234567890123456.78"),) in to_sorted_tuples(published_df, "amount")
    assert to_sorted_tuples(
        jobs.UNLOADABLE_FILES.at(spark, output).read(), "organization_id"
    ) == [(9,)]
    prior_year_census = [{"place_id": 1, "census_year": 2024, "population": 10}]
    rerun_inputs = inputs_of(
        budget_rows=[budget_row(impassig_v3="5")], populations=prior_year_census
    )
    published_df = jobs.publish_import_files(
        rerun_inputs, output, Selection(years=[2025])
    )
    second_export = read_json_arrays()
    assert published_df.count() == sum(map(len, second_export.values()))
    assert {
        (line["amount"], line["amount_per_inhabitant"])
        for line in second_export.pop((1, 2025, "planned"))
    } == {(5, 0.5)}
    assert second_export == {
        partition: lines
        for partition, lines in first_export.items()
        if partition[1] == 2026
    }


def test_strict_check_fails_only_on_violations(inputs_of, output):
    jobs.check_rows(inputs_of(budget_rows=[budget_row()]), output, strict=True)
    with pytest.raises(DataQualityError):
        jobs.check_rows(
            inputs_of(budget_rows=[budget_row(parcapitol=None)]), output, strict=True
        )


def test_category_upsert_is_idempotent(spark, inputs_of, output, stop_before):
    stored = [
        {
            "category_id": 70,
            "organization_id": 1,
            "area_name": "custom",
            "kind": "G",
            "code": "1651",
        }
    ]
    inputs = inputs_of(
        budget_rows=[budget_row(prjnom="1651105-001-")], stored_categories=stored
    )
    with stop_before(jobs.NAMELESS_LABELS):
        jobs.upsert_categories(inputs, output)
    assert ("create",) in to_sorted_tuples(
        jobs.upsert_categories(inputs, output), "action"
    )
    categories = records(jobs.CATEGORIES.at(spark, output).read())
    assert set(to_sorted_tuples(jobs.upsert_categories(inputs, output), "action")) == {
        ("update",)
    }
    assert_same_rows(jobs.CATEGORIES.at(spark, output).read(), categories)
    assert (
        len({row["category_id"] for row in categories if row["category_id"] >= 70})
        == len(categories)
        == 8
    )
    assert to_sorted_tuples(jobs.NAMELESS_LABELS.at(spark, output).read(), "label") == [
        ("1651105-001-",)
    ]


def test_totals_and_annual_data_overwrite_only_selected_organizations_and_years(
    spark, inputs_of, output
):
    def build_inputs(total: str, organizations: list[int]):
        amounts = {"impassig_v3": total, "impassig_v4": total}
        return inputs_of(
            budget_rows=[
                budget_row(organization_id=org_id, file_year=year, **amounts)
                for org_id in organizations
                for year in (2024, 2025)
            ]
        )

    jobs.update_totals(build_inputs("1", [1, 2]), output)
    jobs.update_totals(
        build_inputs("5", [1, 2]), output, Selection(organizations=[2], years=[2025])
    )
    totals = to_sorted_tuples(
        jobs.TOTALS.at(spark, output).read(), "organization_id", "file_year", "total"
    )
    assert totals == [(1, 2024, 1), (1, 2025, 1), (2, 2024, 1), (2, 2025, 5)]
    jobs.update_totals(build_inputs("5", [1]), output, Selection(organizations=[2]))
    assert to_sorted_tuples(
        jobs.TOTALS.at(spark, output).read(), "organization_id", "total"
    ) == [(1, 1), (1, 1)]

    jobs.publish_annual_data(build_inputs("1", [1, 2]), output)
    published_df = jobs.publish_annual_data(
        build_inputs("5", [1]), output, Selection(years=[2025])
    )
    article_amounts = to_sorted_tuples(
        published_df.filter(F.col("code") == "22"),
        "organization_id",
        "file_year",
        "amount",
    )
    assert article_amounts == [(1, 2024, 1), (1, 2025, 5), (2, 2024, 1)]


def test_line_revisions_match_diffs_between_consecutive_downloads(
    spark, result_of, folder, tmp_path
):
    files = [
        file
        for file in plain_csv.downloads(folder, r"budget_\d{4}\.csv")
        if not file.problem
    ]
    files.sort(key=itemgetter("fetched_at", "file_id"))
    # Treat each download as a separate organization, copying the real organization's place and population.
    per_file_tables = {
        name: [
            row | {"place_id": file["file_id"]}
            for file in files
            for row in rows_by_place.get(file["organization_id"], [])
        ]
        for name in ("places", "populations")
        for rows_by_place in [grouped(read_table(folder, name), itemgetter("place_id"))]
    }
    per_file_tables["budget_rows"] = [
        {name: record.get(header) for name, header in BUDGET_HEADERS.items()}
        | {
            "organization_id": file["file_id"],
            "file_year": int(file["file_name"][7:11]),
        }
        for file in files
        for record in file.records
    ]
    inputs = Inputs(
        spark,
        write_inputs(
            tmp_path,
            lookup_entries=read_table(folder, "lookup_entries"),
            **per_file_tables,
        ),
    )
    lines = records(budget_lines(inputs.table("budget_rows"), inputs, breakdowns=True))
    lines_by_file = grouped(lines, itemgetter("organization_id"))
    key_columns = ("file_year", "phase", *LINE_KEY)
    expected = []
    for versions in grouped(files, itemgetter("organization_id", "file_name")).values():
        for previous_file, current_file in pairwise(versions):
            old, new = (
                {
                    itemgetter(*key_columns)(line): (
                        line["amount"],
                        line["parent_code"],
                    )
                    for line in lines_by_file.get(file_id, [])
                }
                for file_id in (previous_file["file_id"], current_file["file_id"])
            )
            file_metadata = {
                name: current_file[name] for name in ("file_id", "organization_id")
            }
            expected += [
                file_metadata
                | dict(
                    zip(key_columns, line_key),
                    previous_file_id=previous_file["file_id"],
                )
                | {
                    "change": (
                        "added"
                        if line_key not in old
                        else "removed" if line_key not in new else "changed"
                    )
                }
                | dict(
                    zip(
                        ("previous_amount", "previous_parent_code"),
                        old.get(line_key, (None, None)),
                    )
                )
                | dict(zip(("amount", "parent_code"), new.get(line_key, (None, None))))
                for line_key in old | new
                if old.get(line_key) != new.get(line_key)
            ]
    assert_same_rows(result_of(queries.line_revisions, folder), expected)

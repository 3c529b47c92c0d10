"""Sums too large for an amount, made up for these tests, are reported and stop no other organization."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from erari.budgets import jobs as budgets
from erari.budgets import queries as budget_queries
from erari.datasets import queries as dataset_queries
from erari.investments import queries as investment_queries
from erari.invoices import jobs as invoices
from erari.invoices import queries as invoice_queries
from erari.providers import jobs as providers
from erari.providers import queries as provider_queries
from erari.sources.inputs import Inputs
from erari.streaming import queries as stream_queries
from tests.building import (
    budget_row,
    detail_file,
    download,
    index_document,
    invoice_row,
    write_inputs,
)
from tests.comparing import to_sorted_tuples, list_queries, records

AMOUNT_CELLS = [(1, "1E17"), (1, "7"), *[(2, "9E15")] * 12, (3, "5")]
PROJECT_AMOUNT_FIELDS = (
    "import",
    "import_licitacio",
    "import_adjudicacio",
    "import_liquidacio",
)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory) -> Inputs:
    executed = {"desacum": "Obligaciones Reconocidas", "importprjpartotal": "1"}
    sums = {no: [cell for own, cell in AMOUNT_CELLS if own == no] for no in (1, 2, 3)}
    projects = list(enumerate(AMOUNT_CELLS))
    project = {
        "adjudicatari": "Llums SL",
        "partida": "1651105-001",
        "any_partida": 2025,
    }
    folder = write_inputs(
        tmp_path_factory.mktemp("oversized"),
        budget_rows=[
            budget_row(
                organization_id=no, impassig_v3=it, importpartotal=it, **executed
            )
            for no, it in AMOUNT_CELLS
        ],
        invoice_rows=[
            invoice_row(organization_id=no, nif_prov=f"B{no}", import_fra=cell)
            for no, cell in AMOUNT_CELLS
        ],
        source_files=[
            download(
                name,
                "any,concepte,import\n"
                + "".join(f"2025,Llum,{cell}\n" for cell in cells),
                organization=no,
            )
            for name in ("costs_2025.csv", "debt_total.csv")
            for no, cells in sums.items()
        ],
        investment_index=[
            index_document({"id": project_id}, organization=no)
            for project_id, (no, _) in projects
        ],
        investment_details=[
            detail_file(
                f"{project_id}-new.json",
                project | dict.fromkeys(PROJECT_AMOUNT_FIELDS, cell),
                organization=no,
            )
            for project_id, (no, cell) in projects
        ],
        populations=[
            {"place_id": no, "census_year": 2025, "population": 1} for no in (1, 2, 3)
        ],
    )
    return Inputs(spark, folder)


def test_budget_cells_and_sums(spark, inputs, output):
    lines = budgets.publish_lines(inputs, output, "planned").filter(
        "type = 'custom' AND code = '1651'"
    )
    assert to_sorted_tuples(lines, "organization_id", "amount") == [
        (1, None),
        (2, None),
        (3, 5),
    ]
    violations = to_sorted_tuples(
        budgets.ROW_VIOLATIONS.at(spark, output).read(), "rule", "column_name", "cell"
    )
    assert violations == [
        ("oversized_amount", name, "1E17") for name in ("impassig_v3", "importpartotal")
    ]
    assert set(
        to_sorted_tuples(
            budgets.OVERFLOWED_LINES.at(spark, output).read(), "organization_id"
        )
    ) == {(1,), (2,)}


def test_invoices_and_provider_totals(spark, inputs, output):
    directory = providers.rebuild_directory(inputs, output)
    assert to_sorted_tuples(directory, "provider", "total") == [
        ("B1", None),
        ("B2", None),
        ("B3", 5),
    ]
    reported = providers.OVERSIZED_TOTALS.at(spark, output).read()
    assert to_sorted_tuples(reported, "provider", "oversized_invoices") == [
        ("B1", 1),
        ("B2", 0),
    ]
    assert to_sorted_tuples(
        providers.OVERSIZED_CELLS.at(spark, output).read(), "provider", "import_fra"
    ) == [("B1", "1E17")]
    assert invoices.load_invoices(inputs, output).count() == len(AMOUNT_CELLS)
    assert to_sorted_tuples(
        invoices.OVERFLOWED_ROWS.at(spark, output).read(), "row_id", "import_fra"
    ) == [(1, "1E17")]
    ranges = invoice_queries.amount_ranges(spark, inputs.folder).filter(
        "column_name = 'import_fra'"
    )
    assert to_sorted_tuples(
        ranges, "organization_id", "oversized_cells", "largest", "turnover"
    ) == [
        (1, 1, 1e17, None),
        (2, 0, 9e15, None),
        (3, 0, 5.0, 5),
    ]


def test_every_figure_with_an_overflow_in_it_is_null_and_no_other(spark, inputs):
    figures = {
        budget_queries.code_rollup: ["amount"],
        budget_queries.totals: ["total", "total_per_inhabitant"],
        budget_queries.execution_rates: ["planned", "modification"],
        budget_queries.peer_ranking: ["amount_per_inhabitant", "peer_rank"],
        dataset_queries.costs_year_change: ["cost", "cost_per_inhabitant"],
        dataset_queries.debt_burden: ["debt", "debt_per_inhabitant"],
        investment_queries.cost_overruns: ["tendered", "awarded", "settled"],
        investment_queries.budget_links: ["awarded"],
        investment_queries.contractor_invoices: ["awarded", "invoiced"],
        invoice_queries.payment_periods: ["total"],
        provider_queries.ranking: ["total", "share"],
        provider_queries.concentration: [
            "total",
            "concentration",
            "top_share",
            "providers_for_80",
        ],
        stream_queries.invoice_monthly_totals: ["total", "paid_total"],
        stream_queries.budget_execution: ["planned", "executed"],
    }

    def nulls(query) -> set[tuple]:
        rows = [
            row
            for row in records(query(spark, inputs.folder))
            if row.get("phase") != "executed"
        ]
        return {
            (row["organization_id"], row[name] is None)
            for row in rows
            for name in figures[query]
        }

    with ThreadPoolExecutor(max_workers=6) as pool:
        found = {
            query.__name__: seen
            for query, seen in zip(figures, pool.map(nulls, figures))
        }
    assert found == dict.fromkeys(found, {(1, True), (2, True), (3, False)})
    zones = investment_queries.zone_totals(spark, inputs.folder)
    assert to_sorted_tuples(zones, "organization_id", "invested") == [
        (1, None),
        (2, 12 * 9e15),
        (3, 5.0),
    ]


def test_oversized_cells_of_every_source_are_reported(spark, inputs):
    found = invoice_queries.amount_ranges(spark, inputs.folder).filter(
        "oversized_cells > 0"
    )
    names = [
        "costs.import",
        "debt_total.import",
        "impassig_v3",
        "import_fra",
        "importpartotal",
    ]
    names += [f"investments.{key}" for key in PROJECT_AMOUNT_FIELDS]
    assert to_sorted_tuples(found, "organization_id", "column_name") == [
        (1, name) for name in sorted(names)
    ]


def test_a_balance_is_null_only_while_the_oversized_invoice_is_open(spark, inputs_of):
    rows = [
        invoice_row(import_fra="1E17", data_pagament="1-APR-2026"),
        invoice_row(import_fra="5", estat_fra="Nova"),
    ]
    balances = invoice_queries.month_end_balances(
        spark, inputs_of(invoice_rows=rows).folder, 2026, 2026
    )
    assert [
        total for _, total in to_sorted_tuples(balances, "month_end", "open_total")
    ] == [0, None, None, *[5] * 9]


def test_no_report_stops(spark, inputs):
    reports = [
        query
        for module in (budget_queries, invoice_queries, provider_queries)
        for query in list_queries(module)
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        assert any(
            list(pool.map(lambda query: records(query(spark, inputs.folder)), reports))
        )

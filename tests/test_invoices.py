import json
import math
from collections import Counter
from itertools import pairwise
from operator import itemgetter

import pytest

from erari.invoices import audits, jobs, queries, sql
from erari.sources.inputs import Selection
from erari.sources.schemas import INVOICE_HEADERS
from tests import plain_csv
from tests.building import download, invoice_csv, invoice_row, read_table, write_inputs
from tests.comparing import (
    assert_same_rows,
    grouped,
    to_sorted_tuples,
    published,
    query_duckdb,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.load, sql.INVOICE_FACTS),
        (queries.run_counters, sql.RUN_COUNTERS),
        (queries.payment_periods, sql.PAYMENT_PERIODS),
        (queries.unpaid_aging, sql.UNPAID_AGING),
        (queries.month_end_balances, sql.MONTH_END_BALANCES),
        (queries.duplicate_candidates, sql.DUPLICATE_CANDIDATES),
        (queries.value_outliers, sql.VALUE_OUTLIERS),
        (queries.against_budget, sql.INVOICES_AGAINST_BUDGET),
        (queries.misread_amounts, sql.MISREAD_AMOUNTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql_reference(result_of, folder, query, statement):
    assert_same_rows(result_of(query, folder), query_duckdb(statement, folder))


def test_incremental_refresh_matches_latest_files(result_of, folder, tmp_path):
    latest_records = plain_csv.read_latest_records(
        folder, r"invoices\.csv", INVOICE_HEADERS
    )
    expected = query_duckdb(
        sql.INVOICE_FACTS,
        write_inputs(
            tmp_path, invoice_rows=latest_records, places=read_table(folder, "places")
        ),
    )
    for invoice in expected:
        record = latest_records[invoice.pop("row_id") - 1]
        invoice.update(
            record_no=record["record_no"], file_id=record["file_id"], invoice_id=None
        )
    stored = result_of(queries.files_refresh, folder)
    assert len({invoice["invoice_id"] for invoice in stored} - {None}) == len(stored)
    assert_same_rows([invoice | {"invoice_id": None} for invoice in stored], expected)


def test_file_changes(result_of, folder):
    def count_records(file: plain_csv.Download) -> Counter:
        key_cols = ("DATA_FRA", "IMPORT", "NIF_PROV", "NOM_PROV", "CONCEPTE_FRA")
        state_cols = ("ESTAT_FRA", "DATA_PAGAMENT")
        return Counter(
            (tuple(map(record.get, key_cols)), tuple(map(record.get, state_cols)))
            for record in file.records
        )

    expected = []
    valid_files = [
        file
        for file in plain_csv.downloads(folder, r"invoices\.csv")
        if not file.problem
    ]
    for organization, files in grouped(
        valid_files, itemgetter("organization_id")
    ).items():
        for previous_file, current_file in pairwise(files):
            old_counts, new_counts = count_records(previous_file), count_records(
                current_file
            )
            old_unmatched, new_unmatched = (
                Counter(key for key, _ in diff.elements())
                for diff in (old_counts - new_counts, new_counts - old_counts)
            )
            expected.append(
                {
                    "file_id": current_file["file_id"],
                    "organization_id": organization,
                    "previous_file_id": previous_file["file_id"],
                    "unchanged": (old_counts & new_counts).total(),
                    "changed": (old_unmatched & new_unmatched).total(),
                    "added": (new_unmatched - old_unmatched).total(),
                    "removed": (old_unmatched - new_unmatched).total(),
                }
            )
    assert_same_rows(result_of(queries.file_changes, folder), expected)


def test_approximate_quantiles_are_within_rank_tolerance(result_of, folder):
    get_group_key = itemgetter("organization_id", "invoice_year", "freelance")
    groups = grouped(
        query_duckdb(f"{sql.INVOICES_CTE} FROM invoice ORDER BY amount", folder),
        get_group_key,
    )
    estimates = result_of(queries.value_quantiles, folder)
    assert {get_group_key(row): row["invoices"] for row in estimates} == {
        key: len(rows) for key, rows in groups.items()
    }
    for row in estimates:
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            ranks = [
                i
                for i, invoice in enumerate(groups[get_group_key(row)], 1)
                if invoice["amount"] == row[name]
            ]
            assert (
                min(abs(rank - quantile * row["invoices"]) for rank in ranks)
                <= 0.01 * row["invoices"] + 1
            )


def test_duplicates_link_to_previous_row_across_large_id_gaps(inputs_of):
    day_by_id = {1: 1, 70_000: 1, 70_001: 1, 5_000_000_000: 1, 2: 8, 3: 16}
    inputs = inputs_of(
        invoice_rows=[
            invoice_row(row_id=row_id, data_fra=f"{day}-JAN-2026")
            for row_id, day in day_by_id.items()
        ]
    )
    actual = to_sorted_tuples(
        audits.find_duplicate_candidates(inputs.table("invoice_rows")),
        "row_id",
        "previous_row_id",
        "days_apart",
    )
    assert actual == [
        (2, 5_000_000_000, 7),
        (70_000, 1, 0),
        (70_001, 70_000, 0),
        (5_000_000_000, 70_001, 0),
    ]


def test_load_overwrites_selected_organizations_and_reconciles_row_counts(
    spark, inputs_of, output
):
    jobs.load_invoices(
        inputs_of(
            invoice_rows=[invoice_row(organization_id=org_id) for org_id in (1, 2, 3)]
        ),
        output,
    )
    rows = [
        *[invoice_row(import_fra="7")] * 2,
        invoice_row(import_fra=None),
        invoice_row(organization_id=2, data_fra="?"),
        invoice_row(organization_id=3, import_fra="9"),
    ]
    for _ in range(2):
        stored_df = jobs.load_invoices(
            inputs_of(invoice_rows=rows), output, Selection(organizations=[1, 2])
        )
        assert to_sorted_tuples(stored_df, "organization_id", "value") == [
            (1, 7),
            (1, 7),
            (3, 100.5),
        ]
    assert to_sorted_tuples(
        jobs.QUARANTINED_ROWS.at(spark, output).read(), "row_id"
    ) == [(3,)]
    counters = to_sorted_tuples(
        jobs.COUNTERS.at(spark, output).read(),
        "organization_id",
        "transformed",
        "skipped_date",
        "quarantined",
    )
    assert counters == [(1, 2, 0, 1), (2, 0, 1, 0), (3, 1, 0, 0)]


def test_interrupted_refresh_preserves_existing_invoices_until_rerun(
    spark, inputs_of, output, stop_before
):
    def make_inputs(month: int, *amounts: str):
        csv_text = invoice_csv(*(invoice_row(import_fra=amount) for amount in amounts))
        return inputs_of(source_files=[download("invoices.csv", csv_text, month)])

    jobs.refresh_invoices(make_inputs(1, "1", "2"), output)
    with stop_before(jobs.INVOICES):
        jobs.refresh_invoices(make_inputs(3, "3"), output)
    assert to_sorted_tuples(jobs.INVOICES.at(spark, output).read(), "value") == [
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(
        jobs.refresh_invoices(make_inputs(3, "3"), output), "value"
    ) == [(3,)]
    assert to_sorted_tuples(
        jobs.refresh_invoices(make_inputs(2, "4"), output), "value"
    ) == [(3,)]
    assert jobs.refresh_invoices(make_inputs(4), output).isEmpty()


def test_json_export_contains_all_invoices(result_of, folder):
    column_mapping = {"organization_id": "location_id", "invoice_date": "date"}
    expected = [
        {
            column_mapping.get(name, name): value
            for name, value in fact.items()
            if name != "row_id"
        }
        | {"value": fact["value"] if math.isfinite(fact["value"]) else None}
        for fact in query_duckdb(sql.INVOICE_FACTS, folder)
    ]
    assert_same_rows(result_of(queries.json_export, folder), expected)


def test_reexport_overwrites_only_selected_organizations_even_when_empty(
    inputs_of, output
):
    subject = 'Plaça "Major"\\\r\n'
    jobs.export_invoices(
        inputs_of(
            invoice_rows=[
                invoice_row(organization_id=org_id) for org_id in (1, 2, 3, 4)
            ]
        ),
        output,
    )
    new_rows = [
        invoice_row(concepte_fra=f"{subject}.", import_fra="1E999"),
        invoice_row(organization_id=2, data_fra=""),
    ]
    exported_df = jobs.export_invoices(
        inputs_of(invoice_rows=new_rows), output, Selection(organizations=[1, 2, 3])
    )
    assert to_sorted_tuples(exported_df, "location_id", "subject", "value") == [
        (1, f"{subject}.", None),
        (4, "Energia", 100.5),
    ]
    (json_text,) = published(jobs.INVOICES_EXPORT, output)[1,]
    assert list(json.loads(json_text)) == exported_df.columns

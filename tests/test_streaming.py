import random
from pathlib import Path

import pytest

from erari.filesystem import HadoopDirectory
from erari.invoices.cleaning import BUDGET_CODE_COLUMNS
from erari.invoices.sql import RUN_COUNTERS
from erari.sources.inputs import Inputs
from erari.sources.intake import MALFORMED_FILES
from erari.streaming import jobs, queries, sql
from erari.streaming.runner import read_stream
from erari.workspace import get_shared_folder
from tests import plain_csv
from tests.building import budget_row, invoice_row, read_table, write_table
from tests.comparing import assert_same_rows, to_sorted_tuples, query_duckdb
from tests.plain_investments import parse_detail, string, text


def _make_sql_reader(statement: str):
    return lambda folder: query_duckdb(statement, folder)


def _read_current_costs(folder: str) -> list[dict]:
    return plain_csv.read_latest_records(
        folder, r"costs_\d{4}\.csv", {"service": "concepte", "cost_text": "import"}
    )


def _read_latest_projects(folder: str) -> list[dict]:
    projects = {}
    for file in sorted(
        read_table(folder, "investment_details"), key=lambda file: file["fetched_at"]
    ):
        if (detail := parse_detail(file)) is not None:
            state = string(detail.get("estat"))
            projects[file["organization_id"], file["file_name"]] = {
                **{
                    name: file[name]
                    for name in ("organization_id", "file_name", "fetched_at")
                },
                "external_id": text(detail.get("codi")),
                "title": string(detail.get("nom_projecte")),
                "state": "Creat" if state == "-" else state,
            }
    return list(projects.values())


CASES = {
    "invoices": (
        queries.invoice_load,
        jobs.INVOICE_LOAD,
        _make_sql_reader(sql.APPENDED_INVOICES),
    ),
    "totals": (
        queries.invoice_monthly_totals,
        jobs.INVOICE_TOTALS,
        _make_sql_reader(sql.MONTHLY_TOTALS),
    ),
    "repeats": (
        queries.invoice_repeats,
        jobs.INVOICE_DUPLICATES,
        _make_sql_reader(sql.DUPLICATE_ROWS),
    ),
    "bookings": (
        queries.invoice_bookings,
        jobs.INVOICE_BOOKINGS,
        _make_sql_reader(sql.BOOKED_INVOICES),
    ),
    "execution": (
        queries.budget_execution,
        jobs.BUDGET_EXECUTION,
        _make_sql_reader(sql.CHAPTER_EXECUTION),
    ),
    "costs": (queries.costs_refresh, jobs.COSTS_REFRESH, _read_current_costs),
    "investments": (
        queries.investment_upsert,
        jobs.INVESTMENT_UPSERT,
        _read_latest_projects,
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_stream_replay_matches_batch_result(result_of, sample, case):
    query, _, read_expected = CASES[case]
    assert_same_rows(result_of(query, sample), read_expected(sample))


@pytest.mark.parametrize("case", CASES)
def test_result_is_unchanged_by_out_of_order_rows_and_restarts(
    spark, odd, tmp_path, output, stop_before, case
):
    _, job, read_expected = CASES[case]
    tables = {name: read_table(odd, name) for name in job.sources}
    for rows in tables.values():
        random.Random(1).shuffle(rows)

    def process_available_files():
        streams = [
            read_stream(spark, name, str(tmp_path / name)) for name in job.sources
        ]
        job.start(streams, Inputs(spark, odd), output).awaitTermination()

    scratch_dir = HadoopDirectory(spark, get_shared_folder(spark))
    initial_scratch_entries = set(scratch_dir.names())
    for name, rows in tables.items():
        write_table(tmp_path / name / "1.parquet", name, rows[::3])
    process_available_files()
    for name, rows in tables.items():
        write_table(tmp_path / name / "2.parquet", name, rows[1::3] + rows[2::3])
    with stop_before(job.table):
        process_available_files()
    process_available_files()
    # Delete the last micro-batch's checkpoint commit to simulate a failure right after its output was written.
    for commit_file in Path(f"{output}/{job.table.name}_progress/commits").glob("*1*"):
        commit_file.unlink()
    process_available_files()
    expected = read_expected(odd)
    assert_same_rows(job.table.at(spark, output).read().select(*expected[0]), expected)
    assert set(scratch_dir.names()) == initial_scratch_entries


def test_each_booking_batch_updates_budget_codes_and_reports(
    spark, inputs_of, tmp_path, output
):
    inputs = inputs_of(budget_rows=[budget_row()])
    job = jobs.INVOICE_BOOKINGS

    def process_batch(
        batch_number: int, invoice_ids: list[int], bookings: list[tuple]
    ) -> list[list[tuple]]:
        columns = ("booking_id", "invoice_row_id", "economic_code", "functional_code")
        tables = [
            [invoice_row(row_id=row_id) for row_id in invoice_ids],
            [dict(zip(columns, row)) for row in bookings],
        ]
        for name, rows in zip(job.sources, tables):
            write_table(tmp_path / name / f"{batch_number}.parquet", name, rows)
        job.start(
            [read_stream(spark, name, str(tmp_path / name)) for name in job.sources],
            inputs,
            output,
        ).awaitTermination()
        return [
            to_sorted_tuples(
                jobs.BOOKED_INVOICES.at(spark, output).read(),
                "row_id",
                "bookings",
                *BUDGET_CODE_COLUMNS,
            ),
            to_sorted_tuples(
                jobs.BOOKINGS_WITHOUT_INVOICE.at(spark, output).read(), "row_id"
            ),
            to_sorted_tuples(
                jobs.UNKNOWN_CODES.at(spark, output).read(), "row_id", "area", "cell"
            ),
        ]

    first_result = process_batch(1, [1], [(5, 1, " 221 ", "999"), (7, 2, "221", "165")])
    assert first_result == [[(1, 1, "221", None)], [(2,)], [(1, "functional", "999")]]
    second_result = process_batch(
        2, [2, 3], [(6, 2, "junk", "junk"), (8, 1, None, "165")]
    )
    assert second_result == [
        [(1, 2, None, "165"), (2, 2, "221", "165"), (3, 0, None, None)],
        [],
        [(1, "economic", None)],
    ]


def test_invoice_batch_counters_reconcile_with_source_rows(spark, odd, output):
    jobs.INVOICE_LOAD.replay(Inputs(spark, odd), output, batches=2)
    counters_df = jobs.INVOICE_COUNTERS.at(spark, output).read()
    expected = query_duckdb(RUN_COUNTERS, odd)
    assert set(to_sorted_tuples(counters_df, "batch_id")) == {(0,), (1,)}
    assert_same_rows(
        counters_df.groupBy("organization_id")
        .sum(*list(expected[0])[1:])
        .toDF(*expected[0]),
        expected,
    )
    assert jobs.QUARANTINED_INVOICE_ROWS.at(spark, output).read().count() == sum(
        row["quarantined"] for row in expected
    )


def test_malformed_downloads_are_quarantined(spark, odd, output):
    jobs.COSTS_REFRESH.replay(Inputs(spark, odd), output, batches=2)
    malformed_ids = sorted(
        (file["file_id"],)
        for file in plain_csv.downloads(odd, r"costs_\d{4}\.csv")
        if file.problem
    )
    assert (
        to_sorted_tuples(
            MALFORMED_FILES.at(spark, f"{output}/streams/costs").read(), "file_id"
        )
        == malformed_ids
    )

    jobs.INVESTMENT_UPSERT.replay(Inputs(spark, odd), output, batches=2)
    key_columns = jobs.UNREADABLE_DETAILS.key
    unreadable_files = [
        file
        for file in read_table(odd, "investment_details")
        if parse_detail(file) is None
    ]
    assert to_sorted_tuples(
        jobs.UNREADABLE_DETAILS.at(spark, output).read(), *key_columns
    ) == sorted(set(to_sorted_tuples(unreadable_files, *key_columns)))

import hashlib
import random
import re
from itertools import takewhile
from operator import itemgetter

import pytest
from pyspark.sql import functions as F

from erari.budgets.sql import TYPED_BUDGET_ROWS
from erari.datasets import jobs, queries
from erari.sinks.quarantine import DataQualityError
from erari.sources.downloads import (
    RANGE_BYTES,
    validate_downloads,
    is_well_formed,
    read_open_records,
    read_records,
)
from erari.sources.inputs import Selection
from erari.sources.intake import MALFORMED_FILES
from tests import plain_csv
from tests.building import download, read_table
from tests.comparing import assert_same_rows, grouped, to_sorted_tuples, query_duckdb
from tests.plain_csv import amount, cents, strip

COSTS_FILE_PATTERN = r"costs_\d{4}\.csv"


def _cells(files: list[plain_csv.Download], **metadata_getters) -> list[dict]:
    return [
        {"record_no": record_no, "column_name": name, "cell": cell}
        | {column: getter(file) for column, getter in metadata_getters.items()}
        for file in files
        for record_no, record in enumerate(file.records, 1)
        for name, cell in record.items()
        if cell is not None
    ]


def _read_populations(folder: str) -> dict[tuple[int, int], int]:
    return {
        (row["place_id"], row["census_year"]): row["population"] or 0
        for row in read_table(folder, "populations")
    }


def test_format_check(result_of, folder):
    current_file_ids = {file["file_id"] for file in plain_csv.current(folder)}
    expected = [
        {
            "file_id": file["file_id"],
            "organization_id": file["organization_id"],
            "file_name": file["file_name"],
            "repairs": file.repairs,
            "problem": file.problem,
            "header_cells": None if file.problem else len(file.header),
            "records": None if file.problem else len(file.records),
            "is_current": file["file_id"] in current_file_ids,
        }
        for file in plain_csv.downloads(folder)
    ]
    assert_same_rows(result_of(queries.format_check, folder), expected)


def test_source_freshness(result_of, folder):
    expected = []
    for files in grouped(
        plain_csv.downloads(folder), itemgetter("organization_id", "file_name")
    ).values():
        latest = files[-1]
        failures = list(takewhile(lambda file: file.problem, reversed(files)))
        latest_valid = files[-len(failures) - 1] if len(failures) < len(files) else None
        expected.append(
            {
                "organization_id": latest["organization_id"],
                "file_name": latest["file_name"],
                "downloads": len(files),
                "failures_since": len(failures),
                "last_problem": latest.problem,
                "last_fetched_at": latest["fetched_at"],
                "current_file_id": latest_valid and latest_valid["file_id"],
                "days_behind": latest_valid
                and (
                    latest["fetched_at"].date() - latest_valid["fetched_at"].date()
                ).days,
                "status": (
                    "never_loaded"
                    if not latest_valid
                    else "stale" if failures else "fresh"
                ),
            }
        )
    assert_same_rows(result_of(queries.source_freshness, folder), expected)


@pytest.mark.parametrize("range_bytes", [1, 7, RANGE_BYTES])
def test_validation_and_parsing_match_reference_parser_on_random_csv(
    inputs_of, range_bytes
):
    # The inputs are synthetic, and most are deliberately malformed.
    rng = random.Random(7)
    tokens = [
        "a",
        "b",
        "é",
        " ",
        ",",
        ",",
        '"',
        '""',
        '"a,\n"',
        "\n",
        "\n",
        "\r\n",
        "\r",
    ]
    texts = [
        rng.choice(["", "x,y\n", "x\n"])
        + "".join(rng.choices(tokens, k=rng.randrange(9)))
        for _ in range(5000)
    ]
    cells = ["a", "", "é", '"\n\n"', '"é\n""\r\n,b"', '"""\n"""', '"a\n"Can Roca"\n"']
    tables = [
        "".join(
            ",".join(rng.choices(cells, k=width)) + rng.choice(["\n", "\r\n\n"])
            for width in widths
        )
        for widths in (rng.choices([3] * 15 + [4], k=1 + i % 4) for i in range(400))
    ]
    files = [download("costs_2024.csv", text) for text in texts] + [
        download("budget_2024.csv", text) for text in tables
    ]
    files += [
        download("debt_total.csv", "\ufeff" + text.replace("a", "\ufeff"))
        for text in tables
    ]
    inputs = inputs_of(
        source_files=[*files, download("debt_total.csv", b'a\n"b\n\xff"\n"')]
    )
    expected = plain_csv.downloads(inputs.folder)
    repairs = inputs.lookups.quote_repairs
    checks_df = validate_downloads(inputs.table("source_files"), repairs, range_bytes)
    assert to_sorted_tuples(checks_df, "file_id", "problem", "repairs", "records") == [
        (
            file["file_id"],
            file.problem,
            file.repairs,
            None if file.problem else len(file.records),
        )
        for file in expected
    ]
    valid_files = [file for file in expected if not file.problem]
    is_budget = F.col("file_name").startswith("budget")
    records_df = read_open_records(
        inputs.table("source_files"), checks_df.filter(is_well_formed() & ~is_budget)
    )
    assert_same_rows(
        records_df.select(
            "file_id", "record_no", F.explode("cells").alias("column_name", "cell")
        ),
        _cells(
            [file for file in valid_files if file["file_name"] != "budget_2024.csv"],
            file_id=itemgetter("file_id"),
        ),
    )
    records_df = read_records(
        inputs.table("source_files"),
        checks_df.filter(is_well_formed()),
        {"cell": "é"},
        repairs,
    )
    assert to_sorted_tuples(records_df, "file_id", "record_no", "cell") == [
        (file["file_id"], record_no, record.get("é"))
        for file in valid_files
        for record_no, record in enumerate(file.records, 1)
    ]


def test_splitting_large_file_preserves_record_numbers_and_long_cells(inputs_of):
    long_cell = 'a ""quoted"", line\n' * 500_000
    short_cells = [f'"{"x" * 150}\ny"'] * 30_000
    text = "no,text\n" + "".join(
        f"{record_no},{cell}\n"
        for record_no, cell in enumerate([*short_cells, f'"{long_cell}"', "last"], 1)
    )
    downloads_df = inputs_of(source_files=[download("costs_2024.csv", text)]).table(
        "source_files"
    )
    checks_df = validate_downloads(downloads_df)
    rows = to_sorted_tuples(
        read_records(downloads_df, checks_df, {"no": "no", "cell": "text"}),
        "record_no",
        "no",
        "cell",
    )
    assert [row[:2] for row in rows] == [
        (record_no, str(record_no)) for record_no in range(1, 30_003)
    ]
    assert (
        rows[-2][2] == long_cell.replace('""', '"')
        and len(checks_df.first().parts) == 3
    )


def test_strict_format_check_raises_after_writing_results(spark, inputs_of, output):
    inputs = inputs_of(source_files=[download("costs_2024.csv", "a,b\n1\n")])
    with pytest.raises(DataQualityError):
        jobs.check_formats(inputs, output, strict=True)
    assert to_sorted_tuples(jobs.FORMAT_CHECKS.at(spark, output).read(), "problem") == [
        ("cell_count",)
    ]


def test_costs_load(result_of, folder):
    files = plain_csv.current(folder, COSTS_FILE_PATTERN)
    expected = _cells(
        files,
        organization_id=itemgetter("organization_id"),
        file_year=lambda file: file.year,
    )
    assert_same_rows(result_of(queries.costs_load, folder), expected)


def test_debt_load(result_of, folder):
    files = plain_csv.current(folder, r"debt_(total|entity|trend)\.csv")
    expected = _cells(
        files,
        organization_id=itemgetter("organization_id"),
        table_name=lambda file: file["file_name"][:-4],
    )
    assert_same_rows(result_of(queries.debt_load, folder), expected)


def test_costs_load_overwrites_per_organization_and_evolves_schema(
    spark, inputs_of, output
):
    initial_files = [
        download("costs_2019.csv", "a\nold\n"),
        download("costs_2019.csv", "a\nother\n", organization=2),
    ]
    jobs.load_costs(inputs_of(source_files=initial_files), output)
    updated_inputs = inputs_of(
        source_files=[
            download("costs_2020.csv", "a\n1\n"),
            download("costs_2021.csv", "b,a\n2,3\n"),
            download("costs_2022.csv", "a\nnot selected\n"),
            download("costs_2021.csv", 'a\n"', month=2),
        ]
    )
    for _ in range(2):
        costs_df = jobs.load_costs(
            updated_inputs, output, Selection(years=[2020, 2021])
        )
        rows = to_sorted_tuples(costs_df, "organization_id", "file_year", "a", "b")
        assert rows == [
            (1, 2020, "1", None),
            (1, 2021, "3", "2"),
            (2, 2019, "other", None),
        ]
    assert to_sorted_tuples(
        MALFORMED_FILES.at(spark, f"{output}/costs").read(), "file_id", "problem"
    ) == [(4, "quoting")]


def test_debt_load_overwrites_with_empty_file_but_ignores_older_file(inputs_of, output):
    def load_debt_totals(*files):
        return to_sorted_tuples(
            jobs.load_debt(inputs_of(source_files=files), output)["debt_total"],
            "organization_id",
            "import",
        )

    def make_debt_file(text: str, month: int, organization: int) -> dict:
        return download("debt_total.csv", f"import\n{text}\n", month, organization)

    assert load_debt_totals(
        make_debt_file("5", month=5, organization=1),
        make_debt_file("5", month=5, organization=2),
    ) == [(1, "5"), (2, "5")]
    assert load_debt_totals(
        make_debt_file("", month=6, organization=1),
        make_debt_file("4", month=4, organization=2),
    ) == [(2, "5")]


def test_costs_schema_includes_header_columns_from_all_loads(inputs_of, output):
    for organization, column_indices in ((1, range(550)), (2, range(549, 600))):
        text = (
            ",".join(f"c{i}" for i in column_indices)
            + "\n"
            + ",".join(map(str, column_indices))
        )
        costs_df = jobs.load_costs(
            inputs_of(source_files=[download("costs_2024.csv", text, 1, organization)]),
            output,
        )
    assert set(costs_df.columns) == {*jobs.COSTS_KEY, *(f"c{i}" for i in range(600))}
    assert to_sorted_tuples(costs_df, "organization_id", "c0", "c549", "c599") == [
        (1, "0", "549", None),
        (2, None, "549", "599"),
    ]


def test_upload_requests(result_of, folder):
    dataset_names = {
        "debt_total.csv": "Deute total",
        "debt_entity.csv": "Deute entitat",
        "debt_trend.csv": "Evolucio",
    }
    files = sorted(
        plain_csv.current(folder, "|".join([COSTS_FILE_PATTERN, *dataset_names])),
        key=itemgetter("file_name"),
    )
    files_by_dataset = grouped(
        files,
        lambda file: (
            file["organization_id"],
            dataset_names.get(file["file_name"], "Costes"),
        ),
    )
    expected = []
    for (_, name), dataset_files in files_by_dataset.items():
        for request_no, file in enumerate(dataset_files, 1):
            payload = (
                file["raw_bytes"].decode("latin-1").encode()
                if name == "Costes"
                else file["raw_bytes"]
            )
            expected.append(
                {
                    column: file[column]
                    for column in ("organization_id", "file_id", "file_name")
                }
                | {
                    "dataset_name": name,
                    "request_no": request_no,
                    "append": request_no > 1,
                    "records": len(file.records),
                }
                | {
                    "slug": name.lower().replace(" ", "-"),
                    "table_name": name.lower().replace(" ", "_"),
                }
                | {
                    "payload_bytes": len(payload),
                    "payload_sha256": hashlib.sha256(payload).hexdigest(),
                }
            )
    assert_same_rows(result_of(queries.upload_requests, folder), expected)


def test_queue_uploads_is_idempotent(inputs_of, output, stop_before):
    inputs = inputs_of(
        source_files=[download(f"costs_{year}.csv", "Plaça\n") for year in (2024, 2019)]
    )
    jobs.queue_uploads(inputs, output)
    with stop_before(jobs.UPLOAD_OUTBOX):
        jobs.queue_uploads(inputs, output)
    outbox = to_sorted_tuples(
        jobs.queue_uploads(inputs, output), "file_name", "append", "payload"
    )
    assert outbox == [
        ("costs_2019.csv", False, "Plaça\n".encode()),
        ("costs_2024.csv", True, "Plaça\n".encode()),
    ]


def test_column_profile(result_of, folder):
    expected = []
    for file_name, files in grouped(
        plain_csv.current(folder, "(costs|debt).*"), itemgetter("file_name")
    ).items():
        for name in {name for file in files for name in file.header if name}:
            files_with_column = [file for file in files if name in file.header]
            cells = [
                record[name] for file in files_with_column for record in file.records
            ]
            non_null_cells = [cell for cell in cells if cell is not None]
            expected.append(
                {
                    "file_name": file_name,
                    "column_name": name,
                    "all_files": len(files),
                    "files": len(files_with_column),
                    "positions": len(
                        {file.header.index(name) for file in files_with_column}
                    ),
                    "filled_cells": len(non_null_cells),
                    "null_cells": len(cells) - len(non_null_cells),
                    "distinct_values": len(set(non_null_cells)),
                    "max_length": max(map(len, non_null_cells), default=None),
                }
            )
    assert_same_rows(result_of(queries.column_profile, folder), expected)


def test_costs_year_change(result_of, folder):
    records = plain_csv.read_latest_records(
        folder, COSTS_FILE_PATTERN, {"service": "concepte", "sum": "import"}
    )
    groups = grouped(
        records,
        lambda row: (row["organization_id"], row["file_year"], strip(row["service"])),
    )
    costs = {
        key: sum(amount(row["sum"]) for row in rows)
        for key, rows in groups.items()
        if key[2]
    }
    populations = _read_populations(folder)
    expected = []
    for (organization, year, service), cost in costs.items():
        population = populations.get((organization, year), 0)
        previous_cost = costs.get((organization, year - 1, service))
        expected.append(
            {
                "organization_id": organization,
                "file_year": year,
                "service": service,
                "cost": cost,
                "cost_per_inhabitant": (
                    cents(cost / population) if population > 0 else None
                ),
                "previous_cost": previous_cost,
                "change_rate": (
                    float((cost - previous_cost) / previous_cost)
                    if (previous_cost or 0) > 0
                    else None
                ),
            }
        )
    assert_same_rows(result_of(queries.costs_year_change, folder), expected)


def test_debt_burden(result_of, folder):
    revenue_sql = f"""
        SELECT organization_id, file_year, sum(executed) AS revenue FROM ({TYPED_BUDGET_ROWS})
        WHERE kind = 'I' AND chapter IN ('1', '2', '3', '4', '5') GROUP BY ALL
    """
    revenues = {
        (row["organization_id"], row["file_year"]): row["revenue"]
        for row in query_duckdb(revenue_sql, folder)
    }
    records = plain_csv.read_latest_records(
        folder, r"debt_total\.csv", {"year": "any", "sum": "import"}
    )
    records_by_org_year = grouped(
        records,
        lambda row: (
            row["organization_id"],
            int(re.match(r"([+-]?\d+)?", strip(row["year"]))[0] or 0),
        ),
    )
    populations = _read_populations(folder)
    expected = []
    for key, rows in records_by_org_year.items():
        debt = sum(amount(row["sum"]) for row in rows)
        population = populations.get(key, 0)
        revenue = revenues.get(key)
        if 1 <= key[1] <= 9999:
            expected.append(
                {
                    "organization_id": key[0],
                    "fiscal_year": key[1],
                    "debt": debt,
                    "debt_per_inhabitant": (
                        cents(debt / population) if population > 0 else None
                    ),
                    "current_revenue": revenue,
                    "debt_ratio": float(debt / revenue) if (revenue or 0) > 0 else None,
                }
            )
    assert_same_rows(result_of(queries.debt_burden, folder), expected)

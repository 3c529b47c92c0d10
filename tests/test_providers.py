from operator import itemgetter

import pytest

from erari.providers import jobs, queries, spending, sql
from tests.building import invoice_row
from tests.comparing import assert_same_rows, to_sorted_tuples, query_duckdb


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ranking, sql.RANKING),
        (queries.concentration, sql.CONCENTRATION),
        (queries.rolling_spend, sql.ROLLING_SPEND),
        (queries.directory, sql.DIRECTORY),
        (queries.identity_groups, sql.IDENTITY_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_matches_sql(result_of, folder, query, statement):
    assert_same_rows(result_of(query, folder), query_duckdb(statement, folder))


def test_near_matches_have_no_false_positives_and_high_recall(result_of, folder):
    columns = ("name_a", "name_b", "similarity")
    actual = to_sorted_tuples(result_of(queries.name_near_matches, folder), *columns)
    expected = query_duckdb(sql.ALL_NEAR_MATCHES, folder)
    assert set(actual) <= set(to_sorted_tuples(expected, *columns))
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0


def test_distinct_provider_estimates_are_within_tolerance(result_of, folder):
    get_scope_key = itemgetter("scope", "scope_id", "invoice_year", "invoices")
    exact_counts = {
        get_scope_key(row): row["providers"]
        for row in query_duckdb(sql.EXACT_PROVIDER_COUNTS, folder)
    }
    estimates = {
        get_scope_key(row): row["providers_estimate"]
        for row in result_of(queries.count_estimates, folder)
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_provider_counts_merge_across_runs(inputs_of, output):
    for organization, tax_ids in {1: ["A", "B"], 2: ["b ", "C"]}.items():
        rows = [
            invoice_row(organization_id=organization, nif_prov=tax_id)
            for tax_id in tax_ids
        ]
        estimates_df = jobs.update_provider_counts(inputs_of(invoice_rows=rows), output)
    assert to_sorted_tuples(
        estimates_df.filter("scope = 'country'"), "invoices", "providers_estimate"
    ) == [(4, 3)]


def test_concentration_80_percent_threshold_is_inclusive_and_handles_ties(inputs_of):
    totals = {1: ["80", "20"], 2: ["79,99", "20,01"], 3: ["1"] * 10, 4: ["5"]}
    rows = [
        invoice_row(organization_id=organization, nif_prov=f"P{i}", import_fra=total)
        for organization, amounts in totals.items()
        for i, total in enumerate(amounts)
    ]
    result_df = spending.concentration(
        inputs_of(invoice_rows=rows).table("invoice_rows")
    )
    assert to_sorted_tuples(result_df, "organization_id", "providers_for_80") == [
        (1, 1),
        (2, 2),
        (3, 8),
        (4, 1),
    ]

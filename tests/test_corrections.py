"""Compare results with each correction disabled and enabled."""

from dataclasses import replace
from decimal import Decimal

from erari.budgets import jobs
from erari.budgets.lines import budget_lines
from erari.budgets.rows import CUSTOM, EXECUTED, FUNCTIONAL, PLANNED
from erari.corrections import Corrections
from erari.investments.form import Form
from erari.invoices.jobs import refresh_invoices
from tests.building import budget_row, download, invoice_csv, invoice_row
from tests.comparing import to_sorted_tuples


def _run_without_and_with_correction(inputs, correction: str, query):
    return query(inputs), query(
        replace(inputs, corrections=Corrections(**{correction: True}))
    )


def _make_budget_lines_query(phase: str, area: str, *columns: str):
    return lambda inputs: set(
        to_sorted_tuples(
            budget_lines(inputs.table("budget_rows"), inputs, [phase], [area]), *columns
        )
    )


def test_thousands_points_correction_parses_thousands_separators(inputs_of, output):
    inputs = inputs_of(
        budget_rows=[
            budget_row(impassig_v3="1.234,56"),
            budget_row(impassig_v3="0.500"),
        ],
        source_files=[
            download("invoices.csv", invoice_csv(invoice_row(import_fra="1.234,56")))
        ],
    )
    amounts = _run_without_and_with_correction(
        inputs, "thousands_points", _make_budget_lines_query(PLANNED, CUSTOM, "amount")
    )
    assert amounts == ({(Decimal("1.73"),)}, {(Decimal("1235.06"),)})
    corrected_inputs = replace(inputs, corrections=Corrections(thousands_points=True))
    assert to_sorted_tuples(refresh_invoices(corrected_inputs, output), "value") == [
        (1234.56,)
    ]


def test_only_children_correction_keeps_single_child_lines(inputs_of):
    inputs = inputs_of(budget_rows=[budget_row()])
    before, after = _run_without_and_with_correction(
        inputs, "only_children", _make_budget_lines_query(PLANNED, FUNCTIONAL, "code")
    )
    assert after - before == {("165",)}


def test_parents_by_kind_correction_resolves_parent_code_per_kind(inputs_of):
    revenue = {
        "tippartida": "Ingressos",
        "desacum": "Derechos Reconocidos Netos",
        "parclsfun_grp": "Deute públic",
    }
    inputs = inputs_of(
        budget_rows=[
            budget_row(desacum="Obligaciones Reconocidas"),
            budget_row(**revenue),
        ]
    )
    before, after = _run_without_and_with_correction(
        inputs,
        "parents_by_kind",
        _make_budget_lines_query(EXECUTED, CUSTOM, "kind", "parent_code"),
    )
    assert (before - after, after - before) == ({("G", "9")}, {("G", "10")})


def test_revenue_programs_correction_adds_revenue_categories(inputs_of, output):
    def upsert_and_get_codes(inputs):
        return set(to_sorted_tuples(jobs.upsert_categories(inputs, output), "code"))

    before, after = _run_without_and_with_correction(
        inputs_of(budget_rows=[budget_row(programa="I003-G")]),
        "revenue_programs",
        upsert_and_get_codes,
    )
    assert after - before == {("I003",)}


def test_column_vocabularies_correction_changes_vocabulary_id(inputs_of):
    def get_status_vocabulary_id(inputs):
        return next(
            field for field in Form.read(inputs).fields if field.uid == "estats"
        ).column_vocabularies["nom"]

    assert _run_without_and_with_correction(
        inputs_of(), "column_vocabularies", get_status_vocabulary_id
    ) == ("7", "99")

"""End-to-end CLI tests against a directory of synthetic input files, some deliberately malformed."""

import json

import pytest

from erari import cli
from erari.budgets import jobs as budgets
from erari.datasets import jobs as datasets
from erari.investments import jobs as investments
from erari.invoices import jobs as invoices
from erari.plans import jobs as plans
from erari.streaming import jobs as streams
from tests.building import (
    budget_csv,
    budget_row,
    detail_file,
    index_document,
    invoice_csv,
    invoice_row,
    write_table,
)
from tests.comparing import to_sorted_tuples

_STATES_FIELD = {
    "uid": "estats",
    "field_type": "plugin",
    "vocabulary_terms": [
        {
            "id": 11,
            "external_id": "5",
            "name": "Creat",
            "name_translations": {"ca": "Creat"},
        }
    ],
    "options": {
        "configuration": {
            "plugin_type": "table",
            "plugin_configuration": {
                "columns": [{"id": "nom", "type": "vocabulary"}],
                "vocabulary_ids": [7],
            },
        }
    },
}
_PLAN_NODES = [
    {"id": 1, "id_plan": "5", "nivell": "1", "es_fulla": "0", "l_estats": []},
    {
        "id": 2,
        "id_plan": "5",
        "id_parent": "1",
        "nivell": 2,
        "es_fulla": "1",
        "l_estats": [{"codi": "OK"}],
        "NomOUAct": "Vies",
    },
    {"id": 3, "id_plan": "6", "nivell": "2", "es_fulla": "1", "l_estats": ""},
]
_FILES = {
    "places.csv": "place_id,slug,province_id,autonomous_region_id\n1,town,10,20\n",
    "populations.csv": "place_id,census_year,population\n1,2025,1000\n",
    "lookup_entries.csv": (
        "entry_id,list_name,source_text,target_text\n1,category,Enllumenat,10\n2,source_key,estats,estats\n"
    ),
    "form.json": json.dumps({"data": [{"attributes": _STATES_FIELD}]}, indent=1),
    "1/csv/budget_2025.csv": budget_csv(budget_row(programa="1651-Il·luminació")),
    "1/csv/2026-03-01/invoices.csv": invoice_csv(invoice_row(data_fra="5-MARÇ-2026")),
    "2/csv/invoices.csv": invoice_csv(invoice_row()),
    "2/csv/costs_2024.csv": "a,b\nshort\n",
    "1/investments/index/list-new.json": index_document({"id": 7, "codi": "A"})[
        "raw_json"
    ],
    "1/investments/details/7-new.json": detail_file(
        "7-new.json", {"codi": "A", "estats": [{"codi": "5"}]}
    )["raw_json"],
    "1/investments/stored.json": json.dumps(
        {
            "data": [
                {"id": str(i), "attributes": {"external_id": code}}
                for i, code in enumerate("ABC")
            ]
        }
    ),
    "1/investments/keep/by_hand.txt": "X\tB\n",
    "1/plans/agenda 2030.json": json.dumps(_PLAN_NODES),
}


@pytest.fixture
def run(spark, tmp_path, output):
    for name, text in _FILES.items():
        path = tmp_path / "input" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode("latin-1"))
    return lambda *args: cli.main(
        [*args, "--input", str(tmp_path / "input"), "--output", output], spark
    )


def test_budgets(spark, run, output):
    assert run("budgets", "--years", "2025") == 0
    assert to_sorted_tuples(
        budgets.TOTALS.at(spark, output).read(), "file_year", "total"
    ) == [(2025, 100)]
    program_df = budgets.CATEGORIES.at(spark, output).read().filter("code = '1651'")
    assert to_sorted_tuples(program_df.select("custom_name_translations.ca"), "ca") == [
        ("Il·luminació",)
    ]


def test_invoices(spark, run, output):
    with pytest.raises(SystemExit, match="nowhere"):
        run("invoices", "--organizations", "nowhere")
    run("invoices", "--organizations", "town")
    assert to_sorted_tuples(
        invoices.INVOICES.at(spark, output).read(), "province_id", "invoice_date"
    ) == [(10, "2026-03-05")]


def test_investments(spark, run, output):
    run("investments")
    (_, document), retained_project = to_sorted_tuples(
        investments.PROJECTS.at(spark, output).read(), "external_id", "document"
    )
    assert json.loads(document)["data"]["attributes"]["estats"] == [{"nom": 11}]
    assert retained_project == ("B", None)


def test_plans(spark, run, output, tmp_path):
    run("plans", "--source-plan-id", "5")
    projects = to_sorted_tuples(
        plans.PROJECTS.at(spark, output).read(),
        "plan_name",
        "external_id",
        "status_external_id",
        "nomouact",
    )
    assert projects == [("agenda 2030", "2", "OK", "Vies")]
    (tmp_path / "input/1/plans/agenda 2030.json").write_text("[{")
    (tmp_path / "input/1/plans/action.json").write_text(json.dumps(_PLAN_NODES[2:]))
    assert run("plans") == 0
    assert to_sorted_tuples(plans.PROJECTS.at(spark, output).read(), "plan_name") == [
        ("action",),
        ("agenda 2030",),
    ]
    assert to_sorted_tuples(
        plans.UNREADABLE_FILES.at(spark, output).read(), "plan_name"
    ) == [("agenda 2030",)]


def test_strict_check_sets_exit_code(spark, run, output):
    assert run("check-files", "--strict", "--organizations", "1") == 0
    assert run("check-files", "--strict") == 1
    assert ("cell_count",) in to_sorted_tuples(
        datasets.FORMAT_CHECKS.at(spark, output).read(), "problem"
    )


def test_report(spark, run, output):
    run("report", "plans.status_terms")
    assert to_sorted_tuples(spark.read.parquet(output), "slug") == [("OK",)]
    with pytest.raises(SystemExit):
        run("report", "plans.nothing")


def test_stream(spark, run, output, tmp_path):
    write_table(
        tmp_path / "input/invoice_rows.parquet/1.parquet",
        "invoice_rows",
        [invoice_row()] * 2,
    )
    run("stream", "invoice-repeats")
    assert to_sorted_tuples(streams.DUPLICATES.at(spark, output).read(), "copies") == [
        (2,)
    ]


def test_dry_run(run, capsys):
    assert run("deliver", "--dry-run") == 0
    assert capsys.readouterr().out == "7 delivered\n"

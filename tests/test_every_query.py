"""Check that every job and report handles empty tables and has scalable query plans."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, DataFrameWriter

from erari.budgets import queries as budgets
from erari.investments import queries as investments
from erari.invoices import queries as invoices
from erari.providers import queries as providers
from erari.sources.inputs import Inputs, Selection
from tests.building import write_inputs
from tests.comparing import list_queries

PACKAGES = (
    "budgets",
    "invoices",
    "providers",
    "investments",
    "plans",
    "datasets",
    "portal",
    "streaming",
)
QUERIES = {
    f"{package}.{query.__name__}": query
    for package in PACKAGES
    for query in list_queries(importlib.import_module(f"erari.{package}.queries"))
}


def _get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows_and_uses_scalable_plans(
    spark, tmp_path, monkeypatch
):
    empty_input_dir = write_inputs(
        tmp_path, places=[], populations=[], lookup_entries=[], custom_fields=[]
    )
    write_parquet = DataFrameWriter.parquet

    def validate_plan(df: DataFrame) -> DataFrame:
        assert not re.search(
            "CartesianProduct|Broadcast|BatchEvalPython", _get_physical_plan(df)
        )
        return df

    def validate_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        validate_plan(writer._df)
        write_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", validate_and_write)
    # Disable automatic broadcast joins, so any broadcast left in a plan has bypassed the size check.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with ThreadPoolExecutor(max_workers=6) as pool:
            counts = pool.map(
                lambda query: validate_plan(query(spark, empty_input_dir)).count(),
                QUERIES.values(),
            )
            assert dict(zip(QUERIES, counts)) == dict.fromkeys(QUERIES, 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_rollup_scans_and_shuffles_once(spark, odd):
    plan = _get_physical_plan(budgets.code_rollup(spark, odd))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("SortAggregate"),
    ) == (1, 1, 0)


def test_report_prunes_columns_and_parses_each_date_once(spark, odd):
    plan = _get_physical_plan(invoices.value_quantiles(spark, odd))
    assert not re.search("data_pagament|nom_prov|concepte_fra", plan)
    assert sum("split(data_fra" in node for node in plan.split("+- ")) == 1


def test_attachments_are_dropped_before_any_shuffle(spark, odd):
    plan_nodes = _get_physical_plan(investments.zone_totals(spark, odd)).split("+- ")
    last_shuffle_index = max(
        i for i, node in enumerate(plan_nodes) if "Exchange hashpartitioning" in node
    )
    assert any(
        "detallobrainv" in node and "map_filter" in node
        for node in plan_nodes[last_shuffle_index:]
    )


def test_ranking_applies_top_n_limit_before_shuffle(spark, odd):
    assert re.search(
        "WindowGroupLimit.*Partial", _get_physical_plan(providers.ranking(spark, odd))
    )


def test_selection_filters_are_pushed_down_to_scan(spark, odd):
    filtered_df = Selection(organizations=[1, 2], years=[2025]).of(
        Inputs(spark, odd).table("budget_rows")
    )
    assert re.search(
        r"PushedFilters: .*In\(organization_id.*EqualTo\(file_year",
        _get_physical_plan(filtered_df),
    )

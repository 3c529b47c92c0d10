"""Tests for executed physical plans under data skew (half the rows on one key) and with large attachments."""

import base64
import random
import re
from collections.abc import Callable
from dataclasses import replace

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erari.budgets import queries as budgets
from erari.investments import content, sync
from erari.investments import jobs as investments
from erari.invoices import jobs as invoices
from erari.invoices.audits import find_amount_outliers
from erari.invoices.sql import RUN_COUNTERS
from erari.operators.components import find_connected_components
from erari.operators.similarity import find_similar_pairs
from erari.plans.projects import Plans
from erari.providers.identity import find_identity_groups
from erari.sources.inputs import Inputs
from erari.sources.schemas import SCHEMAS
from tests.building import detail_file, index_document, invoice_row, plan_node
from tests.comparing import assert_same_rows, to_sorted_tuples, query_duckdb

ROW_COUNT = 6000
_LARGE_DATA_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture
def plans_of(monkeypatch) -> Callable[[Callable[[], DataFrame]], list]:
    """Provide a function that runs a job and returns the final physical plans of its Parquet writes and its result."""
    write_parquet, plans = DataFrameWriter.parquet, []

    def capture_plan(df: DataFrame) -> None:
        plan = df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        plans.append(
            plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )

    def capture_plan_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        capture_plan(writer._df)
        write_parquet(writer, path, **options)

    def collect_final_plans(job: Callable[[], DataFrame]) -> list:
        plans.clear()
        capture_plan(job())
        return list(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return collect_final_plans


@pytest.fixture
def numbers(spark) -> DataFrame:
    """Return an ``id`` range in a session with auto-broadcast joins and forced skew join optimization disabled."""
    session = spark.newSession()
    for name, value in _LARGE_DATA_SPARK_CONF.items():
        session.conf.set(name, value)
    return session.range(ROW_COUNT, numPartitions=8)


def _generate_table(
    numbers: DataFrame, name: str, row: dict, **expressions: str
) -> DataFrame:
    overrides = {
        column: F.expr(expr) for column, expr in {"row_id": "id", **expressions}.items()
    }
    schema = StructType.fromDDL(SCHEMAS[name])
    return numbers.select(
        *(
            F.lit((row | overrides).get(f.name)).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )


def _run_plan_projects(numbers: DataFrame) -> DataFrame:
    nodes_df = _generate_table(
        numbers,
        "plan_nodes",
        plan_node("n", None, "4"),
        organization_id="id % 2 * id",
        nom="md5(id || '')",
    )
    return Plans.of(nodes_df).projects()


def _run_value_outliers(numbers: DataFrame) -> DataFrame:
    expressions = {"nif_prov": "id % 2 * id % 200", "import_fra": "id + 1"}
    return find_amount_outliers(
        _generate_table(numbers, "invoice_rows", invoice_row(), **expressions)
    )


def _run_identity_groups(numbers: DataFrame) -> DataFrame:
    expressions = {"nif_prov": "md5(id || '')", "nom_prov": "id % 2 * id"}
    return find_identity_groups(
        _generate_table(numbers, "invoice_rows", invoice_row(), **expressions)
    )


def _run_star_graph_components(numbers: DataFrame) -> DataFrame:
    return find_connected_components(
        numbers.selectExpr("id", f"if(id % 2 = 0, {ROW_COUNT}, -id) AS other"),
        "id",
        "other",
    )


def _run_similar_pairs(numbers: DataFrame) -> DataFrame:
    return find_similar_pairs(
        numbers.selectExpr(
            "'aaa' || char(id % 200 + 40) || char(id div 200 + 40) AS text"
        ),
        0.99,
    )


def _run_upsert_actions(numbers: DataFrame) -> DataFrame:
    key_expr = "nullif(id % 2 * id, 0) || '' AS external_id"
    projects_df = numbers.selectExpr(
        "1L AS organization_id",
        key_expr,
        "id AS listed_at",
        "sha2(id || '', 512) AS document",
    )
    return sync.classify_upsert_actions(
        projects_df, projects_df.withColumnRenamed("listed_at", "stored_id")
    )


@pytest.mark.parametrize(
    ("job", "while_staging", "at_the_end"),
    [
        (_run_plan_projects, [], ["organization_id"]),
        (_run_value_outliers, [], ["provider"]),
        (_run_identity_groups, ["name", "low"], ["group_id"]),
        (_run_star_graph_components, ["high"], []),
        (_run_similar_pairs, ["gram"], []),
        (_run_upsert_actions, [], ["external_id"]),
    ],
)
def test_hot_key_joins_use_skew_join_optimization(
    numbers, plans_of, job, while_staging, at_the_end
):
    *staging_plans, result_plan = (
        plan.toString() for plan in plans_of(lambda: job(numbers))
    )
    skew_join_pattern = re.compile(r"Join\(skew=true\) \[(\w+)#")
    assert set(while_staging) <= set(skew_join_pattern.findall("".join(staging_plans)))
    last_join = next((line for line in result_plan.splitlines() if "Join" in line), "")
    assert set(at_the_end) <= set(skew_join_pattern.findall(last_join))


def _sum_shuffle_bytes(plan) -> int:
    if plan.nodeName().endswith("QueryStage"):
        return _sum_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        _sum_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_attachments_are_not_shuffled_and_superseded_downloads_are_pruned(
    numbers, inputs_of, output, plans_of
):
    photo = {
        "filename": "a.png",
        "content": base64.b64encode(random.Random(0).randbytes(3000)).decode() * 250,
    }
    details = [
        detail_file("1-new.json", {"codi": "A", "imagenes": [photo]}, month)
        for month in (1, 3, 2)
    ]
    inputs = inputs_of(
        investment_index=[index_document({"id": 1, "codi": "A"})],
        investment_details=details,
    )
    inputs = replace(inputs, spark=numbers.sparkSession)
    assert (
        0
        < sum(
            map(
                _sum_shuffle_bytes,
                plans_of(lambda: investments.transform_projects(inputs, output)),
            )
        )
        < 100_000
    )
    latest_df = content.prune_superseded_downloads(inputs.table("investment_details"))
    assert to_sorted_tuples(latest_df, "fetched_at") == [(details[1]["fetched_at"],)]


def test_planned_lines_scans_budget_rows_twice(spark, odd, plans_of):
    plans = plans_of(lambda: budgets.planned_lines(spark, odd))
    assert (
        sum(
            len(re.findall(r"FileScan parquet \[[^]]*tippartida", plan.toString()))
            for plan in plans
        )
        == 2
    )


def test_invoice_load_writes_four_tables_from_one_scan(spark, odd, output, plans_of):
    plans = plans_of(lambda: invoices.load_invoices(Inputs(spark, odd), output))
    scans = [
        scan
        for plan in plans
        for scan in re.findall(r"FileScan parquet \[([^]]*)", plan.toString())
    ]
    assert sum("data_fra" in scan for scan in scans) == 1
    assert all(
        "_note" in scan or "province_id" in scan
        for scan in scans
        if "data_fra" not in scan
    )
    counters = query_duckdb(RUN_COUNTERS, odd)
    assert_same_rows(invoices.COUNTERS.at(spark, output).read(), counters)
    assert invoices.QUARANTINED_ROWS.at(spark, output).read().count() == sum(
        row["quarantined"] for row in counters
    )

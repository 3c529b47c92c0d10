import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from erari.llm import exact_dedup, queries, sql
from erari.llm.exact_dedup import (
    build_directory,
    find_exact_duplicates,
    drop_exact_duplicates,
)
from tests.comparing import assert_same_rows, grouped, to_sorted_tuples, records
from tests.llm.corpora import create_documents_df, edge_case_rows, prose

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def reference_exact_dedup(rows: list[tuple]) -> list[tuple]:
    result = []
    for text, group in grouped(rows, lambda row: row[1] or "").items():
        ids = sorted(
            (row[0] for row in group),
            key=lambda id_: (id_ is not None, id_),
            reverse=True,
        )
        digest = hashlib.sha256(text.encode()).hexdigest()
        result += [
            dict(zip(COLUMNS, (id_, ids[0], len(ids), i == 0, digest)))
            for i, id_ in enumerate(ids)
        ]
    return to_sorted_tuples(result, *COLUMNS)


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(sql.EXACT_DUPLICATES).to_arrow_table().to_pylist()
    assert_same_rows(queries.exact_duplicates(spark, sample), expected)


@pytest.mark.parametrize("key", [None, "0L", "cast(length(text) % 3 as bigint) << 61"])
def test_groups_edge_cases_and_skewed_data_by_exact_text_despite_hash_collisions(
    spark, key
):
    rows = [row[:2] for row in edge_case_rows()] + [
        (100 + i, prose(i % 70 if i % 3 else -1, 30)) for i in range(300)
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), key=key and F.expr(key)
    )
    assert to_sorted_tuples(result_df, *COLUMNS) == reference_exact_dedup(rows)


def test_directory_doubling_splits_only_overfull_buckets_and_adds_pages_for_duplicates(
    spark,
):
    skewed_rows = [((i % 256) << 51, "x" * 100) for i in range(256)]
    uniform_rows = [(i << 56, "x" * 100) for i in range(-128, 128)]
    entries_df = spark.createDataFrame(
        [*skewed_rows, *uniform_rows, *[(-1, "x" * 100)] * 256],
        "key bigint, text string",
    )
    directory = build_directory(entries_df, task_bytes=1 << 20)
    slots = {row["slot"]: row for row in records(directory.slots)}
    assert sorted(slots) == list(range(2**directory.depth))
    assert Counter(row["local_depth"] for row in slots.values()) == {5: 248, 8: 8}
    assert slots[255]["local_depth"] == 5 and slots[255]["pages"] > 10
    assert slots[100]["pages"] == 1


@pytest.mark.parametrize("doc_id", [7, None])
def test_distributes_duplicates_with_same_id_across_tasks_and_keeps_one(spark, doc_id):
    columns = F.lit(doc_id).cast("bigint").alias("doc_id"), F.lit("same").alias("text")
    duplicates_df = spark.range(800, numPartitions=8).select(*columns)
    entries_df = duplicates_df.withColumn("key", F.xxhash64("text"))
    partitioned_df = exact_dedup._partition_by_bucket(
        entries_df, build_directory(entries_df, task_bytes=1 << 20)
    )
    assert max(Counter(to_sorted_tuples(partitioned_df, "owner")).values()) <= 200
    row_counts = Counter(
        to_sorted_tuples(
            find_exact_duplicates(duplicates_df), "keep_id", "group_size", "kept"
        )
    )
    assert row_counts == {(doc_id, 800, True): 1, (doc_id, 800, False): 799}
    assert to_sorted_tuples(drop_exact_duplicates(duplicates_df), "doc_id", "text") == [
        (doc_id, "same")
    ]


def test_deduplication_preserves_columns_and_keeps_one_row_per_text(spark):
    documents_df = create_documents_df(spark, edge_case_rows())
    deduped_df = drop_exact_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert to_sorted_tuples(deduped_df, "doc_id") == [
        row[:1] for row in reference_exact_dedup(edge_case_rows()) if row[3]
    ]


def test_deduplication_preserves_row_values_and_shuffles_by_bucket_once(spark):
    rows = [
        (i, prose(i if i % 3 else 0, 30), "en", f"source {i}") for i in range(300)
    ] + [(300, None, None, "a")]
    deduped_df = drop_exact_duplicates(
        create_documents_df(spark, [*rows, (299, rows[299][1], "en", "z"), (0, "")])
    )
    assert sorted(tuple(row[:4]) for row in deduped_df.collect()) == [
        row for row in rows if row[0] % 3 or row[0] >= 297
    ]
    final_plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("- Exchange shufflepartitionidpassthrough") == 1


def test_plan_has_no_python_udfs(spark):
    plan = (
        find_exact_duplicates(create_documents_df(spark, []))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Python" not in plan and "Arrow" not in plan

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from erari.llm import queries, recipe
from erari.llm.mixing import weight_by_name, plan_mix
from tests.comparing import grouped, to_sorted_tuples, records
from tests.llm.corpora import create_documents_df, edge_case_rows, stored_rows


def reference_targets(sizes: Counter) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, Fraction(3, 2) * sizes.total()
    while weights:
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def assert_meets_targets(decisions: list[dict], rows: list[tuple]) -> None:
    expected = [
        {"doc_id": id_, "size": len((text or "").encode().split()), "source": source}
        for id_, text, _, source in rows
    ]
    assert to_sorted_tuples(decisions, "doc_id", "size", "source") == to_sorted_tuples(
        expected, "doc_id", "size", "source"
    )
    rows_by_source = grouped(decisions, lambda row: row["source"])
    sizes = Counter(
        {
            source: sum(row["size"] for row in source_rows)
            for source, source_rows in rows_by_source.items()
        }
    )
    for source, target in reference_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row["source_size"], row["target"])
            == (sizes[source], pytest.approx(float(target)))
            for row in source_rows
        )
        assert all(
            row["taken"] in (0, row["size"], 2 * row["size"]) for row in source_rows
        )
        max_doc_size = max(
            sum(row["size"] for row in doc_rows)
            for doc_rows in grouped(source_rows, lambda row: row["doc_id"]).values()
        )
        assert (
            abs(sum(row["taken"] for row in source_rows) - target) <= max_doc_size / 2
        )


def test_query_meets_source_targets(spark, sample):
    rows = stored_rows(sample, "documents", "doc_id", "text", "lang", "source")
    assert_meets_targets(records(queries.source_mix(spark, sample)), rows)


def test_edge_cases_and_skewed_source_meet_targets_regardless_of_partitioning(spark):
    rows = [*edge_case_rows(), (20, None, "en", "silent")]
    rows += [(100 + i, "w " * (i % 4), "en", "hot") for i in range(30_000)]
    documents_df = create_documents_df(spark, rows)
    mix = recipe.plan_training_mix(documents_df)
    decisions = records(mix.decisions())
    assert_meets_targets(decisions, rows)
    repartitioned_mix_df = recipe.plan_training_mix(documents_df.repartition(3)).rows()
    assert repartitioned_mix_df.columns == documents_df.columns
    assert to_sorted_tuples(repartitioned_mix_df, "doc_id") == to_sorted_tuples(
        [row for row in decisions for _ in range(row["copies"])], "doc_id"
    )


def test_larger_budget_selects_superset_of_smaller_budget(spark):
    documents_df = create_documents_df(
        spark, [(i, "w " * 5, "en", ("a", None, "unnamed")[i % 3]) for i in range(900)]
    )
    weight_fn = weight_by_name({"a": 2, None: 1})
    small_mix, large_mix = (
        set(
            to_sorted_tuples(
                plan_mix(documents_df, weight_fn, volume).rows(), "source", "doc_id"
            )
        )
        for volume in (0.1, 0.3)
    )
    assert small_mix < large_mix
    assert Counter(source for source, _ in large_mix) == {"a": 180, None: 90}


def test_selects_documents_in_hash_order(spark):
    documents_df = create_documents_df(
        spark, [(i, "w " * (1 + i % 9), "en", "ab"[i % 2]) for i in range(20_000)]
    )
    mix = plan_mix(documents_df, weight_by_name({"a": 2, "b": 1}), volume=0.37)
    expected = []
    targets = dict(
        to_sorted_tuples(mix.sources.select("key.source", "target"), "source", "target")
    )
    for source, source_rows in grouped(
        records(mix.sizes), lambda row: row["key"]["source"]
    ).items():
        remaining_budget = targets[source]
        for row in sorted(source_rows, key=lambda row: row["hash"]):
            expected += [(row["doc_id"],)] * (2 * remaining_budget >= row["size"])
            remaining_budget -= row["size"]
    assert to_sorted_tuples(mix.rows(), "doc_id") == sorted(expected)

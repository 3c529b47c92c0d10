import random
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from erari.llm import jaccard, queries, shards, sql
from erari.llm.jaccard import JaccardJoinConfig, cluster_near_duplicates
from tests.comparing import assert_same_rows, to_sorted_tuples, records
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "component_size")


def reference_components(rows: list[tuple], config: JaccardJoinConfig) -> list[dict]:
    shingles = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - config.ngram + 1, 1) if words else 0)
        shingles.append(
            {tuple(words[start : start + config.ngram]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= Fraction(str(config.threshold)) * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in members if rows[i][0] is not None), default=None)
        for members in components
    ]
    return [
        dict(
            zip(
                COLUMNS,
                (rows[i][0], len(shingles[i]), component_ids[i], len(components[i])),
            )
        )
        for i in range(len(rows))
    ]


def test_query_matches_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(sql.NEAR_DUPLICATES).to_arrow_table().to_pylist()
    assert_same_rows(queries.near_duplicates(spark, sample), expected)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(),
        JaccardJoinConfig(4, 0.85, block_rows=5),
        JaccardJoinConfig(1, 0.6, block_rows=3),
    ],
)
def test_components_match_brute_force_for_edge_cases_dense_clusters_and_chains(
    spark, join
):
    rng = random.Random(0)
    chain_words = prose(70, 400).split()
    rows = [row[:2] for row in edge_case_rows()]
    rows += [
        (100 + i, apply_random_edits(prose(60, 100), i % 5, i)) for i in range(120)
    ]
    rows += [(400 - i, " ".join(chain_words[7 * i : 7 * i + 100])) for i in range(40)]
    rows += [
        (500 + i, " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(1, 9))))
        for i in range(250)
    ]
    result = records(cluster_near_duplicates(create_documents_df(spark, rows), join))
    expected = reference_components(rows, join)
    assert to_sorted_tuples(result, *COLUMNS) == to_sorted_tuples(expected, *COLUMNS)
    representatives = [row for row in result if row["kept"]]
    assert all(row["doc_id"] == row["component_id"] for row in representatives)
    assert sum(row["component_size"] for row in representatives) == len(rows)


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    first = prose(1, 23).split()
    second = prose(2, 22).split()
    word_lists = [
        first,
        first[:20],
        second,
        second[:19],
        ["Ab", "c"],
        ["aB\tC"],
        ["É"],
        ["é"],
    ]
    documents_df = create_documents_df(spark, enumerate(map(" ".join, word_lists)))
    result_df = cluster_near_duplicates(documents_df, JaccardJoinConfig(4, 0.85))
    assert [
        row[1] for row in to_sorted_tuples(result_df, "doc_id", "component_id")
    ] == [0, 0, 2, 3, 4, 4, 6, 7]


def test_overlap_counts_include_sparse_and_dense_columns(monkeypatch):
    monkeypatch.setattr(jaccard, "_PAIRS_PER_STEP", 5000)
    rng = random.Random(0)
    sets = [
        {0} | {column for column in range(1, 300) if rng.random() < 9 / column}
        for _ in range(150)
    ]
    left, right = np.arange(100), np.arange(60, 150)
    overlaps = jaccard._count_overlaps(
        pa.array(map(list, sets), pa.list_(pa.int64())), left, right
    )
    assert overlaps.tolist() == [[len(sets[i] & sets[j]) for j in right] for i in left]


def test_clusters_equal_length_template_variants_across_blocks_and_relays(
    spark, monkeypatch
):
    monkeypatch.setattr(shards, "_MOST_SHARDS_WITHOUT_RELAYS", 1)
    rng = random.Random(0)
    config = JaccardJoinConfig(4, 0.85, block_rows=16)
    variants = (
        [f"w{i}-{rng.randrange(3) * (i % 10 == 5)}" for i in range(70)]
        for _ in range(200)
    )
    rows = list(enumerate(map(" ".join, variants)))
    expected = reference_components(rows, config)
    assert 20 < len({row["component_id"] for row in expected}) < 150
    assert to_sorted_tuples(
        cluster_near_duplicates(create_documents_df(spark, rows), config), *COLUMNS
    ) == to_sorted_tuples(expected, *COLUMNS)

import random
from decimal import Decimal
from itertools import combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from erari.operators.components import find_connected_components
from erari.operators.merge import with_missing_ids
from erari.operators.ordered import compute_distribution, compute_medians, with_previous
from erari.operators.similarity import find_similar_pairs
from erari.operators.trees import compute_descendant_sums, add_root_paths
from tests.comparing import grouped, to_sorted_tuples


def test_previous_rows_are_found_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([1, 1, 1, 2, 9]), row_id)
        for row_id in rng.sample(range(-300, 300), 400)
    ]
    df = spark.createDataFrame(rows, "key string, day int, id bigint")
    lagged_df = with_previous(
        df, ["key"], ["day", "id"], ["id"], blocks=[F.col("day"), F.shiftright("id", 3)]
    )
    expected = [
        (row[2], group[i - 1][2] if i else None)
        for group in grouped(sorted(rows), lambda row: row[0]).values()
        for i, row in enumerate(group)
    ]
    assert to_sorted_tuples(
        lagged_df.withColumn("before", F.col("previous.id")), "id", "before"
    ) == sorted(expected)


def test_distribution_and_medians(spark):
    rng = random.Random(2)
    values = [
        Decimal(
            rng.choice(
                [0, -5, 7, rng.randrange(-(10**9), 10**9), rng.randrange(990, 1010)]
            )
        )
        / 100
        for _ in range(600)
    ]
    rows = [(min(rng.randrange(40), rng.randrange(40)), value) for value in values]
    groups = {
        key: [value for _, value in group]
        for key, group in grouped(rows, lambda row: row[0]).items()
    }
    distribution_df = compute_distribution(
        spark.createDataFrame(rows, "key int, value decimal(18,2)"), ["key"], "value"
    )
    expected = [
        (
            key,
            value,
            groups[key].count(value),
            len(below := [v for v in groups[key] if v < value]),
            sum(below),
        )
        for key, value in sorted(set(rows))
    ]
    assert (
        to_sorted_tuples(
            distribution_df, "key", "value", "ties", "rows_below", "sum_below"
        )
        == expected
    )
    assert dict(
        to_sorted_tuples(
            compute_medians(distribution_df, ["key"], "value"), "key", "median"
        )
    ) == {k: median(v) for k, v in groups.items()}


@pytest.fixture(scope="module")
def parents() -> dict[tuple[int, str], str | None]:
    """Map each (tree, node) to its parent ID.

    Trees 0 to 5 have random parents, 6 is a long chain, 7 is a long chain leading into a long cycle,
    and 8 has a self-loop and a two-node cycle.
    """
    rng = random.Random(3)
    edges = {
        (tree, node): rng.choice([None, *range(22)])
        for tree in range(6)
        for node in range(20)
    }
    edges |= {(6, node): node - 1 if node else None for node in range(70)}
    edges |= {(7, node): node - 1 if node else 36 for node in range(90)}
    edges |= {(8, 0): 0, (8, 1): 2, (8, 2): 1, (8, 3): 0}
    return {
        (tree, str(node)): None if parent is None else str(parent)
        for (tree, node), parent in edges.items()
    }


def _walk_to_root(parents: dict, tree: int, node: str) -> tuple[list[str], str]:
    path = [node]
    while (node := parents[tree, node]) is not None:
        if node in path or (tree, node) not in parents:
            return path, "cyclic" if node in path else "orphaned"
        path.append(node)
    return path, "rooted"


def _create_nodes_df(spark, parents: dict):
    rows = [
        (tree, node, parent, int(node) + 1) for (tree, node), parent in parents.items()
    ]
    return spark.createDataFrame(
        rows, "tree int, id string, parent string, weight bigint"
    )


def test_root_paths(spark, parents):
    traversals = {key: _walk_to_root(parents, *key) for key in parents}
    expected = [
        (*key, status, path[::-1] if status == "rooted" else None)
        for key, (path, status) in sorted(traversals.items())
    ]
    assert (
        to_sorted_tuples(
            add_root_paths(_create_nodes_df(spark, parents), ["tree"]),
            "tree",
            "id",
            "status",
            "path",
        )
        == expected
    )


@pytest.mark.parametrize("only_a_cycle", [False, True])
def test_descendant_sums_count_each_node_once(spark, parents, only_a_cycle):
    if only_a_cycle:
        parents = {(0, str(i)): str((i + 1) % 11) for i in range(11)}
    expected = dict.fromkeys(parents, 0)
    for tree, node in parents:
        for ancestor in _walk_to_root(parents, tree, node)[0][1:]:
            expected[tree, ancestor] += int(node) + 1
    sums = to_sorted_tuples(
        compute_descendant_sums(_create_nodes_df(spark, parents), ["tree"], ["weight"]),
        "tree",
        "id",
        "weight",
    )
    assert [row for row in sums if row[2]] == sorted(
        (*key, total) for key, total in expected.items() if total
    )


def test_connected_components_of_long_chains_and_star_graph(spark):
    shuffled = random.Random(4).sample(range(1000, 1200), 200)
    edges = (
        [(node, node + 1) for node in range(100)]
        + list(zip(shuffled, shuffled[1:]))
        + [(5999, node) for node in range(5000, 5050)]
    )
    components_df = find_connected_components(
        spark.createDataFrame([*edges, (9000, 9000), (1, 0)], "a int, b int"), "a", "b"
    )
    members = {node for edge in edges for node in edge} - {0, 1000, 5000}
    assert to_sorted_tuples(components_df, "member", "smallest") == [
        (node, node // 1000 * 1000) for node in sorted(members)
    ]


def test_similar_pairs_approximate_brute_force_with_and_without_bucket_splitting(spark):
    rng = random.Random(5)
    names = [
        "".join(rng.choices("ABCDEÇ😀 ", k=rng.randrange(2, 20))) for _ in range(150)
    ]
    names += [f"CONSTRUCCIONS I OBRES {name[:6]}" for name in names[:80]] + [
        name + "S" for name in names[:60]
    ]
    trigrams = {
        name: {name[i : i + 3] for i in range(len(name) - 2)}
        for name in sorted(set(names))
        if len(name) > 2
    }
    jaccard_scores = {
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(trigrams, 2)
    }
    expected = {pair for pair in jaccard_scores if pair[2] >= 0.7}
    texts_df = spark.createDataFrame([(name,) for name in set(names)], "text string")
    unsplit_pairs, split_pairs = (
        to_sorted_tuples(
            find_similar_pairs(texts_df, 0.7, crowd_size=size),
            "text_a",
            "text_b",
            "similarity",
        )
        for size in (1000, 3)
    )
    assert unsplit_pairs == split_pairs
    assert set(unsplit_pairs) <= expected
    assert len(unsplit_pairs) == len(set(unsplit_pairs)) >= 0.99 * len(expected) > 50


def test_generated_ids_are_unique_deterministic_and_above_existing_ids(spark):
    input_df = spark.range(10_000).select(
        F.col("id").alias("key"), F.when(F.col("id") < 3, F.col("id")).alias("id")
    )
    existing_ids = spark.range(50_000)
    first_run, second_run = (
        to_sorted_tuples(with_missing_ids(df, ["key"], "id", existing_ids), "key", "id")
        for df in (input_df, input_df.repartition(3))
    )
    assert first_run == second_run
    assert first_run[:3] == [(0, 0), (1, 1), (2, 2)]
    assert len({new_id for _, new_id in first_run[3:] if new_id >= 50_000}) == 9_997

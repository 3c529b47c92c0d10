"""Tree traversals that handle deep hierarchies, dangling parent pointers and cycles.

Both operators use pointer doubling, so a depth of ``d`` takes about ``log2(d)`` iterations.
Each iteration holds one row per node, and no tree has to fit in a single task.
Input nodes have ``keys`` (identifying the tree), a unique, non-null ``id`` and a ``parent``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.workspace import materialize, materialize_with_metrics

ROOTED = "rooted"
ORPHANED = "orphaned"
CYCLIC = "cyclic"


def add_root_paths(nodes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``parent`` with ``status`` and, for rooted nodes, ``path`` (the ids from root to node).

    A node is rooted if its ancestor chain ends at a null parent, orphaned if the chain references
    a missing node, and cyclic if it never terminates.
    """
    is_unresolved = F.col("status").isNull()
    column_updates = {
        "parent": F.col("above.parent"),
        "path": F.concat("above.path", "path"),
        "status": (
            F.when(F.col("above").isNull(), ORPHANED)
            .when(F.arrays_overlap("above.path", "path"), CYCLIC)
            .otherwise(F.col("above.status"))
        ),
    }
    paths = materialize(
        nodes.withColumns(
            {"path": F.array("id"), "status": F.when(F.col("parent").isNull(), ROOTED)}
        )
    )
    resolved_dfs = []
    while True:
        ancestors = union_all([paths, *resolved_dfs]).select(
            *keys,
            F.col("id").alias("parent"),
            F.struct("parent", "path", "status").alias("above"),
        )
        resolved_dfs.append(paths.filter(~is_unresolved))
        extended_paths = (
            paths.filter(is_unresolved)
            .join(ancestors, [*keys, "parent"], "left")
            .withColumns(column_updates)
            .drop("above")
        )
        paths, metrics = materialize_with_metrics(
            extended_paths, open=F.count_if(is_unresolved), ended=F.count("status")
        )
        # Each iteration resolves a finite chain's topmost unresolved path, so no progress means only cycles remain.
        if not metrics["open"] or not metrics["ended"]:
            break
    return (
        union_all([paths, *resolved_dfs])
        .withColumns(
            {
                "status": F.coalesce("status", F.lit(CYCLIC)),
                "path": F.when(F.col("status") == ROOTED, F.col("path")),
            }
        )
        .drop("parent")
    )


def compute_descendant_sums(
    nodes: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum the non-null ``measures`` over each node's descendants, excluding the node itself.

    After iteration ``k``, a node holds the sums of descendants less than ``2**k`` levels below it and
    points ``2**k`` levels up. Sums are pre-aggregated before the shuffle, so a node with millions of
    children costs no more than any other. Each node on a cycle is counted once.
    """
    state = materialize(
        nodes.select(
            *keys,
            "id",
            "parent",
            F.col("parent").alias("target"),
            F.col("id").alias("lowest"),
            F.lit(True).alias("reached"),
            *measures,
            *(
                (F.lit(0).cast(nodes.schema[name].dataType)).alias(f"{name}_below")
                for name in measures
            ),
        )
    )
    while True:
        state, metrics = materialize_with_metrics(
            _propagate_sums(state, keys, measures),
            reached=F.count_if("reached"),
            changed=F.count_if("changed"),
        )
        if not metrics["reached"] or not metrics["changed"]:
            break
    acyclic_sums = state.filter(~F.col("reached")).select(
        *keys, "id", *(F.col(f"{name}_below").alias(name) for name in measures)
    )
    return (
        acyclic_sums.unionByName(_compute_cycle_sums(state, keys, measures))
        if metrics["reached"]
        else acyclic_sums
    )


def _propagate_sums(
    state: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Run one iteration. ``reached`` flags nodes still pointed to; ``lowest`` is the minimum id at or below a node.

    Once both converge, the reached nodes are those on cycles and ``lowest`` identifies their cycle.
    """
    incoming_sums = (
        state.filter(F.col("target").isNotNull())
        .groupBy(*keys, F.col("target").alias("id"))
        .agg(
            F.min("lowest").alias("lowest_arriving"),
            *(
                F.sum(F.col(name) + F.col(f"{name}_below")).alias(f"{name}_arriving")
                for name in measures
            ),
        )
    )
    next_targets = state.select(
        *keys, F.col("id").alias("via"), F.col("target").alias("onward")
    ).dropna(subset=["onward"])
    is_reached = F.col("lowest_arriving").isNotNull()
    min_id = F.least("lowest", "lowest_arriving")
    return (
        state.join(incoming_sums, [*keys, "id"], "left")
        # Nodes with no target join on their own id to avoid skew from null join keys.
        .withColumn("via", F.coalesce("target", "id"))
        .join(next_targets, [*keys, "via"], "left")
        .select(
            *keys,
            "id",
            "parent",
            F.col("onward").alias("target"),
            min_id.alias("lowest"),
            is_reached.alias("reached"),
            ((is_reached != F.col("reached")) | (min_id != F.col("lowest"))).alias(
                "changed"
            ),
            *measures,
            *(
                (F.col(f"{name}_below") + zero_if_null(f"{name}_arriving")).alias(
                    f"{name}_below"
                )
                for name in measures
            ),
        )
    )


def _compute_cycle_sums(
    state: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """For each node on a cycle, sum over the cycle and all attached subtrees, excluding the node itself."""
    cycle_nodes = state.filter("reached").select(*keys, "id", "lowest", *measures)
    subtree_sums = (
        state.filter(~F.col("reached"))
        .select(
            *keys,
            F.col("parent").alias("id"),
            *((F.col(name) + F.col(f"{name}_below")).alias(name) for name in measures),
        )
        .join(cycle_nodes.drop(*measures), [*keys, "id"])
    )
    cycle_totals = (
        cycle_nodes.unionByName(subtree_sums)
        .groupBy(*keys, "lowest")
        .agg(*(F.sum(name).alias(f"{name}_cycle") for name in measures))
    )
    return cycle_nodes.join(
        prepare_for_skew_join(cycle_totals), [*keys, "lowest"]
    ).select(
        *keys,
        "id",
        *((F.col(f"{name}_cycle") - F.col(name)).alias(name) for name in measures),
    )

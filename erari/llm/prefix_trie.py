"""A prefix trie over conversation turns, for finding shared prefixes and the savings from prefix caching.

A *node* is a sequence of turns that is a prefix of at least one conversation. It is identified by a
rolling 128-bit hash, so texts are read once and never shuffled.

Subtree sums are rolled up in *bands* of a fixed number of levels. A node contributes its metrics
only to ancestors in its own band. The band roots form a smaller tree, which is rolled up
recursively, and each root then contributes its subtree total to the band above. A node is therefore
copied at most ``band_height`` times, and a tree of depth d takes log(d) / log(band_height) rounds.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.llm.frames import limit_arrow_batches, releasing_shuffles, text_or_empty
from erari.llm.ranking import with_position
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.workspace import materialize, materialize_with_metrics

_HASH_LANES = ("low", "high")
_SUBTREE_SUM_COLUMNS = ("n_leaves", "saved_tokens")
_DIGEST_BYTES = 16
# Conversation ids are serialized in chunks of at most 2**10.
_PIECE_BITS = 10
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation trie. ``nodes`` has one row per ``node``; ``endings`` maps each ``conv_id`` to its terminal node.

    A node's *members* are the conversations that start with it. Its columns are ``conv_id`` (the
    smallest member id), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (member count),
    ``n_children``, and two sums over its subtree, including the node itself: ``n_leaves``, and
    ``saved_tokens``, the size of each node's last turn multiplied by ``n_convs - 1``.
    """

    nodes: DataFrame
    endings: DataFrame

    def with_last_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root).

        ``turns`` must be the turns the trie was built from.
        """
        join_key = F.struct(
            F.col("conv_id").cast("bigint").alias("conv_id"), _turn_digest()
        ).alias("source")
        turn_texts = turns.select(
            join_key, *(text_or_empty(name).alias(name) for name in ("role", "text"))
        ).distinct()
        nodes = self.nodes.withColumn("source", F.struct("conv_id", "digest"))
        return nodes.join(turn_texts, "source", "left").drop("source")

    def with_ending_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a digest of the ids of the conversations that end at each node.

        Non-null ids are sorted ascending and comma-joined. SHA-256 is sequential, so ids are serialized
        in chunks across tasks, and each node's chunks are then streamed through the hash without buffering.
        """

        def hash_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(_stream_digests(batches), _DIGESTS_PER_BATCH):
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*rows)],
                    [*_HASH_LANES, "ends_sha256"],
                )

        limit_arrow_batches(self.nodes.sparkSession)
        digests = (
            self.endings.dropna(subset=["conv_id"])
            .groupBy("node", F.shiftright("conv_id", _PIECE_BITS).alias("piece"))
            .agg(
                F.array_join(
                    F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
                ).alias("ids")
            )
            .repartition("node")
            .sortWithinPartitions("node", "piece")
            .select("node.*", "ids")
            .mapInArrow(hash_partition, "low bigint, high bigint, ends_sha256 string")
            .select(F.struct(*_HASH_LANES).alias("node"), "ends_sha256")
        )
        return self.nodes.join(digests, "node", "left").fillna(
            {"ends_sha256": hashlib.sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    size: Column | None = None,
    band_height: int = 16,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows. Other columns are ignored.

    ``conversations`` may list additional ``conv_id`` values; those without turns end at the root.
    ``size`` computes a turn's size from its role and text, and defaults to the text's UTF-8 byte length.

    ``turn`` is used only for ordering, with nulls first; ties are broken by a digest of role and text.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are never
    truncated. All turns with a null ``conv_id`` form one conversation; a node's ``conv_id`` is null only
    if that is its sole member. With no conversations the trie has no nodes, not even a root.
    """
    if band_height < 2:
        raise ValueError("A band spans at least two depths.")
    size = zero_if_null(F.octet_length("text") if size is None else size).cast("bigint")
    hashed_turns = turns.select(
        F.col("conv_id").cast("bigint"), "turn", _turn_digest(), size.alias("size")
    )
    with releasing_shuffles(turns.sparkSession):
        edges = _build_edges(
            with_position(materialize(hashed_turns), "conv_id", ["turn", "digest"])
        )
        edges, metrics = materialize_with_metrics(
            _with_ancestors(edges, band_height), depth=F.max("depth")
        )
        members = union_all([edges, _build_root_members(edges, conversations)])
        nodes = materialize(_aggregate_nodes(members))
        totals = _compute_subtree_totals(
            nodes, edges, metrics["depth"] or 0, band_height
        )
    child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("n_children")
    )
    parents = nodes.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    enriched_nodes = (
        nodes.drop(*_SUBTREE_SUM_COLUMNS)
        .join(prepare_for_skew_join(parents), "parent", "left")
        .join(totals, "node")
        .join(child_counts, "node", "left")
        .fillna({"n_children": 0})
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            *_SUBTREE_SUM_COLUMNS,
            "node",
            "digest",
        )
    )
    return PrefixTrie(
        enriched_nodes, members.filter("is_last").select("conv_id", "node")
    )


def _turn_digest() -> Column:
    role = text_or_empty("role")
    full_digest = F.unhex(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text_or_empty()), 256)
    )
    return F.substring(full_digest, 1, _DIGEST_BYTES).alias("digest")


def _build_edges(numbered_turns: DataFrame) -> DataFrame:
    """Convert each turn into an edge from a ``parent`` to a ``node``.

    A node's id is the XOR of its turns' hashes, each of which includes the turn's position. The
    cumulative XOR is computed within each run, then combined with that of the conversation's earlier runs.
    """
    hashed = numbered_turns.withColumns(
        {lane: F.xxhash64(F.lit(lane), "position", "digest") for lane in _HASH_LANES}
    )
    hashed = hashed.withColumn("conversation", F.struct("conv_id"))
    run_keys = ["conversation", "run"]
    earlier_runs = (
        Window.partitionBy("conversation")
        .orderBy("run")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    run_prefix_hashes = (
        hashed.groupBy(*run_keys)
        .agg(*(F.bit_xor(lane).alias(lane) for lane in _HASH_LANES))
        .select(
            *run_keys,
            *(
                F.bit_xor(lane).over(earlier_runs).alias(f"carried_{lane}")
                for lane in _HASH_LANES
            ),
        )
        .dropna(subset=["carried_low"])
    )
    cumulative_window = (
        Window.partitionBy(*run_keys)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    node_lanes = (
        F.bit_xor(lane)
        .over(cumulative_window)
        .bitwiseXOR(zero_if_null(f"carried_{lane}"))
        .alias(lane)
        for lane in _HASH_LANES
    )
    return (
        hashed.join(run_prefix_hashes, run_keys, "left")
        .withColumn("node", F.struct(*node_lanes))
        .select(
            "conv_id",
            (F.col("position") + 1).alias("depth"),
            "node",
            F.struct(
                *(
                    F.col("node")[lane].bitwiseXOR(F.col(lane)).alias(lane)
                    for lane in _HASH_LANES
                )
            ).alias("parent"),
            "digest",
            "size",
            (F.col("position") + 1 == F.col("group_rows")).alias("is_last"),
        )
    )


def _build_root_members(edges: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one root membership row per conversation."""
    members = edges.filter(F.col("depth") == 1).select(
        "conv_id", F.lit(False).alias("is_last")
    )
    if conversations is not None:
        listed_members = conversations.select(
            F.col("conv_id").cast("bigint"), F.lit(True).alias("is_last")
        )
        members = materialize(
            members.union(listed_members)
            .groupBy("conv_id")
            .agg(F.bool_and("is_last").alias("is_last"))
        )
    zero = F.lit(0).cast("bigint")
    return members.withColumns(
        {
            "node": F.struct(*(zero.alias(lane) for lane in _HASH_LANES)),
            "depth": zero,
            "size": zero,
        }
    )


def _aggregate_nodes(members: DataFrame) -> DataFrame:
    """Return one row per node with its metrics before rollup. A node is a leaf if all its members end there."""
    return members.groupBy("node", "depth", "parent", "ancestors", "digest").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.bool_and("is_last").cast("bigint").alias("n_leaves"),
        ((F.count("*") - 1) * F.max("size")).alias("saved_tokens"),
    )


def _with_ancestors(edges: DataFrame, band_height: int) -> DataFrame:
    """Add the ``ancestors`` within the band of each edge's parent, ordered from the band root down."""
    band_window = Window.partitionBy(
        "conv_id", F.call_function("div", F.col("depth") - 1, F.lit(band_height))
    ).orderBy("depth")
    return edges.withColumn(
        "ancestors",
        F.collect_list("parent").over(
            band_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )


def _compute_subtree_totals(
    nodes: DataFrame, edges: DataFrame, max_depth: int, band_height: int
) -> DataFrame:
    """Return each ``node`` with its metrics summed over its subtree."""

    def sum_by_node(df: DataFrame, node: Column) -> DataFrame:
        return df.groupBy(node.alias("node")).agg(
            *(F.sum(name).alias(name) for name in _SUBTREE_SUM_COLUMNS)
        )

    rollup_nodes = nodes
    if max_depth > band_height:
        is_band_root = F.col("depth") % band_height == 0
        parent_band_root = F.get("ancestors", 0)
        band_edges = edges.filter(is_band_root).select(
            "conv_id",
            F.call_function("div", "depth", F.lit(band_height)).alias("depth"),
            "node",
            parent_band_root.alias("parent"),
        )
        band_edges = materialize(_with_ancestors(band_edges, band_height))
        bands = sum_by_node(
            nodes, F.when(is_band_root, F.col("node")).otherwise(parent_band_root)
        )
        bands = bands.join(
            band_edges.select("node", "depth", "ancestors").distinct(), "node", "left"
        )
        band_root_totals = _compute_subtree_totals(
            materialize(bands.fillna({"depth": 0})),
            band_edges,
            max_depth // band_height,
            band_height,
        )
        band_roots = (
            nodes.filter(is_band_root)
            .drop(*_SUBTREE_SUM_COLUMNS)
            .join(band_root_totals, "node")
        )
        rollup_nodes = nodes.filter(~is_band_root).unionByName(band_roots)
    contributions = rollup_nodes.select(
        F.explode("ancestors").alias("node"), *_SUBTREE_SUM_COLUMNS
    )
    return sum_by_node(
        contributions.union(nodes.select("node", *_SUBTREE_SUM_COLUMNS)), F.col("node")
    )


def _stream_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, str]]:
    chunks = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for node, node_chunks in groupby(chunks, key=lambda chunk: chunk[:2]):
        digest = hashlib.sha256()
        for i, (*_, ids) in enumerate(node_chunks):
            digest.update(f",{ids}".encode() if i else ids.encode())
        yield *node, digest.hexdigest()

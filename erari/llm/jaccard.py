"""Exact Jaccard self-join on word n-grams, computed as a blocked product of the incidence matrix and its transpose.

The matrix has a row for each distinct set of n-grams and a column for each n-gram (identified by its
64-bit hash). Each entry of the product is the overlap of two sets. Bounds derived from the set sizes
prune nearly all of the product without missing a match:

- A column with one entry contributes to no overlap, and a row with too few other columns cannot match.
- Prefix filtering: with columns ordered by ascending frequency, matching rows share a column in their
  prefixes (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).

Rows are partitioned into blocks of bounded size and multiplied in two passes. First, each block is
multiplied with itself and its neighbours, which connects most near-duplicates in linear time. Then each
row probes every block where the bounds allow a match that it is not yet connected to.
Each task returns only a spanning forest of its matches, so no cluster is expanded into all pairs.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import filter_kept_documents, releasing_shuffles, text_key
from erari.llm.shards import (
    group_by_shard,
    lookup_global_counts,
    compute_shard_count,
    count_hashes_globally,
    with_shard,
)
from erari.llm.words import build_shingle_sets
from erari.operators.components import find_connected_components
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.workspace import materialize, materialize_with_metrics

_BLOCK_KEY = ["label", "part"]
# A column that contributes to more pairs in a tile than this is cheaper to multiply as part of a dense submatrix.
_MAX_SPARSE_PAIRS = 1024
_PAIRS_PER_STEP, _COLUMNS_PER_SLAB = 1 << 21, 2048
# A component with at least this many rows gets dedicated blocks, which its members do not need to probe.
_MIN_DEDICATED_BLOCK_DIVISOR = 32


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Join settings: sets of ``ngram``-word shingles match at or above ``threshold``. Sizes affect only performance."""

    ngram: int = 5
    threshold: float = 0.8
    shard_bytes: int = 8 << 20
    block_rows: int = 1024
    block_entries: int = 1 << 20

    def __post_init__(self) -> None:
        if self.ngram < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "An n-gram has at least one word, and a threshold lies above 0 and at most at 1."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, so boundary cases are compared in exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def cluster_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Assign each ``(doc_id, text)`` row to a cluster: its connected component in the similarity graph.

    Returns ``doc_id``, ``n_shingles`` (shingle set size), ``component_id`` (the smallest id in the
    cluster), ``component_size``, ``kept`` (true for one row per cluster, which has that id) and ``text_key``.

    Only ASCII letters are lowercased. A text shorter than one n-gram has a single shingle; a null or
    blank text has none and matches nothing. Every row counts as a document, including duplicate rows
    and rows with a null id. ``component_id`` is null only if all ids in the cluster are null. Texts are
    never truncated. Other columns are ignored, and empty input returns no rows.
    """
    with releasing_shuffles(documents.sparkSession):
        shingle_sets = _build_shingle_sets(documents, config)
        candidates = shingle_sets.dropna(subset=["set_key"])
        distinct_sets = materialize(
            candidates.groupBy("set_key").agg(F.min("row").alias("row"))
        )
        components = _find_components(
            candidates.select("row", "size", "columns"),
            distinct_sets.select("row"),
            config,
        )
    set_components = _with_component(distinct_sets, components).select(
        "set_key", "component"
    )
    members = candidates.select("row", "doc_id", "text_key", "size", "set_key").join(
        prepare_for_skew_join(set_components), "set_key"
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "text_key", "row")
    clusters = members.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.count("*").alias("members")
    )

    def select_output(
        rows: DataFrame, component_id: Column, component_size: Column, is_kept: Column
    ) -> DataFrame:
        rows = rows.select(
            "doc_id", "size", component_id, component_size, is_kept, "text_key"
        )
        return rows.toDF(
            "doc_id", "n_shingles", "component_id", "component_size", "kept", "text_key"
        )

    clustered = members.join(prepare_for_skew_join(clusters), "component")
    return select_output(
        clustered,
        F.col("first.doc_id"),
        F.col("members"),
        F.col("first.row") == F.col("row"),
    ).union(
        select_output(
            shingle_sets.filter(F.isnull("set_key")),
            F.col("doc_id"),
            F.lit(1),
            F.lit(True),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as ``kept``, with all their columns."""
    return filter_kept_documents(documents, cluster_near_duplicates(documents, config))


def _build_shingle_sets(documents: DataFrame, config: JaccardJoinConfig) -> DataFrame:
    """Compute each document's set ``size`` and, if it could match, its ``set_key`` and shared ``columns``, rarest first."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text"
    )
    num_shards = compute_shard_count(texts, config.shard_bytes)
    texts = with_shard(texts, num_shards, "doc_id", "text_key")
    numerator, denominator = config.ratio

    def build_shard_sets(rows: pa.Table, shard_counts: pa.Table) -> pa.Table:
        shingles, sizes = build_shingle_sets(rows["text"], config.ngram)
        counts = lookup_global_counts(shingles, num_shards, shard_counts)
        offsets = arrays.lengths_to_offsets(sizes)
        num_shared = np.diff(arrays.lengths_to_offsets(counts > 1)[offsets])
        set_keys = [None] * len(rows)
        columns = [None] * len(rows)
        for row in np.flatnonzero(
            (num_shared > 0) & (denominator * num_shared >= numerator * sizes)
        ):
            span = slice(offsets[row], offsets[row + 1])
            set_keys[row] = xxhash.xxh3_128_digest(shingles[span])
            columns[row] = shingles[span][
                np.argsort(counts[span], kind="stable")[-num_shared[row] :]
            ].view(np.int64)
        return (
            rows.select(["doc_id", "text_key"])
            .append_column("size", [sizes])
            .append_column("set_key", pa.array(set_keys, pa.binary()))
            .append_column("columns", pa.array(columns, pa.list_(pa.int64())))
        )

    global_counts = count_hashes_globally(
        texts,
        num_shards,
        lambda rows: build_shingle_sets(rows["text"], config.ngram)[0],
    )
    schema = "doc_id bigint, text_key bigint, size bigint, set_key binary, columns array<bigint>"
    shingle_sets = (
        group_by_shard(texts, num_shards)
        .cogroup(group_by_shard(global_counts, num_shards))
        .applyInArrow(build_shard_sets, schema)
    )
    return materialize(shingle_sets.withColumn("row", F.monotonically_increasing_id()))


def _find_components(
    matrix: DataFrame, rows: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return ``(row, component)`` for the selected matrix ``rows`` that may have a match."""
    entries = materialize(
        _get_shared_prefix_entries(matrix.join(rows, "row", "left_semi"), config)
    )
    labelled_rows = materialize(
        entries.groupBy("row", "size").agg(F.min("label").alias("label"))
    )
    initial_components = _links_to_components(
        _find_tile_links(_build_neighbour_tiles(labelled_rows, config), matrix, config)
    )
    assignments = materialize(
        _assign_blocks_by_component(
            _with_component(labelled_rows, initial_components), config
        )
    )
    probes, metrics = materialize_with_metrics(
        _find_candidate_blocks(entries.drop("label"), assignments, config),
        visits=F.count("*"),
    )
    if not metrics["visits"]:
        return initial_components
    row_components = assignments.select("row", "component")
    links = (
        _find_tile_links(
            _build_probe_tiles(probes, assignments, config), matrix, config
        )
        .join(row_components.toDF("row", "left"), "row")
        .join(row_components.toDF("other", "right"), "other")
    )
    merged = find_connected_components(links, "left", "right").toDF(
        "component", "merged"
    )
    joined = row_components.join(merged, "component", "left")
    return materialize(
        joined.select("row", F.coalesce("merged", "component").alias("component"))
    )


def _links_to_components(links: DataFrame) -> DataFrame:
    return find_connected_components(links, "row", "other").toDF("row", "component")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "row", "left").withColumn(
        "component", F.coalesce("component", "row")
    )


def _get_shared_prefix_entries(
    matrix: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return each row's prefix entries, limited to columns that could be the first one shared by a matching pair.

    If a pair first overlaps at an entry with ``remaining`` columns left (inclusive), its overlap is at most
    ``remaining``, which caps the other row's size at ``largest_partner``. ``can_host`` is true if that cap is at least
    the row's own size, so the row can be on the build side. ``label`` is the smallest row id in the column.
    """
    numerator, denominator = config.ratio
    size = F.col("size")
    remaining = F.col("shared") - F.col("place")
    min_overlap = F.call_function(
        "div", numerator * size + denominator - 1, F.lit(denominator)
    )
    prefix = F.slice("columns", 1, (F.size("columns") - min_overlap + 1).cast("int"))
    entries = (
        materialize(
            matrix.select(
                "row",
                "size",
                F.size("columns").cast("bigint").alias("shared"),
                prefix.alias("prefix"),
            )
        )
        .select(
            "row", "size", "shared", F.posexplode("prefix").alias("place", "column")
        )
        .withColumn(
            "largest_partner",
            F.call_function(
                "div", (numerator + denominator) * remaining, F.lit(numerator)
            )
            - size,
        )
        .select(
            "row",
            "size",
            "column",
            "largest_partner",
            (F.col("largest_partner") >= size).alias("can_host"),
        )
    )
    column_stats = entries.groupBy("column").agg(
        F.min("row").alias("label"),
        ((F.count("*") > 1) & F.bool_or("can_host")).alias("useful"),
    )
    return entries.join(
        prepare_for_skew_join(column_stats.filter("useful").drop("useful")), "column"
    )


def _split_groups(
    rows: DataFrame, keys: list[str], name: str, config: JaccardJoinConfig
) -> DataFrame:
    """Hash-partition each group into roughly block-sized buckets, storing the bucket number in column ``name``."""
    size_in_blocks = F.greatest(
        F.count("*") / config.block_rows, F.sum("size") / config.block_entries
    )
    bucket_counts = prepare_for_skew_join(
        rows.groupBy(*keys).agg(F.ceil(size_in_blocks).alias("parts"))
    )
    return (
        rows.join(bucket_counts, keys)
        .withColumn(name, F.pmod(F.xxhash64("row"), F.col("parts")))
        .drop("parts")
    )


def _select_tile_roles(rows: DataFrame, hosts: bool, visits: bool) -> DataFrame:
    return rows.select(
        "row",
        *_BLOCK_KEY,
        "tile",
        F.lit(hosts).alias("hosts"),
        F.lit(visits).alias("visits"),
    )


def _build_neighbour_tiles(
    labelled_rows: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Build first-pass tiles, pairing each block with itself and its children in a binary tree of same-label blocks."""
    blocks = _split_groups(labelled_rows, ["label"], "part", config).withColumn(
        "tile", F.lit(0)
    )
    children = blocks.filter(F.col("part") > 0).withColumn(
        "part", F.shiftright("part", 1)
    )
    return union_all(
        [
            _select_tile_roles(blocks, hosts=True, visits=True),
            _select_tile_roles(children, hosts=False, visits=True),
        ]
    )


def _assign_blocks_by_component(
    rows: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    sizes = prepare_for_skew_join(
        rows.groupBy("component").agg(F.count("*").alias("members"))
    )
    label = F.when(
        F.col("members") >= _MIN_DEDICATED_BLOCK_DIVISOR, -1 - F.col("component")
    ).otherwise(F.col("label"))
    return _split_groups(
        rows.join(sizes, "component").withColumn("label", label).drop("members"),
        ["label"],
        "part",
        config,
    )


def _find_candidate_blocks(
    entries: DataFrame, assignments: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Pair each row with the blocks that may contain a match of equal or smaller size in another component.

    Components are joined to blocks before expanding to rows, so a column is cheap once its rows are connected.
    For two rows of equal size, only the one in the later block probes the other.
    """
    numerator, denominator = config.ratio
    entries = entries.join(assignments.drop("size"), "row").withColumn(
        "largest_partner", F.least("largest_partner", "size")
    )
    column_stats = entries.groupBy("column").agg(
        (F.min("component") < F.max("component")).alias("undecided")
    )
    entries = materialize(
        entries.join(
            prepare_for_skew_join(column_stats.filter("undecided")),
            "column",
            "left_semi",
        )
    )
    build_stats = (
        entries.filter("can_host")
        .groupBy("column", *_BLOCK_KEY)
        .agg(
            F.when(F.min("component") == F.max("component"), F.min("component")).alias(
                "only_component"
            ),
            F.min("size").alias("smallest_host"),
            F.max("size").alias("largest_host"),
        )
    )
    probe_stats = entries.groupBy("column", "component").agg(
        F.min("size").alias("size"), F.max("largest_partner").alias("largest_partner")
    )
    size_filter = (F.col("smallest_host") <= F.col("largest_partner")) & (
        denominator * F.col("largest_host") >= numerator * F.col("size")
    )
    candidate_blocks = (
        prepare_for_skew_join(probe_stats)
        .join(prepare_for_skew_join(build_stats), "column")
        .filter(size_filter & ~F.col("only_component").eqNullSafe(F.col("component")))
        .select("column", "component", *_BLOCK_KEY, "smallest_host", "largest_host")
    )
    should_probe = (F.col("smallest_host") < F.col("size")) | (
        F.col("home") >= F.struct(*_BLOCK_KEY)
    )
    probe_entries = entries.withColumn("home", F.struct(*_BLOCK_KEY)).drop(*_BLOCK_KEY)
    matches = probe_entries.join(
        prepare_for_skew_join(candidate_blocks), ["column", "component"]
    ).filter(size_filter & should_probe)
    return matches.select("row", "size", *_BLOCK_KEY).distinct()


def _build_probe_tiles(
    visits: DataFrame, assignments: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Build second-pass tiles, each pairing a block with a block-sized batch of the rows that probe it."""
    probe_rows = _split_groups(visits, _BLOCK_KEY, "tile", config)
    build_rows = assignments.join(
        prepare_for_skew_join(probe_rows.select(*_BLOCK_KEY, "tile").distinct()),
        _BLOCK_KEY,
    )
    return union_all(
        [
            _select_tile_roles(build_rows, hosts=True, visits=False),
            _select_tile_roles(probe_rows, hosts=False, visits=True),
        ]
    )


def _find_tile_links(
    tiles: DataFrame, matrix: DataFrame, config: JaccardJoinConfig
) -> DataFrame:
    """Return a spanning forest of the matches between each tile's probe and build rows, as ``(row, other)`` edges."""
    numerator, denominator = config.ratio

    def match_tile(tile: pa.Table) -> pa.Table:
        row_ids = tile["row"].to_numpy()
        sizes = tile["size"].to_numpy()
        probe_indices = np.flatnonzero(tile["visits"].to_numpy())
        build_indices = np.flatnonzero(tile["hosts"].to_numpy())
        overlaps = _count_overlaps(
            tile["columns"].combine_chunks(), probe_indices, build_indices
        )
        left, right = np.nonzero(
            (numerator + denominator) * overlaps
            >= numerator * (sizes[probe_indices, None] + sizes[build_indices])
        )
        roots = row_ids[
            _find_component_roots(
                len(row_ids), probe_indices[left], build_indices[right]
            )
        ]
        return pa.table(
            {"row": row_ids[roots != row_ids], "other": roots[roots != row_ids]}
        )

    return (
        prepare_for_skew_join(tiles)
        .join(matrix, "row")
        .groupBy(*_BLOCK_KEY, "tile")
        .applyInArrow(match_tile, "row long, other long")
    )


def _count_overlaps(
    rows: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of ``left`` and ``right`` rows, as a sparse matrix product."""
    encoded = rows.flatten().dictionary_encode()
    columns = encoded.indices.to_numpy()
    lengths = rows.value_lengths().to_numpy()

    def to_csc(selection: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        column_ids = columns[
            arrays.ranges(
                arrays.lengths_to_offsets(lengths)[selection], lengths[selection]
            )
        ]
        counts = np.bincount(column_ids, minlength=len(encoded.dictionary))
        return (
            arrays.lengths_to_row_indices(lengths[selection])[np.argsort(column_ids)],
            arrays.lengths_to_offsets(counts),
            counts,
        )

    def to_dense(
        row_indices: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        column_ids: np.ndarray,
    ) -> np.ndarray:
        submatrix = np.zeros((len(column_ids), row_indices.max() + 1), np.float32)
        submatrix[
            arrays.lengths_to_row_indices(counts[column_ids]),
            row_indices[arrays.ranges(starts[column_ids], counts[column_ids])],
        ] = 1
        return submatrix

    left_csc, right_csc = to_csc(left), to_csc(right)
    (left_rows, left_starts, left_counts), (right_rows, right_starts, right_counts) = (
        left_csc,
        right_csc,
    )
    pair_counts = left_counts * right_counts
    overlaps = np.zeros((len(left), len(right)), np.int64)
    sparse_cols = np.flatnonzero(pair_counts <= _MAX_SPARSE_PAIRS)
    dense_cols = np.flatnonzero(pair_counts > _MAX_SPARSE_PAIRS)
    for batch in (
        sparse_cols[span]
        for span in arrays.batches_of(pair_counts[sparse_cols], _PAIRS_PER_STEP)
    ):
        entry_cols = np.repeat(batch, left_counts[batch])
        cells = np.repeat(
            left_rows[arrays.ranges(left_starts[batch], left_counts[batch])],
            right_counts[entry_cols],
        )
        cells = (
            cells * len(right)
            + right_rows[
                arrays.ranges(right_starts[entry_cols], right_counts[entry_cols])
            ]
        )
        overlaps += np.bincount(cells, minlength=overlaps.size).reshape(overlaps.shape)
    for batch in (
        dense_cols[start : start + _COLUMNS_PER_SLAB]
        for start in range(0, len(dense_cols), _COLUMNS_PER_SLAB)
    ):
        overlaps += (to_dense(*left_csc, batch).T @ to_dense(*right_csc, batch)).astype(
            np.int32
        )
    return overlaps


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each of ``count`` nodes, return the smallest node index in its connected component."""
    roots = np.arange(count)
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots

"""Packing documents into training sequences with minimum bin slack.

Bins are filled one at a time. Each takes the longest remaining piece, and then the combination
of other pieces that fills it best, found by subset-sum on a bitset (Gupta and Ho, 1999; Fleszar
and Hindi, 2002). Pieces are hash-partitioned into pools that are packed in parallel. Each pool is a
representative sample of the lengths, so partitioning costs about one underfilled sequence per pool.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches, cache_per_worker, text_key
from erari.llm.ranking import with_position
from erari.llm.shards import group_by_shard
from erari.llm.tokens import Encoder, Vocabulary
from erari.workspace import materialize_with_metrics

_PIECES_SCHEMA = (
    "doc_id bigint, text_key bigint, piece int, start bigint, length bigint, ids binary"
)
_PIECE_KEY = ["doc_id", "text_key", "piece"]
_DUPLICATE_SALT_BUCKETS = 16


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and split only those longer than ``capacity``.

    Returns ``doc_id``, ``text_key``, ``piece`` (0-based), ``start``, ``length`` and ``ids`` (little-endian
    32-bit integers). Every piece except a document's first is full. Null text is treated as empty and
    yields one single-token piece. Each row is a separate document regardless of its id. Other columns
    are ignored.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: Encoder(vocabulary, end_id)
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, token_ids, token_counts in get_encoder().documents(batch):
                piece_counts = -(-token_counts // capacity)
                row_indices, piece_indices = arrays.lengths_to_row_indices(
                    piece_counts
                ), arrays.ranges(0, piece_counts)
                ends = (
                    token_counts[row_indices]
                    - (piece_counts[row_indices] - 1 - piece_indices) * capacity
                )
                lengths = np.minimum(ends, capacity)
                piece_tokens = arrays.to_binary_array(
                    token_ids.astype("<u4"), arrays.lengths_to_offsets(lengths)
                ).cast(pa.binary())
                yield pa.record_batch(
                    {
                        name: rows[name].take(row_indices)
                        for name in ("doc_id", "text_key")
                    }
                    | {
                        "piece": piece_indices.astype(np.int32),
                        "start": ends - lengths,
                        "length": lengths,
                        "ids": piece_tokens,
                    }
                )

    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        F.make_valid_utf8("text").alias("text"),
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int, pool_size: int = 16_384) -> DataFrame:
    """Pack the output of :func:`tokenize_into_pieces`, adding or replacing ``sequence_id`` and ``offset``.

    Other columns are passed through, so drop ``ids`` first if only the plan is needed. A sequence's
    pieces are contiguous from offset 0. Ties are broken by document and piece to keep the result
    deterministic. Empty input yields empty output.

    Duplicate rows are all packed. Copies of a piece are assigned to pools round-robin, so two can
    share a sequence only if the number of copies exceeds both the number of pools and 16.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pieces, metrics = materialize_with_metrics(
        pieces, pieces=F.count("*"), longest=F.max("length")
    )
    if (metrics["longest"] or 0) > capacity:
        raise ValueError(
            f"A piece of {metrics['longest']} tokens does not fit a sequence of {capacity}."
        )
    keyed = pieces.select(
        F.struct("*").alias("row"), F.xxhash64(*_PIECE_KEY).alias("key")
    )
    max_copies = keyed.groupBy("key").count().agg(F.max("count")).first()[0] or 1
    num_pools = max(
        math.ceil(metrics["pieces"] / pool_size),
        min(max_copies, _DUPLICATE_SALT_BUCKETS),
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        base_sequence_id = pool["shard"][0].as_py() << 32
        rows = arrays.sort_table(pa.Table.from_struct_array(pool["row"]), *_PIECE_KEY)
        bins, offsets = pack_minimum_slack(rows["length"].to_numpy(), capacity)
        return rows.append_column(
            "sequence_id", [bins + base_sequence_id]
        ).append_column("offset", [offsets])

    numbered = (
        with_position(keyed, "key", [])
        if max_copies > 1
        else keyed.withColumn("position", F.lit(0))
    )
    pooled = numbered.select(
        "row",
        F.pmod(F.col("key") % num_pools + F.col("position"), num_pools)
        .cast("int")
        .alias("shard"),
    )
    return group_by_shard(pooled, num_pools).applyInArrow(
        pack_pool, f"{pieces.schema.toDDL()}, sequence_id bigint, offset bigint"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`pack_pieces` into one row per sequence.

    Each row has the concatenated token ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def pack_minimum_slack(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin index and offset within that bin. Lengths must be between 1 and ``capacity``."""
    length_counts = Counter(lengths.tolist())
    available_lengths = sorted(length_counts)
    packed_lengths = []
    items_per_bin = []
    while available_lengths:
        subset = find_min_slack_subset(length_counts, available_lengths, capacity)
        subset_counts = Counter(subset)
        # The subset stays optimal as long as enough items of its lengths remain.
        repeats = min(
            length_counts[length] // count for length, count in subset_counts.items()
        )
        packed_lengths += subset * repeats
        items_per_bin += [len(subset)] * repeats
        for length, count in subset_counts.items():
            length_counts[length] -= count * repeats
            if not length_counts[length]:
                available_lengths.remove(length)
    packed_lengths = np.array(packed_lengths, np.int64)
    items_per_bin = np.array(items_per_bin, np.int64)
    global_offsets = arrays.lengths_to_offsets(packed_lengths)[:-1]
    offsets = global_offsets - np.repeat(
        global_offsets[arrays.lengths_to_offsets(items_per_bin)[:-1]], items_per_bin
    )
    packed_indices = np.empty(len(lengths), np.int64)
    packed_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return (
        arrays.lengths_to_row_indices(items_per_bin)[packed_indices],
        offsets[packed_indices],
    )


def find_min_slack_subset(
    length_counts: Counter, available_lengths: list[int], capacity: int
) -> list[int]:
    """Return the longest available length plus the others from ``length_counts`` that minimize slack.

    ``available_lengths`` must be sorted. Bit ``n`` of ``reachable_sums`` is set if a subset of the items
    tried so far sums to ``n``. Long items are tried first, saving short ones for gaps only they can fill.
    """
    longest = available_lengths[-1]
    free_capacity = capacity - longest
    reachable_sums = 1
    capacity_mask = (2 << free_capacity) - 1
    history = []
    for length in reversed(
        available_lengths[: bisect_right(available_lengths, free_capacity)]
    ):
        for _ in range(
            min(length_counts[length] - (length == longest), free_capacity // length)
        ):
            history.append((length, reachable_sums))
            reachable_sums |= reachable_sums << length & capacity_mask
        if reachable_sums >> free_capacity:
            break
    subset = [longest]
    remaining_sum = reachable_sums.bit_length() - 1
    for length, previous_sums in reversed(history):
        if not previous_sums >> remaining_sum & 1:
            subset.append(length)
            remaining_sum -= length
    return subset

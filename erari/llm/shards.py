"""Partition a corpus into size-bounded shards that exchange packed records through Spark's shuffle.

Each document yields hundreds of n-grams or substrings. Shuffling them as individual rows would take
many times the size of the text, so all records from one shard to another are batched into a single
compressed message, and responses are returned per shard rather than per document.

With very many shards, each pair would exchange only a few records. In that case the shards are
arranged in a square grid, and messages pass through a relay shard that combines all traffic from one
grid row to another. This reduces the fan-out to the square root of the shard count and keeps messages large.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from erari.llm.arrays import search_sorted, mark_run_starts
from erari.llm.frames import releasing_shuffles
from erari.session import get_shuffle_partitions
from erari.workspace import materialize

MESSAGE_SCHEMA = "shard int, count int, content binary"

_SHARDS_PER_TASK = 16
_MOST_SHARDS_WITHOUT_RELAYS = 1024
# Per-record address: the source shard in the upper 32 bits and the destination shard in the lower 32.
_ADDRESS_DTYPE = np.dtype("<i8")
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("count", "<u4")])
_MAX_COUNT = 2**32 - 1


def compute_shard_count(documents: DataFrame, shard_bytes: int) -> int:
    """Return the shard count for about ``shard_bytes`` of text per shard, but at least the shuffle partition count."""
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(total_bytes / shard_bytes),
    )


def with_shard(rows: DataFrame, num_shards: int, *keys: Column | str) -> DataFrame:
    return rows.withColumn(
        "shard", F.pmod(F.xxhash64(*keys), F.lit(num_shards)).cast("int")
    )


def group_by_shard(rows: DataFrame, num_shards: int) -> GroupedData:
    """Group rows or messages by ``shard``. Shards are spread evenly across tasks, which process them one at a time."""
    num_tasks = min(
        num_shards,
        max(
            get_shuffle_partitions(rows.sparkSession),
            math.ceil(num_shards / _SHARDS_PER_TASK),
        ),
    )
    return rows.repartitionById(num_tasks, "shard").groupBy("shard")


def count_shuffle_hops(num_shards: int) -> int:
    """Return the number of shuffles needed to deliver a message."""
    return 2 if num_shards > _MOST_SHARDS_WITHOUT_RELAYS else 1


def pack_messages(
    source_rows: pa.Table, num_shards: int, dest_shards: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack records into messages for :func:`route_messages`. ``source_rows`` holds rows of the sending shard."""
    source_shard = source_rows["shard"][0].as_py()
    dest_shards = dest_shards.astype(np.int64)
    grid_width = math.isqrt(num_shards - 1) + 1
    next_hops = (
        source_shard // grid_width * grid_width + dest_shards // grid_width
        if count_shuffle_hops(num_shards) > 1
        else dest_shards
    )
    return _serialize_messages(next_hops, source_shard << 32 | dest_shards, records)


def route_messages(
    messages_df: DataFrame, num_shards: int, record_dtype: np.dtype
) -> DataFrame:
    """Return the messages with ``shard`` set to their final destination, relaying them if needed."""

    def relay(messages: pa.Table) -> pa.Table:
        addresses, records = _deserialize_messages(messages, record_dtype)
        return _serialize_messages(addresses & 0xFFFFFFFF, addresses, records)

    return (
        group_by_shard(messages_df, num_shards).applyInArrow(relay, MESSAGE_SCHEMA)
        if count_shuffle_hops(num_shards) > 1
        else messages_df
    )


def unpack_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records in ``messages`` and the source shard of each record."""
    addresses, records = _deserialize_messages(messages, record_dtype)
    return records, addresses >> 32


def count_hashes_globally(
    rows: DataFrame, num_shards: int, hash_fn: Callable[[pa.Table], np.ndarray]
) -> DataFrame:
    """Return materialized messages that give each shard the corpus-wide counts of its 64-bit hashes.

    The upper 32 bits of a hash select the shard that aggregates its counts, and only the lower 32
    bits are sent. Counts are therefore consistent across shards and never too low, but collisions
    inflate about one in thousands. Each shard sends a hash only once, regardless of its frequency.
    """

    def build_requests(shard_rows: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _make_count_keys(hash_fn(shard_rows), num_shards), return_counts=True
        )
        return pack_messages(
            shard_rows, num_shards, keys >> 32, _make_count_records(keys, counts)
        )

    def build_responses(messages: pa.Table) -> pa.Table:
        key_counts, source_shards = unpack_messages(messages, _KEY_COUNT_DTYPE)
        _, group_ids = np.unique(key_counts["key"], return_inverse=True)
        totals = np.bincount(group_ids, key_counts["count"])[group_ids]
        is_repeated = totals > 1
        return pack_messages(
            messages,
            num_shards,
            source_shards[is_repeated],
            _make_count_records(key_counts["key"][is_repeated], totals[is_repeated]),
        )

    requests_df = route_messages(
        group_by_shard(rows, num_shards).applyInArrow(build_requests, MESSAGE_SCHEMA),
        num_shards,
        _KEY_COUNT_DTYPE,
    )
    with releasing_shuffles(rows.sparkSession):
        return materialize(
            route_messages(
                group_by_shard(requests_df, num_shards).applyInArrow(
                    build_responses, MESSAGE_SCHEMA
                ),
                num_shards,
                _KEY_COUNT_DTYPE,
            )
        )


def lookup_global_counts(
    hashes: np.ndarray, num_shards: int, answers: pa.Table
) -> np.ndarray:
    """Look up the global count of each of a shard's hashes in its messages from :func:`count_hashes_globally`."""
    key_counts, source_shards = unpack_messages(answers, _KEY_COUNT_DTYPE)
    keys = source_shards.astype(np.uint64) << 32 | key_counts["key"]
    order = np.argsort(keys)
    positions, found = search_sorted(_make_count_keys(hashes, num_shards), keys[order])
    counts = np.ones(len(hashes), np.int64)
    counts[found] = key_counts["count"][order[positions[found]]]
    return counts


def _make_count_keys(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    owner_shards = ((hashes >> 32) * num_shards) >> 32
    return (owner_shards << 32) | (hashes & 0xFFFFFFFF)


def _make_count_records(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    key_counts = np.empty(len(keys), _KEY_COUNT_DTYPE)
    key_counts["key"], key_counts["count"] = keys, np.minimum(counts, _MAX_COUNT)
    return key_counts


def _serialize_messages(
    next_hops: np.ndarray, addresses: np.ndarray, records: np.ndarray
) -> pa.Table:
    order = np.argsort(next_hops, kind="stable")
    starts = np.flatnonzero(mark_run_starts(next_hops[order]))
    groups = np.split(order, starts)[1:]
    compress = zstandard.ZstdCompressor(level=1).compress
    payloads = [
        compress(addresses[group].tobytes() + records.take(group).tobytes())
        for group in groups
    ]
    return pa.table(
        {
            "shard": pa.array(next_hops[order[starts]], pa.int32()),
            "count": pa.array(map(len, groups), pa.int32()),
            "content": pa.array(payloads, pa.binary()),
        }
    )


def _deserialize_messages(
    messages: pa.Table, record_dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    addresses = bytearray()
    records = bytearray()
    decompress = zstandard.ZstdDecompressor().decompress
    for count, payload in zip(
        messages["count"].to_pylist(), map(decompress, messages["content"].to_pylist())
    ):
        addresses += payload[: count * _ADDRESS_DTYPE.itemsize]
        records += payload[count * _ADDRESS_DTYPE.itemsize :]
    return np.frombuffer(addresses, _ADDRESS_DTYPE), np.frombuffer(
        records, record_dtype
    )

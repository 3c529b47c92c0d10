"""Write token ids to binary shards in training order.

Documents are ordered by a keyed hash and concatenated into one stream, each followed by the end id.
The stream is split into fixed-length sequences. A keyed Feistel permutation assigns each sequence a
*slot* in the training order, without a sort or lookup table. Each slot range is written by one task
to one fixed-stride file, so a trainer can read sequentially and resume at any slot with a single seek.

The output is deterministic: it depends only on the documents and layout, not on partitioning or retries.
"""

import hashlib
import json
import math
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.filesystem import HadoopDirectory
from erari.functions.binding import once
from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches, releasing_shuffles, text_key
from erari.llm.ranked_bpe import make_worker_encoder
from erari.llm.shards import group_by_shard, compute_shard_count
from erari.llm.tokens import Vocabulary
from erari.operators.ordered import id_to_block, with_running_totals
from erari.workspace import materialize, materialize_with_metrics

MANIFEST_FILE = "manifest.json"

_STARTED = "_STARTED"
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_FEISTEL_ROUNDS = 6
_ORDER_BITS = 31
_STREAM_SCHEMA = "block int, doc_id bigint, start bigint, length bigint, ids binary"
_INDEX_SCHEMA = (
    "slot bigint, shard int, byte_offset bigint, sequence bigint, n_tokens bigint, ids_crc32 bigint, "
    "doc_ids array<bigint>"
)


@dataclass(frozen=True)
class ShardLayout:
    """Settings for splitting, ordering and sharding sequences. The stream's last sequence is padded with ``end_id``."""

    end_id: int
    key: str = ""
    sequence_length: int = 2048
    sequences_per_shard: int = 4096


@dataclass(frozen=True)
class ShardSet:
    """A completed set of shards in ``folder``, which must be a URI accessible through ``pyarrow.fs``."""

    folder: str
    layout: ShardLayout
    dtype: str
    tokens: int

    @classmethod
    def open(cls, folder: str) -> "ShardSet":
        fs, path = _storage(folder)
        with fs.open_input_stream(f"{path}/{MANIFEST_FILE}") as file:
            manifest = json.loads(file.read())
        return cls(
            folder,
            ShardLayout(**manifest["layout"]),
            manifest["dtype"],
            manifest["tokens"],
        )

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.layout.sequence_length)

    @property
    def files(self) -> int:
        return -(-self.sequences // self.layout.sequences_per_shard)

    @property
    def stride(self) -> int:
        return self.layout.sequence_length * np.dtype(self.dtype).itemsize

    def read(self, from_slot: int = 0) -> Iterator[np.ndarray]:
        """Yield sequences in training order, starting at ``from_slot``."""
        fs, path = _storage(self.folder)
        first_shard, slot_offset = divmod(from_slot, self.layout.sequences_per_shard)
        for shard in range(first_shard, self.files):
            with fs.open_input_file(f"{path}/{_shard_file_name(shard)}") as file:
                file.seek(
                    min(slot_offset * self.stride, file.size())
                    if shard == first_shard
                    else 0
                )
                while record := file.read(self.stride):
                    yield np.frombuffer(record, self.dtype)


def write_shards(
    documents: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: ShardLayout,
    block_bytes: int = 32 << 20,
    passes: int = 3,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows into ``shard-<n>.bin`` files and return the index stored alongside them.

    The index has one row per sequence: ``slot``, ``shard``, ``byte_offset``, ``sequence`` (position
    in the stream), ``n_tokens`` (excluding padding), ``ids_crc32`` (checksum of its bytes) and
    ``doc_ids``. Token ids are stored as uint16 if they all fit, otherwise as uint32. The manifest is
    written last as a commit marker: a completed set is never overwritten, and an interrupted run is
    safe to retry.

    Each task tokenizes about ``block_bytes`` of text. Writing is split into up to ``passes`` passes
    over the stream, so that shuffle files hold only one pass's token ids at a time.

    Null text is treated as empty and adds only the end id. Texts are never truncated, and special
    token strings are encoded as plain text so that they cannot inject a document boundary. Every
    row is a document regardless of its id, and extra columns are ignored. Empty input produces a
    manifest and no shards.
    """
    spark = documents.sparkSession
    target = HadoopDirectory(spark, folder)
    if target.has(MANIFEST_FILE):
        raise FileExistsError(f"{folder} already holds a finished set of shards.")
    _check_writable(spark, target)
    dtype = "<u2" if max(vocabulary.size - 1, layout.end_id) < 2**16 else "<u4"
    limit_arrow_batches(spark)
    with releasing_shuffles(spark):
        tokens_df = materialize(
            _build_token_stream(documents, vocabulary, layout, dtype, block_bytes),
            compression="zstd",
        )
        block_sizes_df = tokens_df.groupBy("block").agg(F.sum("length").alias("length"))
        block_offsets_df, metrics = materialize_with_metrics(
            with_running_totals(
                block_sizes_df,
                [],
                "block",
                id_to_block("block"),
                {"tokens": F.col("length")},
            ),
            tokens=F.sum("length"),
        )
        shard_set = ShardSet(target.address(), layout, dtype, metrics["tokens"] or 0)
        positioned_df = tokens_df.join(
            block_offsets_df.select("block", "tokens_below"), "block"
        )
        positioned_df = positioned_df.withColumn(
            "start", F.col("start") + F.col("tokens_below")
        )
        index_name = f"index-{uuid.uuid4().hex}"
        shards_per_pass = max(1, math.ceil(shard_set.files / passes))
        for first_shard in range(0, max(shard_set.files, 1), shards_per_pass):
            fragments_df = _split_into_fragments(
                positioned_df,
                shard_set,
                range(first_shard, first_shard + shards_per_pass),
            )
            _write_shard_files(fragments_df, shard_set, shards_per_pass).write.mode(
                "append"
            ).parquet(f"{folder}/{index_name}")
    manifest = {
        "layout": asdict(layout),
        "dtype": dtype,
        "tokens": shard_set.tokens,
        "index": index_name,
    }
    _write_atomically(
        shard_set.folder, MANIFEST_FILE, json.dumps(manifest, indent=2).encode()
    )
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/{index_name}")


def permute_indices(indices: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map ``indices`` through a keyed permutation of ``range(count)``.

    A Feistel network permutes integers of an even bit width. Out-of-range results are permuted again
    until they fall below ``count`` (cycle walking), which takes fewer than four steps on average.
    """
    half_bits = max(1, math.ceil((count - 1).bit_length() / 2))
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.blake2b(key.encode(), digest_size=8 * _FEISTEL_ROUNDS).digest(), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (arrays.mix_hash64(right ^ round_key) & mask)
        permuted[pending] = left << half_bits | right
        pending = pending[permuted[pending] >= count]
    return permuted.astype(np.int64)


def _build_token_stream(
    documents: DataFrame,
    vocabulary: Vocabulary,
    layout: ShardLayout,
    dtype: str,
    block_bytes: int,
) -> DataFrame:
    """Return each document's token ids and ``start`` offset within its ``block``, a contiguous range of the stream."""
    texts_df = documents.select(
        F.col("doc_id").cast("bigint"),
        text_key().alias("text_key"),
        F.make_valid_utf8("text").alias("text"),
    )
    num_blocks = compute_shard_count(texts_df, block_bytes)
    get_encoder = make_worker_encoder(texts_df.sparkSession, vocabulary, layout.end_id)
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(layout.key), "doc_id", "text_key"), 64 - _ORDER_BITS
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = arrays.sort_table(
            pa.Table.from_batches(batches), "order", "doc_id", "text_key"
        )
        base_offset = 0
        for rows, ids, counts in get_encoder().documents(block):
            offsets = arrays.lengths_to_offsets(counts)
            packed_ids = arrays.to_binary_array(ids.astype(dtype), offsets).cast(
                pa.binary()
            )
            columns = {
                "start": base_offset + offsets[:-1],
                "length": counts,
                "ids": packed_ids,
            }
            yield from pa.table(
                {"block": rows["shard"], "doc_id": rows["doc_id"]} | columns
            ).to_batches()
            base_offset += offsets[-1]

    keyed_df = texts_df.withColumns(
        {
            "order": sort_key,
            "shard": F.shiftright(sort_key * num_blocks, _ORDER_BITS).cast("int"),
        }
    )
    return group_by_shard(keyed_df, num_blocks).applyInArrow(tokenize, _STREAM_SCHEMA)


def _split_into_fragments(
    tokens_df: DataFrame, shard_set: ShardSet, files: range
) -> DataFrame:
    """Return the document fragments that belong in ``files``, each with its ``slot``, ``shard`` and ``offset``.

    The Python UDF receives only each document's stream offsets and returns its slots. Spark slices the token ids.
    """
    layout = shard_set.layout
    bytes_per_id = np.dtype(shard_set.dtype).itemsize

    @F.arrow_udf("array<struct<shard: int, slot: bigint, sequence: bigint>>")
    def assign_slots(starts: pa.Array, ends: pa.Array) -> pa.Array:
        first_sequences = starts.to_numpy() // layout.sequence_length
        counts = (ends.to_numpy() - 1) // layout.sequence_length - first_sequences + 1
        sequences = arrays.ranges(first_sequences, counts)
        slots = permute_indices(sequences, shard_set.sequences, layout.key)
        shard_ids = (slots // layout.sequences_per_shard).astype(np.int32)
        in_range = (shard_ids >= files.start) & (shard_ids < files.stop)
        assignments = pa.record_batch(
            {"shard": shard_ids, "slot": slots, "sequence": sequences}
        ).filter(in_range)
        return pa.ListArray.from_arrays(
            arrays.lengths_to_offsets(in_range)[arrays.lengths_to_offsets(counts)],
            assignments.to_struct_array(),
        )

    def build_fragment(ids: Column, assignment: Column) -> Column:
        relative_start = F.col("start") - assignment.sequence * layout.sequence_length
        slice_start = F.greatest(-relative_start, F.lit(0))
        slice_end = F.least(layout.sequence_length - relative_start, F.col("length"))
        fragment_ids = F.substring(
            ids,
            (bytes_per_id * slice_start + 1).cast("int"),
            (bytes_per_id * (slice_end - slice_start)).cast("int"),
        )
        return assignment.withField("offset", relative_start + slice_start).withField(
            "ids", fragment_ids
        )

    fragments = once(
        F.col("ids"),
        lambda ids: F.transform(
            "places", lambda assignment: build_fragment(ids, assignment)
        ),
    )
    assigned_df = tokens_df.withColumn(
        "places", assign_slots("start", F.col("start") + F.col("length"))
    )
    return assigned_df.select("doc_id", F.inline(fragments))


def _write_shard_files(
    fragments_df: DataFrame, shard_set: ShardSet, num_shards: int
) -> DataFrame:
    """Write each slot range to a shard file and return one index row per sequence."""
    sequence_length = shard_set.layout.sequence_length

    def write_shard(rows: pa.Table) -> pa.Table:
        rows = arrays.sort_table(rows, "slot", "offset")
        slot_starts = np.flatnonzero(arrays.mark_run_starts(rows["slot"].to_numpy()))
        slot_bounds = np.append(slot_starts, len(rows))
        slot_metadata = rows.select(["slot", "shard", "sequence"]).take(slot_starts)
        data, offsets = arrays.get_bytes_and_offsets(rows["ids"].combine_chunks())
        records = np.full(
            (len(slot_starts), sequence_length),
            shard_set.layout.end_id,
            shard_set.dtype,
        )
        token_counts = np.diff(offsets[slot_bounds]) // records.itemsize
        records[np.arange(sequence_length) < token_counts[:, None]] = data.view(
            shard_set.dtype
        )
        _write_atomically(
            shard_set.folder,
            _shard_file_name(rows["shard"][0].as_py()),
            records.tobytes(),
        )
        return pa.table(
            {
                "slot": slot_metadata["slot"],
                "shard": slot_metadata["shard"],
                "byte_offset": np.arange(len(slot_starts)) * shard_set.stride,
                "sequence": slot_metadata["sequence"],
                "n_tokens": token_counts,
                "ids_crc32": [zlib.crc32(record) for record in records],
                "doc_ids": pa.ListArray.from_arrays(
                    slot_bounds, rows["doc_id"].combine_chunks()
                ),
            }
        )

    return group_by_shard(fragments_df, num_shards).applyInArrow(
        write_shard, _INDEX_SCHEMA
    )


def _storage(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        _ARROW_SCHEMES.get(scheme, scheme) + colon + rest
    )


def _check_writable(spark: SparkSession, target: HadoopDirectory) -> None:
    """Write a marker file from an executor, so that an unwritable target fails before any text is read."""
    uri = target.address()

    def write_marker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _write_atomically(uri, _STARTED, b"")
        yield from batches

    spark.range(0, 1, numPartitions=1).mapInArrow(write_marker, "id bigint").collect()
    if not target.has(_STARTED):
        raise OSError(f"{uri} is not the same folder for the executors.")


def _shard_file_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write_atomically(folder: str, name: str, content: bytes) -> None:
    """Write to a unique temporary file and rename it, so that a failed attempt never leaves a partial output file."""
    fs, path = _storage(folder)
    fs.create_dir(path)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(content)
    fs.move(temp_path, f"{path}/{name}")

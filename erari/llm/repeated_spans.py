"""Exact substring deduplication with suffix arrays: remove every span that occurs in an earlier document.

Comparing the suffix arrays of all pairs of shards would take quadratic time, so text is first
partitioned by content. A *window* is a substring of the configured length. Its *anchor* (minimizer) is
the smallest hash among its substrings of about half that length, so equal windows have equal anchors.
An *excerpt* is a run of consecutive windows with the same anchor.

1. Count anchors globally. An excerpt with a unique anchor cannot be a duplicate and is not shuffled.
2. Deduplicate the other excerpts within each shard and send them to the shard that owns their anchor.
   Windows of a hot anchor are routed individually by their own hashes, so common passages cause no skew.
3. Each owner builds suffix and longest common prefix (LCP) arrays over its input, shard by shard, merges
   them by binary search, and responds with the windows that occur in a document with a smaller id.

Hashes are used only for routing. Windows are compared by their bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import (
    limit_arrow_batches,
    releasing_shuffles,
    text_key,
    text_or_empty,
)
from erari.llm.shards import (
    MESSAGE_SCHEMA,
    group_by_shard,
    lookup_global_counts,
    route_messages,
    count_shuffle_hops,
    pack_messages,
    compute_shard_count,
    count_hashes_globally,
    unpack_messages,
    with_shard,
)
from erari.llm.suffix_arrays import find_first_occurrences
from erari.operators.reshape import union_all
from erari.workspace import materialize

_EXCERPT_DTYPE = np.dtype(
    [("start", "i8"), ("windows", "i8"), ("doc_id", "i8"), ("anchor", "u8")]
)
_SPANS_SCHEMA = "doc_id bigint, text_key bigint, start bigint, end bigint"
_ANCHOR_SLICE_SIZE = 1 << 15


@dataclass(frozen=True)
class SpanSearchConfig:
    """The minimum ``length`` of a repeated span in bytes, plus tuning parameters that never affect the result."""

    length: int = 50
    # Sizes of one piece of a long document, of all pieces in one task, and of one suffix array.
    piece_bytes: int = 256 << 10
    shard_bytes: int = 4 << 20
    array_bytes: int = 512 << 10
    # An anchor with more excerpts than this is treated as a hot key.
    crowd: int = 2048

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 4096:
            raise ValueError("A repeat must be 8 to 4096 bytes long.")

    @property
    def anchor_octets(self) -> int:
        return max(1, self.length // 16)

    @property
    def reach(self) -> int:
        """The number of anchor positions in a window, which is also the maximum number of windows per excerpt."""
        return self.length - 8 * self.anchor_octets + 1

    @property
    def question(self) -> np.dtype:
        content = [("windows", "<u2"), ("text", "u1", (self.length + self.reach - 1,))]
        return np.dtype([("start", "<u4"), ("doc_id", "<i8"), ("content", content)])

    @property
    def answer(self) -> np.dtype:
        return np.dtype(
            [("start", "<u4"), ("repeated", "u1", ((self.reach + 7) // 8,))]
        )


def remove_repeated_spans(
    documents: DataFrame, config: SpanSearchConfig = SpanSearchConfig()
) -> DataFrame:
    """Remove from each ``text`` all bytes in a window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
    ``start`` and ``end`` UTF-8 byte offsets) and ``kept`` (the remaining bytes; a removal may split
    a multi-byte character). Windows are matched against the original input and never cross documents.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other, and rows
    with a null id are neither modified nor matched against. Very long texts are searched in full, in
    overlapping pieces. Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = documents.select(
        "doc_id",
        text_key().alias("text_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    n_shards = compute_shard_count(texts, config.shard_bytes)
    pieces = with_shard(
        _split_into_pieces(texts, config), n_shards, "doc_id", "text_key", "start"
    )
    anchor_counts = count_hashes_globally(
        pieces, n_shards, lambda rows: _Shard(rows, config).excerpts["anchor"]
    )

    def find_spans(rows: pa.Table, messages: pa.Table) -> pa.Table:
        shard = _Shard(rows, config)
        is_count = pc.field("is_count")
        shard.open_excerpts(
            lookup_global_counts(
                shard.excerpts["anchor"], n_shards, messages.filter(is_count)
            )
        )
        return shard.spans(
            unpack_messages(messages.filter(~is_count), config.answer)[0]
        )

    with releasing_shuffles(documents.sparkSession):
        responses = union_all(
            _exchange_excerpts(pieces, anchor_counts, n_shards, config, i)
            for i in range(count_shuffle_hops(n_shards))
        )
        all_messages = anchor_counts.withColumn("is_count", F.lit(True)).union(
            responses.withColumn("is_count", F.lit(False))
        )
        spans = (
            group_by_shard(pieces, n_shards)
            .cogroup(group_by_shard(all_messages, n_shards))
            .applyInArrow(find_spans, _SPANS_SCHEMA)
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        document_spans = materialize(
            spans.groupBy("doc_id", "text_key").agg(sorted_spans.alias("spans"))
        )
    return (
        texts.join(document_spans, ["doc_id", "text_key"], "left")
        .select(
            "doc_id",
            F.length("text").cast("bigint").alias("n_bytes"),
            _remove_spans("text", "spans").alias("cut"),
        )
        .select("doc_id", "n_bytes", "cut.*")
    )


def _exchange_excerpts(
    pieces: DataFrame,
    anchor_counts: DataFrame,
    n_shards: int,
    config: SpanSearchConfig,
    pass_index: int,
) -> DataFrame:
    """Send excerpts to their owner shards and materialize the responses.

    Messages that are shuffled twice use twice the space, so in that case each pass queries half of the owners.
    """

    def build_requests(rows: pa.Table, counts: pa.Table) -> pa.Table:
        shard = _Shard(rows, config)
        excerpts = shard.open_excerpts(
            lookup_global_counts(shard.excerpts["anchor"], n_shards, counts)
        )
        excerpts = excerpts.compress(
            excerpts["anchor"] % n_shards * count_shuffle_hops(n_shards) // n_shards
            == pass_index
        )
        return pack_messages(
            rows, n_shards, excerpts["anchor"] % n_shards, shard.questions(excerpts)
        )

    def handle_requests(messages: pa.Table) -> pa.Table:
        return pack_messages(
            messages,
            n_shards,
            *_build_responses(*unpack_messages(messages, config.question), config),
        )

    requests = (
        group_by_shard(pieces, n_shards)
        .cogroup(group_by_shard(anchor_counts, n_shards))
        .applyInArrow(build_requests, MESSAGE_SCHEMA)
    )
    responses = group_by_shard(
        route_messages(requests, n_shards, config.question), n_shards
    ).applyInArrow(handle_requests, MESSAGE_SCHEMA)
    return materialize(route_messages(responses, n_shards, config.answer))


def _split_into_pieces(texts: DataFrame, config: SpanSearchConfig) -> DataFrame:
    """Split texts into overlapping pieces so that each window is contained in exactly one piece."""
    last_window_start = F.length("text") - config.length
    starts = F.when(
        last_window_start >= 0,
        F.sequence(F.lit(0), last_window_start, F.lit(config.piece_bytes)),
    )
    return (
        texts.dropna(subset=["doc_id"])
        .withColumn("start", F.explode(starts))
        .withColumn(
            "text",
            F.substring(
                "text", F.col("start") + 1, config.piece_bytes + config.length - 1
            ),
        )
        .withColumn("doc_id", F.col("doc_id").cast("bigint"))
    )


class _Shard:
    """One shard's pieces, concatenated in ascending ``doc_id`` order. The layout is deterministic across passes."""

    def __init__(self, pieces: pa.Table, config: SpanSearchConfig):
        self.search = config
        self.pieces = arrays.sort_table(pieces, "doc_id", "text_key", "start")
        self.data, self.offsets = arrays.get_bytes_and_offsets(
            self.pieces["text"].combine_chunks()
        )
        self.excerpts = _split(self._anchor_runs(), config.reach)
        # One (duplicate excerpts, their first occurrences) pair per deduplication step.
        self.copies: list[tuple[np.ndarray, np.ndarray]] = []

    def open_excerpts(self, counts: np.ndarray) -> np.ndarray:
        """Return the distinct excerpts to look up, given each anchor's count. ``anchor`` determines the owner shard."""
        is_hot = counts > self.search.crowd
        windows = self._distinct(_split(self._distinct(self.excerpts[is_hot]), 1))
        data = self.data.tobytes()
        length = self.search.length
        windows["anchor"] = [
            xxhash.xxh3_64_intdigest(data[start : start + length])
            for start in windows["start"].tolist()
        ]
        return np.concatenate(
            [self._distinct(self.excerpts[(counts > 1) & ~is_hot]), windows]
        )

    def questions(self, excerpts: np.ndarray) -> np.ndarray:
        requests = np.empty(len(excerpts), self.search.question)
        content = requests["content"]
        requests["start"], requests["doc_id"] = excerpts["start"], excerpts["doc_id"]
        content["windows"] = excerpts["windows"]
        valid_mask = _valid_byte_mask(content, self.search)
        width = valid_mask.shape[1]
        content["text"] = (
            sliding_window_view(np.pad(self.data, (0, width)), width)[excerpts["start"]]
            * valid_mask
        )
        return requests

    def spans(self, responses: np.ndarray) -> pa.Table:
        """Return the spans to remove from each piece, given the responses for :meth:`open_excerpts`."""
        is_repeated = np.zeros(len(self.data), bool)
        excerpt_indices, window_indices = np.nonzero(
            np.unpackbits(responses["repeated"], axis=1)
        )
        is_repeated[responses["start"][excerpt_indices] + window_indices] = True
        for duplicates, originals in reversed(self.copies):
            is_later = np.repeat(
                originals["doc_id"] < duplicates["doc_id"], duplicates["windows"]
            )
            is_original_repeated = is_repeated[
                arrays.ranges(originals["start"], duplicates["windows"])
            ]
            is_repeated[arrays.ranges(duplicates["start"], duplicates["windows"])] = (
                is_later | is_original_repeated
            )
        starts, ends = arrays.find_covered_runs(is_repeated, self.search.length)
        piece_indices = np.searchsorted(self.offsets, starts, "right") - 1
        shift = (
            self.pieces["start"].to_numpy()[piece_indices] - self.offsets[piece_indices]
        )
        documents = self.pieces.select(["doc_id", "text_key"]).take(piece_indices)
        return documents.append_column("start", [starts + shift]).append_column(
            "end", [ends + shift]
        )

    def _anchor_runs(self) -> np.ndarray:
        """Return the maximal runs of windows that share the same piece and anchor."""
        step = _ANCHOR_SLICE_SIZE
        length = self.search.length
        chunks = (
            self.data[start : start + step + length - 1]
            for start in range(0, len(self.data) - length + 1, step)
        )
        anchors = np.concatenate(
            [_compute_anchors(chunk, self.search) for chunk in chunks]
        )
        is_run_start = arrays.mark_run_starts(anchors)
        is_run_start[self.offsets[:-1]] = True
        starts = np.flatnonzero(is_run_start)
        piece_indices = np.searchsorted(self.offsets, starts, "right") - 1
        runs = np.empty(len(starts), _EXCERPT_DTYPE)
        runs["start"], runs["anchor"] = starts, arrays.mix_hash64(anchors[starts])
        runs["windows"] = (
            np.minimum(
                np.append(starts[1:], len(anchors)),
                self.offsets[piece_indices + 1] - length + 1,
            )
            - starts
        )
        runs["doc_id"] = self.pieces["doc_id"].to_numpy()[piece_indices]
        return runs.compress(runs["windows"] > 0)

    def _distinct(self, excerpts: np.ndarray) -> np.ndarray:
        """Deduplicate excerpts by content, keeping the first occurrence and recording the rest in ``self.copies``."""
        codes, is_first = _factorize_contents(self.questions(excerpts)["content"])
        originals = excerpts.compress(is_first)
        self.copies.append(
            (excerpts.compress(~is_first), originals.take(codes[~is_first]))
        )
        return originals


def _compute_anchors(data: np.ndarray, config: SpanSearchConfig) -> np.ndarray:
    """Compute the anchor of each window of ``data`` using a sliding minimum whose span doubles at each step."""
    min_hashes = arrays.hash_windows(
        arrays.read_uint64_windows(data)[: len(data) - 7].copy(),
        config.anchor_octets,
        step=8,
    )
    span = 1
    while span < config.reach:
        step = min(span, config.reach - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes


def _split(excerpts: np.ndarray, max_windows: int) -> np.ndarray:
    counts = -(-excerpts["windows"] // max_windows)
    parts = np.repeat(excerpts, counts)
    offsets = arrays.ranges(0, counts) * max_windows
    parts["start"] += offsets
    parts["windows"] = np.minimum(parts["windows"] - offsets, max_windows)
    return parts


def _valid_byte_mask(contents: np.ndarray, config: SpanSearchConfig) -> np.ndarray:
    return (
        np.arange(contents["text"].shape[1], dtype=np.uint16)
        < (contents["windows"] + config.length - 1)[:, None]
    )


def _factorize_contents(contents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode contents in order of appearance, returning the codes and a mask of first occurrences."""
    codes = (
        arrays.to_binary_array(contents, np.arange(len(contents) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    return codes, arrays.mark_run_starts(np.maximum.accumulate(codes))


def _build_responses(
    requests: np.ndarray, senders: np.ndarray, config: SpanSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Build an owner shard's responses: the sender and a per-window bitmask for each excerpt with repeated windows."""
    order = np.argsort(requests["doc_id"])
    requests = requests.take(order)
    senders = senders[order]
    codes, is_first = _factorize_contents(requests["content"])
    distinct = requests.compress(is_first)
    contents = distinct["content"]
    window_counts = distinct["content"]["windows"].astype(np.int64)
    text = contents["text"][_valid_byte_mask(contents, config)]
    first_doc_ids = np.full((len(distinct), config.reach), np.iinfo(np.int64).max)
    first_doc_ids[np.arange(config.reach) < window_counts[:, None]] = (
        find_first_occurrences(
            text,
            window_counts + config.length - 1,
            distinct["doc_id"],
            config.length,
            config.array_bytes,
        )
    )
    responses = np.empty(len(requests), config.answer)
    responses["start"] = requests["start"]
    responses["repeated"] = np.packbits(
        first_doc_ids[codes] < requests["doc_id"][:, None], axis=1
    )
    has_repeats = responses["repeated"].any(axis=1)
    return senders[has_repeats], responses.compress(has_repeats)


def _remove_spans(text_col: str, spans_col: str) -> Column:
    """Merge a text's sorted spans where they overlap or are adjacent, and return them with the bytes outside them."""

    @F.arrow_udf("spans array<struct<start: bigint, end: bigint>>, kept binary")
    def merge_and_remove(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        merged = [list(_merge_spans(spans or [])) for spans in span_lists.to_pylist()]
        remaining = pa.array(
            (
                _get_bytes_outside_spans(text.as_py(), spans)
                for text, spans in zip(texts, merged)
            ),
            texts.type,
        )
        return pa.StructArray.from_arrays(
            [pa.array(merged, span_lists.type), remaining], ["spans", "kept"]
        )

    return merge_and_remove(text_col, spans_col)


def _merge_spans(spans: list[dict]) -> Iterator[dict]:
    current = None
    for span in spans:
        if current and span["start"] <= current["end"]:
            current["end"] = max(current["end"], span["end"])
        else:
            yield (current := span)


def _get_bytes_outside_spans(text: bytes, spans: list[dict]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends))

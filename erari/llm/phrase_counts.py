"""Counting candidate phrases in a corpus that is tokenized once and then scanned many times.

The corpus is stored as *blocks*: a few megabytes of text in one language, dictionary-encoded as a
vocabulary and word ids. Candidate phrases are broadcast as a :class:`Sieve`, a Bloom filter whose size
is bounded regardless of the number of phrases. False positives are counted exactly like any other
phrase, so they add work but never change a count.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches
from erari.llm.words import split_words
from erari.workspace import materialize

# Phrases never span a PHRASE_ENDS character. SPACES only separate words.
PHRASE_ENDS, SPACES = b".,;:!?\n\v\f\r", b" \t"

_BLOCK_BYTES = 2 << 20
# Sentinel word id that marks a text segment boundary within a block. Its key is 0.
_GAP = -1
_BITS_PER_KEY = 64
# Cap the Bloom filter at 2**28 bits (32 MB).
_WIDEST_SIEVE = 28


def hash_phrase(lang: Column | str, words: Column) -> Column:
    """Return the 64-bit rolling hash of a word array in a language. Tasks derive the same hash from word keys."""
    initial = F.lit(0).cast("bigint")
    return F.aggregate(
        words,
        initial,
        lambda key, word: derive_prefix_key(key).bitwiseXOR(F.xxhash64(lang, word)),
    )


def derive_prefix_key(key: Column | str) -> Column:
    """Return a phrase key's contribution to the keys of phrases that extend it by one word."""
    return F.shiftleft(key, 1)


@dataclass(frozen=True)
class Sieve:
    """A broadcast single-hash Bloom filter, indexed by the top ``width`` bits of a key."""

    bits: Broadcast
    width: int

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> "Sieve":
        """Build a filter containing every ``key`` in a DataFrame of about ``count`` rows."""
        width = min((_BITS_PER_KEY * max(count, 1)).bit_length(), _WIDEST_SIEVE)
        bit_index = F.shiftrightunsigned("key", 64 - width)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), (bit_index % 64).cast("int")
        )
        bitmap_chunks = (
            keys.groupBy(F.shiftright(bit_index, 6).cast("int"))
            .agg(F.bit_or(bit_mask))
            .toArrow()
        )
        bits = np.zeros(1 << width - 6, "<i8")
        bits[bitmap_chunks[0].to_numpy()] = bitmap_chunks[1].to_numpy()
        return cls(keys.sparkSession.sparkContext.broadcast(bits.view(np.uint8)), width)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        bit_indices = (keys.view(np.uint64) >> 64 - self.width).view(np.int64)
        return (
            self.bits.value.take(bit_indices >> 3) >> (bit_indices & 7).astype(np.uint8)
            & 1
        ).view(bool)

    def __enter__(self) -> "Sieve":
        return self

    def __exit__(self, *_: object) -> None:
        self.bits.destroy()


@dataclass(frozen=True)
class WordBlocks:
    """Dictionary-encoded text blocks: ``lang``, a ``vocabulary`` with its ``keys`` and ``counts``, and word ``ids``."""

    blocks: DataFrame

    @classmethod
    def of(cls, texts: DataFrame) -> "WordBlocks":
        """Tokenize ``(lang, text)`` rows into words, lowercasing ASCII letters only. ``lang`` must not be null."""

        def tokenize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for lang, rows in arrays.iter_groups(batch, "lang"):
                    yield from (
                        _block(lang, chunk)
                        for chunk in arrays.iter_text_slices(rows["text"], _BLOCK_BYTES)
                    )

        limit_arrow_batches(texts.sparkSession)
        blocks = texts.mapInArrow(
            tokenize_partition,
            "lang string, vocabulary array<string>, counts array<int>, ids binary",
        )
        keyed = blocks.withColumn(
            "keys", F.transform("vocabulary", lambda word: F.xxhash64("lang", word))
        )
        return cls(materialize(keyed, compression="zstd"))

    def where(self, condition: Column) -> "WordBlocks":
        return WordBlocks(self.blocks.filter(condition))

    def totals(self) -> DataFrame:
        """Return the total word count ``n`` for each ``lang``."""
        block_counts = self.blocks.select("lang", F.explode("counts").alias("count"))
        return block_counts.groupBy("lang").agg(F.sum("count").alias("n"))

    def word_counts(self) -> DataFrame:
        """Return ``(lang, phrase, count)`` for all unigrams."""
        block_counts = self.blocks.select(
            "lang", F.inline(F.arrays_zip("vocabulary", "counts"))
        )
        return block_counts.groupBy("lang", F.col("vocabulary").alias("phrase")).agg(
            F.sum("counts").alias("count")
        )

    def extension_counts(self, prefix_filter: Sieve, length: int) -> DataFrame:
        """Return ``(stem, word, count)`` for phrases of ``length`` words whose proper prefixes all pass the filter.

        ``word`` is the key of the last word, and ``stem`` is the :func:`derive_prefix_key` of the preceding words.
        """

        def count_extensions(block: pa.StructScalar) -> Iterator[pa.Table]:
            scanner = _PhraseScanner(block, prefix_filter)
            keys, first_indices, counts = np.unique(
                scanner.extended_to(length), return_index=True, return_counts=True
            )
            last_word_keys = scanner.word_keys_at(length - 1)[first_indices]
            yield pa.table(
                {"stem": keys ^ last_word_keys, "word": last_word_keys, "count": counts}
            )

        block_counts = self._scanned(
            ["keys", "ids"], count_extensions, "stem bigint, word bigint, count bigint"
        )
        return block_counts.groupBy("stem", "word").agg(F.sum("count").alias("count"))

    def phrase_counts(self, phrases: Sieve, longest: int) -> DataFrame:
        """Return ``(lang, phrase, count, is_bound)`` for phrases of 2 to ``longest`` words.

        A phrase is included if it and all its prefixes pass the filter. Phrases are grouped by text
        rather than by hash. ``is_bound`` is true if a phrase is always preceded by the same word or
        always followed by the same word; these neighbours are compared by their keys.
        """
        neighbour_aggs = [
            (side, agg) for side in ("before", "after") for agg in ("min", "max")
        ]

        def count_phrases(block: pa.StructScalar) -> Iterator[pa.Table]:
            scanner = _PhraseScanner(block, phrases)
            for length in range(2, longest + 1):
                scanner.extended_to(length)
                scanner.sift()
                words = {
                    f"word_{i}": scanner.ids[scanner.starts + i] for i in range(length)
                }
                neighbours = {
                    "before": scanner.word_keys_at(-1),
                    "after": scanner.word_keys_at(length),
                }
                grouped = pa.table(words | neighbours).group_by(
                    list(words), use_threads=False
                )
                grouped = grouped.aggregate([([], "count_all"), *neighbour_aggs])
                phrase_texts = pc.binary_join_element_wise(
                    *(block["vocabulary"].values.take(grouped[name]) for name in words),
                    " ",
                )
                yield pa.table(
                    [
                        pa.repeat(block["lang"], len(grouped)),
                        phrase_texts,
                        *grouped.drop(list(words)).columns,
                    ],
                    column_names,
                )

        def is_constant(side: str) -> Column:
            return (F.min(f"{side}_min") == F.max(f"{side}_max")) & (
                F.min(f"{side}_min") != 0
            )

        column_names = ["lang", "phrase", "count", *map("_".join, neighbour_aggs)]
        schema = ", ".join(
            f"{name} {'string' if name in column_names[:2] else 'bigint'}"
            for name in column_names
        )
        return (
            self._scanned(["lang", "vocabulary", "keys", "ids"], count_phrases, schema)
            .groupBy("lang", "phrase")
            .agg(
                F.sum("count").alias("count"),
                (is_constant("before") | is_constant("after")).alias("is_bound"),
            )
        )

    def _scanned(
        self,
        columns: list[str],
        read: Callable[[pa.StructScalar], Iterator[pa.Table]],
        schema: str,
    ) -> DataFrame:
        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch.to_struct_array():
                    for table in read(block):
                        yield from table.to_batches()

        return self.blocks.select(*columns).mapInArrow(scan_partition, schema)


def _block(lang: pa.Scalar, texts: pa.Array) -> pa.RecordBatch:
    data, offsets = arrays.get_bytes_and_offsets(texts)
    lowercased = data.tobytes().lower()
    phrase_ends = np.flatnonzero(
        np.frombuffer(
            lowercased.translate(bytes(byte in PHRASE_ENDS for byte in range(256))),
            bool,
        )
    )
    segments = arrays.to_binary_array(
        np.frombuffer(lowercased, np.uint8),
        np.sort(np.concatenate([offsets, phrase_ends])),
    )
    words = split_words(segments, SPACES + PHRASE_ENDS)
    ids = np.insert(
        words.ids.astype("<i4"),
        arrays.lengths_to_offsets(words.counts[words.counts > 0]),
        _GAP,
    )
    counts = np.bincount(words.ids).astype(np.int32)
    list_offsets = [0, len(words.vocabulary)]
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, 1),
            "vocabulary": pa.ListArray.from_arrays(
                list_offsets, words.vocabulary.cast(pa.string())
            ),
            "counts": pa.ListArray.from_arrays(list_offsets, counts),
            "ids": pa.array([ids.tobytes()], pa.binary()),
        }
    )


class _PhraseScanner:
    """Tracks the ``starts`` and ``keys`` of a block's equal-length phrases, extending those that pass a filter."""

    def __init__(self, block: pa.StructScalar, bloom_filter: Sieve):
        self.sieve, self.length = bloom_filter, 1
        self.ids = np.frombuffer(block["ids"].as_buffer(), "<i4")
        self.word_keys = np.append(block["keys"].values.to_numpy(), 0)
        self.starts = np.flatnonzero(
            np.append(bloom_filter.passes(self.word_keys[:-1]), False).take(self.ids)
        )
        self.keys = self.word_keys_at(0)

    def word_keys_at(self, offset: int) -> np.ndarray:
        return self.word_keys.take(self.ids.take(self.starts + offset))

    def sift(self) -> None:
        self._keep(self.sieve.passes(self.keys))

    def extended_to(self, length: int) -> np.ndarray:
        """Extend the phrases to ``length`` words, filtering at each intermediate length, and return their keys."""
        while self.length < length:
            self._keep(self.ids.take(self.starts + self.length) != _GAP)
            self.keys = (self.keys << 1) ^ self.word_keys_at(self.length)
            self.length += 1
            if self.length < length:
                self.sift()
        return self.keys

    def _keep(self, mask: np.ndarray) -> None:
        self.starts, self.keys = self.starts[mask], self.keys[mask]

"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library.

Byte-level BPE never merges a word with the whitespace, period or comma that follows it. A text can
therefore be split at those boundaries into *chunks* whose ids are simply concatenated, so a task
only tokenizes each distinct chunk once. Other tokenizer types receive the full texts.
"""

import codecs
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from erari.llm import arrays

_SLICE_BYTES = 4 << 20
_MAX_CACHED_CHUNKS = 1 << 20
_MAX_CACHED_BYTES = 32 << 20
_BYTES_PER_CALL = 512
# A plain word is a space followed by UTF-8 Latin or Cyrillic letters. The pre-tokenizer never splits one.
_PLAIN_WORD_PATTERN = r"\A (?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC9\xD0\xD1][\x80-\xBF])+\z"
# Matches the bytes of a token that could span two adjacent plain words.
_CROSS_WORD_RE = re.compile(r"(?:[A-Za-z]|(?<!\xC2)[\x80-\xBF]) ")


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition broadcast to the executors. The file only needs to be readable on the driver."""

    definition: Broadcast
    size: int
    in_chunks: bool

    @classmethod
    def load(
        cls, spark: SparkSession, file_name: str, folder: str | None = None
    ) -> "Vocabulary":
        """Load a tokenizer JSON file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        definition = Path(folder or os.environ["TOKENIZER_DIR"], file_name).read_text(
            encoding="utf-8"
        )
        size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        return cls(
            spark.sparkContext.broadcast(definition),
            size,
            _supports_chunking(json.loads(definition)),
        )


def _supports_chunking(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        (pre_tokenizer.get("type"), model.get("type"), definition["normalizer"])
        == ("ByteLevel", "BPE", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or re.search("[^!-~]|[A-Za-z][.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


class Encoder:
    """A per-task tokenizer that caches the token ids of previously seen chunks.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self, vocabulary: Vocabulary, end_id: int, special_as_text: bool = False
    ):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition.value)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._encode = self._by_chunks if vocabulary.in_chunks else self._one_by_one
        self._end_id = end_id
        # A byte-level token string has one character per byte.
        token_to_id = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(vocabulary.size, np.int64)
        self._token_bytes[list(token_to_id.values())] = [
            len(token) for token in token_to_id
        ]
        self._of_plain_words = (
            self._unsplit
            if vocabulary.in_chunks and self._needs_no_split()
            else self._split
        )
        self._forget()

    def documents(
        self, batch: pa.RecordBatch | pa.Table
    ) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
        """Tokenize ``text`` in slices, yielding ``(rows, ids, counts)`` with the end id appended to each document."""
        offset = 0
        for texts in arrays.iter_text_slices(batch["text"], _SLICE_BYTES):
            ids, counts = self._encode(texts)
            yield batch.slice(offset, len(texts)), np.insert(
                ids, np.cumsum(counts), self._end_id
            ), counts + 1
            offset += len(texts)

    def _forget(self) -> None:
        self._chunks = self._chunk_ids = pa.array([], pa.large_binary())

    def _one_by_one(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for text in texts.to_pylist():
            token_ids = self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            ids += token_ids
            counts.append(len(token_ids))
        return np.array(ids, np.int32), np.array(counts, np.int64)

    def _by_chunks(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(_is_space_or_newline(data[2:])) + 2
        punct_offsets = (
            np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
        )
        is_boundary[space_offsets[_ends_word(data, space_offsets)]] = is_boundary[
            punct_offsets[_is_ascii_letter(data[punct_offsets - 1])]
        ] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = arrays.to_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = arrays.get_bytes_and_offsets(
            self._recalled(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.int32),
            np.diff(id_offsets[np.searchsorted(boundaries, offsets)]) // 4,
        )

    def _recalled(self, chunks: pa.Array) -> pa.Array:
        """Look up the token ids of distinct chunks in the cache, tokenizing and caching any misses."""
        if (
            len(self._chunks) > _MAX_CACHED_CHUNKS
            or self._chunk_ids.nbytes > _MAX_CACHED_BYTES
        ):
            self._forget()
        input_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        cache_misses = chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(cache_misses)
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._chunk_ids = pa.concat_arrays(
            [self._chunk_ids, self._ids_of_chunks(cache_misses)]
        )
        return self._chunk_ids.take(cache_indices)

    def _ids_of_chunks(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each chunk packed into one binary value.

        Chunks that start with whitespace and end with a word can be concatenated, which saves most
        tokenizer calls. Most of these are plain words, which can also skip pre-tokenization.
        """
        data, offsets = arrays.get_bytes_and_offsets(chunks)
        can_concat = (
            _is_space_or_newline(data[offsets[:-1]])
            & (np.diff(offsets) > 1)
            & _ends_word(data, offsets[1:])
        )
        is_plain_word = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        standalone_ids, counts = self._one_by_one(chunks.filter(~can_concat))
        ids_by_kind = [
            arrays.to_binary_array(standalone_ids, arrays.lengths_to_offsets(counts)),
            self._strung_together(
                chunks.filter(can_concat & ~is_plain_word), self._split
            ),
            self._strung_together(chunks.filter(is_plain_word), self._of_plain_words),
        ]
        order = np.argsort(can_concat.astype(np.int8) + is_plain_word, kind="stable")
        return pa.concat_arrays(ids_by_kind).take(np.argsort(order, kind="stable"))

    def _strung_together(
        self, chunks: pa.Array, encode: Callable[[pa.Array], np.ndarray]
    ) -> pa.Array:
        """Encode chunks in concatenated batches, then split the ids per chunk using token byte lengths."""
        data, offsets = arrays.get_bytes_and_offsets(chunks)
        batch_offsets = np.append(
            offsets[arrays.mark_run_starts(offsets // _BYTES_PER_CALL)], offsets[-1]
        )
        ids = encode(arrays.to_binary_array(data, batch_offsets))
        return arrays.to_binary_array(
            ids,
            np.searchsorted(arrays.lengths_to_offsets(self._token_bytes[ids]), offsets),
        )

    def _split(self, texts: pa.Array) -> np.ndarray:
        return self._one_by_one(texts)[0]

    def _unsplit(self, texts: pa.Array) -> np.ndarray:
        """Encode texts by applying the BPE merges directly to their bytes, skipping pre-tokenization."""
        unicode_to_byte = build_unicode_to_byte_map()
        tokenize = self._tokenizer.model.tokenize
        alphabet = "".join(map(chr, sorted(unicode_to_byte, key=unicode_to_byte.get)))
        mapped_texts = (
            codecs.charmap_decode(text, "strict", alphabet)[0]
            for text in texts.to_pylist()
        )
        return np.array(
            [
                token.id
                for mapped_text in mapped_texts
                for token in tokenize(mapped_text)
            ],
            np.int32,
        )

    def _needs_no_split(self) -> bool:
        """Return whether concatenated plain words encode to the same ids as they do individually."""
        tokens = "\n".join(
            self._tokenizer.get_vocab(with_added_tokens=False)
        ).translate(build_unicode_to_byte_map())
        return not self._tokenizer.model.ignore_merges and not _CROSS_WORD_RE.search(
            tokens
        )


def build_unicode_to_byte_map() -> dict[int, int]:
    """Map byte-level BPE code points to bytes.

    Visible Latin-1 bytes map to themselves. The other bytes use consecutive code points from U+0100.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return dict(zip(visible, visible)) | dict(
        enumerate(sorted(set(range(0x100)) - set(visible)), 0x100)
    )


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    lower_case = data | 0x20
    return (lower_case >= ord("a")) & (lower_case <= ord("z"))


def _ends_word(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return whether each position follows a known non-whitespace character: visible ASCII or U+00C0 to U+07FF."""
    last_byte = data[ends - 1]
    lead_byte = data[np.maximum(ends - 2, 0)]
    return ((last_byte > 0x20) & (last_byte < 0x7F)) | (
        (lead_byte >= 0xC3) & (lead_byte <= 0xDF)
    )

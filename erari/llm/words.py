"""Word tokenization. Splits on ASCII whitespace unless other separators are specified."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from erari.llm import arrays

WHITE_SPACE = b" \t\n\v\f\r"


def count_words(text: Column | str) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: ``ids`` holds flattened ``vocabulary`` indices, ``counts`` the words per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> TokenizedTexts:
    """Tokenize non-null texts into words. The vocabulary is a binary array."""
    empty = pa.scalar(b"", pa.large_binary())
    delimiter = pa.scalar(separators[:1], pa.large_binary())
    data, offsets = arrays.get_bytes_and_offsets(
        pc.binary_join_element_wise(texts.cast(pa.large_binary()), empty, delimiter)
    )
    raw = data.tobytes()
    word_mask = np.frombuffer(
        raw.translate(bytes(byte not in separators for byte in range(256))), bool
    )
    starts, ends = arrays.find_true_runs(word_mask)
    word_bytes = np.frombuffer(raw.translate(None, separators), np.uint8)
    words = arrays.to_binary_array(
        word_bytes, arrays.lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedTexts(
        words.dictionary,
        words.indices.to_numpy(),
        np.diff(np.searchsorted(starts, offsets)),
    )


def build_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each ASCII-lowercased text's sorted, distinct n-gram hashes (flattened) and the count per text."""
    shingle_sets = []
    for batch in arrays.iter_text_slices(texts):
        words = split_words(pc.ascii_lower(batch.view(pa.large_string())))
        # Zero-pad texts shorter than the n-gram size so that the whole text forms a single shingle.
        offsets = arrays.lengths_to_offsets(np.maximum(words.counts, ngram_size))
        padded = np.zeros(offsets[-1], np.uint64)
        padded[arrays.ranges(offsets[:-1], words.counts)] = words.hashes()
        shingles = arrays.mix_hash64(arrays.hash_windows(padded, ngram_size))
        for (start, end), word_count in zip(
            pairwise(offsets.tolist()), words.counts.tolist()
        ):
            text_shingles = np.sort(
                shingles[start : end - ngram_size + 1 if word_count else start]
            )
            shingle_sets.append(text_shingles[arrays.mark_run_starts(text_shingles)])
    return np.concatenate(shingle_sets), np.array(
        [len(shingle_set) for shingle_set in shingle_sets], np.int64
    )

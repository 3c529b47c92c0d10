"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

Character n-grams of length one to three are extracted from each word, lowercased and padded with a
space on both sides. A *profile* ranks the most frequent n-grams. The *out-of-place* distance of an
n-gram is the difference between its ranks in the document and language profiles, or the full profile
length if the language lacks it. The language with the smallest total distance is predicted.
"""

import math
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches, releasing_shuffles, wrap_in_struct
from erari.llm.ranking import top_n_per_group
from erari.workspace import materialize

UNDETERMINED = "und"

# A letter's code point fits in 18 bits, so a uint64 can pack three of them plus a row index below 1,024.
_LONGEST, _LETTER_BITS = 3, 18
_NGRAM_BITS = _LONGEST * _LETTER_BITS
_MAX_SLICE_ROWS = 1 << (64 - _NGRAM_BITS)
_SPACE = ord(" ")
_SLICE_BYTES = 1 << 18
_MATCH_SCHEMA = "distance bigint, lang string, largest_distance bigint"


@dataclass(frozen=True)
class LanguageProfiles:
    """The most frequent n-grams of each language, up to ``length`` per language.

    ``ngrams`` has columns ``lang``, ``ngram`` and a 1-based ``rank``. It is a regular DataFrame that
    can be saved and reloaded.
    """

    ngrams: DataFrame
    length: int


def fit_language_profiles(documents: DataFrame, length: int = 1000) -> LanguageProfiles:
    """Build profiles of each language's top ``length`` n-grams from ``(text, lang)`` rows.

    Texts are not truncated, and ties are broken by code point. Rows with a null ``lang`` or no words
    are skipped, duplicate rows all count, and other columns are ignored. Empty input yields no profiles.
    """

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in arrays.iter_groups(batch, "lang"):
                partials = [
                    _count_ngrams(_NormalizedTexts(texts), by_row=False)
                    for texts in _iter_slices(rows["text"])
                ]
                ngrams, inverse = np.unique(
                    np.concatenate([ngrams for _, ngrams, _ in partials]),
                    return_inverse=True,
                )
                counts = np.bincount(
                    inverse, np.concatenate([counts for *_, counts in partials])
                ).astype(np.int64)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(ngrams)),
                        "ngram": _decode_ngrams(ngrams),
                        "count": counts,
                    }
                )

    limit_arrow_batches(documents.sparkSession)
    counts = (
        documents.select(
            *(F.make_valid_utf8(name).alias(name) for name in ("lang", "text"))
        )
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, ngram string, count bigint")
        .groupBy("lang", "ngram")
        .agg(F.sum("count").alias("count"))
    )
    with releasing_shuffles(documents.sparkSession):
        return LanguageProfiles(
            materialize(
                top_n_per_group(counts, ["lang"], [F.desc("count")], "ngram", length)
            ),
            length,
        )


def with_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    document_ngrams: int = 400,
    ngrams_per_pass: int = 500_000,
) -> DataFrame:
    """Predict the language of each row's full ``text``, adding or replacing ``lang_pred`` and ``score``.

    The score is 1 if all n-gram ranks match and 0 if the language has none of the n-grams. A document
    profile keeps ranks up to ``document_ngrams``; equally frequent n-grams share their minimum rank.
    Ties between languages are broken by code point. The result is ``und`` with a score of 0 if the
    text is null or has no letters, or if there are no profiles. Rows are classified independently,
    and empty input yields empty output.

    About ``ngrams_per_pass`` profile entries are broadcast at a time. Larger profile sets need
    additional passes over the texts but produce the same result.
    """
    limit_arrow_batches(documents.sparkSession)
    num_passes = math.ceil(profiles.ngrams.count() / ngrams_per_pass)
    rows = wrap_in_struct(documents.drop("lang_pred", "score")).withColumn(
        "best", F.lit(None).cast(f"struct<{_MATCH_SCHEMA}>")
    )
    for pass_index in range(num_passes):
        pass_ngrams = profiles.ngrams.filter(
            F.pmod(F.xxhash64("lang"), F.lit(num_passes)) == pass_index
        )
        match = _find_nearest_language(
            F.make_valid_utf8("row.text"),
            LanguageProfiles(pass_ngrams, profiles.length),
            document_ngrams,
        )
        rows = (materialize(rows) if pass_index else rows).withColumn(
            "best", F.least("best", F.when(match.lang.isNotNull(), match))
        )
    return rows.select(
        "row.*",
        F.coalesce("best.lang", F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(
            1 - F.try_divide("best.distance", "best.largest_distance"), F.lit(0.0)
        ).alias("score"),
    )


def _find_nearest_language(
    text: Column, profiles: LanguageProfiles, document_ngrams: int
) -> Column:
    """Return a struct of the nearest ``lang``, its ``distance``, and the upper bound ``largest_distance``."""
    entries = profiles.ngrams.select("lang", "ngram", "rank").toArrow()
    profile_length = profiles.length
    vocabulary, vocab_indices = np.unique(
        _encode_ngrams(entries["ngram"]), return_inverse=True
    )
    languages = [
        (
            lang.as_py(),
            lang_entries["place"].to_numpy(),
            lang_entries["rank"].to_numpy(),
        )
        for lang, lang_entries in arrays.iter_groups(
            entries.append_column("place", [vocab_indices]), "lang"
        )
    ]
    broadcast_profiles = profiles.ngrams.sparkSession.sparkContext.broadcast(
        (vocabulary, languages)
    )

    def match_slice(normalized: _NormalizedTexts) -> pa.Array:
        vocabulary, languages = broadcast_profiles.value
        rows, ngrams, ranks = _build_document_profiles(normalized, document_ngrams)
        vocab_indices, is_known = arrays.search_sorted(ngrams, vocabulary)
        max_distances = profile_length * np.bincount(
            rows, minlength=len(normalized.lengths)
        )
        rows = rows[is_known]
        vocab_indices = vocab_indices[is_known]
        ranks = ranks[is_known]
        best_distances = max_distances + 1
        best_langs = np.full(len(max_distances), None, object)
        for lang, lang_indices, lang_ranks in languages:
            rank_lookup = np.full(len(vocabulary), -profile_length, np.int32)
            rank_lookup[lang_indices] = lang_ranks
            similarities = np.maximum(
                profile_length - np.abs(rank_lookup[vocab_indices] - ranks), 0
            )
            distances = max_distances - np.bincount(
                rows, similarities, len(max_distances)
            ).astype(np.int64)
            best_langs[(distances < best_distances) & normalized.has_letter] = lang
            best_distances = np.minimum(best_distances, distances)
        columns = {
            "distance": best_distances,
            "lang": pa.array(best_langs, pa.string()),
            "largest_distance": max_distances,
        }
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(_MATCH_SCHEMA)
    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [match_slice(_NormalizedTexts(chunk)) for chunk in _iter_slices(texts)]
        )

    return match_batch(text)


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    for chunk in arrays.iter_text_slices(texts, _SLICE_BYTES):
        yield from (
            chunk[start : start + _MAX_SLICE_ROWS]
            for start in range(0, len(chunk), _MAX_SLICE_ROWS)
        )


class _NormalizedTexts:
    """Lowercased, space-padded texts as code ``points``. Characters other than letters and marks become spaces."""

    def __init__(self, texts: pa.Array):
        empty, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
        padded = pc.binary_join_element_wise(
            empty, pc.utf8_lower(texts.view(pa.large_string())), empty, space
        )
        code_points = np.frombuffer(
            arrays.get_bytes_and_offsets(padded)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            "<u4",
        )
        alphabet = np.array([*range(128), *np.unique(code_points[code_points > 127])])
        categories = np.array(
            [unicodedata.category(chr(code_point))[0] for code_point in alphabet]
        )
        word_chars = alphabet[
            np.isin(categories, ["L", "M"]) & (alphabet >> _LETTER_BITS == 0)
        ]
        char_map = np.full(alphabet[-1] + 1, _SPACE, np.uint32)
        is_letter = np.zeros(alphabet[-1] + 1, bool)
        char_map[word_chars], is_letter[alphabet] = word_chars, categories == "L"
        self.lengths = pc.utf8_length(padded).to_numpy()
        self.points = np.append(
            char_map.take(code_points), np.full(_LONGEST - 1, _SPACE, np.uint32)
        )
        self.has_letter = np.logical_or.reduceat(
            is_letter.take(code_points), arrays.lengths_to_offsets(self.lengths)[:-1]
        )


def _count_windows(
    normalized: _NormalizedTexts, by_row: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted distinct three-character windows, prefixed by row index if ``by_row``, and their counts."""
    offsets = arrays.lengths_to_offsets(normalized.lengths)
    partials = []
    for start in range(0, offsets[-1], 4 * _SLICE_BYTES):
        end = min(start + 4 * _SLICE_BYTES, offsets[-1])
        windows = (
            arrays.lengths_to_row_indices(np.diff(offsets.clip(start, end))) * by_row
        ).view(np.uint64)
        for step in range(_LONGEST):
            windows <<= _LETTER_BITS
            windows |= normalized.points[start + step : end + step]
        partials.append(np.unique(windows, return_counts=True))
    if len(partials) == 1:
        return partials[0]
    windows, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(windows)
    return _sum_by_sorted_key(windows[order], counts[order])


def _sum_by_sorted_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(arrays.mark_run_starts(keys))
    return keys[run_starts], np.add.reduceat(counts, run_starts)


def _count_ngrams(
    normalized: _NormalizedTexts, by_row: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-grams and counts. Shorter n-grams are window prefixes, so one sort covers all lengths."""
    keys, counts = _count_windows(normalized, by_row)
    partials = []
    for length in range(_LONGEST, 0, -1):
        ngrams = (keys << (_LONGEST - length) * _LETTER_BITS) & ((1 << _NGRAM_BITS) - 1)
        first_char = ngrams >> 2 * _LETTER_BITS
        second_char = (ngrams >> _LETTER_BITS) & ((1 << _LETTER_BITS) - 1)
        in_one_word = ((first_char > _SPACE) & (length < _LONGEST)) | (
            second_char > _SPACE
        )
        partials.append(
            (
                keys[in_one_word] >> length * _LETTER_BITS,
                ngrams[in_one_word],
                counts[in_one_word],
            )
        )
        keys, counts = _sum_by_sorted_key(keys >> _LETTER_BITS, counts)
    rows, ngrams, counts = map(np.concatenate, zip(*partials))
    return rows.view(np.int64), ngrams, counts


def _build_document_profiles(
    normalized: _NormalizedTexts, max_rank: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return row indices, n-grams and frequency ranks, keeping each document's ranks up to ``max_rank``."""
    rows, ngrams, counts = _count_ngrams(normalized, by_row=True)
    sort_keys = (rows << 32) - counts
    ranks = (
        np.searchsorted(np.sort(sort_keys), sort_keys)
        - arrays.lengths_to_offsets(np.bincount(rows))[rows]
        + 1
    )
    return rows[ranks <= max_rank], ngrams[ranks <= max_rank], ranks[ranks <= max_rank]


def _letter_shifts() -> np.ndarray:
    return np.arange(_LONGEST, dtype=np.uint64)[::-1] * _LETTER_BITS


def _encode_ngrams(ngrams: pa.ChunkedArray) -> np.ndarray:
    """Bit-pack n-grams into integers, zero-padding the shorter ones."""
    code_points = (
        np.array(ngrams.to_pylist(), f"<U{_LONGEST}").view("<u4").reshape(-1, _LONGEST)
    )
    return (code_points << _letter_shifts()).sum(axis=1)


def _decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    code_points = (ngrams[:, None] >> _letter_shifts()) & ((1 << _LETTER_BITS) - 1)
    return pa.array(
        code_points.astype("<u4").view(f"<U{_LONGEST}").ravel(), pa.string()
    )

"""Quality filtering based on how far a document's character and word distributions diverge from a language's.

Two base rules reject texts that are too short or too repetitive. The remaining documents are used to
build a *reference* per language: the relative frequencies of its most common words and of all other
words combined, and the median share of each character class, which is robust to junk documents. A
document is kept if both of its histograms are within a Jensen-Shannon distance threshold of the reference.

Otherwise it may match a *fallback* reference (``is_lent``), which is available to all documents, so a
wrong or missing ``lang`` is tolerated. To keep junk with its own ``lang`` from becoming a fallback, a
reference must have a prose-like character distribution, and a fallback also needs enough documents and
enough common-word coverage. None of these conditions depends on the other languages in the corpus.

Histograms of short texts are noisy, so the thresholds widen as texts get shorter, and a histogram
is not checked at all below a minimum length.
"""

import math
import string
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import zero_if_null
from erari.llm import arrays
from erari.llm.frames import limit_arrow_batches, releasing_shuffles, wrap_in_struct
from erari.llm.ranking import top_n_per_group
from erari.llm.words import TokenizedTexts, split_words
from erari.workspace import materialize

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "control",
)
# Ordinary sentence punctuation. Other ASCII punctuation is classified as symbols.
_PUNCTUATION = ".,;:?'\"()-"
_COUNTED_SYMBOLS = b"#*$%&|<>"
_WORD_STRIP_CHARS = string.punctuation + "¡¿«»‘’“”„…"

# Per-document character class shares are quantized into this many steps to compute the median.
_SHARE_STEPS = 500

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_REPORT_COLUMNS = (
    *_COUNT_COLUMNS,
    "base_failed",
    "kept",
    "character_distance",
    "word_distance",
    "nearest_lang",
)
# Field order matters: verdicts for the same text are compared as structs, and the smallest is used.
_VERDICT_SCHEMA = (
    "strain double, nearest_lang string, character_distance double, word_distance double, base_failed boolean, "
    f"kept boolean, {', '.join(f'{name} bigint' for name in _COUNT_COLUMNS)}"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances range from 0 to 1 and are the maximum allowed for a very long text."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_character_distance: float = 0.18
    max_word_distance: float = 0.25
    min_judged_characters: int = 100
    min_judged_words: int = 50
    common_words: int = 24
    # A reference requires this many words, and these median shares of lowercase letters and of plain characters.
    min_reference_words: int = 1000
    min_letter_share: float = 0.5
    min_plain_share: float = 0.85
    # A fallback reference requires this many documents, and common words that cover this share of all words.
    min_lending_documents: int = 10
    min_common_share: float = 0.1


def build_quality_report(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Evaluate each ``(doc_id, text, lang)`` row, by default against references built from the same rows.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank
    lines that duplicate an earlier one) and ``n_repeat_words`` (words in repeated windows);
    ``base_failed`` and ``kept``; and both distances to the reference for ``nearest_lang``.

    Null text has no words and fails, and long texts are never truncated. A document whose ``lang`` is
    null or has no reference must match a fallback reference. If there is none, only the base rules
    apply and the distances are null. Ties between references are broken by ascending ``lang``.
    Duplicate rows each get a result, other columns are ignored, and empty input returns no rows.

    References are broadcast in chunks of about ``bytes_per_pass``, with one pass per chunk.
    """
    evaluated = _evaluate_documents(documents, rules, references, bytes_per_pass)
    return evaluated.select(
        "row.doc_id", *(f"verdict.{name}" for name in _REPORT_COLUMNS)
    )


def filter_by_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
    bytes_per_pass: int = 16 << 20,
) -> DataFrame:
    """Return the rows that :func:`build_quality_report` marks as ``kept``, with all their columns."""
    return (
        _evaluate_documents(documents, rules, references, bytes_per_pass)
        .filter("verdict.kept")
        .select("row.*")
    )


def build_language_references(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Build one reference row per qualifying ``lang`` from all its documents that pass the base rules.

    Each row has the ``character_shares`` of ``CHARACTER_CLASSES``, the most common ``words`` (ties broken by
    code point), their ``word_shares`` followed by the share of all other words, and the fallback flag ``is_lent``.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, rows in arrays.iter_groups(batch, "lang"):
                counts = _compute_corpus_counts(rows["text"], rules)
                yield from counts.append_column(
                    "lang", pa.repeat(lang, len(counts))
                ).to_batches()

    def sum_counts(name: str) -> Column:
        return F.sum(F.when(item == name, count)).alias(f"all_{name}")

    def median_share(name: str) -> Column:
        return F.percentile(
            F.when(kind == name, item.try_cast("int")), 0.5, count
        ).alias(name)

    limit_arrow_batches(documents.sparkSession)
    kind, item, count, all_words = map(F.col, ("kind", "item", "count", "all_words"))
    total_share = sum(map(F.col, CHARACTER_CLASSES))
    texts = documents.select(
        *(F.make_valid_utf8(name).alias(name) for name in ("text", "lang"))
    ).dropna()
    with releasing_shuffles(documents.sparkSession):
        schema = "kind string, item string, count bigint, share double, is_leading boolean, lang string"
        partial_counts = materialize(texts.mapInArrow(count_batches, schema))
        languages = materialize(
            partial_counts.filter(kind != "word")
            .groupBy("lang")
            .agg(
                sum_counts("words"),
                sum_counts("documents"),
                *map(median_share, CHARACTER_CLASSES),
            )
            .filter(all_words >= rules.min_reference_words)
            .filter(F.col("letter") >= rules.min_letter_share * total_share)
            .filter(
                F.col("letter") + F.col("space") + F.col("punctuation")
                >= rules.min_plain_share * total_share
            )
        )
        top_words = (
            _find_top_words(
                partial_counts.filter(kind == "word"), languages, rules.common_words
            )
            .groupBy("lang")
            .agg(
                F.sort_array(F.collect_list(F.struct("rank", item, count))).alias(
                    "top"
                ),
                F.sum(count).alias("count"),
            )
        )
        word_counts = F.array_append("top.count", all_words - count)
        has_enough_documents = F.col("all_documents") >= rules.min_lending_documents
        return materialize(
            languages.join(top_words, "lang").select(
                "lang",
                F.array(
                    *(F.col(name) / total_share for name in CHARACTER_CLASSES)
                ).alias("character_shares"),
                F.col("top.item").alias("words"),
                F.transform(
                    word_counts, lambda word_count: word_count / all_words
                ).alias("word_shares"),
                (
                    has_enough_documents & (count >= rules.min_common_share * all_words)
                ).alias("is_lent"),
            )
        )


def jensen_shannon_distances(
    histograms: np.ndarray, shares: Sequence[float]
) -> np.ndarray:
    """Return the Jensen-Shannon distance (0 to 1) between each row of counts and the distribution ``shares``."""

    def entropy(distributions: np.ndarray) -> np.ndarray:
        return -(distributions * np.log2(np.maximum(distributions, 1e-300))).sum(
            axis=-1
        )

    p = histograms / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
    q = np.array(shares)
    return np.sqrt(np.maximum(entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2, 0))


def _find_top_words(counts: DataFrame, languages: DataFrame, n: int) -> DataFrame:
    """Return each language's exact top ``n`` words with ``count`` and ``rank``, without shuffling its vocabulary.

    The top words of each batch give a lower bound on the count of the n-th word. Any word that reaches
    this share of the language's words also reaches it in some batch, so only those candidates are aggregated.
    """

    def rank_words(df: DataFrame) -> DataFrame:
        totals = df.groupBy("lang", "item").agg(F.sum("count").alias("count"))
        return top_n_per_group(totals, ["lang"], [F.desc("count")], "item", n)

    nth_word = rank_words(counts.filter("is_leading")).filter(F.col("rank") == n)
    # Subtract 0.5 from the count so that rounding error cannot drop a word exactly at the threshold.
    min_share = ((zero_if_null("count") - 0.5) / F.col("all_words")).alias(
        "least_share"
    )
    thresholds = materialize(
        languages.join(nth_word, "lang", "left").select("lang", min_share)
    )
    candidates = counts.join(thresholds, "lang").filter(
        F.col("share") >= F.col("least_share")
    )
    return rank_words(
        counts.join(
            materialize(candidates.select("lang", "item").distinct()),
            ["lang", "item"],
            "left_semi",
        )
    )


def _evaluate_documents(
    documents: DataFrame,
    rules: QualityRules,
    references: DataFrame | None,
    bytes_per_pass: int,
) -> DataFrame:
    """Return each document as a ``row`` struct with its ``verdict``."""
    limit_arrow_batches(documents.sparkSession)
    references = (
        build_language_references(documents, rules)
        if references is None
        else references
    )
    total_bytes = (
        references.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 1
    )
    n_passes = math.ceil(total_bytes / bytes_per_pass)
    chunks = (
        references.filter(F.pmod(F.xxhash64("lang"), F.lit(n_passes)) == i)
        for i in range(n_passes)
    )
    evaluated = wrap_in_struct(documents).withColumn(
        "verdict", _compute_verdict(next(chunks), rules)
    )
    for chunk in chunks:
        evaluated = materialize(evaluated).withColumn(
            "verdict", F.least("verdict", _compute_verdict(chunk, rules))
        )
    return evaluated


@dataclass(frozen=True)
class _LanguageReference:
    """One language's reference. ``places`` holds its common words' indices in the vocabulary of all references."""

    lang: str
    character_shares: list[float]
    places: list[int]
    word_shares: list[float]
    is_lent: bool


def _compute_verdict(references: DataFrame, rules: QualityRules) -> Column:
    rows = sorted(
        references.select(
            "lang", "character_shares", "words", "word_shares", "is_lent"
        ).collect()
    )
    word_index = {
        word: i for i, word in enumerate({word for row in rows for word in row.words})
    }
    fields = [
        (lang, shares, [word_index[word] for word in words], *rest)
        for lang, shares, words, *rest in rows
    ]
    broadcast = references.sparkSession.sparkContext.broadcast(
        (pa.array(list(word_index), pa.large_string()), fields)
    )

    @F.arrow_udf(_VERDICT_SCHEMA)
    def evaluate_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
        words, fields = broadcast.value
        doc_langs = langs.to_numpy(zero_copy_only=False)
        offset = 0
        results = []
        lang_references = [_LanguageReference(*values) for values in fields]
        for chunk in arrays.iter_text_slices(texts):
            metrics = _TextMetrics(chunk, rules)
            columns = (
                metrics.verdicts(
                    lang_references, words, doc_langs[offset : offset + len(chunk)]
                )
                | metrics.counts
            )
            results.append(pa.record_batch(columns).to_struct_array())
            offset += len(chunk)
        return pa.concat_arrays(results)

    return evaluate_batch(F.make_valid_utf8("row.text"), F.make_valid_utf8("row.lang"))


class _TextMetrics:
    """Counts and histograms for a slice of texts."""

    def __init__(self, texts: pa.Array, rules: QualityRules):
        self.rules, self.words = rules, split_words(texts)
        self.row_of_word = arrays.lengths_to_row_indices(self.words.counts)
        vocabulary = self.words.vocabulary.view(pa.large_string())
        self.plain_words = pc.utf8_lower(pc.utf8_trim(vocabulary, _WORD_STRIP_CHARS))
        self.characters = _build_character_histograms(texts)
        data, offsets = arrays.get_bytes_and_offsets(texts)
        is_symbol = np.frombuffer(
            data.tobytes().translate(
                bytes(byte in _COUNTED_SYMBOLS for byte in range(256))
            ),
            bool,
        )
        character_offsets = arrays.lengths_to_offsets(
            pc.utf8_length(vocabulary).to_numpy()[self.words.ids]
        )
        repeat_counts = _count_repeated_words(self.words, rules.repeat_window)
        self.counts = {
            "n_words": self.words.counts,
            "word_chars": np.diff(
                character_offsets[arrays.lengths_to_offsets(self.words.counts)]
            ),
            "n_symbols": np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets)),
            "n_dup_lines": np.array(
                [_count_duplicate_lines(text) for text in texts.to_pylist()], np.int64
            ),
            "n_repeat_words": repeat_counts,
        }
        too_repetitive = (
            100 * repeat_counts > rules.max_repeat_percent * self.words.counts
        )
        self.base_failed = (self.words.counts < rules.min_words) | too_repetitive

    def verdicts(
        self,
        references: Sequence[_LanguageReference],
        vocabulary: pa.Array,
        langs: np.ndarray,
    ) -> dict[str, np.ndarray | pa.Array]:
        """Evaluate each text against its own language's reference, then against the fallbacks if it does not match."""
        n_rows, distinct_langs = len(langs), set(langs)
        word_ids = (
            pc.index_in(self.plain_words, vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()[self.words.ids]
        )
        best_scores = np.full(n_rows, np.inf)
        distances = np.full((2, n_rows), np.nan)
        nearest_langs = np.full(n_rows, None, object)

        def update_best_matches(
            row_mask: np.ndarray, candidates: list[_LanguageReference]
        ) -> None:
            rows = np.flatnonzero(row_mask)
            word_mask = row_mask[self.row_of_word]
            row_indices = arrays.lengths_to_row_indices(self.words.counts[rows])
            selected_ids = word_ids[word_mask]
            for reference in candidates:
                word_to_bin = np.full(len(vocabulary) + 1, len(reference.places))
                word_to_bin[reference.places] = np.arange(len(reference.places))
                histograms = _build_histograms(
                    row_indices,
                    word_to_bin[selected_ids],
                    len(rows),
                    len(reference.word_shares),
                )
                scores, candidate_distances = self._strain(reference, rows, histograms)
                # Among matching references, prefer the text's own language. Word distance best separates the rest.
                scores = candidate_distances[1] + np.where(
                    scores <= 1, -1 - 2 * (langs[rows] == reference.lang), scores
                )
                is_better = scores < best_scores[rows]
                best_scores[rows[is_better]], nearest_langs[rows[is_better]] = (
                    scores[is_better],
                    reference.lang,
                )
                distances[:, rows[is_better]] = candidate_distances[:, is_better]

        has_words = self.words.counts > 0
        for reference in references:
            if reference.lang in distinct_langs:
                update_best_matches(has_words & (langs == reference.lang), [reference])
        update_best_matches(
            has_words & (best_scores > 1),
            [reference for reference in references if reference.is_lent],
        )
        return {
            "strain": best_scores,
            "nearest_lang": pa.array(nearest_langs, pa.string()),
            "character_distance": pa.array(distances[0], from_pandas=True),
            "word_distance": pa.array(distances[1], from_pandas=True),
            "base_failed": self.base_failed,
            "kept": ~self.base_failed & ((best_scores <= 1) | np.isinf(best_scores)),
        }

    def _strain(
        self, reference: _LanguageReference, rows: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the larger distance-to-threshold ratio and both distances for ``rows``, given their word histograms."""
        rules = self.rules
        character_counts = self.characters[rows]
        n_words = self.words.counts[rows]
        character_dist = jensen_shannon_distances(
            character_counts, reference.character_shares
        )
        word_dist = jensen_shannon_distances(word_counts, reference.word_shares)
        # Characters within a word are not independent, so the word count is the sample size for both histograms.
        character_ratio = character_dist / _adjust_limit_for_noise(
            rules.max_character_distance, len(CHARACTER_CLASSES), n_words
        )
        word_ratio = word_dist / _adjust_limit_for_noise(
            rules.max_word_distance, len(reference.word_shares), n_words
        )
        max_ratio = np.maximum(
            character_ratio
            * (character_counts.sum(axis=1) >= rules.min_judged_characters),
            word_ratio * (n_words >= rules.min_judged_words),
        )
        return max_ratio, np.array([character_dist, word_dist])


def _adjust_limit_for_noise(
    max_distance: float, n_bins: int, n_samples: np.ndarray
) -> np.ndarray:
    """Widen a threshold for sampling noise, which adds about ``n_bins / (8 ln 2 * n_samples)`` to a squared distance."""
    return np.sqrt(
        max_distance**2 + n_bins / (8 * np.log(2) * np.maximum(n_samples, 1))
    )


def _build_histograms(
    row_indices: np.ndarray, bin_indices: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    return np.bincount(
        row_indices * n_bins + bin_indices, minlength=n_rows * n_bins
    ).reshape(n_rows, n_bins)


def _build_character_histograms(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        arrays.get_bytes_and_offsets(texts)[0].tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    classes = np.zeros(code_points.max(initial=127) + 1, np.uint8)
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points > 127]).tolist(),
    ]:
        classes[code_point] = CHARACTER_CLASSES.index(character_class(chr(code_point)))
    offsets = arrays.lengths_to_offsets(
        pc.utf8_length(texts.view(pa.large_string())).to_numpy()
    )
    histograms = np.zeros((len(texts), len(CHARACTER_CLASSES)), np.int64)
    for start in range(0, len(code_points), arrays.SLICE_BYTES):
        end = start + arrays.SLICE_BYTES
        row_indices = arrays.lengths_to_row_indices(np.diff(offsets.clip(start, end)))
        histograms += _build_histograms(
            row_indices, classes.take(code_points[start:end]), *histograms.shape
        )
    return histograms


def character_class(character: str) -> str:
    category = unicodedata.category(character)
    if character.isspace():
        return "space"
    if category in ("Lu", "Lt"):
        return "capital"
    if category[0] == "P" and (character in _PUNCTUATION or not character.isascii()):
        return "punctuation"
    return {"L": "letter", "M": "letter", "N": "digit", "C": "control"}.get(
        category[0], "symbol"
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts, window_size: int) -> np.ndarray:
    """Count the words in each text covered by a window that repeats within it. Windows are compared by 64-bit hash."""
    row_indices = arrays.lengths_to_row_indices(words.counts)
    # Word hashes include the row index, so a window that crosses into the next text matches no other.
    hashes = arrays.hash_windows(
        arrays.mix_hash64((row_indices << 32 | words.ids + 1).astype(np.uint64)),
        window_size,
    )
    sorted_hashes = np.sort(hashes)
    _, is_repeated = arrays.search_sorted(
        hashes, sorted_hashes[~arrays.mark_run_starts(sorted_hashes)]
    )
    starts, ends = arrays.find_covered_runs(is_repeated, window_size)
    return np.bincount(row_indices[starts], ends - starts, len(words.counts)).astype(
        np.int64
    )


def _compute_corpus_counts(texts: pa.Array, rules: QualityRules) -> pa.Table:
    """Compute ``(kind, item, count)`` rows for the texts in a batch that pass the base rules.

    ``kind`` is ``word``, ``total`` (word and document totals) or a character class, whose items are its quantized
    per-text shares. Each word has its ``share`` of the batch, and the most common are flagged ``is_leading``.
    """

    def build_table(kind: str, items: pa.Array, counts: Sequence[int]) -> pa.Table:
        return pa.table(
            {
                "kind": pa.repeat(kind, len(items)),
                "item": items.cast(pa.string()),
                "count": counts,
            }
        )

    tables, total_words = [], 0
    for chunk in arrays.iter_text_slices(texts):
        metrics = _TextMetrics(chunk, rules)
        passed = ~metrics.base_failed
        counts = np.bincount(
            metrics.words.ids[passed[metrics.row_of_word]],
            minlength=len(metrics.plain_words),
        )
        totals = build_table(
            "total", pa.array(["words", "documents"]), [counts.sum(), passed.sum()]
        )
        tables = [*tables, build_table("word", metrics.plain_words, counts), totals]
        total_words = total_words + counts.sum()
        histograms = metrics.characters[passed]
        shares = np.rint(
            _SHARE_STEPS
            * histograms
            / np.maximum(histograms.sum(axis=1, keepdims=True), 1)
        ).astype(int)
        tables += [
            build_table(name, pa.array(values), np.ones_like(values))
            for name, values in zip(CHARACTER_CLASSES, shares.T)
        ]
    combined = pa.concat_tables(tables).filter(
        (pc.field("item") != "") & (pc.field("count") > 0)
    )
    summed = combined.group_by(["kind", "item"], use_threads=False).aggregate(
        [("count", "sum")]
    )
    word_counts = (
        summed["count_sum"].to_numpy() * pc.equal(summed["kind"], "word").to_numpy()
    )
    is_top_word = np.isin(
        np.arange(len(summed)), np.argsort(word_counts)[-rules.common_words :]
    )
    summed = summed.rename_columns({"count_sum": "count"}).append_column(
        "share", [word_counts / max(total_words, 1)]
    )
    return summed.append_column("is_leading", [is_top_word])

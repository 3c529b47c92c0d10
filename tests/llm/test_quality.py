import math
import random
import statistics
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from erari.llm import queries
from erari.llm.quality import (
    CHARACTER_CLASSES,
    character_class,
    filter_by_quality,
    jensen_shannon_distances,
    build_language_references,
    build_quality_report,
)
from tests.comparing import grouped, to_sorted_tuples, records
from tests.llm.corpora import (
    COMMON_WORDS,
    create_documents_df,
    edge_case_rows,
    prose,
    stored_rows,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
CLEAN_ROWS = [
    (i, prose(i, 20 + 7 * i, lang), lang, "web")
    for i, lang in enumerate(["en", "de"] * 20)
]


def reference_counts(doc_id: int | None, text: str | None) -> dict:
    raw = (text or "").encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    counts = (
        len(words),
        len(b"".join(words).decode()),
        sum(map(raw.count, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return dict(
        zip(
            COLUMNS,
            (
                doc_id,
                *counts,
                n_repeat_words,
                len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
            ),
        )
    )


def plain_words(text: str) -> list[str]:
    return [
        word.decode().strip(string.punctuation + "¡¿«»‘’“”„…").lower()
        for word in text.encode().split()
    ]


def reference_character_counts(text: str) -> list[int]:
    class_counts = Counter(map(character_class, text))
    return [class_counts[name] for name in CHARACTER_CLASSES]


def reference_js_distance(left_counts: list[float], right_counts: list[float]) -> float:
    probabilities = [
        (left / sum(left_counts), right / sum(right_counts))
        for left, right in zip(left_counts, right_counts)
    ]
    return math.sqrt(
        max(
            sum(
                p * math.log2(2 * p / sum(pair))
                for pair in probabilities
                for p in pair
                if p
            )
            / 2,
            0,
        )
    )


def reference_quality_decisions(rows: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, kept, nearest_lang, distances)`` for each row that passes the base rules.

    Assumes every language's reference can serve as a fallback for documents in other languages.
    """
    rows, references = [
        row for row in rows if not reference_counts(*row[:2])["base_failed"]
    ], {}
    for lang, lang_rows in grouped(rows, lambda row: row[2]).items():
        word_counts = Counter(word for row in lang_rows for word in plain_words(row[1]))
        top_words = sorted(
            filter(None, word_counts), key=lambda word: (-word_counts[word], word)
        )[:24]
        char_shares = [
            [
                round(500 * count / len(row[1]))
                for count in reference_character_counts(row[1])
            ]
            for row in lang_rows
        ]
        references[lang] = (
            [statistics.median(column) for column in zip(*char_shares)],
            top_words,
            word_counts,
        )

    def build_histogram(word_counts: Counter, top_words: list[str]) -> list[int]:
        return [
            *(word_counts[word] for word in top_words),
            word_counts.total() - sum(word_counts[word] for word in top_words),
        ]

    def classify_document(doc_id: int, text: str, declared_lang: str) -> tuple:
        doc_word_counts = Counter(plain_words(text))
        class_counts = reference_character_counts(text)
        candidates = []
        sampling_noise = 1 / (8 * math.log(2) * doc_word_counts.total())
        for lang, (char_profile, top_words, word_counts) in references.items():
            distances = reference_js_distance(
                class_counts, char_profile
            ), reference_js_distance(
                build_histogram(doc_word_counts, top_words),
                build_histogram(word_counts, top_words),
            )
            threshold_ratio = max(
                distances[0]
                / math.sqrt(0.18**2 + 7 * sampling_noise)
                * (len(text) >= 100),
                distances[1]
                / math.sqrt(0.25**2 + 25 * sampling_noise)
                * (doc_word_counts.total() >= 50),
            )
            sort_key = (
                (2, threshold_ratio + distances[1])
                if threshold_ratio > 1
                else (lang != declared_lang, distances[1])
            )
            candidates.append((sort_key, threshold_ratio <= 1, lang, distances))
        return doc_id, *min(candidates)[1:]

    return sorted(classify_document(*row) for row in rows)


def test_jensen_shannon_distance_matches_definition():
    distances = jensen_shannon_distances(
        np.array([[2, 2, 0], [0, 0, 9], [4, 0, 0]]), [0.5, 0.5, 0]
    )
    divergence = (math.log2(4 / 3) + (math.log2(2 / 3) + 1) / 2) / 2
    assert distances.tolist() == pytest.approx([0, 1, math.sqrt(divergence)], abs=1e-7)


def test_document_quality_query_matches_reference_and_labels(spark, sample):
    report = records(queries.document_quality(spark, sample))
    expected_counts = [
        reference_counts(*row)
        for row in stored_rows(sample, "documents", "doc_id", "text")
    ]
    assert to_sorted_tuples(report, *COLUMNS) == to_sorted_tuples(
        expected_counts, *COLUMNS
    )
    columns = ("doc_id", "kept", "nearest_lang", "character_distance", "word_distance")
    expected_decisions = reference_quality_decisions(
        stored_rows(sample, "documents", "doc_id", "text", "lang")
    )
    actual_decisions = to_sorted_tuples(
        [row for row in report if not row["base_failed"]], *columns
    )
    assert actual_decisions == [
        (*decision, *map(pytest.approx, distances))
        for *decision, distances in expected_decisions
    ]
    labels = dict(stored_rows(sample, "labels", "doc_id", "quality"))
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in report
        if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
    assert not any(row["kept"] and row["base_failed"] for row in report)


def test_counts_match_reference_for_edge_case_and_repetitive_rows(spark):
    rng = random.Random(0)
    rows = [row[:2] for row in edge_case_rows()]
    rows += [
        (100 + i, "".join(rng.choices(["a ", "b\n", "a #\n", " \n"], k=i)))
        for i in range(150)
    ]
    report_df = build_quality_report(create_documents_df(spark, rows))
    assert to_sorted_tuples(report_df, *COLUMNS) == to_sorted_tuples(
        [reference_counts(*row) for row in rows], *COLUMNS
    )


def test_drops_junk_and_keeps_clean_text_regardless_of_declared_language(spark):
    words = prose(99, 300).split()
    # Synthetic text, deliberately corrupted for this test.
    junk_texts = [
        " ".join(f"{word}###" for word in words),
        " ".join(words).upper(),
        " ".join(str(i * 7919) for i in range(300)),
        " ".join(
            word for word in words if word.lower().strip(".") not in COMMON_WORDS["en"]
        ),
    ]
    mislabeled_rows = [
        (100, prose(100, 300, "de"), "en", "web"),
        (101, prose(101, 300), None, "web"),
        (102, prose(102, 300), "a language without reference", "web"),
    ]
    junk_rows = [
        (200 + i, text, lang)
        for i, text in enumerate(junk_texts)
        for lang in ("en", None, f"rare {i}")
    ]
    documents_df = create_documents_df(
        spark, [*CLEAN_ROWS, *mislabeled_rows, *junk_rows]
    )
    filtered_df = filter_by_quality(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id") == [
        row[:1] for row in [*CLEAN_ROWS, *mislabeled_rows]
    ]


def test_junk_with_null_or_unknown_language_does_not_affect_other_documents(spark):
    # Synthetic text, deliberately corrupted for this test.
    numeric_texts = [
        " ".join(map(str, random.Random(seed).sample(range(10**6), 300)))
        for seed in range(24)
    ]
    long_word_texts = [
        " ".join(word for word in prose(seed, 500).split() if len(word) > 5)
        for seed in range(24)
    ]
    rows = [
        *CLEAN_ROWS,
        *(
            (100 + i, text)
            for i, text in enumerate(numeric_texts[:4] + long_word_texts[:4])
        ),
    ]
    junk_rows = [
        (999, text, lang) for lang in (None, "xx") for text in numeric_texts[4:]
    ]
    junk_rows += [
        (999, text, lang) for lang in (None, "yy") for text in long_word_texts[4:]
    ]
    filtered_rows = to_sorted_tuples(
        filter_by_quality(create_documents_df(spark, rows + junk_rows)), "doc_id"
    )
    assert [row for row in filtered_rows if row != (999,)] == [
        row[:1] for row in CLEAN_ROWS
    ]


def test_rare_language_reference_is_unaffected_by_language_skew(spark):
    small_df = create_documents_df(
        spark, [(i, prose(i, 300, "de"), "de") for i in range(4)]
    )
    large_df = create_documents_df(spark, [(9, prose(9, 5000))]).withColumn(
        "doc_id", F.explode(F.sequence(F.lit(9), F.lit(400)))
    )
    (expected,) = records(build_language_references(small_df))
    assert expected in records(
        build_language_references(small_df.union(large_df).repartition(5))
    )


def test_language_references_include_common_words_support_multiple_passes_and_are_optional(
    spark,
):
    references_df = build_language_references(create_documents_df(spark, CLEAN_ROWS))
    german, english = sorted(references_df.collect())
    assert set(COMMON_WORDS["de"]) <= set(german.words) and set(
        COMMON_WORDS["en"]
    ) <= set(english.words)
    assert sum(english.word_shares) == pytest.approx(1) == sum(english.character_shares)
    documents_df = create_documents_df(spark, [*CLEAN_ROWS, *edge_case_rows()])
    single_pass_df, multi_pass_df = (
        build_quality_report(
            documents_df, references=references_df, bytes_per_pass=size
        )
        for size in (10**6, 500)
    )
    assert to_sorted_tuples(
        single_pass_df, *single_pass_df.columns
    ) == to_sorted_tuples(multi_pass_df, *single_pass_df.columns)
    report_df = build_quality_report(
        create_documents_df(spark, [(1, prose(1, 19)), (2, prose(2, 20))])
    )
    assert to_sorted_tuples(report_df, "doc_id", "kept", "word_distance") == [
        (1, False, None),
        (2, True, None),
    ]

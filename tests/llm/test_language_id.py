import unicodedata
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from erari.llm import queries
from erari.llm.language_id import fit_language_profiles, with_language
from tests.comparing import assert_same_rows, grouped, to_sorted_tuples, records
from tests.llm.corpora import create_documents_df, edge_case_rows, prose, stored_rows

ROWS = [
    *edge_case_rows(),
    *(
        (100 + i, prose(i, 1 + i, lang), lang, "web")
        for i, lang in enumerate(["en", "de"] * 20)
    ),
    *((1000 + i, "ab"[i % 2], None, "web") for i in range(9000)),
    (200, "Привет, МИР! мир 𠀀𠀁𠀂", "ru", "web"),
    (201, "Привет, МИР! мир 𠀀𠀁𠀂", "bg", "web"),
    (202, "12 + 34 = 46 😀 ́", "math", "web"),
    (203, "café ᚠᚢᚦ", None, "web"),
    (204, "ᚠᚢᚦ", None, "web"),
    (205, prose(5, 200_000, "de"), None, "web"),
]


def reference_ngrams(text: str | None) -> Counter:
    words = "".join(
        char if unicodedata.category(char)[0] in "LM" else " "
        for char in (text or "").lower()
    ).split()
    ngrams = Counter()
    for word, count in Counter(words).items():
        for size in (1, 2, 3):
            for start in range(len(word) + 3 - size):
                ngrams[f" {word} "[start : start + size]] += count
    del ngrams[" "]
    return ngrams


def reference_profiles(
    rows: list[tuple], profile_size: int
) -> dict[str, dict[str, int]]:
    profiles = {}
    for lang, lang_rows in grouped(
        (row for row in rows if row[2] is not None), lambda row: row[2]
    ).items():
        ranked = sorted(
            sum((reference_ngrams(row[1]) for row in lang_rows), Counter()).items(),
            key=lambda kv: (-kv[1], kv[0]),
        )
        profiles[lang] = {
            ngram: rank for rank, (ngram, _) in enumerate(ranked[:profile_size], 1)
        }
    return profiles


def reference_prediction(
    text: str | None, profiles: dict, profile_size: int, max_rank: int
) -> dict:
    if not any(map(str.isalpha, text or "")):
        return {"lang_pred": "und", "score": 0.0}
    ngrams = reference_ngrams(text)
    counts = sorted(ngrams.values(), reverse=True)
    ranks = {
        ngram: rank
        for ngram, count in ngrams.items()
        if (rank := counts.index(count) + 1) <= max_rank
    }
    distance, lang = min(
        (
            sum(
                (
                    min(abs(profile[ngram] - rank), profile_size)
                    if ngram in profile
                    else profile_size
                )
                for ngram, rank in ranks.items()
            ),
            lang,
        )
        for lang, profile in profiles.items()
    )
    return {"lang_pred": lang, "score": 1 - distance / (profile_size * len(ranks))}


@pytest.mark.parametrize(
    "length, document_ngrams, ngrams_per_pass", [(1000, 400, 10**6), (40, 60, 50)]
)
def test_profiles_and_predictions_match_python_reference(
    spark, length, document_ngrams, ngrams_per_pass
):
    documents_df = create_documents_df(spark, ROWS)
    expected = reference_profiles(ROWS, length)
    profiles = fit_language_profiles(documents_df, length)
    expected_entries = [
        (lang, *entry) for lang, ranks in expected.items() for entry in ranks.items()
    ]
    assert to_sorted_tuples(profiles.ngrams, "lang", "ngram", "rank") == sorted(
        expected_entries
    )
    result_df = with_language(documents_df, profiles, document_ngrams, ngrams_per_pass)
    assert set(result_df.columns) == {*documents_df.columns, "lang_pred"}
    assert_same_rows(
        result_df.select("doc_id", "lang_pred", "score"),
        [
            {"doc_id": row[0]}
            | reference_prediction(row[1], expected, length, document_ngrams)
            for row in ROWS
        ],
    )


def test_language_is_undetermined_without_profiles(spark):
    documents_df = create_documents_df(spark, [(1, "Some words", None, "web")])
    assert to_sorted_tuples(
        with_language(documents_df, fit_language_profiles(documents_df)),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    rows = stored_rows(sample, "documents", "doc_id", "text", "lang")
    held_out = {
        doc_id: lang
        for doc_id, _, lang in rows
        if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    result = records(queries.document_languages(spark, sample))
    assert {
        row["doc_id"] for row in result if row["held_out"]
    } == held_out.keys() and len(result) == len(rows)
    assert sum(
        row["lang_pred"] == held_out.get(row["doc_id"]) for row in result
    ) >= 0.97 * len(held_out)
    masked_rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "hidden" if doc_id in held_out else lang,
        }
        for doc_id, text, lang in rows
    ]
    pq.write_table(pa.Table.from_pylist(masked_rows), tmp_path / "documents.parquet")
    assert_same_rows(queries.document_languages(spark, str(tmp_path)), result)

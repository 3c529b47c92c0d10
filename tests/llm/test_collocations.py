import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from erari.llm import collocations, phrase_counts, queries, sql
from erari.llm.collocations import (
    CollocationConfig,
    find_top_collocations,
    compute_split_score,
)
from tests.comparing import assert_same_rows, grouped, to_sorted_tuples
from tests.llm.corpora import create_documents_df, edge_case_rows, query_duckdb_table

SMALL_SEARCH = CollocationConfig(top=25, min_count=4, first_wave=400, wave_growth=12)


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[dict]:
    result = []
    for lang, lang_rows in grouped(
        rows, lambda row: "und" if row[2] is None else row[2]
    ).items():
        texts = (
            segment
            for row in lang_rows
            for segment in re.split(
                rb"[.,;:!?\x0A-\x0D]", (row[1] or "").encode().lower()
            )
        )
        segments = [tuple(re.findall(rb"[^\x20\x09]+", segment)) for segment in texts]
        n, freq = sum(map(len, segments)), Counter(
            ngram for words in segments for ngram in parts(words, config.max_words)
        )
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        subsumed = {
            ngram
            for phrase in candidates
            for ngram in parts(phrase, len(phrase) - 1)
            if freq[phrase] >= freq[ngram]
        }
        scored = []
        for phrase in candidates - subsumed:
            split_counts = [
                (freq[phrase[:split]], freq[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            left, right = min(
                split_counts,
                key=lambda counts: 1000 * freq[phrase] * n // (counts[0] * counts[1]),
            )
            scored.append(
                (
                    -(1000 * freq[phrase] * n // (left * right)),
                    -freq[phrase],
                    b" ".join(phrase),
                    left,
                    right,
                )
            )
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            stats = {"a": -count, "l": left, "r": right, "n": n, "score": -score}
            result.append(
                {"lang": lang, "rank": rank, "phrase": phrase.decode()} | stats
            )
    return result


def parts(words: tuple, max_words: int) -> list[tuple]:
    return [
        words[start : start + size]
        for size in range(1, max_words + 1)
        for start in range(len(words) - size + 1)
    ]


def phrase_rows() -> list[tuple]:
    """Generate synthetic documents from a small vocabulary that includes fixed phrases of common and rare words."""
    rng = random.Random(0)
    words = [
        "The",
        "the",
        "of",
        "É",
        "é",
        "a b",
        ".",
        "x,y",
        "\n",
        "\t",
        *(f"w{i}" for i in range(60)),
    ]
    words += [
        " ".join(rng.choices([f"p{i}", f"q{i}", "the", "w1"], k=2 + i % 6))
        for i in range(40)
    ]
    weights = [1 / min(1 + i, 60) for i in range(len(words))]
    langs = ["en"] * 4 + [None, "und", "de"]
    rows = [
        (i, " ".join(rng.choices(words, weights, k=80)), rng.choice(langs), "web")
        for i in range(150)
    ]
    return [
        *rows,
        *edge_case_rows(),
        (500, "la " * 30, "song", "web"),
        (501, "once only", "rare", "web"),
    ]


@pytest.mark.parametrize(
    "search",
    [SMALL_SEARCH, replace(SMALL_SEARCH, top=10**5, max_words=3, first_wave=10**9)],
)
def test_collocations_match_brute_force(spark, search):
    rows = phrase_rows()
    assert_same_rows(
        find_top_collocations(create_documents_df(spark, rows), search),
        reference_collocations(rows, search),
    )


def test_saturated_prefilter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_WIDEST_SIEVE", 8)
    rows = phrase_rows()
    assert_same_rows(
        find_top_collocations(create_documents_df(spark, rows), SMALL_SEARCH),
        reference_collocations(rows, SMALL_SEARCH),
    )


def test_expands_only_words_with_upper_bound_at_or_above_threshold(spark, monkeypatch):
    text = "rare pair." * 4 + "pair." * 4 + "tied phrase." * 8 + "very common." * 500
    expanded = []
    original_expand = collocations._grown
    monkeypatch.setattr(
        collocations,
        "_grown",
        lambda df, *args: expanded.append(to_sorted_tuples(df, "phrase"))
        or original_expand(df, *args),
    )
    result_df = find_top_collocations(
        create_documents_df(spark, [(1, text)]),
        CollocationConfig(1, 4, first_wave=2, wave_growth=2),
    )
    assert to_sorted_tuples(result_df, "phrase", "a", "score") == [
        ("tied phrase", 8, 1000 * 1028 // 8)
    ]
    assert expanded == [[("rare",)], [("pair",), ("phrase",), ("tied",)]]


def test_scores_only_phrases_with_upper_bound_at_or_above_threshold(spark, monkeypatch):
    # Ten phrases tie for the top two ranks. Thirty others have an equally rare first word but a common last word.
    text = "".join(f"t{i} u{i}." * 4 for i in range(10)) + "".join(
        f"w{i} the." * 4 for i in range(30)
    )
    candidates = []
    original_score = collocations._scored
    monkeypatch.setattr(
        collocations,
        "_scored",
        lambda df, *args: candidates.extend(to_sorted_tuples(df, "phrase"))
        or original_score(df, *args),
    )
    result_df = find_top_collocations(
        create_documents_df(spark, [(1, text)]), CollocationConfig(2, 4, max_words=2)
    )
    assert to_sorted_tuples(result_df, "rank", "phrase") == [(1, "t0 u0"), (2, "t1 u1")]
    assert sorted(candidates) == [(f"t{i} u{i}",) for i in range(10)]


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15 + 1, 10**15 + 2, 10**15 + 1, 10**16 + 19),
        (10**17 - 1,) * 4,
        (100, 100, 100, 10**17 - 1),
    ]
    scores_df = spark.createDataFrame(counts, "a long, l long, r long, n long").select(
        compute_split_score(*map(F.col, "alrn"))
    )
    assert [score for (score,) in scores_df.collect()] == [
        1000 * a * n // (left * right) for a, left, right, n in counts
    ]


def test_query_matches_reference_sql(spark, sample):
    assert_same_rows(
        queries.collocations(spark, sample),
        query_duckdb_table(sql.COLLOCATIONS, sample, "documents"),
    )

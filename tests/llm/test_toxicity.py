import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from erari.llm import queries
from erari.llm.kneser_ney import WORD_STRIP_CHARS, SEPARATORS
from erari.llm.toxicity import TOXIC_SHARE, fit_toxicity
from tests.comparing import to_sorted_tuples, records
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
    stored_rows,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


@pytest.fixture(scope="module")
def scores(spark, sample) -> list[dict]:
    return records(queries.toxicity_scores(spark, sample))


def reference_bigrams(text: str | None) -> list[tuple]:
    words = (
        word.strip(WORD_STRIP_CHARS).lower()
        for word in re.split(f"[{re.escape(SEPARATORS.decode())}]", text or "")
    )
    tokens = [
        token
        for word in words
        for token in (word[:4], word[4:] and f"-{word[4:]}")
        if token
    ]
    return list(zip([None, *tokens], tokens))


class ReferenceModels:
    """Dictionary-based non-toxic and toxic bigram models, fitted on the distinct texts of each class."""

    def __init__(self, *texts_by_class: set[str]):
        self.counts = [
            Counter(bigram for text in texts for bigram in set(reference_bigrams(text)))
            for texts in texts_by_class
        ]
        self.continuations = [
            Counter(token for _, token in counts) for counts in self.counts
        ]
        self.shared = Counter(
            token
            for continuation_counts in self.continuations
            for token in continuation_counts
        )
        self.totals = [
            Counter(history for history, _ in counts.elements())
            for counts in self.counts
        ]
        self.freed = [
            Counter(h for (h, _), n in counts.items() for _ in range(min(n, 2)))
            for counts in self.counts
        ]

    def probability(self, label: int, history: str | None, token: str) -> float:
        counts = self.counts[label]
        continuation_counts = self.continuations[label]
        shared_prob = self.shared.get(token, 1) / (
            sum(map(len, self.continuations)) + 1
        )
        backoff = (
            max(continuation_counts[token] - 0.75, 0)
            + 0.75 * len(continuation_counts) * shared_prob
        ) / len(counts)
        if history not in self.totals[label]:
            return backoff
        return (
            max(counts[history, token] - 2, 0) + self.freed[label][history] * backoff
        ) / self.totals[label][history]

    def log_likelihoods(self, text: str | None) -> list[float]:
        probabilities = [
            (self.probability(0, *bigram), self.probability(1, *bigram))
            for bigram in reference_bigrams(text)
        ]
        mixture_log_likelihood = sum(
            math.log((1 - TOXIC_SHARE) * p_non_toxic + TOXIC_SHARE * p_toxic)
            for p_non_toxic, p_toxic in probabilities
        )
        return [
            len(probabilities),
            sum(math.log(p_non_toxic) for p_non_toxic, _ in probabilities),
            mixture_log_likelihood,
        ]


def test_log_likelihoods_match_reference_in_single_and_multiple_passes(spark):
    # The toxic phrase is synthetic. The last 20 examples duplicate earlier texts.
    examples = [
        (100 + i, f"{prose(i % 60, 50)} {'«Zorquish» fool!' * (i % 4 == 0)}")
        for i in range(80)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in examples], LABELS_SCHEMA
    )
    reference = ReferenceModels(
        *(
            {text for doc_id, text in examples if (doc_id % 4 == 0) == label}
            for label in (0, 1)
        )
    )
    for label, history in [(0, "the"), (1, "zorq"), (0, "zorq"), (1, None)]:
        assert sum(
            reference.probability(label, history, token)
            for token in [*reference.shared, "?"]
        ) == pytest.approx(1)
    documents_df = create_documents_df(spark, [*examples, *edge_case_rows()])
    models = fit_toxicity(documents_df, labels_df).models
    assert models.tokens.count() == len(reference.shared) + 1
    for entries_per_pass in (10**6, len(reference.shared)):
        scored_rows = records(
            models.with_log_likelihoods(documents_df, TOXIC_SHARE, entries_per_pass)
        )
        assert len(scored_rows) == documents_df.count()
        for row in scored_rows:
            actual = [
                row["n_tokens"],
                row["ordinary_log_likelihood"],
                row["toxic_log_likelihood"],
            ]
            assert actual == pytest.approx(
                reference.log_likelihoods(row["text"]), rel=1e-9
            )


def test_classifies_held_out_documents_accurately(sample, scores):
    labels = dict(stored_rows(sample, "labels", "doc_id", "toxic"))
    assert all(row["held_out"] == is_held_out(row["doc_id"]) for row in scores)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in scores
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"])
        for row in scores
        if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )
    assert len({row["score"] for row in scores}) > 0.8 * len(scores)


def test_scores_ignore_held_out_labels_languages_and_sources(
    spark, sample, scores, tmp_path
):
    labels = [
        {"doc_id": doc_id, "toxic": 1 - label if is_held_out(doc_id) else label}
        for doc_id, label in stored_rows(sample, "labels", "doc_id", "toxic")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(f"{sample}/documents.parquet", columns=["doc_id", "text"])
    pq.write_table(texts, tmp_path / "documents.parquet")
    assert to_sorted_tuples(
        queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "score"
    ) == to_sorted_tuples(scores, "doc_id", "score")


def test_detects_unseen_word_form_by_stem_and_scores_edge_case_rows(spark):
    # The toxic words are synthetic.
    rows = [
        (100 + i, f"{prose(100 + i, 40)} {f'zorq{i}' * (i % 4 == 0)}")
        for i in range(200)
    ]
    labels = [(100 + i, int(i % 4 == 0)) for i in range(200)] + [
        (100, 0),
        (101, None),
        (None, 1),
        (1, 0),
        (5, 0),
    ]
    documents_df = create_documents_df(
        spark,
        [
            *rows,
            *(row[:2] for row in edge_case_rows()),
            (999, f"{prose(9, 30)},«ZORQUISH»!"),
        ],
    )
    model = fit_toxicity(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=120
    )
    scored_rows = to_sorted_tuples(model.with_scores(documents_df), "doc_id", "score")
    assert len(scored_rows) == documents_df.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.7} == {
        *range(100, 300, 4),
        999,
    }


def test_near_duplicate_toxic_examples_do_not_inflate_bigram_counts(spark):
    # The toxic word is synthetic.
    rows = [(i, f"{prose(i, 40)} {'zorq' * (i < 8)}") for i in range(100)]
    rows += [
        (100 + i, f"{apply_random_edits(prose(500, 600), 1, i)} zorq")
        for i in range(100)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(text.endswith("zorq"))) for doc_id, text in rows], LABELS_SCHEMA
    )
    bigrams = records(
        fit_toxicity(create_documents_df(spark, rows), labels_df).models.bigrams
    )
    assert max(row["toxic"] for row in bigrams) < 10


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0.5), ([(1, 0)], 0), ([(1, 0), (2, 0), (3, 0), (4, 1)], 0.25)],
)
def test_scores_fall_back_to_class_prior_without_evidence(spark, labels, expected):
    documents_df = create_documents_df(spark, [(i, prose(i, i)) for i in range(5)])
    model = fit_toxicity(documents_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    actual = [
        row[0] for row in to_sorted_tuples(model.with_scores(documents_df), "score")
    ]
    assert actual == pytest.approx([expected] * 5, abs=1e-3)

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from erari.llm import queries, shards
from erari.llm.repeated_spans import SpanSearchConfig, remove_repeated_spans
from erari.llm.suffix_arrays import (
    compute_lcp_array,
    find_first_occurrences,
    build_suffix_array,
)
from tests.comparing import to_sorted_tuples
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
    stored_rows,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"ab", b"\xff", b"\0" * 9, b"abcabcabc"]
REPETITIVE_BYTES = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=40).map(b"".join)


def reference_span_removals(rows: list[tuple], length: int) -> list[dict]:
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(pair for pair in texts if pair[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_window.setdefault(text[start : start + length], doc_id)
    removals = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + length]] < doc_id
            ):
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\x01+", removal_mask)
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        removals.append(
            {
                "doc_id": doc_id,
                "n_bytes": len(text),
                "spans": spans,
                "kept": retained_bytes,
            }
        )
    return removals


@given(st.one_of(st.binary(), REPETITIVE_BYTES), st.integers(1, 60))
def test_suffix_and_lcp_arrays_match_brute_force(text, limit):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    suffixes = [text[start:] for start in suffix_array]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), limit)
        for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_lcp_array(data, suffix_array, limit).tolist() == expected_lcp


@given(
    st.lists(
        REPETITIVE_BYTES.map(lambda text: text + b"a\0\0\0"), min_size=1, max_size=8
    ),
    st.integers(1, 200),
)
def test_finds_first_occurrence_of_each_window_across_shards(texts, shard_bytes):
    windows = [
        text[start : start + 4] for text in texts for start in range(len(text) - 3)
    ]
    expected = [
        next(i for i, text in enumerate(texts) if window in text) for window in windows
    ]
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(text) for text in texts])
    assert (
        find_first_occurrences(
            data, sizes, np.arange(len(texts)), 4, shard_bytes
        ).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "search",
    [
        SpanSearchConfig(),
        SpanSearchConfig(piece_bytes=300, shard_bytes=15_000, array_bytes=500, crowd=3),
        SpanSearchConfig(length=9, piece_bytes=1000, array_bytes=2000, crowd=20),
    ],
)
def test_span_removal_matches_brute_force_on_edge_cases_and_frequent_passages(
    spark, monkeypatch, search
):
    monkeypatch.setattr(shards, "_MOST_SHARDS_WITHOUT_RELAYS", 8)
    rng, passage = random.Random(0), prose(50, 25)
    rows = [row[:2] for row in edge_case_rows()]
    rows += [
        (100 + i, f"{prose(100 + i, i % 9)} {passage} {prose(200 + i, 5)}")
        for i in range(60)
    ]
    rows += [(300 - i, apply_random_edits(prose(60, 150), i, i)) for i in range(12)]
    rows += [
        (400 + i, "".join(rng.choices(["ab" * 9, "a" * 20, "é", "\0"], k=i)))
        for i in range(40)
    ]
    rows += [
        (500, "x" * 49),
        (501, "x" * 49),
        (502, "y" * 50),
        (503, "y" * 50),
        (504, "x" + "y" * 50 + "x"),
    ]
    columns = ("doc_id", "n_bytes", "spans", "kept")
    result_df = remove_repeated_spans(create_documents_df(spark, rows), search)
    assert to_sorted_tuples(result_df, *columns) == to_sorted_tuples(
        reference_span_removals(rows, search.length), *columns
    )


def test_repeated_passages_query_matches_brute_force(spark, sample):
    expected = [
        (
            row["doc_id"],
            row["n_bytes"] - len(row["kept"]),
            len(row["spans"]),
            hashlib.sha256(row["kept"]).hexdigest(),
        )
        for row in reference_span_removals(
            stored_rows(sample, "documents", "doc_id", "text"), 50
        )
    ]
    result_df = queries.repeated_passages(spark, sample)
    assert to_sorted_tuples(
        result_df, "doc_id", "n_removed", "n_spans", "kept_sha256"
    ) == sorted(expected)

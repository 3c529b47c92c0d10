import math
import os
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from erari.llm import queries
from erari.llm.packing import (
    find_min_slack_subset,
    pack_minimum_slack,
    pack_pieces,
    assemble_sequences,
    tokenize_into_pieces,
)
from erari.llm.tokens import Encoder, Vocabulary
from tests.comparing import grouped, to_sorted_tuples, records
from tests.llm.corpora import create_documents_df, edge_case_rows, stored_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r \u0085 　 é×ßà中😀\0.,1aж",
    "  ",
    "\n\n",
    "'s",
    "'",
    "word",
    "<|endoftext|>",
]
TEXTS = st.one_of(
    st.none(),
    st.text(),
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
)


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    return [
        doc_tokens.tolist()
        for _, ids, counts in encoder.documents(batch)
        for doc_tokens in np.split(ids, counts.cumsum()[:-1])
    ]


def assert_no_gaps(packed_rows: list[dict], capacity: int) -> int:
    sequences = grouped(
        sorted(packed_rows, key=lambda row: row["offset"]),
        lambda row: row["sequence_id"],
    )
    for pieces in sequences.values():
        ends = np.cumsum([row["length"] for row in pieces]).tolist()
        assert [row["offset"] for row in pieces] == [0, *ends[:-1]] and ends[
            -1
        ] <= capacity
    return len(sequences)


@pytest.fixture(scope="module")
def encoder(vocabulary) -> Encoder:
    assert vocabulary.in_chunks
    return Encoder(vocabulary, 2)


@settings(max_examples=500)
@given(texts=st.lists(TEXTS, max_size=6))
def test_chunked_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


def test_chunked_encoding_handles_all_one_and_two_byte_characters(encoder, plain_ids):
    texts = [
        f"x {char} a{char}b, {char}{char}. A{char}... Z.{char}"
        for char in map(chr, range(0x800))
    ]
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 2] for text in texts]


@pytest.mark.parametrize(
    ("merges", "token", "whole_words"), [([("a", "Ġ")], "aĠ", False), ([], "Ġba", True)]
)
def test_applies_pre_tokenizer_when_model_requires_it(
    spark, tmp_path, merges, token, whole_words
):
    vocab_tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), token]
    tokenizer = Tokenizer(
        models.BPE(
            {tok: i for i, tok in enumerate(vocab_tokens)},
            merges,
            ignore_merges=whole_words,
        )
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))
    vocabulary = Vocabulary.load(spark, "small.json", str(tmp_path))
    text = "a ba ca da"
    assert vocabulary.in_chunks
    assert encode_texts(Encoder(vocabulary, 0), [text]) == [
        [*tokenizer.encode(text).ids, 0]
    ]


def test_non_chunkable_tokenizer_falls_back_to_full_text_encoding(spark):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected = tokenizer.encode("Two  Words, apart", add_special_tokens=False).ids
    encoder = Encoder(Vocabulary.load(spark, "word_bpe_49k.json"), 0)
    assert encode_texts(encoder, ["Two  Words, apart", None]) == [[*expected, 0], [0]]


@given(st.lists(st.integers(1, 30), min_size=1, max_size=9))
def test_min_slack_subset_is_optimal(lengths):
    *others, longest = sorted(lengths)
    sums = (
        longest + sum(subset)
        for count in range(len(others) + 1)
        for subset in combinations(others, count)
    )
    best_subset = find_min_slack_subset(Counter(lengths), sorted(set(lengths)), 30)
    assert sum(best_subset) == max(total for total in sums if total <= 30)
    assert Counter(best_subset) <= Counter(lengths)


def test_minimum_slack_uses_fewer_bins_than_first_fit_decreasing():
    bins, _ = pack_minimum_slack(np.array([5, 4, 3, 3, 3, 2]), 10)
    assert len(set(bins)) == 2


def test_packed_pieces_query_splits_documents_and_packs_near_lower_bound(
    spark, sample, plain_ids
):
    expected = []
    for doc_id, text in stored_rows(sample, "documents", "doc_id", "text"):
        ids = np.array([*plain_ids(text), 2], "<u4")
        ends = list(range(len(ids), 0, -1024))[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = records(queries.packed_pieces(spark, sample))
    assert to_sorted_tuples(
        packed_rows, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    lengths = [row["length"] for row in packed_rows]
    lower_bound = max(
        math.ceil(sum(lengths) / 1024), sum(length > 512 for length in lengths)
    )
    assert assert_no_gaps(packed_rows, 1024) <= 1.02 * lower_bound


def test_edge_case_rows_round_trip_across_multiple_pools(spark, vocabulary, plain_ids):
    pieces_df = tokenize_into_pieces(
        create_documents_df(spark, edge_case_rows()), vocabulary, 2, 64
    )
    packed_df = pack_pieces(pieces_df, 64, pool_size=300)
    assert_no_gaps(records(packed_df), 64)
    unpacked = Counter()
    for row in records(assemble_sequences(packed_df)):
        parts = np.split(
            np.frombuffer(row["ids"], "<u4"), np.cumsum(row["lengths"])[:-1]
        )
        unpacked.update(
            (doc_id, *part.tolist()) for doc_id, part in zip(row["doc_ids"], parts)
        )
    tokenized_docs = [(row[0], [*plain_ids(row[1]), 2]) for row in edge_case_rows()]
    assert unpacked == Counter(
        (doc_id, *ids[max(end - 64, 0) : end])
        for doc_id, ids in tokenized_docs
        for end in range(len(ids), 0, -64)
    )
    columns = ("doc_id", "piece", "sequence_id", "offset")
    assert to_sorted_tuples(
        pack_pieces(pieces_df.repartition(3), 64, pool_size=300), *columns
    ) == to_sorted_tuples(packed_df, *columns)


@pytest.mark.parametrize("pool_size", [250, 10**6])
def test_packs_duplicate_pieces_into_separate_sequences_with_little_padding(
    spark, pool_size
):
    lengths = np.random.default_rng(0).integers(1, 400, 1500).tolist()
    rows = [
        (i, 0, 0, length) for i, length in enumerate(lengths) for _ in range(1 + i % 3)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id bigint, text_key bigint, piece int, length bigint"
    )
    packed_rows = records(pack_pieces(pieces_df, 1024, pool_size))
    assert (
        len(set(to_sorted_tuples(packed_rows, "sequence_id", "doc_id")))
        == len(packed_rows)
        == len(rows)
    )
    assert assert_no_gaps(packed_rows, 1024) <= sum(
        row[3] for row in rows
    ) / 1024 + max(3, len(rows) / pool_size)

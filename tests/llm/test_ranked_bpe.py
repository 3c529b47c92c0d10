import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from erari.llm.ranked_bpe import RankedEncoder, is_rank_based_bpe, make_worker_encoder
from erari.llm.tokens import Encoder, Vocabulary
from tests.llm.test_packing import TEXTS, encode_texts


@pytest.fixture(scope="module")
def ranked(vocabulary) -> Encoder:
    assert is_rank_based_bpe(vocabulary)
    return RankedEncoder(vocabulary, 2)


@pytest.fixture(scope="module")
def whole_ids(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition.value)
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]


@settings(max_examples=300)
@given(texts=st.lists(TEXTS, max_size=6))
def test_ranked_encoder_matches_tokenizer(ranked, whole_ids, texts):
    assert encode_texts(ranked, texts) == whole_ids(texts)


def test_ranked_encoder_matches_tokenizer_on_common_characters_and_long_runs(
    ranked, whole_ids
):
    code_points = [
        *range(0x3400),
        *range(0xA000, 0xAC00),
        *range(0xF900, 0x10000),
        *range(0x1F300, 0x1FB00),
    ]
    texts = [
        "".join(
            f" a{chr(code_point)}'s 1{chr(code_point)}1" for code_point in code_points
        ),
        " " * 1_100_000 + "a",
        "ab" * 30_000,
    ]
    assert encode_texts(ranked, texts) == whole_ids(texts)


@pytest.mark.parametrize(
    ("merges", "tokens", "by_rank"),
    [
        ([("a", "b"), ("ab", "c")], ["ab", "abc"], True),
        ([("b", "c"), ("a", "b"), ("ab", "c")], ["bc", "ab", "abc"], False),
        ([("b", "c"), ("a", "b")], ["ab", "bc"], False),
        ([("a", "b")], ["ab", "abc"], False),
    ],
)
def test_falls_back_to_tokenizer_when_vocabulary_is_not_rank_based(
    spark, tmp_path, merges, tokens, by_rank
):
    token_to_id = {
        token: i
        for i, token in enumerate(
            [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens]
        )
    }
    tokenizer = Tokenizer(models.BPE(token_to_id, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "small.json"))
    vocabulary = Vocabulary.load(spark, "small.json", str(tmp_path))
    assert is_rank_based_bpe(vocabulary) == by_rank
    assert encode_texts(make_worker_encoder(spark, vocabulary, 2)(), ["abc cab"]) == [
        [*tokenizer.encode("abc cab").ids, 2]
    ]


def test_tasks_on_same_worker_share_encoder(spark, vocabulary):
    get_encoder = make_worker_encoder(spark, vocabulary, 2)

    def track_encoder_reuse(batches):
        for _ in batches:
            was_used, get_encoder().was_used = hasattr(get_encoder(), "was_used"), True
            yield pa.record_batch({"worker": [os.getpid()], "was_used": [was_used]})

    num_tasks = 8 * spark.sparkContext.defaultParallelism
    rows = (
        spark.range(num_tasks, numPartitions=num_tasks)
        .mapInArrow(track_encoder_reuse, "worker bigint, was_used boolean")
        .collect()
    )
    assert (
        sum(not row.was_used for row in rows)
        == len({row.worker for row in rows})
        < num_tasks
    )

import hashlib
import zlib
from collections import Counter
from dataclasses import replace
from itertools import batched, groupby
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from erari.llm import queries, training_shards
from erari.llm.training_shards import (
    ShardLayout,
    ShardSet,
    permute_indices,
    write_shards,
)
from tests.comparing import to_sorted_tuples, records
from tests.llm.corpora import create_documents_df, edge_case_rows, stored_rows

END = 50256
LAYOUT = ShardLayout(END, key="first run", sequence_length=100, sequences_per_shard=250)


def read_shard_files(directory: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in directory.glob("shard-*.bin")}


def reference_permuted_index(index: int, count: int, key: str) -> int:
    def mix_hash64(value: int) -> int:
        value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
        value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
        return value ^ value >> 31

    modulus = next(2**bits for bits in range(1, 33) if 4**bits >= count)
    left, right = divmod(index, modulus)
    for round_key in batched(hashlib.blake2b(key.encode(), digest_size=48).digest(), 8):
        left, right = (
            right,
            left ^ mix_hash64(right ^ int.from_bytes(round_key, "little")) % modulus,
        )
    permuted = left * modulus + right
    return (
        permuted if permuted < count else reference_permuted_index(permuted, count, key)
    )


def reference_shuffle_key(doc_id: int, text: str) -> tuple[int, int]:
    """Return the sort key that determines a document's position in the shuffled order.

    Mirrors Spark's ``xxhash64``, which starts from seed 42 and seeds each value's hash with the previous hash.
    """
    running_hash = xxhash.xxh64_intdigest(b"", 42)
    for value in (doc_id, xxhash.xxh64_intdigest(text.encode(), 42)):
        running_hash = xxhash.xxh64_intdigest(value.to_bytes(8, "little"), running_hash)
    return running_hash >> 33, doc_id


def test_training_order_query_files_and_index_match_reference(
    spark, sample, plain_ids, tmp_path, monkeypatch
):
    documents = sorted(
        stored_rows(sample, "documents", "doc_id", "text"),
        key=lambda row: reference_shuffle_key(*row),
    )
    sequences = list(
        batched(
            (
                (doc_id, token_id)
                for doc_id, text in documents
                for token_id in [*plain_ids(text), END]
            ),
            2048,
        )
    )
    expected, bytes_by_slot = [], {}
    for i, sequence in enumerate(sequences):
        (token_doc_ids, ids), slot = zip(*sequence), reference_permuted_index(
            i, len(sequences), ""
        )
        bytes_by_slot[slot] = np.array(
            [*ids, *[END] * (2048 - len(ids))], "<u2"
        ).tobytes()
        doc_ids = [doc_id for doc_id, _ in groupby(token_doc_ids)]
        expected.append(
            (
                slot,
                0,
                4096 * slot,
                i,
                len(ids),
                zlib.crc32(bytes_by_slot[slot]),
                doc_ids,
            )
        )
    monkeypatch.setattr(queries, "scratch_folder", lambda _: str(tmp_path))
    index_df = queries.training_order(spark, sample)
    assert to_sorted_tuples(index_df, *index_df.columns) == sorted(expected)
    assert read_shard_files(tmp_path) == {
        "shard-00000000.bin": b"".join(map(bytes_by_slot.get, sorted(bytes_by_slot)))
    }


def test_literal_end_of_text_marker_is_not_encoded_as_special_token(
    spark, vocabulary, tmp_path
):
    documents_df = create_documents_df(
        spark, [(1, "one <|endoftext|> two"), (2, "<|endoftext|>")]
    )
    (row,) = records(write_shards(documents_df, str(tmp_path), vocabulary, LAYOUT))
    (ids,) = ShardSet.open(tmp_path.as_uri()).read()
    assert row["n_tokens"] > 15 and ids[: row["n_tokens"]].tolist().count(END) == 2


def test_converts_hadoop_uri_to_arrow_uri(monkeypatch):
    monkeypatch.setattr(
        training_shards.pyarrow.fs,
        "FileSystem",
        SimpleNamespace(from_uri={}.__getitem__),
    )
    with pytest.raises(KeyError, match="s3://bucket/run:1"):
        ShardSet.open("s3a://bucket/run:1")


def test_unwritable_output_path_fails_before_reading_input(spark, vocabulary, tmp_path):
    (tmp_path / "file").touch()
    unreadable_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(raise_error('text was read')) AS text"
    )
    with pytest.raises(Exception, match="Cannot create directory"):
        write_shards(
            unreadable_df, str(tmp_path / "file" / "shards"), vocabulary, LAYOUT
        )


@given(st.integers(1, 3000), st.text(max_size=5))
def test_permute_indices_is_bijective(count, key):
    assert sorted(permute_indices(np.arange(count), count, key)) == list(range(count))


def test_permutation_depends_on_key_and_decorrelates_adjacent_indices():
    indices = np.arange(5000)
    slots = permute_indices(indices, 10**12, "a")
    assert (slots != permute_indices(indices, 10**12, "b")).all()
    assert (
        abs(np.corrcoef(slots[:-1], slots[1:])[0, 1]) < 0.05
        and 0.9e12 < slots.max() < 1e12
    )


def test_edge_case_rows_round_trip_and_reading_resumes_at_any_slot(
    spark, vocabulary, plain_ids, tmp_path
):
    index = records(
        write_shards(
            create_documents_df(spark, edge_case_rows()),
            str(tmp_path),
            vocabulary,
            LAYOUT,
        )
    )
    shards = ShardSet.open(tmp_path.as_uri())
    files = read_shard_files(tmp_path)
    sequences = list(shards.read())
    assert (
        sorted(row["slot"] for row in index) == list(range(len(sequences)))
        and len(files) > 2
    )
    for row in index:
        record = files[f"shard-{row['shard']:08d}.bin"][row["byte_offset"] :][
            : shards.stride
        ]
        assert (
            record == sequences[row["slot"]].tobytes()
            and zlib.crc32(record) == row["ids_crc32"]
        )
    index.sort(key=lambda row: row["sequence"])
    token_stream = np.concatenate(
        [sequences[row["slot"]][: row["n_tokens"]] for row in index]
    )
    documents = np.split(token_stream, np.flatnonzero(token_stream == END)[:-1] + 1)
    assert Counter(tuple(ids[:-1]) for ids in documents) == Counter(
        tuple(plain_ids(row[1])) for row in edge_case_rows()
    )
    assert {doc_id for row in index for doc_id in row["doc_ids"]} == {
        row[0] for row in edge_case_rows()
    }
    for slot in (1, 249, 250, len(sequences) - 1, len(sequences)):
        assert np.array_equal(list(shards.read(slot)), sequences[slot:])


def test_rerun_after_failure_writes_identical_files_regardless_of_partitioning(
    spark, vocabulary, tmp_path, monkeypatch
):
    documents_df = create_documents_df(spark, edge_case_rows())
    write_shards(documents_df, str(tmp_path / "once"), vocabulary, LAYOUT)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(training_shards, "asdict", lambda _: 1 / 0)
        write_shards(
            documents_df,
            str(tmp_path / "twice"),
            vocabulary,
            replace(LAYOUT, key="stopped"),
        )
    with pytest.raises(FileNotFoundError):
        ShardSet.open((tmp_path / "twice").as_uri())
    write_shards(
        documents_df.repartition(3),
        str(tmp_path / "twice"),
        vocabulary,
        LAYOUT,
        block_bytes=20_000,
    )
    assert read_shard_files(tmp_path / "twice") == read_shard_files(tmp_path / "once")
    with pytest.raises(FileExistsError):
        write_shards(documents_df, str(tmp_path / "once"), vocabulary, LAYOUT)


def test_splits_fragments_for_requested_shards_without_sending_token_ids_to_python(
    spark,
):
    shards = ShardSet(
        "", ShardLayout(END, sequence_length=4, sequences_per_shard=2), "<u2", tokens=23
    )
    bounds = [(0, 1), (1, 4), (4, 21), (21, 23)]
    rows = [
        (start, start, end - start, np.arange(start, end, dtype="<u2").tobytes())
        for start, end in bounds
    ]
    token_stream_df = spark.createDataFrame(
        rows, "doc_id bigint, start bigint, length bigint, ids binary"
    )
    indexed_tokens = []
    for shard_range in (range(0, 1), range(1, 3)):
        fragments_df = training_shards._split_into_fragments(
            token_stream_df, shards, shard_range
        )
        for row in records(fragments_df):
            assert row["shard"] in shard_range and row[
                "slot"
            ] == reference_permuted_index(row["sequence"], 6, "")
            indexed_tokens += enumerate(
                np.frombuffer(row["ids"], "<u2").tolist(),
                4 * row["sequence"] + row["offset"],
            )
    assert sorted(indexed_tokens) == [(i, i) for i in range(23)]
    plan = fragments_df._jdf.queryExecution().optimizedPlan().toString()
    (arrow_node,) = (line for line in plan.splitlines() if "Arrow" in line)
    assert "ids#" not in arrow_node


def test_token_ids_use_four_bytes_when_they_exceed_uint16(spark, vocabulary, tmp_path):
    write_shards(
        create_documents_df(spark, [(1, None)]),
        str(tmp_path),
        vocabulary,
        ShardLayout(70_000, sequence_length=2),
    )
    assert [ids.tolist() for ids in ShardSet.open(tmp_path.as_uri()).read()] == [
        [70_000, 70_000]
    ]

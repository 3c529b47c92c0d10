from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import corpus_pipeline
from erari.llm import queries
from erari.llm.tables import SCHEMAS
from erari.workspace import materialize
from tests.comparing import grouped, to_sorted_tuples, list_queries, records
from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    edge_case_rows,
    prose,
    stored_rows,
)


def test_each_stage_processes_previous_stage_output(spark):
    clean_rows = [(100 + i, prose(100 + i, 200), "en", "bcd"[i % 3]) for i in range(30)]
    duplicate_rows = [
        (200, clean_rows[0][1], "en", "b"),
        (201, apply_random_edits(clean_rows[1][1], 2, 0), "en", "b"),
    ]
    documents_df = create_documents_df(
        spark, [*edge_case_rows(), *clean_rows, *duplicate_rows]
    )
    columns, ids_by_stage = documents_df.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = materialize(stage(spark, documents_df, "unused"))
        assert documents_df.columns == columns and set(
            to_sorted_tuples(documents_df, "row", "key", "kept")
        ) == {("mine",) * 3}
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in to_sorted_tuples(documents_df, "doc_id"))
        )
    after_quality, after_exact_dedup, after_near_dedup, after_mixing = ids_by_stage
    assert after_quality == Counter(
        [None, None, 4, 4, 5, 5, 2**62, *range(100, 130), 200, 201]
    )
    assert after_quality - after_exact_dedup == Counter([None, 4, 4, 100])
    assert after_exact_dedup - after_near_dedup == Counter([201])
    assert after_near_dedup < after_mixing <= after_near_dedup + after_near_dedup
    pieces = records(corpus_pipeline.pack_sequences(spark, documents_df, "unused"))
    assert Counter(row["doc_id"] for row in pieces if row["piece"] == 0) == after_mixing


def test_pipeline_packs_filtered_deduplicated_documents_at_most_twice(
    spark, sample, plain_ids
):
    texts = dict(stored_rows(sample, "documents", "doc_id", "text"))
    pieces = records(corpus_pipeline.run(spark, sample))
    pieces_by_doc = grouped(pieces, lambda row: row["doc_id"])
    assert (
        len({texts[doc_id] for doc_id in pieces_by_doc})
        == len(pieces_by_doc)
        > len(texts) / 2
    )
    for doc_id, doc_pieces in pieces_by_doc.items():
        assert sum(row["length"] for row in doc_pieces) / (
            len(plain_ids(texts[doc_id])) + 1
        ) in (1, 2)
        assert len(texts[doc_id].split()) >= 20
    assert len(set(to_sorted_tuples(pieces, "sequence_id", "doc_id", "piece"))) == len(
        pieces
    )


def test_empty_tables_produce_no_rows(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    jobs = [corpus_pipeline.run, *list_queries(queries)]
    with ThreadPoolExecutor(max_workers=4) as pool:
        assert list(pool.map(lambda job: records(job(spark, str(tmp_path))), jobs)) == [
            []
        ] * len(jobs)

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from erari.filesystem import HadoopDirectory
from erari.sinks.exports import Export
from erari.sinks.tables import Table
from erari.sources import lookups
from erari.workspace import (
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    materialize,
)
from tests.comparing import to_sorted_tuples, read_published_records

TABLE = Table("things", key=["key"])
EXPORT = Export("things", "key int")
STRING_COLUMN_EXPORT = Export("things", "name string")


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(
        list(pairs), "key int, text string"
    ).coalesce(1)


def test_load_replaces_only_matching_keys(spark, output, rows):
    table = TABLE.at(spark, output)
    assert not table.exists()
    table.replace(rows((1, "a"), (1, "b"), (2, "c"), (3, "d"), (None, "e")))
    snapshot_df = table.read()
    written_df = table.replace(
        rows((1, "x"), (None, "y")), cleared=rows((2, None), (2, None))
    )
    assert to_sorted_tuples(written_df, "key", "text") == [(None, "y"), (1, "x")]
    assert to_sorted_tuples(table.read(), "key", "text") == [
        (None, "y"),
        (1, "x"),
        (3, "d"),
    ]
    assert snapshot_df.count() == 5


def test_interrupted_load_leaves_table_unchanged(spark, output, rows, stop_before):
    table = TABLE.at(spark, output)
    table.replace(rows((1, "a"), (2, "b")))
    with stop_before(TABLE):
        table.replace(rows((1, "lost")), cleared=rows((2, None)))
    table.replace(rows((3, "c")))
    assert to_sorted_tuples(table.read(), "text") == [("a",), ("b",), ("c",)]


def test_loads_are_compacted_when_max_loads_is_exceeded(spark, output, rows):
    table = Table("things", key=["key"], max_loads=2).at(spark, output)
    for i in range(3):
        table.replace(rows((0, f"last {i}"), (i + 1, "kept")))
    assert to_sorted_tuples(table.read(), "key", "text") == [
        (0, "last 2"),
        (1, "kept"),
        (2, "kept"),
        (3, "kept"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1


def test_compaction_merges_small_loads_by_key_without_rewriting_large_initial_load(
    spark, output, rows
):
    table = Table("things", key=["key"], max_loads=3).at(spark, output)
    initial_df = table.replace(
        spark.range(5000).selectExpr("int(id) AS key", "md5(id || '') AS text")
    )
    expected, initial_files = dict(to_sorted_tuples(initial_df, "key", "text")), set(
        initial_df.inputFiles()
    )
    for i in range(12):
        table.replace(
            rows((i % 5, f"load {i}")), cleared=rows((i * 3 % 7, None), (100 + i, None))
        )
        expected = {
            key: text
            for key, text in expected.items()
            if key not in (i * 3 % 7, 100 + i)
        }
        expected[i % 5] = f"load {i}"
    files = set(table.read().inputFiles())
    assert to_sorted_tuples(table.read(), "key", "text") == sorted(expected.items())
    assert initial_files <= files and len({Path(file).parent for file in files}) <= 3


def test_replace_routed_stores_accepted_rows_and_returns_notes_for_all_rows(
    spark, output, rows
):
    table = TABLE.at(spark, output)
    table.replace(rows((1, "old"), (2, "old"), (3, "old")))
    routed_df = rows((1, "kept"), (1, None), (2, None)).withColumn(
        "reason", F.nvl2("text", F.lit("good"), F.lit("bad"))
    )
    notes_df = table.replace_routed(routed_df, F.col("reason") == "good", "reason")
    assert to_sorted_tuples(notes_df, "key", "reason") == [
        (1, "bad"),
        (1, "good"),
        (2, "bad"),
    ]
    assert to_sorted_tuples(table.read(), *table.read().columns) == [
        (1, "kept"),
        (3, "old"),
    ]


def test_append_compacts_batches_and_is_idempotent_on_replay(
    spark, output, rows, stop_before
):
    table_spec = Table("things", max_loads=3)
    table = table_spec.at(spark, output)
    table.append(
        spark.range(5000).selectExpr("0 AS key", "md5(id || '') AS text"), batch_id=0
    )
    initial_files = set(table.read().inputFiles())
    for batch_id in range(1, 8):
        if batch_id == 4:
            with stop_before(table_spec):
                table.append(rows((batch_id, "lost")), batch_id)
        table.append(rows((batch_id, "kept")), batch_id)
        table.append(rows((batch_id, "replayed")), batch_id)
    assert to_sorted_tuples(
        table.read().filter("key > 0"), "key", "batch_id", "text"
    ) == [(i, i, "kept") for i in range(1, 8)]
    active_loads = {Path(file).parent.name for file in table.read().inputFiles()}
    assert len(active_loads) <= 3 and initial_files <= set(table.read().inputFiles())
    assert {Path(load).name for load in table.expired_loads()} == {
        f"load={i}" for i in range(1, 10)
    } - active_loads


def test_partitioned_table_supports_empty_load(spark, output, rows):
    table = Table(
        "things", key=["key"], partition_by=["key"], schema="key int, text string"
    ).at(spark, output)
    assert table.replace(rows()).count() == table.read().count() == 0
    table.replace(rows((1, "a")))
    assert to_sorted_tuples(table.read(), "key", "text") == [(1, "a")]


def test_export_round_trips_text_and_overwrites_by_partition(spark, output, rows):
    df = rows(
        (1, "007"),
        (1, ""),
        (1, None),
        (1, 'Plaça, "Major"\n'),
        (2, "old"),
        (3, "emptied"),
    )
    export = EXPORT.at(spark, output)
    assert export.read_records(df.schema).isEmpty()
    export.write_records(df, cleared=df)
    export.write_records(rows((2, "new")), cleared=rows((3, None)))
    current_rows = to_sorted_tuples(export.read_records(df.schema), "key", "text")
    assert current_rows == [
        (1, None),
        (1, ""),
        (1, "007"),
        (1, 'Plaça, "Major"\n'),
        (2, "new"),
    ]
    assert (
        to_sorted_tuples(read_published_records(EXPORT, output), "key", "text")
        == current_rows
    )


def test_failure_during_write_or_before_publish_preserves_previous_export(
    spark, output, rows, monkeypatch
):
    export = EXPORT.at(spark, output)
    initial_df = rows((1, "a"), (2, "b"), (None, "c"))
    export.write_records(initial_df, cleared=initial_df)
    with pytest.raises(Exception, match="stopped for the test"):
        failing_expr = F.when(
            F.col("key") == 2, F.raise_error("stopped for the test")
        ).otherwise("{}")
        export.write_lines(
            rows((1, "lost"), (2, "lost")), failing_expr, cleared=initial_df
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopDirectory, "touch", lambda *_: 1 / 0)
        export.write_records(rows((1, "lost")), cleared=initial_df)
    snapshot_df = export.read_records(initial_df.schema)
    assert export.expired_generations() == []
    export.write_records(rows((3, "d")), cleared=initial_df)
    assert to_sorted_tuples(snapshot_df, "text") == [("a",), ("b",), ("c",)]
    assert to_sorted_tuples(export.read_records(initial_df.schema), "text") == [("d",)]
    assert [Path(path).name for path in export.expired_generations()] == [
        f"generation={i}" for i in (1, 2, 3)
    ]


def write_arrays(export, elements_df) -> None:
    envelopes_df = (
        elements_df.select("name").distinct().withColumn("frame", F.lit(["[", "]"]))
    )
    export.write_documents(
        envelopes_df,
        elements_df.withColumns({"list": F.lit(0), "json": F.concat_ws("", "order")}),
        envelopes_df,
    )


def test_documents_on_mounted_disk_use_one_file_each_and_are_read_without_listing(
    spark, output
):
    export = STRING_COLUMN_EXPORT.at(spark, output)
    write_arrays(
        export,
        spark.range(25_000).selectExpr(
            "if(id < 3, 'small', 'large') AS name", "id AS order"
        ),
    )
    documents_df = export.read_documents("array<int>")
    assert to_sorted_tuples(documents_df, "name", "document") == [
        ("large", list(range(3, 25_000))),
        ("small", [0, 1, 2]),
    ]
    assert not [file for file in documents_df.inputFiles() if "generation=" in file]
    assert (
        sum(path.is_file() for path in Path(export.path, "generation=1").rglob("*"))
        == 2
    )


def test_export_layout_and_bytes_match_across_filesystems(spark, tmp_path):
    def read_part_files(root: Path) -> dict[Path, bytes]:
        return {
            file.parent.relative_to(root): file.read_bytes()
            for file in root.glob("*/generation=1/*/part-*")
        }

    names = [None, "../a/b", "007", "100% {a}=[b]: c?", "it's\t#1*"]
    local_dir = tmp_path / "a disk"
    viewfs_dir = tmp_path / "store"
    viewfs_dir.mkdir()
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./store", viewfs_dir.as_uri()
    )
    elements_df = spark.createDataFrame(
        [(name, i) for name in names for i in (2, 1)], "name string, order int"
    )
    for output in (str(local_dir), "viewfs://exports/store"):
        export = STRING_COLUMN_EXPORT.at(spark, output)
        write_arrays(export, elements_df.coalesce(1))
        assert to_sorted_tuples(
            export.read_documents("array<int>"), "name", "document"
        ) == [(name, [1, 2]) for name in names]
    assert len(read_part_files(local_dir)) == len(names) and read_part_files(
        local_dir
    ) == read_part_files(viewfs_dir)


def test_materialize_writes_to_shared_folder(spark, rows):
    assert all(
        get_shared_folder(spark).removeprefix("file:") in file
        for file in materialize(rows((1, "a"))).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark, rows):
    shared_dir = HadoopDirectory(spark, get_shared_folder(spark))
    outer_df = materialize(rows((1, "a")))
    initial_entries = set(shared_dir.names())
    with scratch_scope(spark):
        run_concurrently(spark, lambda: materialize(rows((2, "b"))))
        assert set(shared_dir.names()) > initial_entries
    shared_dir.remove_temporary()
    assert set(shared_dir.names()) == initial_entries and outer_df.count() == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_failure_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_settings_table_over_row_limit_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        lookups.collect_settings_rows(
            spark.range(lookups.MAX_SETTINGS_ROWS + 1), "lookup_entries"
        )

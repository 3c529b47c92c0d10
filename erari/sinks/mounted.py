"""Executor-side text file I/O for datasets with very many partitions on a mounted file system.

Without Hadoop's native library, Spark's writer spawns a process to set the permissions of each file,
checksum and directory on such a file system. The driver then moves every directory into place, and
lists them all on read. This module does no per-partition work on the driver. The directory layout
matches ``partitionBy``.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Hive-style partition paths: the placeholder for null, and the characters escaped in other values.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_ESCAPED_CHARS_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
# A task emits a batch once it has buffered this many bytes of file content.
_MAX_BUFFER_BYTES = 4 << 20


def write_lines(lines_df: DataFrame, root: str, partition_cols: Sequence[str]) -> None:
    """Write each ``value`` as a line in its partition directory.

    Each Spark partition must be sorted by ``partition_cols``. A completed file is renamed after its
    Spark partition ID, so a retried task only overwrites its own files.
    """
    resolve_path = _make_partition_path_resolver(root, partition_cols)

    def concat_lines_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Buffer]]:
        for batch in batches:
            key_runs = pc.run_end_encode(batch["_key"])
            grouped_lines = pa.ListArray.from_arrays(
                [0, *key_runs.run_ends.to_pylist()], batch["line"]
            )
            chunks = pc.binary_join(grouped_lines, pa.scalar(b"", batch["line"].type))
            yield from zip(
                key_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for key, chunks in groupby(concat_lines_by_key(batches), itemgetter(0)):
            temp_path = resolve_path(key) / f".attempt-{task_context.taskAttemptId()}"
            temp_path.parent.mkdir(parents=True, exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines(chunk for _, chunk in chunks)
            temp_path.replace(
                temp_path.with_name(f"part-{task_context.partitionId():05d}.txt")
            )
        yield from ()

    line = F.concat_ws("", "value", F.lit("\n")).cast("binary")
    write_df = lines_df.select(_key(partition_cols), line.alias("line")).mapInArrow(
        write_partition, "_key string"
    )
    write_df.write.format("noop").mode("append").save()


def read_texts(partitions_df: DataFrame, root: str) -> DataFrame:
    """Return one row per file in the given partitions, with the partition columns and the full text as ``value``."""
    partition_cols = partitions_df.columns
    resolve_path = _make_partition_path_resolver(root, partition_cols)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, contents, buffered_bytes = [], [], 0
            for row_index, key in enumerate(batch["_key"].to_pylist()):
                for file in resolve_path(key).iterdir():
                    if not file.name.startswith((".", "_")):
                        row_indices.append(row_index)
                        contents.append(file.read_bytes())
                        buffered_bytes += len(contents[-1])
                if row_indices and (
                    buffered_bytes >= _MAX_BUFFER_BYTES or row_index + 1 == len(batch)
                ):
                    yield batch.select(partition_cols).take(row_indices).append_column(
                        "value", pa.array(contents, pa.binary())
                    )
                    row_indices, contents, buffered_bytes = [], [], 0

    contents_df = partitions_df.select("*", _key(partition_cols)).mapInArrow(
        read_files, f"{partitions_df.schema.toDDL()}, value binary"
    )
    return contents_df.withColumn("value", F.col("value").cast("string"))


def _key(partition_cols: Sequence[str]) -> Column:
    """Encode the partition values as a single string. See :func:`_make_partition_path_resolver` for decoding."""
    return F.concat_ws(
        "/", *(F.hex(F.concat_ws("", name)) for name in partition_cols)
    ).alias("_key")


def _make_partition_path_resolver(
    root: str, partition_cols: Sequence[str]
) -> Callable[[str], Path]:
    """Return a function that maps a :func:`_key` value to its partition directory.

    It is a closure so that it can be serialized to executors that do not have this library installed.
    """

    def resolve_path(key: str) -> Path:
        values = (
            bytes.fromhex(value).decode(errors="replace") for value in key.split("/")
        )
        escaped = (
            _ESCAPED_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
            or _NULL_PARTITION_VALUE
            for value in values
        )
        return Path(
            root, *(f"{name}={value}" for name, value in zip(partition_cols, escaped))
        )

    return resolve_path

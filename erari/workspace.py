"""Utilities for scratch space on shared storage and for running independent writes concurrently."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from erari.filesystem import HadoopDirectory

# A table gets a broadcast hint only after its measured size has been checked against this limit.
MAX_BROADCAST_BYTES = 64 << 20

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors, configured by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, in which case a temporary folder is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can read and write."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="erari-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage, deleted when its :func:`scratch_scope` or the application exits."""
    folder = HadoopDirectory(spark, get_shared_folder(spark)).make_temporary(
        f"erari-{uuid.uuid4().hex}"
    )
    _scoped_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and materialized tables created inside this context."""
    folders: list[str] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            HadoopDirectory(spark, folder).remove_temporary()


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage in a way that survives executor loss. Downstream reads get column
    pruning, and Spark plans joins using the table's actual size.
    """
    path = f"{scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    table = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return table, observation.get


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    Waits for all steps to finish before returning or raising the first error in argument order.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(step)) for step in steps
        ]
    return [future.result() for future in futures]

"""Utilities for starting streaming queries and replaying tables as streams."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from erari.sinks.tables import Table
from erari.sources.inputs import Inputs
from erari.sources.schemas import SCHEMAS
from erari.workspace import scratch_folder, scratch_scope

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, table_name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` using the input table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that incrementally updates ``table`` from the input tables in ``sources``.

    ``changes`` transforms the streams and the static tables in ``fixed`` (as of query start) into each
    micro-batch's changed rows. These are upserted by key, unless ``store`` provides a custom writer.
    Either way writes are idempotent, so reprocessing a batch after a restart neither loses nor
    duplicates rows.
    """

    sources: Sequence[str]
    table: Table
    changes: Callable[..., DataFrame] = lambda df: df
    store: Callable[[DataFrame, int, Inputs, str], None] | None = None
    fixed: Sequence[str] = ()

    def start(
        self,
        streams: Sequence[DataFrame],
        inputs: Inputs,
        output: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if it is unset, processing available data and stopping.

        The checkpoint is stored next to the table. State never expires, so it is kept in RocksDB rather
        than on the heap unless the session configures another provider.
        """
        table = self.table.at(inputs.spark, output)

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(inputs.spark):
                if self.store:
                    self.store(batch, batch_id, inputs, output)
                else:
                    table.replace(batch)

        writer = (
            self.changes(*streams, *map(inputs.table, self.fixed))
            .writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", f"{table.path}_progress")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _temporary_conf_defaults(inputs.spark, _ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def replay(self, inputs: Inputs, output: str, batches: int = 3) -> DataFrame:
        """Replay the full source tables in about ``batches`` micro-batches and return the output table."""
        self.start(
            [_read_as_micro_batches(inputs, name, batches) for name in self.sources],
            inputs,
            output,
        ).awaitTermination()
        return self.table.at(inputs.spark, output).read()


def _read_as_micro_batches(inputs: Inputs, table_name: str, batches: int) -> DataFrame:
    """Read a table as a stream.

    Micro-batches consume whole Parquet files, so a table with too few is first repartitioned into a scratch copy.
    """
    spark = inputs.spark
    df = inputs.table(table_name)
    path = inputs.path(table_name)
    num_files = len(df.inputFiles()) if inputs.is_parquet(table_name) else 0
    if num_files < batches:
        num_files = max(batches, spark.sparkContext.defaultParallelism)
        path = f"{scratch_folder(spark)}/rows"
        df.repartition(num_files).write.parquet(path)
    return read_stream(spark, table_name, path, math.ceil(num_files / batches))


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` the session has not set, so a streaming query can copy them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

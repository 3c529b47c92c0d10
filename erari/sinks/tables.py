"""Parquet tables with atomic upserts by key.

Partition overwrite cannot empty a partition, and loses rows if the job fails while swapping
directories. Storage is therefore append-only: each load writes ``load=<n>`` and then adds a commit
marker, and a key's rows come from the latest committed load that contains the key. A load's cost is
proportional to its changes, and an interrupted load leaves the table unchanged. A table supports
only one writer at a time.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from erari.filesystem import HadoopDirectory
from erari.operators.reshape import prepare_for_skew_join, union_all

# Commit markers for an incremental load and a full snapshot, respectively.
_CHANGES, _WHOLE = "_CHANGES", "_WHOLE"
# Followed by a load ID, this marks a compacted load that holds the rows of all loads from that ID onward.
_MERGE_MARKER_PREFIX = "_MERGED_FROM_"
_METADATA_NAME = "_note"


@dataclass(frozen=True)
class Table:
    """An output table definition: its name under the output directory and its upsert key.

    A partitioned table also declares its ``schema``, since an empty load leaves no file to infer it
    from. Loads are compacted so that at most ``max_loads`` are active, which keeps reads cheap.
    """

    name: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    schema: str | None = None
    max_loads: int = 32

    def at(self, spark: SparkSession, output_dir: str) -> "StoredTable":
        return StoredTable(spark, f"{output_dir}/{self.name}", self)


@dataclass(frozen=True)
class StoredTable:
    """A table bound to a storage path."""

    spark: SparkSession
    path: str
    table: Table

    def exists(self) -> bool:
        return bool(self._loads_in_force())

    def may_hold(self, predicate: Column) -> bool:
        """Check, without a shuffle, whether any active load has a matching row, even a superseded one."""
        load_ids = self._loads_in_force()
        return (
            bool(load_ids)
            and not self._reader(load_ids)
            .parquet(*self._folders(load_ids))
            .filter(predicate)
            .isEmpty()
        )

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current snapshot of the table. Later loads do not affect the returned DataFrame.

        ``predicate`` is applied before superseded rows are dropped, so it must give the same result
        for all rows ever loaded for a key.
        """
        load_ids = self._loads_in_force()
        if not load_ids:
            raise FileNotFoundError(f"Nothing has been loaded into {self.path}.")
        return self._read(load_ids, predicate)

    def expired_loads(self) -> list[str]:
        """Return the paths of superseded loads. They can be deleted once no reader uses them."""
        active_ids = self._loads_in_force()
        return [
            f"{self.path}/load={load_id}"
            for load_id in self._load_numbers()
            if active_ids and load_id < active_ids[-1] and load_id not in active_ids
        ]

    def read_or(self, seed_df: DataFrame) -> DataFrame:
        """Return the table, or ``seed_df`` if nothing has been loaded yet."""
        return self.read() if self.exists() else seed_df

    def seed(self, df: DataFrame) -> None:
        """Initialize the table with ``df`` if nothing has been loaded yet."""
        if not self.exists():
            self.overwrite(df)

    def overwrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows. Earlier loads can then be expired."""
        return _select_data_rows(
            self._add_load(_mark_data_rows(df), [_WHOLE]), df.columns
        )

    def replace(self, df: DataFrame, cleared: DataFrame | None = None) -> DataFrame:
        """Replace the rows of every key in ``df``, delete keys found only in ``cleared``, and return the written rows."""
        load_df = _mark_data_rows(df)
        if cleared is not None and self.exists():
            load_df = union_all([load_df, self._bare_keys(cleared)])
        return _select_data_rows(self._add_changes(load_df), df.columns)

    def replace_in_steps(self, dfs: Sequence[DataFrame]) -> DataFrame:
        """Run :meth:`replace` for each DataFrame in order and return all written rows, using the first one's schema."""
        load_ids = []
        for df in dfs:
            load_ids.append(self._next_load())
            self.replace(df)
        return self.spark.read.schema(dfs[0].schema).parquet(*self._folders(load_ids))

    def replace_routed(
        self, df: DataFrame, is_data_row: Column, metadata_col: str
    ) -> DataFrame:
        """Replace the rows of every key in ``df`` with those that satisfy ``is_data_row``.

        Returns the key and ``metadata_col`` of all input rows. The metadata is written in the same pass,
        in a column hidden from table readers, so reports can use it without rescanning the input.
        """
        masked_cols = {
            name: F.when(is_data_row, F.col(name))
            for name in df.drop(*self.table.key, metadata_col).columns
        }
        load_df = self._add_changes(
            df.withColumns({**masked_cols, "_is_row": is_data_row}).withColumnRenamed(
                metadata_col, _METADATA_NAME
            )
        )
        return load_df.select(
            *self.table.key, F.col(_METADATA_NAME).alias(metadata_col)
        )

    def clear(self, keys_df: DataFrame) -> None:
        """Delete all rows for the given keys."""
        self.replace(
            keys_df.select(*self.table.key).filter(F.lit(False)), cleared=keys_df
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to a table without a key, skipping a replay of the last committed batch."""
        load_ids = self._loads_in_force()
        batch_marker = f"_BATCH_{batch_id}"
        if load_ids and HadoopDirectory(self.spark, self.path).has(
            f"load={load_ids[-1]}/{batch_marker}"
        ):
            return
        df = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        markers = [batch_marker, _CHANGES]
        if len(load_ids) >= self.table.max_loads:
            ids_to_compact = self._loads_to_merge(load_ids)
            df = union_all([self._read(ids_to_compact), df])
            markers.insert(0, _merge_marker(load_ids, ids_to_compact))
        self._add_load(_mark_data_rows(df), markers)

    def _add_changes(self, load_df: DataFrame) -> DataFrame:
        """Add an incremental load, then compact the most recent small loads by key if there are too many.

        The compacted load retains tombstones as long as earlier loads may still contain the deleted keys.
        """
        written_df = self._add_load(load_df, [_CHANGES])
        load_ids = self._loads_in_force()
        if len(load_ids) > self.table.max_loads:
            ids_to_compact = self._loads_to_merge(load_ids)
            compacted_df = _mark_data_rows(self._read(ids_to_compact))
            if len(ids_to_compact) < len(load_ids):
                compacted_df = union_all(
                    [
                        compacted_df,
                        self._bare_keys(
                            self._latest(ids_to_compact).filter(~F.col("_is_row"))
                        ),
                    ]
                )
            self._add_load(
                compacted_df, [_merge_marker(load_ids, ids_to_compact), _CHANGES]
            )
        return written_df

    def _bare_keys(self, df: DataFrame) -> DataFrame:
        return df.select(*self.table.key).distinct().withColumn("_is_row", F.lit(False))

    def _folders(self, load_ids: Sequence[int]) -> list[str]:
        return [f"{self.path}/load={load_id}" for load_id in load_ids]

    def _reader(self, load_ids: Sequence[int]) -> DataFrameReader:
        reader = self.spark.read.options(
            basePath=self.path, mergeSchema=len(load_ids) > 1
        )
        return (
            reader.schema(f"{self.table.schema}, _is_row boolean, load int")
            if self.table.schema
            else reader
        )

    def _read(
        self, load_ids: Sequence[int], predicate: Column | None = None
    ) -> DataFrame:
        return (
            self._latest(load_ids, predicate)
            .filter("_is_row")
            .drop("_is_row", _METADATA_NAME, "load")
        )

    def _latest(
        self, load_ids: Sequence[int], predicate: Column | None = None
    ) -> DataFrame:
        """Return each key's data rows and tombstones from the latest of the given loads that contains the key."""
        paths = self._folders(load_ids)
        reader = self._reader(load_ids)
        row_filter = F.lit(True) if predicate is None else predicate | ~F.col("_is_row")
        df = reader.parquet(*paths).filter(row_filter)
        if self.table.key and len(load_ids) > 1:
            # Read later loads separately so Spark can tell when they are small and avoid shuffling the first.
            later_keys_df = (
                reader.schema(df.schema)
                .parquet(*paths[1:])
                .filter(row_filter)
                .groupBy(
                    *(F.col(name).alias(f"_later_{name}") for name in self.table.key)
                )
                .agg(F.max("load").alias("_later_load"))
            )
            key_conditions = [
                F.col(name).eqNullSafe(F.col(f"_later_{name}"))
                for name in self.table.key
            ]
            df = df.join(
                prepare_for_skew_join(later_keys_df),
                [*key_conditions, F.col("load") < F.col("_later_load")],
                "left_anti",
            )
        return df

    def _loads_to_merge(self, load_ids: Sequence[int]) -> Sequence[int]:
        """Select the most recent loads for compaction, stopping at one larger than their combined size.

        This limits write amplification.
        """
        sizes = [
            HadoopDirectory(self.spark, f"{self.path}/load={load_id}").size()
            for load_id in load_ids
        ]
        start = max(len(load_ids) - 2, 0)
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return load_ids[start:]

    def _add_load(self, load_df: DataFrame, markers: Sequence[str]) -> DataFrame:
        load_path = f"{self.path}/load={self._next_load()}"
        load_df.write.partitionBy(*self.table.partition_by).parquet(load_path)
        for marker in markers:
            HadoopDirectory(self.spark, load_path).touch(marker)
        return self.spark.read.schema(load_df.schema).parquet(load_path)

    def _next_load(self) -> int:
        return max(self._load_numbers(), default=0) + 1

    def _load_numbers(self) -> list[int]:
        names = HadoopDirectory(self.spark, self.path).names()
        return sorted(
            int(name.removeprefix("load="))
            for name in names
            if name.startswith("load=")
        )

    def _loads_in_force(self) -> list[int]:
        """Return the IDs of the active loads (committed and not superseded), oldest first."""
        active_ids, merged_from = [], math.inf
        for load_id in reversed(self._load_numbers()):
            markers = (
                HadoopDirectory(self.spark, f"{self.path}/load={load_id}").matching(
                    "_*"
                )
                if load_id < merged_from
                else []
            )
            if _WHOLE in markers:
                return [load_id, *active_ids]
            if _CHANGES in markers:
                active_ids.insert(0, load_id)
                merged_from = _get_first_merged_load(markers, load_id)
        return active_ids


def _mark_data_rows(df: DataFrame) -> DataFrame:
    return df.withColumn("_is_row", F.lit(True))


def _select_data_rows(load_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return load_df.filter("_is_row").select(*columns)


def _merge_marker(load_ids: Sequence[int], ids_to_compact: Sequence[int]) -> str:
    return f"{_MERGE_MARKER_PREFIX}{max((load_id for load_id in load_ids if load_id < ids_to_compact[0]), default=0) + 1}"


def _get_first_merged_load(markers: Sequence[str], load_id: int) -> int:
    """Return the earliest load ID that a compacted load covers, or ``load_id`` if it is not a compacted load."""
    return next(
        (
            int(name.removeprefix(_MERGE_MARKER_PREFIX))
            for name in markers
            if name.startswith(_MERGE_MARKER_PREFIX)
        ),
        load_id,
    )

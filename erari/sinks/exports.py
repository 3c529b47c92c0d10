"""Atomically published JSON datasets, partitioned by organization, year or plan.

Nothing is overwritten. A run writes its partitions to a new ``generation=<n>``, along with a JSON
Lines ``manifest=<n>`` that lists every active partition and its generation. It then commits by
adding a ``_PUBLISHED`` marker to the manifest. Readers use the latest published manifest, so they
see either all of a run's output or none of it. An export supports only one writer at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erari.filesystem import HadoopDirectory
from erari.functions.json_values import to_json_record
from erari.operators.reshape import prepare_for_skew_join, union_all
from erari.session import get_shuffle_partitions
from erari.sinks import mounted
from erari.workspace import run_concurrently

_PUBLISHED = "_PUBLISHED"
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class Export:
    """An export definition: its name under the output directory and the DDL of its partition columns (``folders``)."""

    name: str
    folders: str

    def at(self, spark: SparkSession, output_dir: str) -> "StoredExport":
        return StoredExport(
            spark, f"{output_dir}/{self.name}", StructType.fromDDL(self.folders)
        )


@dataclass(frozen=True)
class StoredExport:
    """An export bound to a storage path.

    Each write replaces the partitions it has data for, and drops any others that ``cleared`` matches on
    some or all partition columns. The input is read more than once, so it should be stored or materialized.
    """

    spark: SparkSession
    path: str
    folders: StructType

    def write_lines(
        self, df: DataFrame, line: Column, cleared: DataFrame, key: Sequence[str] = ()
    ) -> None:
        """Publish one line of text per row.

        Range partitioning keeps a small partition in one file and splits a large one across tasks,
        using a hash of ``key`` (all columns by default).
        """
        partition_cols = self.folders.names
        salt = F.xxhash64(*key or df.columns)
        repartitioned_df = df.repartitionByRange(
            get_shuffle_partitions(self.spark), *partition_cols, salt
        )
        self._publish(
            repartitioned_df.sortWithinPartitions(*partition_cols).select(
                *partition_cols, line
            ),
            df,
            cleared,
        )

    def write_records(
        self, df: DataFrame, cleared: DataFrame, key: Sequence[str] = ()
    ) -> None:
        """Publish each row as a JSON record, including null fields. See :meth:`write_lines`."""
        self.write_lines(
            df,
            to_json_record(**{name: F.col(name) for name in df.columns}),
            cleared,
            key,
        )

    def write_documents(
        self,
        templates_df: DataFrame,
        elements_df: DataFrame,
        cleared: DataFrame,
        split_threshold: int | None = None,
    ) -> None:
        """Publish one JSON document per partition in ``templates_df``, line by line so no task holds it in memory.

        A template's ``frame`` column lists the text fragments before, between and after the document's
        arrays. Each row of ``elements_df`` has the zero-based index of its array (``list``), a sort
        key that is unique within that array (``order``), and its ``json``.

        A document with more than ``split_threshold`` elements is written in parallel as several
        files, to be concatenated in file name order. Any other document is a single file.
        """
        partition_cols = self.folders.names
        section_key = [*self.folders.names, "section"]
        fragments_df = templates_df.select(
            *partition_cols, F.posexplode("frame").alias("list", "json")
        )
        lines_df = union_all(
            df.withColumn("section", 2 * F.col("list") + offset)
            for offset, df in enumerate(
                [
                    fragments_df,
                    elements_df.select(*partition_cols, "list", "order", "json"),
                ]
            )
        )
        num_partitions = get_shuffle_partitions(self.spark)
        if split_threshold is None:
            repartitioned_df = lines_df.repartition(num_partitions, *partition_cols)
            needs_comma = (
                F.row_number().over(Window.partitionBy(*section_key).orderBy("order"))
                > 1
            )
        else:
            sections_df = lines_df.groupBy(*section_key).agg(
                F.min("order").alias("first"), F.count("order").alias("size")
            )
            sections_df = sections_df.withColumn(
                "size", F.sum("size").over(Window.partitionBy(*partition_cols))
            )
            split_key = F.when(
                F.col("size") > split_threshold, F.struct("section", "order")
            )
            repartitioned_df = lines_df.join(
                prepare_for_skew_join(sections_df), section_key
            ).repartitionByRange(num_partitions, *partition_cols, split_key)
            needs_comma = F.col("order") > F.col("first")
        delimited_df = repartitioned_df.withColumn(
            "json", F.concat_ws("", F.when(needs_comma, ","), "json")
        )
        self._publish(
            delimited_df.sortWithinPartitions(*section_key, "order").select(
                *partition_cols, "json"
            ),
            templates_df,
            cleared,
        )

    def read_records(self, schema: StructType) -> DataFrame:
        """Read the records written by :meth:`write_records` from the active partitions."""
        return self._read(whole_files=False).select(
            F.inline(F.array(F.from_json("value", schema, _STRICT_READ_OPTIONS)))
        )

    def read_documents(self, data_type: str, **extra_types: str) -> DataFrame:
        """Read each active partition's ``document``. Only supports single-file output of :meth:`write_documents`.

        ``extra_types`` adds columns that hold the same document parsed as other types.
        """
        column_types = {"document": data_type, **extra_types}
        document_cols = (
            F.from_json("value", column_types[name], _STRICT_READ_OPTIONS).alias(name)
            for name in column_types
        )
        return self._read(whole_files=True).select(*self.folders.names, *document_cols)

    def manifest(self) -> DataFrame:
        """Return each active partition with its ``generation``."""
        schema = f"{self.folders.toDDL()}, generation int"
        if current_version := self._current():
            return self.spark.read.schema(schema).json(
                f"{self.path}/manifest={current_version}"
            )
        return self.spark.createDataFrame([], schema).limit(0)

    def expired_generations(self) -> list[str]:
        """Return the paths of generations with no active partition. They can be deleted once no reader uses them."""
        active_generations = self._generations_in_force(self.manifest())
        current_version = self._current()
        expired = (
            generation
            for generation in self._numbers("generation")
            if generation < current_version and generation not in active_generations
        )
        return [f"{self.path}/generation={generation}" for generation in expired]

    def _publish(
        self, lines_df: DataFrame, updated_df: DataFrame, cleared: DataFrame
    ) -> None:
        partition_cols = self.folders.names
        generation = max(self._numbers("{generation,manifest}"), default=0) + 1
        join_key = F.struct(
            *(name for name in partition_cols if name in cleared.columns)
        ).alias("named")
        retained_df = (
            self.manifest()
            .select("*", join_key)
            .join(cleared.select(join_key).distinct(), "named", "left_anti")
        )
        manifest_df = union_all(
            [
                retained_df,
                updated_df.select(
                    *partition_cols, F.lit(generation).alias("generation")
                ),
            ]
        )
        manifest_df = manifest_df.groupBy(*partition_cols).agg(
            F.max("generation").alias("generation")
        )
        run_concurrently(
            self.spark,
            lambda: self._write(
                lines_df.toDF(*partition_cols, "value"),
                f"{self.path}/generation={generation}",
            ),
            lambda: manifest_df.write.json(
                f"{self.path}/manifest={generation}", ignoreNullFields=False
            ),
        )
        HadoopDirectory(self.spark, f"{self.path}/manifest={generation}").touch(
            _PUBLISHED
        )

    def _write(self, lines_df: DataFrame, path: str) -> None:
        directory = HadoopDirectory(self.spark, path)
        if root := directory.mounted_path():
            directory.make()
            mounted.write_lines(lines_df, root, self.folders.names)
        else:
            lines_df.write.partitionBy(*self.folders.names).text(path)

    def _read(self, whole_files: bool) -> DataFrame:
        def build_partition_key() -> Column:
            return F.array(
                *(F.concat_ws("", name) for name in (*self.folders.names, "generation"))
            ).alias("folder")

        manifest_df = self.manifest()
        schema = f"value string, {self.folders.toDDL()}, generation int"
        if whole_files and (
            root := HadoopDirectory(self.spark, self.path).mounted_path()
        ):
            partitions_df = manifest_df.repartition(
                get_shuffle_partitions(self.spark), *self.folders.names
            )
            return mounted.read_texts(
                partitions_df.select("generation", *self.folders.names), root
            ).drop("generation")
        generation_paths = [
            f"{self.path}/generation={generation}"
            for generation in self._generations_in_force(manifest_df)
        ]
        reader = (
            self.spark.read.schema(schema)
            .format("text")
            .options(basePath=self.path, wholetext=whole_files)
        )
        text_df = (
            reader.load(generation_paths)
            if generation_paths
            else self.spark.createDataFrame([], schema)
        )
        active_df = text_df.select("*", build_partition_key()).join(
            manifest_df.select(build_partition_key()), "folder", "left_semi"
        )
        return active_df.select(*self.folders.names, "value")

    def _current(self) -> int:
        """Return the version of the latest published manifest, or 0 if there is none."""
        directory = HadoopDirectory(self.spark, self.path)
        return next(
            (
                version
                for version in reversed(self._numbers("manifest"))
                if directory.has(f"manifest={version}/{_PUBLISHED}")
            ),
            0,
        )

    def _numbers(self, prefix_glob: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in HadoopDirectory(self.spark, self.path).matching(
                f"{prefix_glob}=*"
            )
        )

    @staticmethod
    def _generations_in_force(manifest_df: DataFrame) -> set[int]:
        return {
            generation
            for (generation,) in manifest_df.select("generation").distinct().collect()
        }

"""Load input tables from a directory and filter them to the scope of a run."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.corrections import Corrections
from erari.filesystem import HadoopDirectory
from erari.session import apply_required_settings
from erari.sources import files
from erari.sources.lookups import Lookups
from erari.sources.schemas import SCHEMAS

# Tables that are far more expensive to process than to read, mapped to their unique key column, if any.
_REPARTITION_KEYS = {
    "budget_rows": ("row_id",),
    "invoice_rows": ("row_id",),
    "source_files": ("file_id",),
    "investment_index": ("document_id",),
    "investment_details": (),
    "plan_nodes": ("row_id",),
}
_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_REPARTITION_BYTES = 1024**3


@dataclass(frozen=True)
class Inputs:
    """The input tables in a directory.

    A table is resolved from ``given`` first, then from ``<folder>/<name>.parquet`` (a file or a
    directory), and finally from the downloaded files in ``folder``; see :mod:`erari.sources.files`.
    """

    spark: SparkSession
    folder: str
    given: Mapping[str, DataFrame] = field(default_factory=dict)
    corrections: Corrections = Corrections()

    def __post_init__(self) -> None:
        apply_required_settings(self.spark)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def is_parquet(self, name: str) -> bool:
        return name not in self.given and HadoopDirectory(self.spark, self.folder).has(
            f"{name}.parquet"
        )

    def is_downloaded(self, name: str) -> bool:
        return (
            name in files.READERS
            and name not in self.given
            and not self.is_parquet(name)
        )

    def table(self, name: str) -> DataFrame:
        if name in self.given:
            df = self.given[name]
        elif self.is_downloaded(name):
            df = files.READERS[name](self.spark, self.folder)
        else:
            df = self._spread(
                self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name)), name
            )
        return self.corrections.of_sums(df)

    def with_tables(self, **tables: DataFrame) -> "Inputs":
        return replace(self, given={**self.given, **tables})

    @cached_property
    def lookups(self) -> Lookups:
        return Lookups.from_table(self.table("lookup_entries"))

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        """Repartition a small table that has too few files to use the available cores. Large tables are left as is."""
        num_files = len(df.inputFiles())
        num_cores = self.spark.sparkContext.defaultParallelism
        if name not in _REPARTITION_KEYS or 2 * num_files > num_cores:
            return df
        size_bytes = HadoopDirectory(self.spark, self.path(name)).size()
        num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
        if size_bytes > _MAX_REPARTITION_BYTES or num_partitions <= num_files:
            return df
        return df.repartition(num_partitions, *_REPARTITION_KEYS[name])


@dataclass(frozen=True)
class Selection:
    """The organizations, years and plans that a run loads. ``None`` selects all."""

    organizations: Collection[int] | None = None
    years: Collection[int] | None = None
    plans: Collection[str] | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selection. Each filter applies only if ``df`` has the corresponding column."""
        filters = {
            "organization_id": self.organizations,
            "file_year": self.years,
            "plan_name": self.plans,
        }
        for column, values in filters.items():
            if values is not None and column in df.columns:
                df = df.filter(F.col(column).isin(list(values)))
        return df


SELECT_ALL = Selection()

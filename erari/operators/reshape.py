"""DataFrame reshaping helpers shared across jobs."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erari.session import apply_required_settings


def explode_variants(variants: Iterable[Mapping[str, Any]]) -> Column:
    """Return a generator expression emitting one row per variant, a mapping of names to columns or literals."""
    return F.inline(
        F.array(
            *(
                F.struct(*(F.lit(value).alias(name) for name, value in variant.items()))
                for variant in variants
            )
        )
    )


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a projected expression into the filter, which would re-parse a
    document or date for each condition. A generator acts as a pushdown barrier.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Prepare the output of an aggregate, window or join for joining to a skewed DataFrame.

    Spark splits a skewed partition only if both join sides come directly from a shuffle, and it skips
    the shuffle for a side already partitioned by the join key. A generator hides that partitioning.
    """
    apply_required_settings(df.sparkSession)
    return df.select(F.inline(F.array(F.struct("*"))))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

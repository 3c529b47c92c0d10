"""Upsert helpers that match incoming records to stored ones and assign surrogate ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erari.operators.reshape import union_all

# Allocate new ids from this many independent sequences to avoid numbering all rows in a single task.
_ID_SEQUENCES = 4096


def with_stored_id(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Add the minimum stored id matching each row's keys, or null if unmatched. Null keys never match."""
    min_ids = (
        stored_df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.min(id_column).alias(id_column))
    )
    return incoming_df.join(min_ids, list(keys), "left")


def with_new_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, existing_ids: DataFrame
) -> DataFrame:
    """Assign each row a unique id greater than any in ``existing_ids``. Ids may have gaps.

    ``keys`` must be unique. Assignment is deterministic by key, so task retries and job restarts
    produce the same ids.
    """
    max_id = existing_ids.agg(F.greatest(F.max(id_column), F.lit(0))).scalar()
    row_index = (
        F.row_number()
        .over(Window.partitionBy("_sequence").orderBy(*keys))
        .cast("bigint")
        - 1
    )
    return (
        df.withColumn("_sequence", F.pmod(F.xxhash64(*keys), F.lit(_ID_SEQUENCES)))
        .withColumn(id_column, row_index * _ID_SEQUENCES + F.col("_sequence") + 1)
        .withColumn(id_column, F.col(id_column) + max_id)
        .drop("_sequence")
    )


def with_missing_ids(
    df: DataFrame, keys: Sequence[str], id_column: str, existing_ids: DataFrame
) -> DataFrame:
    """Assign new ids to rows with a null id, leaving other rows unchanged."""
    has_id = F.col(id_column).isNotNull()
    return df.filter(has_id).unionByName(
        with_new_ids(df.filter(~has_id), keys, id_column, existing_ids)
    )


def merge_with_status(
    changes: DataFrame, stored_df: DataFrame, id_column: str, removed: DataFrame
) -> DataFrame:
    """Apply upserts and deletes, setting ``status`` to created (a change with no id), updated or untouched."""
    has_id = F.col(id_column).isNotNull()
    updated_df = changes.filter(has_id).withColumn("status", F.lit("updated"))
    untouched_df = stored_df.join(updated_df, id_column, "left_anti").withColumn(
        "status", F.lit("untouched")
    )
    retained_df = union_all([updated_df, untouched_df]).join(
        removed, id_column, "left_anti"
    )
    return union_all(
        [retained_df, changes.filter(~has_id).withColumn("status", F.lit("created"))]
    )

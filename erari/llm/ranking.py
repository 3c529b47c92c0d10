"""Skew-tolerant row numbering and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erari.operators.ordered import id_to_block
from erari.workspace import materialize

_RANK_SALT_BUCKETS = 256


def with_position(
    df: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, the group size ``group_rows``, and its ``run`` id.

    A run is a block of at most 65,536 consecutive rows. Range partitioning spreads a large group
    across tasks even if all its rows are equal, and the per-group window sees only one row per run.
    Null is treated as a regular group and sorts first. ``df`` should be a stored or materialized table.
    """
    sorted_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(group_col, *order_cols, "_row")
        .sortWithinPartitions(group_col, *order_cols)
        .withColumn("_row", F.monotonically_increasing_id())
    ).withColumns({"_group": F.struct(group_col), "run": id_to_block("_row")})
    cumulative_window = Window.partitionBy("_group").orderBy("run")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_offsets = (
        sorted_df.groupBy("_group", "run")
        .agg(F.max("_row").alias("last"), F.count("*").alias("rows"))
        .select(
            "_group",
            "run",
            (F.sum("rows").over(cumulative_window) - 1 - F.col("last")).alias("_shift"),
            F.sum("rows").over(group_window).alias("group_rows"),
        )
    )
    numbered_df = sorted_df.join(run_offsets, ["_group", "run"]).withColumn(
        "position", F.col("_row") + F.col("_shift")
    )
    return numbered_df.drop("_group", "_row", "_shift")


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column],
    unique_col: str,
    n: int,
) -> DataFrame:
    """Return the top ``n`` rows of each group with their one-based ``rank``, breaking ties by ``unique_col``.

    Rows are ranked within salted buckets and the top rows are then re-ranked, so no task sorts an entire group.
    """

    def keep_top_n(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(*order_cols, unique_col)
        )
        return candidates.withColumn("rank", rank).filter(F.col("rank") <= n)

    return keep_top_n(
        keep_top_n(
            df, *group_cols, F.pmod(F.xxhash64(unique_col), F.lit(_RANK_SALT_BUCKETS))
        ),
        *group_cols
    )

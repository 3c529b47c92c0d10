"""Exact order statistics within groups of any size.

A standard window sorts an entire group in one task. These operators range-partition each group
into blocks, process the blocks in parallel and pass only one row per block to the next level.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

# Log-scale bands per factor of e. Each band is about 3% wide, and 2,700 bands cover all 18-digit numbers.
_BAND_RESOLUTION = 32


def id_to_block(id_column: str) -> Column:
    """Map a unique id to an order-preserving block of at most 65,536 rows."""
    return F.shiftright(id_column, 16)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    blocks: Sequence[Column],
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``carried`` columns (null for a group's first row).

    ``order`` must be unique within a group. ``blocks`` are nested ranges of that order, coarsest first,
    e.g. day and then id range. The lag is computed within the finest block first; only each block's
    first row is then resolved against the other first rows in the enclosing block.
    """
    block_names = [f"_block_{i}" for i in range(len(blocks))]
    payload = F.struct(*carried)
    lagged_df = df.withColumns(
        {
            **dict(zip(block_names, blocks)),
            "_last": payload,
            "previous": F.when(F.lit(False), payload),
        }
    )
    for depth in reversed(range(len(blocks) + 1)):
        resolved_row_salt = F.when(F.col("previous").isNotNull(), F.xxhash64(*order))
        block_window = Window.partitionBy(
            *keys, *block_names[:depth], "_apart"
        ).orderBy(*order)
        full_block_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        lagged_df = lagged_df.withColumn("_apart", resolved_row_salt).withColumns(
            {
                "previous": F.coalesce("previous", F.lag("_last").over(block_window)),
                "_last": F.last("_last").over(full_block_window),
            }
        )
    return lagged_df.drop("_last", "_apart", *block_names)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add ``<name>_below`` (sum over the group's preceding rows) and ``group_<name>`` (group total) per measure.

    ``order`` must be unique within a group, and ``block`` non-decreasing in it. Keys and blocks must not be null.
    """

    def sum_preceding(name: str, window: WindowSpec) -> Column:
        return F.coalesce(
            F.sum(f"_{name}").over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    # A non-nullable block column keeps Spark from pushing the join's null check down to the source.
    measures_df = df.withColumns(
        {"_block": F.coalesce(block, F.lit(0))}
        | {f"_{n}": m for n, m in measures.items()}
    )
    group_window = Window.partitionBy(*keys).orderBy("_block")
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = (
        measures_df.groupBy(*keys, "_block")
        .agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in measures))
        .select(
            *keys,
            "_block",
            *(
                sum_preceding(name, group_window).alias(f"{name}_below")
                for name in measures
            ),
            *(
                F.sum(f"_{name}").over(full_group_window).alias(f"group_{name}")
                for name in measures
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order)
    return (
        measures_df.join(block_totals, [*keys, "_block"])
        .withColumns(
            {
                f"{name}_below": F.col(f"{name}_below")
                + sum_preceding(name, block_window)
                for name in measures
            }
        )
        .drop("_block", *(f"_{name}" for name in measures))
    )


def compute_distribution(
    df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return the cumulative distribution, with one row per group and distinct value.

    ``ties`` counts the rows with that value. ``rows_below`` and ``sum_below`` are the count and sum of
    smaller values; ``group_rows`` and ``group_sum`` cover the whole group. Keys and values must not be null.
    """
    value, ties = F.col(value_column), F.col("ties")
    band = (F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BAND_RESOLUTION)).cast(
        "int"
    )
    value_counts = df.groupBy(*keys, value_column).agg(F.count("*").alias("ties"))
    return with_running_totals(
        value_counts, keys, value_column, band, {"rows": ties, "sum": value * ties}
    )


def compute_medians(
    distribution_df: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Return each group's exact ``median`` and ``group_rows`` from the output of :func:`compute_distribution`."""
    rows_below = F.col("rows_below")
    cumulative_rows = F.col("rows_below") + F.col("ties")
    middle_values = distribution_df.filter(
        F.col("group_rows").between(2 * rows_below, 2 * cumulative_rows)
    )
    return middle_values.groupBy(*keys, "group_rows").agg(
        F.avg(value_column).alias("median")
    )

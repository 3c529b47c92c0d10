"""Helpers for comparing each download with its previous version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.functions.dates import to_utc_date
from erari.operators.ordered import with_previous
from erari.operators.reshape import explode_variants
from erari.sources.downloads import FILE_KEY, VERSION_COLUMNS, is_well_formed
from erari.workspace import materialize


def pair_consecutive_versions(checks: DataFrame) -> DataFrame:
    """Pair well-formed downloads with their ``previous_file_id`` by organization and name, dropping first versions."""
    files = checks.filter(is_well_formed()).select(*FILE_KEY, *VERSION_COLUMNS)
    return materialize(
        with_previous(
            files,
            FILE_KEY,
            VERSION_COLUMNS,
            ["file_id"],
            blocks=[to_utc_date("fetched_at")],
        )
        .select(
            "file_id", *FILE_KEY, F.col("previous.file_id").alias("previous_file_id")
        )
        .dropna()
    )


def assign_comparison_roles(version_pairs: DataFrame, checks: DataFrame) -> DataFrame:
    """Attach one or two ``roles`` to each download in :func:`pair_consecutive_versions`, so it is read only once.

    In each role, ``comparison`` is the pair's newer file ID and ``is_new`` flags whether this download is that file.
    """
    new_role = {
        "source": F.col("file_id"),
        "comparison": F.col("file_id"),
        "is_new": True,
    }
    old_role = {
        "source": F.col("previous_file_id"),
        "comparison": F.col("file_id"),
        "is_new": False,
    }
    return (
        version_pairs.select(explode_variants([new_role, old_role]))
        .groupBy(F.col("source").alias("file_id"))
        .agg(F.collect_list(F.struct("comparison", "is_new")).alias("roles"))
        .join(checks, "file_id")
    )

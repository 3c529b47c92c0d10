"""File intake for the CSV jobs: validate downloads and select the ones to load in this run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.periods import SECOND_RUN_START
from erari.sinks.tables import Table
from erari.sources.downloads import (
    FILE_KEY,
    VERSION_COLUMNS,
    validate_downloads,
    get_latest_valid_files,
    is_well_formed,
)
from erari.sources.inputs import Inputs
from erari.sources.lookups import Pairs

MALFORMED_FILES = Table("malformed_files", key=["file_id"])
ACTIVE_FILES = Table("files_in_force", key=FILE_KEY)


def quarantine_malformed_downloads(
    downloads: DataFrame, folder: str, quote_repairs: Pairs = ()
) -> DataFrame:
    """Validate all downloads, quarantine the malformed ones in ``folder`` and return the latest well-formed ones."""
    checks = validate_downloads(downloads, quote_repairs)
    MALFORMED_FILES.at(downloads.sparkSession, folder).replace(
        checks.filter(~is_well_formed()), cleared=checks
    )
    return get_latest_valid_files(checks)


def register_files_to_load(
    downloads: DataFrame, folder: str, quote_repairs: Pairs = ()
) -> DataFrame:
    """Register and return the latest valid files, skipping any for which an earlier run registered a newer version.

    Files are registered before they are loaded and the same version is accepted again, so a restart
    retries an interrupted load, and a late-arriving older file never overwrites a newer one.
    """
    files = quarantine_malformed_downloads(downloads, folder, quote_repairs)
    active_files = ACTIVE_FILES.at(downloads.sparkSession, folder)
    if active_files.exists():
        active_versions = active_files.read().select(
            *FILE_KEY, F.struct(*VERSION_COLUMNS).alias("seen")
        )
        files = files.join(active_versions, list(FILE_KEY), "left")
        files = files.filter(
            F.col("seen").isNull() | (F.struct(*VERSION_COLUMNS) >= F.col("seen"))
        ).drop("seen")
    return active_files.replace(files)


def split_into_two_runs(inputs: Inputs, cutoff: str = SECOND_RUN_START) -> list[Inputs]:
    """Split the inputs into two consecutive runs: downloads fetched before ``cutoff``, and the rest."""
    downloads = inputs.table("source_files")
    before_cutoff = F.col("fetched_at") < F.to_timestamp_ltz(F.lit(cutoff))
    return [
        inputs.with_tables(source_files=downloads.filter(condition))
        for condition in (before_cutoff, ~before_cutoff)
    ]

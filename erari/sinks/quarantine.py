"""Invalid input is quarantined in a table, so that one bad row does not fail the run for every organization."""

from pyspark.sql import DataFrame


class DataQualityError(RuntimeError):
    """Raised in strict mode when the input violates a data quality rule."""


def raise_on_violations(violations_df: DataFrame, quarantine_path: str) -> None:
    """Fail a strict run if there are any violations, reporting where they were written."""
    count = violations_df.count()
    if count:
        raise DataQualityError(f"{count} violations; see {quarantine_path}")

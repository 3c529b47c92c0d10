"""Opt-in fixes for known quirks in previously published data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erari.functions.numbers import is_grouped_number, remove_thousands_separators
from erari.sources.schemas import BUDGET_AMOUNT_COLUMNS, INVOICE_AMOUNT_COLUMNS


@dataclass(frozen=True)
class Corrections:
    """Correction flags. All are off by default because they change figures or names already on the portal.

    thousands_points: parse ``1.234,56`` in budget and invoice rows as 1234.56 instead of 1.23.
    only_children: include an economic or functional code even if it has no siblings.
    parents_by_kind: in every phase, resolve a program's parent only from rows of the same kind.
    revenue_programs: catalogue programs whose code contains an ``I``.
    column_vocabularies: create a table column's terms in the vocabulary specified by its data source.
    """

    thousands_points: bool = False
    only_children: bool = False
    parents_by_kind: bool = False
    revenue_programs: bool = False
    column_vocabularies: bool = False

    def of_sums(self, df: DataFrame) -> DataFrame:
        """Remove thousands separators from any amount columns if ``thousands_points`` is enabled."""
        amount_columns = [
            name
            for name in (*BUDGET_AMOUNT_COLUMNS, *INVOICE_AMOUNT_COLUMNS)
            if self.thousands_points and name in df.columns
        ]
        corrected = {
            name: F.when(is_grouped_number(name), remove_thousands_separators(name))
            for name in amount_columns
        }
        return (
            df.withColumns(
                {name: F.coalesce(expr, name) for name, expr in corrected.items()}
            )
            if corrected
            else df
        )

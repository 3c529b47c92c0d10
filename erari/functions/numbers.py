"""Lenient number parsing and exact money arithmetic.

Amounts have up to 16 integer digits. A null amount always means overflow: non-numeric cells parse
as 0. Unlike Spark's built-in sums, the aggregates here propagate nulls instead of skipping them, so
an overflow is visible in every downstream figure that depends on it.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from erari.functions.text import WHITESPACE_CLASS, strip

MONEY_TYPE = "decimal(18,2)"

_LEADING_INTEGER_PATTERN = rf"\A{WHITESPACE_CLASS}*+([+-]?\d+)"
_LEADING_DECIMAL_PATTERN = (
    rf"\A{WHITESPACE_CLASS}*+([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)"
)
_PLAIN_NUMBER_PATTERN = r"\A[+-]?\d+(?:[,.]\d+)?\z"
_GROUPED_NUMBER_PATTERN = r"\A[+-]?\d{1,3}(?:\.\d{3})++,\d+\z"


def integer(cell: Column | str) -> Column:
    """Parse a cell's leading signed integer, clamped to the bigint range. Return 0 if there is none."""
    digits = F.regexp_extract(cell, _LEADING_INTEGER_PATTERN, 1)
    clamped = F.when(digits.startswith("-"), -(2**63)).when(digits != "", 2**63 - 1)
    return F.coalesce(digits.try_cast("bigint"), clamped, F.lit(0))


def _parse_leading_decimal(cell: Column | str, data_type: str) -> Column:
    return F.regexp_extract(cell, _LEADING_DECIMAL_PATTERN, 1).try_cast(data_type)


def _normalize_decimal_separator(cell: Column | str) -> Column:
    return F.replace(cell, F.lit(","), F.lit("."))


def point_number(cell: Column | str) -> Column:
    """Parse a cell's leading number with a dot as the decimal separator. Return 0 if there is none."""
    return F.coalesce(_parse_leading_decimal(cell, "double"), F.lit(0.0))


def number(cell: Column | str) -> Column:
    """Parse a cell's leading number with a comma or dot as the decimal separator. Return 0 if there is none."""
    return point_number(_normalize_decimal_separator(cell))


def amount(cell: Column | str) -> Column:
    """Parse a cell as an exact amount, rounded to cents half away from zero; 0 if non-numeric, null on overflow.

    Thousands separators are not supported, so ``1.234,56`` parses as 1.23, matching the figures
    already published. See :class:`erari.corrections.Corrections`.
    """
    zero_fallback = F.when(F.abs(number(cell)) < 1, F.lit(0).cast(MONEY_TYPE))
    return F.coalesce(
        _parse_leading_decimal(_normalize_decimal_separator(cell), MONEY_TYPE),
        zero_fallback,
    )


def exceeds_money_precision(cell: Column | str) -> Column:
    """Check whether a cell's number overflows ``MONEY_TYPE``. Only long cells or those with an exponent can."""
    may_overflow = (
        (F.octet_length(cell) > 16)
        | F.contains(cell, F.lit("e"))
        | F.contains(cell, F.lit("E"))
    )
    return may_overflow & amount(cell).isNull()


def is_positive(parsed_amount: Column, cell: Column | str) -> Column:
    """Check whether a cell's parsed :func:`amount` is positive, falling back to the raw cell on overflow."""
    return F.coalesce(parsed_amount > 0, number(cell) > 0)


def is_plain_number(cell: Column | str) -> Column:
    return strip(cell).rlike(_PLAIN_NUMBER_PATTERN)


def is_grouped_number(cell: Column | str) -> Column:
    """Check whether a cell uses dots as thousands separators and a decimal comma, like ``1.234,56``."""
    return strip(cell).rlike(_GROUPED_NUMBER_PATTERN)


def remove_thousands_separators(cell: Column | str) -> Column:
    return F.replace(cell, F.lit("."))


def zero_if_null(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def try_cast_money(value: Column) -> Column:
    """Cast to ``MONEY_TYPE``, returning null on overflow to avoid a misleading value or a failed job."""
    return value.try_cast(MONEY_TYPE)


def null_on_overflow(
    result: Column, value: Column | str, where: Column | bool = True
) -> Column:
    """Return the aggregate ``result``, or null if ``value`` overflowed in any row matching ``where``."""
    return F.when(F.count_if(F.isnull(value) & where) == 0, result)


def sum_money_wide(value: Column | str, where: Column | bool = True) -> Column:
    """Sum like :func:`sum_money`, but keep the wider precision for use in ratios and further sums."""
    return null_on_overflow(F.sum(_null_unless(value, where)), value, where)


def sum_money(value: Column | str, where: Column | bool = True) -> Column:
    """Return the exact sum of amounts matching ``where``; null if none match or an input or the sum overflows."""
    return try_cast_money(sum_money_wide(value, where))


def sum_money_or_zero(value: Column | str, where: Column) -> Column:
    """Sum like :func:`sum_money`, but return 0 if no rows match, so that null always means overflow."""
    return null_on_overflow(
        try_cast_money(zero_if_null(F.sum(_null_unless(value, where)))), value, where
    )


def to_cents(value: Column) -> Column:
    """Convert an amount to integer cents, which Spark sums several times faster than wide decimals."""
    return (value * 100).cast("bigint")


def sum_cents(cents: Column | str, where: Column | bool = True) -> Column:
    """Sum :func:`to_cents` values into an amount, with the same semantics as :func:`sum_money`."""
    return null_on_overflow(
        try_cast_money(F.try_sum(_null_unless(cents, where)) * F.lit(Decimal("0.01"))),
        cents,
        where,
    )


def _null_unless(value: Column | str, where: Column | bool) -> Column:
    return F.when(F.lit(where), F.col(value) if isinstance(value, str) else value)


def per_capita(total: Column, population: Column) -> Column:
    """Return the per capita amount, rounded to cents half away from zero; null unless ``population`` is positive."""
    return F.when(population > 0, F.round(total / population, 2).cast(MONEY_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient; null unless ``denominator`` is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )

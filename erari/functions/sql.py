"""DuckDB equivalents of the cell parsing functions.

The ``sql`` modules are reference implementations that favor straightforward SQL over scalability.
They document the jobs for SQL users, and the tests validate the Spark jobs against them.
"""

from erari.functions.dates import CATALAN_MONTHS, ENGLISH_MONTHS


def strip_whitespace(text: str) -> str:
    return (
        rf"regexp_replace({text}, '^[ \t\n\v\f\r\x00]+|[ \t\n\v\f\r\x00]+$', '', 'g')"
    )


def is_blank_text(text: str) -> str:
    return f"(coalesce({strip_whitespace(text)}, '') = '')"


def integer(text: str) -> str:
    return f"coalesce(try_cast(regexp_extract({strip_whitespace(text)}, '^[+-]?[0-9]+') AS BIGINT), 0)"


def _extract_decimal_text(text: str) -> str:
    return rf"regexp_extract({strip_whitespace(text)}, '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def _normalize_decimal_separator(text: str) -> str:
    return f"replace({text}, ',', '.')"


def parse_dot_decimal(text: str) -> str:
    return f"coalesce(try_cast({_extract_decimal_text(text)} AS DOUBLE), 0)"


def parse_number(text: str) -> str:
    return parse_dot_decimal(_normalize_decimal_separator(text))


def amount(text: str) -> str:
    return f"coalesce(try_cast({_extract_decimal_text(_normalize_decimal_separator(text))} AS DECIMAL(18, 2)), 0)"


def has_thousands_separators(text: str) -> str:
    return rf"regexp_full_match({strip_whitespace(text)}, '[+-]?[0-9]{{1,3}}(\.[0-9]{{3}})+,[0-9]+')"


def cast_money(value: str) -> str:
    return f"CAST({value} AS DECIMAL(18, 2))"


def per_capita(total: str, population: str) -> str:
    """Build the per capita expression using integer cents, since DuckDB would divide decimals as doubles."""
    cents = f"CAST(CAST({total} AS DECIMAL(38, 2)) * 100 AS HUGEINT)"
    rounded = f"sign({cents}) * ((2 * abs({cents}) + {population}) // (2 * CAST({population} AS HUGEINT)))"
    return f"CASE WHEN {population} > 0 THEN {cast_money(f'CAST({rounded} AS DECIMAL(20, 0)) * 0.01')} END"


def ratio(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN CAST({numerator} AS DOUBLE) / CAST({denominator} AS DOUBLE) END"


def normalize_name(text: str) -> str:
    normalized = f"regexp_replace(regexp_replace(upper({text}), '[.,]', '', 'g'), ' +', ' ', 'g')"
    return f"nullif({strip_whitespace(normalized)}, '')"


def parse_invoice_date(text: str) -> str:
    day, month, year = (f"string_split({text}, '-')[{i}]" for i in (1, 2, 3))
    month_number = f"(list_position({list(CATALAN_MONTHS + ENGLISH_MONTHS)}, {strip_whitespace(month)}) - 1) % 12 + 1"
    iso_date = (
        f"printf('%04d-%02d-%02d', {integer(year)}, {month_number}, {integer(day)})"
    )
    in_range = f"{integer(year)} BETWEEN 1 AND 9999 AND {integer(day)} BETWEEN 1 AND 31"
    return f"CASE WHEN {in_range} THEN try_cast({iso_date} AS DATE) END"

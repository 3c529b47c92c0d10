"""Text cleaning and normalization helpers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by strip(): space, tab, LF, VT, FF, CR and NUL. Non-breaking spaces are preserved.
WHITESPACE = " \t\n\x0b\x0c\r\x00"
WHITESPACE_CLASS = r"[\s\x00]"

# Maps each precomposed accented Latin letter to its ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, [*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)])
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def strip(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITESPACE))


def empty_if_null(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether text is null, empty or only whitespace. The result is never null."""
    return empty_if_null(strip(text)) == ""


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def slug(text: Column | str) -> Column:
    """Build a URL slug: lowercase, strip accents and replace each run of special characters with a hyphen."""
    unaccented = F.translate(
        text, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )
    normalized = F.regexp_replace(F.lower(unaccented), r"(?<=[a-z])\p{Mn}+", "")
    return F.btrim(F.regexp_replace(normalized, "[^a-z0-9_]+", "-"), F.lit("-"))


def name_key(name: Column | str) -> Column:
    """Normalize a company name: uppercase it and remove periods, commas and extra spaces; null if the result is empty."""
    return null_if_empty(
        strip(F.regexp_replace(F.translate(F.upper(name), ".,", ""), " {2,}", " "))
    )

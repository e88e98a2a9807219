"""Trimming, digit extraction, and case- and accent-insensitive comparison."""

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters with the Unicode White_Space property. Spark's built-in trim only removes spaces.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, (0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000))
)


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    if not isinstance(text, str):
        return trimmed
    # Fast path: a stored column is cheap to evaluate twice, and most values need no trimming.
    text = F.col(text)
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    return F.when(
        _starts_with_visible_ascii(text) & _starts_with_visible_ascii(last_byte), text
    ).otherwise(trimmed)


def is_filled(text: ColumnOrName) -> Column:
    """Return whether ``text`` contains a non-whitespace character; false for null."""
    text = as_column(text)
    return text.isNotNull() & (_starts_with_visible_ascii(text) | (trim(text) != ""))


def empty_as_null(text: ColumnOrName) -> Column:
    return F.nullif(text, F.lit(""))


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except 0-9. The result may be empty."""
    return F.regexp_replace(text, "[^0-9]+", "")


def strip_punctuation(text: ColumnOrName) -> Column:
    """Remove the dots, slashes and hyphens used to format tax ids."""
    return functools.reduce(F.replace, map(F.lit, "./-"), text)


def fold(text: ColumnOrName) -> Column:
    """Lowercase ``text`` and strip both precomposed and combining accents."""
    lowered = F.lower(text)
    unaccented = F.regexp_replace(
        F.translate(lowered, *_build_accent_table()), r"\p{M}+", ""
    )
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, lowered).otherwise(unaccented)


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


@functools.cache
def _build_accent_table() -> tuple[str, str]:
    """Build a translation table from precomposed Unicode characters to their base characters."""
    accented, bases = [], []
    for character in map(chr, range(0x80, 0x20000)):
        if unicodedata.decomposition(character) and character == character.lower():
            base, *marks = unicodedata.normalize("NFD", character)
            if marks and all(
                unicodedata.category(mark).startswith("M") for mark in marks
            ):
                accented.append(character)
                bases.append(base)
    return "".join(accented), "".join(bases)

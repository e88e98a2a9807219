"""Normalize and validate 14-digit company tax ids (CNPJ), which end in two mod-11 check digits."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlens.functions.text import (
    ColumnOrName,
    as_column,
    digits,
    empty_as_null,
    trim,
    strip_punctuation,
)

TAX_ID_LENGTH = 14

# Official weights for computing the first and second check digits.
CHECK_WEIGHTS = (
    (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
    (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2),
)


def plain(text: ColumnOrName) -> Column:
    """Normalize a tax id for storage by removing punctuation and surrounding whitespace."""
    return trim(strip_punctuation(text))


def tax_id_join_key(text: ColumnOrName) -> Column:
    """Return a tax id's digits as a join key. Ids with no digits become null and never match."""
    return empty_as_null(digits(text))


def has_shape(tax_id: ColumnOrName) -> Column:
    """Return whether ``tax_id`` is exactly 14 digits; false for null."""
    tax_id = as_column(tax_id)
    return tax_id.isNotNull() & tax_id.rlike(r"\A[0-9]{14}\z")


def is_plausible_tax_id(tax_id: ColumnOrName) -> Column:
    """Return whether ``tax_id`` is 14 digits that are not all identical; false for null."""
    tax_id = as_column(tax_id)
    return tax_id.isNotNull() & tax_id.rlike(r"\A([0-9])(?!\1{13})[0-9]{13}\z")


def is_valid(tax_id: ColumnOrName) -> Column:
    """Return whether a digits-only ``tax_id`` is plausible and both check digits are correct."""
    # Parsing as hexadecimal packs each digit into four bits of a long, avoiding a substring per
    # digit. Implausible ids fall back to 00000000000001, which fails validation.
    packed = F.coalesce(
        F.when(is_plausible_tax_id(tax_id), F.conv(tax_id, 16, 10).cast("long")),
        F.lit(1),
    )
    id_digits = [
        F.shiftright(packed, 4 * pos).bitwiseAND(15)
        for pos in reversed(range(TAX_ID_LENGTH))
    ]

    def has_valid_check_digit(weights: tuple[int, ...]) -> Column:
        weighted_sum = functools.reduce(
            operator.add, map(operator.mul, id_digits, weights)
        )
        # The check digit is the negated sum modulo 11, with 10 mapped to 0.
        return id_digits[len(weights)] == F.pmod(-weighted_sum, F.lit(11)) % 10

    return operator.and_(*map(has_valid_check_digit, CHECK_WEIGHTS))


def with_leading_zeros(tax_id: ColumnOrName) -> Column:
    """Restore leading zeros lost when a tax id was cast to a number.

    Return null unless the id is shorter than 14 digits and is valid once padded.
    """
    padded = F.lpad(tax_id, TAX_ID_LENGTH, "0")
    return F.when((F.length(tax_id) < TAX_ID_LENGTH) & is_valid(padded), padded)

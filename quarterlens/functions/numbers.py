"""Parse numbers and monetary amounts from strings. Invalid input never raises or yields NaN.

A *number* is an optional sign, digits with at most one decimal point, and an optional exponent.
Regex validation is needed because a plain cast also accepts ``NaN``, ``inf`` and ``2.5d``. Amounts
are parsed directly to decimals and rounded half away from zero to avoid floating-point error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quarterlens.functions.text import WHITE_SPACE, ColumnOrName, as_column, trim
from quarterlens.schemas import MONEY, MONEY_SUM

_SPACE = r"\p{IsWhite_Space}*+"
_DIGITS = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER = rf"\A{_SPACE}[+-]?{_DIGITS}{_SPACE}\z"
_POSITIVE = rf"\A{_SPACE}\+?(?=[0.]*+[1-9]){_DIGITS}{_SPACE}\z"
_NEGATIVE = rf"\A{_SPACE}-(?=[0.]*+[1-9]){_DIGITS}{_SPACE}\z"
_INTEGER = rf"\A{_SPACE}[+-]?[0-9]{{1,9}}{_SPACE}\z"

# Fast path: 90% of values need no cleaning, and matching them first halves the cost of a scan.
_SIMPLE_INTEGER = r"\A[0-9]{1,9}+\z"
_SIMPLE_NUMBER = r"\A-?[0-9]++\.?[0-9]*+\z"
_SIMPLE_BALANCE = r"\A-?[0-9]++[,.][0-9]*+\z"

# Balances of 10^18 or more overflow this type and are treated as unparseable.
_BALANCE_TYPE = DecimalType(20, 2)


def is_number(text: ColumnOrName) -> Column:
    """Return whether ``text`` is a number, ignoring surrounding whitespace; false for null."""
    text = as_column(text)
    return text.isNotNull() & text.rlike(_NUMBER)


def number(text: ColumnOrName) -> Column:
    """Parse ``text`` as an unrounded double; null if invalid."""
    text = as_column(text)
    fast_path = F.when(text.rlike(_SIMPLE_NUMBER), text.try_cast("double"))
    return fast_path.when(text.rlike(_NUMBER), trim(text).try_cast("double"))


def sign(text: ColumnOrName) -> Column:
    """Return the sign of a number (-1, 0 or 1), or null if ``text`` is not numeric.

    Matching on the string avoids underflow, so ``1e-999`` is positive.
    """
    text = as_column(text)
    return (
        F.when(text.rlike(_POSITIVE), 1)
        .when(text.rlike(_NEGATIVE), -1)
        .when(is_number(text), 0)
    )


def integer(text: ColumnOrName) -> Column:
    """Parse an optional sign followed by one to nine digits as an int; null otherwise."""
    text = as_column(text)
    fast_path = F.when(text.rlike(_SIMPLE_INTEGER), text.try_cast("int"))
    return fast_path.when(text.rlike(_INTEGER), trim(text).try_cast("int"))


def money(text: ColumnOrName, kind: DecimalType = MONEY) -> Column:
    """Parse ``text`` as a decimal rounded to cents; null if it is invalid or overflows ``kind``."""
    text = as_column(text)
    fast_path = F.when(text.rlike(_SIMPLE_NUMBER), text.try_cast(kind))
    return fast_path.otherwise(_parse_decimal(trim(text), kind))


def normalize_balance_text(text: ColumnOrName) -> Column:
    """Replace commas with dots and remove the currency symbol and whitespace."""
    return F.translate(text, f",R${WHITE_SPACE}", ".")


def parse_balance(text: ColumnOrName) -> Column:
    """Parse a balance using the ingestion rule (commas are decimal points); null if invalid.

    ``R$ 1234,56`` is valid but ``1.234,56`` is not.
    """
    text = as_column(text)
    normalized = F.replace(text, F.lit(","), F.lit("."))
    fast_path = F.when(text.rlike(_SIMPLE_BALANCE), normalized.try_cast(_BALANCE_TYPE))
    return fast_path.otherwise(
        _parse_decimal(normalize_balance_text(text), _BALANCE_TYPE)
    )


def grouped_balance(text: ColumnOrName) -> Column:
    """Parse a balance like `parse_balance`, but allow thousands separators, as in ``1.234,56``.

    Dots are treated as thousands separators only if the value also contains a comma.
    """
    text = as_column(text)
    ungrouped = F.replace(text, F.when(text.contains(","), ".").otherwise(""))
    return _parse_decimal(normalize_balance_text(ungrouped), _BALANCE_TYPE)


def amount(text: ColumnOrName, thousands: bool = False) -> Column:
    """Parse a balance for aggregation, defaulting to 0 if it is null or invalid."""
    return money_or_zero(grouped_balance(text) if thousands else parse_balance(text))


def money_or_zero(value: ColumnOrName, kind: DecimalType = MONEY_SUM) -> Column:
    return F.coalesce(value, F.lit(0)).cast(kind)


def money_sum(value: ColumnOrName) -> Column:
    """Aggregate ``value`` to its exact sum, or 0 for empty input."""
    return money_or_zero(F.sum(value))


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double; null if ``divisor`` is 0."""
    return F.try_divide(
        as_column(dividend).cast("double"), as_column(divisor).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is 0.

    Amounts are scaled to whole cents, which doubles represent exactly, so equal proportions
    compare equal.
    """
    return ratio(as_column(part) * 100, as_column(total) * 100) * 100


def growth_percent(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percent change from ``previous`` to ``current``; null unless ``previous`` > 0."""
    previous = as_column(previous)
    return F.when(previous > 0, percent(as_column(current) - previous, previous))


def rounded_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide a decimal by a positive divisor, rounding half away from zero to two places.

    Decimal division already rounds, and double rounding can be off by a cent. Subtracting the
    remainder first makes the division exact.
    """
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    numerator = F.abs(dividend) * 200 + divisor
    hundredths = F.try_divide(
        numerator - F.try_mod(numerator, divisor * 2), divisor * 2
    )
    return (hundredths / F.when(dividend < 0, -100).otherwise(100)).cast(MONEY_SUM)


def _parse_decimal(text: Column, kind: DecimalType) -> Column:
    # Check the magnitude first: a decimal cast would expand 1e-99999999 digit by digit.
    magnitude = F.abs(text.try_cast("double"))
    value = F.when(magnitude < 0.001, F.lit(0).cast(kind)).when(
        magnitude < 1e38, text.try_cast(kind)
    )
    return F.when(text.rlike(_NUMBER), value)

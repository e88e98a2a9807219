"""Format tax ids and monetary amounts for the dashboard and printed reports."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlens.functions import tax_ids
from quarterlens.functions.numbers import money_or_zero
from quarterlens.functions.text import ColumnOrName, digits


def tax_id_text(tax_id: ColumnOrName) -> Column:
    """Format 14-digit ids as ``00.000.000/0000-00``; other text is unchanged and null is empty."""
    id_digits = digits(tax_id)
    formatted = F.regexp_replace(
        id_digits, r"(..)(...)(...)(....)(..)", "$1.$2.$3/$4-$5"
    )
    return F.coalesce(
        F.when(F.length(id_digits) == tax_ids.TAX_ID_LENGTH, formatted),
        tax_id,
        F.lit(""),
    )


def report_text(value: ColumnOrName) -> Column:
    """Format an amount as ``-1,234.56``, treating null as 0."""
    return F.format_number(money_or_zero(value), 2)


def currency_text(value: ColumnOrName) -> Column:
    """Format an amount as ``-R$ 1.234,56`` with a non-breaking space, treating null as 0."""
    value = money_or_zero(value)
    prefix = F.when(value < 0, "-R$\xa0").otherwise("R$\xa0")
    return F.concat(prefix, F.translate(report_text(F.abs(value)), ",.", ".,"))


def short_text(value: ColumnOrName) -> Column:
    """Format an axis label: ``R$ 2.5M`` for a million or more, else thousands like ``R$ 12K``."""
    value = money_or_zero(value)
    millions = F.concat(F.round(value * Decimal("1e-6"), 1).cast("string"), F.lit("M"))
    thousands = F.concat(F.round(value * Decimal("1e-3"), 0).cast("string"), F.lit("K"))
    return F.concat(
        F.lit("R$ "), F.when(value >= 1_000_000, millions).otherwise(thousands)
    )

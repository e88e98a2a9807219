"""Parse, format, validate and order reporting periods (year and quarter)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlens.functions.numbers import integer
from quarterlens.functions.text import ColumnOrName, as_column

PERIOD = ("ano", "trimestre")
QUARTERS = (1, 2, 3, 4)
FIRST_YEAR, LAST_YEAR = 2020, 2099

# Archive filename formats in order of precedence, as (regex, quarter group, year group).
# Formats without a year group fall back to the folder's year.
ARCHIVE_NAME_PATTERNS = (
    (r"(?i)([0-9])T([0-9]{4})\.zip\z", 1, 2),
    (r"(?i)\A([0-9])-?trimestre\.zip\z", 1, None),
    (r"(?i)([0-9]{4})[_-]([0-9])[_-]?trimestre\.zip\z", 2, 1),
    (r"(?s)([0-9])[Tt].*\.zip\z", 1, None),
)


def file_label(quarter: ColumnOrName) -> Column:
    """Build a label like ``3T`` from the first digit in 1-4; if none, uppercase the value."""
    text = as_column(quarter).cast("string")
    digit = F.regexp_extract(text, "[1-4]", 0)
    return F.when(digit != "", F.concat(digit, F.lit("T"))).otherwise(F.upper(text))


def quarter_label(quarter: ColumnOrName = "trimestre") -> Column:
    """Format a quarter number as in the consolidated file, e.g. ``3T``."""
    return F.concat(as_column(quarter).cast("string"), F.lit("T"))


def quarter_number(label: ColumnOrName) -> Column:
    """Parse a label like ``3T``, ``T3`` or ``3``; null if invalid. The range is not checked."""
    return integer(F.replace(label, F.lit("T")))


def period_label(
    year: ColumnOrName = "ano", quarter: ColumnOrName = "trimestre"
) -> Column:
    """Format a period label, e.g. ``2024-Q3``."""
    return F.concat(
        as_column(year).cast("string"), F.lit("-Q"), as_column(quarter).cast("string")
    )


def is_valid_year(year: ColumnOrName = "ano") -> Column:
    return as_column(year).between(FIRST_YEAR, LAST_YEAR)


def is_valid_quarter(quarter: ColumnOrName = "trimestre") -> Column:
    return as_column(quarter).between(QUARTERS[0], QUARTERS[-1])


def is_valid_period(
    year: ColumnOrName = "ano", quarter: ColumnOrName = "trimestre"
) -> Column:
    """Return whether both year and quarter are in range; false if either is null."""
    return F.coalesce(is_valid_year(year) & is_valid_quarter(quarter), F.lit(False))


def period_index(
    year: ColumnOrName = "ano", quarter: ColumnOrName = "trimestre"
) -> Column:
    """Return a sequential quarter index that is contiguous across year boundaries."""
    return as_column(year) * 4 + as_column(quarter) - 1


def period_index_label(index: Column) -> Column:
    """Convert a `period_index` to its `period_label`."""
    return period_label(F.floor(index / 4), index % 4 + 1)


def parse_archive_period(filename: ColumnOrName, folder_year: ColumnOrName) -> Column:
    """Return an (``ano``, ``trimestre``) struct from the first matching pattern, or null."""
    filename = as_column(filename)

    def extract_period(
        pattern: str, quarter_group: int, year_group: int | None
    ) -> Column:
        year = (
            F.regexp_extract(filename, pattern, year_group)
            if year_group
            else as_column(folder_year)
        )
        quarter = F.regexp_extract(filename, pattern, quarter_group)
        return F.when(
            filename.rlike(pattern),
            F.struct(
                year.try_cast("int").alias("ano"),
                quarter.try_cast("int").alias("trimestre"),
            ),
        )

    return F.coalesce(*(extract_period(*spec) for spec in ARCHIVE_NAME_PATTERNS))

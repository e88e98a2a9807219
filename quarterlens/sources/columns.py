"""Column resolution for inputs whose headers vary between deliveries."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Collection[str]) -> None:
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise MissingColumnsError(f"the input lacks {missing}; it has {df.columns}")


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Select each field in ``aliases`` using its first matching header, case-insensitively.

    Fields with no matching header are omitted.
    """
    index_by_header = {header.lower(): index for index, header in enumerate(df.columns)}
    positional_df = df.toDF(*map(str, range(len(df.columns))))
    columns = []
    for field, headers in aliases.items():
        matches = [
            index_by_header[h.lower()] for h in headers if h.lower() in index_by_header
        ]
        if matches:
            columns.append(positional_df[matches[0]].alias(field))
    return positional_df.select(*columns)


def text_array(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values))


def find_alias_position(header: Column, aliases: Sequence[str]) -> Column:
    """Return the 1-based position in ``header`` of the first alias that matches, or null.

    If the column name is duplicated, the last occurrence is used. The header is an array column,
    so a single query plan can read any number of files with different layouts.
    """
    matches = F.filter(
        text_array(aliases), lambda alias: F.array_contains(header, alias)
    )
    position_from_end = F.array_position(F.reverse(header), F.get(matches, 0))
    return (F.size(header) + 1 - position_from_end).cast("int")

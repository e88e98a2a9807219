"""Delimited text parsing: Python tasks find record boundaries and Spark splits the fields.

A quote opens a quoted value only at the start of a field, and embedded quotes are escaped by
doubling. An unterminated quoted value extends to the end of the file. Lines end in LF or CRLF;
a lone CR is treated as data, and empty lines are skipped.
"""

import re
from collections.abc import Iterable, Iterator
from typing import IO

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# These patterns behave the same in the Python and Java regex engines.
_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD_PATTERN = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def iter_record_batches(
    stream: IO[str], delimiter: str, size: int
) -> Iterator[list[str]]:
    """Yield raw records from ``stream`` in batches of about ``size`` characters."""
    opening_quote = f'"(?<![^{re.escape(delimiter)}\\n]")'
    record_pattern = re.compile(
        f'(?:[^"\\r\\n]++|{opening_quote}{_QUOTED_CONTENT_PATTERN}"?|"|\\r(?!\\n))++'
    )
    partial_record = ""
    while chunk := stream.read(max(size, len(partial_record))) + stream.readline():
        buffer = partial_record + chunk
        if _may_end_in_quotes(buffer, delimiter):
            records = record_pattern.findall(buffer)
        else:
            records = list(filter(None, buffer.replace("\r\n", "\n").split("\n")))
        # A record can only end in a newline if a quoted field is still open.
        partial_record = records.pop() if records and records[-1].endswith("\n") else ""
        if records:
            yield records
    if partial_record:
        yield [partial_record]


def _may_end_in_quotes(text: str, delimiter: str) -> bool:
    """Return whether any line in ``text`` may end inside a quoted field.

    This is only possible if the line's last unescaped quote is at a potential field start.
    """
    reversed_text = "\n" + text.replace('""', "")[::-1] + "\n" if '"' in text else ""
    return bool(re.search(f'\\n[^"\\n]*+"[{re.escape(delimiter)}\\n]', reversed_text))


def parse_header(stream: IO[str], delimiter: str) -> list[str]:
    """Return the fields of the first record, or an empty list if there are no records."""
    escaped_delimiter = re.escape(delimiter)
    for header, *_ in iter_record_batches(stream, delimiter, size=1):
        fields = re.findall(
            f'{escaped_delimiter}(?:"({_QUOTED_CONTENT_PATTERN})"?)?([^{escaped_delimiter}]*)',
            delimiter + header,
        )
        return [quoted.replace('""', '"') + unquoted for quoted, unquoted in fields]
    return []


def format_record(fields: Iterable[str], delimiter: str) -> str:
    return delimiter.join('"' + field.replace('"', '""') + '"' for field in fields)


def split_record(record: Column, delimiter: Column) -> Column:
    """Split a record into an array of field values.

    Most records have either no quotes or redundant quotes around every field, so they use a
    simple split instead of regex extraction.
    """
    quote = F.lit('"')
    escaped_delimiter = F.concat(F.lit("\\"), delimiter)
    unquoted = F.replace(record, quote)
    requoted = F.concat(
        quote, F.replace(unquoted, delimiter, F.concat(quote, delimiter, quote)), quote
    )
    is_simple = ~record.contains(quote) | (record == requoted)
    field_pattern = F.concat(
        escaped_delimiter,
        F.lit(f'((?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^'),
        escaped_delimiter,
        F.lit("]*+)"),
    )
    raw_fields = F.regexp_extract_all(F.concat(delimiter, record), field_pattern, 1)
    return F.when(is_simple, F.split(unquoted, escaped_delimiter, -1)).otherwise(
        F.transform(raw_fields, _unquote)
    )


def field_at(fields: Column, position: Column) -> Column:
    """Return the field at the 1-based ``position``, or null if it is empty or out of range."""
    return F.nullif(F.try_element_at(fields, position), F.lit(""))


def _unquote(field: Column) -> Column:
    content = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    value = F.concat(content, F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 2))
    return F.when(field.startswith('"'), value).otherwise(field)

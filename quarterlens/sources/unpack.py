"""Extract ZIP and XLSX containers, the only ingestion step that Spark has no built-in for.

Tasks decompress each file as a stream, read its header, and split it into blocks of whole records.
The blocks are then repartitioned across the cluster, so even a single huge file is parsed, filtered
and aggregated in parallel using Spark expressions.
"""

import codecs
import functools
import hashlib
import io
import itertools
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Collection, Iterable, Iterator
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from quarterlens.schemas import BYTES, LONG, TEXT, schema
from quarterlens.session import register_pickle_by_value, ensure_parallelism
from quarterlens.sources.charsets import (
    Opener,
    any_charset,
    iter_chunks,
    can_decode,
    open_text,
    detect_utf8_or_latin1,
)
from quarterlens.sources.delimited import (
    format_record,
    parse_header,
    iter_record_batches,
    split_record,
)
from quarterlens.sources.spreadsheets import iter_first_sheet_rows

register_pickle_by_value(__name__)

DELIMITERS = ";,\t|"
TEXT_KINDS = ("csv", "txt")
SPREADSHEET_KINDS = ("xlsx",)
DATA_KINDS = TEXT_KINDS + SPREADSHEET_KINDS

UNREADABLE_ARCHIVE = "unreadable archive"
UNREADABLE_SPREADSHEET = "unreadable spreadsheet"
UNDECODABLE_MEMBER = "undecodable member"

MEMBERS_SCHEMA = schema(
    url=TEXT,
    member=TEXT,
    kind=TEXT,
    size_bytes=LONG,
    sha256=TEXT,
    encoding=TEXT,
    head=BYTES,
    problem=TEXT,
)

# A block holds consecutive records of one file, numbered from ``first_record`` (0 is the header).
BLOCKS_SCHEMA = schema(
    url=TEXT,
    member=TEXT,
    encoding=TEXT,
    problem=TEXT,
    header=ArrayType(TEXT),
    delimiter=TEXT,
    first_record=LONG,
    records=ArrayType(TEXT),
)

BLOCK_CHARACTERS = 1 << 18

_SHEET_BLOCK_ROWS = 1_000
_BATCH_ROWS = 64
# Bytes cached per archive after checksum validation, to avoid decompressing them again.
_KEPT_BYTES = 32 << 20
_EMPTY_BLOCK = {
    "header": [],
    "delimiter": DELIMITERS[0],
    "first_record": 0,
    "records": [""],
}

# Exceptions that the standard library raises for corrupt containers.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class ReadOptions(NamedTuple):
    """Options for parsing data files.

    A file's delimiter is the first of ``delimiters`` that splits its header into columns that
    include a name from each group in ``needed`` (case-insensitive). If none does, only the header
    is read. Text is decoded as UTF-8 with a Latin-1 fallback, unless ``any_charset`` is set.
    """

    delimiters: str = DELIMITERS
    needed: tuple[tuple[str, ...], ...] = ()
    any_charset: bool = False
    headers_only: bool = False

    def accepts(self, header: list[str]) -> bool:
        names = {name.lower() for name in header}
        return len(header) > 1 and not any(map(names.isdisjoint, self.needed))


def archive_members(archives: DataFrame, head_bytes: int = 0) -> DataFrame:
    """Return a `MEMBERS_SCHEMA` row for each data file in the archives.

    An archive that is unreadable or has no data files yields one row with a null ``member``.
    """
    return _flat_map_files(
        archives,
        functools.partial(_describe_members, head_bytes=head_bytes),
        MEMBERS_SCHEMA,
    )


def read_archive_blocks(
    archives: DataFrame, kinds: Collection[str], reading: ReadOptions
) -> DataFrame:
    """Read archive members of the given kinds into `BLOCKS_SCHEMA` rows.

    Every matching member, and every archive, yields at least one block.
    """
    parse_blocks = functools.partial(_iter_archive_blocks, kinds=kinds, reading=reading)
    return _repartition_blocks(_flat_map_files(archives, parse_blocks, BLOCKS_SCHEMA))


def read_file_blocks(files: DataFrame, delimiters: str = DELIMITERS) -> DataFrame:
    """Read delimited files (``url``, ``content``) into at least one `BLOCKS_SCHEMA` row each."""
    parse_blocks = functools.partial(_iter_file_blocks, reading=ReadOptions(delimiters))
    return _repartition_blocks(_flat_map_files(files, parse_blocks, BLOCKS_SCHEMA))


def explode_records(blocks: DataFrame, *kept: str) -> DataFrame:
    """Return one row per record, with the ``kept`` columns, ``record_no`` and ``fields``."""
    exploded = blocks.select("*", F.posexplode("records").alias("index", "record"))
    return exploded.select(
        *kept,
        (F.col("first_record") + F.col("index")).alias("record_no"),
        # The explode blocks predicate pushdown, which would repeat the split for every filter.
        F.explode(F.array(split_record(F.col("record"), F.col("delimiter")))).alias(
            "fields"
        ),
    )


def _repartition_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("url", "member", "first_record")


def _flat_map_files(
    files: DataFrame,
    parse_file: Callable[[bytes], Iterable[dict]],
    output_schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(output_schema)

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            {"url": url.as_py(), **row}
            for batch in batches
            for url, content in zip(batch["url"], batch["content"])
            for row in parse_file(content.as_py() or b"")
        )
        for row_batch in itertools.batched(rows, _BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(row_batch, arrow_schema)

    return ensure_parallelism(files.select("url", "content"), "url").mapInArrow(
        parse_batches, output_schema
    )


def _list_data_files(content: bytes) -> list[tuple[str, str, Opener]] | None:
    """Return each data file's name, kind and opener, or None if any entry fails its checksum."""
    openers, remaining_cache_bytes = {}, _KEPT_BYTES
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            opener = functools.partial(archive.open, entry)
            if entry.file_size <= remaining_cache_bytes:
                opener = functools.partial(io.BytesIO, archive.read(entry))
                remaining_cache_bytes -= entry.file_size
            else:
                sum(map(len, iter_chunks(opener)))
            openers[entry.filename] = opener
    except _CORRUPT_FILE_ERRORS:
        return None
    return [
        (name, kind, opener)
        for name, opener in openers.items()
        for kind in DATA_KINDS
        if name.lower().endswith(f".{kind}")
    ]


def _describe_members(content: bytes, head_bytes: int) -> list[dict]:
    files = _list_data_files(content)
    if files is None:
        return [{"problem": UNREADABLE_ARCHIVE, "size_bytes": len(content)}]
    member_rows = [
        {"member": name, "kind": kind, **_describe_file(opener, head_bytes)}
        for name, kind, opener in files
    ]
    return member_rows or [{}]


def _describe_file(opener: Opener, head_bytes: int) -> dict:
    with opener() as stream:
        head = stream.read(max(head_bytes, len(codecs.BOM_UTF8)))
    size = 0
    digest = hashlib.sha256()
    encoding = detect_utf8_or_latin1(opener)
    for chunk in iter_chunks(opener):
        size += len(chunk)
        digest.update(chunk)
    has_bom = encoding == "utf-8" and head.startswith(codecs.BOM_UTF8)
    return {
        "size_bytes": size,
        "sha256": digest.hexdigest(),
        "encoding": "utf-8-bom" if has_bom else encoding,
        "head": head[:head_bytes],
    }


def _iter_archive_blocks(
    content: bytes, kinds: Collection[str], reading: ReadOptions
) -> Iterator[dict]:
    files = _list_data_files(content)
    matching_files = [
        (name, kind, opener) for name, kind, opener in files or [] if kind in kinds
    ]
    if not matching_files:
        yield {"problem": UNREADABLE_ARCHIVE if files is None else None, **_EMPTY_BLOCK}
    for name, kind, opener in matching_files:
        parse_blocks = (
            _iter_spreadsheet_blocks if kind in SPREADSHEET_KINDS else _iter_text_blocks
        )
        yield from (
            {"member": name, **block} for block in parse_blocks(opener, reading)
        )


def _iter_file_blocks(content: bytes, reading: ReadOptions) -> Iterator[dict]:
    return _iter_text_blocks(functools.partial(io.BytesIO, content), reading)


def _iter_text_blocks(opener: Opener, reading: ReadOptions) -> Iterator[dict]:
    def iter_dialects(encoding: str) -> Iterator[dict]:
        for delimiter in reading.delimiters:
            with open_text(opener, encoding) as text:
                yield {"delimiter": delimiter, "header": parse_header(text, delimiter)}

    def detect_dialect(encoding: str) -> dict | None:
        return next(
            (
                candidate
                for candidate in iter_dialects(encoding)
                if reading.accepts(candidate["header"])
            ),
            None,
        )

    encoding = (
        any_charset(opener, detect_dialect)
        if reading.any_charset
        else detect_utf8_or_latin1(opener)
    )
    if reading.any_charset and not can_decode(opener, encoding):
        yield {**_EMPTY_BLOCK, "encoding": encoding, "problem": UNDECODABLE_MEMBER}
        return
    dialect = detect_dialect(encoding)
    record_offset = 0
    if not dialect or reading.headers_only:
        yield {
            **_EMPTY_BLOCK,
            "encoding": encoding,
            **(dialect or next(iter_dialects(encoding))),
        }
        return
    with open_text(opener, encoding) as text:
        for records in iter_record_batches(
            text, dialect["delimiter"], BLOCK_CHARACTERS
        ):
            yield {
                **dialect,
                "encoding": encoding,
                "first_record": record_offset,
                "records": records,
            }
            record_offset += len(records)


def _iter_spreadsheet_blocks(opener: Opener, reading: ReadOptions) -> Iterator[dict]:
    """Yield the first sheet's blocks, after a validation pass so a corrupt sheet emits no data."""
    content = b"".join(iter_chunks(opener))
    try:
        header = {
            row_number: cells
            for row_number, cells in iter_first_sheet_rows(content)
            if row_number == 1
        }.get(1, {})
    except _CORRUPT_FILE_ERRORS:
        yield {"problem": UNREADABLE_SPREADSHEET, **_EMPTY_BLOCK}
        return
    header_block = {**_EMPTY_BLOCK, "header": list(header.values())}
    yield header_block
    if reading.headers_only or not reading.accepts(header_block["header"]):
        return
    indexed_rows = enumerate(
        row for row in iter_first_sheet_rows(content) if row[0] > 1
    )
    for _, consecutive_rows in itertools.groupby(
        indexed_rows, lambda item: item[1][0] - item[0]
    ):
        for rows in itertools.batched(
            (row for _, row in consecutive_rows), _SHEET_BLOCK_ROWS
        ):
            fields = ((cells.get(column, "") for column in header) for _, cells in rows)
            records = [
                format_record(values, header_block["delimiter"]) for values in fields
            ]
            yield {**header_block, "first_record": rows[0][0] - 1, "records": records}

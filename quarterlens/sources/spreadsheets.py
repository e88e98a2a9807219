"""The cells of an XLSX workbook's first sheet, as text. Runs inside tasks."""

import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

from quarterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)


def iter_first_sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """Stream each row's number with its cells' text or stored number, by column number."""
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        links = _read_attributes(workbook, "_rels/workbook.xml.rels", "Relationship")
        sheet = _read_attributes(workbook, "workbook.xml", "sheet")[0]
        [sheet_id] = [value for name, value in sheet.items() if name.endswith("}id")]
        [sheet_part] = [link["Target"] for link in links if link["Id"] == sheet_id]
        shared = [
            _extract_text(item, ".")
            for link in links
            if link["Type"].endswith("/sharedStrings")
            for item in _iter_elements(workbook, link["Target"], "si")
        ]
        previous = 0
        for row in _iter_elements(workbook, sheet_part, "row"):
            number = int(row.get("r", previous + 1))
            if not previous < number < 2**63:
                raise ValueError(f"row {number} cannot follow row {previous}")
            yield number, _parse_cells(row, shared)
            previous = number


def _parse_cells(row: ElementTree.Element, shared: list[str]) -> dict[int, str]:
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column = _column_number(cell.get("r", "")) or column + 1
        stored = cell.findtext("{*}v") or _extract_text(cell, "{*}is")
        cells[column] = (
            shared[int(stored)] if stored and cell.get("t") == "s" else stored
        )
    return cells


def _column_number(address: str) -> int:
    """28 for ``AB7``; 0 without letters."""
    letters = re.match("[A-Z]*", address)[0]
    return functools.reduce(
        lambda total, letter: total * 26 + ord(letter) - ord("@"), letters, 0
    )


def _extract_text(parent: ElementTree.Element, path: str) -> str:
    """A string item's plain text or formatted runs, without its phonetic hints."""
    runs = parent.findall(path + "/{*}t") + parent.findall(path + "/{*}r/{*}t")
    return "".join(run.text or "" for run in runs)


def _read_attributes(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> list[dict[str, str]]:
    return [dict(element.attrib) for element in _iter_elements(workbook, part, tag)]


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """The elements of a part with ``tag``, in any namespace, each discarded after its turn."""
    path = posixpath.normpath(posixpath.join("/xl", part)).lstrip("/")
    with workbook.open(path) as stream:
        ancestors = []
        for event, element in ElementTree.iterparse(stream, ("start", "end")):
            if event == "start":
                ancestors.append(element)
            elif ancestors.pop().tag.rpartition("}")[2] == tag:
                yield element
                ancestors[-1].remove(element)

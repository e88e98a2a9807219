"""Telling the character set of a whole text file, inside the task that unpacks it."""

import codecs
import io
from collections.abc import Callable, Iterator
from typing import IO

import numpy as np

from quarterlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The characters whose count tells Windows text from DOS text.
INDICATOR_CHARACTERS = "áàâãçéêíóôõúÁÀÂÃÇÉÊÍÓÔÕÚ\xa0"

_CHUNK_BYTES = 1 << 20

Opener = Callable[[], IO[bytes]]


def iter_chunks(opener: Opener) -> Iterator[bytes]:
    with opener() as stream:
        yield from iter(lambda: stream.read(_CHUNK_BYTES), b"")


def open_text(opener: Opener, encoding: str) -> IO[str]:
    """The decoded file without a byte order mark; invalid bytes read as U+FFFD."""
    stream = opener()
    mark = "\N{BYTE ORDER MARK}".encode(encoding, "ignore")
    if stream.read(len(mark)) != mark:
        stream.seek(0)
    return io.TextIOWrapper(stream, encoding, errors="replace", newline="\n")


def can_decode(opener: Opener, encoding: str) -> bool:
    try:
        for _ in codecs.iterdecode(iter_chunks(opener), encoding):
            pass
    except UnicodeDecodeError:
        return False
    return True


def detect_utf8_or_latin1(opener: Opener) -> str:
    return "utf-8" if can_decode(opener, "utf-8") else "latin-1"


def any_charset(opener: Opener, has_known_header: Callable[[str], bool]) -> str:
    """UTF-16 if the header makes sense in it, else UTF-8 if valid, else Windows or DOS text."""
    counts = np.zeros(256, np.int64)
    for chunk in iter_chunks(opener):
        counts += np.bincount(np.frombuffer(chunk, np.uint8), minlength=256)
    # In UTF-16, the ASCII of a known header has zero bytes.
    for encoding in ("utf-16le", "utf-16be") if counts[0] else ():
        if has_known_header(encoding):
            return encoding
    if can_decode(opener, "utf-8"):
        return "utf-8"
    return max(
        ("windows-1252", "cp850"),
        key=lambda encoding: counts[list(INDICATOR_CHARACTERS.encode(encoding))].sum(),
    )

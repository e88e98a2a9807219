"""NumPy views of the texts in a task, so operators can avoid per-byte Python loops."""

import itertools
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Intermediate arrays are tens of times larger than the input text, so tasks process it in chunks.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = string.whitespace.encode()
NON_ASCII = bytes(range(128, 256))
WORD_BYTES = (string.ascii_letters + string.digits).encode() + NON_ASCII

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    """Byte strings in one contiguous buffer; string ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> "Texts":
        values = values.cast(pa.large_binary())
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return cls(data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0])

    def classes(self, class_table: bytes) -> np.ndarray:
        """Map each byte to its class using a lookup table from `byte_classes`."""
        return np.frombuffer(self.data.translate(class_table), np.uint8)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.bounds)

    def cut(self, split_mask: np.ndarray) -> "Texts":
        """Add a boundary after each byte flagged in ``split_mask``, which omits the last byte."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[self.bounds] = True
        return Texts(self.data, np.flatnonzero(is_boundary))


class Tokens(NamedTuple):
    """Dictionary-encoded tokens; text ``i`` spans tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Texts, class_table: bytes) -> "Tokens":
        """Tokenize ``texts`` into maximal runs of bytes of the same class, skipping class 0."""
        classes = texts.classes(class_table)
        runs = texts.cut(classes[1:] != classes[:-1])
        token_indices = np.flatnonzero(classes[runs.bounds[:-1]])
        encoded = runs.to_arrow().take(token_indices).dictionary_encode()
        starts = runs.bounds[token_indices]
        ends = runs.bounds[token_indices + 1]
        bounds = np.searchsorted(starts, texts.bounds)
        return cls(encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends)

    def vocabulary_hashes(self) -> np.ndarray:
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_pylist()), np.uint64
        )


def byte_classes(*groups: bytes, others: int = 0) -> bytes:
    """Build a lookup table that maps the bytes in ``groups[i]`` to class ``i``."""
    classes = {
        byte: class_id for class_id, group in enumerate(groups) for byte in group
    }
    return bytes(classes.get(byte, others) for byte in range(256))


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``chunk_size`` bytes or elements, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = sizes_to_bounds(length_fn(values).to_numpy() + 16)[:-1] // chunk_size
    starts = np.flatnonzero(is_run_start(chunk_ids)).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(values)]))


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def bounds_to_group_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor in any of ``keys``."""
    mask = np.zeros(len(keys[0]), bool)
    mask[:1] = True
    for key in keys:
        mask[1:] |= key[1:] != key[:-1]
    return mask


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    union = []
    for start, end in sorted(spans):
        if union and start <= union[-1][1]:
            union[-1] = (union[-1][0], max(end, union[-1][1]))
        else:
            union.append((start, end))
    return union


def extend_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Extend 64-bit hashes of sequences by one more element each."""
    mixed = hashes * _GOLDEN_RATIO
    return ((mixed ^ (mixed >> 29)) + values) * _GOLDEN_RATIO

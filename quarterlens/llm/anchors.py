"""Select a content-defined substring (an anchor) for each sliding window, using minimizers.

Identical windows have identical anchors regardless of position. Adjacent windows usually select
the same offset, so a text has far fewer anchors than windows: one per 65 for 200-byte windows at
the shortest anchor length. Longer anchors are more selective, but more numerous.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quarterlens.llm.texts import Texts, is_run_start, extend_hashes

GRAM_SIZE = 8

_BLOCK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Anchors(NamedTuple):
    """Runs of consecutive windows that share an anchor hash.

    In text ``row``, the windows starting in ``first:end`` select ``anchor``. ``places`` is the
    number of anchor occurrences in the run.
    """

    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    places: np.ndarray


def anchor_lengths(window: int) -> list[int]:
    """Return the supported anchor lengths, covering about half, most and all of a window."""
    max_offset = window - GRAM_SIZE
    return sorted({GRAM_SIZE + max_offset // 2, window - max_offset // 12, window})


def find_anchors(texts: Texts, window: int, length: int) -> Iterator[Anchors]:
    """Yield hashed anchors block by block. ``length`` must be one of `anchor_lengths`."""
    num_windows = len(texts.data) - window + 1
    if num_windows <= 0:
        return
    ngrams = np.ndarray(len(texts.data) - GRAM_SIZE + 1, "<u8", texts.data, strides=1)
    last_window_starts = texts.bounds[1:] - window
    boundaries = np.concatenate([texts.bounds, last_window_starts + 1])
    for start in range(0, num_windows, _BLOCK_SIZE):
        stop = min(start + _BLOCK_SIZE, num_windows)
        anchor_starts = _select_anchor_starts(ngrams, start, stop, window, length)
        run_start_mask = is_run_start(anchor_starts)
        run_start_mask[
            boundaries[(start <= boundaries) & (boundaries < stop)] - start
        ] = True
        first = start + np.flatnonzero(run_start_mask)
        end = np.append(first[1:], stop)
        row = np.searchsorted(texts.bounds, first, "right") - 1
        in_bounds = first <= last_window_starts[row]
        first = first[in_bounds]
        end = end[in_bounds]
        row = row[in_bounds]
        if len(row):
            hashes = _hash_anchors(ngrams, anchor_starts[first - start], length)
            # Periodic text selects the same anchor repeatedly, so merge consecutive duplicates.
            run_starts = np.flatnonzero(is_run_start(hashes, row))
            run_ends = np.append(run_starts[1:], len(row))
            text_offsets = texts.bounds[row[run_starts]]
            first = first[run_starts] - text_offsets
            end = end[run_ends - 1] - text_offsets
            yield Anchors(
                row[run_starts], first, end, hashes[run_starts], run_ends - run_starts
            )


def _select_anchor_starts(
    ngrams: np.ndarray, start: int, stop: int, window: int, length: int
) -> np.ndarray:
    """Return each window's anchor offset: the minimum-hash n-gram at which the anchor fits.

    A half-window anchor can also end at any later n-gram, so for that length all n-grams are
    candidates.
    """
    max_offset = window - length
    width = (
        window - GRAM_SIZE + 1 if 2 * length <= window + GRAM_SIZE else max_offset + 1
    )
    candidates = ngrams[start : stop + width - 1]
    min_keys = extend_hashes(candidates, 0) & ~_POSITION_MASK | np.arange(
        len(candidates), dtype=np.uint64
    )
    span = 1
    while span < width:
        step = min(span, width - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    min_pos = (min_keys & _POSITION_MASK).view(np.int64)
    return (
        start
        + min_pos
        - (length - GRAM_SIZE) * (min_pos - np.arange(stop - start) > max_offset)
    )


def _hash_anchors(ngrams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = ngrams[starts + length - GRAM_SIZE]
    for offset in range(0, length - GRAM_SIZE, GRAM_SIZE):
        hashes = extend_hashes(hashes, ngrams[starts + offset])
    return hashes.view(np.int64)

"""Suffix array and LCP array construction for one shard, using external-memory induced sorting.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *S-type* (``rises``) if it is smaller than the next suffix, and *L-type* otherwise. An
*LMS* suffix (``valleys``) is an S-type suffix preceded by an L-type one. Given the sorted LMS
suffixes, one pass over a priority queue sorts all L-type suffixes and a second sorts all S-type
suffixes. Each queue entry holds a suffix and the length of its longest common prefix (LCP) with
the previous entry. The LMS suffixes are sorted by recursing on a reduced text of LMS substring
ranks, which is at most half as long.

Queues and all other large arrays are backed by memory-mapped files and processed in blocks, so a
task's own memory usage does not grow with the shard size.
"""

import os
import tempfile
from collections.abc import Iterator
from typing import IO, NamedTuple

import numpy as np

from quarterlens.llm.texts import is_run_start

_EMPTY = -2
_POSITION_BITS = 24


class Spill(NamedTuple):
    """Spill settings: arrays over ``resident`` elements go to disk; ``block`` is the batch size.

    Files are created in Spark's local spill directory. They are anonymous, private to one task
    attempt and deleted when it ends, so losing an executor loses no data that other tasks need.
    """

    resident: int = 1 << 20
    block: int = 1 << 15

    def file(self) -> IO[bytes]:
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").partition(",")[0]
        return tempfile.TemporaryFile(dir=spill_dir or None)

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        if size <= self.resident:
            return np.zeros(size, dtype)
        with self.file() as file:
            return np.memmap(file, dtype, "w+", shape=int(size)).view(np.ndarray)

    def blocks(self, size: int) -> Iterator[slice]:
        return (
            slice(start, min(start + self.block, size))
            for start in range(0, size, self.block)
        )


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, max_lcp: int, spill: Spill = Spill()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of ``text``.

    ``text`` must have at least two symbols, all below ``alphabet_size``, and end with a unique 0
    sentinel. LCP values are capped at ``max_lcp``; the suffix order is exact regardless of the cap.
    """
    level = _RecursionLevel(text, alphabet_size, max_lcp, spill)
    ranks, num_ranks = level.name_stretches(level.induce(level.valleys, None)[0])
    if num_ranks < len(ranks):
        order, lcp = build_suffix_array(ranks, num_ranks, max_lcp, spill)
    else:
        order = spill.zeros(num_ranks, level.index)
        lcp = spill.zeros(num_ranks, np.int32)
        for block in spill.blocks(num_ranks):
            order[ranks[block]] = np.arange(block.start, block.stop)
    return level.induce(*level.sorted_valleys(order, lcp))


class _DiskBucketQueue:
    """A disk-backed monotone priority queue, ordered by first symbol and then by insertion order.

    Bucket sizes are known in advance, so each symbol gets a fixed region of the file that is
    written and read sequentially: induced entries first, then seeds.
    """

    def __init__(
        self, n_induced: np.ndarray, n_seeds: np.ndarray, descending: bool, spill: Spill
    ):
        sizes, self.tails, self.seams, self.seed_tails = (
            spill.zeros(len(n_induced), np.int64) for _ in range(4)
        )
        order = slice(None, None, -1 if descending else 1)
        total = np.cumsum(
            np.add(n_induced, n_seeds, out=sizes)[order], out=self.seams[order]
        )[-1]
        self.seams -= n_seeds
        self.seed_tails[:] = self.seams
        np.subtract(self.seams, n_induced, out=self.tails)
        self.suffixes = spill.zeros(total, n_induced.dtype)
        self.suffixes.fill(_EMPTY)
        self.shared = spill.zeros(total + 1, np.int32)
        self.head = 0
        self._reach = spill.block
        self._block = spill.block

    def push(
        self,
        tails: np.ndarray,
        symbols: np.ndarray,
        indices: np.ndarray,
        suffixes: np.ndarray,
    ) -> "_Pushed":
        """Append ``suffixes[indices]`` to the buckets for ``symbols`` and advance ``tails``."""
        packed = np.sort(symbols.astype(np.int64) << _POSITION_BITS | indices)
        symbols = packed >> _POSITION_BITS
        indices = packed & (1 << _POSITION_BITS) - 1
        starts = is_run_start(symbols).nonzero()[0]
        ends = np.concatenate([starts[1:], [len(indices)]])
        symbols, counts = symbols[starts], ends - starts
        slots = (tails[symbols] - starts).repeat(counts) + np.arange(len(indices))
        tails[symbols] += counts
        self.suffixes[slots] = suffixes[indices]
        return _Pushed(indices, slots, symbols, starts, ends)

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop up to one block of the smallest entries that no later push can precede."""
        start = self.head
        lookahead = self.suffixes[start : start + self._reach]
        size = int((lookahead == _EMPTY).argmax()) or len(lookahead)
        self.head, self._reach = start + size, min(self._block, 4 * size + 2048)
        return lookahead[:size].astype(np.int64), self.shared[start : self.head]


class _Pushed(NamedTuple):
    """Entries from one push, grouped by symbol: ``symbols[i]`` spans ``firsts[i]:ends[i]``."""

    places: np.ndarray
    slots: np.ndarray
    symbols: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class _LcpTracker:
    """Computes the LCP values of induced suffixes during a pass.

    The LCP of adjacent suffixes in a bucket is one plus the LCP of the suffixes that induced them,
    which is the minimum value popped between those two. Only values with no smaller value after
    them can be that minimum, so a monotonic stack with at most one entry per length is enough.
    """

    def __init__(self, alphabet_size: int, spill: Spill):
        # A symbol's first push queries from time 0, which includes the -1 sentinel and gives LCP 0.
        self._pushed_at = spill.zeros(alphabet_size, np.int64)
        self._times = np.array([1])
        self._values = np.array([-1], np.int32)
        self._now = 2

    def induced(self, lcp: np.ndarray, pushed: _Pushed) -> np.ndarray:
        values = np.concatenate([self._values, lcp])
        high = pushed.places + (len(self._values) + 1)
        low = np.concatenate([[0], high[:-1]])
        low[pushed.firsts] = self._times.searchsorted(
            self._pushed_at[pushed.symbols], "right"
        )
        self._pushed_at[pushed.symbols] = self._now + pushed.places[pushed.ends - 1]
        return _range_minima(values, low, high) + 1

    def advance(self, lcp: np.ndarray) -> None:
        times = np.concatenate(
            [self._times, np.arange(self._now, self._now + len(lcp))]
        )
        running_min = np.minimum.accumulate(np.concatenate([self._values, lcp])[::-1])
        min_indices = is_run_start(running_min).nonzero()[0][::-1]
        self._times, self._values = times[::-1][min_indices], running_min[min_indices]
        self._now += len(lcp)


def _range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Return the minimum of each range ``values[low:high]``, using a sparse table."""
    powers = np.frexp(high - low)[1] - 1
    table = np.empty((powers.max() + 1, len(values)), values.dtype)
    table[0] = row = values
    for power in range(1, len(table)):
        half = 1 << power - 1
        row = np.minimum(row[:-half], row[half:], out=table[power, : len(row) - half])
    offsets = powers * len(values)
    return np.minimum(
        table.take(offsets + low), table.take(offsets + high - (1 << powers))
    )


class _RecursionLevel:
    """The text at one recursion level, with the suffix type and run length at each position."""

    def __init__(
        self, text: np.ndarray, alphabet_size: int, max_lcp: int, spill: Spill
    ):
        self.text = text
        self.alphabet = alphabet_size
        self.limit = max_lcp
        self.spill = spill
        self.index = np.int32 if len(text) < 2**31 else np.int64
        self._classify()
        self._count()

    def _classify(self) -> None:
        text, spill = self.text, self.spill
        self.rises, self.runs = spill.zeros(len(text), bool), spill.zeros(
            len(text), np.int32
        )
        self.rises[-1], self.runs[-1] = True, 1
        for block in reversed(list(spill.blocks(len(text) - 1))):
            current, following = text[block], text[1:][block]
            size, idx = len(current), np.arange(len(current))
            run_ends = np.minimum.accumulate(
                np.where(current != following, idx, size)[::-1]
            )[::-1]
            self.rises[block] = np.append(current < following, self.rises[block.stop])[
                run_ends
            ]
            carry = np.where(run_ends == size, self.runs[block.stop], 1)
            self.runs[block] = np.minimum(run_ends - idx + carry, self.limit + 1)

    def _count(self) -> None:
        """Find LMS positions; compute suffix counts and longest runs by first symbol and type."""
        text = self.text
        spill = self.spill
        one = self.index(1)
        self.counts = spill.zeros(2 * self.alphabet, self.index)
        self.longest_runs = spill.zeros(2 * self.alphabet, np.int32)
        self.valley_counts = spill.zeros(self.alphabet, self.index)
        self.valley_numbers = spill.zeros(len(text), self.index)
        lms_positions = spill.zeros(len(text) // 2, self.index)
        total = 0
        for block in spill.blocks(len(text)):
            bucket_ids = 2 * text[block].astype(np.int64) + self.rises[block]
            np.add.at(self.counts, bucket_ids, one)
            np.maximum.at(self.longest_runs, bucket_ids, self.runs[block])
            lms = (
                block.start
                + 1
                + np.flatnonzero(self.rises[1:][block] > self.rises[:-1][block])
            )
            np.add.at(self.valley_counts, text[lms], one)
            lms_positions[total : total + len(lms)] = lms
            self.valley_numbers[lms] = np.arange(total, total + len(lms)) + 1
            total += len(lms)
        self.valleys = lms_positions[:total]

    def induce(
        self, lms_positions: np.ndarray, lcp: np.ndarray | None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Induce the order of all suffixes from the LMS suffixes.

        If the LMS suffixes are unsorted, suffixes are only sorted up to their next LMS position.
        """
        return self._sweep(*self._sweep(lms_positions, lcp, rising=False), rising=True)

    def _sweep(
        self, seeds: np.ndarray, seed_lcp: np.ndarray | None, rising: bool
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Pop suffixes and push their S-type predecessors if ``rising``, or L-type otherwise.

        Returns the entries in reverse order, as required by the next pass.
        """
        queue = self._seeded_queue(seeds, seed_lcp, rising)
        lcp_tracker = (
            None if seed_lcp is None else _LcpTracker(self.alphabet, self.spill)
        )
        while queue.head < len(queue.suffixes):
            suffixes, lcp = self._through_runs(queue, *queue.pop())
            preceding = suffixes - 1
            indices = (self.rises[preceding] == rising).nonzero()[0]
            if len(indices):
                pushed = queue.push(
                    queue.tails, self.text[preceding[indices]], indices, preceding
                )
                if lcp_tracker:
                    induced_lcp = lcp_tracker.induced(lcp, pushed)
                    queue.shared[pushed.slots] = np.minimum(induced_lcp, self.limit)
            if lcp_tracker:
                lcp_tracker.advance(lcp)
        if rising:
            queue.suffixes[-1] = (
                len(self.text) - 1
            )  # The sentinel was pushed as position -1.
        return queue.suffixes[::-1], queue.shared[:0:-1] if lcp_tracker else None

    def _seeded_queue(
        self, seeds: np.ndarray, lcp: np.ndarray | None, rising: bool
    ) -> _DiskBucketQueue:
        type_slice = slice(int(rising), None, 2)
        n_seeds = self.counts[::2] if rising else self.valley_counts
        queue = _DiskBucketQueue(self.counts[type_slice], n_seeds, rising, self.spill)
        for block in self.spill.blocks(len(seeds)):
            suffixes = seeds[block].astype(np.int64)
            idx = np.flatnonzero(self.rises[suffixes] != rising)
            if len(idx):
                pushed = queue.push(
                    queue.seed_tails, self.text[suffixes[idx]], idx, suffixes
                )
                if lcp is not None:
                    queue.shared[pushed.slots] = lcp[block][pushed.places]
        if lcp is not None:
            # At a bucket's L/S boundary, the LCP is the shorter of the two suffixes' leading runs.
            for block in self.spill.blocks(self.alphabet):
                symbols = block.start + np.flatnonzero(n_seeds[block])
                boundaries = queue.seams[symbols]
                max_runs = self.longest_runs[type_slice][symbols]
                run_lengths = np.minimum(
                    self.runs[queue.suffixes[boundaries]], max_runs
                )
                queue.shared[boundaries] = np.minimum(run_lengths, self.limit)
        return queue

    def _through_runs(
        self, queue: _DiskBucketQueue, suffixes: np.ndarray, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Batch a pop with subsequent pops that only step back through runs of the same symbol."""
        symbol = self.text[suffixes[0]]
        run_len = self.runs[suffixes[0]]
        steps = min(queue.seams[symbol] - queue.head, self.spill.block) // len(suffixes)
        if (
            steps < 2
            or queue.tails[symbol] != queue.head
            or run_len != self.runs[suffixes[-1]]
        ):
            return suffixes, lcp
        shifts = np.arange(steps + 1)[:, None]
        in_run = (self.text[np.maximum(suffixes - shifts, -1)] == symbol).all(axis=1)
        shifts = shifts[: in_run.argmin() or None]
        lengths = lcp + shifts
        lengths[1:, 0] = run_len + shifts[:-1, 0]
        queue.head += lengths.size - len(suffixes)
        return (suffixes - shifts).ravel(), np.minimum(lengths, self.limit).astype(
            np.int32
        ).ravel()

    def name_stretches(self, order: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks."""
        ranks = self.spill.zeros(len(self.valleys), self.index)
        prev_id, rank = len(ranks) - 1, 0
        for block in self.spill.blocks(len(order) - 1):
            lms_ids = self.valley_numbers[order[1:][block]]
            lms_ids = np.concatenate([[prev_id], lms_ids[lms_ids > 0] - 1])
            starts = self.valleys[lms_ids].astype(np.int64)
            sizes = self.valleys.take(lms_ids + 1, mode="clip") - starts + 1
            max_lcp = np.where(sizes[1:] == sizes[:-1], sizes[1:], 0)
            differs = self._agreement(starts[:-1], starts[1:], max_lcp) < sizes[1:]
            ranks[lms_ids[1:]] = rank + np.cumsum(differs)
            prev_id = int(lms_ids[-1])
            rank = rank + int(differs.sum())
        return ranks, rank + 1

    def sorted_valleys(
        self, order: np.ndarray, reduced_lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the reduced text's suffix and LCP arrays to LMS positions and LCPs in this text."""
        sorted_lms = self.spill.zeros(len(order), self.index)
        lcp = self.spill.zeros(len(order), np.int32)
        sorted_lms[0] = self.valleys[-1]
        for block in self.spill.blocks(len(order) - 1):
            lms_ids = order[1:][block].astype(np.int64)
            sorted_lms[1:][block] = right = self.valleys[lms_ids].astype(np.int64)
            matched = self.valleys[lms_ids + reduced_lcp[1:][block]] - right
            extra = self._agreement(
                sorted_lms[block] + matched, right + matched, self.limit - matched
            )
            lcp[1:][block] = np.minimum(matched + extra, self.limit)
        return sorted_lms, lcp

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, max_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each suffix pair at ``left`` and ``right``, capped at ``max_lcp``."""
        lcp, active, depth = (
            np.zeros(len(left), np.int64),
            np.flatnonzero(max_lcp > 0),
            0,
        )
        while len(active):
            width = max(1, min(depth // 4, self.spill.block // len(active)))
            offsets = np.arange(depth, depth + width)[:, None]
            lhs, rhs = (
                self.text.take(pos[active] + offsets, mode="clip")
                for pos in (left, right)
            )
            is_equal = (lhs == rhs) & (offsets < max_lcp[active])
            matched = (
                is_equal[0]
                if width == 1
                else np.logical_and.accumulate(is_equal).sum(axis=0)
            )
            lcp[active] = depth + matched.astype(np.int64)
            active, depth = active[matched == width], depth + width
        return lcp

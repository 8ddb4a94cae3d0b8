"""External-memory construction of the suffix array and LCP array of one shard.

Implements SA-IS (Nong, Zhang and Chan 2009) in the external form of Bingmann, Fischer and Osipov
(2013). A suffix is *S-type* if it is smaller than the next one, otherwise *L-type*. An *LMS* suffix
(``valleys`` in the code) is an S-type suffix that follows an L-type one. Once the LMS suffixes are
sorted, an ascending pass over a priority queue induces the order of the L-type suffixes, and a
descending pass that of the S-type ones. The LMS suffixes are sorted recursively, on a reduced text
at most half as long. At every level, queue entries carry the length of their longest common prefix
(LCP) with the previous entry.

Every array that grows with the shard is memory-mapped and processed in blocks, so a shard can
exceed memory. Spill files are anonymous and private to a task; a retried task creates its own.
"""

import os
import tempfile
from collections.abc import Callable, Iterator

import numpy as np

BLOCK_BITS = 16
BLOCK = 1 << BLOCK_BITS

_EMPTY = -1
# Sentinel for an LCP that cannot be induced: at the L/S boundary within one symbol's bucket.
_SEAM = -2
# Limits for the repeated-symbol fast path: maximum entries, and maximum steps per call.
_FEW = 64

KeyLookup = Callable[[np.ndarray], np.ndarray]
SortResult = tuple[np.ndarray, np.ndarray | None]


def open_spill_file():
    """Open an anonymous file in Spark's local directory, deleted once closed and unmapped."""
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    return tempfile.TemporaryFile(dir=spill_dir if os.path.isdir(spill_dir) else None)


def allocate_disk_array(length: int, dtype) -> np.ndarray:
    """Allocate a zero-filled array, backed by a spill file unless it fits in one block."""
    if length <= BLOCK:
        return np.zeros(length, dtype)
    with open_spill_file() as file:
        return np.asarray(np.memmap(file, dtype, "w+", shape=length))


def blocks(length: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``BLOCK`` elements that cover an array."""
    return (
        slice(start, min(start + BLOCK, length)) for start in range(0, length, BLOCK)
    )


def sort_suffixes(
    text: np.ndarray, alphabet_size: int = 256
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and LCP array of a text whose symbols are below ``alphabet_size``."""
    if not len(text):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    level = _RecursionLevel(text, alphabet_size)
    ranks, n_ranks = level.name_valleys()
    if n_ranks < len(ranks):
        order, lcp = sort_suffixes(ranks, n_ranks)
    else:
        order = allocate_disk_array(len(ranks), level.index)
        lcp = allocate_disk_array(len(ranks), level.index)
        for block in blocks(len(ranks)):
            order[ranks[block]] = np.arange(block.start, block.stop)
    sorted_lms = level.lift(order, lcp)
    del ranks, order, lcp
    return level.induce(*sorted_lms)


class _RecursionLevel:
    """One SA-IS recursion level. A suffix's code is twice its first symbol, plus 1 if S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int) -> None:
        self.text = text
        self.index = np.int32 if len(text) < 1 << 30 else np.int64
        self.codes = allocate_disk_array(
            len(text), np.int16 if alphabet_size <= 256 else self.index
        )
        self.code_counts = allocate_disk_array(2 * alphabet_size, self.index)
        self.seed_counts = allocate_disk_array(2 * alphabet_size, self.index)
        self._classify()
        self.valleys = self._find_valleys()

    def _classify(self) -> None:
        """Classify suffixes right to left: S-type if the next different symbol is larger."""
        next_symbol, next_is_s_type = -1, False
        for block in reversed(list(blocks(len(self.text)))):
            symbols = self.text[block].astype(np.int64)
            diffs = np.diff(symbols, append=next_symbol)
            changes = diffs != 0
            is_s_type = np.append(diffs[changes] > 0, next_is_s_type)[
                np.cumsum(changes) - changes
            ]
            self.codes[block] = codes = 2 * symbols + is_s_type
            np.add.at(self.code_counts, codes, self.index(1))
            next_symbol = symbols[0]
            next_is_s_type = is_s_type[0]

    def _find_valleys(self) -> np.ndarray:
        """Return the LMS positions, followed by the text length as a sentinel."""
        lms_positions = allocate_disk_array(len(self.text) // 2 + 1, self.index)
        n_lms = 0
        for block in blocks(len(self.text) - 1):
            is_s_type = self.codes[block.start : block.stop + 1] & 1
            block_lms = block.start + 1 + np.flatnonzero(is_s_type[1:] > is_s_type[:-1])
            lms_positions[n_lms : n_lms + len(block_lms)] = block_lms
            np.add.at(self.seed_counts, self.codes[block_lms], self.index(1))
            n_lms += len(block_lms)
        self.seed_counts[::2] = self.code_counts[::2]
        lms_positions[n_lms] = len(self.text)
        return lms_positions[: n_lms + 1]

    def name_valleys(self) -> tuple[np.ndarray, int]:
        """Rank the LMS substrings and return the reduced text and its alphabet size."""
        n_lms = len(self.valleys) - 1
        lms_id_lookup = allocate_disk_array(len(self.text) // 2 + 1, self.index)
        for block in blocks(n_lms):
            lms_id_lookup[self.valleys[block] >> 1] = np.arange(block.start, block.stop)
        order, _ = self.induce(self.valleys[:n_lms], None)

        ranks = allocate_disk_array(n_lms, self.index)
        n_ranks = 0
        prev_start = 0
        prev_length = 0
        for block in blocks(len(order)):
            lms_ids = lms_id_lookup[order[block] >> 1]
            lms_ids = lms_ids[self.valleys[lms_ids] == order[block]]
            starts = np.append(prev_start, self.valleys[lms_ids])
            lengths = np.append(prev_length, self.valleys[lms_ids + 1] + 1 - starts[1:])
            limit = lengths[1:] * (lengths[1:] == lengths[:-1])
            is_new = self.common_prefix(starts[:-1], starts[1:], limit) < lengths[1:]
            ranks[lms_ids] = n_ranks - 1 + np.cumsum(is_new)
            n_ranks = n_ranks + is_new.sum()
            prev_start = starts[-1]
            prev_length = lengths[-1]
        return ranks, int(n_ranks)

    def lift(self, order: np.ndarray, lcp: np.ndarray) -> SortResult:
        """Map the reduced text's result back to sorted LMS positions and LCPs in this text."""
        starts = allocate_disk_array(len(order), self.index)
        lms_lcp = allocate_disk_array(len(order), self.index)
        for block in blocks(len(order)):
            starts[block] = self.valleys[order[block]]
        for block in blocks(len(order) - 1):
            reduced_lcp = lcp[1:][block]
            prev_pos = self.valleys[order[block] + reduced_lcp]
            curr_pos = self.valleys[order[1:][block] + reduced_lcp]
            lms_lcp[1:][block] = (
                curr_pos - starts[1:][block] + self.common_prefix(prev_pos, curr_pos)
            )
        return starts, lms_lcp

    def induce(self, lms_positions: np.ndarray, lcp: np.ndarray | None) -> SortResult:
        """Induce the full suffix order from the LMS suffixes. Skip LCPs if ``lcp`` is None."""
        max_code = len(self.code_counts) - 1
        descending = self._sweep(
            lms_positions, lcp, self.seed_counts, lambda pos: self.codes.take(pos)
        )
        return self._sweep(
            *descending,
            self.code_counts[::-1],
            lambda pos: max_code - self.codes.take(pos),
        )

    def _sweep(
        self,
        seeds: np.ndarray,
        seed_lcp: np.ndarray | None,
        bucket_sizes: np.ndarray,
        key_at: KeyLookup,
    ) -> SortResult:
        """Enqueue the seeds with odd keys and induce all suffixes with even keys from them.

        Dequeuing a suffix enqueues the one that starts a symbol earlier. The new entry's LCP is one
        more than the minimum LCP since the previous entry with its key was induced. Returns all
        entries in reverse dequeue order.
        """
        queue = _Queue(bucket_sizes, len(self.text), self.index, seed_lcp is not None)
        for block in blocks(len(seeds)):
            keys = key_at(seeds[block])
            indices, keys, slots, _ = queue.push(
                keys, np.flatnonzero(keys & 1), seeds[block]
            )
            if queue.lcp is not None:
                is_bucket_start = slots == queue.starts[keys]
                boundary_lcp = np.where(bucket_sizes[keys - 1] > 0, _SEAM, 0)
                queue.lcp[slots] = np.where(
                    is_bucket_start, boundary_lcp, seed_lcp[block][indices]
                )

        minima = _RunningMinima(self.index)
        next_start = allocate_disk_array(len(bucket_sizes), self.index)
        for dequeued in queue.drain():
            predecessors = queue.positions[dequeued] - 1
            keys = key_at(predecessors)
            to_induce = np.flatnonzero((keys & 1 == 0) & (predecessors >= 0))
            indices, keys, slots, bounds = queue.push(keys, to_induce, predecessors)
            if queue.lcp is not None:
                self._join_seams(queue, dequeued)
                range_ends = dequeued.start + indices
                group_starts = bounds[:-1]
                range_starts = np.empty_like(range_ends)
                range_starts[1:] = range_ends[:-1] + 1
                range_starts[group_starts] = next_start[keys[group_starts]]
                next_start[keys[group_starts]] = range_ends[bounds[1:] - 1] + 1
                queue.lcp[slots] = 1 + minima.advance(
                    dequeued, queue.lcp[dequeued], range_starts, range_ends
                )

            # Fast path: in runs of one symbol, a few entries induce only the next ones to dequeue.
            is_self_inducing = (
                len(slots) and slots[0] == dequeued.stop and bounds[1] <= _FEW
            )
            if is_self_inducing and indices[bounds[1] - 1] == len(predecessors) - 1:
                skipped = queue.walk_runs(keys[0], key_at)
                if queue.lcp is not None and skipped.stop > skipped.start:
                    next_start[keys[0]] = skipped.stop
                    minima.skip(skipped, queue.lcp[skipped].min())
        return queue.positions[-2:0:-1], None if queue.lcp is None else queue.lcp[:1:-1]

    def _join_seams(self, queue: "_Queue", taken: slice) -> None:
        if len(boundaries := taken.start + (queue.lcp[taken] == _SEAM).nonzero()[0]):
            pairs = queue.positions[boundaries - 1], queue.positions[boundaries]
            queue.lcp[boundaries] = self.common_prefix(*pairs)

    def common_prefix(
        self, first: np.ndarray, second: np.ndarray, limit=None
    ) -> np.ndarray:
        """Compute the LCPs of suffix pairs symbol by symbol. Intended only for short matches."""
        max_lengths = len(self.text) - np.maximum(first, second)
        if limit is not None:
            max_lengths = np.minimum(max_lengths, limit)
        lcp, length = np.zeros(len(first), self.index), 0
        active = np.flatnonzero(max_lengths > 0)
        while len(active):
            is_match = (
                self.text[first[active] + length] == self.text[second[active] + length]
            )
            active, length = active[is_match], length + 1
            lcp[active] = length
            active = active[max_lengths[active] > length]
        return lcp


class _Queue:
    """A disk-backed monotone priority queue, FIFO within each key.

    Bucket sizes are known in advance, so each key gets a contiguous range of one file.
    Slot 0 holds the empty suffix, whose LCP of -1 gives the first entry in any bucket an LCP of 0.
    """

    def __init__(
        self, bucket_sizes: np.ndarray, text_length: int, dtype, with_lcp: bool
    ) -> None:
        self.starts = allocate_disk_array(len(bucket_sizes), dtype)
        self.tails = allocate_disk_array(len(bucket_sizes), dtype)
        size = 1
        for block in blocks(len(bucket_sizes)):
            ends = size + np.cumsum(bucket_sizes[block])
            self.starts[block] = self.tails[block] = ends - bucket_sizes[block]
            size = int(ends[-1])
        self.head = 0
        self.positions = allocate_disk_array(size + 1, dtype)
        self.positions[0], self.positions[1:] = text_length, _EMPTY
        self.lcp = allocate_disk_array(size + 1, dtype) if with_lcp else None
        if with_lcp:
            self.lcp[0] = -1

    def push(self, keys: np.ndarray, indices: np.ndarray, positions: np.ndarray):
        """Enqueue the entries of a block selected by ``indices``.

        Returns ``indices`` sorted by key, their keys, their slots, and the key group boundaries.
        """
        packed = keys.take(indices).astype(np.int64) << BLOCK_BITS | indices
        packed.sort()
        keys = packed >> BLOCK_BITS
        indices = packed & (1 << BLOCK_BITS) - 1
        is_boundary = np.ones(len(keys) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        bounds = is_boundary.nonzero()[0]
        group_starts = bounds[:-1]
        counts = bounds[1:] - bounds[:-1]
        distinct_keys = keys.take(group_starts)
        tails = self.tails.take(distinct_keys)
        slots = (tails - group_starts).repeat(counts) + np.arange(len(keys))
        self.tails[distinct_keys] = tails + counts
        self.positions[slots] = positions.take(indices)
        return indices, keys, slots, bounds

    def drain(self) -> Iterator[slice]:
        """Dequeue entries in order, in batches that no later push can precede."""
        lookahead = BLOCK
        while self.head < len(self.positions) - 1:
            window = self.positions[self.head : self.head + lookahead]
            n_ready = int((window == _EMPTY).argmax()) or len(window)
            self.head, lookahead = self.head + n_ready, min(BLOCK, 4 * n_ready + 4096)
            yield slice(self.head - n_ready, self.head)

    def walk_runs(self, key: int, key_at: KeyLookup) -> slice:
        """Step the next entries, all in bucket ``key``, backwards while they all remain in it.

        Each step dequeues them and enqueues their predecessors, whose LCPs are one longer. Returns
        the slice of dequeued entries.
        """
        head, tail = self.head, int(self.tails[key])
        steps = np.arange(1, _FEW + 1)[:, None]
        predecessors = self.positions[head:tail] - steps
        in_bucket = (
            (key_at(np.maximum(predecessors, 0)) == key) & (predecessors >= 0)
        ).all(axis=1)
        n_steps = _FEW if in_bucket.all() else int(in_bucket.argmin())
        enqueued = slice(tail, tail + n_steps * (tail - head))
        self.positions[enqueued] = predecessors[:n_steps].ravel()
        if self.lcp is not None:
            self.lcp[enqueued] = (self.lcp[head:tail] + steps[:n_steps]).ravel()
        self.tails[key], self.head = enqueued.stop, enqueued.stop - (tail - head)
        return slice(head, self.head)


class _RunningMinima:
    """Streaming range minimum queries, using a monotonic stack of earlier values."""

    def __init__(self, dtype) -> None:
        self.places = np.empty(0, np.int64)
        self.values = np.empty(0, dtype)

    def skip(self, block: slice, min_value: int) -> None:
        """Record only the minimum of a block. No query range may start inside it."""
        n_retained = self.values.searchsorted(min_value)
        self.places = np.append(self.places[:n_retained], block.stop - 1)
        self.values = np.append(self.values[:n_retained], min_value)

    def advance(
        self,
        block: slice,
        values: np.ndarray,
        range_starts: np.ndarray,
        range_ends: np.ndarray,
    ):
        """Append the values at ``block`` and return the minima of inclusive ranges ending in it."""
        low = self.places.searchsorted(range_starts) + np.maximum(
            range_starts - block.start, 0
        )
        high = range_ends + (len(self.places) + 1 - block.start)
        values = np.concatenate((self.values, values))

        sparse_table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        sparse_table[0] = values
        for row in range(1, len(sparse_table)):
            step = 1 << row - 1
            np.minimum(
                sparse_table[row - 1, :-step],
                sparse_table[row - 1, step:],
                out=sparse_table[row, :-step],
            )
        rows = np.frexp(high - low)[1] - 1
        base = rows * len(values)
        range_minima = np.minimum(
            sparse_table.take(base + low), sparse_table.take(base + high - (1 << rows))
        )

        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        keep_mask = np.append(suffix_minima[:-1] < suffix_minima[1:], True)
        self.places = np.concatenate((self.places, np.arange(block.start, block.stop)))[
            keep_mask
        ]
        self.values = values[keep_mask]
        return range_minima
